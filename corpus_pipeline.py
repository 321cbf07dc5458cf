"""Turn raw documents into a training mixture, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept, and returns documents. run() writes every stage's result to
the shared folder of the session and reads it back, so that a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import jobs
from shelfspark.llm.decontamination import remove_benchmark_text
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_duplicates import drop_near_duplicates
from shelfspark.llm.personal_data import mask_personal_data
from shelfspark.llm.quality import drop_low_quality
from shelfspark.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, jobs.table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _measured(remove_benchmark_text(docs, jobs.table(spark, sf_dir, "benchmark")))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return _measured(mask_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights of domains, languages and sources."""
    return mix_sources(docs, jobs.source_tree())


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data masking", mask_people),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
