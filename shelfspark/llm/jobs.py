"""Corpus jobs: each takes (spark, folder) with one Parquet table per name and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import decontamination, divergence, language, mixing, near_duplicates, neighbours, page_text, quality, toxicity
from shelfspark.llm import personal_data as pii
from shelfspark.llm.training import fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that domains, languages and sources come closer to equal parts."""
    documents = table(spark, folder, "documents")
    return mixing.mix_sources(documents, source_tree()).select("doc_id", "lang", "source", "epoch")


def source_tree() -> dict[str, Column]:
    """Levels of the source tree; the letters that a source's name starts with are its domain."""
    return {"domain": F.regexp_extract("source", "^[A-Za-z]+", 0), "lang": F.col("lang"), "source": F.col("source")}


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is never learned from."""
    documents, held_out = table(spark, folder, "documents"), fold(5) == 0
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels"), ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in five is never learned from."""
    documents, held_out = table(spark, folder, "documents"), fold(5) == 0
    model = quality.fit_quality(documents, table(spark, folder, "labels"), ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in three is never learned from."""
    documents, held_out = table(spark, folder, "documents"), fold(3) == 1
    network = language.fit_language(documents, ~held_out)
    found = documents.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How differently the sources of each language use its words."""
    return divergence.source_divergence(table(spark, folder, "documents"))
