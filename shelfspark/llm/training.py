"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled documents that a classifier is fitted on.
SAMPLE_DOCS = 20_000


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, use: Column | None = None, docs: int = SAMPLE_DOCS
) -> DataFrame:
    """Texts and labels (text, label) of up to `docs` labelled documents, the same ones every time.

    `labels` has doc_id and a column `label`; rows without a label are left
    out, and `use`, a condition on doc_id, says which documents may be learned
    from. The sample takes the ids with the smallest hashes, so at most `docs`
    ids are sent to the tasks that read the documents.
    """
    known = labels.where(F.col(label).isNotNull() & (F.lit(True) if use is None else use))
    known = known.select("doc_id", F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(docs)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
