"""Score the quality of texts from statistics of their characters and words.

Random Fourier features of the statistics stand in for a Gaussian kernel, so
ridge regression on them is a smooth non-linear classifier. Tasks add up their
part of the normal equations; the sums, of a fixed size, are solved once. An
isotonic step turns ridge scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.training import labelled_sample

FEATURES = 256
RIDGE = 1e-3
# Parts that the normal equations of the sample are summed in.
PARTS = 16
# One labelled document in so many calibrates the scores and is not fitted on.
CALIBRATE = 4
# Least probability of good quality with which a text is kept.
KEEP = 0.3

CLASSES = (
    string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\r\x0b\x0c", "\n", ".,;:'\"()-?", "!", "|", "#$%&*",
)
_CLASS = np.full(256, len(CLASSES) + 1)
_CLASS[128:] = len(CLASSES)
for _i, _chars in enumerate(CLASSES):
    _CLASS[np.frombuffer(_chars.encode(), np.uint8)] = _i


def statistics(text: bytes | None) -> np.ndarray:
    """Parts of each character class, of distinct words and of doubled words; lengths of text and words."""
    text = text or b""
    counts = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=len(CLASSES) + 2)
    words = text.split()
    n = max(1, len(words))
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    return np.concatenate(
        (counts / max(1, len(text)), [len(set(words)) / n, doubled / n, np.log1p(len(text)), min(50.0, len(text) / n)])
    )


SIZE = len(statistics(b""))


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # ridge scores, rising
    calibrated: np.ndarray  # and the probability at each

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of statistics."""
        return np.interp(fourier((stats - self.mean) / self.scale) @ self.weights, self.raw, self.calibrated)


def fourier(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(SIZE, FEATURES)) / (2 * np.sqrt(SIZE))
    waves = np.cos(np.clip(stats, -8, 8) @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
    return np.hstack((waves * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))))


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising step function nearest to the labels: mean score and mean label of each step."""
    order = np.argsort(scores, kind="stable")
    steps: list[list[float]] = []  # sum of labels, sum of scores, rows
    for score, label in zip(scores[order].tolist(), labels[order].tolist(), strict=True):
        steps.append([label, score, 1])
        while len(steps) > 1 and steps[-2][0] * steps[-1][2] >= steps[-1][0] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    label, score, n = np.array(steps).T
    return score / n, label / n


def _text_statistics(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def stats(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return stats(text.cast("binary"))


def fit_quality(documents: DataFrame, labels: DataFrame, use: Column | None = None) -> QualityModel:
    """Fit the classifier to labels.quality (1 good, 0 bad) on a bounded sample of labelled documents.

    `use` is a condition on doc_id that says which documents may be learned
    from. Without any label, every text scores one half.
    """
    sample = labelled_sample(documents, labels, "quality", use)
    rows = sample.select(_text_statistics(F.col("text")).alias("stats"), F.col("label").cast("double").alias("label"))
    spread = [f(F.get("stats", F.lit(i))) for i in range(SIZE) for f in (F.avg, F.stddev_pop)]
    # Sorting makes the rounding of sums the same each time.
    rows = rows.repartition(PARTS).sortWithinPartitions("stats", "label").persist()
    moments = np.array(rows.agg(*spread).first(), float).reshape(SIZE, 2)
    if np.isnan(moments).any():
        rows.unpersist()
        return QualityModel(np.zeros(SIZE), np.ones(SIZE), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = moments[:, 0], moments[:, 1] + 1e-6

    def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stats = np.array(batch["stats"].to_pylist(), float).reshape(-1, SIZE)
        held = np.arange(len(stats)) % CALIBRATE == 0
        return fourier((stats - mean) / scale), batch["label"].to_numpy(), held

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y, held = features(batch)
            total += x[~held].T @ np.column_stack((x, y))[~held]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = rows.mapInArrow(equations, "total binary")
    total = np.frombuffer(parts.repartition(1).mapInArrow(add_up, "total binary").first().total)
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, held = features(batch)
            yield pa.RecordBatch.from_arrays([pa.array(x[held] @ weights), pa.array(y[held])], ["score", "label"])

    held = np.array(rows.mapInArrow(scores, "score double, label double").collect(), float).reshape(-1, 2)
    rows.unpersist()
    return QualityModel(mean, scale, weights, *isotonic(held[:, 0], held[:, 1]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        stats = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, SIZE)
        return pa.array(model.score(stats), pa.float64())

    return score(text.cast("binary"))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier, fitted to these labels, does not reject; all columns stay as they are."""
    return documents.where(quality_score(F.col("text"), fit_quality(documents, labels)) >= KEEP)
