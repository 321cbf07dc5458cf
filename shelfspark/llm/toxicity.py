"""Score the toxicity of texts with sparse logistic regression over hashed word n-grams.

Single words, pairs of neighbours and pairs with one word between them are
hashed to a fixed number of features. FTRL-proximal learns from one labelled
text after another, with a learning rate for each feature; its L1 penalty
leaves most weights at zero, so the model that every task gets is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import slices, words
from shelfspark.llm.training import labelled_sample

BITS = 20
ALPHA, BETA, L1, L2 = 4.0, 1.0, 8.0, 0.1
PASSES = 3
# Distances of the two words of a pair: neighbours, and one word skipped.
GAPS = (1, 2)
BIAS = 0


class _Hashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class ToxicityModel(NamedTuple):
    features: np.ndarray  # with a weight other than zero
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS)
        out[self.features] = self.weights
        return out


def n_grams(hashes: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and the texts they are in, for the word hashes of several texts in a row."""
    shift = np.uint64(64 - BITS)
    yield (hashes * np.uint64(0x9E3779B97F4A7C15)) >> shift, text
    for gap in GAPS:
        pair = hashes[:-gap] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * gap) + hashes[gap:]
        together = text[:-gap] == text[gap:]
        yield ((pair * np.uint64(0x9E3779B97F4A7C15)) >> shift)[together], text[:-gap][together]


def _hashed(texts: list[bytes | None], known: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    said = [words(t or b"") for t in texts]
    hashes = [np.fromiter(map(known.__getitem__, w), np.uint64, len(w)) for w in said]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.repeat(np.arange(len(said)), [len(w) for w in said])


def learn(examples: Iterator[tuple[bytes | None, float]]) -> ToxicityModel:
    """FTRL-proximal over texts with labels 0 or 1; a feature counts once in a text."""
    z, n, known = np.zeros(1 << BITS), np.zeros(1 << BITS), _Hashes()
    rows = []
    for text, label in examples:
        found = [f.astype(np.int32) for f, _ in n_grams(*_hashed([text], known))]
        rows.append((np.unique(np.concatenate([[BIAS], *found]).astype(np.int32)), label))
    for found, label in rows * PASSES:
        weights = _weights(z[found], n[found])
        step = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        more = n[found] + step * step
        z[found] += step - (np.sqrt(more) - np.sqrt(n[found])) / ALPHA * weights
        n[found] = more
    weights = _weights(z, n)
    return ToxicityModel(np.flatnonzero(weights), weights[weights != 0])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    pull = np.sign(z) * L1 - z
    return np.where(np.abs(z) <= L1, 0.0, pull / ((BETA + np.sqrt(n)) / ALPHA + L2))


def fit_toxicity(documents: DataFrame, labels: DataFrame, use: Column | None = None) -> ToxicityModel:
    """Learn labels.toxic (1 toxic, 0 not) from a bounded sample of labelled documents, in one task.

    `use` is a condition on doc_id that says which documents may be learned
    from. Without any label, every text scores one half.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((t.as_py(), y.as_py()) for b in batches for t, y in zip(b["text"], b["label"], strict=True))
        model = learn(rows)
        yield pa.RecordBatch.from_arrays([pa.array(model.features), pa.array(model.weights)], ["feature", "weight"])

    sample = labelled_sample(documents, labels, "toxic", use)
    sample = sample.select(F.col("text").cast("binary").alias("text"), F.col("label").cast("double").alias("label"))
    sample = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    rows = sample.mapInArrow(fit, "feature bigint, weight double").collect()
    return ToxicityModel(np.array([r.feature for r in rows], np.int64), np.array([r.weight for r in rows], float))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    weights, known, out = model.dense(), _Hashes(), []
    for part in slices(texts):
        total = np.full(len(part), weights[BIAS])
        found = []
        for feature, text in n_grams(*_hashed(part.to_pylist(), known)):
            counts = np.flatnonzero(weights[feature])
            found.append(text[counts].astype(np.int64) << BITS | feature[counts].astype(np.int64))
        once = np.unique(np.concatenate(found))
        once = once[once & ((1 << BITS) - 1) != BIAS]
        np.add.at(total, once >> BITS, weights[once & ((1 << BITS) - 1)])
        out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
    return np.concatenate(out)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; a null or empty text gets the score of a text without known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model), pa.float64())

    return score(text.cast("binary"))
