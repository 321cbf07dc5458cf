"""Identify the language of texts with a small convolutional network over bytes.

A text is cut into overlapping windows of fixed length. Filters of several
widths slide over the embedded bytes of a window, the strongest response of
each filter is kept, and a softmax layer turns them into probabilities; those
of all windows of a text are averaged. The network is trained in numpy on a
bounded sample of labelled texts and is a few kilobytes large.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import slices
from shelfspark.llm.training import labelled_sample

WINDOW = 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4, 5), 12, 8
REACH = max(WIDTHS)
STRIDE = WINDOW - REACH + 1  # so that every run of REACH bytes is whole in some window
# Windows that go through the network together.
BATCH = 128
EPOCHS, RATE = 4, 0.01
UNDETERMINED = "und"


class ByteNetwork:
    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(0)
        self.languages = languages
        # A filter narrower than REACH has zeros for the bytes that it doesn't read.
        reads = np.repeat([np.arange(REACH) < w for w in WIDTHS], FILTERS, axis=0)
        self.reads = np.repeat(reads.T, EMBEDDING, axis=0).astype(np.float32)
        n = len(WIDTHS) * FILTERS
        shapes = {"bytes": (256, EMBEDDING), "filters": (REACH * EMBEDDING, n), "offsets": (n,), "out": (n, len(languages))}
        self.weights = {k: rng.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()}
        self.weights["filters"] *= self.reads

    def _forward(self, windows: np.ndarray):
        w = self.weights
        runs = np.lib.stride_tricks.sliding_window_view(w["bytes"][windows].reshape(len(windows), -1), REACH * EMBEDDING, axis=1)
        runs = np.ascontiguousarray(runs[:, ::EMBEDDING])
        responses = (runs.reshape(-1, runs.shape[2]) @ w["filters"]).reshape(len(windows), runs.shape[1], -1)
        strongest = responses.max(axis=1) + w["offsets"]
        scores = np.maximum(strongest, 0) @ w["out"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return runs, responses, strongest, scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language, for rows of WINDOW bytes."""
        parts = [self._forward(windows[i : i + BATCH])[3] for i in range(0, len(windows), BATCH)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the cross-entropy of windows with known languages."""
        rng, w, step = np.random.default_rng(1), self.weights, 0
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for _ in range(EPOCHS):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), BATCH):
                step += 1
                for k, g in self._gradients(windows[order[i : i + BATCH]], labels[order[i : i + BATCH]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        runs, responses, strongest, found = self._forward(windows)
        found[np.arange(len(labels)), labels] -= 1
        found /= len(labels)
        back = found @ w["out"].T * (strongest > 0)
        at, row = responses.argmax(axis=1), np.arange(len(windows))[:, None]
        read = runs[row, at]  # what each filter responded to most
        to_bytes = (back[:, :, None] * w["filters"].T).reshape(*back.shape, REACH, EMBEDDING)
        of_bytes = np.zeros_like(w["bytes"])
        np.add.at(of_bytes, windows[row[:, :, None], at[:, :, None] + np.arange(REACH)], to_bytes)
        return {
            "bytes": of_bytes, "filters": np.einsum("bf,bfr->rf", back, read) * self.reads,
            "offsets": back.sum(axis=0), "out": np.maximum(strongest, 0).T @ found,
        }


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter of any script; digits, fractions and powers are none."""
    return any(map(str.isalpha, text or ""))


def windows_of(text: bytes) -> np.ndarray:
    """A text's bytes, A-Z lower-cased, as rows of WINDOW that overlap by REACH - 1; zeros fill the last."""
    n = max(1, -(-(len(text) - REACH + 1) // STRIDE))
    padded = np.zeros(n * STRIDE + REACH - 1, np.uint8)
    padded[: len(text)] = np.frombuffer(text.lower(), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _example(text: bytes, rng: np.random.Generator) -> np.ndarray:
    """One window from anywhere in a text, often cut short, as texts of a few words are."""
    start = int(rng.integers(0, max(1, len(text) - WINDOW // 2)))
    return windows_of(text[start : start + int(rng.integers(16, 2 * WINDOW))])[0]


def fit_language(documents: DataFrame, use: Column | None = None) -> ByteNetwork:
    """Train the network on the texts and `lang` of a bounded sample of documents, in one task.

    `use` is a condition on doc_id that says which documents may be learned
    from. Texts without a letter and rows without `lang` are left out; without
    any others, every text comes out as undetermined.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, examples, labels = np.random.default_rng(2), [], []
        for batch in batches:
            for text, lang in zip(batch["text"], batch["label"], strict=True):
                if has_letter(text.as_py()):
                    examples.append(_example(text.as_py().encode(), rng))
                    labels.append(lang.as_py())
        languages, known = np.unique(np.array(labels, object), return_inverse=True)
        network = ByteNetwork(languages.tolist())
        if examples:
            network.train(np.stack(examples), known)
        trained = pickle.dumps((network.languages, network.weights))
        yield pa.RecordBatch.from_arrays([pa.array([trained])], ["trained"])

    sample = labelled_sample(documents, documents, "lang", use)
    sample = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    row = sample.mapInArrow(fit, "trained binary").first()
    if row is None:
        return ByteNetwork([])
    languages, weights = pickle.loads(row.trained)
    network = ByteNetwork(languages)
    network.weights = weights
    return network


def language(text: Column, network: ByteNetwork) -> Column:
    """Language of a text and its probability, as a struct (lang, score).

    A null text, or one without any letter, is `und` with score 0. Every window
    of a text counts, in proportion to the bytes it holds.
    """

    def read(texts: list[str | None]) -> Iterator[dict]:
        known = [i for i, t in enumerate(texts) if network.languages and has_letter(t)]
        rows = [windows_of(texts[i].encode()) for i in known]
        starts = np.cumsum([0] + [len(r) for r in rows])
        out = [{"lang": UNDETERMINED, "score": 0.0} for _ in texts]
        if known:
            windows = np.concatenate(rows)
            size = np.count_nonzero(windows, axis=1)[:, None]
            total = np.add.reduceat(network.probabilities(windows) * size, starts[:-1], axis=0)
            total = total / total.sum(axis=1, keepdims=True)
            for i, best, p in zip(known, total.argmax(axis=1).tolist(), total.max(axis=1).tolist(), strict=True):
                out[i] = {"lang": network.languages[best], "score": min(1.0, p)}
        yield from out

    @F.arrow_udf("struct<lang: string, score: double>")
    def identified(texts: pa.Array) -> pa.Array:
        found = [x for part in slices(texts) for x in read(part.to_pylist())]
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return identified(text)
