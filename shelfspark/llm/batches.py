"""Helpers for code that works on Arrow columns of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one step of a vectorised operator holds at a time.
SLICE_BYTES = 4 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_FOLD = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lower-cased, runs of letters, digits and characters outside ASCII."""
    return text.translate(_FOLD).split()


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of at most `limit` bytes of text.

    A text longer than the limit makes a run of its own; no text is cut.
    """
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + n > limit:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    yield texts.slice(start)
