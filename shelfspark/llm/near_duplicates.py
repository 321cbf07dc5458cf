"""Group documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.gray_index import linked
from shelfspark.session import materialize

SEED = 42
# Codes of whole buckets that a task links at a time (a larger bucket is linked by itself).
CHUNK = 1 << 18


def simhash(text: bytes | None, width: int) -> int:
    """64-bit SimHash of a UTF-8 text over its shingles of `width` words, as a signed integer.

    A-Z count as a-z and words end at ASCII white space. A shorter text is one
    shingle; a text without words has fingerprint 0. Repeated shingles count
    each time; a bit is set if it is set in over half the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = 4) -> Column:
    """SimHash of a text column, as a bigint."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), width) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def slice_keys(code: Column, max_bits: int, agree: int) -> Column:
    """Keys of which two codes share at least one if they differ in at most `max_bits` bits.

    The 64 bits are cut into max_bits + agree slices. Differences touch at most
    max_bits of them, so at least `agree` slices are equal; a key holds the
    bits of one choice of `agree` slices.
    """
    cuts = np.linspace(0, 64, max_bits + agree + 1).round().astype(int).tolist()
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def _link_buckets(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = linked(rows[0], rows[1].view(np.uint64), rows[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held, size = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            size += batch.num_rows
            if size >= CHUNK:
                rows = np.concatenate(held, axis=1)
                whole = int(np.searchsorted(rows[0], rows[0, -1]))  # the last bucket may go on
                if whole:
                    yield links(rows[:, :whole])
                held, size = [rows[:, whole:]], 0 if whole else -size
        if held:
            yield links(np.concatenate(held, axis=1))

    return link


def near_duplicates(documents: DataFrame, width: int = 4, max_bits: int = 4, agree: int = 2) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (bigint), component_id.

    Documents link if their fingerprints differ in at most `max_bits` bits, and
    component_id is the smallest doc_id that links reach. Texts without words
    share fingerprint 0 and link like any other. Each distinct fingerprint is
    compared once, whatever the number of its documents. A row without doc_id
    links nothing and has no component; repeated rows stay repeated.

    `agree` sets how finely fingerprints are dealt out for comparison: 2 suits
    up to some billion distinct ones, each further step divides the work of a
    bucket by about 60 and doubles the rows that are dealt.
    """
    prints = documents.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint"))
    prints = materialize(prints, "fingerprints")
    codes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    dealt = codes.select(F.explode(slice_keys(F.col("fingerprint"), max_bits, agree)).alias("key"), "fingerprint", "first_id")
    links = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_link_buckets(max_bits), "a bigint, b bigint")
    groups = connected_components(links)
    codes = codes.join(groups, codes.first_id == groups.id, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    codes = materialize(codes, "duplicate-groups")  # so that Spark can split the join where a text has many copies
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(codes, "fingerprint", "left").select("doc_id", "fingerprint", component)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, all columns kept.

    Rows without doc_id stay, as do repeated rows of a document that is kept.
    """
    groups = near_duplicates(documents, **options)
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return documents.join(copies, documents["doc_id"] == copies["doc_id"], "left_anti")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Near-duplicate groups with fingerprints as 16 hexadecimal digits."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicates(documents).select("doc_id", digits.alias("fingerprint"), "component_id")
