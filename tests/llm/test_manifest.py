"""Merkle proofs against a plain tree of all leaves."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import manifest as M


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """Root of a list of digests, and the siblings of each on its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % fanout
            beside[leaf] += nodes[first:i] + nodes[i + 1 : first + fanout]
            at[leaf] = i // fanout
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], beside


def brute_force(rows, fanout):
    """(doc_id, leaf, subroot, root, digest of the proof) of rows (doc_id, source, lang, n_chars, text)."""
    texts = [["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row] for row in rows]
    trees = {}
    for row, text in zip(rows, texts, strict=True):
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, digest("".join(text))))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted(trees[lang]) for lang in names}
    inside = {lang: climb([leaf for *_, leaf in leaves[lang]], fanout) for lang in names}
    root, above = climb([inside[lang][0] for lang in names], fanout)
    return sorted(
        (doc if known else None, leaf, inside[lang][0], root, digest("".join(beside + above[i])))
        for i, lang in enumerate(names)
        for (known, doc, leaf), beside in zip(leaves[lang], inside[lang][1], strict=True)
    )


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, position int"


@pytest.mark.parametrize(("fanout", "levels"), [(2, 2), (3, 1), (2, 12)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, levels):
    """Trees of one to 61 leaves over blocks of four, three and many, with nulls, repeated rows and clashing columns."""
    monkeypatch.setattr(M, "BLOCK_LEVELS", levels)
    sizes = {None: 3, "": 1, "de": 61, "en": 16, "es": 5, "é": 17, "z": 4}
    rows = [(i * 7 % 100, f"s{i % 3}" if i % 5 else None, lang, i if i % 4 else None, "ü" * i if i % 6 else None) for lang, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])
    found = M.dataset_manifest(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA), fanout=fanout).collect()
    assert sorted(tuple(r[:5]) for r in found) == brute_force(rows, fanout)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_documents_are_found(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'s' as source", "'en' as lang", "if(id % 2 = 0, id, null) as n_chars", "'t' as text")
    found = M.dataset_manifest(docs, {"n_chars": F.when(F.col("doc_id") < 10, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    assert {r.doc_id for r in found.where("not verified").collect()} == {0, 2, 4, 6, 8}
    assert found.where("verified is null or folded_root = root and not verified").count() == 0


def test_empty_dataset(spark):
    assert M.dataset_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
