"""Source mixing: budgets against step-by-step sharing, draws against whole orders."""

import random

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import mixing
from shelfspark.llm.mixing import mix_sources, share_out


@pytest.fixture
def levels(spark):
    return {"lang": F.col("lang"), "source": F.col("source")}


def shared_by_hand(budget, nodes):
    """Give every open node its part again and again until none is full."""
    out, left, still = {}, budget, dict(nodes)
    while still:
        total = sum(weight for _, weight in still.values())
        full = {k: c for k, (c, weight) in still.items() if c <= left * weight / total + 1e-9}
        if not full:
            return out | {k: left * weight / total for k, (_, weight) in still.items()}
        out |= full
        left -= sum(full.values())
        still = {k: v for k, v in still.items() if k not in full}
    return out


def test_shortages_go_to_siblings(spark):
    rng, rows, expected = random.Random(1), [], {}
    for parent in range(25):
        nodes = {i: (float(rng.randint(1, 40)), rng.choice([0.5, 1.0, 2.0])) for i in range(rng.randint(1, 6))}
        budget = rng.uniform(0, 1.4) * sum(c for c, _ in nodes.values())
        expected |= {(parent, i): b for i, b in shared_by_hand(budget, nodes).items()}
        rows += [(parent, i, c, weight, budget) for i, (c, weight) in nodes.items()]
    nodes = spark.createDataFrame(rows, "parent int, node int, capacity double, weight double, budget double")
    found = {(r.parent, r.node): r.budget for r in share_out(nodes, ["parent"]).collect()}
    assert found == pytest.approx(expected)


def test_a_branch_fills_up_before_others_get_its_share(spark, levels):
    text = "w " * 9  # ten tokens with the end
    rows = [(i, text, "de", "small") for i in range(2)] + [(10 + i, text, "de", "big") for i in range(100)]
    rows += [(200 + i, text, "en", "web") for i in range(102)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    drawn = mix_sources(docs, levels, budget=1.0, max_epochs=1, smoothing=0.0).groupBy("lang", "source").count().collect()
    # German gets half; its small source can use 2 of 51 documents, the other takes the rest.
    assert {(r.lang, r.source): r["count"] for r in drawn} == {("de", "small"): 2, ("de", "big"): 100, ("en", "web"): 102}
    half = mix_sources(docs, levels, budget=0.5, max_epochs=1, smoothing=0.0).groupBy("lang", "source").count().collect()
    assert {(r.lang, r.source): r["count"] for r in half} == {("de", "small"): 2, ("de", "big"): 49, ("en", "web"): 51}


@pytest.mark.parametrize("range_docs", [mixing.RANGE_DOCS, 7])
def test_draws_whole_epochs_and_the_start_of_one_more(spark, levels, monkeypatch, range_docs):
    monkeypatch.setattr(mixing, "RANGE_DOCS", range_docs)
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(0, 30)), rng.choice(["de", "en", None, ""]), f"s{rng.randint(0, 3)}", 9) for i in range(300)]
    rows += [(None, "no id", "en", "s0", 9), (1, rows[1][1], *rows[1][2:]), (999, None, None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, epoch int")
    drawn = mix_sources(docs, levels, budget=1.3, seed=3)
    assert drawn.columns == ["doc_id", "text", "lang", "source", "epoch"]
    got = drawn.withColumn("n", mixing.token_count(F.col("text"))).collect()
    every = docs.withColumn("n", mixing.token_count(F.col("text")))
    total = every.agg(F.sum("n")).first()[0]
    assert sum(r.n for r in got) == pytest.approx(1.3 * total, rel=0.05)
    order = every.withColumn("order", F.xxhash64("doc_id", F.lit(3), F.lit(1))).orderBy("order", "doc_id").collect()
    for leaf in {(r.lang or "", r.source or "") for r in order}:
        own = [r for r in got if (r.lang or "", r.source or "") == leaf]
        first = {r.doc_id for r in own if r.epoch == 1}
        ids = [r.doc_id for r in order if (r.lang or "", r.source or "") == leaf]
        if not any(r.epoch == 2 for r in own):
            assert set(ids[: len([i for i in ids if i in first])]) == first  # a prefix of the seeded order
        else:
            assert first == set(ids)


def test_factors_and_empty_tables(spark, levels):
    docs = spark.createDataFrame([(i, "a b", "de" if i % 2 else "en", "s") for i in range(40)], "doc_id bigint, text string, lang string, source string")
    drawn = mix_sources(docs, levels, factors={"lang": {"de": 0.0}})
    assert {r.lang for r in drawn.collect()} == {"en"}
    assert mix_sources(docs.limit(0), levels).count() == 0


def test_budget_of_a_source_left_out_goes_to_the_others(spark, levels):
    sizes = {("de", "big"): 80, ("de", "small"): 20, ("en", "web"): 100}
    rows = [(i, "a b", *leaf) for leaf, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    drawn = mix_sources(docs, levels, budget=0.5, max_epochs=1, factors={"source": {"big": 0}}).groupBy("lang").count()
    assert {r.lang: r["count"] for r in drawn.collect()} == {"de": 20, "en": 80}
