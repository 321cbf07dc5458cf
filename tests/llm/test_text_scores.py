"""Classifiers on held-out texts that the tests make up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm.language import fit_language, has_letter, language, windows_of
from shelfspark.llm.quality import drop_low_quality, fit_quality, isotonic, quality_score
from shelfspark.llm.toxicity import fit_toxicity, toxicity_score
from shelfspark.llm.training import fold, labelled_sample

ENGLISH = "the house of my friend stands near a river and we often walk there with our dog when it is warm".split()
GERMAN = "das Haus von meinem Freund steht über dem Fluß und wir gehen oft mit dem Hund dorthin wenn es schön ist".split()
RUDE = ["blockhead", "nitwit", "dunce"]  # stand-ins for insults


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows, labels = random.Random(0), [], []
    for i in range(900):
        toxic, good, lang = int(i % 5 == 0), int(i % 7 != 0), "de" if i % 3 == 0 else "en"
        said = rng.choices(GERMAN if lang == "de" else ENGLISH, k=rng.randint(15, 60))
        if toxic:
            said[rng.randrange(len(said))] = rng.choice(RUDE)
            said[rng.randrange(len(said))] = rng.choice(RUDE)
        rows.append((i, " ".join(said) if good else "### ".join(said) + "!!", lang, "x"))
        labels.append((i, good, toxic))
    odd = [(1000, None, None, None), (1001, "", "en", None), (1002, "12 34 !?", None, None), (1003, "the house " * 20_000, "en", None)]
    docs = spark.createDataFrame(rows + odd + odd[:1], "doc_id bigint, text string, lang string, score string").cache()
    labels = spark.createDataFrame([*labels, (1000, None, None), (1001, 1, 0), (5000, 0, 1)], "doc_id bigint, quality int, toxic int").cache()
    return docs, labels


def accuracy(scored, labels, label):
    rows = scored.join(labels, "doc_id").where(F.col(label).isNotNull() & (fold(5) == 0)).collect()
    assert len(rows) > 100
    return np.mean([(r.p >= 0.5) == r[label] for r in rows])


def test_toxicity_on_held_out_texts(corpus):
    docs, labels = corpus
    scored = docs.select("doc_id", toxicity_score(F.col("text"), fit_toxicity(docs, labels, fold(5) != 0)).alias("p"))
    assert accuracy(scored, labels, "toxic") > 0.95
    assert scored.where("p between 0 and 1").count() == docs.count()


def test_quality_on_held_out_texts(corpus):
    docs, labels = corpus
    scored = docs.select("doc_id", quality_score(F.col("text"), fit_quality(docs, labels, fold(5) != 0)).alias("p"))
    assert accuracy(scored, labels, "quality") > 0.95
    assert scored.where("p between 0 and 1").count() == docs.count()
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and 700 < kept.count() < 850


def test_without_labels_every_text_scores_one_half(corpus):
    docs, labels = corpus
    none = labels.limit(0)
    for score in (quality_score(F.col("text"), fit_quality(docs, none)), toxicity_score(F.col("text"), fit_toxicity(docs, none))):
        assert {r[0] for r in docs.select(score).collect()} == {0.5}


def test_isotonic_is_the_nearest_rising_function():
    at, mean = isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert at.tolist() == [1, 2.5, 4.5] and mean.tolist() == [0, 0.5, 1]


def test_language_on_held_out_texts(corpus):
    docs, _ = corpus
    network = fit_language(docs, fold(3) != 1)
    found = docs.select("doc_id", "lang", language(F.col("text"), network).alias("found")).where(fold(3) == 1).collect()
    known = [r for r in found if r.doc_id < 1000]
    assert np.mean([r.lang == r.found.lang for r in known]) > 0.95
    odd = {r.doc_id: r.found for r in docs.select("doc_id", language(F.col("text"), network).alias("found")).where("doc_id >= 1000").collect()}
    assert [tuple(odd[i]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert odd[1003].lang == "en" and 0 < odd[1003].score <= 1
    nobody = fit_language(docs.limit(0))
    assert {r[0].lang for r in docs.select(language(F.col("text"), nobody)).collect()} == {"und"}


def test_windows_hold_every_run_of_five_bytes():
    for n in (0, 1, 255, 256, 257, 508, 509, 2000):
        text = bytes(np.random.default_rng(n).integers(97, 123, n, dtype=np.uint8))
        runs = {w.tobytes()[i : i + 5] for w in windows_of(text) for i in range(252)}
        assert {text[i : i + 5] for i in range(n - 4)} <= runs


def test_samples_are_bounded_and_repeatable(corpus):
    docs, labels = corpus
    first, again = (labelled_sample(docs, labels, "toxic", docs=50).collect() for _ in range(2))
    assert len(first) == 50 and sorted(first) == sorted(again)


def test_numerals_are_no_letters():
    found = {"½ 12² ٣ Ⅳ_": False, "": False, None: False, "7 é": True, "漢": True, "a": True}
    assert {text: has_letter(text) for text in found} == found
