"""Quality rules, quality model, toxicity and language identification."""

import random

import numpy as np
import pytest
from made_up import documents, prose
from pyspark.sql import functions as F

from millrace.llm.language_id import in_known_language, learn_languages
from millrace.llm.quality_model import learn_quality
from millrace.llm.quality_rules import _describe, describe_text, fit_outlier_rule, judge, keep_by_quality
from millrace.llm.toxicity import learn_toxicity

LETTERS = {"xa": "abcdefg ", "xb": "efghijk ", "xc": "lmnopqé "}


def in_language(language, seed, n):
    """A made-up language: words over its own letters."""
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(LETTERS[language][:-1], k=rng.randint(2, 6))) for _ in range(n))


def judged(docs):
    described = docs.select("doc_id", "lang", "source", describe_text(F.col("text")).alias("d")).select(
        "doc_id", "lang", "source", "d.*").cache()
    return {r["doc_id"]: r for r in judge(described, fit_outlier_rule(described)).collect()}


def test_outliers_are_rejected_in_every_group(spark):
    # made-up documents: plain prose, and one in ten in capitals, full of signs or cut into a table
    def text(i):
        plain = prose(i, 60 + i % 200, 900)
        return {0: plain.upper() + "!", 1: plain.replace(" ", "*** "), 2: plain.replace(" ", " | ")}[i // 10 % 3] if (
            i % 10 == 0) else plain

    docs = documents(spark, [(i, text(i), "en" if i % 3 else "fr", "big" if i % 4 else f"s{i % 5}") for i in range(1200)])
    kept = {i: r["kept"] for i, r in judged(docs).items()}
    assert kept == {i: i % 10 != 0 for i in range(1200)}


def test_small_languages_are_judged_by_their_own_texts(spark):
    # made-up documents: a large language, a small one of the same words, a rare one of long compounds;
    # one text in ten is littered with signs
    def text(i, lang):
        words = prose(i, 400, 900).replace(".", "").split(" ")
        plain = " ".join("".join(words[k:k + 4]) for k in range(0, 400, 4)) if lang == "rare" else " ".join(words)
        return plain.replace(" ", "*** ") if i % 10 == 0 else plain

    langs = ["large"] * 300 + ["small"] * 130 + ["rare"] * 30
    docs = documents(spark, [(i, text(i, lang), lang, f"s{i % 3}") for i, lang in enumerate(langs)])
    assert {i: r["kept"] for i, r in judged(docs).items()} == {i: i % 10 != 0 for i in range(len(langs))}


def test_distance_is_that_of_the_concentrated_part(spark):
    docs = documents(spark, [(i, prose(i, 200 + i % 50, 900), "en", "a") for i in range(400)])
    rows = judged(docs)
    x = np.array([[rows[i][f"x{k}"] for k in range(4)] for i in range(400)])
    width = np.diag(np.square([0.01, 0.02, 0.02, 0.02]))
    centre, cov = np.median(x, axis=0), None
    for _ in range(20):
        d = np.square(x - centre).sum(axis=1) if cov is None else np.einsum(
            "ij,jk,ik->i", x - centre, np.linalg.inv(cov), x - centre)
        near = x[d <= np.quantile(d, 0.75)]
        centre, cov = near.mean(axis=0), np.cov(near.T, bias=True) + width
    d = np.sqrt(np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(cov), x - centre))
    found = np.array([rows[i]["distance"] for i in range(400)])
    assert np.corrcoef(found, d)[0, 1] > 0.98


def test_fixed_limits(spark):
    many = prose(1, 60, 5000)
    docs = documents(spark, [(1, prose(2, 49), "en", "a"), (2, many, "en", "a"), (3, (many + " ") * 2, "en", "a"),
                             (4, None, None, None)])
    assert {i: r["base_failed"] for i, r in judged(docs).items()} == {1: True, 2: False, 3: True, 4: True}


def test_odd_rows(odd_documents, no_documents):
    left = keep_by_quality(odd_documents)
    assert left.columns == odd_documents.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert ids.count(4) == 2 and not {1, 2, 3, 7, 8, 10} & set(ids)
    assert keep_by_quality(no_documents).collect() == []
    assert _describe(odd_documents.select("text").toArrow().column("text").combine_chunks()).null_count == 0


def test_languages(spark, odd_documents, no_documents):
    names = sorted(LETTERS)
    train = documents(spark, [(i, in_language(names[i % 3], i, 80), names[i % 3] if i % 7 else None, "a")
                              for i in range(300)])
    filters = learn_languages(train)
    new = [(i, in_language(names[i % 3], i, 3 + i % 40), None, "a") for i in range(1000, 1200)]
    # made-up texts that have no letters, no text or letters of no learned language
    odd = [(1, None), (2, ""), (3, "12 !? ..."), (4, "ÀÉ"), (5, "中文中文中文"), (6, "www zzz xyz wxyz zzww"), (7, "a")]
    found = {r["doc_id"]: r["f"] for r in documents(spark, new + [(i, t, None, None) for i, t in odd])
             .select("doc_id", filters.of(F.col("text")).alias("f")).collect()}
    assert np.mean([found[i]["language"] == names[i % 3] for i in range(1000, 1200)]) > 0.98
    assert [found[i]["language"] == "und" for i, _ in odd] == [True, True, True, False, False, False, False]
    assert all(0 <= f["score"] <= 1 for f in found.values())
    kept = in_known_language(documents(spark, new[:9] + [(i, t, None, None) for i, t in odd[:6]]), filters)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(1000, 1009))
    assert in_known_language(no_documents, learn_languages(no_documents)).collect() == []
    assert in_known_language(odd_documents, learn_languages(odd_documents)).columns == odd_documents.columns


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth holds one of a few insults, every fifth is littered with signs."""
    insults = ["dunce", "nitwit", "oaf"]
    rows = []
    for i in range(900):
        words = prose(i, 60 + i % 60, ending="##" if i % 5 == 0 else "").split(" ")
        if i % 4 == 0:
            words[i % 50] = insults[i % 3].title() + "!"
        rows.append((i, " ".join(words), "en", "a"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 5 != 0), "x") for i in range(600)]
                                   + [(1, None, None, "x"), (None, 1, 1, "x"), (5000, 1, 0, "x")],
                                   "doc_id long, toxic int, quality int, text string")
    return documents(spark, rows).cache(), labels.cache()


def held_out(docs, model, label):
    rows = docs.where("doc_id >= 600").select("doc_id", model.of(F.col("text")).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    return np.mean([(r["score"] >= 0.3) == label(r["doc_id"]) for r in rows])


def test_toxicity(labelled, odd_documents):
    docs, labels = labelled
    model = learn_toxicity(docs, labels)
    assert held_out(docs, model, lambda i: i % 4 == 0) > 0.97
    assert len(model.features) < 2000
    again = learn_toxicity(docs.repartition(5), labels)
    assert again.features.tolist() == model.features.tolist() and again.weights.tolist() == model.weights.tolist()
    untaught = learn_toxicity(docs, labels.where("doc_id > 1000000"))
    for m in (model, untaught):
        assert odd_documents.select(m.of(F.col("text")).alias("s")).where("s between 0 and 1").count() == 14


def test_quality_model(labelled, odd_documents):
    docs, labels = labelled
    model = learn_quality(docs, labels)
    assert held_out(docs, model, lambda i: i % 5 != 0) > 0.98
    untaught = learn_quality(docs, labels.where("doc_id > 1000000"))
    for m in (model, untaught):
        assert odd_documents.select(m.of(F.col("text")).alias("s")).where("s between 0 and 1").count() == 14
