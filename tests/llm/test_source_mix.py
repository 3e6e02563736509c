"""Source mixing: targets against step-by-step sharing, and what the sample takes."""

from collections import defaultdict

import pytest
from made_up import documents, prose
from pyspark.sql import functions as F

from millrace.llm.source_mix import (
    mix_sources,
    plain_text_weight,
    repeated_by_mix,
    sampling_key,
    source_targets,
    word_count,
)


def shared_out(sizes, weights, most):
    """Targets by sharing what capped sources leave over, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = {}, float(sum(sizes.values()))
    free = set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_targets(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 3, "é": 400, None: 50}, {"x": 5}, {"a": 0, "b": 7}, {"a": 0}):
        sized = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r["source"]: r["target"] for r in source_targets(sized, (5, 2, 1), 3).collect()}
        assert got == pytest.approx(shared_out(sizes, (5, 2, 1), 3))


def mixed(docs):
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        sampling_key(plain_text_weight(F.col("text")), F.col("doc_id")).alias("key"))
    return mix_sources(sized).collect()


def test_takes_about_the_target_from_each_source(spark):
    docs = documents(spark, [(i, prose(i, 20 + i % 90), "en", "abcd"[min(i % 10, 3)]) for i in range(600)])
    rows = mixed(docs)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
        assert abs(r["copies"] - r["target"] / r["source_size"]) < 1  # whole epochs first
    # documents follow their keys, so the gap is at most half of the longest one
    assert all(abs(taken[s] - target[s]) <= 55 for s in target)
    assert sorted(rows) == sorted(mixed(docs.repartition(7)))


def test_clean_documents_are_taken_first(spark):
    # made-up texts, every other one littered with signs; by its weight, c gives less than a third of them
    docs = documents(spark, [(i, prose(i, 50, ending="#|" if i % 2 else ""), "en", "abccc"[i // 160])
                             for i in range(800)])
    copies = [(r["doc_id"] % 2, r["copies"]) for r in mixed(docs) if r["source"] == "c"]
    clean, littered = (sum(c for odd, c in copies if odd == k) for k in (0, 1))
    assert clean > 1.5 * littered > 0


def test_takes_the_smallest_keys_up_to_the_target(spark):
    # made-up texts, most of them littered with twenty signs a word, so that keys spread over many magnitudes
    docs = documents(spark, [(i, prose(i % 50, 20 + i % 60, ending="#" * 20 if i % 8 else ""), "en", "aaab"[i % 4])
                             for i in range(3000)])
    key = sampling_key(plain_text_weight(F.col("text")), F.col("doc_id")).alias("key")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key)
    rows = mix_sources(sized).collect()
    for source in "ab":
        mine = sorted((r for r in rows if r["source"] == source), key=lambda r: r["key"])
        epochs = mine[0]["target"] // mine[0]["source_size"]
        missing = round(mine[0]["target"] - epochs * mine[0]["source_size"])
        so_far, want = 0, set()
        for r in mine:
            if abs(so_far + r["size"] - missing) >= missing - so_far:
                break
            want.add(r["doc_id"])
            so_far += r["size"]
        assert {r["doc_id"] for r in mine if r["copies"] > epochs} == want
        assert abs(so_far - missing) <= 80
        assert len({r["key"] for r in mine}) == len(mine)


def test_odd_rows(odd_documents, no_documents):
    rows = repeated_by_mix(odd_documents)
    assert rows.columns == odd_documents.columns and rows.count() > 0
    assert repeated_by_mix(no_documents).collect() == []
