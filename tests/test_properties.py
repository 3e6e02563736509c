"""Properties on the small scale tables: results do not depend on partitioning, counts add up, ranks have no gaps."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.functions.text import whitespace_tokens
from millrace.operators.indexing import inverted_index
from millrace.plans import  reading_jobs, text_jobs


def _bag(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture()
def settings(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    saved = {k: spark.conf.get(k) for k in keys}
    yield spark.conf
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_word_counts_add_up_to_the_token_total(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    total = lines.select(F.sum(F.size(whitespace_tokens("line")))).first()[0]
    counts = text_jobs.word_count_job(spark, sf001)
    assert counts.agg(F.sum("n")).first()[0] == total
    assert counts.where(F.col("n") <= 0).count() == 0


def test_ranks_are_exactly_one_to_n(spark, sf001):
    rows = sorted((r.rank, r.value) for r in reading_jobs.rank_numbers_job(spark, sf001).collect())
    assert [r for r, _ in rows] == list(range(1, len(rows) + 1))
    values = [v for _, v in rows]
    assert values == sorted(set(values))


def test_inverting_twice_restores_the_pairs(spark):
    # made-up keyed lists: a repeated item in one list, an empty item, an id on two rows
    rows = [("k1", ["a", "b", "a"]), ("k2", ["b", ""]), ("k1", ["c"]), ("k3", [""])]
    df = spark.createDataFrame(rows, "id string, items array<string>")
    index = inverted_index(df)
    back = index.select(F.explode(F.split("ids", ",")).alias("id"), "item")
    assert _bag(back.select("id", "item")) == Counter((i, x) for i, items in rows for x in items)


def test_bucketed_postings_split_each_list_without_losing_ids(spark, sf001):
    from millrace.operators.indexing import term_index
    from millrace.operators.parsing import doc_text_lines
    lines = doc_text_lines(spark.read.parquet(f"{sf001}/doc_lines.parquet")).where("_ok")
    whole = {r.term: Counter(r.docs.split(" ")) for r in term_index(lines).collect()}
    parts = {}
    for r in term_index(lines, buckets=4).collect():
        assert 0 <= r.bucket < 4
        ids = r.docs.split(" ")
        assert ids == sorted(ids)
        parts.setdefault(r.term, Counter()).update(ids)
    assert parts == whole
    assert max(len(v) for v in parts.values()) > 1
