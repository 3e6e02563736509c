"""Operators on small tables built here: relational helpers, sinks, extensions, itemsets."""

import datetime as dt
import decimal
import glob
import itertools
import os

import pytest
from pyspark.sql import functions as F

from millrace.functions.text import distinct_items, field_count, join_list
from millrace.operators import compaction, extensions, itemsets, relational
from millrace.operators.aggregates import row_counts, token_count, vocabulary, word_count
from millrace.operators.joins import lookup_join, two_hop_join
from millrace.operators.parsing import enforce_schema, explode_keyed_list, explode_tokens, parse_fixed_width, parse_pairs
from millrace.operators.ranking import rank_distinct
from millrace.sinks.files import write_key_value, write_lines, write_parquet, write_run
from millrace.sources.files import from_rows, read_delimited, read_json, read_lines, read_records


def test_scores_fixture(spark, scratch):
    path = scratch + "/scores.txt"
    with open(path, "w") as f:
        f.write("a,math,99\na,english,90\na,chinese,60\nb,math,98\nb,english,93\nb,chinese,62\n"
                "c,math,100\nc,english,70\nc,chinese,59\n")
    text = read_delimited(spark, path, ["name", "class", "score"])
    high = relational.filter_numeric_text(text, "score", 90)
    assert sorted(r.score for r in high.collect()) == ["100", "93", "98", "99"]
    typed = read_records(spark, path, "name string, classId string, scores int")
    via_sql = relational.sql_on_views(spark, "SELECT * FROM scores WHERE scores > 90", scores=typed)
    assert via_sql.count() == 4
    tokens = token_count(read_lines(spark, path), "line", ",")
    assert tokens.count() == 15 and tokens.agg(F.sum("n")).first()[0] == 27
    assert rank_distinct(typed, "scores").count() == 9


def test_people_fixture_and_literal_table(spark, scratch):
    path = scratch + "/people.json"
    with open(path, "w") as f:
        f.write('{"name":"Michael"}\n{"name":"Andy", "age":30}\n{"name":"Justin", "age":19}\n')
    people = read_json(spark, path)
    assert sorted(r.name for r in relational.filter_above(people, "age", 18).collect()) == ["Andy", "Justin"]
    lit = from_rows(spark, [(0, 1.0, 3.0), (2, 2.0, 5.0)], "id int, v1 double, v2 double")
    assert [tuple(r) for r in relational.select_columns(lit, "id", "v1").collect()] == [(0, 1.0), (2, 2.0)]
    assert relational.rename_columns(lit, "a", "b", "c").columns == ["a", "b", "c"]
    assert [r.id for r in relational.first_n(relational.sort_by_key(lit, "id", False), 1).collect()] == [2]


def test_unions_keep_and_drop_repeats(spark):
    a = spark.createDataFrame([("x",), ("x ",), ("",)], "line string")
    b = spark.createDataFrame([("x",), ("X",), ("",)], "line string")
    assert relational.union_inputs(a, b).count() == 6
    assert sorted(r.line for r in relational.union_distinct(a, b).collect()) == ["", "X", "x", "x "]
    counts = {r.dataset: r.n_rows for r in row_counts({"a": a, "b": b}).collect()}
    assert counts == {"a": 3, "b": 3}


def test_parsers(spark):
    df = spark.createDataFrame([("ann 80",), ("broken",), ("a b c",)], "line string")
    assert [tuple(r) for r in parse_pairs(df, "line", exact=True).where("_ok").select("key", "value").collect()] \
        == [("ann", "80")]
    assert parse_pairs(df, "line", exact=False).where("_ok").count() == 2
    fw = spark.createDataFrame([("2014010114",), ("20150101-5",), ("2016",), ("20170101 7",)], "line string")
    got = parse_fixed_width(fw, "line", [("year", 0, 4, "string"), ("r", 8, 10, "int")])
    assert [(r.year, r.r) for r in got.where("_ok").collect()] == [("2014", 14), ("2015", -5)]
    kl = spark.createDataFrame([("k|a,,b",), ("nobar",)], "line string")
    assert [tuple(r) for r in explode_keyed_list(kl).collect()] == [("k", "a"), ("k", ""), ("k", "b")]
    recs = spark.createDataFrame([("a", None, 1), ("b", "c", None), ("d", "e", 2)], "name string, c string, s int")
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("name", StringType()), StructField("c", StringType(), False),
                         StructField("s", IntegerType(), False)])
    assert [r._violation for r in enforce_schema(recs, schema).collect()] == ["null c", "null s", None]


def test_joins(spark):
    e = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("e", "e")], "child string, parent string")
    assert sorted(tuple(r) for r in two_hop_join(e).collect()) == [("a", "d"), ("a", "d"), ("e", "e")]
    left = spark.createDataFrame([("mill", "1"), ("forge", "1"), ("kiln", "3")], "name string, id string")
    right = spark.createDataFrame([("1", "north"), ("2", "south")], "id string, label string")
    got = lookup_join(left, right, "id", "id").select("name", "label")
    assert sorted(tuple(r) for r in got.collect()) == [("forge", "north"), ("mill", "north")]


def test_sinks(spark, scratch):
    df = spark.createDataFrame([(f"k{i:02d}", i) for i in range(40)], "k string, v int")
    out = write_key_value(df, "k", "v", scratch + "/kv", shards=4)
    files = sorted(glob.glob(out + "/part-*"))
    keys_seen = []
    for f in files:
        keys = [line.split("\t")[0] for line in open(f).read().splitlines()]
        assert keys == sorted(keys)
        keys_seen += keys
    assert sorted(keys_seen) == sorted(r.k for r in df.collect())
    with pytest.raises(Exception):
        write_lines(df, "k", out)  # an existing run is never overwritten
    p = write_parquet(df, scratch + "/pq")
    again = spark.read.parquet(p)
    with pytest.raises(ValueError):
        write_parquet(again.where("v > 3"), p, mode="overwrite")  # would delete its own input
    at = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    r1, r2 = write_run(df, scratch + "/runs", at), write_run(df, scratch + "/runs", at)
    assert r1 != r2 and os.path.basename(r1).startswith("run_20260102_030405")


def test_compact_glob(spark, scratch):
    df = spark.range(1000).withColumn("s", F.col("id").cast("string"))
    df.repartition(20).write.parquet(scratch + "/small")
    rep = compaction.compact_glob(spark, scratch + "/small", scratch + "/big", target_bytes=10**9)
    assert rep.files_before == 20 and rep.files_after == 1 and rep.rows_after == rep.rows_before == 1000
    rep3 = compaction.compact_glob(spark, scratch + "/small", scratch + "/three", target_bytes=rep.bytes_before // 3 + 1)
    assert rep3.files_after == 3
    one = compaction.compact_to_one_file(spark, scratch + "/small/part-*", scratch + "/one")
    assert one.files_after == 1 and one.rows_after == 1000


def test_extensions_equal_builtins(spark):
    rows = [("A b", [" x", "y"], 3), ("c", None, 60), ("d", [], None), ("e", ["z", "z"], 51)]
    df = spark.createDataFrame(rows, "s string, arr array<string>, n int")
    mapped = extensions.map_rows(df, lambda r: {"s": r["s"].lower(), "n": r["n"]}, "s string, n int")
    assert sorted(tuple(r) for r in mapped.collect()) == sorted(
        tuple(r) for r in df.select(F.lower("s"), "n").collect())
    kept = extensions.filter_rows(df, lambda n: n is not None and n == n and n > 50, "n")
    assert sorted(r.s for r in kept.collect()) == ["c", "e"]
    flat = extensions.flat_map_rows(df, lambda r: [{"s": r["s"], "a": a} for a in (r["arr"] if r["arr"] is not None else [])],
                                    "s string, a string")
    assert flat.count() == df.select(F.explode("arr")).count()
    kv = spark.createDataFrame([("a", 1), ("b", 2), ("a", 5)] * 50, "k string, v bigint").repartition(7)
    red = extensions.reduce_by_key(kv, "k", "v", lambda x, y: x + y, "bigint")
    assert sorted(tuple(r) for r in red.collect()) == [("a", 300), ("b", 100)]


@pytest.mark.parametrize("kind, keys", [
    ("int", [7, None, 2**31 - 1]), ("date", [dt.date(2026, 1, 31), None]), ("double", [0.5, float("nan"), None]),
    ("boolean", [True, False, None]), ("decimal(5,2)", [decimal.Decimal("1.50"), None])])
def test_folded_keys_keep_their_type(spark, kind, keys):
    rows = spark.createDataFrame([(k, i) for i in range(40) for k in keys], f"k {kind}, v long").repartition(4)
    folded = extensions.reduce_by_key(rows, "k", "v", lambda a, b: a + b, "long")
    assert dict(folded.dtypes) == {"k": kind, "v": "bigint"}
    assert sorted((str(k), v) for k, v in folded.collect()) == sorted((str(k), 780) for k in keys)


def test_tokens_one_per_row(spark):
    lines = spark.createDataFrame([(1, "a,,b,a,,"), (2, ""), (3, None)], "n int, line string")
    tokens = lambda **how: [tuple(r) for r in explode_tokens(lines, "line", ",", keep=["n"], **how).collect()]
    assert tokens() == [(1, "a"), (1, ""), (1, "b"), (1, "a"), (2, "")]
    assert tokens(drop_empty=True, name="t") == [(1, "a"), (1, "b"), (1, "a")]


def test_lists_as_text(spark):
    row = spark.createDataFrame([(["b", "a", "b", ""],)], "x array<string>").select(
        field_count("x"), distinct_items("x"), join_list(distinct_items("x"), "-")).first()
    assert tuple(row) == (4, ["b", "a", ""], "b-a-")


def test_frequent_itemsets_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    tx = [sorted({rnd.choice("abcdefg") for _ in range(rnd.randint(0, 5))}) for _ in range(300)]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(tx)], "line_id string, items array<string>")
    got = {tuple(r["items"]): r["support"] for r in itemsets.frequent_itemsets(df, 0.05).collect()}
    want = {}
    for k in range(1, 8):
        for combo in itertools.combinations("abcdefg", k):
            n = sum(1 for t in tx if set(combo) <= set(t))
            if n * 20 >= len(tx):
                want[combo] = n
    assert got == want
    pairs = {(r.item_a, r.item_b): r.support for r in itemsets.frequent_pairs(df, 0.05).collect()}
    assert pairs == {k: v for k, v in want.items() if len(k) == 2}


def test_vocabulary_and_word_count(spark):
    df = spark.createDataFrame([(" a  b ",), ("",)], "line string")
    assert sorted(r.token for r in vocabulary(df).collect()) == ["", "a", "b"]
    assert sorted(tuple(r) for r in word_count(df).collect()) == [("a", 1), ("b", 1)]


def test_reduce_groups_sees_whole_groups_across_batches(spark):
    import pandas as pd
    rows = [("a", i) for i in range(10)] + [("b", 1), (None, 2), (None, 3)] + [("c", i) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)

    def summarize(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "s": [int(pdf["v"].sum())]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted((r.k or "", r.n, r.s) for r in
                     extensions.reduce_groups(df, "k", summarize, "k string, n long, s long").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [("", 2, 5), ("a", 10, 45), ("b", 1, 1), ("c", 7, 21)]
