"""Keyed tables in buckets: what an upsert rewrites, keeps and leaves behind when interrupted."""

import pytest
from pyspark.sql import functions as F

from millrace import session
from millrace.plans import device_jobs
from millrace.sinks import buckets
from millrace.sinks.buckets import BucketTable


def newer(old, new):
    rows = new if old is None else old.unionByName(new)
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def pairs(table):
    return dict(map(tuple, table.read().collect()))


def test_only_touched_buckets_are_rewritten(spark, scratch):
    table = BucketTable(spark, scratch + "/t", "k", buckets=20)
    assert table.read() is None
    table.merge(spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("v")), newer)
    before = table.state()["files"]
    batch = spark.createDataFrame([(3, 5), (400, 0), (7000, 2)], "k long, v int")
    assert table.merge(batch, newer) == 2
    after = table.state()["files"]
    touched = {str(b) for b in table.touched(batch)}
    assert len(before) == 20 and 1 <= len(touched) <= 3
    assert {b for b in after if after[b] != before[b]} == touched
    assert pairs(table) == {k: 1 for k in range(500)} | {3: 5, 7000: 2}
    table.merge(batch, newer)  # merged again
    assert pairs(table) == {k: 1 for k in range(500)} | {3: 5, 7000: 2}
    assert {r["k"] for r in table.read([1, 2]).collect()} < set(range(500)) | {7000}


def test_an_interrupted_upsert_changes_nothing(spark, scratch, monkeypatch):
    table = BucketTable(spark, scratch + "/t", "k", buckets=4)
    batch = spark.createDataFrame([(1, 1), (2, 1), (None, 1)], "k long, v int")
    table.merge(batch, newer)
    with monkeypatch.context() as m:
        m.setattr(session, "create_once", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(batch.withColumn("v", F.lit(9)), newer)
    session.touch(spark, scratch + "/t/versions/2.json", '{"version": 2, "buck')  # a half-written list
    assert pairs(table) == {1: 1, 2: 1, None: 1}
    assert table.merge(batch.withColumn("v", F.lit(3)), newer) == 3
    assert pairs(table) == {1: 3, 2: 3, None: 3}


def test_two_writers_cannot_both_succeed(spark, scratch, monkeypatch):
    table = BucketTable(spark, scratch + "/t", "k")
    batch = spark.createDataFrame([(1, 1)], "k long, v int")
    table.merge(batch, newer)
    monkeypatch.setattr(BucketTable, "_numbers", lambda self: [])  # as if both had started from an empty table
    with pytest.raises(Exception, match="exist"):
        table.replace(batch)


def test_buckets_double_when_they_are_full(spark, scratch, monkeypatch):
    table = BucketTable(spark, scratch + "/t", "k", buckets=2)
    rows = spark.range(3000).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    table.merge(rows, newer)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1000)
    table.merge(rows.where("k < 3").withColumn("v", F.lit(2)), newer)
    assert table.state()["buckets"] >= 8
    assert pairs(table) == {k: 2 if k < 3 else 1 for k in range(3000)}


def test_a_few_devices_touch_a_few_buckets(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/device_info.parquet")
    device_jobs.upsert_profiles(spark, scratch + "/p", rows.where("data_date < 20260930"), buckets=50)
    table = device_jobs.profile_table(spark, scratch + "/p")
    before = table.state()["files"]
    few = rows.where("data_date = 20260930").where("device_id IS NOT NULL").orderBy("device_id").limit(30)
    device_jobs.upsert_profiles(spark, scratch + "/p", few)
    after = table.state()["files"]
    assert 0 < sum(after[b] != before.get(b) for b in after) < 30
    merged = device_jobs.read_profiles(spark, scratch + "/p")
    device_jobs.upsert_profiles(spark, scratch + "/once", rows.where("data_date < 20260930").unionByName(few))
    at_once = device_jobs.read_profiles(spark, scratch + "/once")
    assert merged.exceptAll(at_once).isEmpty() and at_once.exceptAll(merged).isEmpty()
