"""File effects: compaction, table loads, versioned upserts and stream restarts."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import compaction
from millrace.operators.profiles import merge_states, profile_state, profiles
from millrace.plans import device_jobs
from millrace.sources.warehouse import create_text_table, load_text_files, scan_table
from millrace.streaming import incremental


def _small_device_files(spark, sf001, root):
    rows = spark.read.parquet(f"{sf001}/device_info.parquet").where("data_date <= 20260903")
    rows.repartition(12).write.partitionBy("data_date").parquet(root)
    return rows


def test_compact_partition_keeps_rows_and_schema(spark, sf001, scratch):
    src = scratch + "/src"
    rows = _small_device_files(spark, sf001, src)
    rep = compaction.compact_partition(spark, src, 20260902, scratch + "/dst")
    assert rep.files_before == len(glob.glob(src + "/data_date=20260902/*.parquet"))
    assert rep.files_after == 1 and rep.rows_after == rep.rows_before
    copy = spark.read.parquet(scratch + "/dst")
    assert copy.schema == rows.schema or sorted(copy.columns) == sorted(rows.columns)
    want = rows.where("data_date = 20260902").select(*copy.columns)
    assert copy.exceptAll(want).count() == 0 and want.exceptAll(copy).count() == 0


def test_compaction_refuses_overlapping_destination(spark, sf001, scratch):
    src = scratch + "/src"
    _small_device_files(spark, sf001, src)
    with pytest.raises(ValueError):
        compaction.compact_partition(spark, src, 20260902, src + "/data_date=20260902/out")


def test_compact_all_partitions_restarts(spark, sf001, scratch):
    src, dst = scratch + "/src", scratch + "/dst"
    _small_device_files(spark, sf001, src)
    first = compaction.compact_all_partitions(spark, src, dst)
    assert [r.data_date for r in first] == [20260901, 20260902, 20260903]
    assert all(r.rows_after == r.rows_before and r.files_after == 1 for r in first)
    again = compaction.compact_all_partitions(spark, src, dst)  # everything done: nothing rewritten
    assert again == first


def test_all_tasks_read_for_a_single_file(spark, scratch):
    rows = spark.range(0, 80, 1, 8).withColumn("task", F.spark_partition_id())
    rep = compaction.compact_files(spark, rows, [], [scratch + "/in"], scratch + "/out", 1)
    assert rep.files_after == 1 and rep.rows_after == 80
    assert spark.read.parquet(scratch + "/out").select("task").distinct().count() == 8


def test_partition_files_are_listed_by_spark(spark, scratch, monkeypatch):
    part = scratch + "/t/data_date=20260901"
    spark.range(0, 30, 1, 3).write.parquet(part)
    monkeypatch.setattr(compaction.session, "list_dir", None)  # asks for each file on its own
    files = compaction.select_files(spark, part, "part-0000")
    assert {f.path.rsplit("/", 1)[1]: f.size for f in files} == {
        os.path.basename(f): os.path.getsize(f) for f in glob.glob(part + "/part-*")}
    assert len(compaction.select_files(spark, part, "part-00001")) == 1
    assert compaction.select_files(spark, part, "none") == []
    assert compaction.select_files(spark, scratch + "/t/data_date=20260902") == []


def test_compact_all_partitions_sums_sizes_in_tasks(spark, sf001, scratch, monkeypatch):
    src = scratch + "/src"
    _small_device_files(spark, sf001, src)
    listed, list_dir = [], compaction.session.list_dir
    monkeypatch.setattr(compaction.session, "list_dir", lambda s, path: listed.append(path) or list_dir(s, path))
    for r in compaction.compact_all_partitions(spark, src, scratch + "/dst"):
        files = glob.glob(f"{src}/data_date={r.data_date}/*.parquet")
        assert (r.files_before, r.bytes_before) == (len(files), sum(map(os.path.getsize, files)))
    assert listed == [src]


def test_text_table_loads_append_and_report_files(spark, scratch):
    stage = scratch + "/stage"
    os.makedirs(stage)
    with open(stage + "/a.txt", "w", encoding="utf-8") as f:
        f.write("1\ta\nx\tb\n3\n4\t\\N\n\n")
    table = "loads_" + os.path.basename(scratch).replace("-", "_")
    create_text_table(spark, table, ["k", "v"], scratch + "/table")
    res = load_text_files(spark, stage, table, "\t")
    assert [os.path.basename(f) for f in res.files] == ["a.txt"]
    want = [("1", "a"), ("x", "b"), ("3", None), ("4", None), ("", None)]
    got = [tuple(r) for r in scan_table(spark, table, 2).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    load_text_files(spark, stage, table, "\t")
    assert spark.table(table).count() == 2 * len(want)
    assert os.path.exists(stage + "/a.txt")


def test_profile_merge_is_order_free_and_idempotent(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/device_info.parquet")
    all_at_once = profiles(profile_state(rows))
    days = sorted(r.data_date for r in rows.select("data_date").distinct().collect())
    state = None
    for d in reversed(days[:5]):
        state = merge_states(state, profile_state(rows.where(F.col("data_date") == d)))
    state = merge_states(state, profile_state(rows.where(F.col("data_date") > days[4])))
    state = merge_states(state, profile_state(rows.where(F.col("data_date") == days[2])))  # merged twice
    stepwise = profiles(state)
    assert stepwise.exceptAll(all_at_once).count() == 0 and all_at_once.exceptAll(stepwise).count() == 0


def test_versioned_profile_upsert_skips_a_committed_version(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/device_info.parquet")
    v1 = device_jobs.upsert_profiles(spark, scratch + "/p", rows.where("data_date < 20260910"))
    v2 = device_jobs.upsert_profiles(spark, scratch + "/p", rows.where("data_date >= 20260910"))
    assert (v1, v2) == (1, 2)
    got = device_jobs.read_profiles(spark, scratch + "/p")
    want = profiles(profile_state(rows))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_word_count_stream_survives_restart(spark, sf001, scratch):
    src = scratch + "/in"
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    lines.repartition(6).write.parquet(src)
    out = scratch + "/out"
    q = incremental.word_counts(spark, src, out + "/counts", out + "/ckpt", max_files_per_trigger=2)
    q.awaitTermination()
    # a second start with the same checkpoint finds nothing new and changes nothing
    q = incremental.word_counts(spark, src, out + "/counts", out + "/ckpt", max_files_per_trigger=2)
    q.awaitTermination()
    got = incremental.read_word_counts(spark, out + "/counts")
    from millrace.operators.aggregates import word_count
    want = word_count(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_term_index_stream_in_batches_equals_batch_index(spark, sf001, scratch):
    src = scratch + "/in"
    spark.read.parquet(f"{sf001}/doc_lines.parquet").repartition(5).write.parquet(src)
    out = scratch + "/out"
    for q in incremental.term_index(spark, src, out + "/idx", out + "/ckpt", out + "/bad", max_files_per_trigger=1):
        q.awaitTermination()
    got = incremental.read_term_index(spark, out + "/idx")
    from millrace.plans import doc_jobs
    want = doc_jobs.term_index_job(spark, sf001, scratch + "/batch")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_partition_load_rerun_replaces_days(spark, sf001, scratch):
    target = scratch + "/table"
    first = device_jobs.daily_partition_load(spark, sf001, target)
    before = sorted(map(repr, first.collect()))
    again = device_jobs.daily_partition_load(spark, sf001, target)  # rerun: same table, nothing doubled
    assert sorted(map(repr, again.collect())) == before
    days = glob.glob(target + "/data_date=*")
    assert len(days) == again.select("data_date").distinct().count()


def test_profile_stream_stopped_midway_resumes_without_loss(spark, sf001, scratch, monkeypatch):
    import time
    src = scratch + "/in"
    rows = spark.read.parquet(f"{sf001}/device_info.parquet")
    rows.repartition(6).write.parquet(src)
    out = scratch + "/out"
    monkeypatch.setattr(incremental, "TRIGGER_INTERVAL", "1 second")
    q = incremental.device_profiles(spark, src, out + "/p", out + "/ckpt", max_files_per_trigger=1,
                                    available_now=False)
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()  # stopped part-way through the files
    q = incremental.device_profiles(spark, src, out + "/p", out + "/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = incremental.read_device_profiles(spark, out + "/p")
    want = profiles(profile_state(rows))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
