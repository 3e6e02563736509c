"""Erasure from partitioned files: which files change, what stays, and runs that stop half-way."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace import session
from millrace.operators.erasure import erase_rows, read_remaining, replaced_files
from millrace.plans.erasure_jobs import erase_devices

# Made-up devices by day and file.
FILES = {
    (1, "a b"): ["x7f", " X7F ", "y01", None, "y01"],
    (1, "c"): ["y01", "", "7f0"],
    (2, "d%20"): ["x7F"],
    (2, "e"): ["z02", None],
}


@pytest.fixture()
def table(spark, scratch):
    root = os.path.join(scratch, "devices")
    for (day, name), ids in FILES.items():
        add(spark, root, day, name, ids)
    return root


def add(spark, root, day, name, ids):
    tmp = f"{root}-{day}-{name}"
    spark.createDataFrame([(i, [name]) for i in ids], "device_id string, tags array<string>").coalesce(1).write.parquet(tmp)
    os.makedirs(f"{root}/data_date={day}", exist_ok=True)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.rename(f"{tmp}/{part}", f"{root}/data_date={day}/{name}.parquet")


def contents(rows):
    return Counter((r.data_date, r.tags[0], r.device_id) for r in rows.collect())


ALL = Counter((day, name, i) for (day, name), ids in FILES.items() for i in ids)
KEPT = Counter({k: n for k, n in ALL.items() if not (k[2] or "").strip().lower().endswith("7f")})


def test_only_files_with_erased_rows_are_replaced(spark, table):
    assert sorted(map(tuple, erase_devices(spark, table, "7f").collect())) == [(1, 8, 2, 2, 1), (2, 3, 1, 2, 1)]
    assert contents(read_remaining(spark, table)) == KEPT
    old = replaced_files(spark, table)
    assert [f.rsplit("/", 1)[1] for f in old] == ["a b.parquet", "d%20.parquet"]
    for f in old:
        session.delete_own(spark, f)
    assert contents(read_remaining(spark, table)) == KEPT
    assert {(r.rows_erased, r.files_rewritten) for r in erase_devices(spark, table, "7f").collect()} == {(0, 0)}


def test_later_loads_and_erasures(spark, table):
    erase_devices(spark, table, "7f")
    add(spark, table, 3, "f", ["w7f", "z02"])
    assert contents(read_remaining(spark, table)) == KEPT + Counter([(3, "f", "w7f"), (3, "f", "z02")])
    erase_devices(spark, table, "7f")
    erase_devices(spark, table, "01")  # reads a file that the first erasure wrote
    left = Counter({k: n for k, n in KEPT.items() if k[2] != "y01"}) + Counter([(3, "f", "z02")])
    assert contents(read_remaining(spark, table)) == left
    erase_rows(spark, table, F.lit(True), "data_date")
    assert read_remaining(spark, table).count() == 0
    assert erase_devices(spark, table, "7f").count() == 0


def test_an_interrupted_erasure_changes_nothing(spark, table, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(session, "create_once", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_devices(spark, table, "7f")
    assert contents(read_remaining(spark, table)) == ALL and not replaced_files(spark, table)
    session.touch(spark, f"{table}/_erasures/1.json", '{"run": "20')  # a half-written list
    assert contents(read_remaining(spark, table)) == ALL
    assert erase_devices(spark, table, "7f").agg(F.sum("rows_erased")).first()[0] == 3
    assert contents(read_remaining(spark, table)) == KEPT
