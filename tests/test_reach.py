"""Estimated reach against exact counts, and sketches stored day by day."""

import os

import duckdb
import pytest

from millrace.plans.reach_jobs import EXACT_REACH_SQL, device_reach_cube, reach_cube, store_sketches


def cube(df):
    rows = df.collect()
    found = {tuple(r)[:3]: r["devices"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW device_info AS SELECT * FROM '{data_dir}/device_info.parquet'")
    exact = {r[:3]: r[3] for r in con.sql(EXACT_REACH_SQL).fetchall()}
    found = cube(device_reach_cube(spark, data_dir))
    if not exact.get((None, None, None)):  # SQL gives a total even of nothing
        exact.pop((None, None, None), None)
    assert found.keys() == exact.keys()
    assert max(abs(found[k] - exact[k]) / exact[k] for k in exact) < 0.05


def test_days_can_be_added_and_loaded_again(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/device_info.parquet")
    store_sketches(spark, scratch + "/days", rows.where("data_date < 20260920"))
    for days in ("data_date >= 20260920", "data_date IN (20260903, 20260925)"):
        store_sketches(spark, scratch + "/days", rows.where(days))
    found, at_once = cube(reach_cube(spark.read.parquet(scratch + "/days"))), cube(device_reach_cube(spark, sf001))
    assert found.keys() == at_once.keys()
    assert all(found[k] == pytest.approx(at_once[k], rel=0.02) for k in found)
