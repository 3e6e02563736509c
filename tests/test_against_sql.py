"""Each job at sf0.01 against the DuckDB SQL that states its result (order-insensitive)."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from millrace.plans import (
    device_jobs,
    event_jobs,
    order_jobs,
    reading_jobs,
)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    return con


def test_app_pairs_with_small_slices(spark, sf001, duck, monkeypatch):
    monkeypatch.setattr(device_jobs, "PAIR_SLICE", 3)
    df = device_jobs.app_pair_cooccurrence(spark, sf001)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(tuple(r) for r in duck.sql(device_jobs.APP_PAIRS_SQL).fetchall())
    assert got == want


def test_rank_numbers_over_many_ranges(spark, sf001, duck, scratch):
    df = reading_jobs.rank_numbers_job(spark, sf001, scratch + "/out", target_per_bucket=100)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(tuple(r) for r in duck.sql(reading_jobs.NUMBER_RANKS_SQL).fetchall())
    assert got == want


@pytest.mark.parametrize("job,sql", [(event_jobs.event_preceding_step, event_jobs.PRECEDING_EVENTS_SQL),
                                     (order_jobs.supplier_backlog_peaks, order_jobs.BACKLOG_PEAKS_SQL)])
@pytest.mark.parametrize("most_rows", [3, 40])
def test_busy_keys_in_time_slices(spark, sf001, duck, job, sql, most_rows):
    got = Counter(tuple(_norm(r)) for r in job(spark, sf001, most_rows=most_rows).collect())
    assert got == Counter(tuple(_norm(r)) for r in duck.sql(sql).fetchall())


# Repeated keys in the odd tables create ties the profile rule leaves open.
ODD_SKIP = {"device_profile_upsert", "device_profile_stream_upsert"}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for f in os.listdir(odd_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{odd_dir}/{f}')")
    return con
