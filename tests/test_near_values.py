"""Closest earlier rows against all pairs, with crowded numbers and times."""

import datetime as dt
import random

import pytest

from millrace.operators.near_values import closest_earlier

START = dt.datetime(2026, 3, 28)


@pytest.mark.parametrize("most_rows", [None, 100, 15])
def test_closest_earlier_rows(spark, most_rows):
    rng = random.Random(8)
    rows = [(i, START + dt.timedelta(hours=rng.choice([1, 6]) * rng.randrange(200)),
             rng.choice([500, 500, 507, rng.randrange(-60, 700)])) for i in range(500)]
    want = {}
    for i, at, n in rows:
        near = [(-abs(m - n), t, j) for j, t, m in rows
                if (t, j) < (at, i) and at - t <= dt.timedelta(days=2) and abs(m - n) <= 10]
        if near:
            want[i] = max(near)[2]
    table = spark.createDataFrame(rows, "i long, t timestamp_ntz, n long").repartition(5)
    found = closest_earlier(table, "i", "t", "n", 2, 10, most_rows).collect()
    assert len(found) == len(want) and dict(map(tuple, found)) == want
