"""Visits over a stream that brings late and repeated events and is stopped on the way."""

import datetime as dt
import random

import pytest

from millrace.streaming import visits

START = dt.datetime(2026, 1, 1)


def plain_visits(events):
    """Visits by walking over each user's events in order."""
    found = {}
    for user, ts, event_id, kind in sorted(set(events), key=lambda e: (e[0], e[1])):
        runs = found.setdefault(user, [])
        if not runs or ts - runs[-1][-1][0] > dt.timedelta(hours=6):
            runs.append([])
        runs[-1].append((ts, event_id, kind))
    return sorted((user, run[0][0], run[-1][0], len({e for _, e, _ in run}), sorted({k for _, _, k in run if k}))
                  for user, runs in found.items() for run in runs)


def arrivals():
    """Made-up deliveries of events: mostly in order, some days late, some delivered twice."""
    rng = random.Random(4)
    events = [(rng.choice([1, 1, 1, 2, 3]), START + dt.timedelta(minutes=rng.randrange(8 * 24 * 60)), i // 2,
               rng.choice(["view", "buy", None])) for i in range(160)]
    events += [(4, START + dt.timedelta(hours=h), 900 + h, "edge") for h in (0, 6, 12, 19)]  # exactly the pause, and more
    events.sort(key=lambda e: e[1] + dt.timedelta(days=rng.choice([0, 0, 0, 0, 3])))
    parts = [events[i:i + 33] for i in range(0, len(events), 33)]
    return [part + parts[max(0, i - 1)][:5] for i, part in enumerate(parts)]


def test_stopped_stream_goes_on_without_lost_or_doubled_events(spark, scratch, monkeypatch):
    schema = "user_id long, ts timestamp_ntz, event_id long, event_type string"
    source, table = scratch + "/in", scratch + "/out"

    def run():
        visits.user_visits(spark, source, table, scratch + "/checkpoint").awaitTermination()

    seen, late = [], []
    for n, part in enumerate(arrivals()):
        nothing = [(None, START, 5, "view"), (1, None, 5, "view")]
        spark.createDataFrame(part + nothing, schema).repartition(2).write.mode("append").parquet(source)
        if n in (1, 3):  # stopped once the events are stored, and once before that
            with monkeypatch.context() as m:
                m.setattr(visits, "visits" if n == 1 else "_with_events", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="ZeroDivision"):
                    run()
        run()
        if seen:
            limit = max(ts for _, ts, *_ in seen) - dt.timedelta(days=1)
            late += [(n, e) for e in sorted(set(part), key=str) if e[1] < limit]
        seen += part
        got = sorted(tuple(r) for r in visits.read_visits(spark, table).collect())
        assert got == plain_visits(seen)
    listed = [(r["batch"], (r["user_id"], r["ts"], r["event_id"], r["event_type"]))
              for r in visits.read_late_events(spark, table).collect()]
    assert sorted(listed, key=str) == sorted(late, key=str) and late
