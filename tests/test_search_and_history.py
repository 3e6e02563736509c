"""Relevance search, app recommendations and the stored attribute history."""

import datetime as dt
import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from test_audience import DEVICE_SCHEMA

from millrace.operators import recommend
from millrace.plans import audience_jobs, device_jobs, load_jobs, search_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_scores(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    want = {(i, r): s for i, r, _, s in con.sql(search_jobs.BEST_MATCHES_SQL).fetchall()}
    rows = search_jobs.document_search(spark, path).collect()
    # copies of a document have equal scores, so only the scores of the ranks are fixed
    assert {(r["item_id"], r["rank"]): r["score"] for r in rows} == pytest.approx(want)
    assert len({(r["item_id"], r["doc_id"]) for r in rows}) == len(rows)


def test_recommendations_find_hidden_apps(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    apps = audience_jobs.panel_apps(spark, path).cache()
    shown = apps.where(~F.col("hidden")).groupBy("panel_id").agg(F.collect_set("app").alias("own"))
    lists = {r["panel_id"]: r["apps"] for r in audience_jobs.app_recommendations(spark, path).collect()}
    own = {r["panel_id"]: set(r["own"]) for r in shown.collect()}
    common = [r["app"] for r in apps.where(~F.col("hidden")).groupBy("app").count().orderBy(F.desc("count"), "app").collect()]
    for panel, found in lists.items():
        assert len(set(found)) == len(found) == min(10, len(common) - len(own.get(panel, ())))
        assert not set(found) & own.get(panel, set()) and set(found) <= set(common)
    hidden = {r["panel_id"]: r["app"] for r in apps.where("hidden").collect()}
    hits = sum(app in lists[p] for p, app in hidden.items())
    plain = sum(app in [a for a in common if a not in own.get(p, ())][:10] for p, app in hidden.items())
    assert len(hidden) >= 100 and hits >= 2 * plain


def test_recommendations_count_every_pair_with_a_common_owner(spark, monkeypatch):
    # made-up owners of 30 of 250 items each, so most items share owners with far more than 100 others
    monkeypatch.setattr(recommend, "OWNED_BLOCK", 700, raising=False)
    monkeypatch.setattr(recommend, "CLOSE_BLOCK", 9000, raising=False)
    rng = random.Random(5)
    own = {k: set(rng.sample([f"i{i}" for i in range(250)], 30)) for k in range(60)}
    n = Counter(i for items in own.values() for i in items)
    both = Counter((a, b) for items in own.values() for a in items for b in items if a != b)

    def score(k, b):
        return sum(both[a, b] / (n[a] * n[b]) ** 0.5 * both[a, b] / (both[a, b] + 2) for a in own[k])

    owned = spark.createDataFrame([(k, i) for k, items in own.items() for i in items], "k long, i string")
    found = recommend.recommend(owned, owned.select("k").distinct(), "k", "i").collect()
    assert len(found) == len(own)
    for k, items in found:
        want = sorted((score(k, b) for b in n if b not in own[k]), reverse=True)[:10]
        assert not set(items) & own[k] and [score(k, b) for b in items] == pytest.approx(want)


def test_every_block_of_recommendations_gets_one_row_per_item_and_key(spark, monkeypatch, scratch):
    # made-up owners: all pairs of 60 items have a common owner
    plain = recommend._best_of_block

    def counted(owned, close, best):
        with open(os.path.join(scratch, f"{os.getpid()}-{len(os.listdir(scratch))}"), "w") as out:
            out.write(f"{len(owned)} {len(close)}")
        return plain(owned, close, best)

    monkeypatch.setattr(recommend, "_best_of_block", counted)
    owned = spark.range(200).select(F.col("id").alias("k"), F.explode(F.sequence(F.lit(0), F.lit(59))).alias("n"))
    owned = owned.where("(k + n) % 3 > 0").select("k", F.concat(F.lit("i"), "n").alias("i"))
    assert recommend.recommend(owned, owned.select("k").distinct(), "k", "i").count() == 200
    sizes = [tuple(map(int, open(os.path.join(scratch, f)).read().split())) for f in os.listdir(scratch)]
    assert sizes and all(keys <= 200 and items <= 60 for keys, items in sizes)


def test_history_merged_by_day_and_merged_again(spark, scratch):
    # made-up loads: a changed city, a day without a report, a report twice a day, an unusable id
    days = {1: [("A", "oslo", 9)], 2: [("A", "OSLO", 9), ("b", None, 9)], 3: [("a ", "bern", 8), ("a", "oslo", 9)],
            4: [("b", "bern", 9), (None, "x", 9)], 5: [("a", "bern", 9), ("b", None, 9)]}

    def load(*which):
        rows = []
        for d in which:
            for device, city, hour in days[d]:
                seen = dt.datetime(2026, 9, d, hour)
                rows.append((device, "IOS", "1", None, "m", city, None, None, None, 1, seen, seen, None, "f", 20260900 + d))
        return spark.createDataFrame(rows, DEVICE_SCHEMA)

    def plain(history):
        return sorted((r["device_key"], r["city"] or "", r["valid_from"] % 100, (r["valid_to"] or 0) % 100)
                      for r in history.collect())

    want = [("a", "OSLO", 2, 3), ("a", "bern", 5, 0), ("a", "oslo", 1, 2), ("a", "oslo", 3, 5), ("b", "", 2, 4),
            ("b", "", 5, 0), ("b", "bern", 4, 5)]
    assert plain(load_jobs.merge_history(None, load(1, 2, 3, 4, 5))) == want
    history = None
    for day in days:
        history = load_jobs.merge_history(history, load(day)).cache()
    assert plain(history) == want
    for day in days:
        assert plain(load_jobs.merge_history(history, load(day))) == want


@pytest.mark.parametrize("job", [load_jobs.device_profile_history, device_jobs.device_profile_upsert])
def test_all_loads_since_the_last_run_are_merged(spark, sf001, scratch, job):
    rows = spark.read.parquet(f"{sf001}/device_info.parquet")
    for last in (20260910, 20260912):
        rows.where(F.col("data_date") <= last).write.parquet(f"{scratch}/{last}/device_info.parquet")
    job(spark, f"{scratch}/20260910", f"{scratch}/table")
    got = job(spark, f"{scratch}/20260912", f"{scratch}/table")
    want = job(spark, f"{scratch}/20260912", f"{scratch}/new")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
