"""Table versions compared and patched, clustered files, and apps chosen for their reach."""

import itertools

import pytest
from pyspark.sql import functions as F

from millrace.operators import clustering
from millrace.operators.versions import differences, patched, written_patch
from millrace.plans.audience_jobs import app_campaign_reach
from millrace.plans.load_jobs import device_clustered_files

NAN = float("nan")


def test_every_kind_of_difference(spark, scratch):
    old = [(i, "a", float(i), None) for i in range(50)] + [(60, None, NAN, "x"), (61, "x", None, None), (62, "b", 0.5, "c")]
    new = [r for r in old if r[0] not in (7, 61, 62)] + [(61, None, None, "x"), (62, "b", NAN, None), (-5, None, None, None)]
    schema = "k long, a string, b double, c string"
    old, new = (spark.createDataFrame(rows, schema).repartition(3) for rows in (old, new))
    want = {(7, "removed", ()), (61, "changed", ("a", "c")), (62, "changed", ("b", "c")), (-5, "added", ())}
    patch = written_patch(old, new.select("c", "k", "a", "b"), "k", scratch + "/patch")
    assert {(r["k"], r["change"], tuple(r["changed_columns"])) for r in patch.collect()} == want
    assert sorted(map(str, patched(old, patch, "k").collect())) == sorted(map(str, new.collect()))
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = differences(new, old, "k").collect()
    assert {(r["k"], swapped[r["change"]], tuple(r["changed_columns"])) for r in back} == want
    assert differences(old, old, "k").isEmpty() and differences(old.limit(0), old, "k").count() == 53


def test_a_patch_that_fails_is_not_returned(spark, scratch):
    repeated = spark.createDataFrame([(1, "a"), (1, "b")], "k int, a string")
    with pytest.raises(RuntimeError, match="repeated"):
        written_patch(repeated.where("a = 'a'"), repeated, "k", scratch + "/patch")


def test_filters_read_few_files(spark, data_root, scratch):
    table = device_clustered_files(spark, f"{data_root}/sf0.1", scratch)
    given = spark.read.parquet(f"{data_root}/sf0.1/device_info.parquet")
    rows = table.drop("file")
    assert rows.columns == given.columns
    same = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    assert same(rows) == same(given)
    sizes = [n for _, n in table.groupBy("file").count().collect()]
    assert len(sizes) == 64 and max(sizes) <= 2 * sum(sizes) / 64
    for column in ("device_id", "city", "last_seen"):
        ranges = table.groupBy("file").agg(F.min(column).alias("least"), F.max(column).alias("most"))
        values = table.where(F.col(column).isNotNull()).groupBy(column).count()
        read = values.join(F.broadcast(ranges), F.col(column).between(F.col("least"), F.col("most")))
        mean = read.agg(F.sum("count")).first()[0] / values.agg(F.sum("count")).first()[0]
        assert mean <= 36


def test_earlier_files_stay_until_the_new_ones_are_complete(spark, scratch, monkeypatch):
    rows = spark.range(1000).select("id", (F.col("id") % 7).cast("string").alias("s"))
    clustering.rewrite_clustered(rows, ["id", "s"], scratch, 2)
    with monkeypatch.context() as m:
        m.setattr(clustering, "clustered", lambda rows, *_: rows.limit(5))
        with pytest.raises(RuntimeError, match="stay in place"):
            clustering.rewrite_clustered(rows, ["id", "s"], scratch, 2)
    assert spark.read.parquet(scratch + "/current").count() == 1000
    again = clustering.rewrite_clustered(rows.where("id < 10"), ["id", "s"], scratch, 2)
    assert again.count() == 10 and again.columns == ["id", "s", "file"]
    assert clustering.rewrite_clustered(rows.limit(0), ["id", "s"], scratch, 2).count() == 0


def plain_reach(lists):
    left, found = [set(apps or ()) - {None} for apps in lists], []
    for rank in range(1, 21):
        counts = {app: sum(app in own for own in left) for app in set(itertools.chain(*left))}
        if not counts:
            break
        app = min(counts, key=lambda a: (-counts[a], a))
        found.append((rank, app, counts[app], counts[app] + (found[-1][3] if found else 0)))
        left = [own for own in left if app not in own]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_apps_chosen_one_after_the_other(spark, data_root, scratch, folder):
    path = f"{data_root}/{folder}" if folder else scratch
    if not folder:  # made-up lists: ties, repeats, nulls, and fewer apps than asked for
        lists = [["b", "a"], ["a", "a"], ["b"], ["c", None], None, [], [None], ["é"]]
        spark.createDataFrame(list(enumerate(lists)), "panel_id long, app_list array<string>").write.parquet(
            f"{scratch}/device_panel.parquet")
    lists = [r[0] for r in spark.read.parquet(f"{path}/device_panel.parquet").select("app_list").collect()]
    assert [tuple(r) for r in app_campaign_reach(spark, path).collect()] == plain_reach(lists)
