"""Audience jobs over the daily device-profile load: lookalikes, tag prediction, segments.

All three work on device profiles (a device's distinct apps and tags over all its
reports), keyed by the normalized advertising id; rows without a usable id are left out,
since the all-zero id stands for many unrelated devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import session
from millrace.operators.audience import lookalike_scores
from millrace.operators.learning import (
    device_profiles,
    held_out,
    predict_tags,
    segment_devices,
    tag_evidence,
)
from millrace.operators.recommend import recommend
from millrace.plans.device_jobs import device_apps, device_rows, keyed
from millrace.plans.sql_text import device_key as key_sql
from millrace.sources.files import read_table


def most_common_tag(spark: SparkSession, data_dir: str) -> str | None:
    """The interest tag carried by the most devices (ties: the smallest tag)."""
    pairs = keyed(device_rows(spark, data_dir)).select("device_key", F.explode("tags").alias("tag")).distinct()
    top = (pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("devices"))
           .orderBy(F.col("devices").desc(), F.col("tag").asc()).first())
    return top["tag"] if top else None


def tag_audience(spark: SparkSession, data_dir: str, tag: str) -> DataFrame:
    """Distinct keys of devices that carried ``tag`` in any report."""
    rows = keyed(device_rows(spark, data_dir))
    return rows.where(F.array_contains("tags", tag)).select("device_key").distinct()


def device_lookalike_by_apps(spark: SparkSession, data_dir: str, seed_tag: str | None = None,
                             top: int | None = None, seed_ids: DataFrame | None = None) -> DataFrame:
    """Devices outside a seed audience ranked by app-set similarity to that audience.

    The seed audience is ``seed_ids`` when given (a table whose ``device_id`` column holds
    advertising ids in any case or padding), else every device that carried ``seed_tag``
    (by default the tag held by the most devices).  The result lists every other device
    sharing an app with the seeds: ``[device_key, shared_apps, apps, score]``, score being
    the cosine between the device's apps and the seeds' IDF-weighted app profile.  ``top``
    keeps only the best-scored devices, for an expansion of fixed size.
    """
    if seed_ids is not None:
        seeds = keyed(seed_ids.select("device_id")).select("device_key").distinct()
    else:
        tag = seed_tag if seed_tag is not None else most_common_tag(spark, data_dir)
        if tag is None:
            return spark.createDataFrame([], "device_key string, shared_apps bigint, apps bigint, score double")
        seeds = tag_audience(spark, data_dir, tag)
    scored = lookalike_scores(device_apps(spark, data_dir), seeds)
    if top is not None:
        scored = scored.orderBy(F.col("score").desc(), F.col("device_key").asc()).limit(top)
    return scored


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device profiles, checkpointed: the models read them several times and iterate over them."""
    return session.checkpointed(device_profiles(keyed(device_rows(spark, data_dir))))


def tag_from_apps_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the interest tags of every device from its installed apps.

    The model learns from all devices but a fixed hash slice of keys, flagged ``held_out``,
    on which ``tag_model_quality`` can measure it.  Returns one row per device:
    ``[device_key, tags, predicted, held_out]``, with the tags it reports and those predicted.
    """
    profiles = profile_table(spark, data_dir).withColumn("held_out", held_out())
    evidence = tag_evidence(profiles.where(~F.col("held_out")))
    return predict_tags(evidence, profiles).select("device_key", "tags", "predicted", "held_out")


def device_segments_by_tags(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means segments of device profiles: ``[device_key, segment, n_tags, n_apps]``."""
    return segment_devices(profile_table(spark, data_dir), k=k)


def panel_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[panel_id, app, hidden]``: distinct apps of each panel device.

    Of every fifth device with at least five apps, the smallest app is ``hidden``: kept back to
    measure recommendations.
    """
    panel = read_table(spark, data_dir, "device_panel")
    apps = F.array_sort(F.array_distinct(F.filter("app_list", lambda a: a.isNotNull())))
    hides = (F.col("panel_id") % 5 == 0) & (F.size("apps") >= 5)
    return (panel.select("panel_id", apps.alias("apps")).select("panel_id", hides.alias("hides"), F.posexplode("apps"))
            .select("panel_id", F.col("col").alias("app"), (F.col("hides") & (F.col("pos") == 0)).alias("hidden")))


def app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[panel_id, apps]``: the ten apps each panel device is most likely to install next."""
    visible = panel_apps(spark, data_dir).where(~F.col("hidden")).drop("hidden")
    devices = read_table(spark, data_dir, "device_panel").select("panel_id")
    return recommend(visible, devices, "panel_id", "app").withColumnRenamed("items", "apps")


def segment_summary(segments: DataFrame, profiles: DataFrame, top_tags: int = 3) -> DataFrame:
    """Size of each segment and its most frequent tags, for naming the audiences."""
    tagged = segments.join(profiles.select("device_key", F.explode("tags").alias("tag")), "device_key")
    counts = tagged.groupBy("segment", "tag").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.groupBy("segment").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("o"), "tag")), True), 1, top_tags)
        .alias("_top"))
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("devices"))
    return sizes.join(ranked, "segment", "left").select(
        "segment", "devices", F.transform("_top", lambda s: s["tag"]).alias("top_tags"))


def app_campaign_reach(spark: SparkSession, data_dir: str, most_apps: int = 20) -> DataFrame:
    """Apps to advertise in that together reach as many panel devices as possible.

    One after the other, the app on most devices that no earlier choice reaches is taken; the first
    by name among equals.  Only its name and count come back to the driver.
    """
    apps = F.array_distinct(F.filter("app_list", lambda a: a.isNotNull()))
    devices = session.checkpointed(read_table(spark, data_dir, "device_panel").select(apps.alias("apps")).where(F.size("apps") > 0))
    chosen, reached = [], 0
    while len(chosen) < most_apps:
        names = F.array(*[F.lit(app) for _, app, _, _ in chosen]).cast("array<string>")
        best = (devices.where(~F.arrays_overlap("apps", names)).select(F.explode("apps").alias("app"))
                .groupBy("app").count().orderBy(F.desc("count"), "app").first())
        if best is None:
            break
        reached += best["count"]
        chosen.append((len(chosen) + 1, best["app"], best["count"], reached))
    return spark.createDataFrame(chosen, "rank int, app string, new_devices bigint, reached_devices bigint")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating the lookalike result, used by the tests.
# ---------------------------------------------------------------------------

_KEY = key_sql()
_KEYED = f"(SELECT *, {_KEY} AS k FROM device_info WHERE {_KEY} IS NOT NULL)"

LOOKALIKE_SQL = f"""
WITH da AS (SELECT DISTINCT k, unnest(app_list) AS app FROM {_KEYED}),
dt AS (SELECT DISTINCT k, unnest(tags) AS tag FROM {_KEYED}),
seed_tag AS (SELECT tag FROM dt GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1),
seeds AS (SELECT DISTINCT k FROM dt WHERE tag = (SELECT tag FROM seed_tag)),
holders AS (SELECT app, count(*) AS n FROM da GROUP BY app),
seed_holders AS (SELECT app, count(*) AS s FROM da WHERE k IN (SELECT k FROM seeds) GROUP BY app),
totals AS (SELECT (SELECT count(DISTINCT k) FROM da) AS n_all,
                  (SELECT count(DISTINCT k) FROM da WHERE k IN (SELECT k FROM seeds)) AS n_seed),
profile AS (SELECT app, (s / n_seed) * ln(n_all / n) AS weight FROM seed_holders JOIN holders USING (app), totals),
norm AS (SELECT sqrt(sum(weight * weight)) AS len FROM profile)
SELECT k AS device_key, count(weight)::BIGINT AS shared_apps, count(*)::BIGINT AS apps,
       (sum(weight) / (sqrt(count(*)) * any_value(len)))::DOUBLE AS score
FROM da LEFT JOIN profile USING (app), norm
WHERE k NOT IN (SELECT k FROM seeds)
GROUP BY k HAVING count(weight) > 0"""
