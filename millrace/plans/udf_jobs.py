"""Device-table jobs written with user row functions (the extension points).

Each user function here is small, plain Python; the same result can be written with
built-in expressions, and the tests check that both agree.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.device import device_key
from millrace.operators.extensions import filter_rows, flat_map_rows, map_rows, reduce_by_key, reduce_groups
from millrace.plans.device_jobs import device_rows
from millrace.plans.sql_text import device_key as key_sql

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _lower_ascii(s):
    return None if s is None else s.translate(_ASCII_LOWER)


def normalize_row(row: dict) -> dict:
    """User row function: normalized device id and operating system."""
    dev = row["device_id"]
    return {
        "device_key": None if dev is None else _lower_ascii(dev.strip(" ")),
        "os_norm": _lower_ascii(row["os"]),
        "data_date": row["data_date"],
    }


def is_busy(event_cnt) -> bool:
    """User predicate: more than 50 events that day."""
    return event_cnt is not None and not pd.isna(event_cnt) and event_cnt > 50


def apps_of(row: dict) -> list[dict]:
    """User row-to-rows function: one row per installed app."""
    apps = row["app_list"]
    if apps is None:
        return []
    return [{"device_id": row["device_id"], "data_date": row["data_date"], "app": a} for a in apps]


def union_tags(a, b):
    """User fold: set union of two tag lists, sorted."""
    return sorted(set(a) | set(b))


def active_streak(pdf: pd.DataFrame) -> pd.DataFrame:
    """User group function: active days and longest run of consecutive calendar days."""
    days = sorted({_dt.datetime.strptime(str(d), "%Y%m%d").date() for d in pdf["data_date"]})
    best = run = 1
    for prev, cur in zip(days, days[1:]):
        run = run + 1 if (cur - prev).days == 1 else 1
        best = max(best, run)
    return pd.DataFrame({"device_key": [pdf["device_key"].iloc[0]], "active_days": [len(days)],
                         "longest_streak": [best]})


def map_rows_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_rows(spark, data_dir).select("device_id", "os", "data_date")
    return map_rows(rows, normalize_row, "device_key string, os_norm string, data_date int")


def filter_rows_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_rows(spark, data_dir).select("device_id", "data_date", "src_file", "event_cnt")
    return filter_rows(rows, is_busy, "event_cnt")


def flat_map_rows_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_rows(spark, data_dir).select("device_id", "data_date", "app_list")
    return flat_map_rows(rows, apps_of, "device_id string, data_date int, app string")


def reduce_by_key_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_rows(spark, data_dir)
    keyed = rows.select(device_key("device_id").alias("device_key"),
                        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"))
    keyed = keyed.where(F.col("device_key").isNotNull())
    # each row's own list as a sorted set, so single-row keys are already normalized
    keyed = keyed.withColumn("tags", F.array_sort(F.array_distinct("tags")))
    return reduce_by_key(keyed, "device_key", "tags", union_tags, "array<string>")


def reduce_groups_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_rows(spark, data_dir)
    # the function needs only the load dates; repeated rows and days collapse before grouping
    days = (rows.select(device_key("device_id").alias("device_key"), "data_date")
            .where(F.col("device_key").isNotNull()).distinct())
    return reduce_groups(days, "device_key", active_streak,
                         "device_key string, active_days bigint, longest_streak int")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

NORMALIZED_IDS_SQL = "SELECT lower(trim(device_id, ' ')) AS device_key, lower(os) AS os_norm, data_date FROM device_info"

BUSY_ROWS_SQL = "SELECT device_id, data_date, src_file, event_cnt FROM device_info WHERE event_cnt > 50"

INSTALLED_APPS_SQL = "SELECT device_id, data_date, unnest(app_list) AS app FROM device_info"

TAG_SETS_SQL = f"""
SELECT k AS device_key, coalesce(list_sort(list_distinct(flatten(list(coalesce(tags, []::VARCHAR[]))))), []::VARCHAR[]) AS tags
FROM (SELECT {key_sql()} AS k, tags FROM device_info) WHERE k IS NOT NULL GROUP BY k"""

ACTIVE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT {key_sql()} AS k, strptime(CAST(data_date AS VARCHAR), '%Y%m%d')::DATE AS day
           FROM device_info WHERE {key_sql()} IS NOT NULL),
g AS (SELECT k, day, day - CAST(row_number() OVER (PARTITION BY k ORDER BY day) AS INTEGER) AS grp FROM d),
runs AS (SELECT k, count(*) AS len FROM g GROUP BY k, grp)
SELECT k AS device_key, (SELECT count(*) FROM d WHERE d.k = runs.k)::BIGINT AS active_days,
       max(len)::INTEGER AS longest_streak FROM runs GROUP BY k"""
