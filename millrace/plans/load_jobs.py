"""Jobs over the daily device loads as they come in: column profiles and attribute history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.device import os_name
from millrace.operators.clustering import rewrite_clustered
from millrace.plans.common import output_dir
from millrace.plans.device_jobs import device_rows, keyed
from millrace.plans.sql_text import device_key as key_sql
from millrace.sinks.buckets import BucketTable, buckets_for
from millrace.sources.files import read_table

ATTRIBUTES = ["os", "os_version", "brand", "model", "city"]
HISTORY_COLUMNS = ["device_key", *ATTRIBUTES, "valid_from", "valid_to"]


def daily_load_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, empty values and distinct values of every column of every daily load.

    Each row becomes one ``(column, value)`` entry per column in a single scan; equal entries of
    a day are combined in every task before they are shuffled.
    """
    rows = read_table(spark, data_dir, "device_info")

    def entry(name: str, kind: str) -> F.Column:
        value = F.col(name)
        if kind.startswith("array"):
            text, empty = F.to_json(value, {"ignoreNullFields": "false"}), F.size(value) == 0
        else:
            text, empty = value.cast("string"), (F.trim(value) == "") if kind == "string" else F.lit(False)
        return F.struct(F.lit(name).alias("column_name"), text.alias("value"),
                        (value.isNotNull() & empty).alias("empty"))

    entries = F.array(*[entry(n, t) for n, t in rows.dtypes if n != "data_date"])
    values = (rows.select("data_date", F.explode(entries).alias("e")).select("data_date", "e.*")
              .groupBy("data_date", "column_name", "value", "empty").agg(F.count(F.lit(1)).alias("n")))
    rows_if = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
    return values.groupBy("data_date", "column_name").agg(
        F.sum("n").alias("n_rows"), rows_if(F.col("value").isNull()).alias("n_null"),
        rows_if(F.col("empty")).alias("n_empty"), F.count("value").alias("n_distinct"))


def merge_history(history: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge raw device rows of one or more load days into a history of attribute versions.

    ``history`` has ``HISTORY_COLUMNS``.  Every version counts as a report on its first day, so
    a day merged before finds its own attributes in force and changes nothing.  New days are to
    be merged in order of their dates.
    """
    report = F.struct("last_seen", "src_file", *ATTRIBUTES)
    events = (keyed(rows).withColumn("os", os_name("os")).groupBy("device_key", F.col("data_date").alias("day"))
              .agg(F.max(report).alias("r")).select("device_key", "day", F.lit(1).alias("new"),
                                                    F.struct(*[f"r.{c}" for c in ATTRIBUTES]).alias("now")))
    if history is not None:
        events = events.unionByName(history.select("device_key", F.col("valid_from").alias("day"), F.lit(0).alias("new"),
                                                   F.struct(*ATTRIBUTES).alias("now")))
        events = events.groupBy("device_key", "day").agg(F.max_by("now", "new").alias("now"))
    by_day = Window.partitionBy("device_key").orderBy("day")
    changed = events.withColumns({"before": F.lag("now").over(by_day), "nth": F.row_number().over(by_day)}).where(
        (F.col("nth") == 1) | ~F.col("now").eqNullSafe(F.col("before")))
    return changed.select("device_key", "now.*", F.col("day").alias("valid_from"),
                          F.lead("day").over(by_day).alias("valid_to"))


def device_profile_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Keep a stored table of every device's attribute versions and return it.

    A new table starts from all loads but the newest, which is then merged like any later one.
    An existing table is merged with all loads, as several may have come since the last run.
    """
    stored = BucketTable(spark, table or output_dir(spark, "device_profile_history", None), "device_key",
                         buckets_for(spark, f"{data_dir}/device_info.parquet"))
    rows = keyed(device_rows(spark, data_dir)).select("device_key", "device_id", *ATTRIBUTES, "last_seen", "src_file",
                                                      "data_date")
    if stored.state() is None:
        newest = F.lit(rows.agg(F.max("data_date")).first()[0])
        stored.merge(rows.where(F.col("data_date") < newest), merge_history)
        rows = rows.where(F.col("data_date") == newest)
    stored.merge(rows, merge_history)
    return stored.read().select(*HISTORY_COLUMNS)


def device_clustered_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the device table as 64 files, of which a filter on device, city or time reads few."""
    out = output_dir(spark, "device_clustered_files", out_dir)
    return rewrite_clustered(device_rows(spark, data_dir), ["device_id", "city", "last_seen"], out)


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

_TEXT_COLUMNS = ["device_id", "os", "os_version", "brand", "model", "city", "ip", "user_agent", "src_file"]
_OTHER_COLUMNS = {"app_list": "len(app_list) = 0", "tags": "len(tags) = 0", "event_cnt": "false", "first_seen": "false",
                  "last_seen": "false"}

COLUMN_PROFILES_SQL = " UNION ALL ".join(f"""
SELECT data_date, '{c}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER ({c} IS NULL)::BIGINT AS n_null,
       count(*) FILTER ({empty})::BIGINT AS n_empty, count(DISTINCT {c})::BIGINT AS n_distinct
FROM device_info GROUP BY data_date""" for c, empty in ({c: f"trim({c}, ' ') = ''" for c in _TEXT_COLUMNS}
                                                        | _OTHER_COLUMNS).items())

ATTRIBUTE_VERSIONS_SQL = f"""
WITH r AS (SELECT {key_sql()} AS device_key, lower(os) AS os, os_version, brand, model, city, data_date, last_seen, src_file
           FROM device_info),
d AS (SELECT * FROM r WHERE device_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY device_key, data_date
      ORDER BY last_seen DESC, src_file DESC, os DESC NULLS LAST, os_version DESC NULLS LAST, brand DESC NULLS LAST,
               model DESC NULLS LAST, city DESC NULLS LAST) = 1),
v AS (SELECT *, row(os, os_version, brand, model, city)::VARCHAR AS a FROM d),
s AS (SELECT * FROM v QUALIFY lag(a) OVER (PARTITION BY device_key ORDER BY data_date) IS DISTINCT FROM a)
SELECT device_key, os, os_version, brand, model, city, data_date AS valid_from,
       lead(data_date) OVER (PARTITION BY device_key ORDER BY data_date) AS valid_to FROM s"""
