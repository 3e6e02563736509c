"""How many devices a campaign can reach, from small stored sketches instead of device rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.device import norm_city, os_name
from millrace.plans.common import output_dir
from millrace.plans.device_jobs import device_rows, keyed
from millrace.session import checkpointed
from millrace.sinks.files import write_parquet

DIMENSIONS = ["data_date", "city", "os"]
# 2**14 registers: a standard error of 0.8%, so 5% lie six standard errors off
LOG_REGISTERS = 14


def store_sketches(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Store a sketch of the distinct devices of every day, city and system in ``rows``.

    Days already stored are replaced, so a day may be loaded again.  Unknown cities and systems
    count as ``unknown``.
    """
    known = lambda c: F.coalesce(F.when(c != "", c), F.lit("unknown"))
    cells = (keyed(rows).select("data_date", known(norm_city()).alias("city"), known(os_name()).alias("os"), "device_key")
             .groupBy(*DIMENSIONS).agg(F.hll_sketch_agg("device_key", LOG_REGISTERS).alias("sketch")))
    write_parquet(cells.hint("rebalance", "data_date"), root, mode="overwrite", partition_by=["data_date"])


def reach_cube(sketches: DataFrame) -> DataFrame:
    """``[data_date, city, os, devices]`` for every cell and every total; null means all.

    One dimension after the other is summed up, days first, so every step merges the few sketches
    that the step before left.
    """
    for dimension in DIMENSIONS:
        others = [c for c in DIMENSIONS if c != dimension]
        totals = sketches.groupBy(*others).agg(F.hll_union_agg("sketch").alias("sketch"))
        kind = dict(sketches.dtypes)[dimension]
        sketches = sketches.unionByName(checkpointed(totals.withColumn(dimension, F.lit(None).cast(kind))))
    return sketches.select(*DIMENSIONS, F.hll_sketch_estimate("sketch").cast("double").alias("devices"))


def device_reach_cube(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Distinct devices for each combination of day, city and system, within about 1%, totals included."""
    root = table or output_dir(spark, "device_reach_cube", None)
    store_sketches(spark, root, device_rows(spark, data_dir))
    return reach_cube(spark.read.parquet(root))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating the exact counts, which the tests hold the estimates against.
# ---------------------------------------------------------------------------

EXACT_REACH_SQL = """
SELECT data_date, city, os, count(DISTINCT k)::DOUBLE AS devices FROM (
    SELECT data_date, lower(trim(device_id, ' ')) AS k, coalesce(nullif(lower(trim(city, ' ')), ''), 'unknown') AS city,
           coalesce(nullif(lower(os), ''), 'unknown') AS os FROM device_info)
WHERE k <> '' AND k <> '00000000-0000-0000-0000-000000000000' GROUP BY CUBE (data_date, city, os)"""
