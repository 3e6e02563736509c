"""Global dense ranking without a single-partition exchange.

``dense_rank().over(Window.orderBy(v))`` with no partition key moves every row into one
task.  Here the distinct values are cut into value ranges by sampled quantiles, each range
is numbered in parallel with ``row_number`` over ``PARTITION BY bucket``, and a small table
of range sizes (one row per range) supplies each range's starting offset.  The quantile
bounds only affect balance, never the answer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpointed

# Values per range when numbering; a range is sorted inside one task.
TARGET_VALUES_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def _bucket_column(value: str, bounds: list) -> F.Column:
    """Range index of ``value``: the number of bounds not above it (binary search in SQL)."""
    if not bounds:
        return F.lit(0)
    return _case_tree(F.col(value), bounds, 0, len(bounds))


def _case_tree(v: F.Column, bounds: list, lo: int, hi: int) -> F.Column:
    # returns count of bounds[lo:hi] that are <= v, plus lo
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v >= F.lit(bounds[mid]), _case_tree(v, bounds, mid + 1, hi)).otherwise(
        _case_tree(v, bounds, lo, mid))


def dense_rank_values(values: DataFrame, value: str, ascending: bool = True,
                      rank_name: str = "rank",
                      target_per_bucket: int = TARGET_VALUES_PER_BUCKET) -> DataFrame:
    """Number the distinct non-null values of one column 1..n in sort order.

    ``values`` may hold repeats; the result has one row per distinct value:
    ``[rank bigint, value]``.
    """
    distinct = checkpointed(values.select(value).where(F.col(value).isNotNull()).distinct())
    n = distinct.count()
    buckets = max(1, min(MAX_BUCKETS, math.ceil(n / target_per_bucket)))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = sorted(set(distinct.approxQuantile(value, probs, 1.0 / (4 * buckets))))
    else:
        bounds = []
    bucket = _bucket_column(value, bounds)
    if not ascending:
        bucket = F.lit(len(bounds)) - bucket
    order = F.col(value).asc() if ascending else F.col(value).desc()
    tagged = distinct.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: at most MAX_BUCKETS rows, so a single-partition window is tiny.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .select((F.col("_offset") + F.col("_rn")).cast("bigint").alias(rank_name), value)
    )


def rank_distinct(df: DataFrame, col: str) -> DataFrame:
    """``[rank, value]``: distinct non-null values of ``col`` numbered 1..n ascending."""
    return dense_rank_values(df, col).withColumnRenamed(col, "value").select("rank", "value")
