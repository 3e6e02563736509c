"""Projections, filters, sorts, limits and unions: thin wrappers over one Spark call each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import parse_decimal


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names)


def rename_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.toDF(*names)


def sql_on_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name, then run ``sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def filter_numeric_text(df: DataFrame, col: str, above: float) -> DataFrame:
    """Keep rows whose text, read as a decimal number (blanks ignored), exceeds ``above``."""
    return df.where(parse_decimal(col) > F.lit(above))


def filter_above(df: DataFrame, col: str, above: float) -> DataFrame:
    """Keep rows whose value is not null and exceeds ``above``."""
    return df.where(F.col(col) > F.lit(above))


def sort_by_key(df: DataFrame, key: str | Sequence[str], ascending: bool = True) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc() if ascending else F.col(k).desc() for k in keys])


def first_n(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_inputs(*frames: DataFrame) -> DataFrame:
    """All rows of all inputs (``UNION ALL``), matched by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Distinct rows over all inputs (``UNION``)."""
    return union_inputs(*frames).distinct()
