"""Rewrite a table so that filters on any of several columns read few of its files.

The rows are halved at the median of one column after the other, again and again, until there are
as many parts as files (a k-d tree).  So each file holds a narrow range of every column.  Medians
come from a sample, which affects the sizes of files and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import session

SAMPLE_ROWS = 40_000


def _parts(sample: list, keys: Sequence[Column], kinds: Sequence[str], depth: int, turn: int, first: int) -> Column:
    """Number of the part that a row belongs to, from ``first`` on."""
    if depth == 0 or len(sample) < 2:
        return F.lit(first)
    at = turn % len(keys)
    sample = sorted(sample, key=lambda row: (1, *row[at]) if row[at][0] is not None else (0, row[at][1]))
    value, place = sample[len(sample) // 2][at]
    text = None if value is None else str(value)
    border = F.struct(F.lit(text).cast(kinds[at]).alias("value"), F.lit(place).cast("long").alias("place"))
    half = len(sample) // 2
    return F.when(keys[at] < border, _parts(sample[:half], keys, kinds, depth - 1, turn + 1, first)).otherwise(
        _parts(sample[half:], keys, kinds, depth - 1, turn + 1, first + (1 << depth - 1)))


def clustered(rows: DataFrame, columns: Sequence[str], log_files: int) -> DataFrame:
    """``rows`` in ``2 ** log_files`` partitions, each with a narrow range of every one of ``columns``.

    A value that many rows share may fill several partitions; nulls come first.
    """
    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    # the hash parts rows with equal values
    keys = [F.struct(F.col(c).alias("value"), F.xxhash64(F.lit(c), *rows.columns).alias("place")) for c in columns]
    sample = rows.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).sample(share, seed=7).collect()
    kinds = dict(rows.dtypes)
    part = _parts(sample, keys, [kinds[c] for c in columns], log_files, 0, 0)
    return rows.withColumn("_part", part.cast("int")).repartitionById(1 << log_files, F.col("_part")).drop("_part")


def rewrite_clustered(rows: DataFrame, columns: Sequence[str], path: str, log_files: int = 6) -> DataFrame:
    """Write ``rows`` clustered to ``<path>/current`` and return them with their ``file``.

    The new files are complete and hold as many rows as the input before they take the place of an
    earlier version, which is moved to ``<path>/replaced_<time>``.
    """
    spark, stamp = rows.sparkSession, session.run_stamp()
    new, current = f"{path}/new_{stamp}", f"{path}/current"
    clustered(rows, columns, log_files).write.parquet(new)
    before, after = rows.count(), spark.read.parquet(new).count()
    if before != after:
        raise RuntimeError(f"{before} rows became {after}; the earlier files stay in place")
    if session.exists(spark, current):
        session.rename(spark, current, f"{path}/replaced_{stamp}")
    session.rename(spark, new, current)
    return spark.read.schema(rows.schema).parquet(current).select("*", F.col("_metadata.file_name").alias("file"))
