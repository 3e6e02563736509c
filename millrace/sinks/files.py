"""File sinks: text lines, key/value shards, Parquet and per-run directories.

Writes go through Spark's output committer, so a job either publishes all of its files or
none; a lost executor only retries its tasks.  Overwriting a path that is also an input
would delete the input before reading it, so every overwrite checks for overlap first.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import session
from millrace.functions.text import format_fields


def _input_roots(df: DataFrame) -> list[str]:
    return [session.file_path(df.sparkSession, f) for f in df.inputFiles()]


def _guard(df: DataFrame, path: str, mode: str) -> None:
    if mode == "overwrite":
        session.refuse_overlap(df.sparkSession, _input_roots(df), path)


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "error") -> str:
    """One text line per row; fails if the path exists unless ``mode`` says otherwise."""
    _guard(df, path, mode)
    c = F.col(line) if isinstance(line, str) else line
    df.select(c.alias("value")).write.mode(mode).text(path)
    return path


def sort_within_shards(df: DataFrame, key: str | Sequence[str], shards: int) -> DataFrame:
    """Hash keys into ``shards`` partitions, each sorted by key; no order across shards."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(shards, *keys).sortWithinPartitions(*keys)


def write_key_value(df: DataFrame, key: str | Sequence[str], value: str | Sequence[str], path: str,
                    shards: int | None = None, mode: str = "error") -> str:
    """``key<TAB>value`` lines, key-sorted in each file.

    ``shards=None`` keeps Spark's partitioning (ranges sorted globally); ``shards=n`` hashes
    every key into exactly one of ``n`` sorted files, like a classic n-reducer job.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [value] if isinstance(value, str) else list(value)
    if shards is None:
        laid = df.orderBy(*keys)
    elif shards == 1:
        laid = df.repartition(1).sortWithinPartitions(*keys)
    else:
        laid = sort_within_shards(df, keys, shards)
    return write_lines(laid, format_fields([*keys, *values], "\t"), path, mode)


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()) -> str:
    """Snappy Parquet.  ``mode="overwrite"`` with ``partition_by`` replaces only the partitions written."""
    _guard(df, path, mode)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    return path


TARGET_FILE_BYTES = 256 * 1024 * 1024


def numbered_slices(df: DataFrame, partition_col: str, slices: dict, place: Column) -> DataFrame:
    """Deal the rows of each partition value over its own number of tasks, one file each.

    ``slices`` gives that number for every value; ``place`` is a hash that spreads the rows and
    is the same when a task is repeated.
    """
    first, total = {}, 0
    for value, n in sorted(slices.items()):
        first[value], total = total, total + n
    if total <= 1:
        return df.repartition(1)
    of_value = F.create_map(*[x for v, n in slices.items() for x in (
        F.lit(v), F.struct(F.lit(first[v]).alias("first"), F.lit(n).alias("n")))])[F.col(partition_col)]
    number = (of_value["first"] + F.pmod(place, of_value["n"])).cast("int")
    return df.withColumn("_slice", number).repartitionById(total, F.col("_slice")).drop("_slice")


def partitioned_layout(df: DataFrame, partition_col: str, total_bytes: int, place: Column | None = None,
                       target_bytes: int = TARGET_FILE_BYTES, sized_by: DataFrame | None = None) -> DataFrame:
    """Lay rows out for a write partitioned by ``partition_col``, in files of about ``target_bytes``.

    Every value gets slices by its own share of the rows, so a value with a third of them gets
    a third of the files.  Rows are dealt by ``place``, by default a hash of the whole row; name
    their place in the input where rows may repeat, or all copies meet in one slice.  The shares
    are counted in ``sized_by`` if ``df`` is costly; it must hold every partition value of ``df``.
    """
    counted = df if sized_by is None else sized_by
    rows = dict(counted.groupBy(partition_col).count().collect())  # one row per partition value
    all_rows = sum(rows.values())
    slices = {v: max(1, -(-total_bytes * n // (all_rows * target_bytes))) for v, n in rows.items()}
    return numbered_slices(df, partition_col, slices, F.xxhash64(*df.columns) if place is None else place)


def place_in_input() -> Column:
    """Hash of a row's file and position, for rows read from Parquet files."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def write_run(df: DataFrame, base: str, at: _dt.datetime | None = None, fmt: str = "parquet") -> str:
    """Write to a new directory named by the run's start time; never overwrite an earlier run."""
    path = f"{base.rstrip('/')}/run_{session.run_stamp(at)}"
    df.write.mode("error").format(fmt).save(path)
    return path
