"""Compaction of small Parquet files into a few large ones.

File counts and sizes come from the file system's metadata (a listing, no data read).  The
number of output files is ``max(1, ceil(bytes / target))``; rows are spread evenly over
them by ``repartition(n)``.  The copy always goes to a new directory that may not overlap
the input, and row counts of input and copy are compared before a copy is published.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import session
from millrace.sinks.files import numbered_slices, place_in_input

DEFAULT_TARGET_BYTES = 200 * 1024 * 1024

REPORT_SCHEMA = ("data_date int, files_before bigint, bytes_before bigint, rows_before bigint, "
                 "files_after bigint, bytes_after bigint, rows_after bigint")


@dataclass(frozen=True)
class CompactionReport:
    data_date: int | None
    files_before: int
    bytes_before: int
    rows_before: int
    files_after: int
    bytes_after: int
    rows_after: int

    def as_row(self) -> tuple:
        return (self.data_date, self.files_before, self.bytes_before, self.rows_before,
                self.files_after, self.bytes_after, self.rows_after)


def select_files(spark: SparkSession, partition_dir: str, prefix: str = "") -> list[session.FileInfo]:
    """Data files directly inside one partition directory whose name starts with ``prefix``.

    Spark lists them, as asking the file system for each of many thousand files takes minutes.
    """
    if not session.exists(spark, partition_dir):
        return []
    found = (spark.read.format("binaryFile").option("pathGlobFilter", session.glob_escape(prefix) + "*")
             .load(partition_dir).select("path", "length").collect())
    folder = session.qualify(spark, partition_dir).rstrip("/")
    return [session.FileInfo(path, size, False) for path, size in found if path.rsplit("/", 1)[0] == folder]


def _file_totals(files: DataFrame) -> dict[int, tuple[int, int]]:
    """Number and total size of each date's files, summed by tasks as there may be very many."""
    totals = files.groupBy("data_date").agg(F.count("*"), F.sum("length")).collect()
    return {date: (n, size) for date, n, size in totals}


def target_files(total_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def compact_files(spark: SparkSession, df: DataFrame, files: Sequence[session.FileInfo], inputs: Sequence[str],
                  dst: str, n_files: int | None = None, target_bytes: int = DEFAULT_TARGET_BYTES,
                  partition_by: Sequence[str] = ()) -> CompactionReport:
    """Rewrite ``df`` (the rows of ``files``) as ``n_files`` files (sized by ``target_bytes``) in ``dst``."""
    session.refuse_overlap(spark, list(inputs), dst)
    bytes_before = sum(f.size for f in files)
    n = n_files or target_files(bytes_before, target_bytes)
    rows_before = df.count()
    laid = df.repartition(n)  # also for one file, or a single task opens all the small ones in turn
    laid.write.mode("error").partitionBy(*partition_by).parquet(dst)
    out = session.data_files(spark, dst)
    rows_after = spark.read.parquet(dst).count()
    if rows_after != rows_before:
        raise RuntimeError(f"row count mismatch in {dst}: {rows_before} in, {rows_after} out")
    return CompactionReport(None, len(files), bytes_before, rows_before, len(out), sum(f.size for f in out), rows_after)


def compact_glob(spark: SparkSession, src: str, dst: str, target_bytes: int = DEFAULT_TARGET_BYTES,
                 one_file: bool = False) -> CompactionReport:
    """Compact the Parquet files matching ``src`` (a folder or glob) into ``dst``."""
    files = [f for f in session.glob_files(spark, src)
             if not f.is_dir and not f.path.rsplit("/", 1)[-1].startswith(("_", "."))]
    df = spark.read.parquet(src)
    return compact_files(spark, df, files, [src.split("*", 1)[0]], dst, 1 if one_file else None, target_bytes)


def compact_to_one_file(spark: SparkSession, src: str, dst: str) -> CompactionReport:
    """Merge the Parquet files matching ``src`` into exactly one file in ``dst``."""
    return compact_glob(spark, src, dst, one_file=True)


def compact_partition(spark: SparkSession, table_root: str, data_date: int, dst: str, prefix: str = "",
                      target_bytes: int = DEFAULT_TARGET_BYTES, one_file: bool = False) -> CompactionReport:
    """Compact the files of one ``data_date=...`` partition whose names start with ``prefix``.

    The partition folder is read as one path with a file-name filter, so selecting files
    costs one listing, and ``data_date`` stays a column of the copy (laid out in the same
    ``data_date=...`` folder below ``dst``).
    """
    root = table_root.rstrip("/")
    part = f"{root}/data_date={data_date}"
    files = select_files(spark, part, prefix)
    if not files:
        raise ValueError(f"no files with prefix {prefix!r} in {part}")
    df = (spark.read.option("basePath", root).option("pathGlobFilter", session.glob_escape(prefix) + "*")
          .parquet(part))
    r = compact_files(spark, df, files, [part], dst, 1 if one_file else None, target_bytes, ["data_date"])
    return CompactionReport(data_date, *r.as_row()[1:])


def compact_all_partitions(spark: SparkSession, table_root: str, dst_root: str,
                           target_bytes: int = DEFAULT_TARGET_BYTES) -> list[CompactionReport]:
    """Compact every ``data_date=...`` partition into ``dst_root``, restartably.

    All pending dates are rewritten by one Spark job into a staging folder, each date into
    its own number of files.  A date's copy is moved into place only when its row count
    equals the input's; the move is one atomic rename of a folder that already holds its
    ``_DONE`` report.  A restarted run skips published dates and redoes any other date from
    scratch in a new staging folder.
    """
    session.refuse_overlap(spark, [table_root], dst_root)
    parts = []
    for d in session.list_dir(spark, table_root):
        name = d.path.rstrip("/").rsplit("/", 1)[-1]
        if d.is_dir and name.startswith("data_date="):
            parts.append(int(name.split("=", 1)[1]))
    reports: list[CompactionReport] = []
    pending = []
    for date in sorted(parts):
        stats = session.read_small_text(spark, f"{dst_root}/data_date={date}/_DONE")
        if stats is not None:
            reports.append(CompactionReport(date, *[int(x) for x in stats.split(",")]))
            continue
        pending.append(date)
    if pending:
        staging = f"{dst_root}/_staging/run_{session.run_stamp()}"
        is_pending = F.col("data_date").isin(pending)
        totals = _file_totals(spark.read.format("binaryFile").load(table_root).where(is_pending))
        counts_n = {d: target_files(totals.get(d, (0, 0))[1], target_bytes) for d in pending}
        df = spark.read.parquet(table_root).where(is_pending)
        laid = numbered_slices(df, "data_date", counts_n, place_in_input())
        laid.write.partitionBy("data_date").parquet(staging)
        before = dict(df.groupBy("data_date").count().collect())
        after = dict(spark.read.parquet(staging).groupBy("data_date").count().collect())
        for date in pending:
            files_before, bytes_before = totals.get(date, (0, 0))
            if before.get(date, 0) != after.get(date, 0):
                raise RuntimeError(f"row count mismatch for data_date={date}: "
                                   f"{before.get(date, 0)} in, {after.get(date, 0)} out")
            staged = f"{staging}/data_date={date}"
            out = session.data_files(spark, staged)
            rep = CompactionReport(date, files_before, bytes_before, before.get(date, 0), len(out),
                                   sum(f.size for f in out), after.get(date, 0))
            # the marker travels with the folder, so a published date is always complete
            session.touch(spark, f"{staged}/_DONE", ",".join(str(x) for x in rep.as_row()[1:]))
            if not session.rename(spark, staged, f"{dst_root}/data_date={date}"):
                raise RuntimeError(f"could not publish data_date={date}")
            reports.append(rep)
        session.delete_own(spark, staging)
    return sorted(reports, key=lambda r: r.data_date)


def report_frame(spark: SparkSession, reports: Sequence[CompactionReport]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in reports], REPORT_SCHEMA)
