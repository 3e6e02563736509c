"""Shared steps of the jobs: output folders, quarantine tables and reading results back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import session
from millrace.sinks.files import write_parquet


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The caller's folder, or a new run folder for ``job`` in the shared work area."""
    return out_dir or session.new_run_dir(spark, job)


def checked_rows(rows: DataFrame, good: Column, path: str, reason: str | Column) -> DataFrame:
    """Write parsed rows once, apart by whether they are good, and return them as read back.

    Bad rows lie in ``<path>/kind=quarantine`` with ``path``, ``offset``, ``line`` and
    ``reason``; good ones in ``<path>/kind=good`` without the line and reason.  So the input is
    read and parsed a single time, whatever a job does with either part.
    """
    good = F.coalesce(good, F.lit(False))
    reason = F.lit(reason) if isinstance(reason, str) else reason
    marked = rows.withColumns({"line": F.when(~good, F.col("line")), "reason": F.when(~good, reason),
                               "kind": F.when(good, "good").otherwise("quarantine")})
    write_parquet(marked, path, partition_by=["kind"])
    return rows.sparkSession.read.schema(marked.schema).parquet(path)


def good_rows(rows: DataFrame, good: Column, path: str, reason: str | Column) -> DataFrame:
    """The good rows of ``checked_rows``."""
    return checked_rows(rows, good, path, reason).where("kind = 'good'").drop("kind", "line", "reason")


def read_tab_lines(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Read back ``key<TAB>value`` lines written by a job, typed.

    The value never holds a tab, the key may (a fixed-width cut can), so the line is split
    at its last tab.
    """
    key_t, value_t = types
    line = F.col("value")
    return spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_extract(line, "(?s)\\A(.*)\\t[^\\t]*\\z", 1).cast(key_t).alias(names[0]),
        F.regexp_extract(line, "\\t([^\\t]*)\\z", 1).cast(value_t).alias(names[1]),
    )
