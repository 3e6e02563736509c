"""Warehouse tables and remote databases.

* ``create_text_table`` / ``load_text_files`` append delimited text files to a catalog
  table the way a warehouse text-table load does: fields split at every separator with
  empty fields kept, ``\\N`` read as null, missing trailing columns null.
* ``scan_table`` reads a whole catalog table and returns its first columns as text.
* ``read_jdbc`` reads a table or query over JDBC, split into parallel ranges of a numeric
  column so that no single connection pulls the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import session
from millrace.functions.text import split_keep_empty

# Hive text tables write and read SQL NULL as this two-character marker.
NULL_MARKER = "\\N"


def create_text_table(spark: SparkSession, table: str, columns: Sequence[str], location: str) -> None:
    """An empty Parquet-backed catalog table of string columns at ``location`` (if absent)."""
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{location}'")


def text_rows(lines: DataFrame, columns: Sequence[str], sep: str = "\t", col: str = "line") -> DataFrame:
    """Split lines into the table's string columns (every field kept, ``\\N`` is null)."""
    parts = split_keep_empty(col, sep)
    out = []
    for i, name in enumerate(columns):
        v = F.get(parts, i)
        out.append(F.when(v != NULL_MARKER, v).alias(name))
    return lines.select(*out)


@dataclass(frozen=True)
class LoadResult:
    table: str
    files: tuple[str, ...]


def load_text_files(spark: SparkSession, paths: str | Sequence[str], table: str, sep: str = "\t") -> LoadResult:
    """Append the rows of text files to ``table`` and report exactly which files were read.

    The insert is one Spark job: its rows appear together at commit or not at all.  A
    staged-load caller removes the reported files after this returns (and only those), so
    files that arrive during the load are kept for the next one.
    """
    src = spark.read.option("lineSep", "\n").text(list(paths) if not isinstance(paths, str) else paths)
    files = tuple(sorted(session.file_path(spark, f) for f in src.inputFiles()))
    columns = spark.table(table).columns
    if files:
        # read exactly the resolved files, so the removal list matches what was loaded
        exactly = [session.glob_escape(f) for f in files]
        rows = text_rows(spark.read.option("lineSep", "\n").text(exactly).withColumnRenamed("value", "line"),
                         columns, sep)
        rows.write.insertInto(table)
    return LoadResult(table, files)


def load_staged(spark: SparkSession, paths: str | Sequence[str], table: str, sep: str = "\t") -> LoadResult:
    """Load staged cluster files into ``table``.  The staged files are to be removed after
    this returns, and only those in ``LoadResult.files``; the caller that staged them does
    that, since this library never deletes paths it did not create."""
    return load_text_files(spark, paths, table, sep)


def load_local(spark: SparkSession, paths: str | Sequence[str], table: str, sep: str = "\t") -> LoadResult:
    """Load a copy of files readable by every executor into ``table``; sources stay."""
    return load_text_files(spark, paths, table, sep)


def scan_table(spark: SparkSession, table: str, first_columns: int = 2, names: Sequence[str] | None = None) -> DataFrame:
    """Every row of a catalog table, its first ``first_columns`` columns cast to text."""
    df = spark.table(table)
    cols = df.columns[:first_columns]
    names = list(names) if names else [f"c{i + 1}" for i in range(len(cols))]
    return df.select(*[F.col(c).cast("string").alias(n) for c, n in zip(cols, names)])


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              lower_bound: int | None = None, upper_bound: int | None = None,
              **options: str) -> DataFrame:
    """Read a table or query over JDBC; with ``partition_column`` the read is split into
    ``num_partitions`` ranges between the column's bounds (looked up when not given)."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) q"

    def read(**more: str) -> DataFrame:
        # a reader keeps its options, and Spark refuses query and dbtable together
        return spark.read.format("jdbc").options(url=url, **options, **more).load()

    if partition_column is None:
        return read(dbtable=source)
    if lower_bound is None or upper_bound is None:
        bounds = read(query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}").first()
        lower_bound = bounds[0] if lower_bound is None else lower_bound
        upper_bound = bounds[1] if upper_bound is None else upper_bound
        if lower_bound is None:
            lower_bound, upper_bound = 0, 0
    return read(dbtable=source, partitionColumn=partition_column, lowerBound=str(lower_bound),
                upperBound=str(upper_bound), numPartitions=str(num_partitions))
