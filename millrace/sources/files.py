"""File sources: text lines, delimited text, typed records, JSON lines and Parquet.

Every reader returns a lazy DataFrame; Spark splits files into scan partitions, prunes
columns and pushes filters into Parquet scans.  Delimited text is read with the text
source and split with ``split_fields`` rather than the CSV reader, because CSV parsing
honours quotes, turns ``""`` into null and skips blank lines, which changes the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.text import field_at, parse_int, split_fields


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw-text table with columns ``path``, ``offset`` and ``line``."""
    return read_table(spark, data_dir, name).select("path", "offset", "line")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the given files, directories or globs: ``[line]``."""
    return spark.read.text(_paths(paths)).withColumnRenamed("value", "line")


def delimited(df: DataFrame, names: Sequence[str], sep: str = ",", col: str = "line",
              keep: Sequence[str] = ()) -> DataFrame:
    """Split a text column into positional string columns (missing fields are null)."""
    parts = split_fields(col, sep)
    return df.select(*keep, *[field_at(parts, i).alias(n) for i, n in enumerate(names)])


def read_delimited(spark: SparkSession, paths: str | Sequence[str], names: Sequence[str],
                   sep: str = ",") -> DataFrame:
    """Positional string columns from unquoted delimited text."""
    return delimited(read_lines(spark, paths), names, sep)


def read_records(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
                 sep: str = ",", on_bad: str = "fail") -> DataFrame:
    """Typed records from delimited text; integer fields are trimmed and checked.

    A line is bad when a field that is no text is missing or not of its type.  ``on_bad`` is ``"fail"`` (raise on the first bad field), ``"drop"`` or ``"null"``.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    df = read_lines(spark, paths)
    parts = split_fields("line", sep)
    cols, bad = [], F.lit(False)
    for i, field in enumerate(schema.fields):
        raw = field_at(parts, i)
        t = field.dataType.simpleString()
        if t in ("int", "bigint", "smallint", "tinyint"):
            val = parse_int(raw, trim=True) if t == "int" else F.when(
                F.trim(raw).rlike("\\A[+-]?[0-9]+\\z"), F.trim(raw).try_cast(t))
            bad = bad | val.isNull()
        elif t == "string":
            val = raw
        else:
            val = F.trim(raw).try_cast(t)
            bad = bad | val.isNull()
        cols.append(val.alias(field.name))
    out = df.select(*cols, bad.alias("_bad"), "line")
    if on_bad == "fail":
        out = out.select(*[F.when(F.col("_bad"), F.raise_error(F.concat(F.lit("bad record: "), F.col("line"))))
                           .otherwise(F.col(f.name)).alias(f.name) for f in schema.fields])
    elif on_bad == "drop":
        out = out.where(~F.col("_bad")).drop("_bad", "line")
    else:
        out = out.drop("_bad", "line")
    return out


def read_json(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; absent values are null.  Pass a schema to skip inference at scale."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(_paths(paths))


def read_parquet(spark: SparkSession, paths: str | Sequence[str], base_path: str | None = None) -> DataFrame:
    """A Parquet directory or glob; ``base_path`` keeps partition columns of an inner folder."""
    reader = spark.read
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*_paths(paths))


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A small literal table, for parameters and examples."""
    return spark.createDataFrame(list(rows), schema)
