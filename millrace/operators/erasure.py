"""Erasing rows from a partitioned folder of Parquet files, rewriting only the files that hold them.

``<root>/<column>=<value>/`` holds the table's files as its loads wrote them.  An erasure writes the
remaining rows of the files it touches to ``<root>/_rewritten/<run>/`` and then names those files in
``<root>/_erasures/<n>.json``, a single small file that must not exist yet.  ``read_remaining`` takes
every file that no erasure names, rewritten ones included.  So readers see an erasure as a whole or
not at all, an interrupted one leaves the table as it was, and of two at the same time one fails.
Loads may go on adding files, under names that were not used before.

The named files still hold the erased rows.  The table's owner removes them (``replaced_files``) once
no reader uses them any more.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import session

_COUNTS = ["rows_before", "rows_erased", "files_before", "files_rewritten"]


def _erasures(spark: SparkSession, root: str) -> dict[int, dict]:
    """What each finished erasure wrote (``run``) and which files it ``replaced``."""
    found = {}
    for file in session.list_dir(spark, f"{root}/_erasures"):
        try:
            found[int(file.path.rsplit("/", 1)[-1].removesuffix(".json"))] = json.loads(
                session.read_small_text(spark, file.path))
        except json.JSONDecodeError:  # its writer was interrupted
            continue
    return found


def replaced_files(spark: SparkSession, root: str) -> list[str]:
    """Files that finished erasures have replaced and that are still there."""
    root = session.qualify(spark, root)
    named = {f"{root}/{name}" for e in _erasures(spark, root).values() for name in e["replaced"]}
    return sorted(f.path for f in session.data_files(spark, root) if f.path in named)


def _remaining_files(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The table's present files by the folder that holds their partitions."""
    done = _erasures(spark, root).values()
    runs, replaced = {e["run"] for e in done}, {name for e in done for name in e["replaced"]}
    files = defaultdict(list)
    for file in session.data_files(spark, root):
        name = file.path[len(root) + 1:]
        top, _, rest = name.partition("/")
        if name in replaced or (top == "_rewritten" and rest.split("/")[0] not in runs):
            continue
        if top == "_rewritten":
            files[f"{root}/{top}/{rest.split('/')[0]}"].append(file.path)
        elif not top.startswith(("_", ".")):
            files[root].append(file.path)
    return files


def read_remaining(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the table but the erased ones."""
    root = session.qualify(spark, root)
    if not session.exists(spark, f"{root}/_erasures") and any(
            not f.path.rsplit("/", 1)[-1].startswith(("_", ".")) for f in session.list_dir(spark, root)):
        return spark.read.parquet(session.glob_escape(root))  # no need to name each of its files
    parts = [spark.read.option("basePath", base).parquet(*map(session.glob_escape, files))
             for base, files in _remaining_files(spark, root).items()]
    if not parts:
        done = _erasures(spark, root)
        if not done:
            raise ValueError(f"no files in {root}")
        return spark.createDataFrame([], StructType.fromJson(done[max(done)]["schema"]))
    return functools.reduce(DataFrame.unionByName, parts)


def erase_rows(spark: SparkSession, root: str, doomed: Column, partition: str) -> DataFrame:
    """Erase the rows for which ``doomed`` is true; all others stay unchanged, repeated rows included.

    Returns ``[partition, rows_before, rows_erased, files_before, files_rewritten]``, one row per
    partition; files without rows are not counted.  A first scan reads only the columns of
    ``doomed``.  Files in which it is never true are not touched, so a second run erases nothing.
    """
    root = session.qualify(spark, root)
    doomed = F.coalesce(doomed, F.lit(False))
    number = max((int(f.path.rsplit("/", 1)[-1].removesuffix(".json"))
                  for f in session.list_dir(spark, f"{root}/_erasures")), default=0) + 1
    rows = read_remaining(spark, root)
    per_file = session.checkpointed(rows.withColumn("_erased", doomed).groupBy(partition, F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_erased").alias("erased")))
    touched = per_file.where("erased > 0")
    # names of files only
    names = set(session.file_paths(spark, [r["file"] for r in touched.select("file").collect()]))
    if names:
        run = session.run_stamp()
        target = f"{root}/_rewritten/{run}"
        for base, files in _remaining_files(spark, root).items():
            held = [session.glob_escape(f) for f in files if f in names]
            if held:
                (spark.read.option("basePath", base).parquet(*held).where(~doomed)
                 .write.mode("append").partitionBy(partition).parquet(target))
        expected = touched.agg(F.sum(F.col("n") - F.col("erased"))).first()[0]
        if expected:
            written, left = spark.read.parquet(target).agg(F.count(F.lit(1)), F.count_if(doomed)).first()
            if (written, left) != (expected, 0):
                raise RuntimeError(f"{target} holds {written} rows, {left} of them to be erased; expected {expected} and 0")
        session.create_once(spark, f"{root}/_erasures/{number}.json", json.dumps(
            {"run": run, "replaced": sorted(n[len(root) + 1:] for n in names), "schema": rows.schema.jsonValue()}))
    return per_file.groupBy(partition).agg(
        F.sum("n").alias("rows_before"), F.sum("erased").alias("rows_erased"),
        F.count(F.lit(1)).alias("files_before"), F.count_if(F.col("erased") > 0).alias("files_rewritten"),
    ).select(partition, *_COUNTS)
