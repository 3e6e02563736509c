"""Builds small raw-text tables for tests."""

import os


def write_lines_table(spark, folder, name, lines, path="/data/f1.txt"):
    """A small raw-text table ``<folder>/<name>.parquet`` with path, offset and line."""
    rows, offset = [], 0
    for line in lines:
        if isinstance(line, tuple):
            p, line = line
        else:
            p = path
        rows.append((p, offset, line))
        offset += len(line.encode("utf-8")) + 1
    df = spark.createDataFrame(rows, "path string, offset bigint, line string")
    df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
