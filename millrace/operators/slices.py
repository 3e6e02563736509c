"""Split the rows of busy keys by time, so that ordered work on one key is spread over tasks.

A window over one key's rows runs in a single task.  Where a key may hold a third of a table,
its rows are first dealt into consecutive time slices.  Each slice is then worked on by itself,
and a short summary of every slice carries over what later ones need to know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import maybe_broadcast
from millrace.session import checkpointed

SLICE_ROWS = 2_000_000


def time_slices(rows: DataFrame, key: str, time: str, most_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Add ``time_slice``, and say whether any key has more than one.

    Keys with at most ``most_rows`` rows (``SLICE_ROWS`` by default) stay whole, in slice -1.  Others
    are cut at estimated quantiles of their times into slices of about that size.  Slices follow each
    other in time, and equal times of a key share a slice.
    """
    most_rows = most_rows or SLICE_ROWS
    busy = checkpointed(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_rows))
    most = busy.agg(F.max("n")).first()[0]
    if most is None:
        return rows.withColumn("time_slice", F.lit(-1)), False
    parts = -(-most // most_rows)
    borders = (rows.join(F.broadcast(busy.select(key)), key, "left_semi").groupBy(key)
               .agg(F.percentile_approx(time, [i / parts for i in range(1, parts)], max(1000, 20 * parts))
                    .alias("borders")))
    cut = rows.join(maybe_broadcast(checkpointed(borders)), key, "left")
    passed = F.size(F.filter("borders", lambda border: border <= F.col(time)))
    return cut.withColumn("time_slice", F.when(F.col("borders").isNull(), -1).otherwise(passed)).drop("borders"), True
