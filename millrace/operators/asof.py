"""As-of joins: what happened last before each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import maybe_broadcast
from millrace.operators.slices import time_slices
from millrace.session import checkpointed


def _with_other(events: DataFrame, *keys: str) -> DataFrame:
    """Add ``other``: the last event before ``here``, in order, of another kind than ``here``."""
    in_order = Window.partitionBy(*keys).orderBy("here")
    before = F.lag("here").over(in_order)
    # set where the kind changes, and in force until it changes again
    changed = F.when(before["kind"] != F.col("here.kind"), before)
    return events.withColumn("changed", changed).withColumn(
        "other", F.last("changed", ignorenulls=True).over(in_order)).drop("changed")


def _of_another_kind(latest: Column) -> Column:
    """``latest.here``, or what came before it if it is of the event's own kind."""
    return F.when(latest["here"]["kind"] != F.col("here.kind"), latest["here"]).otherwise(latest["other"])


def preceding_of_other_kind(events: DataFrame, key: str, time: str, order: str, kind: str,
                            most_rows: int | None = None) -> DataFrame:
    """Join each event with its key's latest strictly earlier event of another kind.

    Adds ``preceding``, a struct of ``time``, ``order`` and ``kind``; it is null if there is none.
    Of events at one time the greatest by ``order``, then ``kind``, counts as the latest.  Repeated
    events each get their row.  An event whose key, time or kind is null has no preceding event and
    is none for others.

    The events of a key are sorted once; no pairs are built.  A key with more than ``most_rows``
    events is cut into time slices, and each slice learns from a summary of the earlier ones.
    """
    usable = F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(kind).isNotNull()
    here = F.struct(F.col(time).alias("time"), F.col(order).alias("order"), F.col(kind).alias("kind"))
    rows, cut = time_slices(events.where(usable), key, time, most_rows)
    rows = _with_other(rows.withColumn("here", here), key, "time_slice").withColumn("at", F.col(time))
    earlier = F.expr(f"max(struct(here, other)) OVER (PARTITION BY `{key}`, time_slice ORDER BY at "
                     "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    rows = rows.withColumn("latest", earlier)
    preceding = _of_another_kind(F.col("latest"))
    if cut:
        # the last event of each kind in a slice is all that later slices can ask for
        busy = (rows.where("time_slice >= 0").select(key, "time_slice", "here").groupBy(key, "time_slice", "here.kind")
                .agg(F.max("here").alias("here")))
        ends = (_with_other(busy, key).groupBy(key, "time_slice").agg(F.max(F.struct("here", "other")).alias("end")))
        so_far = Window.partitionBy(key).orderBy("time_slice").rowsBetween(Window.unboundedPreceding, -1)
        carried = ends.withColumn("carried", F.max("end").over(so_far)).where("carried IS NOT NULL")
        rows = rows.join(maybe_broadcast(checkpointed(carried.select(key, "time_slice", "carried"))),
                         [key, "time_slice"], "left")
        preceding = F.coalesce(preceding, _of_another_kind(F.col("carried")))
    found = rows.withColumn("preceding", preceding).select(*events.columns, "preceding")
    return found.unionByName(events.where(~usable), allowMissingColumns=True)
