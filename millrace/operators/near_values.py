"""Band joins in time: each row's closest earlier row by a number, within limits of both.

Numbers are cut into bands twice as wide as the limit.  A row enters its own band and, as a
possible partner only, the one neighbour that it can reach.  A task then goes through a band in
order of time and remembers the latest row for every number of the last days, so close rows are
found by search and never paired.  A band with very many rows is cut into time slices; each starts
with the latest rows for every number from the slices before.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.slices import time_slices
from millrace.session import checkpointed

CELL = ["band", "time_slice"]


class RecentRows:
    """The latest row for each number, of the last ``longest`` units of time."""

    def __init__(self, longest: int, furthest: int):
        self.longest, self.furthest = longest, furthest
        self.numbers: list[int] = []
        self.latest: dict[int, tuple[int, int]] = {}
        self.seen: deque[tuple[int, int]] = deque()

    def closest(self, time: int, number: int) -> int | None:
        """Id of the closest row at most ``furthest`` away, the latest among equally close ones."""
        while self.seen and self.seen[0][0] < time - self.longest:
            at, old = self.seen.popleft()
            if old in self.latest and self.latest[old][0] <= at:
                del self.latest[old]
                del self.numbers[bisect_left(self.numbers, old)]
        place = bisect_left(self.numbers, number)
        near = [(-abs(n - number), self.latest[n]) for n in self.numbers[max(place - 1, 0):place + 1]
                if abs(n - number) <= self.furthest]
        return max(near)[1][1] if near else None

    def add(self, time: int, row_id: int, number: int) -> None:
        if number not in self.latest:
            insort(self.numbers, number)
        self.latest[number] = (time, row_id)
        self.seen.append((time, number))


def closest_earlier(rows: DataFrame, row_id: str, time: str, number: str, days: int, furthest: int,
                    most_rows: int | None = None) -> DataFrame:
    """``[row_id, closest]``: for each row, the id of its closest earlier row, if there is one.

    Rows are ordered by ``time``, then ``row_id``.  Earlier rows count if they are at most ``days``
    days older and their ``number``, a whole number, differs by at most ``furthest``.  The least
    difference wins, then the last of the rows.  Nulls are not allowed, and ids may not repeat.
    """
    width = 2 * furthest
    band = F.floor(F.col(number) / width)
    neighbour = F.when(F.col(number) - band * width < furthest, band - 1).otherwise(band + 1)
    both = F.explode(F.array(F.struct(band.alias("band"), F.lit(True).alias("own")),
                             F.struct(neighbour.alias("band"), F.lit(False).alias("own"))))
    slim = rows.select(F.col(row_id).cast("long").alias("id"), F.col(time).alias("at"),
                       F.col(number).cast("long").alias("number"), both.alias("b")).select("b.*", "id", "at", "number")
    cells, cut = time_slices(slim, "band", "at", most_rows)
    if cut:
        busy = cells.where("time_slice >= 0")
        last = busy.groupBy(*CELL, "number").agg(F.max(F.struct("at", "id")).alias("last")).select("*", "last.*")
        starts = busy.groupBy(*CELL).agg(F.min("at").alias("start")).withColumnRenamed("time_slice", "later")
        in_reach = (F.col("at") < F.col("start")) & (F.col("at") >= F.col("start") - F.expr(f"INTERVAL {days} DAYS"))
        carried = checkpointed(last).join(F.broadcast(checkpointed(starts)), "band").where(in_reach)
        cells = cells.unionByName(carried.select("band", F.col("later").alias("time_slice"), F.lit(False).alias("own"),
                                                 "id", "at", "number"))

    longest = days * 24 * 3600 * 1_000_000

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, recent = None, None
        for batch in batches:
            at = batch.column("at").cast(pa.int64()).to_pylist()
            ids, closest = [], []
            columns = [batch.column(c).to_pylist() for c in (*CELL, "own", "id", "number")]
            for band_, slice_, own, i, n, t in zip(*columns, at):
                if cell != (band_, slice_):
                    cell, recent = (band_, slice_), RecentRows(longest, furthest)
                found = recent.closest(t, n) if own else None
                if found is not None:
                    ids.append(i)
                    closest.append(found)
                recent.add(t, i, n)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(closest, pa.int64())], ["id", "closest"])

    return (cells.repartition(*CELL).sortWithinPartitions(*CELL, "at", "id")
            .mapInArrow(sweep, "id long, closest long").withColumnRenamed("id", row_id))
