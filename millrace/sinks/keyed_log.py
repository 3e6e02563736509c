"""A keyed table kept as an append-only log of absolute rows plus periodic snapshots.

Layout under ``<root>``:

* ``log/batch=<n>/``: the rows a micro-batch changed, each with its full new value.  A
  replayed batch overwrites its own folder, so a replay changes nothing.
* ``snapshots/upto=<n>/``: the whole table as of batch ``n`` (newest row of every key over
  the batches up to ``n``), written every ``snapshot_every`` batches.  Spark's committer
  leaves ``_SUCCESS`` in a finished snapshot; a snapshot without it is ignored.

The current table is the newest complete snapshot merged with the log batches after it,
keeping each key's newest row.  A micro-batch costs writes proportional to the keys it
changed; reading costs one snapshot plus at most ``snapshot_every`` batches, however long
the stream has run.  Old batch folders stay where they are (this module deletes nothing);
folders older than the newest snapshot are no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import session

SNAPSHOT_EVERY = 20


class KeyedLog:
    def __init__(self, spark: SparkSession, root: str, key: str | Sequence[str],
                 snapshot_every: int = SNAPSHOT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.snapshot_every = snapshot_every
        self.log_dir = f"{self.root}/log"
        self.snapshot_dir = f"{self.root}/snapshots"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.log_dir}/batch={batch_id}")
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            # built from older snapshots only, so a replay of this batch never reads what it overwrites
            table = self._newest(upto=batch_id)
            if table is not None:
                table.write.mode("overwrite").parquet(f"{self.snapshot_dir}/upto={batch_id}")

    def latest_snapshot(self, before: int | None = None) -> int | None:
        """Batch id of the newest complete snapshot (below ``before`` when given)."""
        best = None
        for info in session.list_dir(self.spark, self.snapshot_dir):
            name = info.path.rstrip("/").rsplit("/", 1)[-1]
            if not (info.is_dir and name.startswith("upto=")):
                continue
            n = int(name[len("upto="):])
            if (before is None or n < before) and (best is None or n > best) \
                    and session.exists(self.spark, f"{info.path}/_SUCCESS"):
                best = n
        return best

    def _newest(self, upto: int | None = None) -> DataFrame | None:
        """Newest row per key over the latest usable snapshot and the log batches after it."""
        snap = self.latest_snapshot(before=upto)
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(f"{self.snapshot_dir}/upto={snap}")
                         .withColumn("batch", F.lit(snap).cast("long")))
        if session.exists(self.spark, self.log_dir):
            log = self.spark.read.parquet(self.log_dir).withColumn("batch", F.col("batch").cast("long"))
            if snap is not None:
                log = log.where(F.col("batch") > snap)
            if upto is not None:
                log = log.where(F.col("batch") <= upto)
            parts.append(log)
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in rows.columns if c != "batch" and c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def current(self, schema: str | None = None) -> DataFrame | None:
        """The newest row of every key."""
        table = self._newest()
        if table is None:
            return self.spark.createDataFrame([], schema) if schema else None
        return table
