"""A keyed table in hash buckets, where an upsert rewrites only the buckets it touches.

``<root>/data/<version>/_bucket=<b>/`` holds the rows of a bucket as some version wrote them, and
``<root>/versions/<version>.json`` lists the folder of every bucket that belongs to a version.  The
list is written last, as a single file that must not exist yet.  So readers see a change as a
whole or not at all, an interrupted upsert leaves the table as it was, and of two writers at the
same time one fails.  Folders that no version lists any more may be removed by the table's owner.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import session

BUCKET_BYTES = 128 * 1024 * 1024

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class BucketTable:
    """Rows with a key column ``key``, dealt into buckets by its hash.

    ``buckets`` is the number a new table starts with; it doubles when buckets outgrow
    ``BUCKET_BYTES`` twice over.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 1):
        self.spark, self.root, self.key, self.first_buckets = spark, root.rstrip("/"), key, buckets

    def _numbers(self) -> list[int]:
        names = (f.path.rsplit("/", 1)[-1] for f in session.list_dir(self.spark, f"{self.root}/versions"))
        return sorted(int(n[:-5]) for n in names if re.fullmatch(r"[0-9]+\.json", n))

    def state(self) -> dict | None:
        """The newest complete version: ``version``, ``buckets``, ``schema``, ``files`` and ``notes``."""
        for version in reversed(self._numbers()):
            try:
                return json.loads(session.read_small_text(self.spark, f"{self.root}/versions/{version}.json"))
            except json.JSONDecodeError:  # its writer was interrupted
                continue
        return None

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None if the table does not exist."""
        state = self.state()
        if state is None:
            return None
        schema = StructType.fromJson(state["schema"])
        paths = [f"{self.root}/data/{folder}" for b, (folder, _) in state["files"].items()
                 if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _bucket(self, n: int) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n)).cast("int")

    def touched(self, batch: DataFrame) -> list[int]:
        """The buckets that the keys of ``batch`` belong to."""
        state = self.state()
        n = state["buckets"] if state else self.first_buckets
        return sorted(b for b, in batch.select(self._bucket(n)).distinct().collect())

    def replace(self, rows: DataFrame, buckets: list[int] | None = None, notes: dict | None = None) -> int:
        """Make ``rows`` the whole content of ``buckets``, or of the table; returns the new version.

        ``rows`` may come from the table itself.  ``notes`` are kept with the version.
        """
        state = self.state() or {"buckets": self.first_buckets, "files": {}}
        version = max(self._numbers(), default=0) + 1
        n, files = state["buckets"], dict(state["files"])
        if buckets is None:
            size = sum(size for _, size in files.values())
            while size > 2 * n * BUCKET_BYTES:
                n *= 2
        data = f"{version}_{session.run_stamp()}"
        # rebalanced: small buckets share a task, and a bucket with very many rows gets several
        (rows.withColumn("_bucket", self._bucket(n)).hint("rebalance", "_bucket")
         .write.partitionBy("_bucket").parquet(f"{self.root}/data/{data}"))
        for b in [*files] if buckets is None else map(str, buckets):
            files.pop(b, None)
        for file in session.data_files(self.spark, f"{self.root}/data/{data}"):
            b = re.search(r"/_bucket=([0-9]+)/", file.path)[1]
            files[b] = (f"{data}/_bucket={b}", files.get(b, (None, 0))[1] + file.size)
        session.create_once(self.spark, f"{self.root}/versions/{version}.json", json.dumps(
            {"version": version, "buckets": n, "schema": rows.schema.jsonValue(), "files": files, "notes": notes or {}}))
        return version

    def merge(self, batch: DataFrame, merged: Merge, notes: dict | None = None) -> int:
        """Upsert ``batch``: ``merged(stored rows or None, batch)`` gives the new content of its buckets.

        ``merged`` has to keep all stored rows whose keys are not in the batch.
        """
        state = self.state()
        if state is None:
            return self.replace(merged(None, batch), notes=notes)
        batch = session.checkpointed(batch)
        touched = self.touched(batch)
        if sum(size for _, size in state["files"].values()) > 2 * state["buckets"] * BUCKET_BYTES:
            touched = None  # rewritten as a whole, with more buckets
        return self.replace(merged(self.read(touched), batch), touched, notes)


def buckets_for(spark: SparkSession, path: str) -> int:
    """How many buckets suit a table about as large as the files at ``path``."""
    return 1 + session.path_bytes(spark, path) // BUCKET_BYTES
