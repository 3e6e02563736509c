"""Near-duplicate vectors by cosine, with binary codes that spare exact comparisons.

1. Equal vectors form a class; its smallest id stands for it and its size counts as links.
2. Every class gets a binary code after a random rotation and a correction factor, as in
   RaBitQ (Gao and Long, 2024).  From the code of one vector and a second one rounded to four
   bits, popcounts give an unbiased estimate of their inner product, with a bound on its error.
3. Signs of random projections deal the classes into buckets, several times over.  The number
   of signs grows with the logarithm of the input, so buckets keep their size; the number of
   tables then follows from ``MISSED``, the share of pairs at the limit that no table shows.
4. Inside a bucket, only pairs whose estimate can reach the limit are computed exactly.  Large
   buckets are compared block by block.  A pair counts in the first table that shows it.
   Tasks return counts and one link per vector to its group, never the pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.components import component_labels
from millrace.llm.tables import small_side, stored

BUCKET = 1024
BLOCK = 1024
MISSED = 0.001
# Estimates are trusted to this many standard deviations.
CONFIDENCE = 5.0
STRIP = 64


@functools.lru_cache(maxsize=4)
def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans packed into 64-bit words."""
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
    return np.ascontiguousarray(packed).view(np.uint64)


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of rotated unit vectors, and each vector's inner product with its code."""
    turned = units @ rotation(units.shape[1])
    return _words(turned > 0), np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


class Estimator:
    """Upper bounds of inner products between coded vectors and a block of whole ones."""

    def __init__(self, units: np.ndarray):
        self.dimension = units.shape[1]
        turned = units @ rotation(self.dimension)
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / 15, 1e-12)
        # rounding up or down by chance keeps the estimate unbiased
        chance = np.random.default_rng(0).random(turned.shape)
        level = np.clip(np.floor((turned - self.low[:, None]) / self.step[:, None] + chance), 0, 15).astype(np.uint8)
        self.planes = [_words((level >> i & 1).astype(bool)) for i in range(4)]
        self.total = self.low * self.dimension + self.step * level.sum(axis=1)

    def most(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """For each code (row) and each vector of the block (column), the largest likely value."""
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)[:, None]
        common = np.zeros((len(codes), len(self.low)))
        for weight, plane in zip((1.0, 2.0, 4.0, 8.0), self.planes):
            for word in range(codes.shape[1]):
                common += weight * np.bitwise_count(codes[:, word, None] & plane[None, :, word]).astype(np.float32)
        scale, factor = math.sqrt(self.dimension), factors[:, None]
        estimate = (2 * (ones * self.low + self.step * common) - self.total) / scale / factor
        spread = np.sqrt(np.maximum(1 - factor ** 2, 0) / max(self.dimension - 1, 1)) / factor
        return estimate + CONFIDENCE * (spread + self.step / 2 / factor)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(kind: str, n_tables: int, n_signs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            for dimension in np.unique(sizes):
                at = pa.array(np.flatnonzero(sizes == dimension))
                raw = vectors.take(at).flatten().to_numpy().reshape(-1, dimension)
                units = _unit(raw)
                codes, factors = binary_codes(units)
                planes = np.random.default_rng(int(dimension) + 1).standard_normal((dimension, n_tables * n_signs))
                signs = (units @ planes > 0).reshape(len(units), n_tables, n_signs)
                keys = signs @ (1 << np.arange(n_signs, dtype=np.int64)) * 65536 + dimension
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(at), batch.column("copies").take(at),
                    pa.array([x.tobytes() for x in raw.astype(kind)], pa.binary()),
                    pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(factors),
                    pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * n_tables, keys.ravel()),
                ], names=["id", "copies", "vector", "code", "factor", "keys"])
    return run


def _groups(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row of a symmetric boolean matrix reaches."""
    least = ids.copy()
    open_rows = np.ones(len(ids), dtype=bool)
    for seed in np.argsort(ids, kind="stable"):
        if not open_rows[seed]:
            continue
        front = np.array([seed])
        open_rows[seed] = False
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & open_rows)
            open_rows[front] = False
            least[front] = ids[seed]
    return least


def _links(kind: str, least_cosine: float):
    """Count the links of one block of a bucket, or between two, and name each row's group."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        n, table = len(rows), int(rows["table"].iloc[0])
        ids, copies, side = (rows[c].to_numpy() for c in ("id", "copies", "side"))
        between = bool((rows["low"] != rows["high"]).iloc[0])
        units = _unit(np.frombuffer(b"".join(rows["vector"]), kind).reshape(n, -1))
        codes = np.frombuffer(b"".join(rows["code"]), np.uint64).reshape(n, -1)
        factors, keys = rows["factor"].to_numpy(), np.stack(rows["keys"].to_numpy())
        block = Estimator(units)
        count = np.zeros(n, np.int64)
        linked = np.zeros((n, n), dtype=bool)
        for first in range(0, n, STRIP):
            possible = block.most(codes[first:first + STRIP], factors[first:first + STRIP]) >= least_cosine
            for i in range(first, min(first + STRIP, n)):
                others = np.flatnonzero(possible[i - first, i + 1:]) + i + 1
                if between:
                    others = others[side[others] != side[i]]
                near = others[units[others] @ units[i] >= least_cosine]
                linked[i, near] = linked[near, i] = True
                new = near[~(keys[near, :table] == keys[i, :table]).any(axis=1)]
                count[i] += copies[new].sum()
                count[new] += copies[i]
        some = linked.any(axis=1)
        return pd.DataFrame({"id": ids[some], "n": count[some], "least": _groups(linked, ids)[some]})
    return run


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 least_cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``; one row per input row.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (the id is that smallest one).  Null,
    empty and all-zero vectors and those with a null or non-finite value are linked with
    nothing, nor are vectors of different lengths.  Repeated rows are linked with each other.
    A row without an id counts as a link for others and keeps a null component.
    """
    kind = "<f4" if "array<float>" in dict(vectors.dtypes)[vector_column] else "<f8"
    value = F.col("vector")
    usable = (F.coalesce(F.size(value), F.lit(0)) > 0) & F.forall(
        value, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumns({
        "same_a": F.when(F.col("usable"), F.xxhash64("vector")),
        "same_b": F.when(F.col("usable"), F.xxhash64(F.lit(1), "vector"))})
    same = ["same_a", "same_b"]
    classes = stored(rows.where("usable").groupBy(*same).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vector_classes")

    n_signs = max(1, round(math.log2(max(classes.count(), 1) / BUCKET)))
    agree = (1 - math.acos(least_cosine) / math.pi) ** n_signs
    n_tables = math.ceil(math.log(MISSED) / math.log(1 - agree))
    coded = stored(classes.where("id is not null").select("id", "copies", "vector").mapInArrow(
        _encode(kind, n_tables, n_signs),
        "id long, copies long, vector binary, code binary, factor double, keys array<long>"), "vector_codes")
    sizes = stored(coded.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key")
                   .agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "vector_buckets")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (coded.select("*", F.posexplode("keys").alias("table", "key")).join(small_side(sizes), ["table", "key"])
             .withColumn("side", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}))
    found = stored(dealt.drop("n", "other").groupBy("table", "key", "low", "high")
                   .applyInPandas(_links(kind, least_cosine), "id long, n long, least long"), "vector_links")

    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    labels = component_labels(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    of_class = (classes.select(*same, F.col("id").alias("first"), "copies")
                .join(counts.withColumnRenamed("id", "first"), "first", "left")
                .join(labels.withColumnRenamed("node", "first"), "first", "left"))
    return (rows.drop("vector").join(of_class, same, "left")
            .select(F.col("id").alias(id_column),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of at least 0.9."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
