"""Whiten embedding vectors: uncorrelated main components of variance one.

1. Vectors are rounded down to whole steps (``floor(SCALE * c)``), so sums are exact and equal
   vectors are found; each distinct vector counts once in the fit.
2. Tasks reduce their centred rows to a triangular factor by blockwise QR decomposition.  Factors
   are merged in groups until few are left, so the driver sees some small matrices, never rows.
3. The last factor has the singular values and directions of all rows (``bidiagonal``).  No
   covariance matrix is formed, which would lose half of the digits.
4. Every vector is projected where it lies.

Null vectors and those that hold null, NaN or infinite entries are left out.  Entries missing at
the end of a shorter vector count as zeros.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bidiagonal import principal_directions
from millrace.llm.tables import stored

SCALE = 256
LARGEST = 1 << 40  # entries are kept within this many steps of zero
ROWS = 2048
FACTORS = 32


class Whitening(NamedTuple):
    """What the fit found; ``directions`` has one column per component, by falling variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _steps(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and these as rows of whole steps, short ones filled with zeros."""
    length = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.empty(0, np.int64)
    length = np.where(vectors.is_null().to_numpy(zero_copy_only=False), 0, length).astype(np.int64)
    values = vectors.flatten().cast(pa.float64())  # leaves out what null vectors may hold
    values = values.to_numpy(zero_copy_only=False)  # null entries become NaN
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(values)]] = False
    steps = np.zeros((len(length), max(length, default=0)), np.int64)
    finite = np.where(np.isfinite(values), values, 0)
    steps[row, place] = np.clip(np.floor(SCALE * finite), -LARGEST, LARGEST)
    return np.flatnonzero(usable), steps[usable]


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector of steps as bytes, the same for equal vectors: the size of an entry, then entries."""
    for batch in batches:
        _, steps = _steps(batch.column(0))
        most = np.maximum(steps.max(axis=1, initial=0), -1 - steps.min(axis=1, initial=0))
        sizes = 1 << np.searchsorted([1 << 7, 1 << 15, 1 << 31], most, side="right")
        for size in map(int, np.unique(sizes)):
            rows = steps[sizes == size]
            length = ((rows != 0) * np.arange(1, rows.shape[1] + 1)).max(axis=1, initial=0)  # without zeros at the end
            entries = rows.astype(f"<i{size}").view(np.uint8).reshape(len(rows), -1)
            coded = np.hstack([np.full((len(rows), 1), size, np.uint8), entries])
            used = 1 + length * size
            offsets = np.concatenate([[0], np.cumsum(used)])
            data = coded[np.arange(coded.shape[1]) < used[:, None]]
            codes = pa.Array.from_buffers(pa.large_binary(), len(rows),
                                          [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([codes.cast(pa.binary()), pa.array(length, pa.int32())], ["code", "length"])


def _rows(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[np.ndarray]:
    """Codes as matrices of at most ``ROWS`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            codes = batch.column(0).slice(at, ROWS).cast(pa.large_binary())
            _, offsets, data = codes.buffers()
            offsets = np.frombuffer(offsets, np.int64)[codes.offset:codes.offset + len(codes) + 1]
            data = np.frombuffer(data, np.uint8)
            sizes, row = data[offsets[:-1]], np.repeat(np.arange(len(codes)), np.diff(offsets))
            data = data[offsets[0]:offsets[-1]]
            entry = np.ones(len(data), dtype=bool)
            entry[offsets[:-1] - offsets[0]] = False
            for size in map(int, np.unique(sizes)):
                mine = np.flatnonzero(sizes == size)
                length = (np.diff(offsets)[mine] - 1) // size
                steps = data[entry & (sizes[row] == size)].view(f"<i{size}")
                rows = np.zeros((len(mine), dimension), np.int64)
                rows[np.arange(dimension) < length[:, None]] = steps
                yield rows


def _sums(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(dimension + 1, object), 0
    for rows in _rows(batches, dimension):
        total[:-1] += rows.sum(axis=0)
        n += len(rows)
    total[-1] = n
    yield pa.RecordBatch.from_arrays([pa.array(range(dimension + 1), pa.int32()),
                                      pa.array([str(int(t)) for t in total])], ["place", "total"])


def _centred(rows: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Rows less their mean, subtracted before anything is rounded where whole numbers allow it."""
    if n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums), default=0) < 1 << 62:
        return (n * rows - np.array(sums, np.int64)) / n
    return rows - np.array([s / n for s in sums])


def _factor(blocks: Iterator[np.ndarray], dimension: int) -> Iterator[pa.RecordBatch]:
    """One triangular matrix with the same inner products of columns as all rows together."""
    factor = np.zeros((0, dimension))
    for rows in blocks:
        factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array([factor.ravel()], pa.list_(pa.float64()))], ["factor"])


def _factors_of_rows(batches, dimension: int, n: int, sums: list[int]):
    return _factor((_centred(rows, n, sums) for rows in _rows(batches, dimension)), dimension)


def _matrices(factors: pa.Array, dimension: int) -> Iterator[np.ndarray]:
    return (np.array(f.values.to_numpy()).reshape(-1, dimension) for f in factors)


def _merged_factors(batches, dimension: int):
    return _factor((m for batch in batches for m in _matrices(batch.column(0), dimension)), dimension)


def _products(batches, dimension: int, n: int, sums: list[int], scaled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the products of whitened components."""
    total = np.zeros((scaled.shape[1],) * 2)
    for rows in _rows(batches, dimension):
        white = _centred(rows, n, sums) @ scaled
        total += white.T @ white
    yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                     ["place", "total"])


def fit_whitening(vectors: DataFrame, column: str, components: int = 4) -> Whitening | None:
    """Fit the first ``components`` components of the array column ``column``.

    There are fewer if the distinct vectors span fewer dimensions, and None without any usable
    vector other than zero.  Repeated vectors count once.
    """
    codes = stored(vectors.select(column).mapInArrow(_codes, "code binary, length int").distinct(), "vector_steps")
    dimension = codes.agg(F.max("length")).first()[0]
    if not dimension:
        return None

    def summed(job, kind: str, **fixed) -> list:
        """Sums of what each task returns, by place: as many rows as there are dimensions or products."""
        parts = codes.mapInArrow(functools.partial(job, dimension=dimension, **fixed), f"place int, total {kind}")
        totals = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)" if kind == "string" else kind)))
        return [t for _, t in sorted(totals.collect())]

    *sums, n = map(int, summed(_sums, "string"))
    centre = {"n": n, "sums": sums}
    factors = stored(codes.select("code").mapInArrow(
        functools.partial(_factors_of_rows, dimension=dimension, **centre), "factor array<double>"), "vector_factors")
    while (left := factors.count()) > FACTORS:
        factors = stored(factors.repartition(-(-left // FACTORS)).mapInArrow(
            functools.partial(_merged_factors, dimension=dimension), "factor array<double>"), "vector_factors")
    last = np.vstack([np.zeros((0, dimension)), *[np.reshape(f, (-1, dimension)) for f, in factors.collect()]])
    last = np.linalg.qr(last, mode="r")
    squares, directions = principal_directions(last, components)
    variances = squares / n
    products = summed(_products, "double", **centre, scaled=directions / np.sqrt(variances)) if len(squares) else []
    off = np.reshape(products, (len(squares),) * 2) / n - np.eye(len(squares))
    return Whitening(n, sums, directions, variances, squares / max((last ** 2).sum(), np.finfo(float).tiny),
                     float(np.abs(off).max(initial=0)))


def _whiten(batches: Iterator[pa.RecordBatch], fit: Whitening) -> Iterator[pa.RecordBatch]:
    scaled = fit.directions / np.sqrt(fit.variances)
    k = scaled.shape[1]
    for batch in batches:
        usable, steps = _steps(batch.column(1))
        rows = np.zeros((len(steps), len(fit.sums)), np.int64)
        rows[:, :steps.shape[1]] = steps[:, :rows.shape[1]]
        off = _centred(rows, fit.n, fit.sums)
        # exact as long as the sum fits a long
        fits = (off ** 2).sum(axis=1) * float(fit.n) ** 2 < 2.0 ** 62
        exact = np.zeros(len(rows), np.int64)
        exact[fits] = ((fit.n * rows[fits] - np.array(fit.sums, object).astype(np.int64)) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(usable, k))), pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()),
             pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)), pa.array((off @ scaled).ravel())],
            ["id", "component", "deviation", "whitened"])


def whitened(vectors: DataFrame, id_column: str, column: str, fit: Whitening | None) -> DataFrame:
    """``[id_column, component, deviation, whitened]``: a row for each usable vector and component.

    ``deviation`` is the squared distance from the mean times ``fit.n`` squared, in whole steps, or
    null where that exceeds a long.
    """
    kind = dict(vectors.dtypes)[id_column]
    if fit is None or not len(fit.variances):
        vectors = vectors.limit(0)
        fit = Whitening(1, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    return (vectors.select(F.col(id_column).alias("id"), column)
            .mapInArrow(functools.partial(_whiten, fit=fit),
                        f"id {kind}, component int, deviation long, whitened double").withColumnRenamed("id", id_column))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, with what the fit says of them."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    fit = fit_whitening(vectors, "embedding")
    explained = F.array(*[F.lit(float(x)) for x in fit.explained]) if fit else F.array().cast("array<double>")
    return whitened(vectors, "vec_id", "embedding", fit).select(
        "vec_id", "component", F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).cast("double").alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))
