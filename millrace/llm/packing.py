"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only the number of pieces of each length decides how sequences are filled, so the plan is
made from that histogram, which has at most ``capacity`` rows however large the corpus is:

* Pieces longer than a third of a sequence fit at most twice.  The longest is matched with the
  longest other one that still fits, and so on down.
* Shorter pieces, longest first, go to the sequences whose gap fits them most tightly.

Each step of the plan covers all pieces of a length at once: a range of their running numbers
goes to a range of sequences.  Every piece then finds its place by its length and number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import small_side, stored
from millrace.llm.token_ids import encoded_slices
from millrace.llm.token_store import binary_rows


class Plan:
    """Where the pieces of each length go.

    A step puts pieces ``number`` and on of a length into sequences from ``sequence`` on,
    ``each`` into one, the first at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.steps: list[tuple[int, int, int, int, int]] = []  # length, number, sequence, each, offset
        self.n_sequences = 0
        self._left = np.zeros(capacity + 1, np.int64)
        self._left[list(counts)] = list(counts.values())
        self._total = self._left.copy()
        self._capacity = capacity
        # ranges of sequences by the tokens still free in them
        self._gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._has_gap = np.zeros(capacity + 1, dtype=bool)
        self._match_large()
        for length in range(capacity // 3, 0, -1):
            self._fill(length)

    def _put(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.steps.append((length, int(self._total[length] - self._left[length]), sequence, each, offset))
        self._left[length] -= n

    def _free(self, gap: int, first: int, n: int) -> None:
        if gap and n:
            self._gaps[gap].append((first, n))
            self._has_gap[gap] = True

    def _match_large(self) -> None:
        smallest = self._capacity // 3 + 1
        for length in range(self._capacity, smallest - 1, -1):
            while n := int(self._left[length]):
                fits = np.flatnonzero(self._left[smallest:min(length, self._capacity - length) + 1])
                other = int(fits[-1]) + smallest if len(fits) else 0
                if other == length and n == 1:
                    other = int(fits[-2]) + smallest if len(fits) > 1 else 0
                pairs = n // 2 if other == length else min(n, int(self._left[other])) if other else n
                first = self.n_sequences
                self.n_sequences += pairs
                if other == length:
                    self._put(length, 2 * pairs, first, 2, 0)
                else:
                    self._put(length, pairs, first, 1, 0)
                    if other:
                        self._put(other, pairs, first, 1, length)
                self._free(self._capacity - length - other, first, pairs)

    def _fill(self, length: int) -> None:
        while n := int(self._left[length]):
            fits = np.flatnonzero(self._has_gap[length:])
            if len(fits):
                gap = int(fits[0]) + length
                first, free = self._gaps[gap].pop()
                self._has_gap[gap] = bool(self._gaps[gap])
            else:
                gap, first = self._capacity, self.n_sequences
                free = -(-n // (gap // length))
                self.n_sequences += free
            each = min(gap // length, n)
            used = min(free, n // each)
            self._put(length, used * each, first, each, self._capacity - gap)
            self._free(gap - each * length, first, used)
            self._free(gap, first + used, free - used)

    def table(self) -> np.ndarray:
        """The steps as columns, in order of length and number."""
        steps = np.array(self.steps, np.int64).reshape(-1, 5)
        return steps[np.lexsort((steps[:, 1], steps[:, 0]))].T


def _pieces(capacity: int, end_id: int, vocabulary: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for part, ids, at in encoded_slices(batches, end_id, vocabulary):
            n_pieces = -(-np.diff(at) // capacity)
            row = np.repeat(np.arange(part.num_rows), n_pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * capacity
            cut = np.append(at[row] + start, len(ids))
            length = np.diff(cut)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            number = np.empty(len(row), np.int64)
            number[order] = seen[ordered] + np.arange(len(row)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(length), binary_rows(ids.astype("<u4"), cut), pa.array(np.full(len(row), task, np.int32)),
                pa.array(number)], names=["doc_id", "piece", "start", "length", "ids", "task", "number"])
    return run


def _by_length(capacity: int):
    """One row per task: how many pieces of each length, from 1 on, earlier tasks have."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        before = np.zeros(capacity, np.int64)
        before[rows["length"] - 1] = rows["before"]
        return pd.DataFrame({"task": rows["task"].iloc[:1], "before": [before]})
    return run


def _place(plan: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_length, first_number, sequence, each, offset = plan
        span = int(first_number.max(initial=0)) + 1
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            step = np.searchsorted(of_length * span + first_number, length * span + np.minimum(number, span - 1),
                                   side="right") - 1
            later = number - first_number[step]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[step] + later // each[step]),
                 pa.array(offset[step] + later % each[step] * length)],
                names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
    return run


def packed_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, vocabulary: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and give every piece a place in a sequence.

    A document is its token ids and ``end_id``; a null or empty text is that id alone.  Only
    documents longer than ``capacity`` are cut, into pieces of that length and a rest.
    Returns ``[doc_id, piece, start, length, ids, sequence_id, offset]``: ``start`` counts the
    document's tokens before the piece, ``ids`` are little-endian unsigned 32-bit integers,
    and the pieces of a sequence follow each other without gaps from offset 0.  Repeated rows
    are packed as often as they occur.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _pieces(capacity, end_id, vocabulary), "doc_id long, piece int, start long, length long, ids binary, "
                                               "task int, number long"), "packing_pieces")
    by_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "packing_counts")
    # at most one row per length
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(counts, capacity).table()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
                    .groupBy("task").applyInPandas(_by_length(capacity), "task int, before array<long>"),
                    "packing_offsets")
    number = F.col("number") + F.element_at("before", F.col("length").cast("int"))
    return (pieces.join(small_side(before), "task")
            .select("doc_id", "piece", "start", "length", "ids", number.alias("number"))
            .mapInArrow(_place(plan), "doc_id long, piece int, start long, length long, ids binary, "
                                      "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens, with a checksum of each piece."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
