"""Token ids of a corpus in compressed block files.

A store is a folder with two Parquet tables.  ``code`` holds one row per token id that occurs:
its count in the whole corpus and its Huffman code length.  ``blocks`` holds whole documents
in ascending id order, about ``BLOCK_TOKENS`` tokens to a block: the documents' ids and
lengths, the packed bits, and a bit offset every few tokens.  Any block can be decoded with
the code table alone, so readers split the files as they like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import session
from millrace.llm.huffman import Code, code_lengths
from millrace.llm.tables import stored
from millrace.llm.token_ids import encoded_slices

BLOCK_TOKENS = 1 << 16

BLOCKS = ("part int, first_token long, doc_ids array<long>, doc_tokens array<int>, n_tokens long, "
          "bits binary, checkpoints array<long>")


def binary_rows(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """Arrow binary column whose rows are the bytes of ``values[at[i]:at[i + 1]]``."""
    size = values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [
        None, pa.py_buffer((at * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _encode(end_id: int, vocabulary: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, at in encoded_slices(batches, end_id, vocabulary):
            # two bytes an id wherever they suffice halve what is stored and shuffled
            width = 2 if ids.max(initial=0) < 1 << 16 else 4
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), binary_rows(ids.astype(f"<u{width}"), at),
                pa.array(np.full(part.num_rows, width, np.int32))], names=["doc_id", "ids", "width"])
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row, width in zip(batch.column("ids"), batch.column("width").to_pylist()):
            found = np.bincount(np.frombuffer(row.as_buffer(), f"<u{width}"))
            if len(found) > len(total):
                total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
            total[:len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


def _pack(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = Code(lengths), TaskContext.get().partitionId()
        docs, texts, waiting, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            bits, checkpoints = code.pack(ids)
            row = [part, before, docs, [len(x) for x in texts], len(ids), bits, checkpoints]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary(),
                     pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              names=["part", "first_token", "doc_ids", "doc_tokens", "n_tokens",
                                                     "bits", "checkpoints"])

        for batch in batches:
            widths = batch.column("width").to_pylist()
            for doc, ids, width in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), widths):
                docs.append(doc)
                texts.append(np.frombuffer(ids.as_buffer(), f"<u{width}"))
                waiting += len(texts[-1])
                if waiting >= BLOCK_TOKENS:
                    yield block()
                    docs, texts, waiting, before = [], [], 0, before + waiting
        if docs:
            yield block()
    return run


def _unpack(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, doc_tokens, n, bits, checkpoints = (batch.column(i)[row] for i in range(6))
                ids = code.unpack(bits.as_py(), checkpoints.values.to_numpy(), n.as_py())
                at = np.concatenate([[0], np.cumsum(doc_tokens.values.to_numpy())]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(at[:-1] + start.as_py()),
                                                  binary_rows(ids.astype("<u4"), at)], names=["doc_id", "start", "ids"])
    return run


def write_token_store(docs: DataFrame, path: str, end_id: int = 2, vocabulary: str | None = None) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them as a store in the new folder ``path``.

    Each document is followed by ``end_id``; a null or empty text is that id alone.  Documents
    go in ascending ``doc_id`` order, nulls first; equal ids stay side by side.
    """
    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        _encode(end_id, vocabulary), "doc_id long, ids binary, width int"), "token_ids")
    counts = encoded.select("ids", "width").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # at most one row per entry of the vocabulary
    found = counts.orderBy("id").toPandas()
    found["bits"] = code_lengths(found["n"].to_numpy()).astype(np.int32)
    spark = docs.sparkSession
    spark.createDataFrame(found, "id long, n long, bits int").coalesce(1).write.parquet(f"{path}/code")
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_pack(_length_table(found)), BLOCKS).write.parquet(f"{path}/blocks"))


def _length_table(code) -> np.ndarray:
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 0, np.uint8)
    lengths[code["id"]] = code["bits"]
    return lengths


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``[doc_id, start, ids]`` of a store: tokens of all documents before, and the ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    lengths = _length_table(spark.read.parquet(f"{path}/code").toPandas())
    blocks = spark.read.parquet(f"{path}/blocks")
    # one row per file part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("tokens_before")))
    return (blocks.join(F.broadcast(parts), "part")
            .select((F.col("tokens_before") + F.col("first_token")).alias("start"), "doc_ids", "doc_tokens", "n_tokens",
                    "bits", "checkpoints")
            .mapInArrow(_unpack(lengths), "doc_id long, start long, ids binary"))


def token_store_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token store of all documents and describe each one as read back from it."""
    path = session.new_run_dir(spark, "token_store")
    write_token_store(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
