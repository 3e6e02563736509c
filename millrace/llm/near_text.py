"""Near-duplicate documents by one-permutation MinHash.

1. One pass over the texts hashes every run of ``words`` lower-cased words.  The top bits of
   a hash choose one of ``BINS`` bins and each bin keeps its smallest hash (one-permutation
   hashing); an empty bin borrows from a randomly chosen full one (optimal densification),
   so two documents agree in a bin with probability equal to their Jaccard similarity.
2. Documents with equal sets of runs form a class, and its smallest id stands for it.
3. Bins are cut into bands.  In each bucket of equal bands every document is paired with the
   bucket's smallest one only (a star), so m documents make m - 1 pairs.  Pairs are
   confirmed on the full sets of runs, read from the texts again.
4. A bucket whose other members still belong to several groups may hide links between them.
   Their full sets are compared inside blocks of at most ``BLOCK`` members a side, and only
   links that join two groups leave the task.  So the star loses no link of a bucket.

At a similarity of 0.8 two documents share a bucket with probability 0.997, at 0.85 with
0.99996.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.components import component_labels
from millrace.llm.tables import only_ids, small_side, stored
from millrace.llm.text_arrays import mix, shingles, text_bytes, text_slices, words_of

BINS = 256
BAND_BINS = 8
BLOCK = 512

_rng = np.random.default_rng(7)
_BORROW = np.argsort(_rng.random((BINS, BINS)), axis=1)


def bin_minima(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` smallest hashes per set; ``hashes`` ascend within each set.

    A set without hashes gets zeros.
    """
    n = len(at) - 1
    row = np.repeat(np.arange(n), np.diff(at))
    slot = row * BINS + (hashes >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(slot), dtype=bool)
    first[1:] = slot[1:] != slot[:-1]
    minima = np.zeros(n * BINS, np.uint64)
    full = np.zeros(n * BINS, dtype=bool)
    minima[slot[first]] = hashes[first]
    full[slot[first]] = True
    empty = np.flatnonzero(~full & np.repeat(np.diff(at) > 0, BINS))
    source = minima.copy()
    for step in range(BINS):
        if not len(empty):
            break
        lender = empty // BINS * BINS + _BORROW[empty % BINS, step]
        found = full[lender]
        minima[empty[found]] = source[lender[found]]
        empty = empty[~found]
    return minima.reshape(n, BINS)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            n = part.num_rows
            hashes, at = shingles(words_of(data, offsets), n, words)
            size = np.diff(at)
            total = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(hashes, out=total[0, 1:])
            np.cumsum(mix(hashes + np.uint64(1)), out=total[1, 1:])
            same = (total[:, at[1:]] - total[:, at[:-1]]).view(np.int64)
            minima = bin_minima(hashes, at)
            bands = minima.reshape(n, -1, BAND_BINS)
            key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
            for i in range(BAND_BINS):
                key = mix(key + bands[:, :, i])
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(size.astype(np.int64)), pa.array(same[0]), pa.array(same[1]),
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * bands.shape[1],
                                         np.ascontiguousarray(key).view(np.int64).ravel()),
            ], names=["id", "n_shingles", "same_a", "same_b", "bands"])
    return run


def _confirm(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(text_slices([batch], "text_a"), "text_b"):
                n, linked = part.num_rows, []
                sets = [shingles(words_of(*text_bytes(part.column(c))), n, words) for c in ("text_a", "text_b")]
                (ha, a), (hb, b) = sets
                for i in range(n):
                    x, y = ha[a[i]:a[i + 1]], hb[b[i]:b[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def confirmed_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``(a, b)`` rows of a stored pair table whose texts share enough runs of words.

    ``texts`` has the columns ``id`` and ``text``.
    """
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct(),
                 "pair_ids")
    needed = only_ids(texts, ids, "id")
    both = (pairs.join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(_confirm(words, percent), pairs.select("a", "b").schema)


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, at = shingles(words_of(*text_bytes(part.column("text"))), part.num_rows, words)
            sets = [hashes[at[i]:at[i + 1]].tobytes() for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "runs"])
    return run


def _joining_links(percent: int):
    """Links between different groups of one block of a bucket, as few as join the groups."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, group = rows["id"].to_numpy(), rows["component"].to_numpy().copy()
        size = rows["runs"].str.len().to_numpy() // 8
        _, run_no = np.unique(np.frombuffer(b"".join(rows["runs"]), np.uint64), return_inverse=True)
        holder = np.repeat(np.arange(len(rows)), size)[np.argsort(run_no, kind="stable")]
        n_holders = np.bincount(run_no)
        first = np.cumsum(n_holders) - n_holders
        at = np.cumsum(size) - size
        links = []
        for i in range(len(rows)):
            mine = run_no[at[i]:at[i] + size[i]]
            n = n_holders[mine]
            spot = np.arange(n.sum()) + np.repeat(first[mine] - (np.cumsum(n) - n), n)
            both = np.bincount(holder[spot], minlength=len(rows))
            near = (100 * both >= percent * (size + size[i] - both)) & (group != group[i])
            for j in np.flatnonzero(near):
                if group[j] != group[i]:
                    links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _links_missed_by_stars(members: DataFrame, labels: DataFrame, texts: DataFrame,
                           words: int, percent: int) -> DataFrame:
    """Links in buckets whose members, the star's centre aside, belong to several groups."""
    rest = (members.where((F.col("n") > 2) & (F.col("id") != F.col("hub")))
            .join(labels.withColumnRenamed("node", "id"), "id", "left")
            .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    mixed = (rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                        F.max("component").alias("high"),
                                        F.sum(F.shiftright(F.xxhash64("id"), 20)).alias("all_ids"))
             .where(F.col("low") != F.col("high"))
             # bands often repeat the same members; one bucket of each kind is enough
             .groupBy("n", "low", "high", "all_ids").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rest = stored(rest.join(mixed, "bucket").withColumns({"blocks": blocks, "own": F.pmod(F.hash("id"), blocks)}),
                  "mixed_buckets")
    ids = stored(rest.select("id").distinct(), "mixed_ids")
    sets = only_ids(texts, ids, "id").mapInArrow(_sets(words), "id long, runs binary")
    pairs_of_blocks = (rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                       .select("bucket", "id", "component", F.least("own", "other").alias("low"),
                               F.greatest("own", "other").alias("high")))
    return (pairs_of_blocks.join(sets, "id").groupBy("bucket", "low", "high")
            .applyInPandas(_joining_links(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word runs have a Jaccard similarity of ``percent``.

    Returns one row per input row: the id, ``n_shingles`` (size of the set), ``component_id``
    (smallest id reachable over links, itself included) and ``kept`` (the id is that smallest
    one).  A text of fewer than ``words`` words is one run.  A null, empty or blank text has
    no runs and is linked with nothing.  Rows that share an id are taken as one document; a
    row without an id keeps a null component and is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(words), "id long, n_shingles long, same_a long, same_b long, "
                                                         "bands array<long>"), "near_text_sketches")
    kind = ["n_shingles", "same_a", "same_b"]
    copies = stored(sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
                    .groupBy(*kind).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "near_text_copies")
    first = F.coalesce("first", "id")
    bands = (sketches.where("n_shingles > 0").join(copies, kind, "left").where(F.col("id") == first)
             .select("id", F.explode("bands").alias("bucket")))
    hubs = bands.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bands.join(hubs, "bucket"), "near_text_buckets")
    pairs = stored(members.where(F.col("id") != F.col("hub"))
                   .select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "near_text_pairs")
    links = confirmed_links(pairs, texts, words, percent)
    labels = component_labels(links)
    missed = _links_missed_by_stars(members, labels, texts, words, percent)
    labels = component_labels(labels.toDF("a", "b").unionByName(missed))
    return (sketches.join(copies, kind, "left").select("id", "n_shingles", first.alias("node"))
            .join(labels, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word runs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, any others), one of each group of near duplicates.

    The document with the smallest id stays.  Of rows that share an id only one stays; rows
    without an id all stay.
    """
    found = near_duplicates(docs, words, percent)
    dropped = stored(found.where(~F.col("kept")).select("doc_id").distinct(), "near_text_dropped")
    rest = docs.join(small_side(dropped), "doc_id", "left_anti")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("doc_id"), "near_text_repeated_ids")
    once = rest.join(small_side(repeated), "doc_id", "left_anti")
    first = (rest.select(F.struct("*").alias("row"), "doc_id").join(small_side(repeated), "doc_id")
             .groupBy("doc_id").agg(F.min_by("row", F.xxhash64("row.text")).alias("row")).select("row.*"))
    return once.select(docs.columns).unionByName(first)
