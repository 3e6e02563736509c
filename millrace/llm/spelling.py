"""Group spelling variants: rare words that are one edit away from a much more frequent one.

1. Words are counted over all texts.
2. Every word enters two buckets, by its first and by its last letters.  Two words one edit apart
   share at least half of the shorter one, so each pair meets in one of them: in the first if the
   words part behind these letters, else in the second.
3. The words of a bucket form a minimal acceptor, which is composed with a one-edit transducer and
   with itself; it yields exactly the near pairs (``edit_pairs``).  Tasks return what each word
   learned about its neighbours, never the pairs.
4. A bucket of more than ``MOST_WORDS`` words is split by all that the two words of a pair have in
   common, for every place of the edit.  Such a part holds one word for each letter at most.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import ascii_lower
from millrace.llm.edit_pairs import Acceptor
from millrace.llm.tables import small_side, stored

LETTER = r"[A-Za-zÀ-ÿ]"
SHORTEST = 7
MOST_WORDS = 50_000
ANY = 1 << 30
NEIGHBOURS = "word string, n_near long, near_n long, near_word string"


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``[doc_id, run]``: runs of at least ``shortest`` letters in the texts, with A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", ascii_lower("run").alias("run"))


def word_counts(words: DataFrame, shortest: int = SHORTEST, least_count: int = 2) -> DataFrame:
    """``[word, n]`` of the words with ``shortest`` letters or more that occur often enough."""
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _parts(first: int, last: Column) -> Column:
    """Buckets of a word for every place of an edit from ``first`` on: the letters around that place."""
    def around(at: Column) -> Column:
        return F.array(*[F.struct(F.xxhash64(at, F.left(F.col("word"), at), F.substr(F.col("word"), at + skipped))
                                  .alias("bucket"), at.cast("long").alias("least"), (at + 1).cast("long").alias("most"))
                         for skipped in (1, 2)])
    return F.flatten(F.transform(F.sequence(F.lit(first), last), around))


def _buckets(counts: DataFrame, shared: int, most_words: int) -> DataFrame:
    """``[bucket, least, most, word, n]``, with pairs to be counted if they part in ``[least, most)``."""
    word = F.col("word")
    halves = F.array(
        F.struct(F.xxhash64(F.lit("start"), F.left(word, F.lit(shared))).alias("bucket"),
                 F.lit(shared).cast("long").alias("least"), F.lit(ANY).cast("long").alias("most")),
        F.struct(F.xxhash64(F.lit("end"), F.right(word, F.lit(shared))).alias("bucket"),
                 F.lit(0).cast("long").alias("least"), F.lit(shared).cast("long").alias("most")))
    rows = counts.select("word", "n", F.explode(halves).alias("b")).select("b.*", "word", "n")
    large = stored(rows.groupBy("bucket").count().where(F.col("count") > most_words).select("bucket"), "large_buckets")
    if large.isEmpty():
        return rows
    large = small_side(large)
    split = rows.join(large, "bucket", "left_semi")
    places = F.when(F.col("least") == 0, _parts(0, F.lit(shared - 1))).otherwise(
        _parts(shared, F.length("word")))
    return rows.join(large, "bucket", "left_anti").unionByName(
        split.select("word", "n", F.explode(places).alias("b")).select("b.*", "word", "n"))


def _learned(rows: pa.Table) -> pa.RecordBatch:
    """What each word of whole buckets learns: its near words' number, and the most frequent of them."""
    rows = rows.combine_chunks()
    bucket, least, most, n = (rows.column(c).to_numpy() for c in ("bucket", "least", "most", "n"))
    words = rows.column("word").combine_chunks()
    a, b = Acceptor(bucket, words).pairs_one_edit_apart(least, most)
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(word[first])), pa.array(np.diff(np.append(first, len(word)))), pa.array(n[near[first]]),
         words.take(pa.array(near[first]))], names=["word", "n_near", "near_n", "near_word"])


def _by_bucket(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Hand rows sorted by bucket to ``_learned``, in whole buckets of ``enough`` words together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= enough:
            rows = pa.Table.from_batches(waiting)
            bucket = rows.column("bucket").to_numpy()
            last = int(np.flatnonzero(np.diff(bucket, prepend=bucket[0] + 1))[-1])
            if last:
                yield _learned(rows.slice(0, last))
            waiting = rows.slice(last).to_batches()
    if sum(b.num_rows for b in waiting):
        yield _learned(pa.Table.from_batches(waiting))


def near_words(counts: DataFrame, shortest: int = SHORTEST, most_words: int = MOST_WORDS) -> DataFrame:
    """Add ``n_near``, ``near_n`` and ``near_word`` to ``[word, n]``, a table without repeated words.

    Near words differ by exactly one inserted, deleted or replaced letter.  ``near_word`` is the one
    with the greatest ``n``, the first by code point among equals, and ``near_n`` is its ``n``.
    Without a near word they are null and ``n_near`` is 0.  No word may be shorter than ``shortest``.
    """
    rows = _buckets(counts, shortest // 2, most_words).repartition("bucket").sortWithinPartitions("bucket", "word")
    found = rows.mapInArrow(functools.partial(_by_bucket, enough=most_words), NEIGHBOURS)
    every = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("near_n"),
                          F.lit(None).cast("string").alias("near_word"))
    best = F.min(F.when(F.col("near_n").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near_word")))
    return (every.unionByName(found, allowMissingColumns=True).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", (-F.col("best.n")).alias("near_n"), "best.near_word"))


def spelling_groups(counts: DataFrame, shortest: int = SHORTEST, times: int = 10,
                    most_words: int = MOST_WORDS) -> DataFrame:
    """``[word, form, root, n, n_near, form_n]`` of a table ``[word, n]`` without repeated words.

    ``form`` is the most frequent near word if it is at least ``times`` as frequent, else null;
    ``root`` is where following the forms ends, the word itself if it has none.
    """
    is_form = F.col("near_n") >= times * F.col("n")
    words = stored(near_words(counts, shortest, most_words).select(
        "word", F.when(is_form, F.col("near_word")).alias("form"), "n", "n_near",
        F.when(is_form, F.col("near_n")).alias("form_n")), "near_words")
    # n grows with every step, so chains are short; each round doubles what a link spans
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = small_side(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        joined = stored(roots.join(further, "root", "left"), "word_roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            break
    return words.join(small_side(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def misspelt(runs: DataFrame, one_in: int = 31) -> DataFrame:
    """``[word]`` of ``[doc_id, run]``, with one letter missing from about one run in ``one_in``.

    Which run and which letter follows from a checksum of document and run.  It makes misspellings
    whose right form is known, to see how well they are found.  A null id counts as an empty one.
    """
    run, length = F.col("run"), F.length("run")
    check = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (check % length).cast("int")
    shorter = F.concat(F.left(run, at), F.substr(run, at + 2))
    return runs.select(F.when(check % one_in == 0, shorter).otherwise(run).alias("word"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of the words of all documents, after some letters were left out of them.

    Null and empty texts have no words; repeated documents count each time.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return spelling_groups(stored(word_counts(misspelt(letter_runs(docs))), "word_counts"))
