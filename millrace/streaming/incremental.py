"""Structured Streaming jobs that keep tables current as new files arrive.

All three read a directory (or file glob) of Parquet rows as a file stream and commit each
micro-batch into a table, with Spark's checkpoint recording progress:

* ``word_counts``: running counts live in Spark's state store (``groupBy().count()`` in
  update mode); each micro-batch appends the changed words' absolute counts to a keyed
  log, so replaying a batch after a crash rewrites the same rows.
* ``device_profiles``: the profile aggregation (chosen report, earliest sighting, load
  dates) lives in the state store the same way; each micro-batch appends the changed
  devices' complete profiles to a keyed log.
* ``term_index``: each micro-batch appends the postings of its own lines, and readers join a
  term's lists from all batches (bad lines go to a quarantine stream with its own checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import session
from millrace.functions.text import whitespace_tokens
from millrace.operators.indexing import term_postings
from millrace.operators.parsing import doc_text_lines
from millrace.operators.profiles import PROFILE_COLUMNS, profile_state, profiles
from millrace.sinks.keyed_log import KeyedLog


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# Micro-batch interval of a continuously running stream.
TRIGGER_INTERVAL = "10 seconds"


def run_stream(query_builder, checkpoint: str, available_now: bool = True):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


# ---------------------------------------------------------------------------
# word counts
# ---------------------------------------------------------------------------


def word_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the running word count; returns the ``StreamingQuery``.

    Counts live in the state store; each micro-batch appends the changed words' absolute
    counts to a keyed log, so a replayed batch rewrites the same rows.
    """
    schema = spark.read.parquet(source).select("line").schema
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    counts = lines.select(F.explode(whitespace_tokens("line")).alias("word")).groupBy("word").count()
    log = KeyedLog(spark, table, "word")

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch.select("word", F.col("count").cast("bigint").alias("n")), batch_id)

    return run_stream(counts.writeStream.outputMode("update").foreachBatch(commit), checkpoint, available_now)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    return KeyedLog(spark, table, "word").current("word string, n bigint")


# ---------------------------------------------------------------------------
# device profiles
# ---------------------------------------------------------------------------


def device_profiles(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the profile stream; returns the ``StreamingQuery``.

    The profile state (chosen report, earliest sighting, load dates) is a streaming
    aggregation kept in the state store; each micro-batch appends the changed devices'
    complete profiles to a keyed log.
    """
    schema = spark.read.parquet(source).schema
    rows = file_stream(spark, source, schema, max_files_per_trigger)
    log = KeyedLog(spark, table, "device_key")
    state = profile_state(rows)

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(profiles(batch), batch_id)

    return run_stream(state.writeStream.outputMode("update").foreachBatch(commit), checkpoint, available_now)


def read_device_profiles(spark: SparkSession, table: str) -> DataFrame:
    return KeyedLog(spark, table, "device_key").current().select(*PROFILE_COLUMNS)


# ---------------------------------------------------------------------------
# term index
# ---------------------------------------------------------------------------


def term_index(spark: SparkSession, source: str, table: str, checkpoint: str, quarantine: str,
               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the incremental term index; returns the index and quarantine ``StreamingQuery``s.

    Bad lines of each micro-batch go to its own quarantine folder.  Postings (a term once per
    line that holds it) are written by micro-batch, one sorted list per term, so a batch costs
    what it adds and not what the index already holds.  A replayed batch rewrites its own
    folder, so no posting is doubled or lost.
    """
    schema = spark.read.parquet(source).select("path", "offset", "line").schema
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    parsed = doc_text_lines(lines)
    bad = parsed.where(~F.col("_ok")).select("path", "offset", "line")
    postings = term_postings(parsed.where("_ok"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        lists = batch.groupBy("term").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        lists.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    def commit_bad(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    index_query = run_stream(postings.writeStream.foreachBatch(commit), checkpoint + "/index",
                       available_now)
    bad_query = run_stream(bad.writeStream.foreachBatch(commit_bad), checkpoint + "/quarantine", available_now)
    return index_query, bad_query


def read_term_index(spark: SparkSession, table: str) -> DataFrame:
    """``[term, docs]``: every term's documents over all batches, sorted and joined by blanks."""
    if not session.exists(spark, table):
        return spark.createDataFrame([], "term string, docs string")
    lists = spark.read.parquet(table)
    return lists.groupBy("term").agg(F.array_join(F.sort_array(F.flatten(F.collect_list("docs"))), " ").alias("docs"))
