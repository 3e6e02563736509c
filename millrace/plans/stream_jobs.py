"""Streaming jobs run to completion over the files present (``availableNow`` trigger).

Each run gets a fresh table and checkpoint in the shared work folder and returns the
table after the stream has drained; the same functions in ``millrace.streaming`` run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.common import output_dir
from millrace.streaming import incremental, visits


def _source(data_dir: str, table: str) -> str:
    """A glob matching the table's file(s); a file stream watches the glob for new files."""
    return f"{data_dir.rstrip('/')}/{table}.[p]arquet"


def word_count_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "word_count_streaming", out_dir)
    q = incremental.word_counts(spark, _source(data_dir, "text_lines"), out + "/counts", out + "/checkpoint")
    q.awaitTermination()
    return incremental.read_word_counts(spark, out + "/counts")


def device_profile_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "device_profile_stream_upsert", out_dir)
    q = incremental.device_profiles(spark, _source(data_dir, "device_info"), out + "/profiles", out + "/checkpoint")
    q.awaitTermination()
    return incremental.read_device_profiles(spark, out + "/profiles")


def term_index_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "term_index_incremental", out_dir)
    queries = incremental.term_index(spark, _source(data_dir, "doc_lines"), out + "/index", out + "/checkpoint",
                                     out + "/quarantine")
    for q in queries:
        q.awaitTermination()
    return incremental.read_term_index(spark, out + "/index")


def user_visits_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's visits, corrected as late events come in."""
    out = output_dir(spark, "user_visits_stream", out_dir)
    visits.user_visits(spark, _source(data_dir, "events"), out + "/visits", out + "/checkpoint").awaitTermination()
    return visits.read_visits(spark, out + "/visits")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating the result, used by the tests.
# ---------------------------------------------------------------------------

USER_VISITS_SQL = """
WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 6 HOURS)
             OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS nth FROM e)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events,
       coalesce(list_sort(list(DISTINCT event_type) FILTER (event_type IS NOT NULL)), []) AS event_types
FROM v GROUP BY user_id, nth"""
