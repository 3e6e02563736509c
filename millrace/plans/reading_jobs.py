"""Jobs over fixed-width weather readings (``reading_lines``) and integer lines
(``number_lines``).

A reading line holds the year at code points [0,4) and a signed two-character reading at
[8,10); anything after position 10 (station, quality text) is ignored.  Short lines and
readings that are not an optional sign and ASCII digits are bad rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import parse_int, slice_text, whitespace_tokens
from millrace.operators.aggregates import max_by_key
from millrace.operators.parsing import parse_readings
from millrace.operators.ranking import dense_rank_values
from millrace.plans.common import good_rows, output_dir, read_tab_lines
from millrace.plans.sql_text import int32, words
from millrace.sinks.files import write_key_value
from millrace.sources.files import read_line_table

# The running maximum of the classic job starts here, so no year reports less.
READING_FLOOR = -1


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_line_table(spark, data_dir, "reading_lines"))


def max_reading_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest reading per year (never below -1); one year-sorted file; bad lines quarantined."""
    out = output_dir(spark, "max_reading_job", out_dir)
    rows = good_rows(_readings(spark, data_dir), F.col("_ok"), out + "/lines", "short line or bad reading")
    best = max_by_key(rows, "year", "reading", floor=READING_FLOOR, name="max_reading")
    write_key_value(best, "year", "max_reading", out + "/max", shards=1)
    return read_tab_lines(spark, out + "/max", ["year", "max_reading"], ["string", "int"])


def reading_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _readings(spark, data_dir).where("_ok")
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg("reading").alias("avg_reading"),
    )


def reading_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median reading per year from a quantile sketch (rank error at most n/accuracy)."""
    rows = _readings(spark, data_dir).where("_ok")
    return rows.groupBy("year").agg(
        F.percentile_approx("reading", 0.5, accuracy).cast("double").alias("median_reading"))


def station_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading of every station and month beside the station's mean for that calendar month.

    Only lines that name a station (``ST`` and digits) after the reading count.  Sums by month
    are combined before the window, which then sees one row per station, year and month.
    """
    line = F.col("line")
    station = F.get(whitespace_tokens(F.substring(line, 11, 2_147_483_647)), 0)
    rows = read_line_table(spark, data_dir, "reading_lines").select(
        station.alias("station"), slice_text(line, 0, 4).alias("year"), slice_text(line, 4, 6).alias("month"),
        slice_text(line, 8, 10).alias("reading"))
    good = (F.col("station").rlike("\\AST[0-9]+\\z") & F.col("year").rlike("\\A[0-9]{4}\\z")
            & F.col("month").rlike("\\A(0[1-9]|1[0-2])\\z") & F.col("reading").rlike("\\A[+-]?[0-9]+\\z"))
    months = rows.where(good).groupBy("station", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("reading").cast("int")).alias("total"))
    all_years = Window.partitionBy("station", "month")
    return months.select("station", "year", "month", "readings", (F.col("total") / F.col("readings")).alias("mean_reading"),
                         (F.sum("total").over(all_years) / F.sum("readings").over(all_years)).alias("normal_reading"))


def rank_numbers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     target_per_bucket: int | None = None) -> DataFrame:
    """Number the distinct integers 1..n ascending; write ``rank<TAB>value`` sorted by rank."""
    lines = read_line_table(spark, data_dir, "number_lines")
    parsed = lines.select("path", "offset", "line", parse_int("line").alias("value"))
    out = output_dir(spark, "rank_numbers_job", out_dir)
    parsed = good_rows(parsed, F.col("value").isNotNull(), out + "/lines", "not a 32-bit integer")
    kwargs = {} if target_per_bucket is None else {"target_per_bucket": target_per_bucket}
    ranks = dense_rank_values(parsed, "value", **kwargs)
    write_key_value(ranks, "rank", "value", out + "/ranks")
    return read_tab_lines(spark, out + "/ranks", ["rank", "value"], ["bigint", "int"])


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

_GOOD_READINGS = f"""(SELECT substr(line, 1, 4) AS year, {int32('substr(line, 9, 2)')} AS reading
    FROM reading_lines WHERE length(line) >= 10 AND {int32('substr(line, 9, 2)')} IS NOT NULL)"""

YEAR_MAX_READING_SQL = f"""
SELECT year, greatest(max(reading), -1)::INTEGER AS max_reading FROM {_GOOD_READINGS} GROUP BY year"""

YEAR_READING_STATS_SQL = f"""
SELECT year, count(*)::BIGINT AS n, min(reading)::INTEGER AS min_reading, max(reading)::INTEGER AS max_reading,
       avg(reading)::DOUBLE AS avg_reading
FROM {_GOOD_READINGS} GROUP BY year"""

NUMBER_RANKS_SQL = f"""
SELECT row_number() OVER (ORDER BY value)::BIGINT AS rank, value
FROM (SELECT DISTINCT {int32('line')} AS value FROM number_lines) WHERE value IS NOT NULL"""

STATION_MONTHS_SQL = f"""
WITH good AS (SELECT {words('substr(line, 11)')}[1] AS station, substr(line, 1, 4) AS year, substr(line, 5, 2) AS month,
                     {int32('substr(line, 9, 2)')} AS reading
    FROM reading_lines WHERE regexp_full_match(substr(line, 1, 6), '[0-9]{{4}}(0[1-9]|1[0-2])')),
m AS (SELECT station, year, month, count(*)::BIGINT AS readings, sum(reading) AS total FROM good
      WHERE regexp_full_match(station, 'ST[0-9]+') AND reading IS NOT NULL GROUP BY ALL)
SELECT station, year, month, readings, (total / readings)::DOUBLE AS mean_reading,
       (sum(total) OVER w / sum(readings) OVER w)::DOUBLE AS normal_reading
FROM m WINDOW w AS (PARTITION BY station, month)"""
