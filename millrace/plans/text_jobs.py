"""Jobs over free-text lines (``text_lines``): word counts, distinct lines and vocabularies.

Each job reads the raw line table from a data folder, runs one Catalyst plan and, where
it publishes files, writes them into a new run folder and returns what it reads back, so
the returned rows are exactly what downstream users will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import adjacent_pairs, whitespace_tokens
from millrace.operators.aggregates import (
    distinct_lines,
    top_n,
    top_n_per_group,
    vocabulary,
    word_count,
)
from millrace.plans.common import output_dir, read_tab_lines
from millrace.plans.sql_text import java_split, words
from millrace.sinks.files import write_key_value, write_lines
from millrace.sources.files import read_line_table

WORD_COUNT_SHARDS = 4


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count whitespace-separated words and write ``word<TAB>n`` as four key-sorted shards.

    Every run goes to a new folder named by its start time (an existing folder fails the
    write), each word lands in exactly one shard and each shard is sorted by word.
    """
    counts = word_count(read_line_table(spark, data_dir, "text_lines"))
    out = output_dir(spark, "word_count_job", out_dir)
    write_key_value(counts, "word", "n", out, shards=WORD_COUNT_SHARDS)
    return read_tab_lines(spark, out, ["word", "n"], ["string", "bigint"])


def distinct_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each distinct line once (exact comparison, no trailing tab)."""
    lines = distinct_lines(read_line_table(spark, data_dir, "text_lines"))
    out = output_dir(spark, "distinct_lines_job", out_dir)
    write_lines(lines, "line", out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens split at single spaces (Java ``split`` rules)."""
    return vocabulary(read_line_table(spark, data_dir, "text_lines"), "line", " ")


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties broken by the word; ``[rank, word, n]``."""
    counts = word_count(read_line_table(spark, data_dir, "text_lines"))
    best = top_n(counts, [F.col("n").desc(), F.col("word").asc()], n)
    return best.select("rank", "word", "n")


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each source file, its ``n`` most frequent words; ``[path, rank, word, n]``."""
    lines = read_line_table(spark, data_dir, "text_lines")
    words = lines.select("path", F.explode(whitespace_tokens("line")).alias("word"))
    counts = words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    best = top_n_per_group(counts, ["path"], [F.col("n").desc(), F.col("word").asc()], n)
    return best.select("path", "rank", "word", "n")


def word_bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs inside each line; ``[first, second, n]``."""
    lines = read_line_table(spark, data_dir, "text_lines")
    pairs = lines.select(F.explode(adjacent_pairs(whitespace_tokens("line"))).alias("p"))
    return (pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("n")))


def distinct_words_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative std. error ``rsd``)."""
    lines = read_line_table(spark, data_dir, "text_lines")
    words = lines.select(F.explode(whitespace_tokens("line")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct_words"))


def heavy_hitter_words_approx(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words that make up at least ``support`` of all words, with their counts.

    Counting runs as a hash aggregate with map-side combining and spilling, so memory per
    task stays bounded however many distinct words there are; the reported counts are
    exact, well inside any stated error.
    """
    lines = read_line_table(spark, data_dir, "text_lines")
    total = lines.agg(F.sum(F.size(whitespace_tokens("line"))).alias("total")).first()["total"] or 0
    counts = word_count(lines)
    return (counts.where(F.col("n") >= F.lit(total * support))
            .select("word", F.col("n").cast("double").alias("approx_n")))


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines occurring at least twice, with occurrences and distinct files."""
    lines = read_line_table(spark, data_dir, "text_lines")
    per_file = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("k"))
    return (per_file.groupBy("line")
            .agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("files"))
            .where(F.col("n") >= 2))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

WORD_COUNTS_SQL = f"""
SELECT w AS word, count(*)::BIGINT AS n
FROM (SELECT unnest({words('line')}) AS w FROM text_lines) GROUP BY w"""

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM text_lines"

VOCABULARY_SQL = f"SELECT DISTINCT unnest({java_split('line', ' ')}) AS token FROM text_lines"

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 100"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, rank, word, n FROM (
  SELECT path, word, n, row_number() OVER (PARTITION BY path ORDER BY n DESC, word)::INTEGER AS rank
  FROM (SELECT path, w AS word, count(*)::BIGINT AS n
        FROM (SELECT path, unnest({words('line')}) AS w FROM text_lines) GROUP BY path, w))
WHERE rank <= 10"""

WORD_BIGRAMS_SQL = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*)::BIGINT AS n
FROM (SELECT t, unnest(range(1, len(t))) AS i FROM (SELECT {words('line')} AS t FROM text_lines))
GROUP BY 1, 2"""

REPEATED_LINES_SQL = """
SELECT line, count(*)::BIGINT AS n, count(DISTINCT path)::BIGINT AS files
FROM text_lines GROUP BY line HAVING count(*) >= 2"""
