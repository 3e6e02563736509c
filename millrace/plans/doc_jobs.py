"""Jobs over ``doc<TAB>text`` lines (``doc_lines``): term indexes, TF-IDF and near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import format_fields, whitespace_tokens
from millrace.operators.indexing import term_index
from millrace.operators.parsing import doc_text_lines
from millrace.operators.similarity import near_duplicates
from millrace.plans.common import good_rows, output_dir
from millrace.plans.sql_text import java_split, words
from millrace.session import checkpointed
from millrace.sinks.files import write_lines
from millrace.sources.files import read_line_table


def _doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_text_lines(read_line_table(spark, data_dir, "doc_lines"))


def term_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term to the docs of the lines holding it (once per line), written as ``term<TAB>docs``."""
    out = output_dir(spark, "term_index_job", out_dir)
    lines = good_rows(_doc_lines(spark, data_dir), F.col("_ok"), out + "/lines", "fewer than two tab-separated fields")
    index = term_index(lines, "doc", "text", " ")
    write_lines(index, format_fields(["term", "docs"], "\t"), out + "/index")
    back = spark.read.option("lineSep", "\n").text(out + "/index")
    # a term never holds a tab (the text is one tab field), so the first tab splits
    return back.select(F.regexp_extract("value", "\\A([^\\t]*)\\t", 1).alias("term"),
                       F.regexp_extract("value", "(?s)\\A[^\\t]*\\t(.*)\\z", 1).alias("docs"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc, text)`` per line split at the first tab; lines without a tab or doc are left out."""
    lines = read_line_table(spark, data_dir, "doc_lines")
    pos = F.instr("line", "\t")
    doc = F.when(pos > 0, F.substring("line", 1, pos - 1))
    text = F.when(pos > 0, F.expr("substring(line, instr(line, '\t') + 1)"))
    return lines.select(doc.alias("doc"), text.alias("text")).where(F.col("doc").isNotNull() & (F.col("doc") != ""))


def doc_term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tf * ln(D / df)`` for each document and term it holds."""
    docs = documents(spark, data_dir)
    terms = docs.select("doc", F.explode(whitespace_tokens("text")).alias("term"))
    tf = checkpointed(terms.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf")))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.select("doc").distinct().count()
    return (tf.join(df_, "term")
            .select("doc", "term", "tf", "df",
                    (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("tfidf")))


def near_duplicate_docs(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of documents whose sets of three-word runs are at least ``threshold`` alike."""
    return near_duplicates(documents(spark, data_dir), "doc", "text", threshold)


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

_DOC_FIELDS = f"""(SELECT f[1] AS doc, f[2] AS text FROM (
    SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[\t]+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, '[\t]+$', ''), chr(9)) END AS f FROM doc_lines)
    WHERE len(f) >= 2)"""

TERM_POSTINGS_SQL = f"""
SELECT term, string_agg(doc, ' ' ORDER BY doc) AS docs
FROM (SELECT doc, unnest(list_distinct({java_split('text', ' ')})) AS term FROM {_DOC_FIELDS}) GROUP BY term"""

TERM_TFIDF_SQL = f"""
WITH d AS (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS doc, substr(line, strpos(line, chr(9)) + 1) AS text
           FROM doc_lines WHERE strpos(line, chr(9)) > 1),
tf AS (SELECT doc, term, count(*)::BIGINT AS tf FROM (SELECT doc, unnest({words('text')}) AS term FROM d) GROUP BY 1, 2),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT doc) AS n FROM tf)
SELECT tf.doc, tf.term, tf.tf, df.df, tf.tf * ln((SELECT n FROM n) / df.df) AS tfidf FROM tf JOIN df USING (term)"""
