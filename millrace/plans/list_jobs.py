"""Jobs over keyed item lists (``keyed_lists``: ``id|item,item,...``).

Splits keep empty fields: ``a,,b`` holds an empty item.  Lines without ``|`` are bad rows.
Frequent pairs and itemsets count each line (repeats included) that holds all the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.indexing import inverted_index
from millrace.operators.itemsets import frequent_itemsets as mine_itemsets
from millrace.operators.itemsets import frequent_pairs
from millrace.operators.parsing import keyed_lists
from millrace.plans.common import good_rows, output_dir
from millrace.sources.files import read_line_table

PAIR_SUPPORT = 0.005
ITEMSET_SUPPORT = 0.01


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_lists(read_line_table(spark, data_dir, "keyed_lists"), keep=("path", "offset", "line"))


def inverted_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per item with every id holding it, sorted and joined with ``,``."""
    out = output_dir(spark, "inverted_index_job", out_dir)
    lists = good_rows(_lists(spark, data_dir), F.col("_ok"), out + "/lines", "no '|'")
    return inverted_index(lists, "id", "items", ",")


def item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line with ``|``: ``line_id`` and its distinct non-empty items."""
    lists = _lists(spark, data_dir).where("_ok")
    return lists.select(
        F.concat_ws("#", "path", F.col("offset").cast("string")).alias("line_id"),
        F.array_distinct(F.filter("items", lambda x: x != "")).alias("items"),
    )


def keyed_lists_merge_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: the sorted distinct non-empty items of all its lines and its line count."""
    lists = _lists(spark, data_dir).where("_ok")
    rows = lists.select("id", F.posexplode_outer(F.filter("items", lambda x: x != "")).alias("pos", "item"))
    return rows.groupBy("id").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("n_lines"),
    )


def frequent_item_pairs(spark: SparkSession, data_dir: str, support: float = PAIR_SUPPORT) -> DataFrame:
    return frequent_pairs(item_sets(spark, data_dir), support)


def frequent_itemsets(spark: SparkSession, data_dir: str, support: float = ITEMSET_SUPPORT) -> DataFrame:
    return mine_itemsets(item_sets(spark, data_dir), support)


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

_LISTS = """(SELECT path, "offset", f[1] AS id, string_split(f[2], ',') AS items
    FROM (SELECT path, "offset", string_split(line, '|') AS f FROM keyed_lists) WHERE len(f) >= 2)"""

ITEM_POSTINGS_SQL = f"""
SELECT item, string_agg(id, ',' ORDER BY id) AS ids
FROM (SELECT id, unnest(items) AS item FROM {_LISTS}) GROUP BY item"""

MERGED_LISTS_SQL = f"""
SELECT l.id, coalesce(i.items, []::VARCHAR[]) AS items, l.n_lines
FROM (SELECT id, count(*)::BIGINT AS n_lines FROM {_LISTS} GROUP BY id) l
LEFT JOIN (SELECT id, list_sort(list_distinct(list(item))) AS items
           FROM (SELECT id, unnest(items) AS item FROM {_LISTS}) WHERE item <> '' GROUP BY id) i
ON l.id = i.id"""

FREQUENT_PAIRS_SQL = f"""
WITH t AS (SELECT path, "offset", list_distinct(list_filter(items, lambda x: x <> '')) AS s FROM {_LISTS}),
occ AS (SELECT path, "offset", unnest(s) AS item FROM t),
total AS (SELECT count(*) AS n FROM t)
SELECT a.item AS item_a, b.item AS item_b, count(*)::BIGINT AS support
FROM occ a JOIN occ b ON a.path = b.path AND a."offset" = b."offset" AND a.item < b.item
GROUP BY 1, 2 HAVING count(*) * 200 >= (SELECT n FROM total)"""
