"""Parsers that turn raw text lines into typed rows, each with a bad-row rule.

Parsers never stop at the first bad line unless asked to: they add the parsed columns and
a reason, and the caller keeps good rows and quarantines the rest (path, offset, line and
reason), so that one malformed line in 100 TB does not cost a rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.text import (
    field_at,
    field_count,
    parse_int,
    slice_text,
    split_fields,
    split_keep_empty,
    whitespace_tokens,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_tokens(df: DataFrame, col: str, sep: str, drop_empty: bool = False,
                   name: str = "token", keep: Sequence[str] = ()) -> DataFrame:
    """One row per ``String.split(sep)`` token of ``col``."""
    out = df.select(*keep, F.explode(split_fields(col, sep)).alias(name))
    return out.where(F.col(name) != "") if drop_empty else out


def parse_pairs(df: DataFrame, col: str = "line", names: tuple[str, str] = ("key", "value"),
                exact: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Two whitespace-separated tokens per line, plus ``_ok``.

    ``exact=True`` accepts only lines of exactly two tokens (score lines); ``exact=False``
    takes the first two tokens of any line with at least two (edge lines).
    """
    tokens = whitespace_tokens(col)
    n = field_count(tokens)
    ok = (n == 2) if exact else (n >= 2)
    return df.select(
        *keep,
        F.when(ok, field_at(tokens, 0)).alias(names[0]),
        F.when(ok, field_at(tokens, 1)).alias(names[1]),
        ok.alias("_ok"),
    )


def parse_edges(df: DataFrame, child: str = "child", parent: str = "parent",
                keep: Sequence[str] = ("path", "offset", "line")) -> DataFrame:
    """Child-parent (or any two-column) edge lines: first two tokens, ``_ok`` when present."""
    return parse_pairs(df, "line", (child, parent), exact=False, keep=keep)


def parse_fixed_width(df: DataFrame, col: str, layout: Sequence[tuple[str, int, int, str]],
                      keep: Sequence[str] = ()) -> DataFrame:
    """Cut fields by zero-based, end-exclusive code-point offsets.

    ``layout`` holds ``(name, start, end, type)`` with type ``"string"`` or ``"int"``.
    An ``int`` field must be an optional sign and ASCII digits.  ``_ok`` is false for a line
    shorter than the layout or with a bad integer field.
    """
    c = _col(col)
    needed = max(end for _, _, end, _ in layout)
    ok = F.length(c) >= needed
    cols = []
    for name, start, end, typ in layout:
        raw = slice_text(c, start, end)
        if typ == "int":
            val = parse_int(raw)
            ok = ok & val.isNotNull()
        else:
            val = raw
        cols.append(val.alias(name))
    ok = F.coalesce(ok, F.lit(False))
    return df.select(*keep, *cols, ok.alias("_ok"))


def parse_readings(df: DataFrame) -> DataFrame:
    """Weather lines: year at [0,4) and a signed integer reading at [8,10)."""
    return parse_fixed_width(df, "line", [("year", 0, 4, "string"), ("reading", 8, 10, "int")],
                             keep=("path", "offset", "line"))


def score_records(df: DataFrame) -> DataFrame:
    """Comma-separated ``name,class,score`` lines with their status.

    Columns: path, offset, line, name, class_id, score_text, score, status.  ``status`` is
    ``empty_line``, ``too_few_fields``, ``bad_score`` or ``ok``; ``score`` is the trimmed third
    field as int, null unless ok.
    """
    parts = split_fields("line", ",")
    n = F.size(parts)
    score_text = field_at(parts, 2)
    score = parse_int(score_text, trim=True)
    status = (
        F.when(F.col("line") == "", "empty_line")
        .when(n < 3, "too_few_fields")
        .when(score.isNull(), "bad_score")
        .otherwise("ok")
    )
    return df.select(
        "path", "offset", "line",
        field_at(parts, 0).alias("name"),
        field_at(parts, 1).alias("class_id"),
        score_text.alias("score_text"),
        F.when(status == "ok", score).alias("score"),
        status.alias("status"),
        n.alias("n_fields"),
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to the declared types and add ``_violation`` naming the first null non-null field."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    violation = F.lit(None).cast("string")
    for f in reversed(schema.fields):
        if not f.nullable:
            violation = F.when(F.col(f.name).isNull(), F.lit(f"null {f.name}")).otherwise(violation)
    return df.select(*[c for c in df.columns if c not in schema.fieldNames()], *cols).withColumn("_violation", violation)



def explode_keyed_list(df: DataFrame, col: str = "line", key_sep: str = "|", item_sep: str = ",",
                       keep: Sequence[str] = ()) -> DataFrame:
    """``id<key_sep>item<item_sep>item...`` lines to one ``(id, item)`` row per item occurrence.

    Both splits keep empty fields; lines without ``key_sep`` are dropped (see ``keyed_lists``).
    """
    parsed = keyed_lists(df, col, key_sep, item_sep, keep=keep).where("_ok")
    return parsed.select(*keep, "id", F.explode("items").alias("item"))


def keyed_lists(df: DataFrame, col: str = "line", key_sep: str = "|", item_sep: str = ",",
                keep: Sequence[str] = ()) -> DataFrame:
    """Parse keyed lists into ``id``, ``items`` (every field kept) and ``_ok`` (has a separator)."""
    fields = split_keep_empty(col, key_sep)
    ok = F.size(fields) >= 2
    return df.select(
        *keep,
        F.when(ok, field_at(fields, 0)).alias("id"),
        F.when(ok, split_keep_empty(field_at(fields, 1), item_sep)).alias("items"),
        ok.alias("_ok"),
    )


def doc_text_lines(df: DataFrame, keep: Sequence[str] = ("path", "offset", "line")) -> DataFrame:
    """``doc<TAB>text`` lines split at tabs with trailing empty fields dropped.

    ``_ok`` needs at least two fields; ``doc`` is field one and ``text`` field two.
    """
    parts = split_fields("line", "\t")
    ok = F.size(parts) >= 2
    return df.select(*keep, F.when(ok, field_at(parts, 0)).alias("doc"),
                     F.when(ok, field_at(parts, 1)).alias("text"), ok.alias("_ok"))
