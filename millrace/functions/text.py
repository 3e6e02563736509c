"""Column functions for splitting, cutting, parsing and formatting text.

All of them are built from Spark SQL expressions, so they run inside whole-stage code
generation with no Python worker.  They reproduce the text rules of classic JVM batch
jobs exactly:

* ``whitespace_tokens`` splits like ``java.util.StringTokenizer``: on runs of space, tab,
  line feed, carriage return and form feed only (vertical tab and no-break space stay
  inside words).
* ``split_fields`` behaves like ``String.split(sep)``: trailing empty fields are dropped,
  a line of separators gives no field, and the empty string gives one empty field.
* ``split_keep_empty`` behaves like ``String.split(sep, -1)``: every field is kept.
* ``parse_int`` accepts an optional sign and ASCII digits within the signed 32-bit range,
  nothing else (no blanks unless ``trim``, no fractions, no non-ASCII digits).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The five separators of java.util.StringTokenizer's default delimiter set.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f]"
WORD_PATTERN = "[^ \\t\\n\\r\\f]+"
INT_PATTERN = "\\A[+-]?[0-9]+\\z"
DECIMAL_PATTERN = "\\A[+-]?[0-9]+([.][0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(col: Column | str) -> Column:
    """Array of words: maximal runs of characters other than space, tab, LF, CR, FF."""
    return F.regexp_extract_all(_col(col), F.lit(WORD_PATTERN), 0)


def _quote(sep: str) -> str:
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", sep)


def split_fields(col: Column | str, sep: str) -> Column:
    """``String.split(sep)``: split on a literal, dropping trailing empty fields."""
    c = _col(col)
    q = _quote(sep)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        # a pattern tied to the start takes linear time, one tied to the end does not
        stripped = F.reverse(F.regexp_replace(F.reverse(c), f"\\A(?:{_quote(sep[::-1])})+", ""))
    empty = F.array().cast(ArrayType(StringType()))
    return (
        F.when(c.isNull(), F.lit(None).cast(ArrayType(StringType())))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, q, -1))
    )


def split_keep_empty(col: Column | str, sep: str) -> Column:
    """``String.split(sep, -1)``: split on a literal, keeping every field."""
    return F.split(_col(col), _quote(sep), -1)


def field_at(arr: Column | str, i: int) -> Column:
    """Zero-based element, null when out of range (never fails)."""
    return F.get(_col(arr), i)


def field_count(arr: Column | str) -> Column:
    return F.size(_col(arr))


def slice_text(col: Column | str, start: int, end: int) -> Column:
    """Zero-based, end-exclusive substring counted in code points."""
    return F.substring(_col(col), start + 1, end - start)


def parse_int(col: Column | str, trim: bool = False) -> Column:
    """Text to int: optional sign and ASCII digits within the 32-bit range, else null."""
    c = _col(col)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_decimal(col: Column | str, trim: bool = True) -> Column:
    """Text to double when it is a plain decimal number (sign, digits, fraction), else null."""
    c = _col(col)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def format_fields(cols: Iterable[Column | str], sep: str, prefix: str = "", suffix: str = "") -> Column:
    """Values as text joined by a literal; nulls print as ``null`` like JVM string concatenation."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    body = F.concat_ws(sep, *parts)
    if prefix or suffix:
        return F.concat(F.lit(prefix), body, F.lit(suffix))
    return body


def join_list(arr: Column | str, sep: str) -> Column:
    return F.array_join(_col(arr), sep)


def distinct_items(arr: Column | str) -> Column:
    return F.array_distinct(_col(arr))


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(_col(col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def adjacent_pairs(arr: Column | str) -> Column:
    """Array of structs (first, second) for each element and the next one."""
    a = _col(arr)
    n = F.size(a)
    return F.when(
        n >= 2,
        F.arrays_zip(
            F.slice(a, 1, n - 1).alias("first"),
            F.slice(a, 2, n - 1).alias("second"),
        ),
    ).otherwise(F.array().cast("array<struct<first:string,second:string>>"))
