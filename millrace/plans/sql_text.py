"""Building blocks of the result SQL the tests run on DuckDB.

Each job module keeps the SQL that states its result beside its code, as constants named
for what they compute; these fragments spell out the shared text rules once, in DuckDB's
dialect, over views named like the stored tables.
"""

# Whitespace-separated words: runs of characters other than space, tab, LF, CR, FF.
WORDS = "regexp_extract_all({c}, '[^ \\t\\n\\r\\f]+')"

# Java String.split(sep) on a one-character literal: trailing empty fields dropped.
JAVA_SPLIT = ("(CASE WHEN {c} = '' THEN [''] "
              "WHEN regexp_replace({c}, '[{s}]+$', '') = '' THEN []::VARCHAR[] "
              "ELSE string_split(regexp_replace({c}, '[{s}]+$', ''), '{s}') END)")

# Optional sign and ASCII digits within the signed 32-bit range, else NULL.
INT32 = "(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def words(c: str) -> str:
    return WORDS.format(c=c)


def java_split(c: str, sep: str) -> str:
    return JAVA_SPLIT.format(c=c, s=sep)


def int32(c: str) -> str:
    return INT32.format(c=c)


def score_records() -> str:
    """Score lines with fields and status, as a subquery."""
    parts = java_split("line", ",")
    score = int32("trim(f[3], ' ')")
    return f"""(SELECT path, "offset", line, f, len(f) AS n_fields, f[1] AS name, f[2] AS class_id,
               f[3] AS score_text, {score} AS score_int,
               CASE WHEN line = '' THEN 'empty_line' WHEN len(f) < 3 THEN 'too_few_fields'
                    WHEN {score} IS NULL THEN 'bad_score' ELSE 'ok' END AS status
        FROM (SELECT path, "offset", line, {parts} AS f FROM score_lines))"""


def edges(table: str, a: str, b: str) -> str:
    """First two whitespace tokens of lines with at least two, as a subquery."""
    return f"""(SELECT path, "offset", t[1] AS {a}, t[2] AS {b}
        FROM (SELECT path, "offset", {words('line')} AS t FROM {table}) WHERE len(t) >= 2)"""


def device_key(c: str = "device_id") -> str:
    k = f"lower(trim({c}, ' '))"
    return f"(CASE WHEN {k} <> '' AND {k} <> '00000000-0000-0000-0000-000000000000' THEN {k} END)"


def load_date(c: str = "data_date") -> str:
    return f"strptime(CAST({c} AS VARCHAR), '%Y%m%d')::DATE"
