import re

import pytest

from millrace.functions.text import parse_int, split_fields, split_keep_empty, whitespace_tokens

SPLIT_CASES = [
    ("a,b,,", ["a", "b"], ["a", "b", "", ""]),
    (",a", ["", "a"], ["", "a"]),
    ("a,,b", ["a", "", "b"], ["a", "", "b"]),
    (",,", [], ["", "", ""]),
    ("", [""], [""]),
]


@pytest.mark.parametrize("text,java_split,keep_all", SPLIT_CASES)
def test_split_rules(spark, text, java_split, keep_all):
    row = spark.createDataFrame([(text,)], "s string").select(
        split_fields("s", ",").alias("a"), split_keep_empty("s", ",").alias("b")).first()
    assert row.a == java_split
    assert row.b == keep_all


def test_split_on_regex_metacharacter(spark):
    row = spark.createDataFrame([("a|b||",)], "s string").select(split_fields("s", "|").alias("a")).first()
    assert row.a == ["a", "b"]


def test_whitespace_tokens_keep_vertical_tab_and_nbsp(spark):
    text = " to be\tto \x0bx y\r\nz\f"
    row = spark.createDataFrame([(text,)], "s string").select(whitespace_tokens("s").alias("t")).first()
    assert row.t == ["to", "be", "to", "\x0bx y", "z"]


@pytest.mark.parametrize("text,trim,expected", [
    ("+5", False, 5), ("007", False, 7), (" 12 ", False, None), (" 12 ", True, 12), ("1.5", False, None),
    ("", False, None), ("2147483648", False, None), ("-2147483648", False, -2147483648),
    ("١٢", False, None), ("12\n", False, None),
])
def test_parse_int(spark, text, trim, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_int("s", trim).alias("v")).first()
    assert row.v == expected


def test_parse_int_under_both_ansi_modes(spark):
    df = spark.createDataFrame([("x1",), ("99999999999",), ("42",)], "s string")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        try:
            assert [r.v for r in df.select(parse_int("s").alias("v")).collect()] == [None, None, 42]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def _java_split(s, sep):
    """String.split(sep) for a one-character literal separator, written out in Python."""
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _java_tokens(s):
    return [t for t in re.split("[ \t\n\r\f]+", s) if t]


def test_split_and_tokens_match_java_rules_on_random_text(spark):
    import random
    rnd = random.Random(17)
    alphabet = ["a", "b", ",", ",", " ", "\t", "\x0b", "|", "é", "\r"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", split_fields("s", ",").alias("c"), split_fields("s", "|").alias("p"),
                    whitespace_tokens("s").alias("w")).collect()
    for r in got:
        assert r.c == _java_split(r.s, ","), r.s
        assert r.p == _java_split(r.s, "|"), r.s
        assert r.w == _java_tokens(r.s), r.s
