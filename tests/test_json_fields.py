"""Fields of JSON lines: types found, typed columns, and what doesn't fit them."""

import json
from collections import Counter

from line_tables import write_lines_table

from millrace.operators.json_fields import column_names
from millrace.plans.people_jobs import json_fields_to_table

LINES = [
    '{"name":"ann","age":30,"a":{"b":1.0,"c":{}},"tags":[1,{"x":2}]}', ' {"name":"bo","age":"31","Name":null}\t',
    '{"age":1e2,"age":7,"a":{"b":2e0}}', '{"age":99999999999999999999999}', '{"name":"\\u00e9\\ud800","ok":true,"path":"p"}',
    '{"a.b":5}', "", "  ", "[1]", "{} x", '{"n":NaN}', '{"name":"cut', "null", "{}", '{"line":-0}', '{"a":{"b":null}}',
]
WANT = {
    ("name", "text"): 3, ("age", "integer"): 3, ("age", "text"): 1, ("a", "object"): 3, ("a.b", "decimal"): 2,
    ("a.b", "integer"): 1, ("a.b", "null"): 1, ("a.c", "object"): 1, ("tags", "list"): 1, ("Name", "null"): 1,
    ("ok", "boolean"): 1, ("path", "text"): 1, ("line", "integer"): 1,
}


def test_fields_and_table(spark, scratch):
    write_lines_table(spark, scratch + "/in", "person_json", LINES)
    found = json_fields_to_table(spark, scratch + "/in", scratch + "/out").collect()
    assert {(r["path"], r["type"]): r["lines"] for r in found} == WANT and len(found) == len(WANT)
    assert {r["path"] for r in found if not r["common"]} == {"Name"}

    table = spark.read.parquet(scratch + "/out")
    kinds = dict(table.dtypes)
    assert (kinds["age"], kinds["a.b"], kinds["ok"], kinds["tags"], kinds["path_2"], kinds["line_2"]) == (
        "bigint", "double", "boolean", "string", "string", "bigint")
    rows = sorted(table.where("kind = 'good'").collect(), key=lambda r: r["offset"])
    assert [r["age"] for r in rows] == [30, None, 7, None, None, None, None, None, None]
    assert [r["a.b"] for r in rows] == [1.0, None, 2.0, None, None, 5.0, None, None, None]
    assert rows[0]["tags"] == '[1,{"x":2}]' and rows[4]["name"] == "é�" and rows[4]["path_2"] == "p"
    assert [json.loads(r["other_fields"]) if r["other_fields"] else {} for r in rows[:4]] == [
        {}, {"age": "31", "Name": None}, {}, {"age": 99999999999999999999999}]
    bad = table.where("kind = 'quarantine'").collect()
    assert sorted(r["line"] for r in bad) == sorted(["[1]", "{} x", '{"n":NaN}', '{"name":"cut', "null"])


def test_counts_on_all_lines(spark, sf001):
    def walk(value, inside=""):
        for k, v in value.items():
            kind = {type(None): "null", bool: "boolean", int: "integer", float: "decimal", str: "text", list: "list",
                    dict: "object"}[type(v)]
            yield inside + k, kind
            if kind == "object":
                yield from walk(v, inside + k + ".")

    want, total = Counter(), 0
    for (line,) in spark.read.parquet(f"{sf001}/person_json.parquet").select("line").collect():
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            total += 1
            want.update(set(walk(value)))
    found = json_fields_to_table(spark, sf001).collect()
    assert {(r["path"], r["type"]): r["lines"] for r in found} == want
    for r in found:
        filled = sum(n for (p, t), n in want.items() if p == r["path"] and t != "null")
        assert r["common"] == (filled >= 0.01 * total)


def test_column_names_differ_in_any_case():
    assert column_names(["Name", "name", "line", "name_2"], ["line"]) == {
        "Name": "Name", "line": "line_2", "name": "name_2", "name_2": "name_2_2"}
