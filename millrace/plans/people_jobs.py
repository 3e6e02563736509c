"""Jobs over JSON lines of people (``person_json``).

Each line is parsed with Spark's JSON-to-variant parser, which keeps the JSON type of every
value: an age written as the string ``"19"`` is a string, not a number, and a truncated
object fails to parse instead of silently becoming nulls.  Blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.json_fields import column_names, field_types, typed_fields
from millrace.plans.common import checked_rows, good_rows, output_dir
from millrace.session import checkpointed
from millrace.sources.files import read_line_table

_NUMBER_TYPES = "\\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\\z"


def _json_type(v: Column) -> Column:
    """Type name of a variant value; ``VOID`` for JSON null, null when absent."""
    return F.schema_of_variant(v)


def parse_people(df: DataFrame) -> DataFrame:
    """``path, offset, line, name, age, status`` for every non-blank line.

    status: ``malformed`` (not one JSON object), ``missing_name`` (name absent, null or not a
    string), ``bad_age`` (age present, not null, and not a number of at least 0) or ``ok``.
    """
    nonblank = df.where(~F.col("line").rlike("\\A[ \\t\\r\\n]*\\z"))
    parsed = nonblank.withColumn("_v", F.try_parse_json(F.col("line")))
    # the parser stops after the first value: only a whole object is valid as a member and as
    # the one entry of a list
    whole = (F.try_parse_json(F.concat(F.lit('{"v":'), "line", F.lit("}"))).isNotNull()
             & (F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1))
    is_obj = (F.col("_v").isNotNull() & F.col("line").rlike("\\A[ \\t\\r\\n]*[{]")
              & F.coalesce(whole, F.lit(False)))
    name_v = F.variant_get(F.col("_v"), "$.name", "variant")
    age_v = F.variant_get(F.col("_v"), "$.age", "variant")
    name_t = _json_type(name_v)
    age_t = _json_type(age_v)
    name = F.when(is_obj & (name_t == "STRING"), F.variant_get(F.col("_v"), "$.name", "string"))
    age_is_num = is_obj & F.coalesce(age_t.rlike(_NUMBER_TYPES), F.lit(False))
    age = F.when(age_is_num, F.variant_get(F.col("_v"), "$.age", "double"))
    age_present = age_v.isNotNull() & (F.coalesce(age_t, F.lit("VOID")) != "VOID")
    status = (F.when(~is_obj, "malformed")
              .when(name.isNull(), "missing_name")
              .when(age_present & (~age_is_num | (age < 0)), "bad_age")
              .otherwise("ok"))
    return parsed.select("path", "offset", "line", name.alias("name"), age.alias("age"), status.alias("status"))


def adult_people_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """People whose age is a JSON number above 18; invalid JSON lines are quarantined."""
    out = output_dir(spark, "adult_people_job", out_dir)
    people = good_rows(parse_people(read_line_table(spark, data_dir, "person_json")), F.col("status") != "malformed",
                       out, "not a JSON object")
    return people.where(F.col("age") > 18).select("path", "offset", "name", "age")


def people_json_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every non-blank line with its status; ok rows and the others are written apart."""
    people = parse_people(read_line_table(spark, data_dir, "person_json"))
    out = output_dir(spark, "people_json_validation", out_dir)
    return checked_rows(people, F.col("status") == "ok", out, F.col("status")).drop("line", "reason", "kind")


def json_fields_to_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the fields and types in JSON lines, and store the common fields as typed columns.

    Returns the fields found.  The lines are written to the run's folder: good ones with a column
    for each field that at least 1% of them fill in, of its most frequent type; others with their
    text.  Blank lines are skipped.
    """
    lines = read_line_table(spark, data_dir, "person_json")
    found = checkpointed(field_types(lines))
    # at most a hundred times as many common paths as a line has fields
    common = (found.where("common AND type <> 'null'").groupBy("path")
              .agg(F.max_by("type", F.struct("lines", "type")).alias("type")).collect())
    names = column_names([r["path"] for r in common], ["path", "offset", "line", "valid", "other_fields", "reason", "kind"])
    nonblank = lines.select("path", "offset", "line").where(~F.col("line").rlike("\\A[ \\t\\r\\n]*\\z"))
    typed = typed_fields(nonblank, {r["path"]: (names[r["path"]], r["type"]) for r in common})
    checked_rows(typed, F.col("valid"), output_dir(spark, "json_fields_to_table", out_dir), "not one JSON object")
    return found
