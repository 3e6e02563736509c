"""Physical plans: no Python workers outside the extension points, pruned scans."""

import re

import pytest

from millrace.plans import audience_jobs, device_jobs, text_jobs, udf_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_functions_do_use_python(spark, sf001):
    assert any(node in _plan(udf_jobs.map_rows_udf(spark, sf001)) for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(device_jobs.device_daily_active(spark, sf001))
    assert "ReadSchema: struct<device_id:string,data_date:int>" in plan
    plan = _plan(device_jobs.late_rows_report(spark, sf001))
    assert "ReadSchema: struct<last_seen:timestamp_ntz,data_date:int>" in plan


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _plan(text_jobs.top_words_per_file(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_app_pairs_never_shuffle_raw_rows_by_app(spark, sf001):
    # the small list of common apps is broadcast in the plan as written, not only after a shuffle ran
    plan = _plan(device_jobs.app_pair_cooccurrence(spark, sf001))
    assert re.search(r"BroadcastHashJoin \[app#\d+\], \[app#\d+\], LeftSemi", plan)
    assert not re.search(r"Exchange hashpartitioning\(app#\d+,", plan)


def test_lookalike_broadcasts_the_profile_and_prunes_the_scan(spark, sf001):
    plan = _plan(audience_jobs.device_lookalike_by_apps(spark, sf001))
    assert re.search(r"BroadcastHashJoin \[app#\d+\], \[app#\d+\], LeftOuter", plan)
    assert "ReadSchema: struct<device_id:string,app_list:array<string>>" in plan


def test_first_seen_cohorts_need_no_join(spark, sf001):
    plan = _plan(device_jobs.device_first_seen_cohorts(spark, sf001))
    assert "Window" in plan and "Join" not in plan
