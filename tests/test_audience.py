"""Audience jobs on device rows built here: lookalikes against brute force, model and segments by outcome."""

import datetime as dt
import math
import os
import random

import pytest

from millrace.operators.learning import device_profiles, tag_model_quality
from millrace.plans import audience_jobs

DEVICE_SCHEMA = ("device_id string, os string, os_version string, brand string, model string, city string, "
                 "ip string, app_list array<string>, tags array<string>, event_cnt int, first_seen timestamp_ntz, "
                 "last_seen timestamp_ntz, user_agent string, src_file string, data_date int")


def write_devices(spark, folder, reports):
    """``device_info`` from (device_id, app_list, tags, data_date) reports; other columns filled in."""
    rows = []
    for i, (dev, apps, tags, day) in enumerate(reports):
        seen = dt.datetime.strptime(str(day), "%Y%m%d") + dt.timedelta(hours=9)
        rows.append((dev, "android", "13", "acme", "m1", "oslo", "10.0.0.1", apps, tags, 1, seen, seen,
                     "sdk", f"{i % 3:06d}_0", day))
    spark.createDataFrame(rows, DEVICE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "device_info.parquet"))
    return folder


def _uuid(n):
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def brute_lookalikes(reports, seed_tag):
    """Expected lookalike rows, worked out with Python sets over the same reports."""
    apps, tags = {}, {}
    for dev, a, t, _ in reports:
        if dev is None:
            continue
        k = dev.strip().lower()
        if k in ("", "00000000-0000-0000-0000-000000000000"):
            continue
        apps.setdefault(k, set()).update(a or [])
        tags.setdefault(k, set()).update(t or [])
    holders = {k: s for k, s in apps.items() if s}
    seeds = {k for k, s in tags.items() if seed_tag in s}
    seed_holders = {k: holders[k] for k in seeds if k in holders}
    n_all, n_seed = len(holders), len(seed_holders)
    df = {}
    for s in holders.values():
        for a in s:
            df[a] = df.get(a, 0) + 1
    sf = {}
    for s in seed_holders.values():
        for a in s:
            sf[a] = sf.get(a, 0) + 1
    w = {a: (sf[a] / n_seed) * math.log(n_all / df[a]) for a in sf}
    norm = math.sqrt(sum(x * x for x in w.values()))
    out = {}
    for k, s in holders.items():
        if k in seeds:
            continue
        shared = [a for a in s if a in w]
        if shared:
            out[k] = (len(shared), len(s), sum(w[a] for a in shared) / (math.sqrt(len(s)) * norm))
    return out


def test_lookalikes_match_brute_force(spark, scratch):
    rnd = random.Random(3)
    apps = [f"app.{i}" for i in range(40)]
    reports = []
    for n in range(60):
        dev = _uuid(n)
        fan = n % 3 == 0
        pool = apps[:12] if fan else apps[8:]
        for day in (20260901, 20260902):
            reports.append((dev, rnd.sample(pool, 4), (["sports"] if fan else []) + rnd.sample(["news", "food"], 1), day))
    # odd reports made up for the test: padded upper-case copy of a seed's id, the all-zero id,
    # a null id, null and empty lists, a tag repeated in one list, an exact copy of a row
    reports += [
        (" " + _uuid(3).upper() + " ", ["app.39", "app.0"], ["sports", "sports"], 20260903),
        ("00000000-0000-0000-0000-000000000000", apps[:12], ["travel"], 20260901),
        (None, apps[:5], ["sports"], 20260901),
        (_uuid(100), None, ["sports"], 20260901),
        (_uuid(101), [], None, 20260901),
        (_uuid(102), ["app.0", "app.1"], None, 20260902),
        (_uuid(102), ["app.0", "app.1"], None, 20260902),
        (_uuid(103), ["app.unique"], [], 20260902),
    ]
    write_devices(spark, scratch, reports)
    got = {r.device_key: (r.shared_apps, r.apps, r.score)
           for r in audience_jobs.device_lookalike_by_apps(spark, scratch, seed_tag="sports").collect()}
    want = brute_lookalikes(reports, "sports")
    assert got.keys() == want.keys()
    for k, (shared, n, score) in want.items():
        assert got[k][:2] == (shared, n)
        assert got[k][2] == pytest.approx(score, rel=1e-9)
    assert _uuid(3) not in got and _uuid(102) in got and _uuid(103) not in got


def test_default_seed_is_the_most_common_tag(spark, scratch):
    reports = [(_uuid(n), [f"a{n % 4}", "b"], ["x"] if n < 4 else ["y", "z"] if n < 7 else ["z"], 20260901)
               for n in range(10)]
    write_devices(spark, scratch, reports)
    assert audience_jobs.most_common_tag(spark, scratch) == "z"
    got = {r.device_key for r in audience_jobs.device_lookalike_by_apps(spark, scratch).collect()}
    assert got == set(brute_lookalikes(reports, "z"))
    top = audience_jobs.device_lookalike_by_apps(spark, scratch, top=2).collect()
    assert len(top) == 2 and top[0].score >= top[1].score


def test_profiles_merge_reports_of_one_device(spark, scratch):
    reports = [(" " + _uuid(1).upper(), ["b", "a"], ["t1", "t1"], 20260901),
               (_uuid(1), ["c", "a"], None, 20260902),
               (_uuid(2), None, None, 20260901)]
    write_devices(spark, scratch, reports)
    from millrace.plans.device_jobs import device_rows, keyed
    got = {r.device_key: (r.apps, r.tags) for r in device_profiles(keyed(device_rows(spark, scratch))).collect()}
    assert got == {_uuid(1): (["a", "b", "c"], ["t1"]), _uuid(2): ([], [])}


def _signal_reports(n_devices=400, seed=11):
    """Devices whose tags follow their apps: gamers hold game apps, travellers travel apps."""
    rnd = random.Random(seed)
    games = [f"game.{i}" for i in range(15)]
    trips = [f"trip.{i}" for i in range(15)]
    common = [f"util.{i}" for i in range(30)]
    reports = []
    for n in range(n_devices):
        kind = n % 2
        own = games if kind == 0 else trips
        apps = rnd.sample(own, 4) + rnd.sample(common, 3)
        tags = ["games"] if kind == 0 else ["travel"]
        if rnd.random() < 0.05:
            tags = tags + ["news"]
        reports.append((_uuid(n), apps, tags, 20260901 + n % 3))
    return reports


def test_tag_model_beats_majority_on_held_out_devices(spark, scratch):
    reports = _signal_reports()
    write_devices(spark, scratch, reports)
    scored = audience_jobs.tag_from_apps_model(spark, scratch)
    assert scored.count() == len({r[0] for r in reports})
    quality = {r.tag: r for r in tag_model_quality(scored.where("held_out")).collect()}
    for tag in ("games", "travel"):
        assert quality[tag].devices >= 40
        assert quality[tag].accuracy >= 0.95 > quality[tag].baseline_accuracy
    held = scored.where("held_out").select("device_key").distinct().count()
    assert 0 < held < len(reports)


def test_segments_separate_distinct_audiences(spark, scratch):
    rnd = random.Random(5)
    groups = {"g": ([f"game.{i}" for i in range(10)], ["games", "anime"]),
              "t": ([f"trip.{i}" for i in range(10)], ["travel", "maps"]),
              "f": ([f"bank.{i}" for i in range(10)], ["finance", "news"])}
    reports, truth = [], {}
    for n in range(150):
        g = "gtf"[n % 3]
        apps, tags = groups[g]
        reports.append((_uuid(n), rnd.sample(apps, 5), rnd.sample(tags, 1 + n % 2), 20260901))
        truth[_uuid(n)] = g
    reports.append((_uuid(999), [], None, 20260901))
    write_devices(spark, scratch, reports)
    segments = audience_jobs.device_segments_by_tags(spark, scratch, k=3)
    got = {r.device_key: r.segment for r in segments.collect()}
    assert got.pop(_uuid(999)) is None
    assert got.keys() == truth.keys()
    by_group = {}
    for dev, seg in got.items():
        by_group.setdefault(truth[dev], set()).add(seg)
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 3
    summary = {r.segment: r for r in audience_jobs.segment_summary(
        segments, audience_jobs.profile_table(spark, scratch), top_tags=2).collect()}
    assert sum(r.devices for r in summary.values()) == 151
    for g, segs in by_group.items():
        assert sorted(summary[next(iter(segs))].top_tags) == sorted(groups[g][1])


def test_tables_without_usable_devices(spark, scratch):
    # only the all-zero id, a blank id and a null id: no device has a key
    reports = [("00000000-0000-0000-0000-000000000000", ["a"], ["x"], 20260901), ("  ", ["a"], ["x"], 20260901),
               (None, ["b"], ["y"], 20260902)]
    write_devices(spark, scratch, reports)
    assert audience_jobs.device_lookalike_by_apps(spark, scratch).count() == 0
    scored = audience_jobs.tag_from_apps_model(spark, scratch)
    assert scored.count() == 0 and scored.columns[-1] == "held_out"
    assert audience_jobs.device_segments_by_tags(spark, scratch).count() == 0


def test_every_device_is_scored_when_all_apps_are_rare(spark, scratch):
    # every app is on one device only, so only how common a tag is can speak for it
    reports = [(_uuid(n), [f"solo.{n}"], ["x"] if n % 4 else ["y"], 20260901) for n in range(40)]
    write_devices(spark, scratch, reports + [(_uuid(99), None, None, 20260901)])
    rows = {r.device_key: r for r in audience_jobs.tag_from_apps_model(spark, scratch).collect()}
    assert len(rows) == 41
    assert [t.tag for t in rows[_uuid(99)].predicted] == ["x"]
    assert all([t.tag for t in r.predicted] == ["x"] for r in rows.values() if r.held_out)


def test_number_of_jobs_does_not_follow_the_number_of_tags(spark, scratch):
    def jobs(n_tags, folder):
        write_devices(spark, folder, [(_uuid(n), [f"a{n % 9}"], [f"t{n % n_tags}"], 20260901) for n in range(200)])
        group = f"tags {n_tags}"
        spark.sparkContext.setJobGroup(group, group)
        audience_jobs.tag_from_apps_model(spark, folder).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert abs(jobs(3, f"{scratch}/few") - jobs(90, f"{scratch}/many")) <= 3


def test_lookalikes_from_a_seed_list(spark, scratch):
    reports = [(_uuid(n), [f"a{n % 5}", f"b{n % 3}"], [], 20260901) for n in range(30)]
    write_devices(spark, scratch, reports)
    # seed ids as a caller might send them: upper case, padded, repeated, one unknown id
    seeds = spark.createDataFrame([(" " + _uuid(0).upper(),), (_uuid(0),), (_uuid(7),), (_uuid(999),)],
                                  "device_id string")
    got = {r.device_key: r.score for r in
           audience_jobs.device_lookalike_by_apps(spark, scratch, seed_ids=seeds).collect()}
    # the same audience expressed as a tag gives the same scores
    tagged = [(d, a, ["seed"] if d in (_uuid(0), _uuid(7)) else [], day) for d, a, _, day in reports]
    want = brute_lookalikes(tagged, "seed")
    assert got.keys() == want.keys() and _uuid(0) not in got
    for k, (_, _, score) in want.items():
        assert got[k] == pytest.approx(score, rel=1e-9)
