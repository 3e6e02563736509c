"""Queries without one exact answer, checked against brute force on the sf0.01 tables."""

import collections
import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
from line_tables import write_lines_table

from millrace.plans import device_jobs, doc_jobs, text_jobs

WORD = re.compile(r"[^ \t\n\r\f]+")


def _lines(sf, table):
    return pq.read_table(f"{sf}/{table}.parquet", columns=["line"]).column("line").to_pylist()


def test_distinct_words_within_five_percent(spark, sf001):
    exact = len({w for line in _lines(sf001, "text_lines") for w in WORD.findall(line)})
    est = text_jobs.distinct_words_approx(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, sf001):
    counts = collections.Counter(w for line in _lines(sf001, "text_lines") for w in WORD.findall(line))
    total = sum(counts.values())
    got = {r.word: r.approx_n for r in text_jobs.heavy_hitter_words_approx(spark, sf001).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(n - counts[w]) <= 0.00005 * total for w, n in got.items())


def _rank_ok(values, answer, q):
    """A value holding sorted ranks lo..hi (1-based) covers the quantiles in ((lo-1)/n, hi/n]."""
    values = sorted(values)
    n = len(values)
    if answer not in values:
        return False
    lo = values.index(answer) + 1
    hi = n - values[::-1].index(answer)
    return lo - 1 - 0.01 * n <= q * n <= hi + 0.01 * n


def _edges(sf):
    out = set()
    for line in _lines(sf, "kin_edges"):
        t = WORD.findall(line)
        if len(t) >= 2:
            out.add((t[0], t[1]))
    return out


def test_near_duplicates_match_exact_jaccard(spark, sf001):
    docs = collections.defaultdict(list)
    for line in _lines(sf001, "doc_lines"):
        i = line.find("\t")
        if i > 0:
            docs[line[:i]].append(line[i + 1:])
    shingles = {}
    for d, texts in docs.items():
        s = set()
        for t in texts:
            w = WORD.findall(t)
            if w:
                s.update([" ".join(w)] if len(w) < 3 else (" ".join(w[i:i + 3]) for i in range(len(w) - 2)))
        if s:
            shingles[d] = s
    got = {(r.doc_a, r.doc_b): r.similarity for r in doc_jobs.near_duplicate_docs(spark, sf001).collect()}
    classes = collections.defaultdict(list)
    for d, s in shingles.items():
        classes[frozenset(s)].append(d)
    first = {min(ds): s for s, ds in classes.items()}
    want = {(min(ds), d): 1.0 for ds in classes.values() for d in ds if d != min(ds)}
    for a, b in itertools.combinations(sorted(first), 2):
        both = len(first[a] & first[b])
        if both and both / len(first[a] | first[b]) >= 0.8:
            want[a, b] = both / len(first[a] | first[b])
    assert got == pytest.approx(want)


def test_near_duplicates_around_the_limit(spark, scratch):
    # made-up documents: variants of a few texts, many of them just above or below the limit
    rng = random.Random(2)
    texts = [[f"w{rng.randrange(900)}" for _ in range(rng.choice([6, 12, 37, 60]))] for _ in range(12)]
    docs = [[w if rng.random() > 0.04 else f"x{rng.random()}" for w in t] for t in texts for _ in range(25)]
    write_lines_table(spark, scratch, "doc_lines", [f"d{i:03d}\t{' '.join(t)}" for i, t in enumerate(docs)])
    sets = {f"d{i:03d}": frozenset(tuple(t[j:j + 3]) for j in range(len(t) - 2)) for i, t in enumerate(docs)}
    rows = doc_jobs.near_duplicate_docs(spark, scratch).collect()
    assert len({(r.doc_a, r.doc_b) for r in rows}) == len(rows)
    group = {d: min(e for e, s in sets.items() if s == sets[d]) for d in sets}
    linked = {tuple(sorted((group[a], group[b]))) for a, b in itertools.combinations(sets, 2)
              if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    found = {(group[r.doc_a], group[r.doc_b]) for r in rows}
    assert found | {(g, g) for g in group.values()} == linked | {(g, g) for g in group.values()}
    assert all(len(sets[r.doc_a] & sets[r.doc_b]) / len(sets[r.doc_a] | sets[r.doc_b]) >= 0.8 for r in rows)


def test_device_row_validation_counts(spark, sf001):
    rows = device_jobs.device_row_validation(spark, sf001, None)
    assert rows.count() == pq.read_metadata(f"{sf001}/device_info.parquet").num_rows


def test_city_changes_small_case(spark, sf001, scratch):
    from pyspark.sql import functions as F
    base = spark.read.parquet(f"{sf001}/device_info.parquet").limit(1)
    # made-up reports of one device: same city twice (case and blanks differ), then a move, a row
    # without city, and a move back on a later day
    plan = [(20260901, "2026-09-01 10:00:00", "Oslo "), (20260901, "2026-09-01 11:00:00", "oslo"),
            (20260902, "2026-09-02 09:00:00", "Bergen"), (20260902, "2026-09-02 10:00:00", None),
            (20260903, "2026-09-03 08:00:00", "OSLO")]
    rows = None
    for d, ts, city in plan:
        r = base.select(*[F.lit(" AB-1 ").alias(c) if c == "device_id" else
                          F.lit(city).cast("string").alias(c) if c == "city" else
                          F.lit(d).alias(c) if c == "data_date" else
                          F.lit(ts).cast("timestamp_ntz").alias(c) if c == "last_seen" else F.col(c)
                          for c in base.columns])
        rows = r if rows is None else rows.unionByName(r)
    rows.write.parquet(scratch + "/device_info.parquet")
    got = [(r.data_date, r.prev_city, r.city) for r in
           device_jobs.device_city_changes(spark, scratch).orderBy("data_date", "last_seen").collect()]
    assert got == [(20260902, "oslo", "bergen"), (20260903, "bergen", "oslo")]
