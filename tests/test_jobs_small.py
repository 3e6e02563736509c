"""Small exact cases: inputs built here, expected results worked out by hand."""

from line_tables import write_lines_table
from millrace.operators.ranking import dense_rank_values
from millrace.plans import doc_jobs, list_jobs, people_jobs, reading_jobs, text_jobs


def _key(t):
    return tuple((x is None, x if x is not None else 0) if not isinstance(x, list) else (False, tuple(x)) for x in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_word_count_keeps_case_and_punctuation(spark, scratch):
    write_lines_table(spark, scratch, "text_lines", [" to be\tto ", "", "To be,"])
    got = rows(text_jobs.word_count_job(spark, scratch, scratch + "/out"), "word", "n")
    assert got == [("To", 1), ("be", 1), ("be,", 1), ("to", 2)]


def test_word_count_writes_four_sorted_shards(spark, scratch):
    words = [f"w{i:03d}" for i in range(200)]
    write_lines_table(spark, scratch, "text_lines", [" ".join(words[i:i + 10]) for i in range(0, 200, 10)])
    out = scratch + "/out"
    text_jobs.word_count_job(spark, scratch, out)
    import glob
    shards = sorted(glob.glob(out + "/part-*"))
    assert 1 <= len(shards) <= 4
    seen = []
    for shard in shards:
        keys = [line.split("\t")[0] for line in open(shard, encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys)
        seen += keys
    assert sorted(seen) == words


def test_max_reading_with_floor(spark, scratch):
    write_lines_table(spark, scratch, "reading_lines", ["2014010114", "2014070233", "20150101-5", "2016",
                                                        "20160101 7", "20170101+7  ST000001", "\t9\t9010117"])
    got = rows(reading_jobs.max_reading_job(spark, scratch, scratch + "/out"), "year", "max_reading")
    assert got == [("\t9\t9", 17), ("2014", 33), ("2015", -1), ("2017", 7)]
    stats = rows(reading_jobs.reading_stats_by_year(spark, scratch), "year", "max_reading")
    assert ("2015", -5) in stats


def test_rank_distinct_values(spark, scratch):
    write_lines_table(spark, scratch, "number_lines", ["10", "2", "-3", "10", "002", " 4", "n/a"])
    got = rows(reading_jobs.rank_numbers_job(spark, scratch, scratch + "/out"), "rank", "value")
    assert got == [(1, -3), (2, 2), (3, 10)]


def test_dense_rank_over_many_buckets_matches_sorting(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.randint(-1000, 1000) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for ascending in (True, False):
        got = rows(dense_rank_values(df, "v", ascending=ascending, target_per_bucket=50), "rank", "v")
        want = sorted(enumerate(sorted(set(values), reverse=not ascending), start=1))
        assert got == want


def test_inverted_index_example(spark, scratch):
    lines = ["cx1|a,b,c,d,e,f", "cx2|c,d,e,f", "cx3|a,b,c,f", "cx4|a,b,c,d,e,f", "cx5|a,b,e,f",
             "cx6|a,b,c,d", "cx7|a,b,c,f", "cx8|d,e,f", "cx9|b,c,d,e,f"]
    write_lines_table(spark, scratch, "keyed_lists", lines)
    got = dict(rows(list_jobs.inverted_index_job(spark, scratch, scratch + "/out"), "item", "ids"))
    assert got == {
        "a": "cx1,cx3,cx4,cx5,cx6,cx7",
        "b": "cx1,cx3,cx4,cx5,cx6,cx7,cx9",
        "c": "cx1,cx2,cx3,cx4,cx6,cx7,cx9",
        "d": "cx1,cx2,cx4,cx6,cx8,cx9",
        "e": "cx1,cx2,cx4,cx5,cx8,cx9",
        "f": "cx1,cx2,cx3,cx4,cx5,cx7,cx8,cx9",
    }


def test_inverted_index_keeps_empty_and_repeated_items(spark, scratch):
    write_lines_table(spark, scratch, "keyed_lists", ["k1|a,,a", "k2|", "nobar", "k1|b|x"])
    got = dict(rows(list_jobs.inverted_index_job(spark, scratch, scratch + "/out"), "item", "ids"))
    assert got == {"a": "k1,k1", "": "k1,k2", "b": "k1"}
    merged = rows(list_jobs.keyed_lists_merge_by_id(spark, scratch), "id", "items", "n_lines")
    assert merged == [("k1", ["a", "b"], 2), ("k2", [], 1)]


def test_term_index_counts_terms_once_per_line(spark, scratch):
    write_lines_table(spark, scratch, "doc_lines", ["d1\tx y x", "d2\ty", "d1\tx", "bad", "d3\t"])
    got = dict(rows(doc_jobs.term_index_job(spark, scratch, scratch + "/out"), "term", "docs"))
    assert got == {"x": "d1 d1", "y": "d1 d2"}


def test_people_json_statuses(spark, scratch):
    # made-up people for the test
    lines = ['{"name":"Michael"}', '  {"age": 30, "name": "Andy"}  ', '{"name":"Justin","age":19}',
             '{"name":"Teen","age":"19"}', '{"age":40}', '{"name":"Trunc', '', '   ',
             '{"name":"Neg","age":-1}', '{"name":"Caf\\u00e9","age":18.5,"address":{"age":99}}', '[1,2]']
    write_lines_table(spark, scratch, "person_json", lines)
    people = people_jobs.people_json_validation(spark, scratch, scratch + "/out")
    got = rows(people, "name", "age", "status")
    assert got == sorted([("Michael", None, "ok"), ("Andy", 30.0, "ok"), ("Justin", 19.0, "ok"),
                          ("Teen", None, "bad_age"), (None, 40.0, "missing_name"), (None, None, "malformed"),
                          ("Neg", -1.0, "bad_age"), ("Café", 18.5, "ok"), (None, None, "malformed")],
                         key=_key)
    adults = rows(people_jobs.adult_people_job(spark, scratch, scratch + "/out2"), "name", "age")
    assert adults == sorted([("Andy", 30.0), ("Justin", 19.0), ("Café", 18.5), (None, 40.0)],
                            key=_key)


def _bfs_closure(edges):
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    out = {}
    for start in parents:
        depth, frontier, seen = 1, set(parents[start]), {}
        while frontier:
            nxt = set()
            for n in frontier:
                if n not in seen:
                    seen[n] = depth
                    nxt |= parents.get(n, set())
            frontier = {n for n in nxt if n not in seen}
            depth += 1
        for a, d in seen.items():
            out[(start, a)] = d
    return out
