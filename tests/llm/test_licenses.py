"""License templates against all their wordings one by one, and the labels of whole documents."""

import random
import re

import pytest
from made_up import documents
from pyspark.sql import functions as F

from millrace.llm.licenses import NOTICES, PHRASES, compiled, document_licenses, license_places

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_places_equal_all_paths_through_a_template(spark):
    rng = random.Random(2)
    templates = ["a b c", "a {b} c", "b {a {c} a} b", "a <1-3> b", "c <0-2> a {b}", "a"]
    paths = [[["a", "b", "c"]], [["a", "b", "c"], ["a", "c"]], [["b", "b"], ["b", "a", "a", "b"], ["b", "a", "c", "a", "b"]],
             [["a", *[None] * k, "b"] for k in (1, 2, 3)], [["c", *[None] * k, "a", *e] for k in (0, 1, 2) for e in ([], ["b"])],
             [["a"]]]
    texts = [" ".join(rng.choices("abcABCdé", k=rng.randrange(25))) for _ in range(300)] + [None, "", "?!", "a" * 9]
    rows = (spark.createDataFrame(list(enumerate(texts)), "id long, text string")
            .select("id", license_places(F.col("text"), templates).alias("p")).collect())
    for i, found in rows:
        words = re.findall(WORD, small(texts[i]))
        want, covered = [], set()
        for start in range(len(words)):
            for t, ways in enumerate(paths):
                ends = [start + len(way) for way in ways if start + len(way) <= len(words)
                        and all(w is None or w == x for w, x in zip(way, words[start:]))]
                if ends:
                    want.append((t, start, max(ends)))
                    covered |= set(range(start, max(ends)))
        assert (found["n_words"], found["covered"]) == (len(words), len(covered))
        assert [tuple(p) for p in found["places"]] == sorted(want, key=lambda p: (p[1], p[0]))


@pytest.mark.parametrize("template", ["", "{a}", "<0-2>", "<1-2>", "a {b"])
def test_templates_need_mandatory_wording(template):
    with pytest.raises(ValueError):
        compiled((template,))


def test_labels_of_documents(spark, tmp_path, odd_rows):
    said = {  # invented notices with the licenses' public wording
        100: ("Released UNDER the\nMIT-License. Under the MIT License!", 2, "mit", "mit"),
        101: ("Licensed under the Apache License, Version 2.0.", 1, "apache-2", "apache-2"),
        102: ("CC BY-NC 4.0, and under the MIT license", 2, "cc-by-nc,mit", "cc-by-nc,mit"),
        103: ("Permission is hereby granted, free of charge, to any person obtaining a copy of these tools, to deal in "
              "them without restriction", 0, "", "mit"),
        104: ("Permission is hereby refused, free of charge, to any person obtaining a copy of these tools", 0, "", ""),
        105: ("the GNU General Public License, version 3. All rights reserved", 0, "", "all-rights-reserved,gpl-3"),
        106: ("cc byé nc, under the mit licenses, under the1 mit license", 0, "", ""),
    }
    rows = odd_rows + [(i, text, "en", "a") for i, (text, *_) in said.items()]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_licenses(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    found = found.collect()
    assert len(found) == len(rows)
    texts = dict((i, t) for i, t, *_ in rows if i != 9 and i is not None)
    for r in found:
        if r["doc_id"] in said:
            assert (r["n_base"], r["base_labels"], r["labels"]) == said[r["doc_id"]][1:]
            assert 0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "")
        if r["doc_id"] in texts:
            words = re.findall(WORD, small(texts[r["doc_id"]]))
            starts = [i for i in range(len(words)) for _, p in PHRASES if words[i:i + len(p.split())] == p.split()]
            assert (r["n_words"], r["n_base"]) == (len(words), len(starts))
            assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_licenses(spark, f"{tmp_path}/none").collect() == []


def test_all_templates_compile():
    assert len(compiled(tuple(t for _, t in PHRASES + NOTICES)).first) >= 10
