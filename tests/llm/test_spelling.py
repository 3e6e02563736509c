"""Spelling groups against plain comparisons of all words."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from made_up import documents

from millrace.llm.edit_pairs import Acceptor
from millrace.llm.spelling import spelling_groups, spelling_variants


def common_start(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def near(a, b):
    i = common_start(a, b)
    return a != b and b[i:] in (a[i + 1:], b[i:i + 1] + a[i + 1:], b[i:i + 1] + a[i:])


@pytest.mark.parametrize("least, most", [(0, 99), (0, 2), (2, 99), (1, 2)])
def test_acceptor_finds_every_pair_once(least, most):
    rng = random.Random(most)
    for size in (0, 1, 2, *range(5, 60, 3)):
        rows = sorted({(rng.randrange(3), "".join(rng.choices("abé", k=rng.randrange(6)))) for _ in range(size)})
        acceptor = Acceptor(np.array([b for b, _ in rows], np.int64), pa.array([w for _, w in rows], pa.string()))
        pairs = acceptor.pairs_one_edit_apart(np.full(len(rows), least), np.full(len(rows), most))
        want = [(i, j) for j, (c, b) in enumerate(rows) for i, (d, a) in enumerate(rows[:j])
                if c == d and near(a, b) and least <= common_start(a, b) < most]
        assert sorted(tuple(sorted(p)) for p in zip(*(x.tolist() for x in pairs))) == sorted(want)


def plain_groups(count):
    rows = {}
    for word, n in count.items():
        close = sorted((-count[w], w) for w in count if near(w, word))
        form = close[0][1] if close and -close[0][0] >= 10 * n else None
        rows[word] = (form, n, len(close), count[form] if form else None)
    out = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.add((word, form, root, *rest))
    return out


@pytest.mark.parametrize("most_words", [50_000, 40, 3])
def test_groups_equal_all_pairs(spark, most_words):
    # made-up words with a common start or end, so that small limits split most buckets
    rng = random.Random(3)
    words = {rng.choice(["abc", "xab", ""]) + "".join(rng.choices("abÿ", k=rng.randrange(7, 9))) for _ in range(400)}
    count = {w: rng.choice([2, 2, 3, 20, 20, 200, 2500, 30_000]) for w in words}
    counts = spark.createDataFrame(list(count.items()), "word string, n long").repartition(3)
    found = [tuple(r) for r in spelling_groups(counts, most_words=most_words).collect()]
    assert len(found) == len(count) and set(found) == plain_groups(count)
    assert any(root != (form or word) for word, form, root, *_ in found)


def written(rows, spark, path):
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_variants_of_whole_documents(spark, tmp_path, odd_rows):
    words = ["Überraschung", "Überraschun", "grammar×÷", "wörterbuch", "COLOURS", "colours", "colors", "library" * 40]
    rows = odd_rows + [(i, f"{words[i % 8]}, {words[i * 7 % 5]}'{words[i % 3]}1x", "en", "a") for i in range(20, 400)]
    count = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            count[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = plain_groups({w: n for w, n in count.items() if len(w) >= 7 and n >= 2})
    found = spelling_variants(spark, written(rows, spark, tmp_path))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert spelling_variants(spark, written([], spark, tmp_path / "none")).collect() == []
