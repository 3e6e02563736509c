"""Near-duplicate documents against a comparison of all pairs."""

import random
import re
from itertools import combinations

from made_up import documents, prose

from millrace.llm.near_text import near_duplicates, without_near_duplicates


def all_pairs(rows, k, percent):
    """Component and set size of every id, by comparing every pair."""
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            label[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text.split(" "))


def test_finds_every_group(spark):
    # made-up families of near copies: many share about as much as the limit asks for
    texts = [prose(i, 60 + 40 * (i % 7)) for i in range(30)]
    family = [edited(texts[0], i, 0.03 + 0.001 * (i % 50)) for i in range(250)]
    copies = [edited(t, i, 0.02 * (i % 3)) for i, t in enumerate(texts) for _ in range(2)]
    short = ["a b", "A b", "a  b ", "a b c", "", None, " ", "A b c"]
    rows = list(enumerate(texts + family + copies + short))
    random.Random(1).shuffle(rows)
    docs = documents(spark, [(d, t, "en", "a") for d, t in rows])
    want = all_pairs(rows, 3, 85)
    got = {r["doc_id"]: r for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()} == want
    assert all(r["kept"] == (d == r["component_id"]) for d, r in got.items())


def test_odd_rows(odd_documents, odd_rows):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"]}
    assert by_id[5]["component_id"] == 4 and not by_id[5]["kept"]
    assert {d for d, r in by_id.items() if r["kept"]} == {1, 2, 3, 4, 6, 7, 8, 9, 10}
    assert all(r["component_id"] is None and r["kept"] for r in rows if r["doc_id"] is None)


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    left = without_near_duplicates(odd_documents)
    assert left.columns == odd_documents.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert sorted(i for i in ids if i) == [1, 2, 3, 4, 6, 7, 8, 9, 10] and ids.count(None) == 2
    assert without_near_duplicates(no_documents).collect() == []
