"""Token store and packing on odd documents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace import session
from millrace.llm.packing import Plan, packed_pieces
from millrace.llm.token_ids import vocabulary_path
from millrace.llm.token_store import read_token_store, write_token_store


def ids_of(text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path(None)).encode(text or "", add_special_tokens=False).ids + [end]


def test_store_returns_what_was_written(spark, odd_documents, odd_rows):
    path = session.new_run_dir(spark, "test_store")
    write_token_store(odd_documents, path)
    rows = read_token_store(spark, path).collect()
    rows.sort(key=lambda r: r["start"])
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(ids) for _, ids in got])[:-1].tolist()
    assert [d for d, _ in got] == sorted((r[0] for r in odd_rows), key=lambda d: (d is not None, d or 0))
    key = lambda x: (x[0] or -1, x[1])
    assert sorted(got, key=key) == sorted(((r[0], ids_of(r[1], 2)) for r in odd_rows), key=key)


def test_empty_store(spark, no_documents):
    path = session.new_run_dir(spark, "test_store")
    write_token_store(no_documents, path)
    assert read_token_store(spark, path).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 60)), st.just(30))
def test_plan_fills_sequences_without_gaps(counts, capacity):
    plan = Plan(counts, capacity)
    length, number, sequence, each, offset = plan.table()
    filled = {}
    for size, n in counts.items():
        steps = np.flatnonzero(length == size)
        ends = np.append(number[steps[1:]], n)
        for s, end in zip(steps, ends):
            for k in range(end - number[s]):
                filled.setdefault(sequence[s] + k // each[s], []).append((offset[s] + k % each[s] * size, size))
    assert len(filled) == plan.n_sequences
    for pieces in filled.values():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
        assert sum(p[1] for p in pieces) <= capacity
    total = sum(size * n for size, n in counts.items())
    assert plan.n_sequences <= 11 / 9 * max(-(-total // capacity), sum(n for s, n in counts.items() if 2 * s > 30)) + 6


def test_pieces_cover_every_document(odd_documents, odd_rows):
    rows = packed_pieces(odd_documents, capacity=64).collect()
    want = sorted((r[0] or -1, ids[i:i + 64]) for r in odd_rows for ids in [ids_of(r[1], 1)] for i in range(0, len(ids), 64))
    assert sorted((r["doc_id"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows) == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["start"] == 64 * r["piece"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_nothing_to_pack(no_documents):
    assert packed_pieces(no_documents).agg(F.count("*")).first()[0] == 0
