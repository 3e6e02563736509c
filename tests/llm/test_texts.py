"""Numpy text helpers against plain Python on odd texts."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.huffman import Code, code_lengths
from millrace.llm.text_arrays import shingles, text_bytes, text_slices, words_of
from millrace.llm.text_counts import text_counts
from millrace.llm.token_ids import encoded_slices, vocabulary_path

TEXTS = st.lists(st.one_of(st.none(), st.text("aAbB. ,'\n\t\x0b\x1c\xa0é#|1中", max_size=40)), max_size=8)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_distinct_word_runs(texts, k):
    hashes, at = shingles(words_of(*text_bytes(pa.array(texts, pa.string()))), len(texts), k)
    assert len(hashes) == at[-1]
    for i, text in enumerate(texts):
        w = words(ascii_lower(text or ""))
        want = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
        assert at[i + 1] - at[i] == len(want)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_counts(texts):
    found = text_counts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        w, text = words(text), text or ""
        runs = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        again = {j + k for j in range(len(w) - 2) if runs[tuple(w[j:j + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        want = {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again), "n_lines": len(lines),
                "n_doubled_words": sum(a == b for a, b in zip(w, w[1:]))}
        assert {k: int(found[k][i]) for k in want} == want


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_token_ids_equal_those_of_whole_texts(texts):
    from tokenizers import Tokenizer

    # made-up texts with contractions, special tokens spelled out and letters outside ASCII
    texts = texts + ["don't I'll. 'S ''s a.'s", "<|endoftext|>A a<|startoftext|>b", "<|ENDOFTEXT|> é́x .́a İst ΑΣ", "A1b2 c-d (f)"]
    whole = Tokenizer.from_file(vocabulary_path(None))
    row = 0
    for part, ids, at in encoded_slices(pa.table({"text": pa.array(texts, pa.string())}).to_batches(), 7):
        for i in range(part.num_rows):
            assert ids[at[i]:at[i + 1]].tolist() == whole.encode(texts[row] or "", add_special_tokens=False).ids + [7]
            row += 1
    assert row == len(texts)


def test_slices_keep_all_rows_and_long_texts_whole():
    texts = ["a" * 10, None, "b" * 5000, "", "c" * 3] * 3
    parts = list(text_slices(pa.table({"text": texts}).to_batches(), limit=12))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert max(p.num_rows for p in parts) > 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=700), st.integers(6, 18))
def test_huffman_round_trip(ids, max_bits):
    ids = np.array(ids, np.int64)
    counts = np.bincount(ids, minlength=41)
    lengths = np.zeros(41, np.int64)
    lengths[counts > 0] = code_lengths(counts[counts > 0], max_bits)
    assert lengths.max() <= max_bits and (0.5 ** lengths[counts > 0]).sum() <= 1
    code = Code(lengths, max_bits)
    packed, checkpoints = code.pack(ids)
    assert code.unpack(packed, checkpoints, len(ids)).tolist() == ids.tolist()


def test_huffman_lengths_are_optimal():
    assert code_lengths([1, 1, 2, 4, 8, 16], 18).tolist() == [5, 5, 4, 3, 2, 1]
    # with at most four bits: the cheapest of all codes that fit
    assert sorted(code_lengths([1, 1, 2, 4, 8, 16], 4).tolist()) == [1, 2, 4, 4, 4, 4]


def test_vocabulary_path():
    assert vocabulary_path("/x/y.json") == "/x/y.json"
    assert vocabulary_path(None).startswith(os.environ["TOKENIZER_DIR"])
