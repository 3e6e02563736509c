"""Counts that describe a text: words, characters by kind, repeated lines and phrases."""

from __future__ import annotations

import numpy as np

from millrace.llm.text_arrays import hash_spans, mix, text_bytes, words_of

SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks",
          "n_digits", "n_short_words", "n_doubled_words")

_CHARACTER = np.ones(256, dtype=bool)
_CHARACTER[128:192] = False  # UTF-8 continuation bytes
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_UPPER, _DIGIT, _MARK = (np.zeros(256, dtype=bool) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = True
_MARK[33:127] = True
_MARK &= ~(_UPPER | _DIGIT | _SYMBOL)
_MARK[97:123] = False


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where the row is the same, too."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeat_words(hashes: np.ndarray, row: np.ndarray, n: int, window: int = 3) -> np.ndarray:
    """Words per row that lie in a window of words found at least twice in the row."""
    if len(hashes) < window:
        return np.zeros(n, np.int64)
    last = len(hashes) - window + 1
    runs = np.zeros(last, np.uint64)
    for i in range(window):
        runs = mix(runs + hashes[i:i + last])
    whole = np.flatnonzero(row[:last] == row[window - 1:])
    _, kind, count = np.unique(_in_row(runs[whole], row[whole]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), dtype=bool)
    again = whole[count[kind] > 1]
    for i in range(window):
        covered[again + i] = True
    return np.bincount(row[covered], minlength=n)


def text_counts(column) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text of an Arrow string column; a null text has none of anything."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    words = words_of(data, offsets, lower=False)
    n_words = np.bincount(words.row, minlength=n)
    characters = np.concatenate([[0], np.cumsum(_CHARACTER[data])])
    length = characters[words.end] - characters[words.start]

    # lines end at a line feed or with the text; only those with a word count
    breaks = np.flatnonzero(data == 10)
    end = np.union1d(breaks, offsets[1:])
    start = np.concatenate([[0], np.where(np.isin(end[:-1], breaks), end[:-1] + 1, end[:-1])]).astype(np.int64)
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    line_row = np.searchsorted(offsets, start, side="right") - 1
    _, first = np.unique(_in_row(hash_spans(data, start, end, lower=False), line_row), return_index=True)
    n_lines = np.bincount(line_row, minlength=n)
    return {
        "n_words": n_words,
        "word_chars": np.bincount(words.row, weights=length, minlength=n).astype(np.int64),
        "n_symbols": _per_row(_SYMBOL[data], offsets),
        "n_dup_lines": n_lines - np.bincount(line_row[first], minlength=n),
        "n_repeat_words": _repeat_words(words.hash, words.row, n),
        "n_lines": n_lines,
        "n_upper": _per_row(_UPPER[data], offsets),
        "n_marks": _per_row(_MARK[data], offsets),
        "n_digits": _per_row(_DIGIT[data], offsets),
        "n_short_words": np.bincount(words.row[length <= 3], minlength=n),
        "n_doubled_words": np.bincount(words.row[1:][_in_row(words.hash[1:], words.row[1:])
                                                     == _in_row(words.hash[:-1], words.row[:-1])], minlength=n),
    }
