"""Whole texts as numpy arrays: the words of an Arrow string column, hashed in bulk.

Jobs that look at every word of every document receive Arrow batches and work on the
UTF-8 bytes directly, so no Python string is made per word.  A batch is first cut into
slices of about ``SLICE_BYTES`` of text; a single longer text forms a slice of its own and
is hashed piece by piece, so that memory stays a small multiple of the longest text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Small letters for ASCII letters, blanks for all other ASCII; bytes of other letters stay.
LETTERS_ONLY = LOWER.copy()
LETTERS_ONLY[:97] = LETTERS_ONLY[123:128] = 32
LETTERS_ONLY[65:91] = np.arange(97, 123)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words in text order: row of the slice, first and past-the-last byte, 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
        # a worker lives on between tasks; without this it would keep the memory of its largest batch
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the ``n + 1`` offsets between them; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = True,
             cuts: np.ndarray | None = None) -> Words:
    """All words of the texts, hashed with A-Z lower-cased unless ``lower`` is false.

    ``cuts`` may mark bytes (from the second on) that start a new word inside a run.
    """
    word = IS_WORD[data]
    goes_on = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        np.logical_and(word[:-1], word[1:], out=goes_on[1:-1])
        if cuts is not None:
            goes_on[1:-1] &= ~cuts
    goes_on[offsets] = False
    start = np.flatnonzero(word & ~goes_on[:-1])
    end = np.flatnonzero(word & ~goes_on[1:]) + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(row, start, end, hash_spans(data, start, end, lower))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hashes of ascending, non-overlapping byte spans (a polynomial over the bytes)."""
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, side="right")))
        first, last = int(start[at]), int(end[to - 1])
        power, inverse = _power("base", _BASE, last - first), _power("inverse", _INVERSE, last - first)
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values[data[first:last]] * power[:last - first], out=total[1:])
        s = start[at:to] - first
        out[at:to] = (total[end[at:to] - first] - total[s]) * inverse[s]
        at = to
    return mix(out)


def _power(name: str, base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo 2**64, kept for later calls up to a slice's length."""
    known = _powers.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= SLICE_BYTES:
            _powers[name] = known
    return known


def row_bounds(row: np.ndarray, n_rows: int) -> np.ndarray:
    """Where each row's entries begin in an ascending row index, with the end added."""
    return np.searchsorted(row, np.arange(n_rows + 1))


def shingles(words: Words, n_rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``k`` words per row, sorted within rows, and their row bounds.

    A text of fewer than ``k`` words, but at least one, is a single run.
    """
    bounds = row_bounds(words.row, n_rows)
    count = np.diff(bounds)
    n_runs = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    at = np.zeros(n_rows + 1, np.int64)
    np.cumsum(n_runs, out=at[1:])
    first = np.arange(at[-1]) - np.repeat(at[:-1] - bounds[:-1], n_runs)
    left = np.repeat(np.minimum(count, k), n_runs)
    h = np.zeros(at[-1], np.uint64)
    padded = np.concatenate([words.hash, np.zeros(k, np.uint64)])
    for i in range(k):
        h = h * np.uint64(_BASE) + np.where(left > i, padded[first + i], np.uint64(0))
    h = mix(h)
    for i in np.flatnonzero(n_runs > 1):
        h[at[i]:at[i + 1]].sort()
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    new[at[:-1][n_runs > 0]] = True
    kept = np.zeros(len(h) + 1, np.int64)
    np.cumsum(new, out=kept[1:])
    return h[new], kept[at]
