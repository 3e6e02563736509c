"""Token ids of whole texts with the tokenizers library, each distinct word encoded once.

The vocabulary used here lower-cases text, drops white space and never merges across it, nor
between a letter and a neighbouring sign.  So a text's ids are the ids of its pieces in
order, and a worker keeps the ids of pieces it has seen.  Texts that spell out one of the
special tokens are cut at white space only.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from millrace.llm.text_arrays import LOWER, text_bytes, text_slices, words_of

VOCABULARY = "word_bpe_49k.json"
KNOWN_PIECES = 2_000_000
# New pieces are merged into the known ones slice by slice, so slices are longer here.
ENCODED_BYTES = 1 << 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII signs and digits end a run of letters; a letter ends a run of signs, unless the sign
# is an apostrophe, which may begin a contraction
_ENDS_LETTERS = np.zeros(256, dtype=bool)
_ENDS_LETTERS[33:127] = True
_ENDS_LETTERS &= ~_LETTER
_SIGN = _ENDS_LETTERS.copy()
_SIGN[[ord("'"), *range(48, 58)]] = False


class PieceIds:
    """Token ids of text pieces, remembered by 64-bit hash for up to ``KNOWN_PIECES`` of them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.end = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def numbers(self, hashes: np.ndarray, piece: Callable[[int], bytes]) -> np.ndarray:
        """A number for each of the ascending ``hashes``, by which ``take`` finds its ids.

        ``piece(i)`` is the text behind ``hashes[i]``; it is asked for new ones only.
        """
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            texts = [piece(i).decode("utf-8", "replace") for i in new.tolist()]
            ids = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.number = np.insert(self.number, at[new], len(self.end) - 1 + np.arange(len(new)))
            self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32)])
            self.end = np.concatenate([self.end, self.end[-1] + np.cumsum([len(x) for x in ids])])
            at = np.searchsorted(self.hashes, hashes)
        return self.number[at]

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after another, and how many each has."""
        count = self.end[numbers + 1] - self.end[numbers]
        shift = self.end[numbers] - (np.cumsum(count) - count)
        return self.ids[np.arange(count.sum()) + np.repeat(shift, count)], count


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> PieceIds:
    return PieceIds(path)


def vocabulary_path(path: str | None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(data: np.ndarray, offsets: np.ndarray, known: PieceIds, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, ``end_id`` after each, and the ``n + 1`` offsets between texts."""
    n = len(offsets) - 1
    raw = data.tobytes()
    if b"<|" in raw:
        words = words_of(data, offsets, lower=False)
    else:
        left, right = data[:-1], data[1:]
        cuts = (_LETTER[left] & _ENDS_LETTERS[right]) | (_SIGN[left] & _LETTER[right])
        words = words_of(data, offsets, cuts=cuts)
        raw = LOWER[data].tobytes()
    hashes, first, kind = np.unique(words.hash, return_index=True, return_inverse=True)
    start, end = words.start[first], words.end[first]
    ids, count = known.take(known.numbers(hashes, lambda i: raw[start[i]:end[i]])[kind])
    length = np.bincount(words.row, weights=count, minlength=n).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(length)])
    ends = np.full(n, end_id, np.uint32)
    return np.insert(ids, at[1:], ends), at + np.arange(n + 1)


def encoded_slices(batches: Iterable[pa.RecordBatch], end_id: int, path: str | None = None,
                   ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the token ids of their ``text`` column and the row offsets."""
    known = _pieces(vocabulary_path(path))
    for part in text_slices(batches, limit=ENCODED_BYTES):
        yield part, *encode_texts(*text_bytes(part.column("text")), known, end_id)
