"""Canonical Huffman codes of bounded length over token ids, packed and read with numpy.

Lengths come from package-merge (Larmore and Hirschberg, 1990).  Codes are canonical, so the
lengths alone restore them.  A block stores a checkpoint, the bit offset of a token, every
``CHECKPOINT`` tokens; all stretches between checkpoints are decoded side by side, one table
look-up per token.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
CHECKPOINT = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with positive counts."""
    counts = np.asarray(counts, np.int64)
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit into codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = level = counts[order]
    is_leaf = [np.ones(n, dtype=bool)]
    for _ in range(max_bits - 1):
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        level = np.concatenate([leaves, packages])
        merged = np.argsort(level, kind="stable")
        level = level[merged]
        is_leaf.append(merged < n)
    lengths = np.zeros(n, np.uint8)
    chosen = 2 * n - 2
    for leaf in reversed(is_leaf):
        n_leaves = int(leaf[:chosen].sum())
        lengths[:n_leaves] += 1
        chosen = 2 * (chosen - n_leaves)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Code:
    """A canonical code given by ``lengths[id]`` (0 for ids that do not occur)."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.lengths, self.max_bits = np.asarray(lengths, np.int64), max_bits
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        width = 1 << (max_bits - self.lengths[ids])
        self.left_aligned = np.zeros(len(self.lengths), np.uint64)
        self.left_aligned[ids] = np.cumsum(width) - width
        self.table = np.zeros(1 << max_bits, np.uint32)
        self.table[:width.sum()] = np.repeat(ids, width)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset of every ``CHECKPOINT``-th of them."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        length = self.lengths[ids]
        if not length.all():
            raise ValueError("an id has no code")
        at = np.cumsum(length) - length
        bits = self.left_aligned[ids] << np.uint64(64 - self.max_bits) >> (at & 31).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(at[-1] + length[-1] + 31 >> 5) + 1, np.uint64)
        words[word[first]] = np.add.reduceat(bits >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(bits & np.uint64(0xFFFFFFFF), first)
        return words[:-1].astype(">u4").tobytes(), at[::CHECKPOINT]

    def unpack(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        words = np.concatenate([np.frombuffer(packed, ">u4"), np.zeros(2, np.uint32)]).astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        at = np.array(checkpoints, np.int64)
        out = np.empty((CHECKPOINT, len(at)), np.uint32)
        for step in range(min(CHECKPOINT, n)):
            seen = windows[at >> 5] << (at & 31).astype(np.uint64) >> np.uint64(64 - self.max_bits)
            out[step] = self.table[seen]
            # the last stretch may be short: it then runs on over the block's padding
            at = np.minimum(at + self.lengths[out[step]], 32 * (len(windows) - 1))
        return out.T.ravel()[:n]
