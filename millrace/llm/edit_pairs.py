"""Pairs of words that are one edit apart, by composing a word acceptor with itself.

``Acceptor`` is the smallest deterministic automaton that accepts exactly the given words: its
states are the prefixes of the words, merged where the same endings may follow.  Composed with
a transducer that inserts, deletes or replaces one letter, and with the acceptor again, it
accepts exactly the pairs one edit apart.  Both copies are in the same state up to the edit, so
the composition is entered at every prefix, right where the two words part; from there on both
must read the same letters.  States know how many words they accept, which numbers the words on
the way and yields all pairs at once where both copies reach the same state.

All steps work on whole arrays of states, never on one word at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.text_arrays import mix, text_bytes

_BASE = 0x9E3779B97F4A7C15
_LETTER_BITS = np.uint64(21)


def _starts(count: np.ndarray) -> np.ndarray:
    """Where each of several runs of ``count`` entries begins, with the end added."""
    return np.concatenate([[0], np.cumsum(count)]).astype(np.int64)


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``count`` entries: each entry's run and its place in it."""
    of = np.repeat(np.arange(len(count)), count)
    return of, np.arange(len(of)) - _starts(count)[of]


class Acceptor:
    """The minimal acceptor of ``words`` and its prefixes, for one or more separate buckets.

    ``words`` is an Arrow string array without repeats in a bucket, in the order of ``bucket`` and
    then of code points.  Each bucket has an initial state of its own.
    """

    def __init__(self, bucket: np.ndarray, words: pa.Array):
        data, _ = text_bytes(words)
        letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
        length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        at = _starts(length)

        # 64-bit hashes of every ending of every word
        power = np.full(len(letters) + 1, _BASE, np.uint64)
        inverse = np.full(len(letters) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        power[0] = inverse[0] = 1
        power, inverse = np.multiply.accumulate(power), np.multiply.accumulate(inverse)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters + np.uint64(1)) * power[:-1])])

        # prefixes of d letters are runs of neighbouring words; equal endings make equal states
        word = np.arange(len(length))
        new = np.ones(len(word), dtype=bool)
        new[1:] = bucket[1:] != bucket[:-1]
        found = []
        depth = n_prefixes = 0
        while len(word):
            prefix = np.flatnonzero(new)
            here = at[word] + depth
            ending = mix((total[at[word + 1]] - total[here]) * inverse[here] + np.uint64(7))
            first = word[prefix]
            found.append((first, np.full(len(prefix), depth), np.add.reduceat(ending, prefix),
                          np.diff(np.append(prefix, len(word))), length[first] == depth))
            longer = length[word] > depth
            parent = (n_prefixes + np.cumsum(new) - 1)[longer]
            n_prefixes += len(prefix)
            word = word[longer]
            read = letters[at[word] + depth]
            new = np.ones(len(word), dtype=bool)
            new[1:] = (parent[1:] != parent[:-1]) | (read[1:] != read[:-1])
            found[-1] += (parent[new], read[new])
            depth += 1
        first, self.depth, ending, n_words, final, source, letter = (
            np.concatenate(x) if x else np.empty(0, np.int64) for x in (zip(*found) if found else [()] * 7))
        self.first_word = first
        _, example, self.state = np.unique(ending, return_index=True, return_inverse=True)
        self.n_words, self.final = n_words[example], final[example].astype(bool)

        # every prefix but the initial ones is reached by one letter; states keep those of one example
        target = np.flatnonzero(self.depth > 0)
        kept = example[self.state[source]] == source if len(source) else np.empty(0, bool)
        source, letter, target = source[kept], letter[kept], target[kept]
        key = (self.state[source].astype(np.uint64) << _LETTER_BITS) | letter.astype(np.uint64)
        order = np.argsort(key)
        self.key, self.letter, self.target = key[order], letter[order].astype(np.uint64), self.state[target[order]]
        self.skipped = (first[target] - first[source])[order]
        self.first_arc = np.searchsorted(self.key, np.arange(len(example) + 1).astype(np.uint64) << _LETTER_BITS)

    def _arcs(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``state``, all its arcs: the position in ``state`` and the arc."""
        of, place = _spread(self.first_arc[state + 1] - self.first_arc[state])
        return of, self.first_arc[state][of] + place

    def pairs_one_edit_apart(self, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all pairs one edit apart, each once.

        Counts only pairs whose common start has at least ``least`` and fewer than ``most``
        letters, given for each word (and equal within a bucket).
        """
        inside = (self.depth >= least[self.first_word]) & (self.depth < most[self.first_word])
        state, word = self.state[inside], self.first_word[inside]
        of, arc = self._arcs(state)
        # a letter replaced: two different arcs of one state
        nth, after = _spread(self.first_arc[state + 1][of] - arc - 1)
        other = arc[nth] + 1 + after
        base = word[of]
        start = [(self.target[arc[nth]], self.target[other], base[nth] + self.skipped[arc[nth]],
                  base[nth] + self.skipped[other], np.zeros(len(nth), np.uint64))]
        # a letter deleted: one copy reads it, the other stays and must not read the same letter next
        start.append((self.target[arc], state[of], base + self.skipped[arc], base, self.letter[arc]))
        x, y, a, b, barred = (np.concatenate(s) for s in zip(*start))
        left, right = [], []
        while len(x):
            same = x == y
            of, place = _spread(self.n_words[x[same]])
            left += [a[same][of] + place]
            right += [b[same][of] + place]
            both = self.final[x] & self.final[y] & ~same
            left.append(a[both])
            right.append(b[both])
            x, y, a, b, barred = (v[~same] for v in (x, y, a, b, barred))
            of, arc = self._arcs(x)
            wanted = (y[of].astype(np.uint64) << _LETTER_BITS) | self.letter[arc]
            match = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            fits = (self.key[match] == wanted) & (self.letter[arc] != barred[of])
            of, arc, match = of[fits], arc[fits], match[fits]
            x, y = self.target[arc], self.target[match]
            a, b = a[of] + self.skipped[arc], b[of] + self.skipped[match]
            barred = np.zeros(len(x), np.uint64)
        return np.concatenate(left or [np.empty(0, np.int64)]), np.concatenate(right or [np.empty(0, np.int64)])
