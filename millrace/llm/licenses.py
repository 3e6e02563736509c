"""Find license notices in texts by templates with optional and replaceable wording.

A template is a license's wording in small letters without punctuation.  ``{...}`` marks words
that may be missing, and ``<a-b>`` stands for a to b words of any kind, such as a name.  All
other wording is mandatory and has to match word for word.

Templates are compiled into one automaton over words.  It is run from every word that can open
a template, for all texts of a batch at once: one numpy step reads the next word everywhere.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.text_arrays import LOWER, row_bounds, text_bytes, words_of
from millrace.llm.text_functions import text_column

# short phrases that name a license
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# the wording of notices and of the licenses' own first sentences
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of <1-12> to deal in <1-4> "
            "without restriction"),
    ("mit", "licensed under {the} {terms of} {the} mit license"),
    ("apache-2", "licensed under {the} {terms of} {the} apache {software} {license} {version} {v} 2 {0}"),
    ("bsd", "redistribution and use {of this software} in source and binary forms with or without modification are "
            "permitted"),
    ("isc", "permission to use copy modify {and} {or} distribute <1-6> for any purpose with or without fee is hereby "
            "granted"),
    ("gpl-2", "gnu general public license {as published by the free software foundation} {either} {version} {v} 2"),
    ("gpl-3", "gnu general public license {as published by the free software foundation} {either} {version} {v} 3"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "gnu library general public license"),
    ("agpl-3", "gnu affero general public license"),
    ("mpl-2", "mozilla public license {version} {v} 2"),
    ("cc-by", "creative commons attribution {4 0} {3 0} {international} {unported} license"),
    ("cc-by-nc", "creative commons attribution noncommercial {<1-4>} license"),
    ("cc-by-nc", "creative commons attribution non commercial {<1-4>} license"),
    ("cc-by-sa", "cc by sa"),
    ("public-domain", "released into the public domain"),
    ("all-rights-reserved", "all rights reserved"),
)

ANY = 0
PLACES = "struct<n_words: bigint, covered: bigint, places: array<struct<template: int, start: bigint, end: bigint>>>"

# digits, small letters and bytes of letters beyond ASCII form words; the rest is blank
_TOKEN = LOWER.copy()
_TOKEN[[b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)]] = 32


class Automaton(NamedTuple):
    """States that read one word each: the word's number, the template, and what may follow."""

    words: np.ndarray  # sorted hashes; word number i + 1 has hash i
    symbol: np.ndarray
    template: np.ndarray
    accepts: np.ndarray
    first: np.ndarray
    follow: np.ndarray  # states that may follow state i: follow[bounds[i]:bounds[i + 1]]
    bounds: np.ndarray


def _hashed_words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    return words_of(_TOKEN[data], offsets, lower=False), len(offsets) - 1


def compiled(templates: Sequence[str]) -> Automaton:
    """The automaton of ``templates``; fails on a template that an empty text would match."""
    marks = [re.findall(r"[{}]|<\d+-\d+>|[^\s{}<>]+", t) for t in templates]
    words = sorted({m for t in marks for m in t if m[0] not in "{}<"})
    hashes = _hashed_words(pa.array(words, pa.string()))[0].hash
    number = {w: int(n) for w, n in zip(words, np.argsort(np.argsort(hashes)) + 1)}
    symbol, template, accepts = [], [], set()
    follow: list[set[int]] = [set()]  # of the start, then of every state

    def read(n: int, after: set[int], of: int) -> set[int]:
        """A new state that reads word ``n`` and may follow the states ``after``."""
        symbol.append(n)
        template.append(of)
        follow.append(set())
        for state in after:
            follow[state + 1].add(len(symbol) - 1)
        return {len(symbol) - 1}

    for of, marked in enumerate(marks):
        last, outside = {-1}, []
        for mark in marked:
            if mark == "{":
                outside.append(last)
            elif mark == "}":
                last = last | outside.pop()
            elif mark[0] == "<":
                least, most = map(int, mark[1:-1].split("-"))
                ends = set() if least else last
                for i in range(1, most + 1):
                    last = read(ANY, last, of)
                    ends = ends | last if i >= least else ends
                last = ends
            else:
                last = read(number[mark], last, of)
        if -1 in last or outside or not any(m[0] not in "{}<" for m in marked):
            raise ValueError(f"no mandatory wording, or an open region: {templates[of]!r}")
        accepts |= last
    return Automaton(np.sort(hashes), np.array(symbol), np.array(template), np.isin(np.arange(len(symbol)), list(accepts)),
                     np.array(sorted(follow[0])), np.array([s for f in follow[1:] for s in sorted(f)], np.int64),
                     np.concatenate([[0], np.cumsum([len(f) for f in follow[1:]])]))


def _places(texts: pa.Array, automaton: Automaton) -> pa.Array:
    """``PLACES`` of each text."""
    words, n = _hashed_words(texts)
    found = np.minimum(np.searchsorted(automaton.words, words.hash), len(automaton.words) - 1)
    read = np.where(automaton.words[found] == words.hash, found + 1, -1)

    opens = [np.flatnonzero((read == automaton.symbol[s]) | (automaton.symbol[s] == ANY)) for s in automaton.first]
    start, state = np.concatenate(opens), np.repeat(automaton.first, [len(o) for o in opens])
    accepted, length = [], 1
    while len(start):
        done = automaton.accepts[state]
        accepted.append((start[done], automaton.template[state[done]], start[done] + length))
        count = automaton.bounds[state + 1] - automaton.bounds[state]
        of = np.repeat(np.arange(len(start)), count)
        state = automaton.follow[np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
                                 + automaton.bounds[state][of]]
        start = start[of]
        inside = start + length < len(read)
        start, state = start[inside], state[inside]
        goes_on = ((words.row[start + length] == words.row[start])
                   & ((automaton.symbol[state] == ANY) | (automaton.symbol[state] == read[start + length])))
        start, state = np.unique(np.stack([start[goes_on], state[goes_on]]), axis=1)
        length += 1

    # of several ends of a template at one start, the last one counts
    start, template, end = (np.concatenate(x) for x in zip(*accepted)) if accepted else np.empty((3, 0), np.int64)
    order = np.lexsort((end, template, start))
    start, template, end = start[order], template[order], end[order]
    last = np.append((start[1:] != start[:-1]) | (template[1:] != template[:-1]), True)[:len(start)]
    start, template, end = start[last], template[last], end[last]
    n_open = np.cumsum(np.bincount(start, minlength=len(read) + 1) - np.bincount(end, minlength=len(read) + 1))
    covered = np.bincount(words.row[n_open[:-1] > 0], minlength=n)

    bounds = row_bounds(words.row, n)
    row = words.row[start]
    places = pa.StructArray.from_arrays([pa.array(template, pa.int32()), pa.array(start - bounds[row], pa.int64()),
                                         pa.array(end - bounds[row], pa.int64())], ["template", "start", "end"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds), pa.int64()), pa.array(covered, pa.int64()),
         pa.ListArray.from_arrays(pa.array(row_bounds(row, n), pa.int32()), places)], ["n_words", "covered", "places"])


def license_places(text: Column, templates: Sequence[str]) -> Column:
    """Where ``templates`` stand in a text, as ``PLACES``.

    ``template`` counts from 0; ``start`` and ``end`` count words from 0, the end not included.
    ``n_words`` is the number of all words and ``covered`` that of words in any place.  Places may
    overlap.  A null or empty text has no words.
    """
    return text_column(functools.partial(_places, automaton=compiled(templates)), PLACES)(text)


def labels_of(places: Column, labels: Sequence[str]) -> Column:
    """The distinct labels of places, sorted and joined by commas; ``labels`` has one for each template."""
    names = F.array(*[F.lit(label) for label in labels])
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, p["template"])))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, by the phrases alone and by phrases and notices.

    ``score`` is the share of a document's words that belong to license wording, from 0 to 1.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels, templates = zip(*PHRASES, *NOTICES)
    scanned = docs.select("doc_id", license_places(F.col("text"), templates).alias("found"))
    phrases = F.filter("found.places", lambda p: p["template"] < len(PHRASES))
    starts = F.transform("phrases", lambda p: p["start"])
    return scanned.withColumn("phrases", phrases).select(
        "doc_id", F.col("found.n_words"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels_of(F.col("phrases"), labels).alias("base_labels"),
        labels_of(F.col("found.places"), labels).alias("labels"),
        F.coalesce(F.try_divide("found.covered", "found.n_words"), F.lit(0.0)).alias("score"))
