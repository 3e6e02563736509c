"""Language identification with bit-sliced Bloom filters of letter n-grams.

Every language has a Bloom filter of its most frequent runs of ``GRAM`` bytes.  The filters
share their hash functions and lie side by side: slot i holds bit i of all languages in one
word, so ANDing the slots of an n-gram gives all languages that contain it at once.  A text's
hits are counted by language, corrected for the filter's false positives, and the language
with the largest share of known n-grams is returned.

N-grams run over folded text: letters lower-cased, everything that is no letter one blank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import stored
from millrace.llm.text_arrays import LETTERS_ONLY, mix, text_bytes, text_slices
from millrace.llm.text_functions import text_column

GRAM = 5
# Bounds of the model: documents read for each language, n-grams kept of each, bits of a filter.
SAMPLE_DOCUMENTS = 5_000
KEPT_GRAMS = 50_000
FILTER_BITS = 20
HASHES = 3
# A language also contains an n-gram only if it is at least this often there as in the language
# that uses it most; this keeps stray foreign words out of the filters.
LEAST_RATE = 0.1
NO_LANGUAGE = "und"

_BLANK = 32


def gram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts in order, and the row bounds between them."""
    folded = LETTERS_ONLY[data]
    # capitals from U+00C0 to U+00DE follow the byte C3 and lie 32 below their small letters
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    folded[capital] += 32
    # two blanks around each text: an n-gram with two blanks in a row is none
    folded = np.insert(folded, np.repeat(offsets, 2), _BLANK)
    at = offsets + 2 * np.arange(len(offsets))
    n = len(folded) - GRAM + 1
    if n < 1:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(8) | folded[i:i + n]
    blank = folded == _BLANK
    two = blank[:-1] & blank[1:]
    good = ~two[:n]
    for i in range(1, GRAM - 1):
        good &= ~two[i:i + n]
    before = np.zeros(n + 1, np.int64)
    np.cumsum(good, out=before[1:])
    return mix(grams[good]), before[np.minimum(at, n)]


class LanguageFilters:
    """The filters of all languages, as rows of 64 languages by slots."""

    def __init__(self, grams: dict[str, np.ndarray], likeliest: str = NO_LANGUAGE):
        self.languages, self.likeliest = sorted(grams), likeliest
        self.slots = np.zeros((-(-len(grams) // 64), 1 << FILTER_BITS), np.uint64)
        self.chance = np.zeros(len(grams))
        for i, language in enumerate(self.languages):
            slots, bit = self.slots[i // 64], np.uint64(1 << i % 64)
            for slot in self._slots_of(grams[language]):
                slots[slot] |= bit
            self.chance[i] = np.mean(slots & bit != 0) ** HASHES

    @staticmethod
    def _slots_of(hashes: np.ndarray) -> list[np.ndarray]:
        return [hashes >> np.uint64(i * FILTER_BITS) & np.uint64((1 << FILTER_BITS) - 1) for i in range(HASHES)]

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language contains, without false positives."""
        hashes, at = gram_hashes(data, offsets)
        total = np.maximum(np.diff(at), 1)
        out = np.zeros((len(at) - 1, len(self.languages)))
        slots_of = self._slots_of(hashes)
        for word, slots in enumerate(self.slots):
            found = slots[slots_of[0]]
            for slot in slots_of[1:]:
                found &= slots[slot]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                hits = np.zeros(len(found) + 1, np.int64)
                np.cumsum(found >> np.uint64(i % 64) & np.uint64(1), out=hits[1:])
                out[:, i] = ((hits[at[1:]] - hits[at[:-1]]) / total - self.chance[i]) / (1 - self.chance[i])
        return np.clip(out, 0, 1)

    def identify(self, texts: pa.Array) -> pa.Array:
        """``language``, ``score`` and ``known`` of each text of an Arrow array."""
        data, offsets = text_bytes(texts)
        shares = self.shares(data, offsets) if self.languages else np.zeros((len(texts), 1))
        best, known = shares.argmax(axis=1), shares.max(axis=1)
        names = np.array(self.languages or [NO_LANGUAGE], object)[best]
        names[known == 0] = self.likeliest
        ascii_letters = np.concatenate([[0], np.cumsum(LETTERS_ONLY[data] < 128, dtype=np.int64)
                                        - np.cumsum(LETTERS_ONLY[data] == _BLANK, dtype=np.int64)])
        for i in np.flatnonzero(ascii_letters[offsets[1:]] == ascii_letters[offsets[:-1]]):
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
            if not any(c.isalpha() for c in text):
                names[i], known[i] = NO_LANGUAGE, 0.0
        score = np.where(known > 0, known / np.maximum(shares.sum(axis=1), 1e-9), 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(known)],
                                          names=["language", "score", "known"])

    def of(self, text: Column) -> Column:
        return text_column(self.identify, "struct<language:string, score:double, known:double>")(text)


def _grams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        languages = part.column("lang").to_numpy(zero_copy_only=False)
        hashes, at = gram_hashes(*text_bytes(part.column("text")))
        of_gram = np.repeat(languages, np.diff(at))
        for language in sorted(set(languages)):
            grams, count = np.unique(hashes[of_gram == language], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(count)],
                names=["lang", "gram", "n"])


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Learn filters from ``text`` and ``lang`` of about ``SAMPLE_DOCUMENTS`` rows per language.

    Rows without a language or a text teach nothing; if there are no others, no language is
    known and every text is ``und``.  The rows are drawn by a hash of ``doc_id``.
    """
    labelled = docs.where("lang is not null and text is not null")
    # one row per language
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageFilters({})
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, 1e6 * SAMPLE_DOCUMENTS / n)])
    grams = (labelled.where(draw < share[F.col("lang")]).select("lang", "text")
             .mapInArrow(_grams_by_language, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    grams = stored(grams, "language_grams")
    total = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    telling = rate >= LEAST_RATE * F.max(rate).over(Window.partitionBy("gram"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = (grams.join(F.broadcast(total), "lang").withColumn("telling", telling).where("telling")
            .withColumn("place", first).where(F.col("place") <= KEPT_GRAMS).select("lang", "gram").toPandas())
    found = {lang: g["gram"].to_numpy().view(np.uint64) for lang, g in kept.groupby("lang")}
    return LanguageFilters(found, max(sorted(sizes), key=sizes.get))


def in_known_language(docs: DataFrame, filters: LanguageFilters, least_known: float = 0.3) -> DataFrame:
    """The rows of ``docs`` in a learned language: it contains ``least_known`` of their n-grams.

    Texts that are null, empty or have no letter go.  If no language was learned, all rows stay.
    """
    if not filters.languages:
        return docs
    found = filters.of(F.col("text"))
    return (docs.select(F.struct("*").alias("row"), found.alias("found"))
            .where((F.col("found.known") >= least_known) & (F.col("found.language") != NO_LANGUAGE)).select("row.*"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    filters = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), filters.of(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.known"))
