"""Invented documents for the tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, id long, size string, key int, row string, n double"


def prose(seed: int, n_words: int, vocabulary: int = 400, ending: str = "") -> str:
    """Invented prose: sentences of random words, the same for the same seed."""
    rng = random.Random(seed)
    words = ["".join(random.Random(w).choices("abcdefghilmnoprstu", k=2 + w % 7)) + ending for w in range(vocabulary)]
    picked = [rng.choice(words) for _ in range(n_words)]
    for i in range(7, n_words, 9):
        picked[i] += "."
    return " ".join(picked)


def documents(spark, rows):
    """Documents from (doc_id, text, lang, source) rows, with extra columns whose names could clash."""
    return spark.createDataFrame([(*r, 7, "size", 3, "row", 0.5) for r in rows], COLUMNS).repartition(3)
