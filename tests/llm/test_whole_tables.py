"""The jobs over whole tables: their columns, fixed limits, held-out rows and checksums."""

import random
import re
import zlib

import numpy as np
import pytest
from made_up import documents, prose
from tokenizers import Tokenizer

from millrace.llm.chat_views import conversation_views
from millrace.llm.language_id import document_languages
from millrace.llm.near_text import near_duplicate_documents
from millrace.llm.near_vectors import linked_embeddings
from millrace.llm.packing import packed_documents
from millrace.llm.quality_model import document_quality_scores
from millrace.llm.quality_rules import document_quality
from millrace.llm.source_mix import mixed_sources
from millrace.llm.token_ids import vocabulary_path
from millrace.llm.token_store import token_store_digest
from millrace.llm.toxicity import document_toxicity

WORD = r"[^\x20\x09-\x0D]+"
LABELS = "doc_id long, quality int, toxic int"


def texts():
    """Invented documents in two languages; every third one is littered and rude."""
    rows = []
    for i in range(1, 121):
        text = prose(i, 80, ending="o" if i % 2 else "en")
        if i % 3 == 0:
            text = re.sub(" ", " # | ", text, count=40) + " you nasty fool" * 3
        rows.append((i, text, "it" if i % 2 else "de", "ab"[i % 5 == 0]))
    first = rows[0][1].split()
    return rows + [
        (201, None, None, None), (202, "", "it", "a"), (203, "12 34 !", None, "c"), (204, prose(204, 9000), "it", "a"),
        # 49 and 50 words; 100 words of which 50 and 52 are in repeated runs
        (205, prose(7, 49), "it", "a"), (206, prose(7, 50), "it", "a"),
        (207, " ".join([f"w{i}" for i in range(50)] + ["again"] * 50), "it", "a"),
        (208, " ".join([f"w{i}" for i in range(48)] + ["again"] * 52), "it", "a"),
        # one changed word of 80 leaves 75 of 81 runs in common, three changed words leave 69 of 87
        (209, " ".join([*first[:40], "Changed", *first[41:]]), "it", "a"),
        (210, " ".join([*first[:20], "x", *first[21:40], "y", *first[41:60], "z", *first[61:]]), "it", "a"),
    ]


ROWS = texts()
TEXTS = {i: text or "" for i, text, *_ in ROWS}


def remainder(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(1, 121)]
    # labels of held-out documents are wrong on purpose: learning from them would show
    wrong = [(i, q if remainder(i, 5) else 1 - q, t if remainder(i, 4) != 2 else 1 - t) for i, q, t in labels]
    spark.createDataFrame(wrong, LABELS).write.parquet(f"{path}/labels.parquet")
    documents(spark, []).write.parquet(f"{path}/none/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{path}/none/labels.parquet")
    return path


def by_id(found, *columns):
    """The rows of a result by document, which must be all documents once and start with these columns."""
    assert tuple(found.columns[:len(columns) + 1]) == ("doc_id", *columns)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows.keys() == TEXTS.keys()
    return rows


def test_languages(spark, folder):
    found = by_id(document_languages(spark, folder), "held_out", "lang_pred", "score")
    for i, r in found.items():
        assert r["held_out"] == (remainder(i, 4) == 2) and 0 <= r["score"] <= 1
        if i <= 120:
            assert r["lang_pred"] == ("it" if i % 2 else "de")
    assert {found[i]["lang_pred"] for i in (201, 202, 203)} == {"und"}


@pytest.mark.parametrize("job, held_out, label_1", [
    (document_quality_scores, lambda i: remainder(i, 5) == 0, lambda i: i % 3 != 0),
    (document_toxicity, lambda i: remainder(i, 4) == 2, lambda i: i % 3 == 0)])
def test_classifiers(spark, folder, job, held_out, label_1):
    found = by_id(job(spark, folder), "held_out", "score", "predicted")
    for i, r in found.items():
        assert r["held_out"] == held_out(i) and 0 <= r["score"] <= 1
        assert r["predicted"] == int(r["score"] >= 0.3)
    assert np.mean([found[i]["predicted"] == label_1(i) for i in range(1, 121) if held_out(i)]) > 0.9
    assert job(spark, f"{folder}/none").collect() == []


def test_quality_rules(spark, folder):
    found = by_id(document_quality(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "base_failed", "kept")
    for i, r in found.items():
        words = re.findall(WORD, TEXTS[i])
        runs = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if i != 204 else None
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", TEXTS[i]))
        if repeated is not None:
            assert r["n_repeat_words"] == len(repeated)
            assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert [found[i]["base_failed"] for i in (205, 206, 207, 208)] == [True, False, False, True]


def test_source_mix(spark, folder):
    found = by_id(mixed_sources(spark, folder), "size", "source_size", "target", "taken")
    sizes = {i: len(re.findall(WORD, t)) for i, t in TEXTS.items()}
    of_source = {i: s for i, _, _, s in ROWS}
    total = {s: sum(n for i, n in sizes.items() if of_source[i] == s) for s in set(of_source.values())}
    for i, r in found.items():
        assert (r["size"], r["source_size"]) == (sizes[i], total[of_source[i]])
        assert r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"]
    target = {of_source[i]: r["target"] for i, r in found.items()}
    # source c has 3 words and gets 9 at most; a and b share the rest by 5 to 2 unless b has too few
    assert target["c"] == pytest.approx(9) and target[None] == 0
    b = min((sum(total.values()) - 9) * 2 / 7, 3 * total["b"])
    assert target["b"] == pytest.approx(b) and target["a"] == pytest.approx(sum(total.values()) - 9 - b)
    for s in "ab":
        taken = sum(r["taken"] for i, r in found.items() if of_source[i] == s)
        assert abs(taken - target[s]) <= max(n for i, n in sizes.items() if of_source[i] == s)


def test_tokens(spark, folder):
    encode = Tokenizer.from_file(vocabulary_path(None)).encode
    ids = {i: encode(t, add_special_tokens=False).ids for i, t in TEXTS.items()}
    start = 0
    stored = by_id(token_store_digest(spark, folder), "start", "n_tokens", "ids_crc32")
    for i in sorted(stored):
        own = np.array([*ids[i], 2], "<u4")
        assert tuple(stored[i])[1:4] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)

    packed = packed_documents(spark, folder)
    assert packed.columns[:7] == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    expected = {(i, at // 4096, at, len(p), zlib.crc32(p.tobytes())) for i in ids for own in [np.array([*ids[i], 1], "<u4")]
                for at in range(0, len(own), 4096) for p in [own[at:at + 4096]]}
    pieces = packed.collect()
    assert len(pieces) == len(expected) and {tuple(p)[:5] for p in pieces} == expected
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    # plain best fit, longest first
    room = []
    for n in sorted((e[3] for e in expected), reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 4096) - n)
    assert max(filled.values()) <= 4096 and len(filled) <= len(room)


def test_near_duplicates(spark, folder):
    found = by_id(near_duplicate_documents(spark, folder), "n_shingles", "component_id", "kept")
    sets = {}
    for i, text in TEXTS.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(len(words) - 2, min(len(words), 1)))}
    least = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = {k: new if v == old else v for k, v in least.items()}
    assert (least[209], least[210]) == (1, 210)
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_linked_embeddings(spark, folder):
    turn = lambda cosine: [cosine, (1 - cosine ** 2) ** 0.5, 0.0]
    rows = [(5, [1.0, 0.0, 0.0]), (3, turn(0.901)), (4, turn(0.899)), (7, [0.0, 0.0, 2.0]), (8, None), (9, [0.0, 0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    found = linked_embeddings(spark, folder)
    assert found.columns[:4] == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(tuple(r)[:4] for r in found.collect()) == [
        (3, 2, 3, True), (4, 1, 3, False), (5, 1, 3, False), (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True)]


def test_conversations(spark, folder):
    rng = random.Random(3)
    # invented turns
    turns = [(c, t, rng.choice(["user", "assistant"]), f"turn {t}") for c in range(5) for t in range(6)]
    spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").write.parquet(
        f"{folder}/conversations.parquet")
    found = conversation_views(spark, folder).collect()
    assert {(r["conv_id"], r["speaker"]) for r in found} == {(c, who) for c, _, who, _ in turns}
    for r in found:
        own = [text for c, _, who, text in turns if (c, who) == (r["conv_id"], r["speaker"])]
        assert [r["text"][s["start"]:s["end"]] for s in r["learned"]] == [f"{t}<|end|>" for t in own]
