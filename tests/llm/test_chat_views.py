"""Dialogue views against a plain rendering."""

from collections import defaultdict

from pyspark.sql import functions as F

from millrace.llm import chat_views
from millrace.llm.chat_views import perspective_views


def render(turns, own):
    text, learned = "", []
    for speaker, said in turns:
        text += ("<|assistant|>\n" if speaker == own else "<|system|>\n" if speaker == "system"
                 else f"<|user name={speaker or 'unknown'}|>\n")
        start = len(text)
        text += (said or "") + "<|end|>"
        if speaker == own:
            learned.append((start, len(text)))
        text += "\n"
    return text, learned


def test_every_participant_gets_a_view(spark, monkeypatch):
    monkeypatch.setattr(chat_views, "PART_TURNS", 4)
    # made-up dialogues: three speakers, a long one, missing speakers, texts and numbers, repeated turns
    rows = [(1, t, ["system", "ann", "bob", "ann", "cy"][t % 5] if t else "system", f"é line {t}") for t in range(23)]
    rows += [(2, 0, "ann", None), (2, 1, None, "who?"), (2, None, "bob", "first"), (2, 1, None, "who?")]
    rows += [(3, 0, "system", "only rules"), (None, 0, "ann", "x"), (None, 1, "bob", "")]
    rows += [(4, t, "ann" if t % 2 else "bob", str(t)) for t in range(300)]
    table = spark.createDataFrame([(*r, 1, "n") for r in rows],
                                  "conv_id long, turn long, speaker string, text string, number int, part string")
    got = defaultdict(list)
    for r in perspective_views(table.repartition(5)).orderBy("conv_id", "speaker", "part").collect():
        got[r["conv_id"], r["speaker"]].append((r["text"], [(s["start"], s["end"]) for s in r["learned"]]))
    dialogues = defaultdict(list)
    for conv, turn, speaker, text in rows:
        dialogues[conv].append((-1 if turn is None else turn, speaker or "", text or "", speaker))
    want = {}
    for conv, turns in dialogues.items():
        turns = [(speaker, text) for _, _, text, speaker in sorted(turns, key=lambda t: t[:3])]
        for own in {s for s, _ in turns} - {None, "system"}:
            want[conv, own] = [render(turns[i:i + 4], own) for i in range(0, len(turns), 4)]
    assert dict(got) == want


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, speaker string, text string")
    assert perspective_views(empty).agg(F.count("*")).first()[0] == 0
