"""Snapshots of conversations and benchmark passages, over rows made up for the tests."""

from __future__ import annotations

import importlib
import random
import re
from collections import Counter

import pytest

from conftest import data_dir
from scanlytics.llm import conversations as C
from scanlytics.llm import decontamination as D

# Made-up chat logs: conversation 3 goes on from 1, which goes on from 2; 4 repeats 3; 5 differs in a role.
CHATS = {
    1: [("user", "hi"), ("bot", "yes?")],
    2: [("user", "hi")],
    3: [("user", "hi"), ("bot", "yes?"), ("user", None)],
    4: [("user", "hi"), ("bot", "yes?"), ("user", "")],
    5: [("bot", "hi"), ("bot", "yes?")],
    6: [(None, None)],
    7: [("user", "yes?"), ("user", "hi")],
}


def turns(spark):
    rows = [(i, place, role, text, "extra") for i, chat in CHATS.items() for place, (role, text) in enumerate(chat)]
    rows += [rows[0], (None, 0, "user", "hi", "extra")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kept string")


def test_only_maximal_conversations_stay(spark):
    got = {r.conv_id: (r.n_turns, r.kept, r.kept_id) for r in C.maximal_conversations(turns(spark)).collect()}
    assert got == {
        1: (2, False, 3), 2: (1, False, 3), 3: (3, True, 3), 4: (3, False, 3), 5: (2, True, 5), 6: (1, True, 6), 7: (2, True, 7)
    }


def test_rendered_text(spark):
    got = {r.conv_id: r.text for r in C.rendered_conversations(turns(spark)).collect()}
    assert set(got) == {3, 5, 6, 7}
    assert got[3] == "<|user|>\nhi\n<|bot|>\nyes?\n<|user|>\n\n<|end|>"
    assert C.rendered_conversations(turns(spark).limit(0)).count() == 0


def test_maximal_conversations_equal_brute_force(spark):
    chance = random.Random(3)
    chats = {}
    for conv_id in range(120):
        turns = list(chance.choice(list(chats.values()))) if chats and chance.random() < 0.8 else []
        turns = turns[: chance.randrange(len(turns) + 1)]
        chats[conv_id] = turns + [(chance.choice(["user", "bot"]), chance.choice(["a", "b", None])) for _ in range(chance.choice([0, 1, 3]) or not turns)]
    rows = [(conv_id, turn, role, text) for conv_id, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    got = C.maximal_conversations(spark.createDataFrame(rows + rows[:9], "conv_id long, turn int, role string, text string")).collect()
    plain = {conv_id: tuple((role, text or "") for role, text in turns) for conv_id, turns in chats.items()}
    tops = {}
    for conv_id, turns in plain.items():
        if not any(len(other) > len(turns) and other[: len(turns)] == turns for other in plain.values()):
            tops.setdefault(turns, conv_id)
    want = {}
    for conv_id, turns in plain.items():
        kept_id = min(top for other, top in tops.items() if other[: len(turns)] == turns)
        want[conv_id] = (len(turns), kept_id == conv_id, kept_id)
    assert len(got) == 120 and {row["conv_id"]: tuple(row)[1:] for row in got} == want


ITEM = "A train leaves Boston at 9 hours and drives 120 miles while Anna counts 9 birds on the long way home to Boston"


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, ITEM), (2, "too short to match"), (3, None), (4, " ".join("1234567890")), (5, ITEM + " again today")]
    return spark.createDataFrame(rows, "item_id long, text string")


TEXTS = {
    1: f"Before it. {ITEM}. After it.",
    2: ITEM.replace("Boston", "Denver").replace("Anna", "Emil").replace("9", "7").replace("120", "3,5".replace(",", "")),
    3: ITEM.replace("counts 9", "counts 8"),  # one of two equal numbers is changed
    4: ITEM.replace("drives", "walks").replace("counts", "sees").replace("way", "road").replace("at", "by"),
    5: "1 2 3 4 5 6 7 8 9 0 1 2 3",
    6: None,
    7: "",
    8: ITEM.upper(),
    9: "Too short, to match!",
    10: ITEM.replace("120", "9").replace(" ", "\n"),  # two numbers of the item are equal here, on lines of their own
    11: "too short match to",
}


def test_passages_with_new_values_are_found(spark, benchmark):
    docs = spark.createDataFrame([(i, text, i) for i, text in TEXTS.items()] + [(None, ITEM, 0), (1, "else", 0)], "doc_id long, text string, item_id long")
    found = D.contaminated_documents(docs, benchmark).collect()
    got = [r for r in found if r.item_id == 1]
    assert Counter(r.doc_id for r in got) == Counter([1, 2, 3, 8, 10, None])
    assert {(r.doc_id, r.item_id) for r in found if r.item_id in (2, 4)} == {(5, 4), (9, 2)}
    by_id = {r.doc_id: r for r in got}
    assert (by_id[1].first_word, by_id[1].n_words, by_id[1].changed_slots) == (2, 23, 0)
    assert by_id[2].changed_slots == 4
    kept = D.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 6, 7, 11])
    assert D.contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert D.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def holds_passage(text, item):
    """The definition of a passage, by trying every distance and comparing words instead of hashes."""

    def words_of(text):
        marked = re.sub(r"(?<=[a-z0-9,;:]\s)(?=[A-Z][a-z])", "\x01", text).lower()
        return re.findall(r"[a-z0-9\x01]+", marked)

    def slot(word):
        return "name" if word[0] == "\x01" else "number" if word[0].isdigit() else "unit" if word in D.UNITS else None

    ours, theirs = words_of(text), words_of(item)
    plain = [[word.lstrip("\x01") for word in words] for words in (ours, theirs)]
    width = 8 if len(theirs) >= 8 else 4
    windows = range(len(theirs) - width + 1)
    literal = [i for i in windows if width == 8 and sum(slot(word) is None for word in theirs[i : i + 8]) >= 5]
    for shift in range(-len(theirs), len(ours)):
        inside = [i for i in windows if 0 <= i + shift <= len(ours) - width]
        if windows and sum(plain[0][i + shift :][:width] == plain[1][i:][:width] for i in inside) >= min(5, len(windows)):
            return True
        hits = [
            i for i in inside
            if i in literal and all(a == b or (slot(a) and slot(a) == slot(b)) for a, b in zip(ours[i + shift :][:8], theirs[i:][:8], strict=True))
        ]
        count, begin, values = 0, 0, {}
        for i in range(hits[0], hits[-1] + 8) if hits else ():
            a, b = ours[i + shift] if i + shift < len(ours) else "", theirs[i]
            if a and slot(a) and slot(a) == slot(b):
                if any(value != a for value in values.get(b, ())):
                    count, begin = 0, i
                values.setdefault(b, set()).add(a)
            count += i - 7 in hits and i - 7 >= begin
            if count >= min(5, len(literal)):
                return True
    return False


def test_passages_equal_brute_force(spark):
    chance = random.Random(9)
    vocabulary = "the cat saw , Anna Emil Rome 1 2 30 miles days and then went over under".split()
    items = [" ".join(chance.choice(vocabulary) for _ in range(chance.choice([2, 4, 6, 9, 20, 40]))) for _ in range(25)]
    texts = []
    for _ in range(400):
        words = chance.choice(items).split()[chance.choice([0, 0, 3]) :]
        for _ in range(chance.choice([0, 1, 2, 4])):
            if words:
                words[chance.randrange(len(words))] = chance.choice(vocabulary)
        swaps = dict(zip("Anna Emil 1 2 miles".split(), chance.choice(["Emil Anna 2 1 days", "Anna Anna 1 1 miles", "Anna Emil 1 2 miles"]).split(), strict=True))
        texts.append(" ".join(["so", *[swaps.get(word, word) for word in words], "end"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in D.contaminated_documents(docs, benchmark).collect()}
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds_passage(text, item)}
    assert got == want and len(got) > 60


def test_every_planted_passage_is_found(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    items = spark.read.parquet(f"{data_dir('sf0.01')}/benchmark.parquet")
    want = {(d.doc_id, i.item_id) for i in items.collect() for d in docs.collect() if i.text in (d.text or "")}
    assert {(r.doc_id, r.item_id) for r in D.contaminated_documents(docs, items).collect()} == want


def test_pipeline_keeps_columns_and_clean_documents(spark):
    pipeline = importlib.import_module("corpus_pipeline")
    folder = data_dir("odd")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == source.columns, name
        docs = pipeline.stored(kept, name)
    encoded = pipeline.STAGES[-1][1](spark, docs, folder)
    assert 0 < encoded.count() == docs.count() < source.count()
    assert pipeline.run(spark, folder).count() == docs.count()
