"""Spelling variants, filter interactions and source mixing against brute force over small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlytics.llm import filter_audit as A
from scanlytics.llm import source_mixing as X
from scanlytics.llm import spelling as S

# ------------------------------------------------------------------ spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(texts, min_letters, min_count, ratio):
    runs = [run for text in texts for run in re.findall(f"[{S.LETTERS}]+", text or "")]
    lower = Counter("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    counts = {word: n for word, n in lower.items() if n >= min_count and len(word) >= min_letters}
    near = {word: [other for other in counts if one_letter_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("min_letters, min_count, ratio", [(1, 1, 2), (3, 2, 10)])
def test_spelling_variants_equal_brute_force(spark, min_letters, min_count, ratio):
    chance = random.Random(5)
    words = ["".join(chance.choice("abÉé") for _ in range(chance.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(chance.choice(words[: 3 ** chance.randint(1, 5)]) for _ in range(80)) for _ in range(60)]
    texts += [None, "", "1 2 3", "A" * 3000 + " " + "a" * 2999, "a" * 3000, "Aab×aab÷AÀB"]
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, rank int, word string").repartition(5)
    got = S.spelling_variants(docs, min_letters, min_count, ratio).collect()
    assert len(got) == len({row["word"] for row in got})
    assert {tuple(row) for row in got} == variants(texts, min_letters, min_count, ratio)


def test_forms_lead_to_one_root(spark):
    texts = ["abcd " * 100 + "abcde " * 10 + "abcdef"]
    got = {row["word"]: (row["form"], row["root"]) for row in S.spelling_variants(spark.createDataFrame([(texts[0],)], "text string"), 1, 1).collect()}
    assert got == {"abcd": (None, "abcd"), "abcde": ("abcd", "abcd"), "abcdef": ("abcde", "abcd")}


def test_no_words(spark):
    assert S.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert S.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []


# ------------------------------------------------------------------ filters


def test_quality_filters(spark):
    many = " ".join(f"w{i}" for i in range(100))
    cases = {"": "A", " \n": "A", many: "", many[:-4]: "A", "a " * 100: "B", "É" * 9 + "A": "A", "É" * 8 + "AA": "AC", many + " |": "D"}
    docs = spark.createDataFrame([(text,) for text in cases], "text string")
    got = docs.select("text", *[fails.alias(name) for name, fails in A.quality_filters(F.col("text")).items()]).collect()
    assert {row["text"]: "".join(name for name in "ABCD" if row[name]) for row in got} == cases


def test_order_outcomes_equal_brute_force(spark):
    chance = random.Random(4)
    texts = [None, "", "x", "xy", "xyz", "y", "z", "Z"]
    rows = [(i, chance.choice(texts), chance.choice(["p", "q"]), chance.random() < 0.5) for i in range(120)]
    rows += [rows[5], rows[5], (None, "x", "p", True), (7, "a second text", "q", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, good boolean").withColumn("hash", F.lit(1)).repartition(6)
    filters = {"X": F.col("text").contains("x"), "Y": F.col("text").contains("y")}
    failures = A.failed_filters(docs, filters, "R", ["part", "good"])
    got = A.order_outcomes(failures, "XYR", ["part"], {"good_lost": F.col("good")}).collect()

    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    want, shapley = defaultdict(Counter), Counter()
    for doc_id, text, part, good in rows:
        text = text or ""
        fails = {"X"} & {"X" * ("x" in text)} | {"Y"} & {"Y" * ("y" in text)}
        if doc_id is not None and smallest[text] < doc_id:
            fails.add("R")
        for order in permutations("XYR"):
            for step, letter in enumerate(order, 1):
                found, gone = want[part, "".join(order), step], fails & set(order[: step - 1])
                found["kept"] += not gone and letter not in fails
                found["removed"] += not gone and letter in fails
                found["redundant"] += bool(gone) and letter in fails
                found["unique_fails"] += fails == {letter}
                found["good_lost"] += not gone and letter in fails and good
                shapley[part, letter] += not gone and letter in fails
    assert len(got) == len(want) == 2 * 6 * 3
    for row in got:
        expected = want[row["part"], row["filter_order"], row["step"]]
        assert all(row[name] == expected[name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost"))
        assert row["shapley"] == shapley[row["part"], row["filter_order"][row["step"] - 1]]


def test_no_documents_to_filter(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, part string")
    failures = A.failed_filters(docs, A.quality_filters(F.col("text")), "E", ["part"])
    assert A.order_outcomes(failures, "ABCDE", ["part"], {}).collect() == []


# ------------------------------------------------------------------- mixing


def test_source_targets():
    assert X.source_targets([100, 100, 100], [1, 1, 1], 450) == [150, 150, 150]
    # the second may give 20 at most, so the others share the rest
    assert X.source_targets([100, 10, 100], [3, 1, 1], 220) == [150, 20, 50]
    assert X.source_targets([0, 0], [1, 2], 0) == [0, 0]
    assert X.source_targets([], [], 0) == []


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 1000])
def test_permutations(size):
    number = np.arange(3 * size)
    got = X._permuted(number, np.full(3 * size, size), np.full(3 * size, 5), 0).reshape(3, size)
    assert all(sorted(own) == list(range(size)) for own in got.tolist())
    assert size < 60 or got[0].tolist() != got[1].tolist() != list(range(size))


def test_mixed_spans(spark):
    chance = random.Random(6)
    rows = [(i, chance.choice(["a", "b", "b", "b", None]), "w " * chance.choice([0, 1, 5, 40, 300])) for i in range(200)]
    rows += [rows[3], (None, "a", "w w"), (None, "a", None), (900, "c", ""), (901, "d", "w " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    placed = X.placed_documents(docs.repartition(7)).cache()
    assert Counter((row["doc_id"], row["size"]) for row in placed.collect()) == Counter((i, (text or "").count("w")) for i, _, text in rows)

    spans = X.mixed_spans(placed, block_words=16, shard_blocks=100).collect()
    again = X.mixed_spans(X.placed_documents(docs.coalesce(1)), block_words=16, shard_blocks=100).collect()
    assert Counter(spans) == Counter(again)
    blocks, uses, sources = defaultdict(int), defaultdict(set), {}
    for row in placed.collect():
        sources[row["source_number"]] = row
    for span in spans:
        blocks[span["shard"], span["slot"], span["source_number"], span["block"]] += span["n_words"]
        uses[span["source_number"], span["block"]].add((span["shard"], span["slot"]))
    assert len({key[:2] for key in blocks}) == len(blocks)
    shards = Counter(key[0] for key in blocks)
    assert set(shards.values()) <= {100, shards[max(shards)]}
    taken = Counter()
    for (_, _, source, block), n_words in blocks.items():
        assert n_words == min(16, sources[source]["source_size"] - 16 * block)
        taken[source] += n_words
    assert max(map(len, uses.values())) <= 2
    for number, row in sources.items():
        assert abs(taken[number] - row["target"]) <= 24


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert X.mixed_spans(X.placed_documents(docs)).collect() == []


def test_spans_are_not_broadcast(spark, tmp_path, capsys):
    docs = spark.createDataFrame([(i, "a", "w " * 5000) for i in range(20)], "doc_id long, source string, text string")
    X.placed_documents(docs).write.parquet(f"{tmp_path}/placed")
    X.mixed_spans(spark.read.parquet(f"{tmp_path}/placed")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
