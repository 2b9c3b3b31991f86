"""Exact, near and line duplicates against brute force over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanlytics.llm import exact_duplicates as E
from scanlytics.llm import near_duplicates as N
from scanlytics.llm import similar_lines as L
from scanlytics.llm import words as W

WHITE = b" \t\n\x0b\x0c\r"


def sentence(chance, n, vocabulary=400):
    return " ".join(f"w{int(chance.paretovariate(0.6)) % vocabulary}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: families of edited copies, exact copies, blanks and one very long text."""
    chance = random.Random(3)
    rows = [None, "", " \n\t", "one", "one", "One", "one two", "ONE  two", sentence(chance, 40_000, 10_000)]
    for _ in range(12):
        base = sentence(chance, chance.randint(20, 200)).split()
        for _ in range(chance.randint(1, 9)):
            copy = list(base)
            for _ in range(chance.randint(0, len(base) // 12)):
                copy[chance.randrange(len(copy))] = f"x{chance.randrange(99)}"
            rows.append(chance.choice(["{}", "{} ", "{}\n"]).format(" ".join(copy)))
    return rows


def frame(spark, texts, repeat=True):
    rows = [(i, text, f"extra {i}") for i, text in enumerate(texts)]
    if repeat:
        rows += [rows[10], (None, "one", "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)


def shingles(text, width):
    own = (text or "").encode().lower().split()
    if len(own) < width:
        return {tuple(own)} if own else set()
    return {tuple(own[i : i + width]) for i in range(len(own) - width + 1)}


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    texts = [None, "", "a b  c", "A\tB\x0bC", " abc", "x" * 50 + " y z", "é É", "b a"]
    whole = W.word_hashes(pa.array(texts))
    monkeypatch.setattr(W, "SLICE_BYTES", 4)
    sliced = W.word_hashes(pa.array(texts))
    assert whole[1].tolist() == sliced[1].tolist() == [0, 0, 0, 3, 6, 7, 10, 12, 14]
    assert (whole[0] == sliced[0]).all()
    assert (whole[0][:3] == whole[0][3:6]).all()
    assert len(set(whole[0].tolist())) == 3 + 1 + 3 + 2
    words, first = W.word_hashes(pa.array(["skip", "a b"]).slice(1))
    assert first.tolist() == [0, 2] and (words == whole[0][:2]).all()


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_sets(texts, width):
    _, first = W.shingle_sets(*W.word_hashes(pa.array(texts)), width)
    assert np.diff(first).tolist() == [len(shingles(text, width)) for text in texts]


@pytest.mark.parametrize("width", [2, 5])
@pytest.mark.parametrize("leaf", [256, 4])
def test_near_duplicates_equal_brute_force(spark, texts, width, leaf):
    sets = [shingles(text, width) for text in texts]
    label = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if k == old else k for k in label]
    want = Counter((i, len(sets[i]), label[i], label[i] == i) for i in range(len(texts)))
    want[(10, len(sets[10]), label[10], label[10] == 10)] += 1
    want[(None, 1, None, True)] += 1
    got = N.near_duplicates(frame(spark, texts), width, leaf_size=leaf)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert Counter(tuple(row) for row in got.collect()) == want


@pytest.mark.parametrize(("changes", "dense_shingles"), [(12, 1 << 21), (13, 20_000)])
def test_large_family_near_the_limit_stays_whole(spark, changes, dense_shingles, monkeypatch):
    """Made-up copies of one text, each with other words replaced, so that many pairs lie just below the limit."""
    monkeypatch.setattr(N, "DENSE_SHINGLES", dense_shingles)
    chance = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    copies = []
    for _ in range(400):
        own = list(base)
        for at in chance.sample(range(200), changes):
            own[at] = f"x{chance.randrange(10**6)}"
        copies.append(own)
    sets, label = [set(own) for own in copies], list(range(len(copies)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if label[i] != label[j] and 100 * len(x & y) >= 80 * len(x | y):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if k == old else k for k in label]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(copies)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in N.near_duplicates(docs, 1).collect()} == dict(enumerate(label))


def test_near_duplicates_of_nothing(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trie_tells_strings_apart():
    trie = E.PatriciaTrie()
    keys = [b"", b"a", b"abc", b"ab", b"abd", b"b", b"abcdef"]
    assert [trie.setdefault(key, i) for i, key in enumerate(keys)] == list(range(len(keys)))
    assert [trie.setdefault(key, -1) for key in keys] == list(range(len(keys)))
    trie.drop_largest_subtree()
    assert trie.setdefault(b"abc", 9) == 9 and trie.setdefault(b"b", 9) == 5



def test_a_trie_writes_subtrees_out():
    trie, texts = E.PatriciaTrie(), [b"", b"ab", b"abc", b"abd", b"abdx", b"b"]
    assert [trie.setdefault(text, i) for i, text in enumerate(texts)] == list(range(6))
    assert trie.setdefault(b"abd", 9) == 3
    assert sorted(trie.write_out_largest_subtree()) == [(b"ab", 1), (b"abc", 2), (b"abd", 3), (b"abdx", 4)]
    assert trie.setdefault(b"ax", 7) is None and trie.setdefault(b"b", 8) == 5
    one = E.PatriciaTrie()
    one.setdefault(b"only", 1)
    assert one.write_out_largest_subtree() == []


@pytest.mark.parametrize("trie_bytes", [1 << 26, 3000])
def test_exact_duplicates_equal_brute_force(spark, texts, trie_bytes, monkeypatch):
    monkeypatch.setattr(E, "TRIE_BYTES", trie_bytes)
    docs = frame(spark, texts)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[(row.text or "").encode().translate(None, WHITE)].append(row)
    want = Counter()
    for key, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id))
        want.update((r.doc_id, best.doc_id, len(rows), hashlib.sha256(key).hexdigest()) for r in rows)
    got = E.exact_duplicates(docs)
    assert Counter(tuple(r) for r in got.select("row.doc_id", "keep_id", "group_size", "text_sha256").collect()) == want
    kept = got.where(F.col("kept")).select("row.*")
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert E.exact_duplicates(docs.limit(0)).count() == 0


def similar_to_earlier(docs, min_words=1):
    lines = []
    for row in sorted(docs, key=lambda r: (r.doc_id is not None, r.doc_id)):
        for i, line in enumerate((row.text or "").split("\n")):
            own = frozenset(line.encode().lower().split())
            if len(own) >= min_words:
                lines.append(((row.doc_id, i), own))
    return {
        place
        for k, (place, x) in enumerate(lines)
        if any(before != place and 100 * len(x & y) >= 80 * len(x | y) for before, y in lines[:k])
    }


def test_short_lines_are_repeated_too(spark):
    """Made-up lines of one to five words; four words of five are just similar enough."""
    texts = ["All rights reserved.\n\n版权所有\na b c d\nonly here", "all rights reserved.\n\na b c\n版权所有", "a b c d e\nall rights\n \nb a c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in L.repeated_lines(docs).collect()}
    assert got == {(1, 0): (0, 0), (1, 3): (0, 2), (2, 0): (0, 3), (2, 3): (1, 2)}
    assert set(got) == similar_to_earlier(docs.collect())


def test_rows_that_share_an_id_are_texts_of_their_own(spark):
    """Made-up lines; only those that stand elsewhere too may go, whatever the ids."""
    one, two, three, four = ("\n".join(f"{word} line of text number {i}{word}" for i in range(2)) for word in ("red", "green", "blue", "grey"))
    texts = [(7, one), (7, two), (7, f"{two}\n{three}"), (None, four), (None, four), (None, None), (8, one), (8, one)]
    docs = spark.createDataFrame([(*row, i, 1) for i, row in enumerate(texts)], "doc_id long, text string, number int, at int")
    left = L.without_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() == len(texts)
    rest = Counter((row.doc_id, row.text) for row in left.collect())
    assert sum((Counter((text or "").split("\n")) for _, text in rest.elements()), Counter()).keys() - {""} == set("\n".join([one, two, three, four]).split("\n"))
    assert rest[7, one] == 1 and rest[None, four] == 1 and rest[None, None] == 1 and rest[8, ""] == 2
    kept = [line for _, text in rest.elements() for line in (text or "").split("\n") if line]
    assert len(kept) == len(set(kept))


@pytest.mark.parametrize(("named", "block"), [(16, 1 << 17), (1, 1 << 17), (16, 5), (1, 3)])
def test_repeated_lines_equal_brute_force(spark, named, block, monkeypatch):
    monkeypatch.setattr(L, "_NAMED", named)
    monkeypatch.setattr(L, "_BLOCK_LINES", block)
    monkeypatch.setattr(L, "_TASK_ENTRIES", 100 * block)
    chance = random.Random(8)
    pool = [sentence(chance, chance.randint(1, 60)) for _ in range(25)]
    docs = [(None, "\n".join(pool[:3])), (1, None), (2, ""), (3, sentence(chance, 3000, 9000))]
    for i in range(4, 60):
        lines = []
        for _ in range(chance.randint(1, 5)):
            own = chance.choice(pool).split()
            own[chance.randrange(len(own))] = f"x{chance.randrange(9999)}"
            lines.append(" ".join(own if chance.random() < 0.7 else own[::-1]))
        docs.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    want = similar_to_earlier(docs.collect())
    got = L.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line) for r in got} == want and len(got) == len(want)
    assert all((r.kept_doc_id or -1, r.kept_line) < (r.doc_id or -1, r.line) for r in got)
    left = {r.doc_id: r.text for r in L.without_repeated_lines(docs).collect()}
    for row in docs.collect():
        lines = (row.text or "").split("\n")
        rest = "\n".join(line for i, line in enumerate(lines) if (row.doc_id, i) not in want)
        assert (left[row.doc_id] or "") == rest
    assert L.repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("named", "block"), [(16, 1 << 17), (2, 7)])
def test_line_links_leave_out_no_pair(spark, named, block, monkeypatch):
    """Made-up lines: one template with two changing words, so a line has far more similar ones than are named at once."""
    monkeypatch.setattr(L, "_NAMED", named)
    monkeypatch.setattr(L, "_BLOCK_LINES", block)
    chance = random.Random(4)
    words = sentence(chance, 18).split()
    lines = [" ".join([*words, f"x{chance.randrange(9)}", f"y{chance.randrange(40)}"]) for _ in range(120)]
    docs = spark.createDataFrame([(i, "\n".join(lines[2 * i : 2 * i + 2])) for i in range(60)], "doc_id long, text string")
    first = {}
    for i, line in enumerate(lines):
        first.setdefault(frozenset(line.split()), divmod(i, 2))
    want = [(*divmod(i, 2), *first[frozenset(line.split())]) for i, line in enumerate(lines)]
    want = [row for row in want if row[:2] != row[2:]]
    want += [(*b, *a) for x, a in first.items() for y, b in first.items() if a < b and 100 * len(x & y) >= 80 * len(x | y)]
    assert Counter(tuple(r) for r in L.line_links(docs).collect()) == Counter(want)


@pytest.mark.parametrize(("held", "block"), [(1 << 16, 1 << 17), (9, 7)])
def test_line_classes_count_every_link(spark, held, block, monkeypatch):
    """Made-up lines, among them a template with two changing words: one row for each line, however many links there are."""
    monkeypatch.setattr(L, "_HELD_ENTRIES", held)
    monkeypatch.setattr(L, "_BLOCK_LINES", block)
    monkeypatch.setattr(L, "_PAIRS", held)
    chance = random.Random(6)
    words = sentence(chance, 18).split()
    lines = [" ".join([*words, f"x{chance.randrange(9)}", f"y{chance.randrange(40)}"]) for _ in range(120)]
    lines += [sentence(chance, chance.randint(0, 6), 9) for _ in range(60)]
    docs = [(i, "\n".join(lines[2 * i : 2 * i + 2])) for i in range(90)]
    sets = {divmod(i, 2): frozenset(line.split()) for i, line in enumerate(lines) if line}
    first = {}
    for place, own in sets.items():
        first.setdefault(own, place)
    want = []
    for place, own in sets.items():
        near = [at for other, at in first.items() if other != own and 100 * len(own & other) >= 80 * len(own | other)]
        want.append((*place, *first[own], len(near), *min(near, default=(None, None))))
    got = L.line_classes(spark.createDataFrame([*docs, (None, None)], "doc_id long, text string"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_line_classes_of_rows_that_share_an_id(spark):
    """Made-up lines: two texts have one id, one row is there twice, and each of their lines is similar to another text's."""
    texts = [(1, "a b c d e"), (1, "p q r s t"), (1, "p q r s t"), (2, "a b c d e f"), (3, "p q r s t u"), (4, "t s r q p")]
    got = L.line_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    want = [(1, 0, 1, 0, 1, 2, 0), *[(1, 0, 1, 0, 1, 3, 0)] * 2, (2, 0, 2, 0, 1, 1, 0), (3, 0, 3, 0, 1, 1, 0), (4, 0, 1, 0, 1, 3, 0)]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
