"""Language identification and language-model scores over small texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from scanlytics.llm import language_model as M
from scanlytics.llm import languages as L

# Made-up languages: words of two alphabets.
SYLLABLES = {"north": "ka ti mo ru sen".split(), "south": "él ör çu ñas vie".split()}


def sentence(chance, language, n):
    return " ".join("".join(chance.choice(SYLLABLES[language]) for _ in range(chance.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    chance = random.Random(2)
    rows = [(i, sentence(chance, lang, chance.randint(1, 60)), lang) for i, lang in enumerate(["north", "south"] * 60)]
    rows += [(500, None, "north"), (501, "", "south"), (502, "kati", None), (502, "kati", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return L.train_language_model(labelled, F.col("doc_id") % 5 != 0)


def test_languages_of_held_out_texts(labelled, model):
    assert model.languages == ["north", "south"]
    got = L.identify_languages(labelled, model).join(labelled.dropDuplicates(["doc_id"]), "doc_id").where("doc_id % 5 = 0 and doc_id < 500")
    rows = got.collect()
    assert len(rows) == 24 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in rows)


def test_texts_without_letters_or_in_two_languages(spark, model, monkeypatch):
    chance = random.Random(9)
    mixed = f"{sentence(chance, 'north', 30)} {sentence(chance, 'south', 10)}"
    texts = [None, "", " ", "12 34 !", "²", "kati", mixed, sentence(chance, "south", 70_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.lang_pred, r.score) for r in L.identify_languages(docs, model).collect()}
    assert [got[i] for i in range(5)] == [("und", 0.0)] * 5
    assert [got[i][0] for i in range(5, 8)] == ["north", "north", "south"]
    assert abs(got[6][1] - 0.75) < 0.05
    kept = L.with_clear_language(docs.withColumn("score", F.lit("own")), model, min_share=0.9)
    assert kept.columns == ["doc_id", "text", "score"] and {r.doc_id for r in kept.collect()} == {5, 7}


def test_unlearned_languages_and_letter_junk_go(spark):
    source = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang is not null")
    junk = "concat_ws(' ', transform(sequence(1, 40), i -> translate(substr(sha1(concat(doc_id, '-', i)), 1, 7), '0123456789', 'qwzxvkjpyu')))"
    for learned in (["de", "es", "fr", "en"], ["de", "fr"], ["es"]):
        model = L.train_language_model(source, F.col("lang").isin(learned) & (F.col("doc_id") % 5 != 0))
        held_out = source.where("doc_id % 5 = 0 and text not rlike '[$%&*#|]'")
        kept = L.with_clear_language(held_out, model).groupBy("lang").count().collect()
        all_ = {r["lang"]: r["count"] for r in held_out.groupBy("lang").count().collect()}
        share = {r["lang"]: r["count"] / all_[r["lang"]] for r in kept}
        assert all(share.get(lang, 0) > 0.98 if lang in learned else share.get(lang, 0) < 0.2 for lang in all_), (learned, share)
        assert L.with_clear_language(held_out.withColumn("text", F.expr(junk)), model).count() == 0


def test_shares_equal_a_sum_over_all_labellings(model):
    weights = np.random.default_rng(1).normal(size=(5, 2)).astype(np.float32)
    chances = np.zeros((5, 2))
    for labels in np.ndindex(*[2] * 5):
        total = model.start[labels[0]] + sum(weights[i, k] for i, k in enumerate(labels)) + sum(model.change[a, b] for a, b in zip(labels, labels[1:]))
        for i, k in enumerate(labels):
            chances[i, k] += math.exp(total)
    want = (chances / chances.sum(axis=1, keepdims=True)).mean(axis=0)
    assert np.allclose(L._shares(weights, np.array([5]), model)[0], want, atol=1e-4)


def test_no_labels_and_no_rows(spark, labelled):
    empty = L.train_language_model(labelled, F.lit(False))
    assert {r.lang_pred for r in L.identify_languages(labelled, empty).collect()} == {"und"}
    assert L.identify_languages(labelled.limit(0), empty).count() == 0


# ------------------------------------------------------------ language model


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text")
    return docs.collect(), M.score_documents(docs, F.col("doc_id") % 7 == 2).collect()


def test_baseline_equals_plain_counts(scored):
    docs, got = scored

    def held(row):
        return row.doc_id is not None and row.doc_id % 7 == 2

    counts = Counter(word for row in docs if not held(row) for word in tokens(row.text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (str(r.doc_id), held(r), len(tokens(r.text)), sum(counts[w] > 0 for w in tokens(r.text)), total,
         round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(r.text)), 3))
        for r in docs
    )
    found = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got)
    assert [row[:5] for row in found] == [row[:5] for row in want]
    assert np.allclose([row[5] for row in found], [row[5] for row in want], atol=0.01)


def test_model_prefers_real_texts(spark, scored):
    docs, got = scored
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    text = next(r.text for r in docs if r.doc_id == 16)
    known = spark.createDataFrame([(i, text) for i in range(3)] + [(9, text), (16, text[::-1])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in M.score_documents(known, F.col("doc_id") >= 9).collect()}
    assert scores[9] > scores[16]


def test_spelling_chances_add_up_and_match_a_slow_reading(spark):
    chance = random.Random(6)
    texts = M.spelled([sentence(chance, lang, 40) for lang in SYLLABLES for _ in range(5)])
    unseen = M.spelled(["kati él", "", "zz " * 300])
    states = {}
    for text in texts:
        data = b"\n" + text
        for i in range(1, len(data)):
            for length in range(min(i, M.ORDER - 1) + 1):
                states.setdefault(data[i - length : i], Counter())[data[i]] += 1

    def slow(history, byte):
        shorter = slow(history[1:], byte) if history else 1 / 256
        arcs = states.get(history, {})
        return (arcs[byte] + len(arcs) * shorter) / (sum(arcs.values()) + len(arcs)) if arcs else shorter

    def arc(history, byte):
        return int.from_bytes(history + bytes([byte]), "big")

    counts = Counter({arc(b"\nkati"[-5:], byte): 0 for byte in range(1, 256)})
    for text, n in [(text, 1) for text in texts] + [(text, 0) for text in unseen]:
        data = b"\n" + text
        for i in range(1, len(data)):
            counts[arc(data[max(0, i - M.ORDER + 1) : i], data[i])] += n
    rows = M.arc_chances(spark.createDataFrame(list(counts.items()), "arc long, count long")).collect()
    chances = {r.arc: r.chance for r in rows}
    assert len(rows) == len(chances) == len(counts)
    # a zero byte never follows, and has only the share that every byte has at first
    assert abs(sum(chances[arc(b"\nkati"[-5:], byte)] for byte in range(1, 256)) - 1) < 1e-3
    arcs, logs = pd.Index(list(chances)), np.log10(list(chances.values()))
    for text in [*unseen, *texts[:2]]:
        data = b"\n" + text
        want = sum(math.log10(slow(data[max(0, i - M.ORDER + 1) : i], data[i])) for i in range(1, len(data)))
        assert abs(M.token_log_probabilities([text], arcs, logs).sum() - want) < 1e-6 * len(text)


def test_size_of_blocks_does_not_change_scores(spark, scored, monkeypatch):
    docs, got = scored
    monkeypatch.setattr(M, "BLOCK_BYTES", 1 << 16)
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    again = M.score_documents(rows, F.col("doc_id") % 7 == 2).collect()
    assert np.allclose(sorted(r.score for r in again), sorted(r.score for r in got))


def test_scores_without_training_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    got = M.score_documents(docs, F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0), (None, 2, 0, 0, 0.0)}
    assert M.score_documents(docs.limit(0), F.lit(False)).count() == 0
