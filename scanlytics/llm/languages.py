"""Language of words and documents by a linear-chain conditional random field.

Every word gets a weight per language from its features: its byte trigrams, its
first and last four bytes (affixes), and itself, if it is in the lexicon of words
that training texts repeat.  Learned transitions say how likely the language changes
from one word to the next.  The forward-backward algorithm then gives each word's
probability of each language within its text, also where a text switches languages.

Training documents each have one language.  To learn transitions from them, short
runs of words from different documents are strung together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlytics.llm.words import mixed, utf8_bytes, word_starts

SAMPLE_PER_LANGUAGE = 200
# Of texts in a learned language, 99 in 100 have at least 0.95 of their trigrams in common with the training
# texts; texts in another language of the same alphabet have 0.55 to 0.83 and random letters under 0.3.
MIN_FAMILIAR = 0.85
UNKNOWN = "und"

_BUCKETS = 1 << 16
_WITH_DIGITS = re.compile(r"\S*\d\S*")
_PIECE, _GROUP = 1 << 18, 1 << 22
# Trigrams that every text is taken to share, so that a few odd words don't decide on a short one.
_SHARED = 20
_RUN, _SEQUENCE, _BATCH, _STEPS, _RATE = 16, 64, 100, 80, 0.2


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature bucket x language
    lexicon: np.ndarray  # buckets of known words
    start: np.ndarray  # log-probability of the first word's language
    change: np.ndarray  # log-probability of a language after another
    familiar: np.ndarray  # buckets of trigrams that training texts repeat


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``lang_pred`` is the language with the largest expected share of words and
    ``score`` that share.  It is ``und`` with score 0 where the text is null or
    has no letter, or where the model knows no language.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _identified(batches, model), f"doc_id {id_type}, lang_pred string, score double"
    )


def with_clear_language(docs: DataFrame, model: LanguageModel, min_share: float = 0.0, min_familiar: float = MIN_FAMILIAR) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are written in one of the model's languages.

    Texts without letters go, and those with less than ``min_familiar`` of their trigrams in common with the
    training texts, as unlearned languages and random letters have; words with digits don't count.  This does not depend on
    how many languages there are.  ``min_share`` asks that one language holds this share of the words.
    """

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            languages, shares = _languages(texts, model)
            known = zip(languages, shares, _familiar_shares(texts, model), strict=True)
            yield batch.filter(pa.array([lang != UNKNOWN and share >= min_share and own >= min_familiar for lang, share, own in known], pa.bool_()))

    return docs.mapInArrow(clear, docs.schema)


def train_language_model(docs: DataFrame, usable: Column, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fits the model on ``docs`` (``doc_id, text, lang``) where ``usable`` is true and text and lang are not null.

    The fit runs on the driver, over about ``sample_per_language`` whole texts of
    each language, chosen by a hash of the doc_id.
    """
    labelled = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(_BUCKETS, bool))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_per_language / n)])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(chance < share[F.col("lang")]).select("text", "lang").toArrow()
    return _fitted(sample, sorted(counts))


# ------------------------------------------------------------------ features


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words, where each word's buckets begin, words' own buckets, and each text's first word."""
    data, offsets = utf8_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    starts = word_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), starts, starts, first
    space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])[data]
    inside = ~space
    values = np.where(space, 0, data).astype(np.uint64)
    begins = np.zeros(len(data), bool)
    begins[starts] = True
    # The byte before a word and the byte after it count as a space, also at the ends of a text.
    before = np.where(begins, 0, np.append(0, values[:-1]).astype(np.uint64)).astype(np.uint64)
    last = inside & np.append(space[1:] | begins[1:], True)
    after = np.where(last, 0, np.append(values[1:], 0)).astype(np.uint64)
    trigrams = values | before << np.uint64(8) | after << np.uint64(16)
    buckets = (mixed(trigrams) % np.uint64(_BUCKETS)).astype(np.int64)[inside]
    word = np.cumsum(begins)[inside] - 1
    sizes = np.bincount(word, minlength=len(starts))
    position = np.cumsum(sizes) - sizes
    return buckets, position, _own_buckets(values[inside], position, sizes), first


def _own_buckets(values: np.ndarray, position: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per word the buckets of its first four bytes, its last four bytes and the whole word."""
    head = np.zeros(len(position), np.uint64)
    tail = np.zeros(len(position), np.uint64)
    for i in range(4):
        head = head << np.uint64(8) | np.where(i < sizes, values[np.minimum(position + i, len(values) - 1)], 0)
        tail = tail << np.uint64(8) | np.where(i < sizes, values[np.maximum(position + sizes - 1 - i, 0)], 0)
    powers = np.uint64(0x9E3779B97F4A7C15) ** (np.arange(len(values)) - np.repeat(position, sizes)).astype(np.uint64)
    whole = np.add.reduceat((values + np.uint64(1)) * powers, position)
    kinds = [head + np.uint64(1 << 40), tail + np.uint64(1 << 41), mixed(whole)]
    return np.stack([(mixed(kind) % np.uint64(_BUCKETS)).astype(np.int64) for kind in kinds])


def _word_weights(weights: np.ndarray, lexicon: np.ndarray, buckets: np.ndarray, position: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-weight of each language for each word."""
    total = np.add.reduceat(weights[buckets], position, axis=0) if len(position) else np.zeros((0, weights.shape[1]))
    return total + weights[own[0]] + weights[own[1]] + np.where(lexicon[own[2]][:, None], weights[own[2]], 0)


def _pieces(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The texts with long ones cut at spaces, and which text each piece belongs to."""
    pieces, owners = [], []
    for owner, text in enumerate(texts):
        text, at = text or "", 0
        while at == 0 or at < len(text):
            to = len(text)
            if to - at > _PIECE:
                space = max(text.rfind(" ", at + 1, at + _PIECE), text.rfind("\n", at + 1, at + _PIECE))
                to = space if space > 0 else at + _PIECE
            pieces.append(text[at:to])
            owners.append(owner)
            at = max(to, 1)
    return pieces, np.array(owners, np.int64)


def _groups(pieces: list[str]) -> Iterator[pa.Array]:
    """The pieces in groups of bounded size."""
    at = 0
    while at < len(pieces):
        to, size = at + 1, len(pieces[at])
        while to < len(pieces) and size + len(pieces[to]) <= _PIECE:
            size += len(pieces[to])
            to += 1
        yield pa.array(pieces[at:to], pa.string())
        at = to


def _familiar_shares(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Each text's share of trigrams that training texts repeat, outside of words with digits."""
    pieces, owners = _pieces([_WITH_DIGITS.sub(" ", text or "") for text in texts])
    known, total = [], []
    for group in _groups(pieces):
        buckets, position, _, first = _features(group)
        ends = np.append(position, len(buckets))[first]
        known.append(np.diff(np.append(0, np.cumsum(model.familiar[buckets]))[ends]))
        total.append(np.diff(ends))
    known, total = (np.bincount(owners, np.concatenate(counts), len(texts)) for counts in (known, total))
    return (known + _SHARED) / (total + _SHARED)


def _weighted_words(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-weights of all words of the texts, and each text's number of words."""
    pieces, owners = _pieces(texts)
    weights, counts = [], []
    for group in _groups(pieces):
        buckets, position, own, first = _features(group)
        weights.append(_word_weights(model.weights, model.lexicon, buckets, position, own).astype(np.float32))
        counts.append(np.diff(first))
    return np.concatenate(weights), np.bincount(owners, np.concatenate(counts), len(texts)).astype(np.int64)


# ---------------------------------------------------------- forward, backward


def _shares(weights: np.ndarray, counts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Each text's mean probability of each language over its words; texts come in order of falling word count."""
    emit = np.exp(weights - weights.max(axis=1, keepdims=True)) + 1e-12
    change = np.exp(model.change).astype(np.float32)
    begin = np.cumsum(counts) - counts
    alpha = np.empty_like(emit)
    active = [int(n) for n in np.searchsorted(-counts, -np.arange(1, counts[0] + 1), side="right")]
    state = np.exp(model.start).astype(np.float32) * emit[begin]
    for step, n in enumerate(active):
        if step:
            state = (state[:n] @ change) * emit[begin[:n] + step]
        state /= state.sum(axis=1, keepdims=True)
        alpha[begin[:n] + step] = state
    shares = np.zeros((len(counts), emit.shape[1]))
    back = np.zeros((0, emit.shape[1]), np.float32)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        back = np.concatenate([back, np.ones((n - len(back), emit.shape[1]), np.float32)])
        here = alpha[begin[:n] + step] * back
        shares[:n] += here / here.sum(axis=1, keepdims=True)
        back = (emit[begin[:n] + step] * back) @ change.T
        back /= back.sum(axis=1, keepdims=True)
    return shares / counts[:, None]


def _identified(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, shares = _languages(batch["text"].to_pylist(), model)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(languages, pa.string()), pa.array(shares, pa.float64())], ["doc_id", "lang_pred", "score"]
        )


def _languages(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Each text's main language and its share of the words."""
    found = np.zeros((len(texts), 1 + len(model.languages)))
    rows = [i for i, text in enumerate(texts) if text and model.languages and any(map(str.isalpha, text))]
    # Texts of like length go together, so a step of the recursion serves many of them.
    rows.sort(key=lambda i: -len(texts[i]))
    at = 0
    while at < len(rows):
        to, size = at + 1, len(texts[rows[at]])
        while to < len(rows) and size + len(texts[rows[to]]) <= _GROUP:
            size += len(texts[rows[to]])
            to += 1
        weights, counts = _weighted_words([texts[i] for i in rows[at:to]], model)
        order = np.argsort(-counts, kind="stable")
        begin = np.cumsum(counts) - counts
        words = np.repeat(begin[order], counts[order]) + _places(counts[order])
        found[np.array(rows[at:to])[order], 1:] = _shares(weights[words], counts[order], model)
        at = to
    names = [UNKNOWN, *model.languages]
    return [names[i] for i in found.argmax(axis=1)], np.minimum(found.max(axis=1), 1.0).tolist()


def _places(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


# ------------------------------------------------------------------- training


def _fitted(sample: pa.Table, languages: list[str]) -> LanguageModel:
    """Maximum likelihood by AdaGrad over random batches of sequences."""
    size, chance = len(languages), np.random.default_rng(5)
    buckets, position, own, first = _features(sample["text"].combine_chunks())
    none = np.zeros(_BUCKETS, bool)
    model = LanguageModel(languages, np.zeros((_BUCKETS, size), np.float32), none, np.full(size, -np.log(size)), np.zeros((size, size)), none)
    if not len(position):
        model.change[:] = -np.log(size)
        return model
    model.lexicon = np.bincount(own[2], minlength=_BUCKETS) >= 3
    model.familiar = np.bincount(buckets, minlength=_BUCKETS) >= 3
    label = np.repeat([languages.index(lang) for lang in sample["lang"].to_pylist()], np.diff(first))
    runs = np.resize(np.arange(len(position)), (-(-len(position) // _RUN), _RUN))
    ends = np.append(position[1:], len(buckets))
    squares = [np.full_like(model.weights, 1e-6), np.full((size, size), 1e-6)]
    change = np.zeros((size, size))
    for _ in range(_STEPS):
        words = runs[chance.integers(0, len(runs), (_BATCH, _SEQUENCE // _RUN))].reshape(_BATCH, _SEQUENCE)
        flat = words.ravel()
        counts = ends[flat] - position[flat]
        used = buckets[np.repeat(position[flat], counts) + _places(counts)]
        weights = _word_weights(model.weights, model.lexicon, used, np.cumsum(counts) - counts, own[:, flat])
        model.change = change - np.log(np.exp(change).sum(axis=1, keepdims=True))
        each, pairs = _expected(weights.reshape(_BATCH, _SEQUENCE, size), model)
        truth = np.eye(size)[label[words]]
        error = (each - truth).reshape(-1, size) / _BATCH
        spread = np.repeat(error, counts, axis=0)
        known = model.lexicon[own[2, flat]]
        slope = np.stack(
            [
                np.bincount(used, spread[:, k], _BUCKETS)
                + np.bincount(own[0, flat], error[:, k], _BUCKETS)
                + np.bincount(own[1, flat], error[:, k], _BUCKETS)
                + np.bincount(own[2, flat][known], error[known, k], _BUCKETS)
                for k in range(size)
            ],
            axis=1,
        )
        seen = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
        # The gradient of log-probabilities that are normalised by row.
        turn = (pairs - seen - (pairs - seen).sum(axis=1, keepdims=True) * np.exp(model.change)) / _BATCH
        squares[0] += slope**2
        squares[1] += turn**2
        model.weights -= (_RATE * slope / np.sqrt(squares[0])).astype(np.float32)
        change -= _RATE * turn / np.sqrt(squares[1])
    model.change = change - np.log(np.exp(change).sum(axis=1, keepdims=True))
    return model


def _expected(weights: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and the expected number of each change, over sequences of equal length."""
    emit = np.exp(weights - weights.max(axis=2, keepdims=True)) + 1e-12
    change = np.exp(model.change)
    alpha, beta = np.empty_like(emit), np.ones_like(emit)
    alpha[:, 0] = np.exp(model.start) * emit[:, 0]
    for step in range(emit.shape[1]):
        if step:
            alpha[:, step] = (alpha[:, step - 1] @ change) * emit[:, step]
        alpha[:, step] /= alpha[:, step].sum(axis=1, keepdims=True)
    for step in range(emit.shape[1] - 2, -1, -1):
        beta[:, step] = (emit[:, step + 1] * beta[:, step + 1]) @ change.T
        beta[:, step] /= beta[:, step].sum(axis=1, keepdims=True)
    each = alpha * beta
    pairs = alpha[:, :-1, :, None] * change * (emit * beta)[:, 1:, None, :]
    return each / each.sum(axis=2, keepdims=True), (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
