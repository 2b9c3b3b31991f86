"""Log-probabilities of documents under a smoothed n-gram model of the corpus.

The model spells texts byte by byte: every word is its bytes and a space, and a
line break ends the text.  Every sequence of up to ``ORDER - 1`` bytes in the
training documents is a state of a weighted automaton, with an arc for each byte that
may follow.  A state's failure arc leads to the sequence without its first byte; what
the state has not seen is weighted by the share of its new continuations (Witten and
Bell) and taken from there.  States and arcs are rows of a table that grows with the
corpus, and failure arcs are followed by joins, from the shortest sequences to the
longest.  A text is scored in one traversal from left to right that carries a state and
adds up log-probabilities.

Whole words are one more level above the bytes: what the training documents hold
of a word is mixed with its spelling by the same weights, so known words count by
their frequency and unknown ones by how they are spelled.  The traversal also carries
the text's own words so far, which count on top of what the corpus says, as a text
keeps to its language and subject.  The corpus counts also give a plain baseline,
add-one smoothed, to compare with.

Neither arcs nor words are sent to every task.  Documents are dealt into blocks of about
``BLOCK_BYTES``, and each block asks for the arcs and words of its own texts only, each
once, so a task's memory depends on the size of a block and not on that of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlytics.llm.staging import stored
from scanlytics.llm.words import mixed, word_hashes

ORDER = 6
BLOCK_BYTES = 1 << 24
CORPUS_WEIGHT = 1000  # words of the text itself that weigh as much as the corpus

_HISTORY = ORDER - 1
_SLICE = 1 << 20
_ROWS = 1000
_END, _SPACE = 10, 32
# A-Z become a-z; zero stands for what lies before a text, so a zero byte becomes another control character.
_BYTES = bytes([1, *range(1, 65), *range(97, 123), *range(91, 256)])


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs`` (``doc_id, text``).

    The model and the baseline learn from the rows where ``held_out`` is not
    true.  Tokens are the words and one end; null counts as empty text, which is
    an end alone.  ``n_known`` counts tokens that occur in training documents,
    ``train_tokens`` all tokens of these.  Scores are log10 probabilities of the
    whole text.  Without any training document every continuation is equally
    likely.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    blocks = size // BLOCK_BYTES + 1
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    columns = "block int, spells boolean, key long, count long"
    asked = stored(dealt.repartition(blocks, "block").mapInArrow(_asked_for, columns), "block-words")
    arcs = asked.where("spells").select("block", F.col("key").alias("arc"), "count")
    chances = arc_chances(arcs.groupBy("arc").agg(F.sum("count").alias("count")))
    words = asked.where("not spells").select("block", F.col("key").alias("word"), "count")
    counts = stored(words.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0"), "word-counts")
    known = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    total, distinct = known["tokens"] + ends, known["distinct"] + (ends > 0)

    answers = words.drop("count").join(counts, "word").select("block", F.lit(False), "word", F.col("count").cast("double"))
    # single precision is enough, and its zero bits take little room in the shuffle
    chances = chances.select("arc", F.col("chance").cast("float").cast("double").alias("chance"))
    answers = arcs.drop("count").join(chances, "arc").select("block", F.lit(True), "arc", "chance").union(answers)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        dealt.groupBy("block")
        .cogroup(answers.toDF("block", "spells", "key", "value").groupBy("block"))
        .applyInArrow(
            lambda own, known: _scored(own, known, total, distinct, ends),
            f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def arc_chances(arcs: DataFrame) -> DataFrame:
    """``arc, chance``: the probability of every arc in ``arcs`` (``arc, count``), also of those with a count of 0.

    An arc is a number of ``ORDER`` bytes: the state's, then the one that follows.  Zero
    bytes stand for what lies before a text, where no longer state exists.
    """
    ends = [F.struct(F.lit(n).alias("length"), F.col("arc").bitwiseAND(F.lit(_ending(n))).alias("arc")) for n in range(ORDER)]
    state = Window.partitionBy("length", F.shiftright("arc", 8))
    every = stored(
        arcs.select(F.explode(F.array(*ends)).alias("end"), "count")
        .groupBy("end.length", "end.arc")
        .agg(F.sum("count").alias("count"))
        .select("length", "arc", "count", F.sum("count").over(state).alias("all"), F.count_if(F.col("count") > 0).over(state).alias("seen")),
        "arcs",
    )

    def smoothed(shorter: Column) -> Column:
        return F.when(F.col("all") > 0, (F.col("count") + F.col("seen") * shorter) / (F.col("all") + F.col("seen"))).otherwise(shorter)

    chances = every.where("length = 0").select("arc", smoothed(F.lit(1 / 256)).alias("chance"))
    for length in range(1, ORDER):
        failure = chances.select(F.col("arc").alias("failure"), F.col("chance").alias("shorter"))
        own = every.where(F.col("length") == length).withColumn("failure", F.col("arc").bitwiseAND(F.lit(_ending(length - 1))))
        begins = F.col("arc") == F.col("failure")
        chance = F.when(begins, F.col("shorter")).otherwise(smoothed(F.col("shorter")))
        chances = own.join(failure, "failure").select("arc", chance.alias("chance"))
    return chances


def _ending(length: int) -> int:
    """A mask for the last ``length`` bytes of a state and the one that follows."""
    return (1 << 8 * (length + 1)) - 1


def spelled(texts: list[str | None]) -> list[bytes]:
    """Each text as the model reads it."""
    return [b" ".join([*(text or "").encode().translate(_BYTES).split(), b"\n"]) for text in texts]


def _asked_for(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct arcs (``spells``) and words, and how often they occur in its training documents."""
    held: dict[tuple[int, bool], list[tuple[np.ndarray, np.ndarray]]] = {}

    def add(block: int, spells: bool, keys: np.ndarray, counts: np.ndarray) -> None:
        parts = held.setdefault((block, spells), [])
        parts.append((keys, counts))
        if sum(len(keys) for keys, _ in parts[1:]) > max(len(parts[0][0]), _SLICE // 4):
            parts[:] = [_summed(parts)]

    for batch in (batch.slice(at, _ROWS) for batch in batches for at in range(0, len(batch), _ROWS)):
        blocks, trains = batch["block"].to_numpy(), ~batch["held_out"].to_numpy(zero_copy_only=False)
        words, first = word_hashes(batch["text"])
        for block in np.unique(blocks).tolist():
            own = np.repeat(blocks == block, np.diff(first))
            add(block, False, *_summed([(words[own], np.repeat(trains, np.diff(first))[own].astype(np.int64))]))
            for training in (True, False):
                texts = batch["text"].filter(pa.array((blocks == block) & (trains == training)))
                data = b"\n" + b"".join(spelled(texts.to_pylist()))
                for start in range(1, len(data), _SLICE):
                    arcs = _arcs(data[max(0, start - _HISTORY) : start + _SLICE], min(start, _HISTORY))
                    arcs, counts = np.unique(arcs, return_counts=True)
                    add(block, True, arcs, counts * training)
    for (block, spells), parts in held.items():
        keys, counts = _summed(parts)
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            size = len(keys[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, block, np.int32)), pa.array(np.full(size, spells)), pa.array(keys[part].view(np.int64)), pa.array(counts[part])],
                ["block", "spells", "key", "count"],
            )


def _arcs(data: bytes, start: int) -> np.ndarray:
    """The arc that each byte from ``start`` on takes; the state is the bytes before it."""
    data = np.frombuffer(data, np.uint8).astype(np.int64)
    place = np.arange(len(data))
    # A text's history begins with the line break before it.
    begin = np.maximum.accumulate(np.where(data == _END, place, -ORDER))
    known = np.minimum(place[1:] - begin[:-1], _HISTORY)
    arc = data[1:].copy()
    for back in range(1, ORDER):
        arc[back - 1 :] |= np.where(known[back - 1 :] >= back, data[: max(len(data) - back, 0)], 0) << (8 * back)
    return arc[start - 1 :]


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(parts) for parts in zip(*held, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], (np.add.reduceat(counts, first) if len(keys) else counts)


def token_log_probabilities(texts: list[bytes], arcs: pd.Index, chances: np.ndarray) -> np.ndarray:
    """Log10 probability of every word and end of the spelled texts, in order.

    ``chances`` are the log10 probabilities of ``arcs``, which must hold all arcs of the texts.
    One traversal passes over all texts, as each begins in the state that a line break leads to.
    """
    data = b"\n" + b"".join(texts)
    found = np.empty(len(data) - 1)
    for start in range(1, len(data), _SLICE):
        taken = _arcs(data[max(0, start - _HISTORY) : start + _SLICE], min(start, _HISTORY))
        found[start - 1 : start - 1 + len(taken)] = chances[arcs.get_indexer(taken)]
    read = np.frombuffer(data, np.uint8)[1:]
    ends = np.flatnonzero((read == _END) | (read == _SPACE))
    return np.add.reduceat(found, np.append(0, ends[:-1] + 1))


def _scored(own: pa.Table, known: pa.Table, total: int, distinct: int, ends: int) -> pa.Table:
    spells, keys, values = (known[c].to_numpy() for c in ("spells", "key", "value"))
    arcs, chances = pd.Index(keys[spells]), np.log10(values[spells])
    keys, key_counts = keys[~spells].view(np.uint64), values[~spells].astype(np.int64)
    order = np.argsort(keys)
    keys, key_counts = np.append(keys[order], np.uint64(2**64 - 1)), np.append(key_counts[order], 0)
    results = []
    for batch in own.to_batches(max_chunksize=500):
        words, first = word_hashes(batch["text"])
        place = np.searchsorted(keys, words)
        counts = np.where(keys[place] == words, key_counts[place], 0)
        counts = np.insert(counts, first[1:], ends)  # every text's last token is its end
        tokens = np.diff(first) + 1
        begins = np.cumsum(tokens) - tokens
        spelling = token_log_probabilities(spelled(batch["text"].to_pylist()), arcs, chances)
        if total:
            spelling = np.log10((counts + distinct * 10**spelling) / (total + distinct))
        score = _with_own_words(spelling, np.insert(words, first[1:], 0), begins, tokens)
        results.append(
            pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": tokens,
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), begins),
                    "train_tokens": np.full(len(batch), total),
                    "base_score": np.add.reduceat(np.log10((counts + 1) / (total + distinct + 1)), begins),
                    "score": np.add.reduceat(score, begins),
                }
            )
        )
    if not results:
        return pa.table({"doc_id": own["doc_id"], "held_out": own["held_out"]} | {c: pa.array([], t) for c, t in _NUMBERS.items()})
    return pa.concat_tables(results)


def _with_own_words(score: np.ndarray, words: np.ndarray, begins: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Adds to each word's chance how often the same text has used the word before."""
    own = words ^ mixed(np.repeat(np.arange(1, len(tokens) + 1, dtype=np.uint64), tokens))
    order = np.argsort(own, kind="stable")
    place = np.arange(len(own))
    begin = np.maximum.accumulate(np.where(np.append(True, own[order][1:] != own[order][:-1]), place, 0))
    earlier = np.empty(len(own), np.int64)
    earlier[order] = place - begin
    before = place - np.repeat(begins, tokens)
    return np.log10((earlier + CORPUS_WEIGHT * 10**score) / (before + CORPUS_WEIGHT))


_NUMBERS = {"n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
