"""Mixes the sources of a corpus to target weights.

The texts of each source are one long row of words, packed into blocks of equal length.
Output shards draw how many blocks they take of each source, and every draw has a number
within its source.  A pseudorandom permutation of the source's blocks turns the number into a
block, so a source gives each of its blocks once before any comes again, and
blocks are found by a join on their number.  Nothing depends on how the work is dealt over tasks, so
reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlytics.llm.filter_audit import SPACE
from scanlytics.llm.staging import stored

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14
WEIGHTS = (3, 1, 2)
# The size of the mix, and the most that it takes of any source, both as a multiple of what there is.
MIX_SIZE = 1.5
MAX_REPEATS = 2.0

_CHUNK_ROWS = 100_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_REPEATS) -> list[float]:
    """Shares ``total`` by weight, but gives no source over ``most`` times its size; what is too much goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else level * weights[i]
            total -= targets[i]
        open_ -= full or open_
    return targets


def placed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, mix_size: float = MIX_SIZE) -> DataFrame:
    """``doc_id, source, size, start, source_number, source_size, target`` for every row of ``docs`` (``doc_id, source, text``).

    ``size`` is the text's number of words (0 for null) and ``start`` where they begin in the source's row of words, which
    is in an order made from hashed ids.  Sources have the given weights in turn, by code point with null last;
    ``target`` is how many words the mix should take of the source.  One row per source goes to the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(SPACE.replace("[", "[^") + "+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("hash")), "document-sizes")
    found = sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    found.sort(key=lambda row: (row[0] is None, row[0] or ""))
    sizes = [row[1] for row in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], mix_size * sum(sizes))
    sources = docs.sparkSession.createDataFrame(
        [(i, row[0], row[1], target) for i, (row, target) in enumerate(zip(found, targets, strict=True))],
        "source_number long, name string, source_size long, target double",
    )

    chunks = sum(row[2] for row in found) // _CHUNK_ROWS + 1
    dealt = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.lit(chunks)))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    based = dealt.groupBy("source", "chunk").agg(F.sum("size").alias("chunk_size"))
    based = based.select(F.col("source").alias("of"), F.col("chunk").alias("at"), F.coalesce(F.sum("chunk_size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "chunk").orderBy("doc_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(based, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at")))
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "source", "size", (F.col("base") + F.col("inside")).alias("start"), "source_number", "source_size", "target")
    )


def mixed_spans(placed: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """The mix as spans of documents: ``shard, slot, source_number, block, doc_id, start, first_word, n_words``.

    Rows of one ``shard`` and ``slot`` make up a block; slots are numbered by source, in random order of its blocks.
    ``first_word`` counts within the document that begins at ``start``.  ``placed`` comes from ``placed_documents``.
    """
    begin, end = F.col("start"), F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))
    at = F.col("block") * block_words
    spans = placed.where("size > 0").select("source_number", "doc_id", "start", "size", F.explode(blocks).alias("block"))
    spans = spans.select(
        "source_number",
        "block",
        "doc_id",
        "start",
        (F.greatest(at, begin) - begin).alias("first_word"),
        (F.least(at + block_words, end) - F.greatest(at, begin)).alias("n_words"),
    )
    sources = placed.select("source_number", "source_size", "target").distinct().orderBy("source_number").collect()
    # Spark judges the spans by the size of the documents' table, which they exceed many times, and would broadcast them.
    return _slots(placed.sparkSession, sources, block_words, shard_blocks, seed).join(spans.hint("merge"), ["source_number", "block"])


def _draws(quotas: np.ndarray, shard_blocks: int, seed: int) -> Iterator[np.ndarray]:
    """Multinomial counts of blocks per source for one shard after another, by what is left of the quotas.

    What a draw takes beyond a quota is drawn again from the other sources, so the quotas come out exactly.
    """
    chance, left = np.random.default_rng(seed), quotas.copy()
    while left.sum():
        size, counts = min(shard_blocks, left.sum()), np.zeros_like(left)
        while missing := size - counts.sum():
            rest = left - counts
            counts += np.minimum(chance.multinomial(missing, rest / rest.sum()), rest)
        left -= counts
        yield counts


def _slots(spark, sources, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """``shard, slot, source_number, block``: which block each slot of each shard takes."""
    sizes = np.array([row["source_size"] for row in sources], np.int64)
    blocks = -(-sizes // block_words)
    rounds = np.array([row["target"] // max(row["source_size"], 1) for row in sources], np.int64)
    rest = np.array([row["target"] for row in sources], float) - rounds * sizes
    quotas = rounds * blocks + np.minimum(np.rint(rest / block_words).astype(np.int64), blocks)
    given, rows = np.zeros_like(quotas), []
    for shard, counts in enumerate(_draws(quotas, shard_blocks, seed)):
        first = np.cumsum(counts) - counts
        rows += [(shard, sources[i]["source_number"], int(first[i]), int(given[i]), int(counts[i]), int(blocks[i])) for i in np.flatnonzero(counts)]
        given += counts

    @F.pandas_udf("long")
    def permuted(number: pd.Series, size: pd.Series, source: pd.Series) -> pd.Series:
        return pd.Series(_permuted(number.to_numpy(), size.to_numpy(), source.to_numpy(), seed))

    plan = spark.createDataFrame(rows, "shard long, source_number long, first long, given long, n long, blocks long")
    place = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    return plan.withColumn("place", place).select(
        "shard",
        (F.col("first") + F.col("place")).alias("slot"),
        "source_number",
        permuted(F.col("given") + F.col("place"), "blocks", "source_number").alias("block"),
    )


def _permuted(number: np.ndarray, size: np.ndarray, source: np.ndarray, seed: int) -> np.ndarray:
    """Where a source's pseudorandom permutation of 0 to ``size - 1`` puts each number; every ``size`` numbers it is another one.

    A Feistel network permutes the numbers of twice as many bits as half of ``size`` needs.  Those that land beyond
    ``size`` go through it again until they don't, which keeps it a permutation.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), np.uint64(1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    key = (source * 1_000_003 + number // size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    out, outside = (number % size).astype(np.uint64), np.ones(len(number), bool)
    while outside.any():
        own, own_half, own_mask = out[outside], half[outside], mask[outside]
        left, right = own >> own_half, own & own_mask
        for turn in range(4):
            mixed = (right + key[outside] + np.uint64(turn)) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33) & own_mask)
        out[outside] = left << own_half | right
        outside = out >= size.astype(np.uint64)
    return out.astype(np.int64)
