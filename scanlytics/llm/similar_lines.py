"""Lines that repeat an earlier line, exactly or nearly, by an exact set-similarity join.

Lines are sets of words, and two are similar when their Jaccard similarity reaches
``MIN_PERCENT``.  Lines with equal sets are one from the start.  For the others, the
words of each line are put in order of rarity: similar lines must then share a word
among their first few (prefix filter).  Pairs that share one are dropped if their
lengths differ too much (length filter), if too few words follow the shared one
(positional filter), or if 128 parity bits of their words differ in more places than
similar sets can.  None of these drops a similar pair.  What remains is confirmed on the
full sets.

Many copies of a line with small edits would give all pairs of them.  So each line first
names a few earlier ones that pass the filters; what is found to repeat one goes, and
only lines that do not, and had more to name, name further ones, until none are left.

Where every link counts, pairs are never shuffled.  The lines that share an early word and pass
the filters with another one are gathered once more, with their full sets, and each task
compares them.  A pair belongs to the first word that both lines have, so it counts once.

Words that are early in very many lines, as in a template with a changing name, are split: their
lines are dealt into blocks, and every two blocks meet in a group of their own.

The order of rarity comes from counts in a fixed number of buckets.  Words that fall
into one bucket share its count, which changes the order but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlytics.llm.lookup import bits_set, may_hold
from scanlytics.llm.staging import stored
from scanlytics.llm.words import distinct_sets, mixed, word_hashes

MIN_PERCENT = 80
MIN_WORDS = 1

_BUCKETS = 1 << 20
_PART = 1 << 14
_NAMED = 16
# Words that start more lines than this are split into blocks of lines, and tasks take about so many entries.
_BLOCK_LINES = 1 << 17
_TASK_ENTRIES = 1 << 20
_SLOTS = 1 << 20
_NO_ID = -(2**63)
# Entries of a word that is not split, or that meet their own block; 0 and 1 tell the blocks of a group apart.
_WHOLE = 2
_HELD_ENTRIES = 1 << 16
_PAIRS = 1 << 14


def repeated_lines(docs: DataFrame, min_percent: int = MIN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, line, kept_doc_id, kept_line`` for every line of ``docs`` (``doc_id, text``) that repeats an earlier one.

    Lines are numbered from 0 within a text and ordered by doc_id, then number; a
    missing doc_id comes first.  A line goes if any earlier line is similar, whether
    that one stays or not; ``kept_doc_id`` and ``kept_line`` name one such line.
    Lines without words, or with fewer than ``min_words`` different ones, are left alone.
    """
    docs, rarity, lines, first = _distinct_lines(docs, min_percent, min_words)
    links = _near_earlier(docs, lines, first, rarity, min_percent)
    near = links.groupBy("same").agg(F.min("earlier").alias("earlier"))
    placed = lines.select("doc_id", "line", "same").join(first, "same").join(near, "same", "left")
    kept = F.when(F.struct("doc_id", "line") > F.col("first"), F.col("first")).otherwise(F.col("earlier"))
    return _places(placed.select("doc_id", "line", kept.alias("kept")).where("kept is not null"))


def line_classes(docs: DataFrame, min_percent: int = MIN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The class and the links of every line of ``docs`` (``doc_id, text``) that has words.

    Lines with equal sets of words are one class, which ``kept_doc_id, kept_line`` name by its first line.  ``n_links`` is
    the number of other classes that are similar to it, and ``near_doc_id, near_line`` name the first of them, if any.
    Numbers and order are those of ``repeated_lines``.
    """
    docs, rarity, lines, first = _distinct_lines(docs, min_percent, min_words)
    links = _links(docs, lines, first, rarity, min_percent, _counted, "same long, n long, n_doc_id long, n_line int")
    near = F.struct(F.col("n_doc_id").alias("doc_id"), F.col("n_line").alias("line"))
    linked = links.groupBy("same").agg(F.sum("n").alias("n_links"), F.min(near).alias("near"))
    classes = stored(first.join(linked, "same", "left"), "line-classes")
    return lines.select("doc_id", "line", "same").join(classes, "same").select(
        _named("doc_id"),
        "line",
        _named("first.doc_id").alias("kept_doc_id"),
        F.col("first.line").alias("kept_line"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        _named("near.doc_id").alias("near_doc_id"),
        F.col("near.line").alias("near_line"),
    )


def line_links(docs: DataFrame, min_percent: int = MIN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, line, kept_doc_id, kept_line`` for every link between similar lines of ``docs`` (``doc_id, text``).

    Numbers and order are those of ``repeated_lines``.  Of lines with equal sets of words, the first stands for all: each
    other one has a row that names it, and it has a row for every earlier such line that it is similar to.  A family of
    n lines can have n * n / 2 links; ``line_classes`` only counts them.
    """
    docs, rarity, lines, first = _distinct_lines(docs, min_percent, min_words)
    links = _links(docs, lines, first, rarity, min_percent, _listed, "same long, e_doc_id long, e_line int")
    placed, at = lines.select("doc_id", "line", "same").join(first, "same"), F.struct("doc_id", "line")
    copies = placed.where(at > F.col("first")).select("doc_id", "line", F.col("first").alias("kept"))
    # rows that share a doc_id have lines at one place, each of which keeps its links
    earlier = F.struct(F.col("e_doc_id").alias("doc_id"), F.col("e_line").alias("line"))
    linked = placed.where(at == F.col("first")).join(links.select("same", earlier.alias("kept")), "same")
    return _places(copies.unionByName(linked.select("doc_id", "line", "kept")))


def _distinct_lines(docs: DataFrame, min_percent: int, min_words: int) -> tuple[DataFrame, np.ndarray, DataFrame, DataFrame]:
    """The texts with an id each, the counts of their words, all lines, and the first of each set of words."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    rarity = _word_counts(docs)
    columns = "doc_id long, line int, same long, size int, parity_a long, parity_b long, prefix array<int>"
    lines = stored(docs.mapInArrow(lambda batches: _lines(batches, rarity, min_percent, min_words), columns), "lines")
    first = stored(lines.groupBy("same").agg(F.min(F.struct("doc_id", "line")).alias("first")), "first-lines")
    return docs, rarity, lines, first


def _places(rows: DataFrame) -> DataFrame:
    return rows.select(_named("doc_id"), "line", _named("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))


def _named(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(_NO_ID)).alias("doc_id")


def without_repeated_lines(docs: DataFrame, min_percent: int = MIN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all its columns, and texts without the lines that repeat an earlier one.

    Rows are numbered in the order of doc_id first, so rows that share one, or have none, are texts of their own.
    """
    placed = docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("at"))
    in_order = placed.repartitionByRange("row.doc_id", "at").sortWithinPartitions("row.doc_id", "at")
    rows = stored(in_order.select("row", F.monotonically_increasing_id().alias("number")), "numbered-texts")
    lines = repeated_lines(rows.select(F.col("number").alias("doc_id"), "row.text"), min_percent, min_words)
    gone = lines.groupBy(F.col("doc_id").alias("number")).agg(F.collect_set("line").alias("gone"))
    rest = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(rest)
    return rows.join(gone, "number", "left").select(*[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each bucket occur; a table of fixed size."""
    parts = docs.select("text").mapInArrow(_count_parts, "part int, counts array<long>")
    table = parts.repartition("part").mapInArrow(_sum_parts, "part int, counts array<long>").toArrow()
    counts = np.zeros((_BUCKETS // _PART, _PART), np.int64)
    for part, own in zip(table["part"].to_pylist(), table["counts"], strict=True):
        counts[part] = own.values.to_numpy()
    return counts.ravel()


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(44)).astype(np.int64)


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        counts += np.bincount(_bucket(word_hashes(batch["text"])[0]), minlength=_BUCKETS)
    if counts.any():
        parts = counts.reshape(-1, _PART)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(list(parts), pa.list_(pa.int64()))], ["part", "counts"])


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, own in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
            sums[part] = sums.get(part, 0) + own.values.to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["part", "counts"])


def _split(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines, with the row and the number of each."""
    split = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
    per_row = pc.list_value_length(split).to_numpy()
    rows = np.repeat(np.arange(len(batch)), per_row)
    return split.flatten(), rows, np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)


def _word_sets(lines: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct words as numbers that sort the rarest first, and where they begin."""
    words, first = word_hashes(lines)
    level = np.minimum(np.log2(rarity[_bucket(words)] + 1) * 1.4, 63).astype(np.uint64)
    return distinct_sets(level << np.uint64(58) | words >> np.uint64(6), first)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, 1000) for batch in batches for at in range(0, len(batch), 1000))


def _chosen(first: np.ndarray, lines: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first ``counts`` words of some lines, and where each line's begin among them."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return np.repeat(first[lines] - offsets[:-1], counts) + np.arange(offsets[-1]), offsets


def _same(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number that stands for each set."""
    return mixed(np.add.reduceat(mixed(keys), offsets[:-1])).view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, min_percent: int, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        texts, rows, numbers = _split(batch)
        keys, first = _word_sets(texts, rarity)
        lines = np.flatnonzero(np.diff(first) >= max(min_words, 1))
        if not len(lines):
            continue
        sizes = np.diff(first)[lines]
        every, begin = _chosen(first, lines, sizes)
        spread = mixed(keys[every] + np.uint64(1))
        bit = np.uint64(1) << (spread & np.uint64(63))
        parity = [np.bitwise_xor.reduceat(np.where(spread >> np.uint64(63) == half, bit, np.uint64(0)), begin[:-1]) for half in (0, 1)]
        # A very short line is similar to equal sets only, which need no early words to meet.
        alone = 100 * sizes < min_percent * (sizes + 1)
        early, ends = _chosen(first, lines, np.where(alone, 0, sizes - -(-sizes * min_percent // 100) + 1))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(pa.array(rows[lines])),
                pa.array(numbers[lines].astype(np.int32)),
                pa.array(_same(keys[every], begin)),
                pa.array(sizes.astype(np.int32)),
                *(pa.array(half.view(np.int64)) for half in parity),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[early].astype(np.uint32).view(np.int32))),
            ],
            ["doc_id", "line", "same", "size", "parity_a", "parity_b", "prefix"],
        )


def _near_earlier(docs: DataFrame, lines: DataFrame, first: DataFrame, rarity: np.ndarray, min_percent: int) -> DataFrame:
    """``same, doc_id, line, earlier`` for distinct lines that are similar to an earlier one, which is named by its place.

    Each such line has a row at least.  Rows may repeat.
    """
    place = ["doc_id", "line"]
    lines = lines.where(F.size("prefix") > 0)

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.join(first, "same").where(F.struct(*place) == F.col("first")).drop("same", "first")

    buckets, slots, blocks = _frequent_words(distinct(lines))
    compared, named, found = distinct(lines).withColumn("open", F.lit(True)), 0, None
    while True:
        pairs = stored(
            compared.mapInArrow(lambda batches: _dealt_out(batches, buckets, slots, blocks), _POSTINGS)
            .repartition(buckets, "bucket")
            .mapInArrow(lambda batches, skip=named: _possible(batches, skip, min_percent), "doc_id long, line int, e_doc_id long, e_line int, more boolean"),
            "line-pairs",
        )
        new = stored(_confirmed(docs, pairs.drop("more").distinct(), rarity, min_percent), "line-matches", batch_rows=500)
        found = new if found is None else found.unionByName(new)
        waiting = pairs.where("more").select(*place).distinct()
        waiting = stored(waiting.join(new.select(*place), place, "left_anti"), "waiting-lines")
        if waiting.limit(1).count() == 0:
            return found
        # Only lines that share an early word with a waiting one are dealt out again.
        named = _last_named(named)
        words = bits_set(lines.join(waiting, place, "left_semi").select(F.explode("prefix")))
        sharing = distinct(lines.mapInArrow(lambda batches, words=words: _sharing(batches, words), lines.schema))
        compared = sharing.join(waiting.withColumn("open", F.lit(True)), place, "left").na.fill(False, ["open"])


def _frequent_words(lines: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many tasks share the early words, the slots of words that need several blocks, and their numbers of blocks.

    Words are counted in a fixed number of slots, so what reaches the driver does not grow with the lines.
    """
    slot = F.col("word").bitwiseAND(_SLOTS - 1).alias("slot")
    counts = lines.select(F.explode("prefix").alias("word")).groupBy(slot).agg(F.count(F.lit(1)).alias("n"))
    frequent = F.sort_array(F.collect_list(F.when(F.col("n") > _BLOCK_LINES, F.struct("slot", "n"))))
    entries, found = counts.agg(F.sum("n"), frequent).first()
    slots, sizes = np.array([tuple(row) for row in found], np.int64).reshape(-1, 2).T
    blocks = -(-sizes // _BLOCK_LINES)
    tasks = -(-((entries or 0) + int(((blocks - 1) * sizes).sum())) // _TASK_ENTRIES)
    return max(tasks, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))), slots, blocks


def _sharing(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The lines that may have one of some words among their early ones."""
    for batch in batches:
        if len(batch):
            begin = np.cumsum(np.append(0, pc.list_value_length(batch["prefix"]).to_numpy()[:-1]))
            yield batch.filter(pa.array(np.logical_or.reduceat(may_hold(words, batch["prefix"].flatten().to_numpy()), begin)))


def _last_named(skip: int) -> int:
    """How many earlier lines each line has named after a round that skips the first ``skip``."""
    return 8 * skip + _NAMED


_POSTINGS = (
    "bucket int, word array<int>, doc_id array<long>, line array<int>, parity_a array<long>, parity_b array<long>, "
    "size array<int>, rest array<int>, prior array<int>, side array<byte>, open array<boolean>"
)


def _dealt_out(batches: Iterator[pa.RecordBatch], buckets: int, slots: np.ndarray, blocks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An entry for each early word of each line, gathered by a bucket of the word.

    A line with a word of several blocks gets an entry for each of them, in the group that its own block forms with that one.
    """
    for batch in batches:
        counts = pc.list_value_length(batch["prefix"]).to_numpy()
        words = batch["prefix"].flatten().to_numpy().view(np.uint32)
        line = np.repeat(np.arange(len(batch)), counts)
        position = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        prior = np.append(0, words[:-1].view(np.int32)).astype(np.int32)
        side = np.full(len(words), _WHOLE, np.int8)
        if len(slots):
            slot = words & np.uint32(_SLOTS - 1)
            at = np.minimum(np.searchsorted(slots, slot), len(slots) - 1)
            split = np.where(slots[at] == slot, blocks[at], 1)
            every = np.repeat(np.arange(len(words)), split)
            other = np.arange(len(every)) - np.repeat(np.cumsum(split) - split, split)
            words, line, position, prior, split = words[every], line[every], position[every], prior[every], split[every]
            own = (_mark(batch["doc_id"].to_numpy(), batch["line"].to_numpy()).view(np.uint64)[line] % split.astype(np.uint64)).astype(np.int64)
            side = np.where(own == other, _WHOLE, own > other).astype(np.int8)
            pair = np.minimum(own, other) << 16 | np.maximum(own, other)
            words = np.where(split > 1, mixed(words.astype(np.uint64) << np.uint64(32) | pair.astype(np.uint64)).astype(np.uint32), words)
        bucket = words % buckets
        order = np.argsort(bucket, kind="stable")
        line, position = line[order], position[order]
        present, begin = np.unique(bucket[order], return_index=True)
        offsets = pa.array(np.append(begin, len(words)).astype(np.int32))
        size = batch["size"].to_numpy()[line]
        places = [batch[c].to_numpy()[line] for c in ("doc_id", "line", "parity_a", "parity_b")]
        entries = [words[order].view(np.int32), *places, size, (size - position).astype(np.int32), prior[order], side[order]]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in entries]
        lists.append(pa.ListArray.from_arrays(offsets, batch["open"].take(pa.array(line))))
        names = ["bucket", "word", "doc_id", "line", "parity_a", "parity_b", "size", "rest", "prior", "side", "open"]
        yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *lists], names)


def _possible(batches: Iterator[pa.RecordBatch], skip: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    """For each open line and word, the earliest lines that pass every filter: the next few after the first ``skip``.

    ``more`` is true where there may be others.
    """
    rows = list(batches)
    if not sum(map(len, rows)):
        return
    word, doc_id, line, parity_a, parity_b, size, rest, open_ = (
        np.concatenate([batch[c].flatten().to_numpy(zero_copy_only=False) for batch in rows]) for c in rows[0].schema.names[1:] if c not in ("prior", "side")
    )
    order = np.lexsort((line, doc_id, word))
    word, doc_id, line, parity_a, parity_b, size, rest, open_ = (x[order] for x in (word, doc_id, line, parity_a, parity_b, size, rest, open_))
    parity_a, parity_b, place = parity_a.view(np.uint64), parity_b.view(np.uint64), np.arange(len(word))
    before = place - np.maximum.accumulate(np.where(np.append(True, word[1:] != word[:-1]), place, 0))
    passed, last = np.zeros(len(word), np.int64), _last_named(skip)
    shortest, longest = (x.astype(np.int32) for x in (-(-min_percent * size.astype(np.int64) // 100), 100 * size.astype(np.int64) // min_percent))
    # Those with the most lines before them come first, so that each step compares the first ones only.
    later, step = place[open_ & (before > 0)], 0
    later = later[np.argsort(-before[later], kind="stable")]
    while len(later):
        start, ends = later - before[later], -before[later]
        low, high = shortest[later], longest[later]
        for step in range(step, step + 32):
            active = int(np.searchsorted(ends, -step))
            theirs = start[:active] + step
            sizes = size[theirs]
            fits = np.flatnonzero((sizes >= low[:active]) & (sizes <= high[:active]))
            ours, theirs = later[fits], theirs[fits]
            sizes = size[ours].astype(np.int64) + size[theirs]
            differ = np.bitwise_count(parity_a[ours] ^ parity_a[theirs]).astype(np.int64) + np.bitwise_count(parity_b[ours] ^ parity_b[theirs])
            fits = (100 + min_percent) * differ <= (100 - min_percent) * sizes
            fits &= (100 + min_percent) * np.minimum(rest[ours], rest[theirs]).astype(np.int64) >= min_percent * sizes
            ours, theirs = ours[fits], theirs[fits]
            passed[ours] += 1
            new = (passed[ours] > skip) & (passed[ours] <= last)
            ours, theirs = ours[new], theirs[new]
            if len(ours):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc_id[ours], line[ours], doc_id[theirs], line[theirs], (passed[ours] == last) & (before[ours] > step + 1))],
                    ["doc_id", "line", "e_doc_id", "e_line", "more"],
                )
        step += 1
        later = later[(before[later] > step) & (passed[later] < last)]


def _confirmed(docs: DataFrame, pairs: DataFrame, rarity: np.ndarray, min_percent: int) -> DataFrame:
    """``same, doc_id, line, earlier`` for the pairs whose full sets are similar."""
    theirs = pairs.select(F.col("e_doc_id").alias("doc_id"), F.col("e_line").alias("line"))
    sets = _sets_of(docs, pairs.select("doc_id", "line").unionByName(theirs).distinct(), rarity)
    others = sets.select(F.col("doc_id").alias("e_doc_id"), F.col("line").alias("e_line"), F.col("words").alias("e_words"))
    return (
        pairs.join(sets, ["doc_id", "line"])
        .join(others, ["e_doc_id", "e_line"])
        .select("same", "doc_id", "line", "e_doc_id", "e_line", "words", "e_words")
        .mapInArrow(lambda batches: _similar(batches, min_percent), "same long, doc_id long, line int, e_doc_id long, e_line int")
        .select("same", "doc_id", "line", F.struct(F.col("e_doc_id").alias("doc_id"), F.col("e_line").alias("line")).alias("earlier"))
    )


def _sets_of(docs: DataFrame, wanted: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id, line, same, words`` for the lines that are ``wanted``, by their places or also by their sets."""
    asked = bits_set(wanted.mapInArrow(_marks, "mark long"))
    return stored(
        docs.mapInArrow(lambda batches: _full_sets(batches, rarity, asked), "doc_id long, line int, same long, words binary")
        .join(wanted, wanted.columns, "left_semi"),
        "line-sets",
    )


_ENTRY = "word int, doc_id long, parity_a long, parity_b long, size int, rest int, prior int, side byte"


def _links(docs: DataFrame, lines: DataFrame, first: DataFrame, rarity: np.ndarray, min_percent: int, told: Callable, columns: str) -> DataFrame:
    """What ``told`` makes of all links between distinct lines, as rows of ``columns``."""
    sizes = ["size", "parity_a", "parity_b", "prefix"]
    chosen = lines.where(F.size("prefix") > 0).groupBy("same").agg(F.min(F.struct("doc_id", "line", *sizes)).alias("first"))
    # A set goes by its own number here, as rows that share a doc_id have several lines at one place.
    distinct = stored(
        chosen.select(F.col("same").alias("doc_id"), F.lit(0).alias("line"), *[f"first.{c}" for c in sizes], F.lit(True).alias("open")),
        "distinct-lines",
    )
    buckets, slots, blocks = _frequent_words(distinct)
    entries = stored(
        distinct.mapInArrow(lambda batches: _dealt_out(batches, buckets, slots, blocks), _POSTINGS)
        .repartition(buckets, "bucket")
        .mapInArrow(lambda batches: _with_partners(batches, min_percent), _ENTRY),
        "line-entries",
    ).withColumnRenamed("doc_id", "same")
    wanted = first.join(entries.select("same").distinct(), "same").select("first.doc_id", "first.line", "same")
    return (
        entries.join(_sets_of(docs, wanted, rarity).dropDuplicates(["same"]), "same")
        .repartition(buckets, "word")
        .sortWithinPartitions("word")
        .mapInArrow(lambda batches: _by_word(batches, min_percent, told), columns)
    )


def _passing(entries: dict[str, np.ndarray], min_percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of entries with one word that pass every filter; entries are sorted by word, then size.

    Lines that also have the word before it in common meet there, so they are left out here.
    """
    size, rest, prior, side = (entries[c].astype(np.int64) for c in ("size", "rest", "prior", "side"))
    parity_a, parity_b = (entries[c].view(np.uint64) for c in ("parity_a", "parity_b"))
    word = entries["word"].view(np.uint32).astype(np.uint64) << np.uint64(32)
    start = np.searchsorted(word | size.astype(np.uint64), word | (-(-min_percent * size // 100)).astype(np.uint64))
    before = np.arange(len(word)) - start
    later = np.argsort(-before, kind="stable")
    ends = -before[later]
    for step in range(1, int(before.max(initial=0)) + 1):
        ours = later[: np.searchsorted(ends, -step, "right")]
        theirs = ours - step
        sizes = size[ours] + size[theirs]
        fits = (100 + min_percent) * np.minimum(rest[ours], rest[theirs]) >= min_percent * sizes
        fits &= (side[ours] != side[theirs]) | (side[ours] == _WHOLE)
        fits &= (prior[ours] != prior[theirs]) | (rest[ours] == size[ours]) | (rest[theirs] == size[theirs])
        ours, theirs, sizes = ours[fits], theirs[fits], sizes[fits]
        differ = np.bitwise_count(parity_a[ours] ^ parity_a[theirs]).astype(np.int64) + np.bitwise_count(parity_b[ours] ^ parity_b[theirs])
        fits = (100 + min_percent) * differ <= (100 - min_percent) * sizes
        if fits.any():
            yield ours[fits], theirs[fits]


def _with_partners(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """The entries that pass every filter with another one of their word."""
    rows = list(batches)
    if not sum(map(len, rows)):
        return
    names = [part.split()[0] for part in _ENTRY.split(", ")]
    entries = {c: np.concatenate([batch[c].flatten().to_numpy() for batch in rows]) for c in names}
    del rows
    order = np.lexsort((entries["size"], entries["word"].view(np.uint32)))
    entries = {c: values[order] for c, values in entries.items()}
    paired = np.zeros(len(order), bool)
    for ours, theirs in _passing(entries, min_percent):
        paired[ours] = paired[theirs] = True
    yield pa.RecordBatch.from_arrays([pa.array(values[paired]) for values in entries.values()], names)


def _by_word(batches: Iterator[pa.RecordBatch], min_percent: int, told: Callable) -> Iterator[pa.RecordBatch]:
    """Compares the entries of each word, many words at a time; rows arrive sorted by word."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= _HELD_ENTRIES:
            table = pa.Table.from_batches(held)
            word = table["word"].to_numpy()
            last = int(np.searchsorted(word, word[-1]))
            if last:
                yield from _compared(table.slice(0, last), min_percent, told)
                held, rows = table.slice(last).combine_chunks().to_batches(), len(word) - last
    if rows:
        yield from _compared(pa.Table.from_batches(held), min_percent, told)


def _compared(table: pa.Table, min_percent: int, told: Callable) -> Iterator[pa.RecordBatch]:
    table = table.take(pa.array(np.lexsort((table["size"].to_numpy(), table["word"].to_numpy().view(np.uint32)))))
    entries = {c: table[c].to_numpy() for c in table.column_names if c != "words"}
    keys = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
    short, keys = keys & np.uint64(0xFFFFFFFF), np.unique(keys, return_inverse=True)[1].astype(np.uint64)
    size = entries["size"].astype(np.int64)
    first, before = np.cumsum(size) - size, size - entries["rest"]
    links = []
    for x, y in _portions(_passing(entries, min_percent)):
        new = _common(short, first[x], before[x], first[y], before[y]) == 0
        x, y = x[new], y[new]
        common = _common(keys, first[x], size[x], first[y], size[y])
        similar = 100 * common >= min_percent * (size[x] + size[y] - common)
        links.append((x[similar], y[similar]))
    if links:
        yield from told(entries, *map(np.concatenate, zip(*links, strict=True)))


def _portions(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs, about ``_PAIRS`` at a time."""
    held, waiting = [], 0
    for pair in pairs:
        held.append(pair)
        waiting += len(pair[0])
        if waiting >= _PAIRS:
            x, y = map(np.concatenate, zip(*held, strict=True))
            yield from ((x[at : at + _PAIRS], y[at : at + _PAIRS]) for at in range(0, waiting, _PAIRS))
            held, waiting = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _common(keys: np.ndarray, x: np.ndarray, x_size: np.ndarray, y: np.ndarray, y_size: np.ndarray) -> np.ndarray:
    """How many keys, of less than 48 bits, each pair of ranges has in common; for 65,536 pairs at most."""
    sizes = np.concatenate([x_size, y_size])
    at = np.repeat(np.concatenate([x, y]) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    pair = np.repeat(np.tile(np.arange(len(x), dtype=np.uint64), 2), sizes) << np.uint64(48)
    both = np.sort(pair | keys[at])
    return np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(48)).astype(np.int64), minlength=len(x))


def _counted(entries: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of links of each entry, and the first line among them."""
    order = np.lexsort((entries["line"], entries["doc_id"]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    n, least = np.bincount(np.concatenate([x, y]), minlength=len(order)), np.full(len(order), len(order))
    np.minimum.at(least, x, rank[y])
    np.minimum.at(least, y, rank[x])
    linked = np.flatnonzero(n)
    near = order[least[linked]]
    values = entries["same"][linked], n[linked], entries["doc_id"][near], entries["line"][near]
    yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["same", "n", "n_doc_id", "n_line"])


def _listed(entries: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each link, from the later line to the earlier one."""
    doc_id, line = entries["doc_id"], entries["line"]
    later = (doc_id[x] > doc_id[y]) | ((doc_id[x] == doc_id[y]) & (line[x] > line[y]))
    x, y = np.where(later, x, y), np.where(later, y, x)
    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (entries["same"][x], doc_id[y], line[y])], ["same", "e_doc_id", "e_line"])


def _mark(doc_id: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A number for a line's place."""
    return mixed(mixed(doc_id.astype(np.int64).view(np.uint64)) + line.astype(np.uint64)).view(np.int64)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_mark(batch["doc_id"].to_numpy(), batch["line"].to_numpy()))], ["mark"])


def _full_sets(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words of the lines that may be asked for; no other line's words are looked at."""
    for batch in _small(batches):
        texts, rows, numbers = _split(batch)
        doc_id = batch["doc_id"].to_numpy()[rows]
        lines = np.flatnonzero(may_hold(asked, _mark(doc_id, numbers)))
        keys, first = _word_sets(texts.take(pa.array(lines)), rarity)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            words = [keys[first[line] : first[line + 1]].tobytes() for line in filled.tolist()]
            lines = lines[filled]
            same = _same(keys, np.append(first[filled], len(keys)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[lines]), pa.array(numbers[lines].astype(np.int32)), pa.array(same), pa.array(words, pa.binary())],
                ["doc_id", "line", "same", "words"],
            )


def _similar(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["words"], batch["e_words"], strict=True):
            x, y = (np.frombuffer(value.as_buffer(), np.uint64) for value in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= min_percent * (len(x) + len(y) - common))
        yield batch.select(["same", "doc_id", "line", "e_doc_id", "e_line"]).filter(pa.array(keep, pa.bool_()))
