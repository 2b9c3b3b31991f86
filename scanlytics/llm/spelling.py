"""Groups the spelling variants of a corpus's words.

All distinct words are put into two tries, one of the words and one of the reversed
words, whose nodes are numbered.  A word without its letter at some place is then a pair
of integers: the node of what stands before the place and the reversed node of what
stands after it.  Words that share such a pair differ in one letter there, and a word that
is itself such a pair lacks one letter of the other.  Equal pairs thus give all words at
one inserted, deleted or replaced letter, exactly and without comparing words.

A pair is shared by at most one word for each letter of the alphabet and one shorter word,
so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlytics.llm.staging import stored

# Latin letters, also accented ones.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# How much more frequent a near word must be to count as the proper form.
FORM_RATIO = 10

_NODE_BITS = 42


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of ``docs`` (``text``).

    Words are whole runs of LETTERS with A-Z taken as a-z; shorter and rarer ones are left
    out.  ``n`` is how often a word occurs and ``n_near`` how many words are one letter away.
    ``form`` is the most frequent of those (of equals the first by code point) if it
    occurs ``ratio`` times as often as the word, with ``form_n`` its count; else both are null.
    ``root`` is where the forms lead in the end, the word itself if it has no form.
    Null and empty texts hold no words.
    """
    words = word_counts(docs, min_letters, min_count)
    ranked = _with_nodes(words, "word", "spelling-words")
    ends = _with_nodes(ranked.select(F.reverse("word").alias("reversed")), "reversed", "spelling-ends")
    ends = ends.select(F.reverse("reversed").alias("word"), F.col("nodes").alias("ends"))
    near = _near_words(ranked.join(ends, "word"))
    best = F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best.rank"))
    found = stored(
        ranked.join(near, "rank", "left").select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best.alias("form_rank")),
        "spelling-forms",
    )
    forms = found.select(F.col("rank").alias("form_rank"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    roots = _roots(found.where("form_rank is not null").select("rank", F.col("form_rank").alias("root")))
    roots = roots.join(found.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root")
    return (
        found.join(forms, "form_rank", "left")
        .join(roots.select("rank", "root_word"), "rank", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters occurs, if ``min_count`` times or more."""
    word = F.col("word")
    lower = F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))).alias("word"))
    return found.groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """Length of the common beginning of two words."""
    length = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        length += 1
    return length


def _with_nodes(words: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``rank``, which rises with ``key``, and ``nodes``: the trie nodes from the root to the word's last letter.

    The words are dealt over tasks in order, and each task numbers the nodes that begin in it.
    A node that reaches over the end of a task's words lies on the path of its last
    word.  These paths, one for each task, are numbered first, so every task gives them the same numbers.
    """
    ordered = stored(
        words.repartitionByRange(key).sortWithinPartitions(key).withColumn("part", F.spark_partition_id().cast("long")), name
    )
    names = [*words.columns, "rank", "nodes"]
    last, paths = {}, {}
    before = None
    for part, word in sorted(ordered.groupBy("part").agg(F.max(key)).collect()):
        shared = _shared(word, last.get(before, ""))
        own = [part << _NODE_BITS | 2 * depth + 1 for depth in range(shared + 1, len(word) + 1)]
        last[part], paths[part] = word, paths.get(before, [0])[: shared + 1] + own
        last[part, "before"], paths[part, "before"] = last.get(before, ""), paths.get(before, [0])
        before = part

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, previous, path, made, rank = None, "", [0], 0, 0
        for batch in batches:
            ranks, nodes = [], []
            for own, word in zip(batch["part"].to_pylist(), batch[key].to_pylist(), strict=True):
                if own != part:
                    part, previous, path, made, rank = own, "", [0], 0, 0
                path = path[: _shared(previous, word) + 1]
                for edge, known in ((last[part, "before"], paths[part, "before"]), (last[part], paths[part])):
                    path += known[len(path) : _shared(edge, word) + 1]
                new = len(word) + 1 - len(path)
                path = path + [part << _NODE_BITS | 2 * node for node in range(made + 1, made + new + 1)]
                made, rank, previous = made + new, rank + 1, word
                ranks.append(part << _NODE_BITS | rank)
                nodes.append(path)
            columns = [*batch.columns[:-1], pa.array(ranks, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in words.schema)
    return stored(
        ordered.repartition("part").sortWithinPartitions("part", key).mapInArrow(number, f"{fields}, rank long, nodes array<long>"),
        f"{name}-nodes",
    )


def _near_words(words: DataFrame) -> DataFrame:
    """``rank, n_near, best`` for the words that have near ones; ``best`` is the most frequent as ``minus_n, rank``.

    Leaving out any of several equal letters in a row gives the same word, so only the last of them counts
    where one word lacks a letter of the other; every near word is then met at exactly one place.
    """
    length, letters = F.length("word"), F.col("letters")

    def entry(place: Column, width: int, last: Column) -> Column:
        return F.struct(
            F.get("nodes", place).alias("prefix"),
            F.get("ends", F.col("length") - place - width).alias("suffix"),
            F.lit(width == 0).alias("whole"),
            last.alias("last"),
        )

    places = F.sequence(F.lit(0), F.col("length") - 1)
    skipped = F.transform(places, lambda i: entry(i, 1, ~F.get(letters, i).eqNullSafe(F.get(letters, i + 1))))
    whole = F.transform(F.sequence(F.lit(0), F.col("length")), lambda i: entry(i, 0, F.lit(True)))
    entries = (
        words.withColumn("length", length)
        .withColumn("letters", F.split("word", ""))
        .select("rank", (-F.col("n")).alias("minus_n"), F.explode(F.concat(skipped, whole)).alias("at"))
        .select("at.prefix", "at.suffix", F.struct("minus_n", "rank", "at.whole", "at.last").alias("member"))
    )
    groups = entries.groupBy("prefix", "suffix").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)

    def near_of(member: Column) -> Column:
        near = F.filter(
            "members",
            lambda other: (other["rank"] != member["rank"])
            & ((~member["whole"] & ~other["whole"]) | ((member["whole"] != other["whole"]) & member["last"] & other["last"])),
        )
        return F.struct(member["rank"].alias("rank"), near.alias("near"))

    return (
        groups.select(F.explode(F.transform("members", near_of)).alias("found"))
        .where(F.size("found.near") > 0)
        .select("found.rank", F.size("found.near").alias("n_near"), F.array_min("found.near").alias("best"))
        .groupBy("rank")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follows ``rank, root`` to the end.  Every pass doubles the steps taken, and counts rise along the way, so few are needed."""
    links = stored(links, "spelling-roots")
    while True:
        further = links.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        links = stored(
            links.join(further, "root", "left").select("rank", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if links.where("moved").isEmpty():
            return links.select("rank", "root")
        links = links.select("rank", "root")
