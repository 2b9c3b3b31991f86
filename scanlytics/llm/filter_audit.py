"""How the filters of a corpus interact: what each removes, and what it would have removed in another order.

Every document is tested by every filter once.  A filter for repeated texts looks for any row
of the table with the same text and a smaller id.  Documents are then counted by the
combination of filters that they fail, and these few counts give the outcome of every order.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
# Copies of one text are compared in this many tasks.
SPREAD = 8


def words_of(text: Column) -> Column:
    """The words of a text, which any of the six ASCII spaces separate; one empty word if there are none."""
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), f"{SPACE}+")


def quality_filters(text: Column) -> dict[str, Column]:
    """What makes a text unfit: A few words, B repeated words, C capitals, D signs of markup or code."""
    words = words_of(text)
    count = F.when(words[0] == "", 0).otherwise(F.size(words))
    return {
        "A": count < 100,
        "B": F.size(F.array_distinct(words)) * 100 < count * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, filters: dict[str, Column], repeated: str, keep: list[str]) -> DataFrame:
    """``doc_id, failed, rows`` and the columns ``keep`` for all rows of ``docs`` (``doc_id, text``); equal rows share one.

    ``failed`` has bit i set if the document fails the i-th of ``filters``, conditions on ``text``, or,
    for the bit after them, which is the filter ``repeated``, if another row has the same text and a
    smaller ``doc_id``.  A null text is an empty one.  A row without a ``doc_id`` neither repeats
    another nor is repeated.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    bits = reduce(Column.bitwiseOR, [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())])
    row = [F.col("doc_id"), F.xxhash64("text").alias("hash"), *keep]
    tested = docs.select(*row, bits.alias("failed"), F.lit(1).alias("rows"))

    texts = docs.select(*row, "text", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("share"))
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    first = first.select("hash", "text", "first_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("share"))
    earlier = (
        (texts["hash"] == first["hash"]) & (texts["share"] == first["share"]) & (texts["text"] == first["text"]) & (first["first_id"] < texts["doc_id"])
    )
    copies = texts.join(first, earlier, "left_semi").select(texts["doc_id"], texts["hash"], *[texts[name] for name in keep])
    copies = copies.select("*", F.lit(1 << len(filters)).alias("failed"), F.lit(0).alias("rows"))
    return (
        tested.unionByName(copies)
        .groupBy("doc_id", "hash", *keep)
        .agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
        .drop("hash")
    )


def order_outcomes(failures: DataFrame, letters: str, groups: list[str], measures: dict[str, Column]) -> DataFrame:
    """What each filter does at each step of every order of the filters, for each group of documents.

    ``failures`` comes from ``failed_filters``; ``letters`` names the filters by bit.  Returns the columns ``groups``,
    ``filter_order, step`` and counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter, but removed earlier), ``unique_fails`` (failing no other filter) and ``shapley``, its filter's
    ``removed`` over all orders.  Each of ``measures``, a condition on the documents, adds a count of those removed.
    """
    spark = failures.sparkSession
    counts = failures.groupBy(*groups, "failed").agg(
        F.sum("rows").alias("docs"), *[F.sum(F.when(holds, F.col("rows")).otherwise(0)).alias(name) for name, holds in measures.items()]
    )
    steps = []
    for order in permutations(range(len(letters))):
        earlier = 0
        for step, bit in enumerate(order, 1):
            for failed in range(1 << len(letters)):
                fails = bool(failed >> bit & 1)
                steps.append((failed, "".join(letters[i] for i in order), step, fails, bool(failed & earlier), failed == 1 << bit))
            earlier |= 1 << bit
    outcomes = spark.createDataFrame(steps, "failed int, filter_order string, step int, fails boolean, gone boolean, only boolean")
    removed = F.col("fails") & ~F.col("gone")

    def total(condition: Column, of: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    every_order = Window.partitionBy(*groups, F.substr("filter_order", F.col("step"), F.lit(1)))
    return (
        counts.join(F.broadcast(outcomes), "failed")
        .groupBy(*groups, "filter_order", "step")
        .agg(
            total(~F.col("fails") & ~F.col("gone")).alias("kept"),
            total(removed).alias("removed"),
            total(F.col("fails") & F.col("gone")).alias("redundant"),
            total(F.col("only")).alias("unique_fails"),
            *[total(removed, name).alias(name) for name in measures],
        )
        .withColumn("shapley", F.sum("removed").over(every_order))
    )
