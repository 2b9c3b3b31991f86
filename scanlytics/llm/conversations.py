"""Logged conversations without the snapshots that longer ones contain, rendered as text.

Chat logs often store a conversation again after every turn.  Each turn is hashed
together with its place, role and text, and the running combination of these hashes
stands for the conversation up to that turn.  A conversation whose last hash is
another one's hash before its end is the beginning of that other one, and goes.  Only
hashes are shuffled for this: the running hashes are reduced to distinct ones in each
task first, so a first turn that a third of all conversations share stays one row per
task.  Texts are read again for the conversations that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlytics.llm.staging import stored

TURN_FORMAT = "<|{role}|>\n{text}\n"
END_MARK = "<|end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, kept, kept_id`` for every conversation of ``turns`` (``conv_id, turn, role, text``).

    Turns follow each other by ``turn``, then role and text; a row repeated in full
    is one turn.  Null roles and texts count as empty.  Conversations with the same
    turns keep the one with the smallest conv_id, which ``kept_id`` names; for the
    beginning of longer ones it is the smallest conv_id of those that contain it and
    are kept.  Rows without a conv_id belong to no conversation.
    """
    turns = _clean(turns).select("conv_id", "turn", "role", F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.length("text").alias("n"))
    turns = turns.distinct()
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b", "n")
    placed = turns.withColumn("place", F.row_number().over(so_far))
    content = ["place", "role", "a", "b", "n"]
    running = placed.select(
        "conv_id",
        "place",
        F.bit_xor(F.xxhash64(*content)).over(so_far).alias("x"),
        F.bit_xor(F.xxhash64(F.lit("second"), *content)).over(so_far).alias("y"),
        F.lead("place").over(so_far).isNull().alias("ends"),
    )
    running = stored(running, "running-turn-hashes")
    key = ["place", "x", "y"]
    whole = running.where("ends").select("conv_id", *key)
    same = whole.groupBy(*key).agg(F.min("conv_id").alias("first_id"))
    longer = running.where("not ends").groupBy(*key).agg(F.lit(True).alias("continues")).select(*key, "continues")
    tops = same.join(longer, key, "left").select(*key, "first_id", F.col("continues").isNull().alias("top"))
    # Only what a kept conversation begins with can name the one that stays.
    kept = tops.where("top").select(F.col("first_id").alias("conv_id"))
    containing = running.where("not ends").join(kept, "conv_id", "left_semi").groupBy(*key).agg(F.min("conv_id").alias("longer_id"))
    named = tops.join(containing, key, "left").select(*key, "top", F.when(F.col("top"), F.col("first_id")).otherwise(F.col("longer_id")).alias("kept_id"))
    return whole.join(named, key).select(
        "conv_id",
        F.col("place").cast("long").alias("n_turns"),
        (F.col("top") & (F.col("conv_id") == F.col("kept_id"))).alias("kept"),
        "kept_id",
    )


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` of the conversations that are kept, in the format of ``TURN_FORMAT``.

    A conversation's text is one value, so its turns meet in one task.
    """
    kept = maximal_conversations(turns).where("kept").select("conv_id")
    own = _clean(turns).join(kept, "conv_id", "left_semi").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", F.xxhash64("text").alias("a"), "text")))
    return own.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat(F.array_join(F.transform("turns", _rendered), ""), F.lit(END_MARK)).alias("text"),
    )


def _clean(turns: DataFrame) -> DataFrame:
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _rendered(turn: Column) -> Column:
    start, middle, end = TURN_FORMAT.replace("{text}", "{role}").split("{role}")
    return F.concat(F.lit(start), turn["role"], F.lit(middle), turn["text"], F.lit(end))
