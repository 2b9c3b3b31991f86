"""Documents that hold benchmark questions, also with other numbers, names and units.

Texts become templates: every number, every capitalised word inside a sentence and
every unit of measure is a typed slot.  Windows of template words are hashed and joined
with those of the benchmark, and so are windows of the plain words, which find verbatim copies
that are mostly slots or are written in other capitals.  Windows of a document and an item that match at
the same distance form one alignment.  The slots of template windows must be filled consistently: a value of the
item always has the same counterpart in the document, as when a question is asked again with new figures.
Where that changes, the alignment is cut, and each part is judged alone.

Everything is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlytics.llm.staging import stored

WINDOW_WORDS = 8
SHORT_WINDOW_WORDS = 4
MIN_LITERAL_WORDS = 5
MIN_WINDOWS = 5
BROADCAST_ROWS = 1_000_000

UNITS = (
    "mm cm km mg kg ml mph kmh inches feet foot yards miles mile meters metres meter metre grams kilograms pounds "
    "ounces litres liters gallons seconds minutes hours days weeks months years dollars cents euros percent degrees"
).split()

_NAME = "\u0001"
_SLOTS = {"name": 1, "number": 2, "unit": 3}


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, changed_slots`` for each document of ``docs``
    (``doc_id, text``) that holds a passage of an item of ``benchmark`` (``item_id, text``).

    A passage is ``MIN_WINDOWS`` aligned windows of one kind, or all windows of a shorter item.  Template
    windows take part if ``MIN_LITERAL_WORDS`` of their words are no slots.  An item of fewer than
    ``WINDOW_WORDS`` words is only found verbatim, through windows of ``SHORT_WINDOW_WORDS``; one of fewer than these says too
    little to be a passage.  ``first_word`` is the passage's first word in the document, ``n_words`` its length and
    ``changed_slots`` how many slots have a new value.  Of several passages of
    one item the longest is returned.  Null texts hold nothing.
    """
    return _found(docs, benchmark).drop("text_hash")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with all their columns."""
    found = _found(docs, benchmark).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_text_hash"))
    return docs.join(found, same, "left_anti")


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.col("text").isNotNull())
    items = _with_windows(benchmark.where(F.col("text").isNotNull()).select("item_id", "text"))
    items = items.select("item_id", F.col("words").alias("item_words"), "kinds")
    literal = F.size(F.filter(F.slice("item_words", F.col("item_at") + 1, WINDOW_WORDS), lambda word: _slot(word).isNull()))
    is_short = F.size("item_words") < WINDOW_WORDS
    asked = (
        items.select("item_id", "item_words", F.explode("kinds").alias("of"))
        .where((F.col("of.kind") == "short") == is_short)
        .select("item_id", "item_words", "of.kind", F.posexplode("of.windows").alias("item_at", "window"))
        .where((F.col("kind") != "template") | (literal >= MIN_LITERAL_WORDS))
        .select("item_id", "kind", "item_at", "window")
    )
    needed = asked.groupBy("item_id", "kind").agg(F.least(F.count_distinct("item_at"), F.lit(MIN_WINDOWS)).alias("needed"))
    items = items.drop("kinds")
    if asked.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        asked, needed = F.broadcast(asked), F.broadcast(needed)

    # The outer forms keep Spark from testing for empty arrays first, for which it would compute every window twice.
    windows = (
        _with_windows(docs)
        .select("doc_id", "text_hash", F.explode_outer("kinds").alias("of"))
        .select("doc_id", "text_hash", "of.kind", F.posexplode_outer("of.windows").alias("doc_at", "window"))
    )
    aligned = (
        windows.join(asked, ["kind", "window"])
        .groupBy("doc_id", "text_hash", "item_id", "kind", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("doc_at").alias("hits"))
        .join(needed, ["item_id", "kind"])
        .where(F.size("hits") >= F.col("needed"))
    )
    aligned = stored(aligned, "benchmark-alignments")
    texts = docs.join(aligned.select("text_hash").distinct(), "text_hash", "left_semi").select("text_hash", "text").dropDuplicates(["text_hash"])
    return (
        aligned.join(texts.select("text_hash", _words(F.col("text")).alias("doc_words")), "text_hash")
        .join(items, "item_id")
        .withColumn("passage", _best_passage())
        .where("passage is not null")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max("passage").alias("best"))
        .select("doc_id", "text_hash", "item_id", "best.first_word", "best.n_words", "best.changed_slots")
    )


def _best_passage() -> Column:
    """The longest consistent part of an alignment that has enough windows, or null."""
    width = F.when(F.col("kind") == "short", SHORT_WINDOW_WORDS).otherwise(WINDOW_WORDS)
    first, end = F.array_min("hits"), F.array_max("hits") + width
    pairs = F.zip_with(
        F.slice("doc_words", first + 1, end - first),
        F.slice("item_words", first - F.col("shift") + 1, end - first),
        lambda ours, theirs: F.struct(ours.alias("ours"), theirs.alias("theirs")),
    )
    placed = F.transform(pairs, lambda pair, i: F.struct((first + i).alias("at"), pair.alias("pair")))
    slots = F.filter(placed, lambda slot: _slot(slot["pair"]["ours"]) == _slot(slot["pair"]["theirs"]))

    def contradicts(slot: Column, earlier: Column) -> Column:
        return F.exists(earlier, lambda other: (other["pair"]["theirs"] == slot["pair"]["theirs"]) & (other["pair"]["ours"] != slot["pair"]["ours"]))

    cuts = F.transform(F.filter(slots, lambda slot, i: (F.col("kind") == "template") & contradicts(slot, F.slice(slots, 1, i))), lambda slot: slot["at"])
    bounds = F.concat(F.array(first), cuts, F.array(end))
    parts = F.zip_with(F.slice(bounds, 1, F.size(bounds) - 1), F.slice(bounds, 2, F.size(bounds)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def passage(part: Column) -> Column:
        own = F.filter("hits", lambda at: (at >= part["a"]) & (at + width <= part["b"]))
        changed = F.filter(
            slots, lambda slot: (slot["at"] >= F.array_min(own)) & (slot["at"] < F.array_max(own) + width) & (slot["pair"]["ours"] != slot["pair"]["theirs"])
        )
        return F.struct(
            F.size(own).alias("matched"),
            (-F.array_min(own)).alias("order"),
            F.array_min(own).alias("first_word"),
            (F.array_max(own) + width - F.array_min(own)).alias("n_words"),
            F.size(F.array_distinct(F.transform(changed, lambda slot: slot["pair"]))).alias("changed_slots"),
        )

    return F.array_max(F.filter(F.transform(parts, passage), lambda found: found["matched"] >= F.col("needed")))


def _words(text: Column) -> Column:
    """Lower-case words without punctuation; a mark stands before capitalised words inside a sentence."""
    marked = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;:]\s)(?=\p{Lu}\p{Ll})", _NAME)
    words = F.split(F.lower(marked), r"[^\p{L}\p{M}\p{N}\x01]+")
    return F.filter(words, lambda word: word != "")


def _slot(word: Column) -> Column:
    """The type of slot that a word fills, or null."""
    return (
        F.when(word.startswith(_NAME), F.lit(_SLOTS["name"]))
        .when((word >= "0") & (word < ":"), F.lit(_SLOTS["number"]))
        .when(word.isin(UNITS), F.lit(_SLOTS["unit"]))
        .cast("long")
    )


def _with_windows(texts: DataFrame) -> DataFrame:
    """Adds ``words`` and ``kinds``, the hashes of every window of words in a row as ``kind, windows``.

    'template' windows hold slots and 'plain' ones the words themselves, ``WINDOW_WORDS`` of them; 'short' ones are plain
    windows of ``SHORT_WINDOW_WORDS``.  Hashes of twice as many words come from joining neighbouring hashes.  Each step is a
    column of its own, so that Spark computes it once.
    """
    texts = texts.withColumn("words", _words(F.col("text")))
    texts = texts.withColumn("plain", F.transform("words", lambda word: F.xxhash64(F.ltrim(word, F.lit(_NAME)))))
    texts = texts.withColumn("template", F.zip_with("words", "plain", lambda word, own: F.coalesce(_slot(word), own)))
    width = 1
    while width < WINDOW_WORDS:
        for kind in ("plain", "template"):
            ahead = F.slice(kind, width + 1, F.greatest(F.size(kind), F.lit(1)))
            # what reaches past the end of the text joins a null and is cut off below
            texts = texts.withColumn(kind, F.zip_with(kind, ahead, lambda a, b: F.xxhash64(a, b)))
        width *= 2
        if width == SHORT_WINDOW_WORDS:
            texts = texts.withColumn("short", F.col("plain"))

    def whole(kind: str, width: int) -> Column:
        windows = F.slice(kind, 1, F.greatest(F.size("words") - width + 1, F.lit(0)))
        return F.struct(F.lit(kind).alias("kind"), windows.alias("windows"))

    return texts.withColumn("kinds", F.array(whole("template", WINDOW_WORDS), whole("plain", WINDOW_WORDS), whole("short", SHORT_WINDOW_WORDS)))
