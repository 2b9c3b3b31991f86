"""Exact duplicate documents, found in compressed radix (Patricia) tries.

Two texts are equal when they are identical after deleting white space.  Each task
first inserts its own texts into a trie, whose terminal nodes tell a copy from a
first occurrence.  Only first occurrences carry their text on, so a text that a
third of all documents share crosses the network once per task.  These texts are
then dealt out by length and content hash, and each owning task inserts all of its texts into
one trie, comparing full byte strings, never just hashes.  Texts come in the order of their
row numbers, so a terminal node holds the smallest number of all equal texts.

Memory is bounded on both sides.  The first tries drop their largest subtree when
they pass ``TRIE_BYTES``; a later copy of a dropped text merely counts as a first
occurrence again, which the owners put right.  Owners write their largest subtree out instead, with
all later texts that belong in it, and another round deals these out anew.  As the number of
tasks follows the size of the texts, that is rare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlytics.llm.staging import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TRIE_BYTES = 1 << 26
# What one owning task gets on average, so that its trie seldom has to be written out.
TASK_CHARACTERS = 1 << 24

_WRITTEN_OUT = object()


class PatriciaTrie:
    """Maps byte strings to values; strings share the edges of their common beginnings."""

    def __init__(self):
        self.root: dict = {}
        self.size = 0

    def setdefault(self, key: bytes, value):
        """The value held for ``key``, which is ``value`` if the key is new; None if its subtree is written out."""
        edges, at = self.root, 0
        while True:
            # an edge is [label, value at its end or None, further edges by their first byte]
            first = key[at] if at < len(key) else -1
            edge = edges.get(first)
            if edge is _WRITTEN_OUT:
                return None
            if edge is None:
                edges[first] = [key[at:], value, {}]
                self.size += len(key) - at + 100
                return value
            label = edge[0]
            if not key.startswith(label, at):
                shared = _shared_length(label, key, at)
                rest = [label[shared:], edge[1], edge[2]]
                edge[0], edge[1], edge[2] = label[:shared], None, {label[shared]: rest}
                self.size += 100
            at += len(edge[0])
            if at == len(key):
                if edge[1] is None:
                    edge[1] = value
                return edge[1]
            edges = edge[2]

    def drop_largest_subtree(self) -> None:
        sizes = {first: _subtree_size(edge) for first, edge in self.root.items()}
        largest = max(sizes, key=sizes.get)
        del self.root[largest]
        self.size -= sizes[largest]


    def write_out_largest_subtree(self) -> list[tuple[bytes, object]]:
        """Takes the largest subtree below the first fork out of memory and returns its keys and values."""
        edges, prefix = self.root, b""
        while len(edges) == 1 and (only := next(iter(edges.values()))) is not _WRITTEN_OUT:
            edges, prefix = only[2], prefix + only[0]
        sizes = {first: _subtree_size(edge) for first, edge in edges.items() if edge is not _WRITTEN_OUT}
        if not sizes:
            return []
        largest = max(sizes, key=sizes.get)
        found, open_edges = [], [(prefix, edges[largest])]
        while open_edges:
            before, (label, value, further) = open_edges.pop()
            if value is not None:
                found.append((before + label, value))
            open_edges.extend((before + label, edge) for edge in further.values() if edge is not _WRITTEN_OUT)
        edges[largest] = _WRITTEN_OUT
        self.size -= sizes[largest]
        return found


def _shared_length(label: bytes, key: bytes, at: int) -> int:
    low, high = 1, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _subtree_size(edge: list) -> int:
    total, open_edges = 0, [edge]
    while open_edges:
        label, _, further = open_edges.pop()
        total += len(label) + 100
        open_edges.extend(below for below in further.values() if below is not _WRITTEN_OUT)
    return total


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``row, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text`` and any other columns).

    ``row`` holds the document's own columns.  Of equal texts the row with the
    most characters stays, then that with the smallest doc_id (one without a
    doc_id last), then any one of rows repeated in full.  Null counts as empty.
    ``text_sha256`` is the digest of the text without white space.
    """
    columns = T.StructType(
        [
            T.StructField("row", docs.schema),
            T.StructField("number", T.LongType()),
            T.StructField("local", T.LongType()),
            T.StructField("characters", T.LongType()),
            T.StructField("text_sha256", T.StringType()),
        ]
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("number"))
    rows = stored(rows.mapInArrow(_first_occurrences, columns), "texts")

    text = F.coalesce(F.translate("row.text", WHITE_SPACE.decode(), ""), F.lit("")).cast("binary")
    firsts = rows.where("number = local").select("local", F.lit(None).cast("long").alias("owner"), text.alias("text"))
    owners = _owned(firsts, rows.agg(F.sum("characters")).first()[0] or 0)

    doc_id = F.col("row.doc_id")
    rank = F.struct((-F.col("characters")).alias("longest"), doc_id.isNull().alias("nameless"), doc_id.alias("doc_id"), "number")
    local = rows.groupBy("local").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("size"))
    groups = owners.join(local, "local").groupBy("owner").agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
    decided = owners.join(groups, "owner").select("local", "best", "group_size")
    return rows.join(decided, "local").select(
        "row",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("number") == F.col("best.number")).alias("kept"),
        "text_sha256",
    )


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each row the number of the first row with an equal text that this task still remembers."""
    trie = PatriciaTrie()
    for batch in batches:
        local, characters, digests = [], [], []
        for text, number in zip(batch["row"].field("text"), batch["number"].to_pylist(), strict=True):
            text = text.as_py() or ""
            key = text.encode().translate(None, WHITE_SPACE)
            first = trie.setdefault(key, (number, hashlib.sha256(key).hexdigest()))
            while trie.size > TRIE_BYTES:
                trie.drop_largest_subtree()
            local.append(first[0])
            characters.append(len(text))
            digests.append(first[1])
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["number"], pa.array(local, pa.int64()), pa.array(characters, pa.int64()), pa.array(digests, pa.string())],
            ["row", "number", "local", "characters", "text_sha256"],
        )


def _owned(texts: DataFrame, characters: int) -> DataFrame:
    """``local, owner``: for each of ``texts`` (``local, owner, text``) the smallest ``local`` with an equal one."""
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), characters // TASK_CHARACTERS)
    found, turn = None, 0
    while True:
        dealt = texts.repartition(tasks, F.length("text"), F.xxhash64("text", F.lit(turn))).sortWithinPartitions("local")
        done = stored(dealt.mapInArrow(_owners, "local long, owner long, text binary"), "owners")
        owned = done.where("text is null").select("local", "owner")
        found = found.unionByName(owned) if found else owned
        texts, turn = done.where("text is not null"), turn + 1
        if texts.isEmpty():
            return found


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's owner, and with their text the rows that another round has to look at.

    Of the latter, those with an owner stand for a subtree that was written out, and have been returned before.
    """
    trie = PatriciaTrie()
    for batch in batches:
        done, left = [], []
        for local, owner, text in zip(*(batch[c] for c in ("local", "owner", "text")), strict=True):
            number, content = local.as_py(), text.as_py()
            first = trie.setdefault(content, number)
            if first is None:
                left.append((number, owner.as_py(), content))
            elif not owner.is_valid:
                done.append((number, first, None))
            while trie.size > TRIE_BYTES and (subtree := trie.write_out_largest_subtree()):
                left += [(value, value, key) for key, value in subtree]
        if rows := done + left:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _OWNER_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["local", "owner", "text"])


_OWNER_TYPES = (pa.int64(), pa.int64(), pa.binary())
