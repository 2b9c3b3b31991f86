"""Near-duplicate documents by a chosen-path similarity join over shingle sets.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (2018).  Documents with equal sets are one class from the
start.  Every class gets a signature of minwise tokens.  In each of several
independent trees, the classes of a node that is too large branch by the minwise
token at one or two randomly chosen positions, so similar sets tend to follow the
same path.  Small nodes are compared exhaustively.  A node whose members are too
much alike to be split any further is compared exhaustively too, as pairs of
blocks that different tasks handle.

Within a node, the comparison first keeps spanning forests of the strongest similarities
instead of all pairs, so a family of copies gives a linear number of candidates: two
disjoint forests in a small node, one in each pair of blocks, as these overlap.  Each
candidate is then confirmed on the full shingle sets.  Where members of a node may be
similar, were no candidates and are still not connected by confirmed links, their full
sets are compared with each other, so no possible link between two families stays
untested.  Families are the connected components of all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlytics.llm.lookup import rows_named
from scanlytics.llm.staging import stored
from scanlytics.llm.words import mixed, shingle_sets, word_hashes
from scanlytics.operators.graphs import linked_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TREES = 10
LEAF_SIZE = 256
DENSE_SIZE = 2048
DENSE_SHINGLES = 1 << 21

_POSITIONS = 64
_SEEDS = np.random.default_rng(11).integers(0, 2**32, (2, _POSITIONS), dtype=np.uint32) | np.uint32(1)
# A pair at 80 % agrees in 51 of 64 positions on average; fewer than 36 has a probability below 1 in 20,000.
_CANDIDATE_AGREES = 36
_SECOND_BRANCH = 0.25  # 1.25 branches on average make up for the paths that 80 % similar sets lose at a level


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    trees: int = TREES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked when their shingle sets share at least
    ``min_percent`` percent of their union; ``component_id`` is the smallest
    doc_id reachable over links, and only that document is kept.  Null or blank
    texts have no shingles and no links.  Rows that repeat a doc_id are one
    document with several texts.  A row without a doc_id is kept and has no
    component.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        docs.mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            f"doc_id {id_type}, n_shingles long, set_a long, set_b long, signature binary",
        ),
        "signatures",
    )
    sets = ["n_shingles", "set_a", "set_b"]
    linkable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    first = linkable.groupBy(*sets).agg(F.min("doc_id").alias("class"))
    classes = stored(
        linkable.join(first, sets).where(F.col("doc_id") == F.col("class")).select("class", *sets, "signature").dropDuplicates(["class", *sets]),
        "classes",
    )
    found = _candidates(classes, trees, leaf_size)
    pairs = found.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    full_sets, links = _confirmed(docs, pairs, shingle_words, min_percent)
    ids = classes.select(F.col("class").alias("id"))
    families = linked_components(ids, links)
    untested = found.where("b is null").select("node", F.col("a").alias("class"))
    missed = _missed_links(untested, families, full_sets, min_percent)
    if missed.limit(1).count():
        families = linked_components(ids, families.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(missed))
    members = signed.drop("signature").join(first, sets, "left").join(families, F.col("class") == F.col("id"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return members.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
            shingles, first = shingle_sets(*word_hashes(part["text"]), width)
            sizes = np.diff(first)
            filled = np.flatnonzero(sizes)
            marks = np.zeros((2, len(part)), np.uint64)
            minima = np.zeros((len(part), _POSITIONS), np.uint32)
            if len(filled):
                marks[0, filled] = np.add.reduceat(shingles, first[filled])
                marks[1, filled] = np.bitwise_xor.reduceat(mixed(shingles), first[filled])
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for i in range(_POSITIONS):
                    # the product's low bits are weak, so the high ones are turned in before the minimum
                    product = short * _SEEDS[0, i] + _SEEDS[1, i]
                    minima[filled, i] = np.minimum.reduceat((product ^ (product >> np.uint32(15))) * _SEEDS[1, i], first[filled])
            signatures = pa.array([row.tobytes() for row in minima], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)), signatures],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last byte of every minwise token, which is enough to compare by."""
    for batch in batches:
        if len(batch):
            short = [row.tobytes() for row in _matrix(batch["signature"], np.uint32).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["class"], pa.array(short, pa.binary())], ["class", "sketch"])


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's one or two child nodes.  The node alone decides on the positions, so members that agree stay together."""
    for batch in batches:
        if not len(batch):
            continue
        node = batch["node"].to_numpy().view(np.uint64)
        minima = _matrix(batch["signature"], np.uint32)
        out_node, out_row = [], []
        for turn in (1, 2):
            chance = mixed(node + np.uint64(turn))
            rows = np.arange(len(node)) if turn == 1 else np.flatnonzero((chance >> np.uint64(11)) < _SECOND_BRANCH * 2**53)
            position = (mixed(chance[rows]) % np.uint64(_POSITIONS)).astype(np.int64)
            token = minima[rows, position].astype(np.uint64) + position.astype(np.uint64) * np.uint64(2**32)
            out_node.append(mixed(mixed(token) ^ node[rows]))
            out_row.append(rows)
        rows = np.concatenate(out_row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(out_node).view(np.int64)), batch["class"].take(pa.array(rows)), batch["above"].take(pa.array(rows))],
            ["node", "class", "above"],
        )


def _candidates(classes: DataFrame, trees: int, leaf_size: int) -> DataFrame:
    """Pairs ``a, b`` of classes that some node holds together and whose signatures mostly agree.

    Rows without ``b`` name the classes that have further such pairs; only those with the same ``node`` can be pairs.
    """
    id_type = classes.schema["class"].dataType.simpleString()
    signatures = classes.select("class", "signature")
    sketches = stored(signatures.mapInArrow(_sketches, f"class {id_type}, sketch binary"), "sketches")
    total = classes.count()
    seeds = F.array(*[F.lit(int(x)) for x in mixed(np.arange(1, trees + 1, dtype=np.uint64)).view(np.int64)])
    growing = signatures.select(F.explode(seeds).alias("node"), "class", F.lit(total).cast("long").alias("above"), "signature")
    leaves = None
    while True:
        nodes = stored(growing.mapInArrow(_branches, f"node long, class {id_type}, above long"), "nodes")
        sized = nodes.join(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "node")
        splits = (F.col("size") > leaf_size) & (F.col("size") * 2 <= F.col("above"))
        found = sized.where(~splits).select("node", "class", "size")
        leaves = found if leaves is None else leaves.unionByName(found)
        larger = sized.where(splits)
        if larger.isEmpty():
            break
        growing = larger.select("node", "class", F.col("size").alias("above")).join(signatures, "class")
    # Nodes of all levels are compared together, in one pass.
    blocks = F.when(F.col("size") <= DENSE_SIZE, 1).otherwise(F.ceil(F.col("size") * 2 / DENSE_SIZE)).cast("int")
    return stored(
        _in_blocks(leaves.withColumn("blocks", blocks))
        .join(sketches, "class")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(lambda batches: _by_node(batches, _compared), f"node long, a {id_type}, b {id_type}"),
        "candidates",
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """``class, node`` with a node of its own for each pair of the ``blocks`` that a node's members are dealt into."""
    other = F.explode(F.expr("if(blocks = 1, array(0), array_except(sequence(0, blocks - 1), array(own)))"))
    return (
        members.withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
        .select("class", "node", "own", other.alias("other"))
        .select("class", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"))
    )


def _by_node(batches: Iterator[pa.RecordBatch], compare: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Compares the members of each node; rows arrive sorted by node."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not len(table):
            continue
        node = table["node"].to_numpy()
        last = int(np.searchsorted(node == node[-1], True))
        yield from compare(table.slice(0, last))
        held = table.slice(last).combine_chunks().to_batches()[0]
    if held is not None:
        yield from compare(pa.Table.from_batches([held]))


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(table) < 2:
        return
    node = table["node"].to_numpy()
    minima = _matrix(table["sketch"].combine_chunks(), np.uint8)
    a, b, groups = [], [], []
    for at, to in _ranges(node):
        if to - at > 1:
            pairs, others, trees = _strongest(minima[at:to])
            a += [at + x for x, _ in pairs] + (at + others).tolist()
            b += [at + y for _, y in pairs] + [None] * len(others)
            groups += [0] * len(pairs) + mixed(node[at : at + 1].view(np.uint64) + mixed(trees.astype(np.uint64) + np.uint64(1))).view(np.int64).tolist()
    ids = table["class"].combine_chunks()
    yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), ids.take(pa.array(a, pa.int64())), ids.take(pa.array(b, pa.int64()))], ["node", "a", "b"])


def _ranges(node: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where the rows of each node begin and end."""
    starts = np.append(np.flatnonzero(np.append(True, node[1:] != node[:-1])), len(node)).tolist()
    return zip(starts[:-1], starts[1:], strict=True)


def _strongest(minima: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Pairs of disjoint maximum spanning forests over members that may be similar enough.

    Also returns the members that have further such pairs, and the tree of the first
    forest that each is in; members of different trees are never such a pair.
    """
    agrees = np.zeros((len(minima), len(minima)), np.uint8)
    for column in np.ascontiguousarray(minima.T):
        agrees += column[:, None] == column
    np.fill_diagonal(agrees, 0)
    agrees[agrees < _CANDIDATE_AGREES] = 0
    linked = np.flatnonzero(agrees.any(axis=1))
    if not len(linked):
        return [], linked, linked
    agrees = agrees[np.ix_(linked, linked)]
    pairs, trees = [], np.zeros(len(linked), np.int64)
    for forest in range(2 if len(minima) <= LEAF_SIZE else 1):
        best, parent, out = agrees[0].copy(), np.zeros(len(linked), np.int64), np.zeros(len(linked), bool)
        out[0] = True
        for _ in range(len(linked) - 1):
            to = int(np.argmax(np.where(out, 0, best)))
            if out[to] or not best[to]:  # the rest belongs to other trees of the forest
                to = int(np.argmin(out))
                if forest == 0:
                    trees[to] = to
            else:
                pairs.append((int(parent[to]), to))
                if forest == 0:
                    trees[to] = trees[parent[to]]
            out[to] = True
            closer = agrees[to] > best
            parent[closer] = to
            best = np.maximum(best, agrees[to])
        for x, y in pairs:
            agrees[x, y] = agrees[y, x] = 0
        if not agrees.any():
            break
    others = np.flatnonzero(agrees.any(axis=1))
    return [(int(linked[x]), int(linked[y])) for x, y in pairs], linked[others], trees[others]


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, min_percent: int) -> tuple[DataFrame, DataFrame]:
    """The full shingle sets of all documents in ``pairs``, and the pairs whose sets are similar enough."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(
        rows_named(docs, "doc_id", wanted).mapInArrow(lambda batches: _full_sets(batches, width), f"id {id_type}, shingles binary"),
        "sets",
    )
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b")
    similar = both.mapInArrow(lambda batches: _similar(batches, min_percent), f"a {id_type}, b {id_type}")
    return sets, stored(similar, "links", batch_rows=500)


def _missed_links(untested: DataFrame, families: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links ``a, b`` between members of one node (``node, class``) that are in different families so far.

    They connect all members of the node that similar sets connect.  A node with more
    than ``DENSE_SHINGLES`` shingles is compared as pairs of blocks.
    """
    id_type = sets.schema["id"].dataType.simpleString()
    sizes = sets.groupBy("id").agg(F.sum(F.length("shingles") / 8).alias("shingles"))
    known = families.join(sizes, "id").withColumnRenamed("id", "class")
    members = stored(untested.distinct().join(known, "class"), "untested")
    blocks = F.when(F.col("total") <= DENSE_SHINGLES, 1).otherwise(F.ceil(F.col("total") * 2 / DENSE_SHINGLES)).cast("int")
    split = (
        members.groupBy("node")
        .agg(F.min("component").alias("least"), F.max("component").alias("greatest"), F.sum("shingles").alias("total"))
        .where("least != greatest")
        .select("node", blocks.alias("blocks"))
    )
    compared = (
        _in_blocks(members.join(split, "node"))
        .join(families.withColumnRenamed("id", "class"), "class")
        .join(sets.withColumnRenamed("id", "class"), "class")
        .select("node", "class", "component", "shingles")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return stored(
        compared.mapInArrow(lambda batches: _by_node(batches, lambda table: _connected(table, min_percent)), f"a {id_type}, b {id_type}"),
        "missed-links",
        batch_rows=500,
    )


def _connected(table: pa.Table, min_percent: int) -> Iterator[pa.RecordBatch]:
    if len(table) < 2:
        return
    ids, shingles = table["class"].combine_chunks(), table["shingles"].combine_chunks()
    components = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    a, b = [], []
    for at, to in _ranges(table["node"].to_numpy()):
        label = components[at:to]
        if (label != label[0]).any():
            for x, y in _connecting(label, [np.frombuffer(v.as_buffer(), np.uint64) for v in shingles[at:to]], min_percent):
                a.append(at + x)
                b.append(at + y)
    yield pa.RecordBatch.from_arrays([ids.take(pa.array(a, pa.int64())), ids.take(pa.array(b, pa.int64()))], ["a", "b"])


def _connecting(label: np.ndarray, sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all labels which similar sets connect.

    Every set outside the most frequent label is compared with all after it; the sets of that label come last.
    """
    largest = np.bincount(label).argmax()
    order = np.argsort(label == largest, kind="stable")
    label, sizes = label[order], np.array([len(sets[i]) for i in order])
    first = np.concatenate([[0], np.cumsum(sizes)])
    values, shingle = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    own, pairs = np.zeros(len(values), np.int32), []
    for x in range(min(int((label != largest).sum()), len(label) - 1)):
        if (label[x + 1 :] == label[x]).all():
            continue
        mine = shingle[first[x] : first[x + 1]]
        own[mine] = 1
        common = np.add.reduceat(own[shingle[first[x + 1] :]], first[x + 1 : -1] - first[x + 1])
        own[mine] = 0
        for y in (x + 1 + np.flatnonzero(100 * common.astype(np.int64) >= min_percent * (sizes[x] + sizes[x + 1 :] - common))).tolist():
            if label[y] != label[x]:
                label[label == label[y]] = label[x]
                pairs.append((int(order[x]), int(order[y])))
    return pairs


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
            shingles, first = shingle_sets(*word_hashes(part["text"]), width)
            sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= min_percent * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
