"""Connected components of entities linked directly or through shared keys.

Entities (assets, sites, records) that share a key are never paired with each
other: every key links its entities to the smallest of them, so a key shared by
a third of all entities is one map-side combined ``min`` and a linear number of
links.

Components then come from alternating two steps over the links (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  The large step links
every larger neighbour of an entity to its smallest neighbour, the small step
does the same for the smaller neighbours.  Both keep the components, and the
links shrink to one star per component within a number of rounds that grows
with the logarithm of the component's size, whatever the order of ids along a
chain.  The loop ends when only stars are left; there is no cap on rounds.

Each round's links are stored in the shared checkpoint folder, so plans do not
grow and a lost executor never forces recomputing earlier rounds.  An
entity with very many links is a skewed join key that adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlytics.session import run_folder


def connected_components(entities: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest entity id of each entity's component.

    ``entities`` has column ``id``; ``memberships`` has ``id`` and ``key``.
    Returns ``id, component``.  An entity without keys is its own component.
    """
    links = memberships.select("id", "key")
    smallest = links.groupBy("key").agg(F.min("id").alias("_smallest"))
    edges = links.join(smallest, "key").select(F.col("id").alias("a"), F.col("_smallest").alias("b"))
    return linked_components(entities, edges)


def linked_components(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """As ``connected_components``, from pairs ``a, b`` of linked entities in either order."""
    links = _stored(_downward(edges.where(F.col("a") != F.col("b"))))
    while not _only_stars(links):
        links = _stored(_small_step(_large_step(links)))
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("_star"))
    return (
        entities.select("id")
        .distinct()
        .join(stars, "id", "left")
        .select("id", F.coalesce("_star", "id").alias("component"))
    )


def _stored(links: DataFrame) -> DataFrame:
    path = run_folder(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller one ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every entity that has a smaller neighbour has no other one."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("id"), F.lit(0).alias("up")))
    return ends.groupBy("id").agg(F.max("up").alias("up"), F.count(F.lit(1)).alias("n")).where("up = 1 and n > 1").isEmpty()


def _large_step(links: DataFrame) -> DataFrame:
    smallest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("_m"))
    return links.join(smallest, "b", "left").select("a", F.coalesce("_m", "b").alias("b"))


def _small_step(links: DataFrame) -> DataFrame:
    down = links.distinct()
    smallest = down.groupBy("a").agg(F.min("b").alias("_m"))
    moved = down.join(smallest, "a").where(F.col("b") != F.col("_m")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("_m").alias("b"))).distinct()


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Adds ``size``: the number of entities in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
