"""Connected components of a large graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); the root is the smallest node.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest node it knows. Both steps keep the components and shorten the
    paths, until every component is a star around its root. A node with many
    neighbours is met by aggregation and joins only, never as one group.
    """
    edges = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _summary(edges)
    while state[0]:
        edges = staged(_small_star(_large_star(edges)), "links")
        previous, state = state, _summary(edges)
        if state == previous:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _summary(edges: DataFrame) -> tuple:
    """Equal for two sets of edges only if the sets are equal (but for hash collisions)."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                    F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    # An edge is stored as (larger a, smaller b), so b's neighbours a are its larger ones,
    # and a node's smallest neighbour is found among the b of its edges.
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
    joined = edges.join(least, edges["b"] == least["node"], "left")
    return joined.select("a", F.coalesce("m", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
    joined = edges.join(least, edges["a"] == least["node"])
    return joined.select(F.explode(F.array(
        F.struct(F.col("a"), F.col("m").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*") \
        .where("a <> b").distinct()
