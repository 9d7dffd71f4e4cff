"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links`` (columns a, b) connects to another one.

    Nodes of one component, and no others, share a root, which is one of them. In each
    round every node joins the one of itself and its neighbours that comes first in a
    random order, and the links between joined nodes disappear. That leaves a constant
    fraction of the nodes whatever the shape, so long chains take few rounds, and every
    round is an aggregation and two joins over fewer rows than the one before. NULL
    ends and links of a node to itself are ignored.
    """
    real = links.where("a <> b")
    links = cut_lineage(real.select("a", "b").union(real.select("b", "a")).distinct(), "links")
    joined: list[DataFrame] = []
    while not links.isEmpty():
        place = lambda node: F.struct(F.xxhash64(F.lit(len(joined)), node).alias("place"), F.col(node).alias("node"))
        first = links.groupBy("a").agg(F.min(place("b")).alias("first"))
        joined.append(cut_lineage(first.select(
            F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("root")), "joined-nodes"))
        a, b = (joined[-1].select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab")
        links = cut_lineage(links.join(a, "a").join(b, "b").where("root_a <> root_b").select(
            F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return reduce(_followed, reversed(joined))


def _followed(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """The nodes of ``earlier`` with the roots that their own roots joined later, if any."""
    later = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
    return earlier.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
