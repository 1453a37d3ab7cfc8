"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import stored


def _kept(df: DataFrame) -> DataFrame:
    return stored(df, "components")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its
    smallest node.  Edges with a null end are ignored.

    Every round contracts the graph: each node points to its smallest neighbour,
    chains of pointers are followed by doubling their length, and the edges are
    redrawn between the roots they lead to.  At least half of the nodes of each
    unfinished component vanish per round, so that long chains take few rounds.
    Each round is stored in the shared scratch folder.
    """
    left = _kept(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna())
    nodes = _kept(left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
                    .withColumn("component", F.col("node")))
    left = left.where("a != b")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        roots = _kept(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                        .select("node", F.least("node", "near").alias("root")))
        while True:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = _kept(roots.join(above, "root").select("node", "root", "next"))
            roots = jumped.select("node", F.col("next").alias("root"))
            if jumped.where("root != next").isEmpty():
                break
        ends = [roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab"]
        nodes = _kept(nodes.join(roots, nodes["component"] == roots["node"], "left")
                        .select(nodes["node"], F.coalesce("root", "component").alias("component")))
        left = _kept(left.join(ends[0], "a").join(ends[1], "b").where("root_a != root_b")
                       .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    return nodes


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """(``node``, group_id) where nodes that share a ``via`` value are connected;
    a group is named by its smallest node."""
    pairs = edges.select(node, via).dropna().distinct()
    firsts = pairs.groupBy(via).agg(F.min(node).alias("first"))
    found = connected_components(pairs.join(firsts, via), node, "first")
    return found.select(F.col("node").alias(node), F.col("component").alias("group_id"))
