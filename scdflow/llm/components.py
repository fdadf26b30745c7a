"""Connected components of a graph given as a table of edges.

Edges are rewired towards the smallest neighbour until nothing changes.  Each
round is a grouped minimum and a join, so no node's neighbours are gathered
anywhere; the caller's process sees only a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.llm.working_tables import written


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Hang every node and all its neighbours on the smallest of them."""
    pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    hung = F.explode(F.array("a", "b")).alias("a")
    return pairs.join(least, "a").select(hung, F.col("m").alias("b")).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: the root is the smallest node of its component.

    Nodes are non-null longs; loops, repeated and reversed edges are allowed.
    No edges give no rows.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "component-edges")
    before = _checksum(edges)
    while before[0]:
        edges = written(_to_smallest(edges), "component-edges")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
