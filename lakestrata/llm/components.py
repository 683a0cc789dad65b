"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return (
        both.where("b > a")
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _own_smallest(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them.

    Edges run from the larger node ``a`` to the smaller node ``b``.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a``, ``b``) with the smallest
    node they reach.

    Returns ``node`` and ``component`` for every node that has an edge to
    another one; there is none for an empty table.  Edges are rewired toward
    the smallest neighbour until every component is a star.  The number of
    rounds grows with the logarithm of the longest chain, no round gathers a
    node's neighbours in one place, and each is stored before the next.
    """
    edges = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        edges = stored(_own_smallest(_toward_smallest(edges)))
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            roots = edges.select("b", F.col("b").alias("component")).distinct()
            return edges.unionByName(roots.toDF("a", "b")).toDF("node", "component")
        before = state
