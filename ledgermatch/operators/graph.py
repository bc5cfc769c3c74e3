"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
``groupBy`` of the edges plus a join, and the number of rounds grows with the
logarithm of the component size, not with its diameter, so a long chain of
retries converges quickly.  Each round's edges are checkpointed to the shared
folder, which cuts the lineage and makes every round restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgermatch.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
    return (sym.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("_m").alias("v")).where(F.col("u") != F.col("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("_m"))
    to_min = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    self_link = low.select(F.col("u"), F.col("_m").alias("v"))
    # Neither star makes more rows than it gets edges and nodes, so repeats are dropped once, here.
    return to_min.unionByName(self_link).where(F.col("u") != F.col("v")).distinct()


def _digest(edges: DataFrame) -> Row:
    """Number of edges and 128 bits that depend on all of them but not on their order."""
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u", F.lit(1)))).first()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the smallest
    node of its connected set.  Rounds run until the edge set stops changing."""
    current = materialize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                          .where(F.col("u") != F.col("v")).distinct())
    before, after = None, _digest(current)
    while after != before:
        current = materialize(_small_star(_large_star(current)))
        before, after = after, _digest(current)
    # After convergence every edge joins a node to its component's smallest node.
    links = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    roots = links.select(F.col("component").alias("node"), F.col("component"))
    return links.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
