"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clinspark.llm.common import materialise


def _beside_least(edges: DataFrame, parts: int = 64) -> DataFrame:
    """``edges`` with ``least``, the smallest ``other`` of their node.

    The links of a node are spread over up to ``parts`` join keys, as one node may have a large share of all.
    """
    spread = edges.withColumn("part", F.pmod("other", F.lit(parts)))
    least = (spread.groupBy("node", "part").agg(F.min("other").alias("least"))
             .groupBy("node").agg(F.min("least").alias("least"), F.collect_list("part").alias("part"))
             .select("node", "least", F.explode("part").alias("part")))
    return spread.join(least, ["node", "part"]).drop("part")


def _towards_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("node", "other").unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_beside_least(both).where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    # The smallest itself is linked from the node.
    moved = F.when(F.col("other") > F.col("least"), F.col("other")).otherwise(F.col("node"))
    return _beside_least(edges).select(moved.alias("node"), F.col("least").alias("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two bigint columns, ``node`` and ``other``; direction, repeats and
    loops do not matter. Returns ``node`` and ``component`` for all nodes but the
    smallest of each component. An empty table gives an empty result. Every round
    is written to the shared checkpoint folder, and only its row count and
    checksum reach the driver; the number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = materialise(edges.where("node != other")
                        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("other").alias("component"))
        seen, edges = state, materialise(_towards_least(_towards_smaller_neighbours(edges)))
