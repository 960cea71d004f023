"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.tables import written


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest number among the node and its others."""
    least = neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    # Dealing the few columns out anew lets Spark split a node with very many neighbours in the join.
    return neighbours.join(least.hint("rebalance"), "node")


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of links (``a``, ``b``) with the smallest node they reach.

    Returns ``node`` and ``component`` for every node whose label is not its
    own number.  Each round links every node to the smallest one near it, first
    from its larger neighbours, then from its smaller ones, until nothing
    changes; the rounds grow with the logarithm of the longest chain.  Null
    ends and links of a node to itself have no effect.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                    .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_to_smallest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        smaller = _to_smallest(larger)
        edges = written(smaller.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
                        .union(smaller.select("node", F.col("smallest").alias("other")))
                        .where("node <> other").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now
