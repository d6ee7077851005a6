"""Connected components of a link table, for clusters that grow through chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herbarium.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: columns ``node``, ``component``.

    Alternates two steps that re-attach neighbours to the smallest one seen (larger
    neighbours first, then smaller ones) until each node hangs directly below its
    minimum.  The rounds grow with the logarithm of the longest chain, the links stay
    distributed, and each round is written to the shared checkpoint folder.
    """
    edges = materialize(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a > b").distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        larger = materialize(larger.where("node > other").distinct())
        lowest = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(lowest, "node").where("other > low").select(F.col("other").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct())
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
