"""Clustering of person-name spellings that differ by at most one character.

Links are found without comparing pairs.  Two folded forms of equal length
that differ by one substitution at position i become equal once position i
is deleted from both; forms that differ by one insertion are linked when the
shorter form is a one-character deletion of the longer one.  Grouping on
(deleted form, position, length) gives groups in which every member is
linked to every other, so a star to the group's smallest member carries the
same connectivity as all pairs; connected components then join the chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herbarium.operators.components import connected_components


def _deletions(nodes: DataFrame) -> DataFrame:
    """(node, pos, deleted) for every one-character deletion of every node."""
    pos = F.explode(F.sequence(F.lit(1), F.char_length("node"))).alias("pos")
    return (
        nodes.where(F.char_length("node") > 0)
        .select("node", pos)
        .withColumn(
            "deleted",
            F.concat(F.expr("substring(node, 1, pos - 1)"), F.expr("substring(node, pos + 1)")),
        )
    )


def one_edit_edges(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) whose transitive closure links every pair of nodes within one edit."""
    dels = _deletions(nodes)
    # Substitutions: a clique per (deleted form, position, length) -> star to its minimum.
    groups = dels.withColumn("len", F.char_length("node")).groupBy("deleted", "pos", "len").agg(
        F.min("node").alias("hub")
    )
    subst = dels.withColumn("len", F.char_length("node")).join(groups, ["deleted", "pos", "len"]).select(
        F.col("node").alias("a"), F.col("hub").alias("b")
    )
    # Insertions: a longer node is linked to a shorter node equal to one of its deletions.
    insert = dels.select("node", "deleted").distinct().join(
        nodes.select(F.col("node").alias("deleted")), "deleted"
    ).select(F.col("node").alias("a"), F.col("deleted").alias("b"))
    return subst.unionByName(insert).where(F.col("a") != F.col("b")).distinct()


def clusters_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node of the node's connected group."""
    linked = connected_components(edges, "a", "b")
    return nodes.select("node").join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
