"""Taxa that are probably one, typed differently: a similarity join without comparing all pairs.

Two names within one edit share a key that can be computed from each alone.  If a character
was replaced, both leave the same text when the character at that place is cut out.  If one
was inserted, cutting it from the longer name leaves the shorter one.  Since all other names
must be equal, they belong to the key, and the few versions under a key are truly similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herbarium.functions import match_key
from herbarium.model import TAXON_NAMES
from herbarium.operators.cleaning import drop_incomplete
from herbarium.session import materialize


def _without_one() -> Column:
    return F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)"))


def _one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs (node, other), both ways, of name lists that are equal but for one edit in one name.

    ``names`` has one ``node`` for each different list: an array of texts, NULL marked.
    """
    fields = F.posexplode("node").alias("field", "name")
    blanked = F.expr("transform(node, (n, i) -> IF(i = field, '', n))")
    places = names.select("node", fields).where("name <> ''").select("node", "field", F.substring("name", 2, 2**30).alias("name"), blanked.alias("rest"))
    # Only lists that agree with another one in all other names can be one edit from it.
    shared = places.groupBy("field", "rest").agg(F.count("*").alias("n")).where("n > 1").select("field", "rest")
    places = materialize(places.join(shared, ["field", "rest"]))
    cut = places.where("name <> ''").select("*", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("at"))
    cut = cut.select("node", "field", "rest", "at", _without_one().alias("key"))

    def pairs(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        keys = ["field", "rest", "key", *on]
        return left.select(*keys, "node").join(right.select(*keys, F.col("node").alias("other")), keys).select("node", "other")

    replaced = pairs(cut, cut, "at").where("node <> other")
    longer = pairs(cut, places.withColumnRenamed("name", "key"))
    return replaced.unionByName(longer).unionByName(longer.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()


def taxon_merge_candidates(staging: DataFrame, taxon: DataFrame) -> DataFrame:
    """Every version of a taxon's names that has a similar version, with the taxon_ids of those.

    Versions are the distinct stored and completely staged rows.  They are similar when their
    eight names are equal, ignoring case and trailing spaces, or differ by one character in
    one name; a missing name equals only a missing one.  Similarity is not followed further.
    """
    columns = ["taxon_id", *TAXON_NAMES]
    stored = taxon.select(*columns, F.lit(True).alias("is_stored"))
    staged = drop_incomplete(staging).select(*columns, F.lit(False).alias("is_stored"))
    node = F.array(*[F.coalesce(F.concat(F.lit("="), match_key(c)), F.lit("")) for c in TAXON_NAMES])
    versions = materialize(
        stored.unionByName(staged).groupBy(*columns).agg(F.max("is_stored").alias("is_stored")).withColumn("node", node)
    )
    ids = versions.groupBy("node").agg(F.collect_list("taxon_id").alias("ids"))
    around = (
        _one_edit_apart(ids.select("node"))
        .join(ids.select(F.col("node").alias("other"), F.array_distinct("ids").alias("ids")), "other")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_list("ids"))).alias("near_ids"))
    )
    # Of the version's own node, the version itself does not count, but another one with its id does.
    own = F.col("taxon_id")
    again = F.size(F.filter("ids", lambda i: i == own)) > 1
    same = F.when(again, F.array_distinct("ids")).otherwise(F.array_remove("ids", own))
    similar = F.array_sort(F.array_distinct(F.concat(same, F.coalesce("near_ids", F.array().cast("array<bigint>")))))
    return (
        versions.join(ids, "node")
        .join(around, "node", "left")
        .select(*columns, "is_stored", similar.alias("similar_taxon_ids"))
        .where(F.size("similar_taxon_ids") > 0)
    )
