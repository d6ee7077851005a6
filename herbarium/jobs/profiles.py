"""Approximate profiles, review samples, name clusters and duplicate-site detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.functions import folded_name, match_key
from herbarium.jobs.staging import staging
from herbarium.model import STAGING_COLUMNS
from herbarium.operators import cleaning, sketches
from herbarium.operators.name_clusters import clusters_of, one_edit_edges
from herbarium.sources.tables import read_table

# Seed of the reproducible review sample.
SAMPLE_SEED = 20070101


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact NULL counts and sketched distinct counts of every staging column, in one pass."""
    rows = staging(spark, data_dir)
    aggs = []
    for c in STAGING_COLUMNS:
        aggs += [
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"),
            sketches.approx_distinct(F.col(c)).alias(f"d_{c}"),
        ]
    wide = rows.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"), F.col(f"d_{c}").alias("distinct_estimate"))
                for c in STAGING_COLUMNS
            ]
        )
    )
    return wide.select(per_column.alias("p")).select("p.*")


def approx_distinct_taxa_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sketched distinct taxa per site, over complete staging rows.

    Sketches merge map-side, so a site holding a large share of the rows
    costs one bounded sketch per partition before the shuffle.
    """
    rows = cleaning.drop_incomplete(staging(spark, data_dir)).where(F.col("site_id").isNotNull())
    return rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"), sketches.approx_distinct(F.col("taxon_id")).alias("taxa_estimate")
    )


def approx_top_responsibles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 collectors with the most staging rows."""
    top = sketches.top_counts(staging(spark, data_dir), match_key("gathering_responsible"), 20)
    return top.select(F.col("key").alias("match_key"), "count_estimate")


def sample_incomplete_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of about one in a hundred quarantined staging rows."""
    population = cleaning.quarantine_incomplete(staging(spark, data_dir))
    return sketches.hash_sample(population, fraction, seed)


def responsible_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responsible spellings (staging and stored) grouped into likely-one-person clusters."""
    stored = read_table(spark, data_dir, "gathering_responsible").where(F.col("name").isNotNull())
    spellings = (
        staging(spark, data_dir)
        .select(F.col("gathering_responsible").alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .unionByName(stored.select(F.col("name").alias("spelling")))
        .distinct()
        .withColumn("node", folded_name("spelling"))
    )
    nodes = spellings.select("node").distinct()
    components = clusters_of(nodes, one_edit_edges(nodes))
    members = spellings.join(components, "node")
    clusters = members.groupBy("component").agg(F.min("spelling").alias("cluster"))
    ids = (
        members.join(stored.select(F.col("name").alias("spelling"), "gathering_responsible_id"), "spelling")
        .groupBy("component")
        .agg(F.array_sort(F.collect_set("gathering_responsible_id")).alias("stored_ids"))
    )
    return (
        members.join(clusters, "component")
        .join(ids, "component", "left")
        .select("spelling", "cluster", F.coalesce("stored_ids", F.array().cast("array<bigint>")).alias("stored_ids"))
    )


def _coordinate(c: str):
    """Coordinate text as a number rounded to four decimals (about 11 m); NULL when unreadable."""
    text = F.regexp_replace(F.trim(F.col(c)), ",", ".")
    return F.round(text.try_cast("decimal(12,6)"), 4)


def detect_duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids that describe the same place: equal rounded coordinates and equal description.

    Sites come from the stored table and from complete staging rows.  Text
    is normalized before comparing (comma decimals, surrounding and repeated
    spaces, case).  One row per (site_id, duplicate_of) where duplicate_of is
    the smallest site id of the place and the place has several ids.
    """
    stored = read_table(spark, data_dir, "site").select("site_id", "latitude", "longitude", "site_description")
    staged = cleaning.drop_incomplete(staging(spark, data_dir)).select("site_id", "latitude", "longitude", "site_description")
    versions = (
        stored.unionByName(staged)
        .where(F.col("site_id").isNotNull())
        .distinct()
        .select(
            "site_id",
            _coordinate("latitude").alias("lat"),
            _coordinate("longitude").alias("lon"),
            F.lower(F.regexp_replace(F.trim("site_description"), " +", " ")).alias("description"),
        )
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("description").isNotNull())
        .distinct()
    )
    places = versions.groupBy("lat", "lon", "description").agg(
        F.min("site_id").alias("duplicate_of"), F.count_distinct("site_id").alias("place_sites")
    )
    return (
        versions.join(places.where(F.col("place_sites") >= 2), ["lat", "lon", "description"])
        .select(
            "site_id",
            "duplicate_of",
            F.col("lat").alias("latitude"),
            F.col("lon").alias("longitude"),
            "place_sites",
        )
        .distinct()
    )
