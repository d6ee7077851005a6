"""Jobs over the staging import alone: reading, cleaning and inspecting copies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.model import REQUIRED_FIELDS, STAGING_COLUMNS
from herbarium.operators import cleaning
from herbarium.session import materialize
from herbarium.sources.growing_catalog import write_tables
from herbarium.sources.tables import read_staging, table_path

log = logging.getLogger(__name__)


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, table_path(data_dir, "specimen_staging"))


def read_staging_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging import with its declared schema; fails on a missing or mistyped column."""
    return staging(spark, data_dir)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with all eight required values, repeats kept."""
    return cleaning.drop_incomplete(staging(spark, data_dir))


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows missing a required value, with the names of the missing fields.

    The rows are written to their own quarantine table (in a new folder under
    the checkpoint folder) so they can be fixed and re-imported; the job
    returns that table.
    """
    quarantined = cleaning.quarantine_incomplete(staging(spark, data_dir))
    return materialize(quarantined)


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete row per specimen_id, the earliest complete copy.

    The clean rows are written once; the row counts before and after both steps, taken on the
    way, are logged and written as a small table of their own.
    """
    observed, counts = cleaning.clean_staging_observed(staging(spark, data_dir))
    clean = write_tables(spark, "clean", {"clean_staging": observed})["clean_staging"]
    rows = counts.as_dict()
    log.info("cleaning the import: %s", rows)
    write_tables(spark, "clean-counts", {"row_counts": spark.createDataFrame(list(rows.items()), "step string, rows long")})
    return clean


def dedup_specimens_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per specimen_id without the completeness filter first."""
    return cleaning.dedup_by_key(staging(spark, data_dir), "specimen_id")


def rank_specimen_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with a specimen_id, numbered within its id."""
    rows = staging(spark, data_dir).where(F.col("specimen_id").isNotNull())
    return cleaning.rank_duplicates(rows, "specimen_id").select(
        "specimen_id", "import_batch", "imported_at", "specimen_cost", "copies", "rn"
    )


def project_entity_columns(spark: SparkSession, data_dir: str, entity: str = "site") -> DataFrame:
    """One entity's columns from every staging row, under the catalog's names."""
    return cleaning.project_entity(staging(spark, data_dir), entity)


DUPLICATE_SPECIMEN_REPORT_SQL = """
SELECT specimen_id,
       count(*) AS rows,
       count(DISTINCT (specimen_description, specimen_cost, taxon_id, kingdom_name, phylum_division_name,
              class_name, order_name, family_name, genus_name, species_name, scientific_name, gathering_date,
              gathering_responsible, site_id, latitude, longitude, site_description)) AS versions,
       count(*) FILTER (WHERE specimen_id IS NOT NULL AND taxon_id IS NOT NULL AND specimen_cost IS NOT NULL
              AND gathering_date IS NOT NULL AND gathering_responsible IS NOT NULL AND latitude IS NOT NULL
              AND longitude IS NOT NULL AND site_description IS NOT NULL) AS complete_rows,
       count(DISTINCT (specimen_description, specimen_cost, taxon_id, kingdom_name, phylum_division_name,
              class_name, order_name, family_name, genus_name, species_name, scientific_name, gathering_date,
              gathering_responsible, site_id, latitude, longitude, site_description))
           FILTER (WHERE taxon_id IS NOT NULL AND specimen_cost IS NOT NULL
              AND gathering_date IS NOT NULL AND gathering_responsible IS NOT NULL AND latitude IS NOT NULL
              AND longitude IS NOT NULL AND site_description IS NOT NULL) AS complete_versions,
       min(import_batch) AS first_batch,
       max(import_batch) AS last_batch
FROM specimen_staging
WHERE specimen_id IS NOT NULL
GROUP BY specimen_id
HAVING count(*) >= 2
"""


def duplicate_specimen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen ids on several staging rows: how many versions and complete copies they have.

    Versions are counted after a distinct over (id, eighteen data columns),
    which is aggregated map-side, so re-sent copies collapse before the
    shuffle on specimen_id.
    """
    rows = staging(spark, data_dir).where(F.col("specimen_id").isNotNull())
    data = [c for c in STAGING_COLUMNS if c not in ("specimen_id", "import_batch", "imported_at")]
    rows = rows.withColumn("_complete", cleaning.is_complete())
    per_version = rows.groupBy("specimen_id", *data).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_complete").cast("long")).alias("complete_n"),
        F.min("import_batch").alias("first_batch"),
        F.max("import_batch").alias("last_batch"),
    )
    return (
        per_version.groupBy("specimen_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum("complete_n").alias("complete_rows"),
            F.count(F.when(F.col("complete_n") > 0, F.lit(1))).alias("complete_versions"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        .where(F.col("rows") >= 2)
    )


COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FIELDS)

DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM specimen_staging WHERE {COMPLETE_SQL}"

QUARANTINE_INCOMPLETE_ROWS_SQL = (
    "SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED_FIELDS)
    + f"], lambda x: x IS NOT NULL) AS missing_fields FROM specimen_staging WHERE NOT ({COMPLETE_SQL})"
)

READ_STAGING_TYPED_SQL = f"SELECT {', '.join(STAGING_COLUMNS)} FROM specimen_staging"

PROJECT_ENTITY_COLUMNS_SQL = "SELECT site_id, latitude, longitude, site_description FROM specimen_staging"

# The cleaned rows in SQL: complete rows, then the first copy per specimen_id
# under the same survivor order as the Spark job.
_SURVIVOR_SQL = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ("import_batch", "imported_at", *[c for c in STAGING_COLUMNS if c not in ("specimen_id", "import_batch", "imported_at")])
)
CLEAN_CTE_SQL = (
    "clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY "
    + _SURVIVOR_SQL
    + f") AS rn FROM specimen_staging WHERE {COMPLETE_SQL}) WHERE rn = 1)"
)

CLEAN_STAGING_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean"

DEDUP_SPECIMENS_BY_ID_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY "
    + _SURVIVOR_SQL
    + ") AS rn FROM specimen_staging WHERE specimen_id IS NOT NULL) WHERE rn = 1"
)

IMPORT_COUNTS_DAILY_SQL = f"""
SELECT CAST(imported_at AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE NOT ({COMPLETE_SQL})) AS incomplete,
       count(DISTINCT import_batch) AS batches
FROM specimen_staging GROUP BY 1
"""
