"""Jobs that change catalog tables: loads, appends, deletes, repairs and request logs.

Each job reads the stored tables where they are and writes what changes into a new folder
under the session's checkpoint folder, so the given data is never modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.jobs.reports import first_gathering_place, gatherings_at
from herbarium.jobs.staging import staging
from herbarium.model import CATALOG
from herbarium.operators.constraints import union_all
from herbarium.operators.keys import assign_keys, high_water
from herbarium.plans import catalog_load, requests
from herbarium.session import materialize, new_workspace
from herbarium.sources.growing_catalog import GrowingCatalog, write_tables
from herbarium.sources.tables import read_catalog_tables, read_source, read_table


def load_specimen_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole staging import into the catalog; rows added per table."""
    catalog = GrowingCatalog(spark, data_dir, new_workspace(spark, "load"))
    catalog_load.load_import(catalog, staging(spark, data_dir))
    return catalog.report().select("table_name", "rows_added")


def replay_import_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the import batch by batch; rows added per batch and table."""
    catalog = GrowingCatalog(spark, data_dir, new_workspace(spark, "replay"))
    return catalog_load.replay_batches(catalog, staging(spark, data_dir))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gathering table after its stored rows were appended again, by position, without key checks."""
    gathering = read_table(spark, data_dir, "gathering")
    return append_by_position(spark, "gathering", gathering, gathering)


def append_by_position(spark: SparkSession, table: str, stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Bind columns by position, cast them to the target types and write the rows beside the stored ones.

    A value that does not convert fails the append, and nothing is added.
    """
    spec = CATALOG[table]
    if len(rows.columns) != len(spec.columns):
        raise ValueError(f"{table} has {len(spec.columns)} columns, the rows have {len(rows.columns)}")

    def converted(source: str, target) -> Column:
        value = F.col(source).try_cast(target.dataType)
        problem = F.concat(F.lit(f"{table}.{target.name} cannot hold "), F.col(source).cast("string"))
        return F.when(F.col(source).isNotNull() & value.isNull(), F.raise_error(problem)).otherwise(value).alias(target.name)

    bound = rows.select(*[converted(source, field) for source, field in zip(rows.columns, spec.schema.fields)])
    return stored.unionByName(write_tables(spark, "append", {table: bound})[table])


def delete_gatherings_at(spark: SparkSession, data_dir: str, gathering_date=None, site_id=None) -> DataFrame:
    """The gathering table without those on a date at a site, unless a stored specimen refers to one of them.

    By default the date and site are those of the gathering with the largest id.
    """
    gathering = read_table(spark, data_dir, "gathering")
    if gathering_date is None and site_id is None:
        gathering_date, site_id = first_gathering_place(gathering, largest=True)
    targets = gatherings_at(gathering, gathering_date, site_id)
    specimen = read_table(spark, data_dir, "specimen")
    referring = specimen.join(targets.select("gathering_id").distinct(), "gathering_id", "left_semi")
    if targets.isEmpty() or not referring.isEmpty():
        return gathering
    targeted = (F.col("gathering_date") == F.lit(gathering_date).cast("date")) & (F.col("site_id") == F.lit(site_id).cast("bigint"))
    return write_tables(spark, "delete", {"gathering": gathering.where(~F.coalesce(targeted, F.lit(False)))})["gathering"]


def repair_stored_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every catalog table without identical repeated rows; rows before and after."""
    before = read_catalog_tables(spark, data_dir)
    after = write_tables(spark, "repair", {name: df.distinct() for name, df in before.items()})
    counts = union_all(
        [
            frame.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(stage).alias("stage"), "n"
            )
            for stage, tables in (("before", before), ("after", after))
            for name, frame in tables.items()
        ]
    )
    return (
        counts.groupBy("table_name")
        .agg(
            F.sum(F.when(F.col("stage") == "before", F.col("n"))).alias("rows_before"),
            F.sum(F.when(F.col("stage") == "after", F.col("n"))).alias("rows_after"),
        )
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
    )


def insert_specimen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the specimen insert log in order; one status per request."""
    tables = read_catalog_tables(spark, data_dir)
    decided = materialize(
        requests.apply_specimen_requests(
            read_source(spark, data_dir, "specimen_requests"), tables["specimen"], tables["taxon"], tables["gathering"]
        )
    )
    inserted = decided.where(F.col("status") == "inserted").select(*CATALOG["specimen"].columns)
    write_tables(spark, "insert-specimen", {"specimen": inserted})
    return decided.select("request_id", "status", "specimen_id")


def insert_taxon_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the taxon insert log in order; one status per request."""
    taxon = read_table(spark, data_dir, "taxon")
    decided = materialize(requests.apply_taxon_requests(read_source(spark, data_dir, "taxon_requests"), taxon))
    write_tables(spark, "insert-taxon", {"taxon": decided.where(F.col("status") == "inserted").select(*CATALOG["taxon"].columns)})
    return decided.select("request_id", "status", "taxon_id")


def insert_gathering_requests(spark: SparkSession, data_dir: str, highest_issued: int = 0) -> DataFrame:
    """Apply the gathering insert log in order, with new ids.

    Ids continue after the highest stored one, or after ``highest_issued`` where a higher id
    was given out before and its row has been deleted since.
    """
    tables = read_catalog_tables(spark, data_dir)
    decided = materialize(
        requests.apply_gathering_requests(
            read_source(spark, data_dir, "gathering_requests"),
            tables["gathering"],
            tables["gathering_responsible"],
            tables["site"],
        )
    )
    inserted = assign_keys(
        decided.where(F.col("status") == "inserted").select("request_id", *requests.GATHERING_KEY),
        requests.GATHERING_KEY,
        "gathering_id",
        max(highest_issued, high_water(tables["gathering"], "gathering_id")),
    )
    write_tables(spark, "insert-gathering", {"gathering": inserted.select(*CATALOG["gathering"].columns)})
    return decided.join(inserted.select("request_id", "gathering_id"), "request_id", "left").select(
        "request_id", "status", "gathering_date", "gathering_id"
    )


def apply_removal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the removal log in order, refusing deletes that would leave dangling references."""
    tables = read_catalog_tables(spark, data_dir)
    plan = materialize(
        requests.plan_removals(
            read_source(spark, data_dir, "removal_requests"), tables["specimen"], tables["taxon"], tables["gathering"]
        )
    )
    specimen, taxon, gathering = requests.survivors_after_removals(
        plan, tables["specimen"], tables["taxon"], tables["gathering"]
    )
    write_tables(spark, "remove", {"specimen": specimen, "taxon": taxon, "gathering": gathering})
    return plan.select("request_id", "status", "rows_deleted")


APPEND_ROWS_SQL = """
SELECT gathering_id, gathering_date, gathering_responsible_id, site_id FROM gathering
UNION ALL
SELECT gathering_id, gathering_date, gathering_responsible_id, site_id FROM gathering
"""

INSERT_TAXON_REQUESTS_SQL = """
WITH c AS (
  SELECT request_id, requested_at,
         CASE WHEN regexp_full_match(trim(taxon_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(taxon_id) AS BIGINT) END AS tid,
         coalesce(length(rtrim(kingdom_name)) <= 50, true) AND coalesce(length(rtrim(phylum_division_name)) <= 50, true)
         AND coalesce(length(rtrim(class_name)) <= 50, true) AND coalesce(length(rtrim(order_name)) <= 50, true)
         AND coalesce(length(rtrim(family_name)) <= 50, true) AND coalesce(length(rtrim(genus_name)) <= 50, true)
         AND coalesce(length(rtrim(species_name)) <= 50, true) AND coalesce(length(rtrim(scientific_name)) <= 250, true)
         AS fits
  FROM taxon_requests),
f AS (SELECT *, tid IS NOT NULL AND fits AS valid,
             tid IN (SELECT taxon_id FROM taxon WHERE taxon_id IS NOT NULL) AS stored FROM c)
SELECT request_id,
       CASE WHEN NOT valid THEN 'rejected'
            WHEN stored THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY tid, valid, stored ORDER BY requested_at, request_id) > 1 THEN 'duplicate'
            ELSE 'inserted' END AS status,
       tid AS taxon_id
FROM f
"""

_ID_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
INSERT_SPECIMEN_REQUESTS_SQL = f"""
WITH c AS (
  SELECT request_id, requested_at, {_ID_SQL.format(c="specimen_id")} AS sid, {_ID_SQL.format(c="taxon_id")} AS tid,
         {_ID_SQL.format(c="gathering_id")} AS gid, specimen_cost FROM specimen_requests),
f AS (
  SELECT *, sid IS NOT NULL AND tid IS NOT NULL AND gid IS NOT NULL
            AND coalesce(length(rtrim(specimen_cost)) <= 250, true) AS well_formed,
         coalesce(sid IN (SELECT specimen_id FROM specimen WHERE specimen_id IS NOT NULL), false) AS stored,
         coalesce(tid IN (SELECT taxon_id FROM taxon WHERE taxon_id IS NOT NULL), false)
         AND coalesce(gid IN (SELECT gathering_id FROM gathering WHERE gathering_id IS NOT NULL), false) AS refs
  FROM c),
w AS (SELECT sid, requested_at AS w_at, request_id AS w_id FROM (
        SELECT *, row_number() OVER (PARTITION BY sid ORDER BY requested_at, request_id) AS rn
        FROM f WHERE well_formed AND NOT stored AND refs) WHERE rn = 1)
SELECT f.request_id,
       CASE WHEN NOT well_formed THEN 'rejected'
            WHEN stored THEN 'duplicate'
            WHEN w.sid IS NOT NULL AND (f.requested_at > w.w_at OR (f.requested_at = w.w_at AND f.request_id > w.w_id))
                 THEN 'duplicate'
            WHEN NOT refs THEN 'rejected'
            ELSE 'inserted' END AS status,
       f.sid AS specimen_id
FROM f LEFT JOIN w ON w.sid = f.sid
"""

REPAIR_STORED_COPIES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_after, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS removed FROM {name}"
    for name in CATALOG
)

DELETE_GATHERINGS_AT_SQL = """
WITH f AS (SELECT gathering_date AS d, site_id AS s FROM gathering WHERE gathering_id IS NOT NULL
           ORDER BY gathering_id DESC, gathering_date NULLS LAST, site_id NULLS LAST LIMIT 1),
t AS (SELECT g.gathering_id FROM gathering g JOIN f ON g.gathering_date = f.d AND g.site_id = f.s),
blocked AS (SELECT count(*) > 0 AS b FROM specimen WHERE gathering_id IN (SELECT gathering_id FROM t))
SELECT g.* FROM gathering g CROSS JOIN f CROSS JOIN blocked
WHERE blocked.b OR NOT coalesce(g.gathering_date = f.d AND g.site_id = f.s, false)
"""
