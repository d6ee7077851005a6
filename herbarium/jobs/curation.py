"""Jobs that keep a catalog in order: histories, quarantine, merges, withdrawals and the request timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.functions import canonical_decimal
from herbarium.jobs.staging import COMPLETE_SQL, staging
from herbarium.model import LOAD_ORDER, REQUIRED_FIELDS
from herbarium.operators import history, taxon_candidates
from herbarium.operators.constraints import union_all
from herbarium.plans import catalog_load
from herbarium.plans.merges import merge_duplicates
from herbarium.plans.request_timeline import LOGS, apply_request_timeline
from herbarium.session import materialize, new_workspace
from herbarium.sources.growing_catalog import ADDED_BY, LOAD, GrowingCatalog, write_tables
from herbarium.sources.tables import read_catalog_tables, read_source, read_table


def apply_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All insert and removal requests in order of time, each seeing what earlier ones changed; their statuses.

    The taxon, gathering and specimen tables are written as the requests leave them.
    """
    logs = {name: read_source(spark, data_dir, name) for name in LOGS}
    timeline = apply_request_timeline(logs, read_catalog_tables(spark, data_dir))
    write_tables(spark, "request-log", timeline.tables)
    return timeline.statuses


def _replayed(spark: SparkSession, data_dir: str, job: str) -> GrowingCatalog:
    catalog = GrowingCatalog(spark, data_dir, new_workspace(spark, job))
    catalog_load.replay_batches(catalog, staging(spark, data_dir))
    return catalog


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the specimens of every import batch fared in a batch-by-batch load, against the rows it added."""
    return catalog_load.load_audit(_replayed(spark, data_dir, "audit"))


def withdraw_import_batch(spark: SparkSession, data_dir: str, import_batch: int = 12) -> DataFrame:
    """Take a batch back out of the loaded catalog; rows added, removed and kept per table.

    The five tables are written without the rows taken back.
    """
    catalog = _replayed(spark, data_dir, "withdraw")
    marked = catalog_load.withdraw_batch(catalog, import_batch)
    stored = read_catalog_tables(spark, data_dir)
    remaining = {name: marked[name].where("NOT withdrawn").drop("withdrawn", LOAD, ADDED_BY) for name in LOAD_ORDER}
    write_tables(spark, "withdrawn", {name: stored[name].unionByName(remaining[name]) for name in LOAD_ORDER})
    return union_all(
        [
            marked[name]
            .where(F.col(ADDED_BY) == import_batch)
            .agg(
                F.count("*").alias("rows_added"),
                F.count(F.when(F.col("withdrawn"), 1)).alias("rows_removed"),
                F.count(F.when(~F.col("withdrawn"), 1)).alias("rows_kept"),
            )
            .select(F.lit(name).alias("table_name"), "*")
            for name in LOAD_ORDER
        ]
    )


def specimen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each specimen's description, cost and taxon across re-imports."""
    return history.specimen_history(staging(spark, data_dir), read_table(spark, data_dir, "specimen"))


def quarantine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """When specimens entered and left the quarantine; the rows that still wait are written to a table."""
    rows = staging(spark, data_dir)
    ledger = materialize(history.quarantine_ledger(rows))
    write_tables(spark, "quarantine", {"quarantine": history.waiting_rows(rows, ledger)})
    return ledger


def taxon_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and staged taxa whose names differ only in case, trailing spaces or one character."""
    return taxon_candidates.taxon_merge_candidates(staging(spark, data_dir), read_table(spark, data_dir, "taxon"))


def merge_catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responsibles and gatherings merged into the smallest id of their natural key; the merged tables are written."""
    merge = merge_duplicates(read_catalog_tables(spark, data_dir))
    write_tables(spark, "merge", merge.tables)
    return merge.merged


def site_coordinate_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical decimal text for every stored and staged site coordinate, with the notations and sites that share it."""
    columns = ["site_id", "latitude", "longitude"]
    canonical = ["latitude_decimal", "longitude_decimal"]
    rows = read_table(spark, data_dir, "site").select(*columns).unionByName(staging(spark, data_dir).select(*columns)).distinct()
    rows = rows.select(*columns, *[canonical_decimal(c).alias(f"{c}_decimal") for c in columns[1:]])
    readable = rows.where("latitude_decimal IS NOT NULL AND longitude_decimal IS NOT NULL")

    def counted(distinct: list[str], name: str) -> DataFrame:
        return readable.select(*canonical, *distinct).distinct().groupBy(*canonical).agg(F.count(distinct[0]).alias(name))

    return (
        rows.join(counted(["latitude", "longitude"], "notations"), canonical, "left")
        .join(counted(["site_id"], "sites"), canonical, "left")
        .select(*columns, *canonical, "notations", "sites")
    )


SPECIMEN_HISTORY_SQL = f"""
WITH stored AS (SELECT DISTINCT specimen_id, specimen_description d, specimen_cost c, taxon_id t, NULL::TIMESTAMP AS since
                FROM specimen WHERE specimen_id IS NOT NULL),
imported AS (
  SELECT specimen_id, specimen_description d, specimen_cost c, taxon_id t, imported_at AS since FROM specimen_staging WHERE {COMPLETE_SQL}
  QUALIFY row_number() OVER (PARTITION BY specimen_id, imported_at ORDER BY import_batch DESC, taxon_id DESC,
                             specimen_cost DESC, specimen_description DESC NULLS LAST) = 1),
states AS (SELECT *, row_number() OVER w AS n, lag((d, c, t)) OVER w AS before
           FROM (FROM stored UNION ALL FROM imported) WINDOW w AS (PARTITION BY specimen_id ORDER BY since NULLS FIRST)),
starts AS (SELECT * FROM states WHERE n = 1 OR (d, c, t) IS DISTINCT FROM before)
SELECT specimen_id, row_number() OVER w AS version, d AS specimen_description, c AS specimen_cost, t AS taxon_id,
       since AS valid_from, lead(since) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY specimen_id ORDER BY since NULLS FIRST)
"""

QUARANTINE_LEDGER_SQL = f"""
SELECT specimen_id, min(import_batch) AS quarantined_in, min(import_batch) FILTER (WHERE {COMPLETE_SQL}) AS released_in,
       count(*) FILTER (WHERE NOT ({COMPLETE_SQL})) AS incomplete_rows,
       list_filter([{", ".join(f"CASE WHEN count({c}) = 0 THEN '{c}' END" for c in REQUIRED_FIELDS)}], lambda x: x IS NOT NULL) AS missing_fields
FROM specimen_staging WHERE specimen_id IS NOT NULL GROUP BY specimen_id
HAVING released_in IS NULL OR released_in > quarantined_in
"""

MERGE_CATALOG_DUPLICATES_SQL = """
WITH people AS (SELECT gathering_responsible_id AS removed_id,
                       min(gathering_responsible_id) OVER (PARTITION BY rtrim(lower(name))) AS kept_id FROM gathering_responsible),
events AS (SELECT DISTINCT g.gathering_id AS removed_id,
                  min(g.gathering_id) OVER (PARTITION BY gathering_date, coalesce(kept_id, gathering_responsible_id), site_id) AS kept_id
           FROM gathering g LEFT JOIN people p ON p.removed_id = g.gathering_responsible_id)
SELECT 'gathering_responsible' AS table_name, removed_id, kept_id,
       (SELECT count(*) FROM gathering WHERE gathering_responsible_id = removed_id) AS child_rows
FROM people WHERE removed_id <> kept_id
UNION ALL
SELECT 'gathering', removed_id, kept_id, (SELECT count(*) FROM specimen WHERE gathering_id = removed_id)
FROM events WHERE removed_id <> kept_id
"""

_CANONICAL_SQL = """CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)') THEN
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(
    CASE WHEN trim({c}) LIKE '-%' AND regexp_matches({c}, '[1-9]') THEN '-' ELSE '' END
    || regexp_replace(ltrim(trim({c}), '+-'), '^0*([0-9]*)', '0\\1'),
    ',', '.'), '([.][0-9]*?)0*$', '\\1'), '[.]$', ''), '^(-?)0([1-9])', '\\1\\2'), '^-0$', '0') END"""

SITE_COORDINATE_NORMALIZATION_SQL = f"""
WITH texts AS (SELECT site_id, latitude, longitude FROM site UNION SELECT site_id, latitude, longitude FROM specimen_staging),
c AS (SELECT *, {_CANONICAL_SQL.format(c="latitude")} AS a, {_CANONICAL_SQL.format(c="longitude")} AS b FROM texts),
n AS (SELECT a, b, count(DISTINCT (latitude, longitude)) AS notations, count(DISTINCT site_id) AS sites
      FROM c WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b)
SELECT site_id, latitude, longitude, c.a AS latitude_decimal, c.b AS longitude_decimal, notations, sites
FROM c LEFT JOIN n ON n.a = c.a AND n.b = c.b
"""
