"""Read-only jobs that show what one load of the staging import would add.

Nothing here writes: each job derives the rows a table would gain (or an
intermediate step of the loads) from the staging import and the stored
catalog.  :mod:`herbarium.jobs.catalog_writes` performs the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.functions import match_key
from herbarium.jobs.staging import COMPLETE_SQL, CLEAN_CTE_SQL, staging
from herbarium.model import TAXON_NAMES
from herbarium.operators import cleaning
from herbarium.operators.keys import assign_keys, high_water
from herbarium.plans import loads
from herbarium.session import materialize
from herbarium.sources.tables import read_catalog_tables, read_table


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_staging(staging(spark, data_dir))


def _clean_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows written once, for jobs that read them in several actions."""
    return materialize(_clean(spark, data_dir))


def load_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """New taxa with one consistent name set within the length limits."""
    accepted, _ = loads.load_taxon(_clean(spark, data_dir), read_table(spark, data_dir, "taxon"))
    return accepted


def load_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """New sites with one consistent coordinate and description set."""
    accepted, _ = loads.load_site(_clean(spark, data_dir), read_table(spark, data_dir, "site"))
    return accepted


def load_responsible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector names no stored responsible matches, with new ids."""
    new = loads.load_responsible(_clean(spark, data_dir), read_table(spark, data_dir, "gathering_responsible"))
    return new.select("gathering_responsible_id", "name")


def _plan(spark: SparkSession, data_dir: str) -> loads.CatalogDelta:
    return loads.plan_catalog_load(_clean_materialized(spark, data_dir), read_catalog_tables(spark, data_dir))


def load_gathering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collecting events of the import not stored yet, with new ids."""
    return _plan(spark, data_dir).additions()["gathering"]


def load_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """New specimen facts, each resolved to a taxon and exactly one gathering."""
    return _plan(spark, data_dir).additions()["specimen"]


def normalize_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new specimens of one load with their resolved context, ids left out."""
    delta = _plan(spark, data_dir)
    return delta.outcome_rows.where(F.col("outcome") == "loaded").select(
        "specimen_id", "taxon_id", "gathering_date", "site_id", "responsible_key", "gathering_is_new"
    )


def staging_load_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every staged specimen_id, whether the load adds it or the first reason it does not."""
    delta = _plan(spark, data_dir)
    # Written as a table of its own beside the load's other output.
    return materialize(loads.staging_outcome(staging(spark, data_dir), delta).drop(loads.BATCH))


def load_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of one load, from staging to each table's new rows."""
    raw = staging(spark, data_dir)
    clean = _clean_materialized(spark, data_dir)
    delta = loads.plan_batched_load(clean.withColumn(loads.BATCH, F.lit(0)), read_catalog_tables(spark, data_dir), reuse_outcome=True)
    stages = {
        "staging": raw,
        "complete": cleaning.drop_incomplete(raw),
        "clean": clean,
        "new_taxon": delta.taxon,
        "new_responsible": delta.gathering_responsible,
        "new_site": delta.site,
        "new_gathering": delta.gathering,
        "new_specimen": delta.specimen,
        "withheld_taxon": delta.withheld_taxon,
        "withheld_site": delta.withheld_site,
        "already_stored": delta.outcome_rows.where(F.col("outcome") == "stored"),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        for name, df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_responsible_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows paired with every stored responsible whose name matches (inner join)."""
    clean = _clean(spark, data_dir).withColumn("responsible_key", match_key("gathering_responsible"))
    stored = read_table(spark, data_dir, "gathering_responsible").select(
        match_key("name").alias("responsible_key"), "gathering_responsible_id"
    )
    return clean.join(stored, "responsible_key").select("specimen_id", "gathering_responsible_id").distinct()


def _rows_with_stored_responsible(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).withColumn("responsible_key", match_key("gathering_responsible"))
    stored = (
        read_table(spark, data_dir, "gathering_responsible")
        .select(match_key("name").alias("responsible_key"), "gathering_responsible_id")
        .distinct()
    )
    return clean.join(stored, "responsible_key")


def resolve_gathering_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows paired with every stored gathering of the same date, responsible and site."""
    rows = _rows_with_stored_responsible(spark, data_dir)
    gathering = read_table(spark, data_dir, "gathering").select("gathering_id", *loads.GATHERING_KEY).distinct()
    return rows.join(gathering, loads.GATHERING_KEY).select("specimen_id", "gathering_id").distinct()


def specimen_gathering_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose gathering key matches several stored gatherings."""
    pairs = resolve_gathering_ids(spark, data_dir)
    return (
        pairs.groupBy("specimen_id")
        .agg(F.array_sort(F.collect_set("gathering_id")).alias("gathering_ids"))
        .where(F.size("gathering_ids") >= 2)
    )


def scalar_lookup_responsible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's single matching stored responsible id, NULL when none.

    A name matching several stored ids fails the job: the lookup is a
    scalar subquery, and raising keeps an ambiguous name from being
    resolved silently.
    """
    clean = _clean(spark, data_dir).withColumn("responsible_key", match_key("gathering_responsible"))
    keys = loads.stored_responsible_keys(read_table(spark, data_dir, "gathering_responsible"))
    joined = clean.join(keys, "responsible_key", "left")
    checked = F.when(
        F.col("stored_ids") > 1,
        F.raise_error(F.concat(F.lit("responsible name matches several stored ids: "), F.col("responsible_key"))),
    ).otherwise(F.col("gathering_responsible_id"))
    return joined.select("specimen_id", checked.cast("bigint").alias("gathering_responsible_id"))


def new_taxon_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon ids of clean rows that the stored taxon table lacks, with their row counts."""
    clean = _clean(spark, data_dir)
    stored = read_table(spark, data_dir, "taxon").select("taxon_id")
    return (
        clean.groupBy("taxon_id")
        .agg(F.count(F.lit(1)).alias("clean_rows"))
        .join(stored, "taxon_id", "left_anti")
    )


def new_gathering_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gathering keys of clean rows (stored responsibles) that no stored gathering has."""
    rows = _rows_with_stored_responsible(spark, data_dir)
    return loads.new_gathering_candidates(rows, read_table(spark, data_dir, "gathering"))


def assign_gathering_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New gathering keys numbered after the highest stored gathering id."""
    keys = new_gathering_keys(spark, data_dir)
    start = high_water(read_table(spark, data_dir, "gathering"), "gathering_id")
    return assign_keys(keys, loads.GATHERING_KEY, "gathering_id", start).select(
        *loads.GATHERING_KEY, "gathering_id"
    )


def distinct_taxon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nine-column taxon rows carried by clean staging, with row counts."""
    return _clean(spark, data_dir).groupBy("taxon_id", *TAXON_NAMES).agg(F.count(F.lit(1)).alias("rows"))


_NAMES = ", ".join(TAXON_NAMES)
_TAXON_FITS = " AND ".join(
    f"coalesce(length(rtrim({c})) <= {50 if c != 'scientific_name' else 250}, true)" for c in TAXON_NAMES
)
_RESOLVED = f"""{CLEAN_CTE_SQL},
rr AS (SELECT c.*, r.gathering_responsible_id AS rid FROM clean c
       JOIN (SELECT DISTINCT rtrim(lower(name)) AS k, gathering_responsible_id FROM gathering_responsible) r
         ON r.k = rtrim(lower(c.gathering_responsible)))"""

NEW_TAXON_KEYS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT taxon_id, count(*) AS clean_rows FROM clean
WHERE taxon_id NOT IN (SELECT taxon_id FROM taxon WHERE taxon_id IS NOT NULL) GROUP BY 1"""

DISTINCT_TAXON_ROWS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT taxon_id, {_NAMES}, count(*) AS rows FROM clean GROUP BY ALL"""

LOAD_TAXON_SQL = f"""WITH {CLEAN_CTE_SQL},
v AS (SELECT DISTINCT taxon_id, {_NAMES} FROM clean
      WHERE taxon_id NOT IN (SELECT taxon_id FROM taxon WHERE taxon_id IS NOT NULL)),
k AS (SELECT taxon_id FROM v GROUP BY 1 HAVING count(*) = 1)
SELECT v.* FROM v JOIN k USING (taxon_id) WHERE {_TAXON_FITS}"""

LOAD_SITE_SQL = f"""WITH {CLEAN_CTE_SQL},
v AS (SELECT DISTINCT site_id, latitude, longitude, site_description FROM clean
      WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM site WHERE site_id IS NOT NULL)),
k AS (SELECT site_id FROM v GROUP BY 1 HAVING count(*) = 1)
SELECT v.* FROM v JOIN k USING (site_id)
WHERE coalesce(length(rtrim(latitude)) <= 250, true) AND coalesce(length(rtrim(longitude)) <= 250, true)"""

RESOLVE_RESPONSIBLE_IDS_SQL = f"""WITH {_RESOLVED}
SELECT DISTINCT specimen_id, rid AS gathering_responsible_id FROM rr"""

RESOLVE_GATHERING_IDS_SQL = f"""WITH {_RESOLVED}
SELECT DISTINCT rr.specimen_id, g.gathering_id FROM rr JOIN gathering g
  ON g.gathering_date = rr.gathering_date AND g.gathering_responsible_id = rr.rid AND g.site_id = rr.site_id"""

SPECIMEN_GATHERING_FANOUT_SQL = f"""WITH {_RESOLVED},
p AS (SELECT DISTINCT rr.specimen_id, g.gathering_id FROM rr JOIN gathering g
        ON g.gathering_date = rr.gathering_date AND g.gathering_responsible_id = rr.rid AND g.site_id = rr.site_id)
SELECT specimen_id, list_sort(list(gathering_id)) AS gathering_ids FROM p GROUP BY 1 HAVING count(*) >= 2"""

NEW_GATHERING_KEYS_SQL = f"""WITH {_RESOLVED}
SELECT DISTINCT gathering_date, rid AS gathering_responsible_id, site_id FROM rr r
WHERE site_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM gathering g WHERE g.gathering_date = r.gathering_date
     AND g.gathering_responsible_id = r.rid AND g.site_id = r.site_id)"""

# One load in SQL: which clean rows the five ordered loads add, and why the others are held back.
# New responsibles get ids that no stored gathering holds, so their events are always new.
_LOAD_CTE = f"""{CLEAN_CTE_SQL},
stored_t AS (SELECT DISTINCT taxon_id FROM taxon WHERE taxon_id IS NOT NULL),
tv AS (SELECT DISTINCT taxon_id, {_NAMES} FROM clean WHERE taxon_id NOT IN (SELECT taxon_id FROM stored_t)),
tn AS (SELECT taxon_id FROM tv GROUP BY 1 HAVING count(*) = 1 AND bool_and({_TAXON_FITS})),
taxa AS (SELECT taxon_id FROM stored_t UNION SELECT taxon_id FROM tn),
stored_s AS (SELECT DISTINCT site_id FROM site WHERE site_id IS NOT NULL),
sv AS (SELECT DISTINCT site_id, latitude, longitude, site_description FROM clean
       WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM stored_s)),
sn AS (SELECT site_id FROM sv GROUP BY 1 HAVING count(*) = 1
       AND bool_and(coalesce(length(rtrim(latitude)) <= 250, true) AND coalesce(length(rtrim(longitude)) <= 250, true))),
sites AS (SELECT site_id FROM stored_s UNION SELECT site_id FROM sn),
rk AS (SELECT rtrim(lower(name)) AS k, count(DISTINCT gathering_responsible_id) AS n, min(gathering_responsible_id) AS id
       FROM gathering_responsible WHERE name IS NOT NULL AND gathering_responsible_id IS NOT NULL GROUP BY 1),
newk AS (SELECT DISTINCT rtrim(lower(gathering_responsible)) AS k FROM clean
         WHERE length(rtrim(gathering_responsible)) <= 250 AND rtrim(lower(gathering_responsible)) NOT IN (SELECT k FROM rk)),
resolv AS (SELECT k, id FROM rk WHERE n = 1 UNION ALL SELECT k, NULL FROM newk),
gk AS (SELECT gathering_date, gathering_responsible_id, site_id, count(DISTINCT gathering_id) AS n
       FROM gathering WHERE gathering_id IS NOT NULL GROUP BY 1, 2, 3),
o AS (
  SELECT c.specimen_id, c.taxon_id, c.gathering_date, c.site_id, rtrim(lower(c.gathering_responsible)) AS responsible_key,
         r.k IS NOT NULL AS resolvable, r.id AS rid, c.site_id IN (SELECT site_id FROM sites) AS site_known, gk.n AS stored_n,
         CASE WHEN c.specimen_id IN (SELECT specimen_id FROM specimen WHERE specimen_id IS NOT NULL) THEN 'stored'
              WHEN c.site_id IS NULL THEN 'no_site'
              WHEN c.taxon_id NOT IN (SELECT taxon_id FROM taxa) THEN 'taxon_withheld'
              WHEN c.site_id NOT IN (SELECT site_id FROM sites) THEN 'site_withheld'
              WHEN r.k IS NULL THEN 'responsible_unresolved'
              WHEN coalesce(gk.n, 1) = 1 THEN 'loaded'
              ELSE 'ambiguous_gathering' END AS outcome,
         gk.n IS NULL AS gathering_is_new
  FROM clean c
  LEFT JOIN resolv r ON r.k = rtrim(lower(c.gathering_responsible))
  LEFT JOIN gk ON gk.gathering_date = c.gathering_date AND gk.gathering_responsible_id = r.id AND gk.site_id = c.site_id)"""

NORMALIZE_CLEAN_ROWS_SQL = f"""WITH {_LOAD_CTE}
SELECT specimen_id, taxon_id, gathering_date, site_id, responsible_key, gathering_is_new FROM o WHERE outcome = 'loaded'"""

STAGING_LOAD_OUTCOME_SQL = f"""WITH {_LOAD_CTE}
SELECT st.specimen_id, coalesce(o.outcome, 'incomplete') AS outcome, count(*) AS staging_rows
FROM specimen_staging st LEFT JOIN o ON o.specimen_id = st.specimen_id GROUP BY st.specimen_id, o.outcome"""

LOAD_SUMMARY_COUNTS_SQL = f"""WITH {_LOAD_CTE}
SELECT 'staging' AS stage, (SELECT count(*) FROM specimen_staging) AS rows
UNION ALL SELECT 'complete', (SELECT count(*) FROM specimen_staging WHERE {COMPLETE_SQL})
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'new_taxon', (SELECT count(*) FROM tn)
UNION ALL SELECT 'new_responsible', (SELECT count(*) FROM newk)
UNION ALL SELECT 'new_site', (SELECT count(*) FROM sn)
UNION ALL SELECT 'new_gathering', (SELECT count(DISTINCT (gathering_date, coalesce(CAST(rid AS VARCHAR), 'new ' || responsible_key), site_id))
                                   FROM o WHERE site_id IS NOT NULL AND site_known AND resolvable AND stored_n IS NULL)
UNION ALL SELECT 'new_specimen', (SELECT count(*) FROM o WHERE outcome = 'loaded')
UNION ALL SELECT 'withheld_taxon', (SELECT count(DISTINCT taxon_id) FROM tv) - (SELECT count(*) FROM tn)
UNION ALL SELECT 'withheld_site', (SELECT count(DISTINCT site_id) FROM sv) - (SELECT count(*) FROM sn)
UNION ALL SELECT 'already_stored', (SELECT count(*) FROM o WHERE outcome = 'stored')"""

LOAD_SPECIMEN_CATALOG_SQL = f"""WITH {_LOAD_CTE}
SELECT 'taxon' AS table_name, (SELECT count(*) FROM tn) AS rows_added
UNION ALL SELECT 'gathering_responsible', (SELECT count(*) FROM newk)
UNION ALL SELECT 'site', (SELECT count(*) FROM sn)
UNION ALL SELECT 'gathering', (SELECT count(DISTINCT (gathering_date, coalesce(CAST(rid AS VARCHAR), 'new ' || responsible_key), site_id))
                               FROM o WHERE site_id IS NOT NULL AND site_known AND resolvable AND stored_n IS NULL)
UNION ALL SELECT 'specimen', (SELECT count(*) FROM o WHERE outcome = 'loaded')"""
