"""Review reports over the staging import and the stored catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.functions import match_key, request_time_of_day
from herbarium.jobs.staging import staging
from herbarium.model import RANKS, STAGING_COLUMNS, STAGING_SCHEMA, TAXON_NAMES
from herbarium.operators import cleaning
from herbarium.plans import requests
from herbarium.plans.catalog_views import denormalize
from herbarium.sources.tables import read_catalog_tables, read_source, read_table


def denormalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stored tables rejoined into the shape of the staging import."""
    return denormalize(read_catalog_tables(spark, data_dir))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _attribute_conflicts(
    versions: DataFrame, stored_rows: DataFrame, stored_keys: DataFrame, key: str, values: list[str]
) -> DataFrame:
    """Keys whose staging versions disagree with each other or with the stored rows.

    ``versions`` has one row per (key, value set) with its row count ``n``;
    ``stored_rows`` are the stored value sets a version may equal (NULLs
    compare equal) and ``stored_keys`` every stored key.
    """
    matchable = stored_rows.select(key, *values).distinct().withColumn("_match", F.lit(1))
    v = versions.alias("v")
    s = matchable.alias("s")
    matched = v.join(s, _null_safe_on(v, s, [key, *values]), "left").select("v.*", F.col("s._match").alias("_match"))
    flagged = stored_keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("is_stored", F.lit(True))
    per_key = (
        matched.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("rows"),
            F.min(F.coalesce("_match", F.lit(0))).alias("_all_match"),
        )
        .join(flagged, key, "left")
        .withColumn("is_stored", F.coalesce("is_stored", F.lit(False)))
        .withColumn("matches_stored", F.col("is_stored") & (F.col("_all_match") == 1))
    )
    return per_key.where((F.col("versions") > 1) | (F.col("is_stored") & ~F.col("matches_stored"))).select(
        key, "versions", "is_stored", "matches_stored", "rows"
    )


def conflicting_taxon_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon ids whose complete staging rows disagree on names, or disagree with the stored taxon."""
    complete = cleaning.drop_incomplete(staging(spark, data_dir))
    versions = complete.groupBy("taxon_id", *TAXON_NAMES).agg(F.count(F.lit(1)).alias("n"))
    taxon = read_table(spark, data_dir, "taxon")
    return _attribute_conflicts(versions, taxon, taxon, "taxon_id", list(TAXON_NAMES))


def conflicting_site_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids whose complete staging rows disagree on coordinates or description, or with the stored site."""
    values = ["latitude", "longitude", "site_description"]
    complete = cleaning.drop_incomplete(staging(spark, data_dir)).where(F.col("site_id").isNotNull())
    versions = complete.groupBy("site_id", *values).agg(F.count(F.lit(1)).alias("n"))
    site = read_table(spark, data_dir, "site")
    # A stored row with a NULL value equals no staging version, which never has one.
    comparable = site.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("site_description").isNotNull())
    return _attribute_conflicts(versions, comparable, site, "site_id", values)


def responsible_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys with two or more exact responsible spellings in staging."""
    spellings = (
        staging(spark, data_dir)
        .where(F.col("gathering_responsible").isNotNull())
        .groupBy("gathering_responsible")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("match_key", match_key("gathering_responsible"))
    )
    return (
        spellings.groupBy("match_key")
        .agg(F.array_sort(F.collect_list("gathering_responsible")).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.size("spellings") >= 2)
    )


def match_responsible_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging spelling with its match key and the stored responsibles it matches."""
    spellings = (
        staging(spark, data_dir)
        .where(F.col("gathering_responsible").isNotNull())
        .groupBy(F.col("gathering_responsible").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("match_key", match_key("spelling"))
    )
    stored = (
        read_table(spark, data_dir, "gathering_responsible")
        .where(F.col("name").isNotNull() & F.col("gathering_responsible_id").isNotNull())
        .select(match_key("name").alias("match_key"), "gathering_responsible_id")
        .distinct()
        .groupBy("match_key")
        .agg(F.array_sort(F.collect_list("gathering_responsible_id")).alias("stored_ids"))
    )
    empty = F.array().cast("array<bigint>")
    return spellings.join(stored, "match_key", "left").select(
        "spelling", "match_key", F.coalesce("stored_ids", empty).alias("stored_ids"), "rows"
    )


# The seventeen data columns a re-import shares with the flat catalog view.
REIMPORT_COLUMNS = (
    "specimen_description",
    "specimen_cost",
    "taxon_id",
    *TAXON_NAMES,
    "gathering_date",
    "gathering_responsible",
    "site_id",
    "latitude",
    "longitude",
    "site_description",
)


def _as_text(c: Column, name: str) -> Column:
    if name == "gathering_date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def reimport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields where a complete re-imported row differs from the stored catalog."""
    tables = read_catalog_tables(spark, data_dir)
    stored_ids = tables["specimen"].select("specimen_id").where(F.col("specimen_id").isNotNull()).distinct()
    staged = cleaning.drop_incomplete(staging(spark, data_dir)).join(stored_ids, "specimen_id", "left_semi")
    s = staged.select("specimen_id", *[F.col(c).alias(f"s_{c}") for c in REIMPORT_COLUMNS])
    c = denormalize(tables).select("specimen_id", *[F.col(x).alias(f"c_{x}") for x in REIMPORT_COLUMNS])
    pairs = s.join(c, "specimen_id")
    entries = []
    for name in REIMPORT_COLUMNS:
        left, right = F.col(f"s_{name}"), F.col(f"c_{name}")
        if name == "gathering_responsible":
            same = match_key(left).eqNullSafe(match_key(right))
        else:
            same = left.eqNullSafe(right)
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                _as_text(left, name).alias("staged_value"),
                _as_text(right, name).alias("stored_value"),
                (~same).alias("differs"),
            )
        )
    return (
        pairs.select("specimen_id", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.differs"))
        .select("specimen_id", "e.column_name", "e.staged_value", "e.stored_value")
        .distinct()
    )


# Child rank -> parent rank, for checking the flat taxonomy's hierarchy.
RANK_PARENTS = (
    ("genus_name", "family_name"),
    ("family_name", "order_name"),
    ("order_name", "class_name"),
    ("class_name", "phylum_division_name"),
    ("phylum_division_name", "kingdom_name"),
)


def taxonomy_rank_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names placed under more than one parent across stored taxa and the import."""
    stored = read_table(spark, data_dir, "taxon").select(*RANKS).distinct()
    imported = cleaning.drop_incomplete(staging(spark, data_dir)).select(*RANKS)
    rows = stored.unionByName(imported)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("rank"), F.col(c).alias("name"), F.col(p).alias("parent")) for c, p in RANK_PARENTS])
    )
    return (
        rows.select(pairs.alias("p"))
        .select("p.*")
        .where(F.col("name").isNotNull() & F.col("parent").isNotNull())
        .distinct()
        .groupBy("rank", "name")
        .agg(F.array_sort(F.collect_list("parent")).alias("parents"))
        .where(F.size("parents") >= 2)
    )


def specimens_per_taxon_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued specimens and taxa at every rank from kingdom to genus."""
    specimen = read_table(spark, data_dir, "specimen").select("specimen_id", "taxon_id").where(
        F.col("specimen_id").isNotNull()
    ).distinct()
    taxon = read_table(spark, data_dir, "taxon").distinct().withColumn("_stored", F.lit(True))
    ranks = RANKS[:-1]
    joined = specimen.join(taxon.select("taxon_id", "_stored", *ranks), "taxon_id", "left")
    missing = F.col("_stored").isNull()
    per_rank = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("rank"),
                    F.when(missing, F.lit(None).cast("string")).otherwise(F.col(r)).alias("name"),
                    missing.alias("rank_missing"),
                )
                for r in ranks
            ]
        )
    )
    return (
        joined.select("specimen_id", "taxon_id", per_rank.alias("r"))
        .select("specimen_id", "taxon_id", "r.*")
        .groupBy("rank", "name", "rank_missing")
        .agg(F.count_distinct("specimen_id").alias("specimens"), F.count_distinct("taxon_id").alias("taxa"))
    )


def gatherings_per_responsible_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collecting events and specimens per collector and calendar year."""
    gathering = (
        read_table(spark, data_dir, "gathering")
        .where(F.col("gathering_id").isNotNull())
        .select("gathering_id", "gathering_responsible_id", F.year("gathering_date").alias("year"))
        .distinct()
    )
    names = (
        read_table(spark, data_dir, "gathering_responsible")
        .groupBy("gathering_responsible_id")
        .agg(F.min("name").alias("name"))
    )
    specimens = read_table(spark, data_dir, "specimen").select("specimen_id", "gathering_id").where(
        F.col("specimen_id").isNotNull()
    ).distinct()
    return (
        gathering.join(specimens, "gathering_id", "left")
        .groupBy("gathering_responsible_id", "year")
        .agg(F.count_distinct("gathering_id").alias("gatherings"), F.count_distinct("specimen_id").alias("specimens"))
        .join(names, "gathering_responsible_id", "left")
        .select("gathering_responsible_id", F.col("year").cast("int"), "name", "gatherings", "specimens")
    )


def import_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per import batch: rows, incomplete rows, specimens, copies, repeats, stored ids and late rows."""
    rows = staging(spark, data_dir)
    month_start = F.add_months(F.lit("2007-01-01").cast("date"), F.col("import_batch") - 1)
    base = rows.groupBy("import_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~cleaning.is_complete(), F.lit(1))).alias("incomplete"),
        F.count("specimen_id").alias("_with_id"),
        F.count(F.when(F.col("imported_at") < F.to_timestamp_ntz(month_start), F.lit(1))).alias("late"),
        F.min("imported_at").alias("min_imported_at"),
        F.max("imported_at").alias("max_imported_at"),
    )
    ids = rows.where(F.col("specimen_id").isNotNull()).select("import_batch", "specimen_id").distinct()
    first_batch = ids.groupBy("specimen_id").agg(F.min("import_batch").alias("_first"))
    stored = (
        read_table(spark, data_dir, "specimen").select("specimen_id").where(F.col("specimen_id").isNotNull()).distinct()
        .withColumn("_stored", F.lit(1))
    )
    per_id = (
        ids.join(first_batch, "specimen_id")
        .join(stored, "specimen_id", "left")
        .groupBy("import_batch")
        .agg(
            F.count(F.lit(1)).alias("specimens"),
            F.count(F.when(F.col("_first") < F.col("import_batch"), F.lit(1))).alias("seen_before"),
            F.count("_stored").alias("stored"),
        )
    )
    return base.join(per_id, "import_batch", "left").select(
        "import_batch",
        "rows",
        "incomplete",
        F.coalesce("specimens", F.lit(0)).alias("specimens"),
        (F.col("_with_id") - F.coalesce("specimens", F.lit(0))).alias("extra_copies"),
        F.coalesce("seen_before", F.lit(0)).alias("seen_before"),
        F.coalesce("stored", F.lit(0)).alias("stored"),
        "late",
        "min_imported_at",
        "max_imported_at",
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blank strings, distinct values and longest text of every staging column.

    The columns are unpivoted into (column, value) pairs so one distinct
    aggregate, combined map-side, counts distinct values for all twenty.
    """
    rows = staging(spark, data_dir)
    text = {f.name for f in STAGING_SCHEMA.fields if f.dataType.simpleString() == "string"}
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(c in text).alias("is_text"))
                for c in STAGING_COLUMNS
            ]
        )
    )
    per_value = (
        rows.select(pairs.alias("p"))
        .select("p.*")
        .groupBy("column_name", "is_text", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_text") & (F.trim("value") == ""), F.col("n")).otherwise(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.char_length("value"))).cast("int").alias("max_length"),
    )
    # An empty import still has a profile.
    columns = spark.createDataFrame([(c,) for c in STAGING_COLUMNS], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("nulls", "empties", "distinct_values")]
    return columns.join(profile, "column_name", "left").select("column_name", *counts, "max_length")


def read_catalog_table(spark: SparkSession, data_dir: str, table: str = "gathering") -> DataFrame:
    """One stored catalog table with its declared schema, rows as stored."""
    return read_table(spark, data_dir, table)


def lookup_specimen_by_id(spark: SparkSession, data_dir: str, specimen_id: int | None = None) -> DataFrame:
    """Stored specimen rows with one specimen_id (by default the largest stored id)."""
    specimen = read_table(spark, data_dir, "specimen")
    if specimen_id is None:
        specimen_id = specimen.agg(F.max("specimen_id")).first()[0]
    return specimen.where(F.col("specimen_id") == F.lit(specimen_id).cast("bigint"))


def first_gathering_place(gathering: DataFrame, largest: bool = False):
    """(date, site) of the stored gathering with the smallest (or largest) id."""
    order = F.col("gathering_id").desc() if largest else F.col("gathering_id").asc()
    row = (
        gathering.where(F.col("gathering_id").isNotNull())
        .orderBy(order, F.col("gathering_date").asc_nulls_last(), F.col("site_id").asc_nulls_last())
        .select("gathering_date", "site_id")
        .first()
    )
    return (row[0], row[1]) if row else (None, None)


def gatherings_at(gathering: DataFrame, gathering_date, site_id) -> DataFrame:
    """Stored gatherings on a date at a site, whatever the responsible."""
    return gathering.where(
        (F.col("gathering_date") == F.lit(gathering_date).cast("date")) & (F.col("site_id") == F.lit(site_id).cast("bigint"))
    )


def lookup_gatherings_by_date_site(spark: SparkSession, data_dir: str, gathering_date=None, site_id=None) -> DataFrame:
    """Stored gatherings on a date at a site (by default those of the smallest gathering id)."""
    gathering = read_table(spark, data_dir, "gathering")
    if gathering_date is None and site_id is None:
        gathering_date, site_id = first_gathering_place(gathering)
    return gatherings_at(gathering, gathering_date, site_id)


def conform_specimen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen insert requests with ids converted to integers and a validity flag."""
    return requests.conform_specimen_requests(read_source(spark, data_dir, "specimen_requests")).select(
        "request_id", "specimen_id", "taxon_id", "gathering_id", "specimen_description", "specimen_cost", "valid"
    )


def conform_gathering_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gathering insert requests with date and ids converted and a validity flag."""
    return requests.conform_gathering_requests(read_source(spark, data_dir, "gathering_requests")).select(
        "request_id", "gathering_date", "gathering_responsible_id", "site_id", "valid"
    )


def gathering_request_time_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid gathering requests with a time of day whose key already names stored gatherings."""
    conformed = requests.conform_gathering_requests(read_source(spark, data_dir, "gathering_requests"))
    timed = conformed.where(F.col("valid") & request_time_of_day("date_text"))
    stored = (
        read_table(spark, data_dir, "gathering")
        .where(F.col("gathering_id").isNotNull())
        .select("gathering_id", *requests.GATHERING_KEY)
        .distinct()
        .groupBy(*requests.GATHERING_KEY)
        .agg(F.array_sort(F.collect_list("gathering_id")).alias("matching_ids"))
    )
    return timed.join(stored, requests.GATHERING_KEY).select("request_id", "date_text", "matching_ids")


RESPONSIBLE_NAME_VARIANTS_SQL = """
WITH sp AS (SELECT gathering_responsible AS s, count(*) AS n FROM specimen_staging
            WHERE gathering_responsible IS NOT NULL GROUP BY 1)
SELECT rtrim(lower(s)) AS match_key, list_sort(list(s)) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM sp GROUP BY 1 HAVING count(*) >= 2
"""

MATCH_RESPONSIBLE_NAMES_SQL = """
WITH sp AS (SELECT gathering_responsible AS spelling, count(*) AS rows FROM specimen_staging
            WHERE gathering_responsible IS NOT NULL GROUP BY 1),
     st AS (SELECT rtrim(lower(name)) AS k, list_sort(list(DISTINCT gathering_responsible_id)) AS ids
            FROM gathering_responsible WHERE name IS NOT NULL AND gathering_responsible_id IS NOT NULL GROUP BY 1)
SELECT spelling, rtrim(lower(spelling)) AS match_key, coalesce(st.ids, CAST([] AS BIGINT[])) AS stored_ids, rows
FROM sp LEFT JOIN st ON st.k = rtrim(lower(spelling))
"""

IMPORT_BATCH_SUMMARY_SQL = """
WITH base AS (
  SELECT import_batch, count(*) AS rows,
         count(*) FILTER (WHERE specimen_id IS NULL OR taxon_id IS NULL OR specimen_cost IS NULL OR gathering_date IS NULL
                          OR gathering_responsible IS NULL OR latitude IS NULL OR longitude IS NULL
                          OR site_description IS NULL) AS incomplete,
         count(specimen_id) AS with_id,
         count(*) FILTER (WHERE imported_at < CAST(date_add(DATE '2007-01-01', to_months(CAST(import_batch - 1 AS INTEGER))) AS TIMESTAMP)) AS late,
         min(imported_at) AS min_imported_at, max(imported_at) AS max_imported_at
  FROM specimen_staging GROUP BY 1),
ids AS (SELECT DISTINCT import_batch, specimen_id FROM specimen_staging WHERE specimen_id IS NOT NULL),
firsts AS (SELECT specimen_id, min(import_batch) AS f FROM ids GROUP BY 1),
stored AS (SELECT DISTINCT specimen_id FROM specimen WHERE specimen_id IS NOT NULL),
per AS (SELECT ids.import_batch, count(*) AS specimens,
               count(*) FILTER (WHERE firsts.f < ids.import_batch) AS seen_before,
               count(stored.specimen_id) AS stored
        FROM ids JOIN firsts USING (specimen_id) LEFT JOIN stored USING (specimen_id) GROUP BY 1)
SELECT base.import_batch, rows, incomplete, coalesce(specimens, 0) AS specimens,
       with_id - coalesce(specimens, 0) AS extra_copies, coalesce(seen_before, 0) AS seen_before,
       coalesce(stored, 0) AS stored, late, min_imported_at, max_imported_at
FROM base LEFT JOIN per USING (import_batch)
"""

GATHERINGS_PER_RESPONSIBLE_YEAR_SQL = """
WITH g AS (SELECT DISTINCT gathering_id, gathering_responsible_id, CAST(year(gathering_date) AS INTEGER) AS year
           FROM gathering WHERE gathering_id IS NOT NULL),
     s AS (SELECT DISTINCT specimen_id, gathering_id FROM specimen WHERE specimen_id IS NOT NULL),
     n AS (SELECT gathering_responsible_id, min(name) AS name FROM gathering_responsible GROUP BY 1)
SELECT g.gathering_responsible_id, g.year, n.name, count(DISTINCT g.gathering_id) AS gatherings,
       count(DISTINCT s.specimen_id) AS specimens
FROM g LEFT JOIN s ON s.gathering_id = g.gathering_id
       LEFT JOIN n ON n.gathering_responsible_id = g.gathering_responsible_id
GROUP BY 1, 2, 3
"""

TAXONOMY_RANK_CONFLICTS_SQL = """
WITH r AS (
  SELECT DISTINCT kingdom_name, phylum_division_name, class_name, order_name, family_name, genus_name, species_name FROM taxon
  UNION ALL
  SELECT kingdom_name, phylum_division_name, class_name, order_name, family_name, genus_name, species_name
  FROM specimen_staging
  WHERE specimen_id IS NOT NULL AND taxon_id IS NOT NULL AND specimen_cost IS NOT NULL AND gathering_date IS NOT NULL
    AND gathering_responsible IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND site_description IS NOT NULL),
p AS (
  SELECT 'genus_name' AS rank, genus_name AS name, family_name AS parent FROM r
  UNION ALL SELECT 'family_name', family_name, order_name FROM r
  UNION ALL SELECT 'order_name', order_name, class_name FROM r
  UNION ALL SELECT 'class_name', class_name, phylum_division_name FROM r
  UNION ALL SELECT 'phylum_division_name', phylum_division_name, kingdom_name FROM r),
d AS (SELECT DISTINCT * FROM p WHERE name IS NOT NULL AND parent IS NOT NULL)
SELECT rank, name, list_sort(list(parent)) AS parents FROM d GROUP BY 1, 2 HAVING count(*) >= 2
"""

DENORMALIZE_CATALOG_SQL = """
SELECT s.specimen_id, s.specimen_description, s.specimen_cost, s.taxon_id,
       t.kingdom_name, t.phylum_division_name, t.class_name, t.order_name, t.family_name, t.genus_name,
       t.species_name, t.scientific_name, s.gathering_id, g.gathering_date, g.gathering_responsible_id,
       r.name AS gathering_responsible, g.site_id, si.latitude, si.longitude, si.site_description
FROM (SELECT DISTINCT * FROM specimen) s
LEFT JOIN (SELECT DISTINCT * FROM taxon) t ON s.taxon_id = t.taxon_id
LEFT JOIN (SELECT DISTINCT * FROM gathering) g ON s.gathering_id = g.gathering_id
LEFT JOIN (SELECT DISTINCT * FROM gathering_responsible) r ON g.gathering_responsible_id = r.gathering_responsible_id
LEFT JOIN (SELECT DISTINCT * FROM site) si ON g.site_id = si.site_id
"""

READ_CATALOG_TABLE_SQL = """
SELECT gathering_id, gathering_date, gathering_responsible_id, site_id FROM gathering
"""

CONFORM_SPECIMEN_REQUESTS_SQL = """
WITH c AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(trim(specimen_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(specimen_id) AS BIGINT) END AS specimen_id,
         CASE WHEN regexp_full_match(trim(taxon_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(taxon_id) AS BIGINT) END AS taxon_id,
         CASE WHEN regexp_full_match(trim(gathering_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(gathering_id) AS BIGINT) END AS gathering_id,
         specimen_description, specimen_cost
  FROM specimen_requests)
SELECT *, specimen_id IS NOT NULL AND taxon_id IS NOT NULL AND gathering_id IS NOT NULL AS valid FROM c
"""

_COMPLETE = (
    "specimen_id IS NOT NULL AND taxon_id IS NOT NULL AND specimen_cost IS NOT NULL AND gathering_date IS NOT NULL"
    " AND gathering_responsible IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    " AND site_description IS NOT NULL"
)


def _conflicts_sql(key: str, values: list[str], stored: str, stored_filter: str, extra: str = "") -> str:
    cols = ", ".join(values)
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM v.{c}" for c in values)
    return f"""
WITH v AS (SELECT {key}, {cols}, count(*) AS n FROM specimen_staging WHERE {_COMPLETE} {extra} GROUP BY ALL),
st AS (SELECT DISTINCT {key}, {cols} FROM {stored} WHERE {key} IS NOT NULL {stored_filter}),
ids AS (SELECT DISTINCT {key} FROM {stored} WHERE {key} IS NOT NULL),
m AS (SELECT v.*, EXISTS (SELECT 1 FROM st s WHERE s.{key} = v.{key} AND {same}) AS matched FROM v),
g AS (SELECT {key}, count(*) AS versions, {key} IN (SELECT {key} FROM ids) AS is_stored,
             bool_and(matched) AS all_matched, CAST(sum(n) AS BIGINT) AS rows FROM m GROUP BY {key})
SELECT {key}, versions, is_stored, is_stored AND all_matched AS matches_stored, rows FROM g
WHERE versions > 1 OR (is_stored AND NOT all_matched)
"""


CONFLICTING_TAXON_ATTRIBUTES_SQL = _conflicts_sql("taxon_id", list(TAXON_NAMES), "taxon", "")
CONFLICTING_SITE_ATTRIBUTES_SQL = _conflicts_sql(
    "site_id",
    ["latitude", "longitude", "site_description"],
    "site",
    "AND latitude IS NOT NULL AND longitude IS NOT NULL AND site_description IS NOT NULL",
    "AND site_id IS NOT NULL",
)

_RANK_UNION = " UNION ALL ".join(
    f"SELECT '{r}' AS rank, CASE WHEN missing THEN NULL ELSE {r} END AS name, missing AS rank_missing, specimen_id, taxon_id FROM j"
    for r in RANKS[:-1]
)
SPECIMENS_PER_TAXON_RANK_SQL = f"""
WITH s AS (SELECT DISTINCT specimen_id, taxon_id FROM specimen WHERE specimen_id IS NOT NULL),
t AS (SELECT DISTINCT * FROM taxon),
j AS (SELECT s.specimen_id, s.taxon_id, t.taxon_id IS NULL AS missing, t.* EXCLUDE (taxon_id)
      FROM s LEFT JOIN t ON s.taxon_id = t.taxon_id),
u AS ({_RANK_UNION})
SELECT rank, name, rank_missing, count(DISTINCT specimen_id) AS specimens, count(DISTINCT taxon_id) AS taxa
FROM u GROUP BY 1, 2, 3
"""

STAGING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({f.name}) = '')" if f.dataType.simpleString() == "string" else "0")
    + f" AS empties, count(DISTINCT {f.name}) AS distinct_values, "
    + (f"CAST(max(length({f.name})) AS INTEGER)" if f.dataType.simpleString() == "string" else "CAST(NULL AS INTEGER)")
    + " AS max_length FROM specimen_staging"
    for f in STAGING_SCHEMA.fields
)

LOOKUP_SPECIMEN_BY_ID_SQL = """
SELECT * FROM specimen WHERE specimen_id = (SELECT max(specimen_id) FROM specimen)
"""

LOOKUP_GATHERINGS_BY_DATE_SITE_SQL = """
WITH f AS (SELECT gathering_date, site_id FROM gathering WHERE gathering_id IS NOT NULL
           ORDER BY gathering_id, gathering_date NULLS LAST, site_id NULLS LAST LIMIT 1)
SELECT g.* FROM gathering g JOIN f ON g.gathering_date = f.gathering_date AND g.site_id = f.site_id
"""

_DATE_RE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,7})?)?"
_CONFORMED_GATHERING_SQL = f"""
c AS (
  SELECT request_id, gathering_date AS date_text,
         CASE WHEN regexp_full_match(gathering_date, '{_DATE_RE}')
                   AND coalesce(TRY_CAST(nullif(regexp_extract(gathering_date, '{_DATE_RE}', 3), '') AS INTEGER) <= 23, true)
                   AND coalesce(TRY_CAST(nullif(regexp_extract(gathering_date, '{_DATE_RE}', 4), '') AS INTEGER) <= 59, true)
                   AND coalesce(TRY_CAST(nullif(regexp_extract(gathering_date, '{_DATE_RE}', 5), '') AS INTEGER) <= 59, true)
              THEN TRY_CAST(regexp_extract(gathering_date, '{_DATE_RE}', 1) AS DATE) END AS gathering_date,
         CASE WHEN regexp_full_match(trim(gathering_responsible_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(gathering_responsible_id) AS BIGINT) END AS gathering_responsible_id,
         CASE WHEN regexp_full_match(trim(site_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(site_id) AS BIGINT) END AS site_id,
         regexp_extract(gathering_date, '{_DATE_RE}', 2) AS time_part
  FROM gathering_requests),
v AS (SELECT *, gathering_date IS NOT NULL AND gathering_responsible_id IS NOT NULL AND site_id IS NOT NULL AS valid FROM c)"""

CONFORM_GATHERING_REQUESTS_SQL = f"""WITH {_CONFORMED_GATHERING_SQL}
SELECT request_id, gathering_date, gathering_responsible_id, site_id, valid FROM v"""

GATHERING_REQUEST_TIME_COLLISIONS_SQL = f"""WITH {_CONFORMED_GATHERING_SQL},
t AS (SELECT * FROM v WHERE valid AND time_part <> ''
      AND NOT regexp_full_match(time_part, '[ T]00:00:00(\\.0*)?'))
SELECT t.request_id, t.date_text, list_sort(list(DISTINCT g.gathering_id)) AS matching_ids
FROM t JOIN gathering g ON g.gathering_date = t.gathering_date AND g.gathering_responsible_id = t.gathering_responsible_id
     AND g.site_id = t.site_id AND g.gathering_id IS NOT NULL
GROUP BY t.request_id, t.date_text
"""


def _reimport_sql() -> str:
    def text(alias: str, c: str) -> str:
        return f"strftime({alias}.{c}, '%Y-%m-%d')" if c == "gathering_date" else f"CAST({alias}.{c} AS VARCHAR)"

    def same(c: str) -> str:
        if c == "gathering_responsible":
            return "rtrim(lower(s.gathering_responsible)) IS NOT DISTINCT FROM rtrim(lower(d.gathering_responsible))"
        return f"s.{c} IS NOT DISTINCT FROM d.{c}"

    diffs = " UNION ALL ".join(
        f"SELECT s.specimen_id, '{c}' AS column_name, {text('s', c)} AS staged_value, {text('d', c)} AS stored_value "
        f"FROM s JOIN d USING (specimen_id) WHERE NOT ({same(c)})"
        for c in REIMPORT_COLUMNS
    )
    return f"""
WITH d AS ({DENORMALIZE_CATALOG_SQL}),
s AS (SELECT * FROM specimen_staging WHERE {_COMPLETE}
      AND specimen_id IN (SELECT specimen_id FROM specimen WHERE specimen_id IS NOT NULL))
SELECT DISTINCT * FROM ({diffs})
"""


REIMPORT_CHANGES_SQL = _reimport_sql()
