"""The five ordered loads that turn cleaned staging rows into new catalog rows.

Order: taxon, responsible, site, gathering, specimen.  Each later load sees
what the earlier ones add.  Stored rows are never changed: a key already
stored keeps its stored attributes, and a new key whose staging rows
disagree on its attributes (or break a length limit) is withheld rather than
loaded with an arbitrary version.

Names of responsibles match on :func:`herbarium.functions.match_key`; every
other value compares exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herbarium.functions import match_key, trimmed_length
from herbarium.model import RANK_LIMIT, RANKS, TAXON_NAMES, TEXT_LIMIT
from herbarium.operators.cleaning import drop_incomplete, survivor_order
from herbarium.operators.key_filter import bitmaps, key_cells, maybe_listed
from herbarium.operators.keys import assign_keys, high_water
from herbarium.session import materialize

GATHERING_KEY = ["gathering_date", "gathering_responsible_id", "site_id"]
SITE_VALUES = ["latitude", "longitude", "site_description"]
TAXON_LIMITS = {**{c: RANK_LIMIT for c in RANKS}, "scientific_name": TEXT_LIMIT}
SITE_LIMITS = {"latitude": TEXT_LIMIT, "longitude": TEXT_LIMIT}

# The import batch a row belongs to while loads are planned.
BATCH = "_batch"
# What the rows of one collecting event in one import batch share.
EVENT = [BATCH, "gathering_date", "responsible_key", "site_id"]
# Stored rows are known from before the first batch.
ALWAYS = -(2**31)


def _within(limits: dict[str, int]):
    cond = F.lit(True)
    for c, n in limits.items():
        cond = cond & F.coalesce(trimmed_length(c) <= n, F.lit(True))
    return cond


def load_taxon(clean: DataFrame, taxon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New taxa with one consistent name set within limits, and the withheld ids."""
    one = clean.withColumn(BATCH, F.lit(0))
    added, withheld = _first_accepted(one, "taxon_id", list(TAXON_NAMES), taxon, TAXON_LIMITS)
    return added.drop(BATCH), withheld.drop(BATCH)


def load_site(clean: DataFrame, site: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New sites with one consistent coordinate and description set, and the withheld ids."""
    one = clean.withColumn(BATCH, F.lit(0))
    added, withheld = _first_accepted(one, "site_id", SITE_VALUES, site, SITE_LIMITS)
    return added.drop(BATCH), withheld.drop(BATCH)


def stored_responsible_keys(responsible: DataFrame, exact_names: bool = False) -> DataFrame:
    """Match key -> number of distinct stored ids and the smallest of them."""
    return (
        responsible.where(F.col("name").isNotNull() & F.col("gathering_responsible_id").isNotNull())
        .select(match_key("name", exact_names).alias("responsible_key"), "gathering_responsible_id")
        .distinct()
        .groupBy("responsible_key")
        .agg(
            F.count(F.lit(1)).alias("stored_ids"),
            F.min("gathering_responsible_id").alias("gathering_responsible_id"),
        )
    )


def new_responsible_names(clean: DataFrame, responsible: DataFrame) -> DataFrame:
    """One spelling per match key that no stored name has, limits respected (no ids yet)."""
    spellings = (
        clean.select(F.col("gathering_responsible").alias("name"))
        .where(F.col("name").isNotNull() & (trimmed_length("name") <= TEXT_LIMIT))
        .withColumn("responsible_key", match_key("name"))
        .groupBy("responsible_key")
        .agg(F.min("name").alias("name"))
    )
    return spellings.join(stored_responsible_keys(responsible), "responsible_key", "left_anti")


def load_responsible(clean: DataFrame, responsible: DataFrame, start: int | None = None) -> DataFrame:
    """New responsibles (responsible_key, gathering_responsible_id, name).

    Ids continue after ``start``, by default the highest stored id; a caller
    that knows the highest id ever issued passes it, so deleted ids are not reused.
    """
    new = new_responsible_names(clean, responsible)
    if start is None:
        start = high_water(responsible, "gathering_responsible_id")
    return assign_keys(new, ["responsible_key"], "gathering_responsible_id", start)


def new_gathering_candidates(rows_with_ids: DataFrame, gathering: DataFrame) -> DataFrame:
    """Distinct (date, responsible id, site) of the rows that no stored gathering has."""
    cands = rows_with_ids.where(F.col("site_id").isNotNull()).select(*GATHERING_KEY).distinct()
    return cands.join(gathering.select(*GATHERING_KEY), GATHERING_KEY, "left_anti")


@dataclass
class CatalogDelta:
    """Rows each table gains from a cleaned import, plus what was held back.

    Every frame carries ``_batch``: the import batch whose load adds (or
    withholds) the row.  A single load uses one batch.
    """

    taxon: DataFrame
    gathering_responsible: DataFrame
    site: DataFrame
    gathering: DataFrame
    specimen: DataFrame
    withheld_taxon: DataFrame
    withheld_site: DataFrame
    outcome_rows: DataFrame  # one row per (batch, clean row) with the first reason it is held back
    starts: dict[str, int]  # generated ids of each table continue after these

    def additions(self, with_batch: bool = False) -> dict[str, DataFrame]:
        extra = [BATCH] if with_batch else []
        cols = {
            "taxon": ["taxon_id", *TAXON_NAMES],
            "gathering_responsible": ["gathering_responsible_id", "name"],
            "site": ["site_id", *SITE_VALUES],
            "gathering": ["gathering_id", *GATHERING_KEY],
            "specimen": ["specimen_id", "specimen_description", "specimen_cost", "taxon_id", "gathering_id"],
        }
        frames = {
            "taxon": self.taxon,
            "gathering_responsible": self.gathering_responsible,
            "site": self.site,
            "gathering": self.gathering,
            "specimen": self.specimen,
        }
        return {name: frames[name].select(*cols[name], *extra) for name in cols}


def _first_accepted(clean: DataFrame, key: str, values: list[str], stored: DataFrame, limits: dict[str, int]):
    """Per new key, the first batch with exactly one value set within limits.

    Returns (added, withheld): added carries the key, its value set and the
    batch that adds it; withheld lists (batch, key) pairs held back while
    the key was still unknown, with the number of versions.
    """
    # Few keys of an import are new.  Written once, their list has a known size, so Spark can send it to
    # the rows; value sets of stored keys are then never shuffled.
    new_keys = materialize(clean.select(key).where(F.col(key).isNotNull()).distinct().join(stored.select(key), key, "left_anti"))
    versions = clean.select(BATCH, key, *values).join(new_keys, key, "left_semi").distinct().withColumn("_ok", _within(limits))
    per_batch = versions.groupBy(BATCH, key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.col("_ok").cast("int")).alias("_ok"),
        *[F.first(c).alias(c) for c in values],
    )
    good = (F.col("versions") == 1) & (F.col("_ok") == 1)
    # At most one row per (batch, key) remains, so a window per key is small and never skewed.
    decided = per_batch.withColumn("_added", F.min(F.when(good, F.col(BATCH))).over(Window.partitionBy(key)))
    added = decided.where(F.col(BATCH) == F.col("_added")).select(key, *values, BATCH)
    withheld = decided.where(F.col("_added").isNull() | (F.col(BATCH) < F.col("_added"))).select(
        BATCH, key, "versions", (F.col("_ok") == 1).alias("within_limits")
    )
    return added, withheld


def plan_batched_load(
    clean: DataFrame,
    stored: dict[str, DataFrame],
    issued: dict[str, int] | None = None,
    reuse_outcome: bool = False,
    exact_names: bool = False,
) -> CatalogDelta:
    """The five ordered loads for every import batch of ``clean`` at once.

    ``clean`` holds one cleaned row per (``_batch``, specimen_id).  The
    result equals loading the batches one after another in ascending order,
    each seeing what earlier ones stored: a key is added by the first batch
    in which it qualifies, and from then on counts as stored.  Computing all
    batches in one plan replaces a sequence of small jobs by a few shuffles,
    whatever the number of batches.  Generated ids grow with the batch, as
    they would in sequence.  With ``reuse_outcome`` the per-row outcome is
    written once, without the columns of its gathering, for callers that read
    it in several actions.  With
    ``exact_names`` collectors' names must match character for character
    instead of by :func:`herbarium.functions.match_key`.
    """
    issued = issued or {}
    starts = {}
    for name, key in (("gathering_responsible", "gathering_responsible_id"), ("gathering", "gathering_id")):
        starts[name] = max(issued.get(name, 0), high_water(stored[name], key))

    taxon_new, taxon_withheld = _first_accepted(clean, "taxon_id", list(TAXON_NAMES), stored["taxon"], TAXON_LIMITS)
    site_new, site_withheld = _first_accepted(clean, "site_id", SITE_VALUES, stored["site"], SITE_LIMITS)

    stored_keys = stored_responsible_keys(stored["gathering_responsible"], exact_names)
    spellings = (
        clean.select(BATCH, F.col("gathering_responsible").alias("name"))
        .where(F.col("name").isNotNull() & (trimmed_length("name") <= TEXT_LIMIT))
        .withColumn("responsible_key", match_key("name", exact_names))
        .groupBy(BATCH, "responsible_key")
        .agg(F.min("name").alias("name"))
        .join(stored_keys, "responsible_key", "left_anti")
    )
    responsible_rows = spellings.withColumn(
        "_added", F.min(BATCH).over(Window.partitionBy("responsible_key"))
    ).where(F.col(BATCH) == F.col("_added"))
    responsible_new = assign_keys(
        responsible_rows.select(BATCH, "responsible_key", "name"),
        ["responsible_key"],
        "gathering_responsible_id",
        starts["gathering_responsible"],
        group=BATCH,
    )

    resolvable = (
        stored_keys.where(F.col("stored_ids") == 1)
        .select("responsible_key", "gathering_responsible_id", F.lit(ALWAYS).alias("_r_from"))
        .unionByName(
            responsible_new.select("responsible_key", "gathering_responsible_id", F.col(BATCH).alias("_r_from"))
        )
    )
    # Both lists are short, and what an import batch holds of a key that is not withheld is known by then.
    taxon_withheld, site_withheld = materialize(taxon_withheld), materialize(site_withheld)

    # Sites, collectors and gatherings are looked up once for each event of a batch, not for each of its specimens.
    named = clean.withColumn("responsible_key", match_key("gathering_responsible", exact_names))
    events = materialize(
        named.select(*EVENT)
        .where(F.col("site_id").isNotNull())
        .distinct()
        .join(site_withheld.select(BATCH, "site_id", F.lit(True).alias("_site_withheld")), [BATCH, "site_id"], "left")
        .join(resolvable, "responsible_key", "left")
        .select(
            *EVENT,
            "gathering_responsible_id",
            F.col("_site_withheld").isNull().alias("_site_known"),
            (F.col("_r_from").isNotNull() & (F.col(BATCH) >= F.col("_r_from"))).alias("_responsible_known"),
        )
    )
    usable = events.where("_site_known AND _responsible_known")
    candidates = usable.select(BATCH, *GATHERING_KEY).distinct().join(
        stored["gathering"].select(*GATHERING_KEY), GATHERING_KEY, "left_anti"
    )
    first_use = candidates.groupBy(*GATHERING_KEY).agg(F.min(BATCH).alias(BATCH))
    gathering_new = assign_keys(
        first_use, GATHERING_KEY, "gathering_id", starts["gathering"], group=BATCH
    ).select("gathering_id", *GATHERING_KEY, BATCH)

    keys = (
        stored["gathering"]
        .select("gathering_id", *GATHERING_KEY)
        .where(F.col("gathering_id").isNotNull())
        .distinct()
        .groupBy(*GATHERING_KEY)
        .agg(F.count(F.lit(1)).alias("gathering_ids"), F.min("gathering_id").alias("gathering_id"))
        .withColumn("_g_from", F.lit(ALWAYS))
        .unionByName(
            gathering_new.select(
                *GATHERING_KEY, F.lit(1).cast("long").alias("gathering_ids"), "gathering_id", F.col(BATCH).alias("_g_from")
            )
        )
    )
    found = events.join(keys, GATHERING_KEY, "left").drop("gathering_responsible_id")
    stored_specimens = (
        stored["specimen"].select("specimen_id").where(F.col("specimen_id").isNotNull()).distinct()
        .withColumn("_stored", F.lit(True))
    )
    # The stored specimens come last: the window below needs the rows dealt by specimen as well.
    checked = (
        named.select(*EVENT, "specimen_id", "specimen_description", "specimen_cost", "taxon_id")
        .join(taxon_withheld.select(BATCH, "taxon_id", F.lit(True).alias("_taxon_withheld")), [BATCH, "taxon_id"], "left")
        .join(found, EVENT, "left")
        .join(stored_specimens, "specimen_id", "left")
    )
    first_reason = (
        F.when(F.col("_stored").isNotNull(), F.lit("stored"))
        .when(F.col("site_id").isNull(), F.lit("no_site"))
        .when(F.col("taxon_id").isNull() | F.col("_taxon_withheld").isNotNull(), F.lit("taxon_withheld"))
        .when(~F.col("_site_known"), F.lit("site_withheld"))
        .when(~F.col("_responsible_known"), F.lit("responsible_unresolved"))
        .when((F.col("gathering_ids") == 1) & (F.col(BATCH) >= F.col("_g_from")), F.lit("loaded"))
        .otherwise(F.lit("ambiguous_gathering"))
    )
    checked = checked.withColumn("_reason", first_reason)
    # One clean row per (batch, specimen_id): the window per specimen holds at most one row per batch.
    first_load = F.min(F.when(F.col("_reason") == "loaded", F.col(BATCH))).over(Window.partitionBy("specimen_id"))
    outcome = (
        checked.withColumn("_loaded", first_load)
        .withColumn(
            "outcome",
            F.when(F.col("_loaded").isNotNull() & (F.col(BATCH) > F.col("_loaded")), F.lit("stored")).otherwise(
                F.col("_reason")
            ),
        )
        .withColumn("gathering_is_new", F.col("_g_from") != F.lit(ALWAYS))
        .select(
            BATCH,
            "specimen_id",
            "specimen_description",
            "specimen_cost",
            "taxon_id",
            "gathering_id",
            "gathering_date",
            "site_id",
            "responsible_key",
            "gathering_is_new",
            "outcome",
        )
    )
    if reuse_outcome:
        outcome = materialize(outcome.drop("gathering_date", "site_id", "responsible_key", "gathering_is_new"))
    specimen_new = outcome.where(F.col("outcome") == "loaded").select(
        "specimen_id", "specimen_description", "specimen_cost", "taxon_id", "gathering_id", BATCH
    )
    return CatalogDelta(
        taxon=taxon_new,
        gathering_responsible=responsible_new,
        site=site_new,
        gathering=gathering_new,
        specimen=specimen_new,
        withheld_taxon=taxon_withheld,
        withheld_site=site_withheld,
        outcome_rows=outcome,
        starts=starts,
    )


def plan_catalog_load(
    clean: DataFrame, stored: dict[str, DataFrame], issued: dict[str, int] | None = None
) -> CatalogDelta:
    """The five ordered loads for one import; each sees the rows the earlier ones add.

    Generated ids continue after the highest stored one, or the highest ever
    ``issued`` for the table where the caller knows a higher one.
    """
    return plan_batched_load(clean.withColumn(BATCH, F.lit(0)), stored, issued)


def clean_batches(staging: DataFrame, batch: str = "import_batch") -> DataFrame:
    """Cleaned rows of every import batch on its own: one per (batch, specimen_id).

    Whole rows are wide, so only those whose key may occur again are shuffled to choose a survivor.
    """
    key = [batch, "specimen_id"]
    complete = drop_incomplete(staging)
    repeated = complete.groupBy(*key).count().where("count > 1")
    filled = materialize(bitmaps(repeated.select(F.explode(key_cells(*key)).alias("cell"))))
    flagged = maybe_listed(complete, key, filled, "_again")
    w = Window.partitionBy(*key).orderBy(*survivor_order(staging.columns))
    survivors = flagged.where("_again").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return flagged.where("NOT _again").unionByName(survivors).drop("_again").withColumn(BATCH, F.col(batch))


def staging_outcome(staging: DataFrame, delta: CatalogDelta, batch: Column | None = None) -> DataFrame:
    """Per staged specimen_id (NULL included) and batch: its rows and the first reason it is held back."""
    batch = batch if batch is not None else F.lit(0)
    counts = staging.withColumn(BATCH, batch).groupBy(BATCH, "specimen_id").agg(
        F.count(F.lit(1)).alias("staging_rows")
    )
    outcomes = delta.outcome_rows.select(BATCH, "specimen_id", "outcome")
    return counts.join(outcomes, [BATCH, "specimen_id"], "left").select(
        BATCH, "specimen_id", F.coalesce("outcome", F.lit("incomplete")).alias("outcome"), "staging_rows"
    )
