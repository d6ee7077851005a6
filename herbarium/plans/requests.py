"""Guarded single-record inserts and removals, applied a whole request log at a time.

A request log is applied as if its requests ran one after another in order
of requested_at, then request_id.  Instead of looping, each outcome is
derived with grouped aggregates: for every key, the first request that
passes all checks is the one that inserts (or deletes), earlier failing
ones keep their own status and later ones become duplicates (or find
nothing left).  Hot keys are no problem: the per-key aggregates combine
map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herbarium.functions import parse_request_date, strict_bigint, trimmed_length
from herbarium.model import RANK_LIMIT, RANKS, TEXT_LIMIT

ORDER = ["requested_at", "request_id"]


def _order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def conform_specimen_requests(requests: DataFrame) -> DataFrame:
    """Specimen insert arguments converted to the stored types, with a validity flag."""
    ids = {c: strict_bigint(c) for c in ("specimen_id", "taxon_id", "gathering_id")}
    out = requests.select(
        "request_id",
        "requested_at",
        *[v.alias(c) for c, v in ids.items()],
        "specimen_description",
        "specimen_cost",
    )
    valid = F.col("specimen_id").isNotNull() & F.col("taxon_id").isNotNull() & F.col("gathering_id").isNotNull()
    return out.withColumn("valid", valid)


def conform_gathering_requests(requests: DataFrame) -> DataFrame:
    """Gathering insert arguments converted to the stored types, with a validity flag."""
    out = requests.select(
        "request_id",
        "requested_at",
        F.col("gathering_date").alias("date_text"),
        parse_request_date("gathering_date").alias("gathering_date"),
        strict_bigint("gathering_responsible_id").alias("gathering_responsible_id"),
        strict_bigint("site_id").alias("site_id"),
    )
    valid = (
        F.col("gathering_date").isNotNull()
        & F.col("gathering_responsible_id").isNotNull()
        & F.col("site_id").isNotNull()
    )
    return out.withColumn("valid", valid)


def _first_passing(candidates: DataFrame, key: list[str], passes: Column) -> DataFrame:
    """Per key, the order key of the first request that passes the final check."""
    return (
        candidates.where(passes)
        .groupBy(*key)
        .agg(F.min(_order_key()).alias("_winner"))
    )


def _guarded_status(
    conformed: DataFrame,
    key: list[str],
    well_formed: Column,
    stored_keys: DataFrame,
    refs_ok: Column,
) -> DataFrame:
    """Status of each request: rejected, duplicate or inserted, as a sequence of calls would give.

    ``well_formed`` rejects before the duplicate test, ``refs_ok`` after it.
    """
    flagged = conformed.withColumn("_well_formed", well_formed).withColumn("_refs_ok", refs_ok)
    stored = stored_keys.select(*key).distinct().withColumn("_stored", F.lit(True))
    flagged = flagged.join(stored, key, "left")
    candidates = flagged.where(F.col("_well_formed") & F.col("_stored").isNull())
    winners = _first_passing(candidates, key, F.col("_refs_ok"))
    decided = flagged.join(winners, key, "left")
    order = _order_key()
    status = (
        F.when(~F.col("_well_formed"), F.lit("rejected"))
        .when(F.col("_stored"), F.lit("duplicate"))
        .when(F.col("_winner").isNotNull() & (order > F.col("_winner")), F.lit("duplicate"))
        .when(~F.col("_refs_ok"), F.lit("rejected"))
        .otherwise(F.lit("inserted"))
    )
    return decided.withColumn("status", status).drop("_winner", "_stored")


def apply_specimen_requests(requests: DataFrame, specimen: DataFrame, taxon: DataFrame, gathering: DataFrame) -> DataFrame:
    """Every specimen request with its status; inserted rows carry the arguments as typed."""
    conformed = conform_specimen_requests(requests)
    taxa = taxon.select("taxon_id").where(F.col("taxon_id").isNotNull()).distinct().withColumn("_t", F.lit(True))
    gatherings = (
        gathering.select("gathering_id").where(F.col("gathering_id").isNotNull()).distinct().withColumn("_g", F.lit(True))
    )
    with_refs = conformed.join(taxa, "taxon_id", "left").join(gatherings, "gathering_id", "left")
    cost_ok = F.coalesce(trimmed_length("specimen_cost") <= TEXT_LIMIT, F.lit(True))
    stored = specimen.select("specimen_id").where(F.col("specimen_id").isNotNull())
    return _guarded_status(
        with_refs,
        ["specimen_id"],
        F.col("valid") & cost_ok,
        stored,
        F.col("_t").isNotNull() & F.col("_g").isNotNull(),
    )


def conform_taxon_requests(requests: DataFrame) -> DataFrame:
    names = [c for c in requests.columns if c not in ("request_id", "requested_at", "taxon_id")]
    return requests.select("request_id", "requested_at", strict_bigint("taxon_id").alias("taxon_id"), *names)


def taxon_names_fit() -> Column:
    """True when every rank and the scientific name keep their length limits."""
    fit = F.coalesce(trimmed_length("scientific_name") <= TEXT_LIMIT, F.lit(True))
    for c in RANKS:
        fit = fit & F.coalesce(trimmed_length(c) <= RANK_LIMIT, F.lit(True))
    return fit


def apply_taxon_requests(requests: DataFrame, taxon: DataFrame) -> DataFrame:
    """Every taxon request with its status; names are kept exactly as typed."""
    conformed = conform_taxon_requests(requests)
    stored = taxon.select("taxon_id").where(F.col("taxon_id").isNotNull())
    return _guarded_status(
        conformed, ["taxon_id"], F.col("taxon_id").isNotNull() & taxon_names_fit(), stored, F.lit(True)
    )


GATHERING_KEY = ["gathering_date", "gathering_responsible_id", "site_id"]


def apply_gathering_requests(
    requests: DataFrame, gathering: DataFrame, responsible: DataFrame, site: DataFrame
) -> DataFrame:
    """Every gathering request with its status, guarded on (date, responsible, site).

    The date is compared as a date, so a time of day never makes a stored
    event look new.
    """
    conformed = conform_gathering_requests(requests)
    people = (
        responsible.select("gathering_responsible_id").where(F.col("gathering_responsible_id").isNotNull())
        .distinct().withColumn("_r", F.lit(True))
    )
    sites = site.select("site_id").where(F.col("site_id").isNotNull()).distinct().withColumn("_s", F.lit(True))
    with_refs = conformed.join(people, "gathering_responsible_id", "left").join(sites, "site_id", "left")
    stored = gathering.select(*GATHERING_KEY)
    return _guarded_status(
        with_refs, GATHERING_KEY, F.col("valid"), stored, F.col("_r").isNotNull() & F.col("_s").isNotNull()
    )


REMOVAL_KEYS = {
    "specimen": ["specimen_id"],
    "taxon": ["taxon_id"],
    "gathering": ["gathering_date", "site_id"],
}


def plan_removals(requests: DataFrame, specimen: DataFrame, taxon: DataFrame, gathering: DataFrame) -> DataFrame:
    """Status and rows_deleted of each removal request, applied in request order.

    Specimens have no children, so the first valid request for a specimen
    id deletes all its rows.  A specimen row stops blocking its taxon and
    gathering once its id is deleted, so a taxon (or a gathering place) can
    be deleted by the first request that comes after every specimen row
    referring to it has been released; earlier requests are refused and
    later ones find nothing left.
    """
    req = requests.withColumn("target", F.lower("target_table")).withColumn("_order", _order_key())
    needed = (
        F.when(F.col("target") == "specimen", F.col("specimen_id").isNotNull())
        .when(F.col("target") == "taxon", F.col("taxon_id").isNotNull())
        .when(F.col("target") == "gathering", F.col("gathering_date").isNotNull() & F.col("site_id").isNotNull())
        .otherwise(F.lit(False))
    )
    req = req.withColumn("_valid", needed)

    spec_rows = specimen.where(F.col("specimen_id").isNotNull()).groupBy("specimen_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    spec_req = req.where(F.col("_valid") & (F.col("target") == "specimen"))
    # When each specimen id is deleted: the first valid request naming it.
    released = spec_req.groupBy("specimen_id").agg(F.min("_order").alias("_released"))

    # For every specimen row: when it stops referring to its parents (NULL = never).
    spec_refs = specimen.select("specimen_id", "taxon_id", "gathering_id").join(released, "specimen_id", "left")

    def blockers(frame: DataFrame, key: list[str]) -> DataFrame:
        # _open: some referring row is never released; _last: the latest release otherwise.
        return frame.groupBy(*key).agg(
            F.max(F.col("_released").isNull().cast("int")).alias("_open"),
            F.max("_released").alias("_last"),
        )

    taxon_block = blockers(spec_refs.where(F.col("taxon_id").isNotNull()), ["taxon_id"])
    places = (
        gathering.select("gathering_id", "gathering_date", "site_id")
        .where(F.col("gathering_date").isNotNull() & F.col("site_id").isNotNull())
        .distinct()
    )
    place_block = blockers(spec_refs.join(places, "gathering_id"), ["gathering_date", "site_id"])
    taxon_rows = taxon.where(F.col("taxon_id").isNotNull()).groupBy("taxon_id").agg(F.count(F.lit(1)).alias("_rows"))
    place_rows = (
        gathering.where(F.col("gathering_date").isNotNull() & F.col("site_id").isNotNull())
        .groupBy("gathering_date", "site_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )

    def parent_status(target: str, key: list[str], rows: DataFrame, block: DataFrame) -> DataFrame:
        r = req.where(F.col("_valid") & (F.col("target") == target)).join(rows, key, "left").join(block, key, "left")
        blocked = F.coalesce(F.col("_open") == 1, F.lit(False)) | (
            F.col("_last").isNotNull() & (F.col("_last") > F.col("_order"))
        )
        r = r.withColumn("_blocked", blocked)
        winners = r.where(F.col("_rows").isNotNull() & ~F.col("_blocked")).groupBy(*key).agg(
            F.min("_order").alias("_winner")
        )
        r = r.join(winners, key, "left")
        status = (
            F.when(F.col("_rows").isNull(), F.lit("none"))
            .when(F.col("_winner").isNotNull() & (F.col("_order") > F.col("_winner")), F.lit("none"))
            .when(F.col("_blocked"), F.lit("refused"))
            .otherwise(F.lit("deleted"))
        )
        return r.select(
            "request_id",
            status.alias("status"),
            F.when(status == "deleted", F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_deleted"),
            *[F.col(k) for k in ("specimen_id", "taxon_id", "gathering_date", "site_id")],
            F.col("target"),
        )

    spec_status = (
        spec_req.join(spec_rows, "specimen_id", "left")
        .join(released, "specimen_id", "left")
        .select(
            "request_id",
            F.when(F.col("_rows").isNull() | (F.col("_order") > F.col("_released")), F.lit("none"))
            .otherwise(F.lit("deleted"))
            .alias("status"),
            F.when(F.col("_rows").isNotNull() & (F.col("_order") == F.col("_released")), F.col("_rows"))
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("rows_deleted"),
            "specimen_id",
            "taxon_id",
            "gathering_date",
            "site_id",
            "target",
        )
    )
    invalid = req.where(~F.col("_valid")).select(
        "request_id",
        F.lit("invalid").alias("status"),
        F.lit(0).cast("bigint").alias("rows_deleted"),
        "specimen_id",
        "taxon_id",
        "gathering_date",
        "site_id",
        "target",
    )
    return (
        spec_status.unionByName(parent_status("taxon", ["taxon_id"], taxon_rows, taxon_block))
        .unionByName(parent_status("gathering", ["gathering_date", "site_id"], place_rows, place_block))
        .unionByName(invalid)
    )


def survivors_after_removals(plan: DataFrame, specimen: DataFrame, taxon: DataFrame, gathering: DataFrame):
    """The rows of the three tables that remain once the deleted requests are applied."""
    deleted = plan.where(F.col("status") == "deleted")
    spec_ids = deleted.where(F.col("target") == "specimen").select("specimen_id").distinct()
    taxon_ids = deleted.where(F.col("target") == "taxon").select("taxon_id").distinct()
    places = deleted.where(F.col("target") == "gathering").select("gathering_date", "site_id").distinct()
    return (
        specimen.join(spec_ids, "specimen_id", "left_anti"),
        taxon.join(taxon_ids, "taxon_id", "left_anti"),
        gathering.join(places, ["gathering_date", "site_id"], "left_anti"),
    )
