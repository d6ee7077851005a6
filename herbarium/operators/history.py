"""What became of records over the imports: versions of a specimen, and the quarantine's ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herbarium.model import REQUIRED_FIELDS
from herbarium.operators.cleaning import drop_incomplete, is_complete

VERSIONED = ["specimen_description", "specimen_cost", "taxon_id"]


def specimen_history(staging: DataFrame, specimen: DataFrame) -> DataFrame:
    """Versions of every specimen's description, cost and taxon, with the time from and until which each held.

    A specimen's states are its stored row, then its complete staging rows by imported_at;
    rows equal to the state before continue its version.  Of several rows at one time only one counts:
    the latest batch's, then the greatest values.  Identical copies fall together before the
    states of a specimen meet, so one task sees at most a row for each time it was imported.
    """
    latest = F.max(F.struct("import_batch", "taxon_id", "specimen_cost", "specimen_description")).alias("state")
    imported = drop_incomplete(staging).groupBy("specimen_id", F.col("imported_at").alias("valid_from")).agg(latest)
    states = (
        specimen.where("specimen_id IS NOT NULL")
        .select("specimen_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *VERSIONED)
        .distinct()
        .unionByName(imported.select("specimen_id", "valid_from", *[f"state.{c}" for c in VERSIONED]))
    )
    in_time = Window.partitionBy("specimen_id").orderBy(F.col("valid_from").asc_nulls_first(), *VERSIONED)
    now = F.struct(*VERSIONED)
    starts = states.withColumn("before", F.lag(now).over(in_time)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(now))
    return starts.select(
        "specimen_id",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        *VERSIONED,
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def quarantine_ledger(staging: DataFrame) -> DataFrame:
    """When each specimen entered the quarantine, and the batch that released it (NULL while it waits).

    A specimen enters when the first batch that holds it has no complete row of it, and
    leaves with the first batch that has one.  Both follow from two minima, so one aggregate
    covers all batches.  ``missing_fields`` are those that no row of the specimen has.
    """
    complete = is_complete()
    found = staging.where("specimen_id IS NOT NULL").groupBy("specimen_id").agg(
        F.min("import_batch").alias("quarantined_in"),
        F.min(F.when(complete, F.col("import_batch"))).alias("released_in"),
        F.count(F.when(~complete, 1)).alias("incomplete_rows"),
        F.array_compact(F.array(*[F.when(F.count(c) == 0, c) for c in REQUIRED_FIELDS])).alias("missing_fields"),
    )
    return found.where("released_in IS NULL OR released_in > quarantined_in")


def waiting_rows(staging: DataFrame, ledger: DataFrame) -> DataFrame:
    """The staging rows still in quarantine: those of waiting specimens, and all without a specimen_id."""
    waiting = ledger.where("released_in IS NULL").select("specimen_id")
    return staging.join(waiting, "specimen_id", "left_semi").unionByName(staging.where("specimen_id IS NULL"))
