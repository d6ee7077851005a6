"""Cleaning the staging import: completeness filter, quarantine and de-duplication.

Cleaning never changes its input.  Completeness is checked first and
de-duplication second, so an incomplete copy of a specimen can never
displace a complete one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from herbarium.model import ENTITY_COLUMNS, REQUIRED_FIELDS, STAGING_COLUMNS, STAGING_DATA_COLUMNS
from herbarium.session import materialize


def is_complete(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """True when none of the required fields is NULL; empty strings are values.

    Written as a conjunction of IS NOT NULL tests (not ``dropna``) so that the
    predicates reach the Parquet scan.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_fields(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Names of the required fields that are NULL, in the declared order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows with every required value present, repeats kept."""
    return df.where(is_complete(required))


def quarantine_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows missing a required value, with the names of the missing fields."""
    return df.where(~is_complete(required)).withColumn("missing_fields", missing_fields(required))


def survivor_order(columns: Sequence[str] = STAGING_COLUMNS) -> list[Column]:
    """Deterministic preference among copies of one specimen.

    The earliest import wins (smallest import_batch, then imported_at); the
    data columns break any remaining tie so the choice never depends on
    partitioning or file order.
    """
    first = [c for c in ("import_batch", "imported_at") if c in columns]
    rest = [c for c in columns if c not in first and c != "specimen_id"]
    return [F.col(c).asc_nulls_last() for c in first + rest]


def rank_duplicates(
    df: DataFrame, key: str = "specimen_id", order: Sequence[Column] | None = None, buckets: int = 64
) -> DataFrame:
    """Number the rows within each key 1..copies (rn) and count them (copies).

    Which copy gets which number is free, so the work is split to survive a
    key holding a large share of the rows, be they equal or not: rows are dealt
    to ``buckets`` sub-groups in turn (and written once, so that the deal stays), numbered within
    (key, bucket) under ``order``, and each sub-group's numbers are shifted
    by the sizes of the key's earlier sub-groups, taken from a small table of
    per-(key, bucket) counts.  No task ever holds more than one bucket of a key.
    """
    order = list(order) if order is not None else survivor_order(df.columns)
    salted = materialize(df.withColumn("_bucket", F.pmod(F.monotonically_increasing_id(), F.lit(buckets))))
    local = salted.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    sizes = salted.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(key)
    offsets = sizes.select(
        key,
        "_bucket",
        (F.sum("_n").over(by_key.orderBy("_bucket")) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(by_key).alias("copies"),
    )
    return (
        local.join(offsets, [key, "_bucket"])
        .withColumn("rn", (F.col("_offset") + F.col("_rn")).cast("int"))
        .drop("_bucket", "_rn", "_offset")
    )


def dedup_by_key(df: DataFrame, key: str = "specimen_id", order: Sequence[Column] | None = None) -> DataFrame:
    """Keep one whole row per non-NULL key: the first under ``order``.

    A filter on ``row_number() == 1`` lets Catalyst plan a partial top-1 per
    key before the shuffle, so copies are thinned map-side.
    """
    order = list(order) if order is not None else survivor_order(df.columns)
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def clean_staging(staging: DataFrame) -> DataFrame:
    """Drop incomplete rows, then keep one whole row per specimen_id."""
    return dedup_by_key(drop_incomplete(staging), "specimen_id")


@dataclass
class CleanCounts:
    """Row counts gathered while a cleaned frame is computed, without extra jobs."""

    staging: Observation
    complete: Observation
    clean: Observation

    def as_dict(self) -> dict[str, int]:
        return {
            "staging": self.staging.get["rows"],
            "complete": self.complete.get["rows"],
            "clean": self.clean.get["rows"],
        }


def clean_staging_observed(staging: DataFrame) -> tuple[DataFrame, CleanCounts]:
    """:func:`clean_staging` with row counts before and after both steps.

    The counts are Spark observations: they are filled in by the first action
    on the returned frame, at no extra scan.
    """
    counts = CleanCounts(Observation("staging"), Observation("complete"), Observation("clean"))
    rows = F.count(F.lit(1)).alias("rows")
    observed = staging.observe(counts.staging, rows)
    complete = drop_incomplete(observed).observe(counts.complete, rows)
    clean = dedup_by_key(complete, "specimen_id").observe(counts.clean, rows)
    return clean, counts


def project_entity(df: DataFrame, entity: str) -> DataFrame:
    """One entity's columns under the target's names, rows and NULLs kept as they are."""
    if entity not in ENTITY_COLUMNS:
        raise ValueError(f"unknown entity {entity!r}; expected one of {sorted(ENTITY_COLUMNS)}")
    return df.select(*[F.col(src).alias(dst) for dst, src in ENTITY_COLUMNS[entity].items()])


def data_tuple(columns: Sequence[str] = STAGING_DATA_COLUMNS) -> Column:
    """A struct of the given columns; structs compare NULL-safely in distinct and group by."""
    return F.struct(*[F.col(c) for c in columns])
