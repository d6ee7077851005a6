"""Merging responsibles and gatherings that are stored several times under different ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herbarium.functions import match_key
from herbarium.model import CATALOG
from herbarium.operators.cleaning import is_complete
from herbarium.plans.requests import GATHERING_KEY
from herbarium.session import materialize


@dataclass
class Merge:
    """The ids merged away, and the three tables without them."""

    merged: DataFrame  # table_name, removed_id, kept_id, child_rows
    tables: dict[str, DataFrame]


def _kept_ids(table: DataFrame, id_column: str, key: list[str]) -> DataFrame:
    """removed_id -> kept_id, the smallest id with the same natural key."""
    rows = table.where(is_complete([id_column, *key])).select(id_column, *key).distinct()
    kept = rows.groupBy(*key).agg(F.min(id_column).alias("kept_id"))
    ids = rows.join(kept, key).groupBy(F.col(id_column).alias("removed_id")).agg(F.min("kept_id").alias("kept_id"))
    return materialize(ids.where("removed_id <> kept_id"))


def _repointed(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The table with references to removed ids replaced; other references stay, whole or broken."""
    replaced = table.join(ids, table[column] == ids["removed_id"], "left")
    return replaced.select(*[F.coalesce("kept_id", column).alias(c) if c == column else table[c] for c in table.columns])


def merge_duplicates(stored: dict[str, DataFrame]) -> Merge:
    """Merge responsibles by name, then gatherings by date, responsible and site, into the smallest id.

    Gatherings can become equal only because their responsibles were merged, so they come second.
    """
    people, gathering, specimen = (stored[name] for name in ("gathering_responsible", "gathering", "specimen"))
    person_ids = _kept_ids(people.withColumn("key", match_key("name")), "gathering_responsible_id", ["key"])
    moved = materialize(_repointed(gathering, "gathering_responsible_id", person_ids))
    event_ids = _kept_ids(moved, "gathering_id", GATHERING_KEY)

    def listed(name: str, ids: DataFrame, children: DataFrame, column: str) -> DataFrame:
        counts = children.groupBy(F.col(column).alias("removed_id")).agg(F.count("*").alias("child_rows"))
        return ids.join(counts, "removed_id", "left").select(
            F.lit(name).alias("table_name"), "removed_id", "kept_id", F.coalesce("child_rows", F.lit(0)).alias("child_rows")
        )

    merged = listed("gathering_responsible", person_ids, gathering, "gathering_responsible_id").unionByName(
        listed("gathering", event_ids, specimen, "gathering_id")
    )

    def remaining(table: DataFrame, name: str, ids: DataFrame) -> DataFrame:
        key = CATALOG[name].primary_key
        return table.join(ids, table[key] == ids["removed_id"], "left_anti")

    return Merge(
        merged,
        {
            "gathering_responsible": remaining(people, "gathering_responsible", person_ids),
            "gathering": remaining(moved, "gathering", event_ids),
            "specimen": _repointed(specimen, "gathering_id", event_ids),
        },
    )
