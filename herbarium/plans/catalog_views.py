"""Views over the stored catalog: the flat rejoin and the compositions built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from herbarium.model import TAXON_NAMES


def denormalize(tables: dict[str, DataFrame]) -> DataFrame:
    """One flat row per distinct stored specimen row and each distinct matching parent row.

    Left joins keep specimens whose parents are missing.  The parents are
    joined by their keys; Spark broadcasts a side when its statistics show
    it is small and falls back to a shuffle join otherwise, and adaptive
    execution splits skewed keys (a field station holding many specimens).
    """
    specimen = tables["specimen"].distinct()
    taxon = tables["taxon"].distinct()
    gathering = tables["gathering"].distinct()
    responsible = (
        tables["gathering_responsible"].distinct().withColumnRenamed("name", "gathering_responsible")
    )
    site = tables["site"].distinct()
    return (
        specimen.join(taxon, "taxon_id", "left")
        .join(gathering, "gathering_id", "left")
        .join(responsible, "gathering_responsible_id", "left")
        .join(site, "site_id", "left")
        .select(
            "specimen_id",
            "specimen_description",
            "specimen_cost",
            "taxon_id",
            *TAXON_NAMES,
            "gathering_id",
            "gathering_date",
            "gathering_responsible_id",
            "gathering_responsible",
            "site_id",
            "latitude",
            "longitude",
            "site_description",
        )
    )
