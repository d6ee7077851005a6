"""Builders of small data folders for the tests; every value in them is invented."""

import datetime as dt

from herbarium.model import CATALOG, STAGING_SCHEMA


def write_folder(spark, folder, staging_rows=(), **tables):
    """Write a data folder: staging rows plus catalog tables (missing ones empty)."""
    spark.createDataFrame(list(staging_rows), STAGING_SCHEMA).write.parquet(f"{folder}/specimen_staging.parquet")
    for name, spec in CATALOG.items():
        spark.createDataFrame(list(tables.get(name, [])), spec.schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def taxon_row(taxon_id, genus="Rubus", family="Rosaceae"):
    return (taxon_id, "Plantae", "Magnoliophyta", "Magnoliopsida", "Rosales", family, genus, f"{genus} sp.", f"{genus} sp. L.")


def site_row(site_id, lat="10.4500", lon="-84.0100", desc="Bosque nuboso"):
    return (site_id, lat, lon, desc)


def gathering_row(gid, date=dt.date(1991, 1, 13), rid=2, site=2216):
    return (gid, date, rid, site)


def rows_shuffled(df):
    """Run the frame; the rows that its shuffles wrote."""
    df.collect()

    def total(node):
        kind = node.getClass().getSimpleName()
        if kind.startswith("Reused"):
            return 0
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(total(children.apply(k)) for k in range(children.size()))

    return total(df._jdf.queryExecution().executedPlan())
