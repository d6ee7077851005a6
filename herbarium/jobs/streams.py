"""Streaming jobs run over the data folder's staging import and request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herbarium.session import new_workspace
from herbarium.sources.growing_catalog import GrowingCatalog
from herbarium.sources.tables import read_catalog_tables, read_source, table_path
from herbarium.streaming import staging_streams


def stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging import into the catalog; rows added per table."""
    catalog = GrowingCatalog(spark, data_dir, new_workspace(spark, "stream-load"))
    return staging_streams.stream_load(catalog, table_path(data_dir, "specimen_staging"))


def stream_dedup_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged specimen once, its earliest row, as records stream in."""
    return staging_streams.stream_dedup(spark, new_workspace(spark, "stream-dedup"), table_path(data_dir, "specimen_staging"))


def stream_import_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day counts of imported and incomplete rows."""
    return staging_streams.stream_daily_counts(
        spark, new_workspace(spark, "stream-daily"), table_path(data_dir, "specimen_staging")
    )


def stream_quarantine_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete staging rows diverted to a quarantine table as they stream in."""
    return staging_streams.stream_quarantine(
        spark, new_workspace(spark, "stream-quarantine"), table_path(data_dir, "specimen_staging")
    )


def stream_specimen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen insert requests applied as they stream in; one status per request."""
    path = table_path(data_dir, "specimen_requests")
    schema = read_source(spark, data_dir, "specimen_requests").schema
    tables = read_catalog_tables(spark, data_dir)
    decided = staging_streams.stream_requests(spark, tables, new_workspace(spark, "stream-requests"), path, schema)
    return decided.select("request_id", "status", "specimen_id")
