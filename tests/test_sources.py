"""Typed reads fail on broken schemas; a failed append leaves the table unchanged."""

import pytest
from pyspark.sql import functions as F

from herbarium.jobs import catalog_writes, reports, staging
from herbarium.model import CATALOG
from herbarium.sources.growing_catalog import create_empty_tables
from herbarium.sources.tables import read_table
from herbarium.sources.tables import SchemaMismatch
from tests.conftest import staging_frame, staging_row
from tests.helpers import gathering_row, write_folder


def test_missing_or_mistyped_staging_column_fails(spark, tmp_path):
    base = staging_frame(spark, [staging_row(1)])
    base.drop("imported_at").write.parquet(str(tmp_path / "a" / "specimen_staging.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column imported_at"):
        staging.read_staging_typed(spark, str(tmp_path / "a"))
    base.withColumn("site_id", F.col("site_id").cast("string")).write.parquet(
        str(tmp_path / "b" / "specimen_staging.parquet")
    )
    with pytest.raises(SchemaMismatch, match="site_id is string"):
        staging.read_staging_typed(spark, str(tmp_path / "b"))


def test_extra_columns_are_ignored(spark, tmp_path):
    staging_frame(spark, [staging_row(1)]).withColumn("note", F.lit("x")).write.parquet(
        str(tmp_path / "specimen_staging.parquet")
    )
    df = staging.read_staging_typed(spark, str(tmp_path))
    assert "note" not in df.columns and df.count() == 1


def test_unknown_catalog_table_fails(spark, tmp_path):
    folder = write_folder(spark, tmp_path, [staging_row(1)])
    with pytest.raises(ValueError, match="unknown catalog table"):
        reports.read_catalog_table(spark, folder, "datos")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_failed_append_adds_nothing(spark, tmp_path, ansi):
    folder = write_folder(spark, tmp_path / "data", [staging_row(1)], gathering=[gathering_row(7)])
    stored = read_table(spark, folder, "gathering")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        # The first column does not convert to the target's bigint id.
        bad = spark.createDataFrame([("seven", "1991-01-13", "2", "2216")], "a string, b string, c string, d string")
        with pytest.raises(Exception, match="gathering.gathering_id cannot hold seven"):
            catalog_writes.append_by_position(spark, "gathering", stored, bad)
        good = spark.createDataFrame([("8", "1991-01-14", "2", None)], "a string, b string, c string, d string")
        after = catalog_writes.append_by_position(spark, "gathering", stored, good)
        assert sorted((r["gathering_id"], r["site_id"]) for r in after.collect()) == [(7, 2216), (8, None)]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_empty_tables_are_typed_and_created_once(spark, tmp_path):
    for _ in range(2):
        create_empty_tables(spark, str(tmp_path / "new"))
    for name, spec in CATALOG.items():
        table = read_table(spark, str(tmp_path / "new"), name)
        assert table.count() == 0 and table.schema == spec.schema
