"""Completeness filter, quarantine and de-duplication on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from herbarium.model import REQUIRED_FIELDS
from herbarium.operators import cleaning
from tests.conftest import staging_frame, staging_row


def test_each_missing_required_field_drops_the_row(spark):
    rows = [staging_row(i, **{c: None}) for i, c in enumerate(REQUIRED_FIELDS, start=1) if c != "specimen_id"]
    rows.append(staging_row(None))
    df = staging_frame(spark, rows)
    assert cleaning.drop_incomplete(df).count() == 0
    quarantined = cleaning.quarantine_incomplete(df).collect()
    assert sorted(tuple(r["missing_fields"]) for r in quarantined) == sorted((c,) for c in REQUIRED_FIELDS)


def test_optional_null_and_empty_strings_are_values(spark):
    df = staging_frame(spark, [staging_row(1, species_name=None, latitude="", site_id=None, longitude="  ")])
    assert cleaning.drop_incomplete(df).count() == 1
    assert cleaning.quarantine_incomplete(df).count() == 0


def test_missing_fields_follow_the_declared_order(spark):
    df = staging_frame(spark, [staging_row(1, site_description=None, taxon_id=None, latitude=None)])
    (row,) = cleaning.quarantine_incomplete(df).collect()
    assert row["missing_fields"] == ["taxon_id", "latitude", "site_description"]


def test_incomplete_copy_never_displaces_a_complete_one(spark):
    early_incomplete = staging_row(1, specimen_cost=None, import_batch=1)
    later_complete = staging_row(1, specimen_cost="5.00", import_batch=2)
    df = staging_frame(spark, [early_incomplete, later_complete])
    (row,) = cleaning.clean_staging(df).collect()
    assert row["specimen_cost"] == "5.00"
    # Without the filter first, the earlier incomplete copy would win.
    (raw,) = cleaning.dedup_by_key(df, "specimen_id").collect()
    assert raw["specimen_cost"] is None


def test_survivor_is_a_whole_input_row_and_independent_of_partitioning(spark):
    rows = [
        staging_row(1, specimen_description="b", import_batch=3),
        staging_row(1, specimen_description="a", import_batch=3),
        staging_row(1, specimen_description=None, import_batch=3),
        staging_row(2, imported_at=dt.datetime(2007, 3, 1)),
        staging_row(2, imported_at=dt.datetime(2007, 2, 1), specimen_cost="7"),
    ]
    df = staging_frame(spark, rows)
    results = set()
    for n in (1, 3, 7):
        out = cleaning.clean_staging(df.repartition(n)).orderBy("specimen_id").collect()
        results.add(tuple(tuple(r) for r in out))
    assert len(results) == 1
    out = dict((r["specimen_id"], r) for r in cleaning.clean_staging(df).collect())
    assert out[1]["specimen_description"] == "a"
    assert out[2]["specimen_cost"] == "7"
    assert {tuple(r) for r in out.values()} <= {tuple(staging_frame(spark, [r]).first()) for r in rows}


def test_clean_counts_are_observed(spark):
    df = staging_frame(spark, [staging_row(1), staging_row(1), staging_row(2, taxon_id=None)])
    clean, counts = cleaning.clean_staging_observed(df)
    assert clean.count() == 1
    assert counts.as_dict() == {"staging": 3, "complete": 2, "clean": 1}


def test_rank_duplicates_numbers_one_to_copies(spark):
    df = staging_frame(spark, [staging_row(1), staging_row(1), staging_row(1, specimen_cost="3"), staging_row(2)])
    ranked = cleaning.rank_duplicates(df).select("specimen_id", "copies", "rn").collect()
    by_id = {}
    for r in ranked:
        by_id.setdefault(r["specimen_id"], []).append((r["copies"], r["rn"]))
    assert sorted(by_id[1]) == [(3, 1), (3, 2), (3, 3)]
    assert by_id[2] == [(1, 1)]


def test_drop_incomplete_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "staging.parquet")
    staging_frame(spark, [staging_row(1)]).write.parquet(path)
    plan = cleaning.drop_incomplete(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(specimen_cost)" in plan and "PushedFilters" in plan
    assert F is not None


def test_ranks_cover_one_to_copies_even_for_a_hot_key(spark, sf001):
    from pyspark.sql import functions as G

    rows = spark.read.parquet(f"{sf001}/specimen_staging.parquet").where(G.col("specimen_id").isNotNull())
    # Make one id hold a third of the rows, as a re-sent batch under a bogus id would.
    third = rows.count() // 3
    hot = rows.limit(third).withColumn("specimen_id", G.lit(-1).cast("bigint"))
    skewed = rows.unionByName(hot)
    ranked = cleaning.rank_duplicates(skewed).groupBy("specimen_id").agg(
        G.count(G.lit(1)).alias("n"), G.max("copies").alias("copies"), G.min("copies").alias("c0"),
        G.min("rn").alias("lo"), G.max("rn").alias("hi"), G.countDistinct("rn").alias("distinct"),
    )
    bad = ranked.where("n != copies OR c0 != copies OR lo != 1 OR hi != n OR distinct != n").count()
    assert bad == 0
    assert ranked.where(G.col("specimen_id") == -1).first()["n"] >= third
