"""The ordered loads on small catalogs that exercise each trap of the original procedures."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from herbarium.jobs import catalog_writes, loads as load_jobs, reports
from herbarium.model import CATALOG
from herbarium.operators.keys import assign_keys
from herbarium.plans import catalog_load, loads
from herbarium.session import materialize
from herbarium.sources.growing_catalog import GrowingCatalog
from tests.conftest import staging_frame, staging_row
from tests.helpers import gathering_row, rows_shuffled, site_row, taxon_row, write_folder


def _added(spark, folder):
    return {r["table_name"]: r["rows_added"] for r in catalog_writes.load_specimen_catalog(spark, folder).collect()}


def test_first_load_into_empty_catalog(spark, tmp_path):
    folder = write_folder(spark, tmp_path, [staging_row(1), staging_row(2, taxon_id=11), staging_row(3, site_id=None)])
    assert _added(spark, folder) == {"taxon": 2, "gathering_responsible": 1, "site": 1, "gathering": 1, "specimen": 2}


def test_second_batch_adds_new_taxon_and_site(spark, tmp_path):
    folder = write_folder(
        spark,
        tmp_path,
        [staging_row(5, taxon_id=99, site_id=3000)],
        taxon=[taxon_row(10)],
        site=[site_row(2216)],
        gathering_responsible=[(2, "Ana Mora")],
        gathering=[gathering_row(7)],
    )
    added = _added(spark, folder)
    assert added["taxon"] == 1 and added["site"] == 1 and added["specimen"] == 1
    assert added["gathering"] == 1 and added["gathering_responsible"] == 0
    (g,) = load_jobs.load_gathering(spark, folder).collect()
    assert g["gathering_id"] == 8 and g["gathering_responsible_id"] == 2


def test_stored_specimen_is_never_updated(spark, tmp_path):
    folder = write_folder(
        spark,
        tmp_path,
        [staging_row(1, specimen_cost="99.99")],
        taxon=[taxon_row(10)],
        site=[site_row(2216)],
        gathering_responsible=[(2, "Ana Mora")],
        gathering=[gathering_row(7)],
        specimen=[(1, "old", "10.00", 10, 7)],
    )
    assert _added(spark, folder)["specimen"] == 0
    changes = {(r["column_name"], r["staged_value"], r["stored_value"]) for r in reports.reimport_changes(spark, folder).collect()}
    assert ("specimen_cost", "99.99", "10.00") in changes
    (outcome,) = load_jobs.staging_load_outcome(spark, folder).collect()
    assert outcome["outcome"] == "stored"


def test_conflicting_new_taxon_is_withheld_and_stored_taxon_kept(spark, tmp_path):
    rows = [staging_row(1, taxon_id=20, genus_name="Rubus"), staging_row(2, taxon_id=20, genus_name="rubus")]
    rows.append(staging_row(3, taxon_id=10, genus_name="Different"))
    rows.append(staging_row(4, taxon_id=30, genus_name="G" * 51))
    rows.append(staging_row(5, taxon_id=31, genus_name="G" * 50 + "   "))
    folder = write_folder(spark, tmp_path, rows, taxon=[taxon_row(10)])
    assert {r["taxon_id"] for r in load_jobs.load_taxon(spark, folder).collect()} == {31}
    outcomes = {r["specimen_id"]: r["outcome"] for r in load_jobs.staging_load_outcome(spark, folder).collect()}
    assert outcomes[1] == outcomes[2] == outcomes[4] == "taxon_withheld"
    assert outcomes[3] == "loaded" and outcomes[5] == "loaded"


def test_names_match_on_lower_case_without_trailing_spaces(spark, tmp_path):
    rows = [
        staging_row(1, gathering_responsible="Ana"),
        staging_row(2, gathering_responsible="ana "),
        staging_row(3, gathering_responsible="Aná"),
        staging_row(4, gathering_responsible="Aná"),
    ]
    folder = write_folder(spark, tmp_path, rows, gathering_responsible=[(5, "ANA")])
    new = load_jobs.load_responsible(spark, folder).collect()
    assert sorted(r["name"] for r in new) == sorted(["Aná", "Aná"])
    assert sorted(r["gathering_responsible_id"] for r in new) == [6, 7]
    ids = {r["specimen_id"]: r["gathering_responsible_id"] for r in load_jobs.resolve_responsible_ids(spark, folder).collect()}
    assert ids == {1: 5, 2: 5}


def test_scalar_lookup_fails_on_ambiguous_name(spark, tmp_path):
    folder = write_folder(spark, tmp_path, [staging_row(1)], gathering_responsible=[(1, "Ana Mora"), (2, "ana mora ")])
    with pytest.raises(Exception, match="several stored ids"):
        load_jobs.scalar_lookup_responsible(spark, folder).collect()
    outcomes = [r["outcome"] for r in load_jobs.staging_load_outcome(spark, folder).collect()]
    assert outcomes == ["responsible_unresolved"]


def test_gathering_key_stored_twice_is_ambiguous(spark, tmp_path):
    folder = write_folder(
        spark,
        tmp_path,
        [staging_row(1)],
        taxon=[taxon_row(10)],
        site=[site_row(2216)],
        gathering_responsible=[(2, "Ana Mora")],
        gathering=[gathering_row(7), gathering_row(8)],
    )
    assert load_jobs.load_specimen(spark, folder).count() == 0
    (fan,) = load_jobs.specimen_gathering_fanout(spark, folder).collect()
    assert fan["gathering_ids"] == [7, 8]


def test_rerun_adds_nothing_and_keeps_ids(spark, tmp_path):
    folder = write_folder(spark, tmp_path, [staging_row(i, taxon_id=i % 3, site_id=100 + i % 2) for i in range(1, 30)])
    catalog = GrowingCatalog(spark, folder, str(tmp_path / "added"))
    staging = spark.read.parquet(f"{folder}/specimen_staging.parquet")
    catalog_load.load_import(catalog, staging)
    first = added_by_load(catalog)
    before = sorted(tuple(r) for r in catalog.read("gathering").collect())
    catalog_load.load_import(catalog, staging)
    assert sum(first.values()) > 0 and added_by_load(catalog) == first
    assert sorted(tuple(r) for r in catalog.read("gathering").collect()) == before


def test_a_load_that_stops_before_its_report_adds_nothing(spark, tmp_path, monkeypatch):
    folder = write_folder(spark, tmp_path, [staging_row(i, import_batch=1 + i % 2) for i in range(1, 9)])
    catalog = GrowingCatalog(spark, folder, str(tmp_path / "added"))
    staging = spark.read.parquet(f"{folder}/specimen_staging.parquet")

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", stop)  # the report is written last
    with pytest.raises(KeyboardInterrupt):
        catalog_load.replay_batches(catalog, staging)
    monkeypatch.undo()
    assert catalog.read("specimen").count() == 0 and catalog.report().count() == 0
    catalog_load.replay_batches(catalog, staging)
    catalog_load.replay_batches(catalog, staging)
    assert catalog.read("specimen").count() == 8
    assert [r.gathering_id for r in catalog.read("gathering").collect()] == [1]


def test_a_load_that_breaks_a_rule_writes_nothing(spark, tmp_path, monkeypatch):
    folder = write_folder(spark, tmp_path, [staging_row(1), staging_row(2)])
    catalog = GrowingCatalog(spark, folder, str(tmp_path / "added"))
    planned = catalog_load.loads.plan_batched_load

    def broken(*args, **kwargs):
        delta = planned(*args, **kwargs)
        return replace(delta, taxon=delta.taxon.limit(0))  # the new specimens lose their taxon

    monkeypatch.setattr(catalog_load.loads, "plan_batched_load", broken)
    with pytest.raises(catalog_load.LoadRejected, match="specimen.taxon_id"):
        catalog_load.load_import(catalog, spark.read.parquet(f"{folder}/specimen_staging.parquet"))
    assert not (tmp_path / "added").exists()


def added_by_load(catalog):
    totals = {}
    for row in catalog.report().collect():
        totals[row.table_name] = totals.get(row.table_name, 0) + row.rows_added
    return totals


def test_round_trip_rejoins_to_the_clean_rows(spark, tmp_path):
    rows = [
        staging_row(i, taxon_id=10 + i % 4, site_id=200 + i % 3, gathering_responsible=["Ana", "Luis", "Eva"][i % 3],
                    gathering_date=dt.date(1990, 1, 1 + i % 5))
        for i in range(1, 40)
    ]
    folder = write_folder(spark, tmp_path, rows)
    catalog = GrowingCatalog(spark, folder, str(tmp_path / "added"))
    catalog_load.load_import(catalog, spark.read.parquet(f"{folder}/specimen_staging.parquet"))
    from herbarium.plans.catalog_views import denormalize

    flat = denormalize(catalog.tables()).select("specimen_id", "taxon_id", "gathering_date", "site_id", "gathering_responsible")
    src = spark.createDataFrame(rows, spark.read.parquet(f"{folder}/specimen_staging.parquet").schema).select(
        "specimen_id", "taxon_id", "gathering_date", "site_id", "gathering_responsible"
    )
    assert sorted(tuple(r) for r in flat.collect()) == sorted(tuple(r) for r in src.collect())


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assigned_ids_are_dense_after_the_start(spark, parts):
    df = spark.range(0, 257).withColumn("k", F.col("id") * 7 % 257).repartition(parts)
    ids = [r["gid"] for r in assign_keys(df, ["k"], "gid", 40).collect()]
    assert sorted(ids) == list(range(41, 41 + 257))


def test_replay_equals_loading_each_batch_in_turn(spark, tmp_path):
    rows = []
    for b in (1, 2, 3):
        for i in range(12):
            sid = b * 100 + i
            rows.append(staging_row(sid, import_batch=b, taxon_id=(i % 4) + b, site_id=300 + (i % 3) * b,
                                    gathering_responsible=["Ana", "Luis", "Eva", "Pia"][(i + b) % 4],
                                    gathering_date=dt.date(1990, b, 1 + i % 3)))
    rows.append(staging_row(101, import_batch=3, specimen_cost="changed"))
    rows.append(staging_row(900, import_batch=1, taxon_id=50, genus_name="X"))
    rows.append(staging_row(901, import_batch=1, taxon_id=50, genus_name="Y"))
    rows.append(staging_row(902, import_batch=2, taxon_id=50, genus_name="Z"))
    folder = write_folder(spark, tmp_path, rows, taxon=[taxon_row(1)])
    staging = spark.read.parquet(f"{folder}/specimen_staging.parquet")

    batched = GrowingCatalog(spark, folder, str(tmp_path / "batched"))
    report = catalog_load.replay_batches(batched, staging).collect()
    got = {(r["import_batch"], r["table_name"]): r["rows_added"] for r in report}

    stepwise = GrowingCatalog(spark, folder, str(tmp_path / "stepwise"))
    want, before = {}, {}
    for b in (1, 2, 3):
        catalog_load.load_import(stepwise, staging.where(F.col("import_batch") == b))
        totals = added_by_load(stepwise)
        want.update({(b, t): n - before.get(t, 0) for t, n in totals.items()})
        before = totals
    assert got == want
    for name in ("taxon", "site", "specimen", "gathering", "gathering_responsible"):
        a = sorted(tuple(r) for r in batched.read(name).collect())
        b = sorted(tuple(r) for r in stepwise.read(name).collect())
        assert a == b, name


def test_exact_name_mode_keeps_case_and_trailing_spaces_apart(spark):
    rows = [staging_row(1, gathering_responsible="Ana"), staging_row(2, gathering_responsible="ana "),
            staging_row(3, gathering_responsible="Aná")]
    from herbarium.model import CATALOG
    from herbarium.operators import cleaning
    from herbarium.plans import loads
    from tests.conftest import staging_frame

    clean = cleaning.clean_staging(staging_frame(spark, rows)).withColumn(loads.BATCH, F.lit(0))
    empty = {name: spark.createDataFrame([], spec.schema) for name, spec in CATALOG.items()}
    default = loads.plan_batched_load(clean, empty).gathering_responsible.count()
    exact = loads.plan_batched_load(clean, empty, exact_names=True).gathering_responsible.count()
    assert (default, exact) == (2, 3)


def test_only_rows_that_may_be_copies_are_shuffled_to_clean_a_batch(spark):
    rows = [staging_row(i, import_batch=1 + i % 2) for i in range(2000)]
    rows += [staging_row(7, import_batch=2, specimen_cost="9.00"), staging_row(7, import_batch=1), staging_row(8, import_batch=2)]
    clean = loads.clean_batches(staging_frame(spark, rows))
    assert rows_shuffled(clean) <= 6
    got = {(r.import_batch, r.specimen_id): r.specimen_cost for r in clean.collect()}
    assert clean.count() == len(got) == 2002 and got[2, 7] == "10.00"


def test_a_load_shuffles_each_specimen_a_few_times(spark, monkeypatch):
    clean = materialize(staging_frame(spark, [staging_row(i) for i in range(2000)]).withColumn(loads.BATCH, F.lit(1)))
    stored = {name: spark.createDataFrame([], spec.schema) for name, spec in CATALOG.items()}
    shuffled = []

    def counted(df):
        shuffled.append(rows_shuffled(df))
        return materialize(df)

    monkeypatch.setattr(loads, "materialize", counted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        assert loads.plan_batched_load(clean, stored, reuse_outcome=True).specimen.count() == 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(shuffled) < 5.5 * 2000
