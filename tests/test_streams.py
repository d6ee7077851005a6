"""The streaming jobs across restarts, with files that arrive in between."""

import datetime as dt

from herbarium.model import STAGING_SCHEMA
from herbarium.plans import catalog_load, requests
from herbarium.sources.growing_catalog import GrowingCatalog
from herbarium.sources.tables import read_catalog_tables
from herbarium.streaming import staging_streams
from tests.conftest import staging_row
from tests.helpers import gathering_row, site_row, taxon_row, write_folder


def arrive(spark, folder, name, rows, schema=STAGING_SCHEMA):
    """Put one more file with these rows into the folder."""
    folder.mkdir(exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"_{name}"))
    (part,) = [p for p in (folder / f"_{name}").iterdir() if p.name.endswith(".parquet")]
    part.rename(folder / f"{name}.parquet")


def test_streams_survive_restarts_and_late_files(spark, tmp_path):
    source, late = tmp_path / "incoming", dt.datetime(2007, 1, 20)
    files = [
        [staging_row(1, import_batch=2, specimen_cost="9", imported_at=dt.datetime(2007, 2, 3)), staging_row(3, import_batch=2, imported_at=dt.datetime(2007, 2, 3))],
        [staging_row(1, import_batch=1), staging_row(2, import_batch=1, taxon_id=None)],  # an earlier copy of 1 comes later
        [staging_row(3, import_batch=3, latitude=None, imported_at=late), staging_row(None, import_batch=3, imported_at=late)],
        [],
    ]
    for number, rows in enumerate(files):
        if rows:
            arrive(spark, source, f"staging-{number}", rows)
        dedup = {r["specimen_id"]: r for r in staging_streams.stream_dedup(spark, str(tmp_path / "dedup"), str(source)).collect()}
        quarantine = staging_streams.stream_quarantine(spark, str(tmp_path / "quarantine"), str(source)).collect()
        daily = {r["day"]: tuple(r)[1:] for r in staging_streams.stream_daily_counts(spark, str(tmp_path / "daily"), str(source)).collect()}
    assert sorted(dedup) == [1, 2, 3]
    assert dedup[1]["specimen_cost"] == "10.00" and dedup[3]["import_batch"] == 2
    assert sorted(tuple(r["missing_fields"]) for r in quarantine) == [("latitude",), ("specimen_id",), ("taxon_id",)]
    assert daily == {dt.date(2007, 1, 5): (2, 1, 1), dt.date(2007, 2, 3): (2, 0, 1), dt.date(2007, 1, 20): (2, 2, 1)}


def test_a_batch_in_several_files_is_loaded_as_one(spark, tmp_path):
    """The stream adds what a replay over the whole import adds, though it stops between the files of a batch."""
    rows = [staging_row(i, import_batch=1 + i // 4, taxon_id=20 + i % 3, genus_name="AB"[i % 2]) for i in range(12)]
    folder = write_folder(spark, tmp_path / "data", rows)
    streamed = GrowingCatalog(spark, folder, str(tmp_path / "streamed"))
    for number in range(4):  # each file ends in the middle of a batch
        arrive(spark, tmp_path / "incoming", f"staging-{number}", rows[3 * number : 3 * number + 3])
        totals = staging_streams.stream_load(streamed, str(tmp_path / "incoming"), last_is_complete=number == 3)
    whole = GrowingCatalog(spark, folder, str(tmp_path / "whole"))
    catalog_load.replay_batches(whole, spark.createDataFrame(rows, STAGING_SCHEMA))
    for name in ("taxon", "site", "gathering", "specimen"):
        assert sorted(map(tuple, streamed.read(name).collect())) == sorted(map(tuple, whole.read(name).collect())), name
    assert {r.table_name: r.rows_added for r in totals.collect()}["specimen"] == whole.read("specimen").count() > 0


def test_request_stream_across_micro_batches_matches_the_whole_log(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "data", [staging_row(1)], taxon=[taxon_row(10)], site=[site_row(2216)],
        gathering_responsible=[(2, "Ana Mora")], gathering=[gathering_row(7)], specimen=[(1, "a", "1", 10, 7)],
    )
    schema = ("request_id bigint, requested_at timestamp_ntz, specimen_id string, specimen_description string, "
              "specimen_cost string, taxon_id string, gathering_id string")
    t = dt.datetime(2009, 1, 1)
    logs = [
        [(1, t, "5", "x", "1", "10", "7"), (2, t + dt.timedelta(minutes=1), "1", "y", "1", "10", "7")],
        [(3, t + dt.timedelta(minutes=2), "5", "z", "2", "10", "7"), (4, t + dt.timedelta(minutes=3), "6", "w", "2", "99", "7")],
        [(5, t + dt.timedelta(minutes=4), "6", "v", "2", "10", "7")],
    ]
    tables = read_catalog_tables(spark, folder)
    whole = spark.createDataFrame([r for rows in logs for r in rows], schema)
    want = {r["request_id"]: r["status"] for r in requests.apply_specimen_requests(
        whole, tables["specimen"], tables["taxon"], tables["gathering"]).collect()}
    assert want == {1: "inserted", 2: "duplicate", 3: "duplicate", 4: "rejected", 5: "inserted"}
    for number, rows in enumerate([*logs, []]):  # the stream stops after each file
        if rows:
            arrive(spark, tmp_path / "requests", f"log-{number}", rows, schema)
        out = staging_streams.stream_requests(spark, tables, str(tmp_path / "decided"), str(tmp_path / "requests"), whole.schema)
    assert {r["request_id"]: r["status"] for r in out.collect()} == want
    assert sorted(r["specimen_id"] for r in out.where("status = 'inserted'").collect()) == [5, 6]
