"""Request conversion, guarded inserts and ordered removals on hand-built request logs."""

import datetime as dt

from pyspark.sql import functions as F

from herbarium.functions import parse_request_date, request_time_of_day, strict_bigint
from herbarium.jobs import catalog_writes, reports
from tests.helpers import gathering_row, site_row, taxon_row, write_folder

T0 = dt.datetime(2009, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_text_ending_in_a_newline_is_neither_an_id_nor_a_date(spark):
    df = spark.createDataFrame([("12\n", "1991-01-13\n")], "id string, day string")
    assert tuple(df.select(strict_bigint("id"), parse_request_date("day")).first()) == (None, None)


def test_strict_integer_text(spark):
    # Made-up id arguments, including malformed ones.
    values = ["12", " 42 ", "+7", "-3", "007", "12a", "", "   ", "TEST", "１２", "−42", "1e3", "0x1F",
              "9223372036854775807", "9223372036854775808", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(strict_bigint("t")).collect()]
    assert got == [12, 42, 7, -3, 7, None, None, None, None, None, None, None, None, 9223372036854775807, None, None]


def test_request_dates(spark):
    values = ["1991-01-13", "1991-01-13 00:00:00", "1991-01-13 10:30:00", "1991-01-13T00:00:00.0000000",
              "1991-01-13T23:59:59.1234567", "1991-01-13 24:00:00", "13/01/1991", "1991", "1991-13-01",
              "1991-02-30", "", "abc", "1991-01-13T00:00:00.00000001", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(parse_request_date("t").alias("d"), request_time_of_day("t").alias("timed")).collect()
    day = dt.date(1991, 1, 13)
    assert [r["d"] for r in rows] == [day, day, day, day, day] + [None] * 9
    assert [r["timed"] for r in rows[:5]] == [False, False, True, False, True]


def _catalog(spark, folder, **extra):
    tables = dict(
        taxon=[taxon_row(10), taxon_row(11)],
        site=[site_row(2216), site_row(3000)],
        gathering_responsible=[(2, "Ana Mora")],
        gathering=[gathering_row(7), gathering_row(9, date=dt.date(1991, 1, 14))],
        specimen=[(1, "old", "1.00", 10, 7)],
    )
    tables.update(extra)
    return write_folder(spark, folder, **tables)


def test_specimen_requests_in_order(spark, tmp_path):
    folder = _catalog(spark, tmp_path)
    rows = [
        (1, at(1), "5", "a", "1.00", "10", "7"),     # inserted
        (2, at(2), "5", "b", "2.00", "10", "7"),     # duplicate of request 1
        (3, at(3), "1", "c", "3.00", "10", "7"),     # duplicate of a stored specimen
        (4, at(4), "6", "d", "4.00", "99", "7"),     # rejected: unknown taxon
        (5, at(5), "6", "e", "5.00", "10", "7"),     # inserted: request 4 did not insert
        (6, at(6), "x6", "f", "6.00", "10", "7"),    # rejected: bad id
        (7, at(7), "8", "g", "c" * 251, "10", "7"),  # rejected: cost too long
        (8, at(0), "8", None, None, "11", "9"),      # inserted first by time
    ]
    spark.createDataFrame(
        rows, "request_id bigint, requested_at timestamp_ntz, specimen_id string, specimen_description string, "
        "specimen_cost string, taxon_id string, gathering_id string"
    ).write.parquet(f"{folder}/specimen_requests.parquet")
    status = {r["request_id"]: r["status"] for r in catalog_writes.insert_specimen_requests(spark, folder).collect()}
    assert status == {1: "inserted", 2: "duplicate", 3: "duplicate", 4: "rejected", 5: "inserted",
                      6: "rejected", 7: "rejected", 8: "inserted"}


def test_gathering_requests_compare_dates_not_times(spark, tmp_path):
    folder = _catalog(spark, tmp_path)
    rows = [
        (1, at(1), "1991-01-13 10:00:00", "2", "2216"),  # duplicate: same day as gathering 7
        (2, at(2), "1991-02-01", "2", "2216"),           # inserted
        (3, at(3), "1991-02-01T00:00:00.0000000", "2", "2216"),  # duplicate of request 2
        (4, at(4), "1991-02-02", "3", "2216"),           # rejected: unknown responsible
        (5, at(5), "1991-13-01", "2", "2216"),           # rejected: unreadable date
        (6, at(6), "1991-02-03", "2", "3000"),           # inserted
    ]
    spark.createDataFrame(
        rows, "request_id bigint, requested_at timestamp_ntz, gathering_date string, "
        "gathering_responsible_id string, site_id string"
    ).write.parquet(f"{folder}/gathering_requests.parquet")
    out = {r["request_id"]: r for r in catalog_writes.insert_gathering_requests(spark, folder).collect()}
    assert {k: v["status"] for k, v in out.items()} == {1: "duplicate", 2: "inserted", 3: "duplicate",
                                                        4: "rejected", 5: "rejected", 6: "inserted"}
    assert sorted(v["gathering_id"] for v in out.values() if v["gathering_id"] is not None) == [10, 11]
    collisions = reports.gathering_request_time_collisions(spark, folder).collect()
    assert [(r["request_id"], r["matching_ids"]) for r in collisions] == [(1, [7])]


def test_removals_follow_request_order(spark, tmp_path):
    folder = _catalog(spark, tmp_path, specimen=[(1, "a", "1", 10, 7), (2, "b", "1", 11, 9)])
    rows = [
        (1, at(1), "taxon", None, 10, None, None),          # refused: specimen 1 refers to it
        (2, at(2), "specimen", 1, None, None, None),        # deleted
        (3, at(3), "TAXON", None, 10, None, None),          # deleted now
        (4, at(4), "taxon", None, 10, None, None),          # none left
        (5, at(5), "gathering", None, None, dt.date(1991, 1, 14), 2216),  # refused: specimen 2
        (6, at(6), "gathering", None, None, dt.date(1991, 1, 13), 2216),  # deleted
        (7, at(7), "specimen", None, None, None, None),     # invalid: no key
        (8, at(8), "site", None, None, None, 2216),         # invalid: unknown target
        (9, at(9), "specimen", 99, None, None, None),       # none
    ]
    spark.createDataFrame(
        rows, "request_id bigint, requested_at timestamp_ntz, target_table string, specimen_id bigint, "
        "taxon_id bigint, gathering_date date, site_id bigint"
    ).write.parquet(f"{folder}/removal_requests.parquet")
    out = {r["request_id"]: (r["status"], r["rows_deleted"]) for r in catalog_writes.apply_removal_requests(spark, folder).collect()}
    assert out == {1: ("refused", 0), 2: ("deleted", 1), 3: ("deleted", 1), 4: ("none", 0), 5: ("refused", 0),
                   6: ("deleted", 1), 7: ("invalid", 0), 8: ("invalid", 0), 9: ("none", 0)}
    assert F is not None


def test_delete_gatherings_refused_while_referenced(spark, tmp_path):
    folder = _catalog(spark, tmp_path, specimen=[(1, "a", "1", 10, 9)])
    # The largest gathering id is 9, and specimen 1 refers to it: nothing is deleted.
    assert catalog_writes.delete_gatherings_at(spark, folder).count() == 2
    other = tmp_path / "free"
    folder2 = _catalog(spark, other, specimen=[(1, "a", "1", 10, 7)])
    left = catalog_writes.delete_gatherings_at(spark, folder2).collect()
    assert [r["gathering_id"] for r in left] == [7]
