"""Histories, quarantine, merges and withdrawals on small catalogs made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from herbarium.functions import canonical_decimal
from herbarium.jobs import curation
from herbarium.model import CATALOG, STAGING_SCHEMA, TAXON_NAMES
from herbarium.operators import history
from herbarium.operators.taxon_candidates import taxon_merge_candidates
from herbarium.plans import catalog_load
from herbarium.plans.merges import merge_duplicates
from tests.conftest import staging_row
from tests.helpers import gathering_row, taxon_row, write_folder


def test_canonical_decimals(spark):
    cases = {
        " -084,50": "-84.5", ".0": "0", "-0.00": "0", "+7.": "7", "007": "7", "-.5": "-0.5", "1.050": "1.05", "10": "10",
        "0": "0", "1.2.3": None, "": None, "-": None, ".": None, "1 2": None, "١": None, "1.5\n": None, None: None,
        "0" * 500 + "9" * 500 + ".5" + "0" * 500: "9" * 500 + ".5",
    }
    frame = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.c for r in frame.select("t", canonical_decimal("t").alias("c")).collect()} == cases


def test_history_keeps_a_version_while_nothing_changes(spark):
    def at(day):
        return dt.datetime(2007, 1, day)

    rows = [
        staging_row(1, specimen_cost="5", imported_at=at(1)),
        staging_row(1, specimen_cost="5", imported_at=at(1)),
        staging_row(1, specimen_cost="6", imported_at=at(2)),
        staging_row(1, specimen_cost="7", imported_at=at(2), import_batch=2),  # the later batch counts
        staging_row(1, specimen_cost="7", imported_at=at(3)),
        staging_row(1, specimen_cost="5", imported_at=at(4)),
        staging_row(1, specimen_cost=None, imported_at=at(5)),
        staging_row(2, specimen_description=None, imported_at=at(3)),
    ]
    stored = [(1, "specimen 1", "5", 10, 7), (1, "specimen 1", "5", 10, 7), (3, None, None, 1, 1)]
    found = history.specimen_history(spark.createDataFrame(rows, STAGING_SCHEMA), spark.createDataFrame(stored, CATALOG["specimen"].schema))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "specimen 1", "5", 10, None, at(2)),
        (1, 2, "specimen 1", "7", 10, at(2), at(4)),
        (1, 3, "specimen 1", "5", 10, at(4), None),
        (2, 1, None, "10.00", 10, at(3), None),
        (3, 1, None, None, 1, None, None),
    ]


def test_quarantine_keeps_the_rows_that_wait(spark):
    rows = [
        staging_row(1, import_batch=1, latitude=None), staging_row(1, import_batch=3),
        staging_row(2, import_batch=1, latitude=None), staging_row(2, import_batch=2, taxon_id=None, latitude=None),
        staging_row(3, import_batch=1, latitude=None), staging_row(3, import_batch=1),
        staging_row(None, import_batch=1), staging_row(4, import_batch=2, latitude=""),
    ]
    staging = spark.createDataFrame(rows, STAGING_SCHEMA)
    ledger = history.quarantine_ledger(staging)
    assert sorted(map(tuple, ledger.collect())) == [(1, 1, 3, 1, []), (2, 1, None, 2, ["latitude"])]
    assert sorted(str(r.specimen_id) for r in history.waiting_rows(staging, ledger).collect()) == ["2", "2", "None"]


def edits(a, b):
    """0 when equal, 1 when one character apart, else 2."""
    if a == b:
        return 0
    if None in (a, b) or abs(len(a) - len(b)) > 1:
        return 2
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rests = {(a[shared + 1 :], b[shared + 1 :]), (a[shared + 1 :], b[shared:]), (a[shared:], b[shared + 1 :])}
    return 1 if any(x == y for x, y in rests) else 2


def test_similar_taxa_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    names = ["Rubus", "rubus ", "Rubu", "Rubs", "Rubuss", "Robus", "Rbuus", "ñubus", "R", "", None, "S"]

    def version():
        row = taxon_row(rng.randint(1, 12))
        changed = list(row)
        for field in rng.sample(range(1, 9), rng.choice([0, 1, 1, 2])):
            changed[field] = rng.choice(names)
        return tuple(changed)

    stored = [version() for _ in range(40)]
    staged = [version() for _ in range(60)] + stored[:5]
    staging = [staging_row(i, taxon_id=v[0], **dict(zip(TAXON_NAMES, v[1:]))) for i, v in enumerate(staged)]
    staging.append(staging_row(99, taxon_id=77, latitude=None))  # incomplete rows do not count
    frames = spark.createDataFrame(staging, STAGING_SCHEMA), spark.createDataFrame(stored + stored[:3], CATALOG["taxon"].schema)
    folded = {v: [None if n is None else n.lower().rstrip(" ") for n in v[1:]] for v in {*stored, *staged}}
    expected = {}
    for v, a in folded.items():
        ids = {w[0] for w, b in folded.items() if w != v and sum(edits(x, y) for x, y in zip(a, b)) <= 1}
        if ids:
            expected[v] = (v in stored, sorted(ids))
    found = taxon_merge_candidates(*frames).collect()
    assert len(found) == len(expected) > 20
    assert {tuple(r)[:9]: tuple(r)[9:] for r in found} == expected


def test_merged_gatherings_follow_merged_responsibles(spark):
    tables = {
        "gathering_responsible": [(3, "ana mora "), (1, "Ana Mora"), (2, "Luis")],
        # 8 equals 7 only once responsible 3 has become 1; 9 refers to nobody.
        "gathering": [gathering_row(8, rid=3), gathering_row(8, rid=3), gathering_row(7, rid=1), gathering_row(5, rid=2), gathering_row(9, rid=44)],
        "specimen": [(1, "a", None, 10, 8), (1, "a", None, 10, 8), (2, None, "1", 10, 7), (3, "c", "1", 10, 66)],
    }
    frames = {name: spark.createDataFrame(rows, CATALOG[name].schema) for name, rows in tables.items()}
    merge = merge_duplicates(frames)
    assert sorted(map(tuple, merge.merged.collect())) == [("gathering", 8, 7, 2), ("gathering_responsible", 3, 1, 2)]
    assert sorted(r.gathering_id for r in merge.tables["specimen"].collect()) == [7, 7, 7, 66]
    assert sorted((r.gathering_id, r.gathering_responsible_id) for r in merge.tables["gathering"].collect()) == [(5, 2), (7, 1), (9, 44)]
    assert merge_duplicates(merge.tables).merged.count() == 0


def test_withdrawn_batch_leaves_what_others_need(spark, tmp_path):
    rows = []
    for i in range(60):
        batch = 1 + i % 3
        rows.append(
            staging_row(i, import_batch=batch, taxon_id=20 + i % 7 * batch, site_id=300 + i % 5 + i % 2 * batch,
                        gathering_responsible=f"person {i % 4 * batch}", gathering_date=dt.date(1990, 1, 1 + i % 2))
        )
    rows += [staging_row(0, import_batch=2), staging_row(500, import_batch=2, site_description=None), staging_row(None, import_batch=3)]
    folder = write_folder(spark, tmp_path / "data", rows)
    catalog = curation._replayed(spark, folder, "test")
    added = {name: catalog.added(name).collect() for name in CATALOG}
    other = [s for s in added["specimen"] if s.added_by_batch != 2]
    kept_events = [g for g in added["gathering"] if g.added_by_batch != 2 or g.gathering_id in {s.gathering_id for s in other}]
    used = {
        "specimen": set(),
        "gathering": {s.gathering_id for s in other},
        "taxon": {s.taxon_id for s in other},
        "site": {g.site_id for g in kept_events},
        "gathering_responsible": {g.gathering_responsible_id for g in kept_events},
    }
    expected = set()
    for name, of_table in added.items():
        own = [r for r in of_table if r.added_by_batch == 2]
        needed = sum(r[CATALOG[name].primary_key] in used[name] for r in own)
        expected.add((name, len(own), len(own) - needed, needed))
    assert {tuple(r) for r in curation.withdraw_import_batch(spark, folder, 2).collect()} == expected
    assert any(row[3] for row in expected) and any(row[2] for row in expected)
    specimens = catalog_load.withdraw_batch(catalog, 2)["specimen"]
    assert set(specimens.inputFiles()) == set(catalog.added("specimen").inputFiles())  # read where they are, not copied

    audit = {r.import_batch: r for r in curation.batch_load_audit(spark, folder).collect()}
    ids = defaultdict(set)
    for row in rows:
        ids[row[-2]].add(row[0])
    for batch, r in audit.items():
        assert r.specimens_added == r.loaded == sum(s.added_by_batch == batch for s in added["specimen"])
        assert r.loaded + r.left_stored + r.incomplete + r.withheld == len(ids[batch])
    assert (audit[2].left_stored, audit[2].incomplete, audit[3].incomplete) == (1, 1, 1)
