"""The request timeline against a plain replay, request by request, of logs made up for the tests."""

import datetime as dt
import random

import pytest

from herbarium.model import CATALOG
from herbarium.plans.request_timeline import apply_request_timeline

SCHEMAS = {
    "taxon_requests": "request_id long, requested_at timestamp_ntz, taxon_id string, "
    + ", ".join(f"{c} string" for c in CATALOG["taxon"].columns[1:]),
    "gathering_requests": "request_id long, requested_at timestamp_ntz, gathering_date string, gathering_responsible_id string, site_id string",
    "specimen_requests": "request_id long, requested_at timestamp_ntz, specimen_id string, specimen_description string, "
    "specimen_cost string, taxon_id string, gathering_id string",
    "removal_requests": "request_id long, requested_at timestamp_ntz, target_table string, specimen_id long, taxon_id long, "
    "gathering_date date, site_id long",
}


def whole_number(text):
    return int(text) if text is not None and text.strip().isascii() and text.strip().isdigit() else None


def replay(logs, stored):
    """One request after another against plain lists of rows."""
    taxa, gatherings, specimens = (list(stored[t]) for t in ("taxon", "gathering", "specimen"))
    people, sites = ({r[0] for r in stored[t]} for t in ("gathering_responsible", "site"))
    next_id = max((g[0] for g in gatherings), default=0) + 1
    order = sorted((r[1], n, r[0], r) for n, name in enumerate(SCHEMAS) for r in logs[name])
    statuses = {}
    for _, n, request_id, r in order:
        name = list(SCHEMAS)[n]
        if name == "taxon_requests":
            taxon = whole_number(r[2])
            status = "rejected" if taxon is None or len(r[3] or "") > 50 else "duplicate" if any(t[0] == taxon for t in taxa) else "inserted"
            if status == "inserted":
                taxa.append((taxon, *r[3:]))
        elif name == "gathering_requests":
            date = dt.date.fromisoformat(r[2]) if r[2] and r[2][0] == "1" else None
            key = (date, whole_number(r[3]), whole_number(r[4]))
            status = "rejected" if None in key else "duplicate" if any(g[1:] == key for g in gatherings) else "inserted"
            if status == "inserted" and (key[1] not in people or key[2] not in sites):
                status = "rejected"
            if status == "inserted":
                gatherings.append((next_id, *key))
                next_id += 1
        elif name == "specimen_requests":
            ids = tuple(map(whole_number, (r[2], r[5], r[6])))
            status = "rejected" if None in ids else "duplicate" if any(s[0] == ids[0] for s in specimens) else "inserted"
            if status == "inserted" and not (any(t[0] == ids[1] for t in taxa) and any(g[0] == ids[2] for g in gatherings)):
                status = "rejected"
            if status == "inserted":
                specimens.append((ids[0], r[3], r[4], ids[1], ids[2]))
        else:
            _, _, target, specimen, taxon, date, site = r
            target = (target or "").lower()
            rows, hit, used = {
                "specimen": (specimens, lambda s: s[0] == specimen, lambda gone: False),
                "taxon": (taxa, lambda t: t[0] == taxon, lambda gone: any(s[3] == taxon for s in specimens)),
                "gathering": (gatherings, lambda g: (g[1], g[3]) == (date, site), lambda gone: any(s[4] in {g[0] for g in gone} for s in specimens)),
            }.get(target, (None, None, None))
            needed = {"specimen": [specimen], "taxon": [taxon], "gathering": [date, site]}.get(target, [None])
            gone = [row for row in rows if hit(row)] if None not in needed else []
            status = "invalid" if None in needed else "none" if not gone else "refused" if used(gone) else "deleted"
            if status == "deleted":
                rows[:] = [row for row in rows if not hit(row)]
        statuses[name, request_id] = status
    return statuses, {"taxon": taxa, "gathering": gatherings, "specimen": specimens}


def small_world(rng, requests):
    """A few keys and many requests, so that inserts and removals meet in every order."""
    names = ["Plantae"] + [None] * 7
    day = [dt.date(1990, 1, d) for d in (1, 2)]
    stored = {
        "taxon": [(t, *names) for t in (1, 2, 2)],
        "gathering_responsible": [(1, "Ana"), (2, "Luis")],
        "site": [(s, "1", "1", "x") for s in (1, 2)],
        "gathering": [(5, day[0], 1, 1), (6, day[0], 2, 1), (6, day[0], 2, 1), (7, day[1], 1, 2)],
        # One specimen refers to a gathering that is missing, until a new one takes its id.
        "specimen": [(1, "a", "1", 1, 5), (1, "a", "1", 1, 5), (2, None, None, 2, 7), (3, "c", "3", 9, 8)],
    }
    logs = {name: [] for name in SCHEMAS}
    for number in range(requests):
        at = dt.datetime(2009, 1, 1) + dt.timedelta(minutes=rng.randint(0, requests // 2))
        log = rng.choice(list(SCHEMAS))
        taxon, specimen = rng.choice(["1", " 2", "3", "x", None, "4"]), rng.choice(["1", "2", "3", "4 ", "5", "", "6"])
        logs[log].append(
            (number, at)
            + {
                "taxon_requests": (taxon, rng.choice(["Plantae"] * 5 + ["k" * 51]), *[None] * 7),
                "gathering_requests": (rng.choice(["1990-01-01", "1990-01-02 10:00:00"[:10], "soon"]), rng.choice("1239"), rng.choice(["1", "2", "7"])),
                "specimen_requests": (specimen, "new", "5", rng.choice("1234"), str(rng.randint(4, 14))),
                "removal_requests": rng.choice(
                    [
                        ("specimen", rng.randint(1, 6), None, None, None),
                        ("Taxon", None, rng.randint(1, 5), None, None),
                        ("gathering", None, None, rng.choice(day), rng.randint(1, 2)),
                        ("gathering", None, None, rng.choice(day), None),
                        ("site", 1, 1, None, 1),
                    ]
                ),
            }[log]
        )
    return logs, stored


@pytest.mark.parametrize("seed, requests", [(1, 60), (2, 300), (3, 0)])
def test_timeline_equals_a_plain_replay(spark, seed, requests):
    logs, stored = small_world(random.Random(seed), requests)
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in logs.items()}
    tables = {name: spark.createDataFrame(rows, CATALOG[name].schema) for name, rows in stored.items()}
    found = apply_request_timeline(frames, tables)
    statuses, after = replay(logs, stored)
    assert {(r.request_log, r.request_id): r.status for r in found.statuses.collect()} == statuses
    for name, rows in after.items():
        assert sorted(map(repr, map(tuple, found.tables[name].collect()))) == sorted(map(repr, rows)), name
