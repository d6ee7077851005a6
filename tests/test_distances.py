"""Greatest distances within sets of places, compared with all pairs; every place is invented."""

import datetime as dt

import numpy as np
import pytest

from tests.helpers import gathering_row, site_row, write_folder
from herbarium.jobs.places import collector_day_distances
from herbarium.operators import distances
from herbarium.operators.distances import greatest_distance


def furthest(places):
    lat, lon = np.radians(np.array(places, float)).T
    xyz = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
    chord = max(np.sqrt(((xyz - p) ** 2).sum(1)).max() for p in xyz)
    return 2 * 6371 * np.arcsin(min(1, chord / 2))


def test_sets_small_and_large_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    sets = {
        "one": [(10, 20)] * 3,
        "two": [(10, 20), (10, 20.00001)],
        "poles": [(90, 0), (-90, 17), (0, 180), (0, -180)],
        "city": np.column_stack([rng.normal(9.9, 0.01, 1500), rng.normal(-84, 0.01, 1500)]).tolist(),
        "globe": np.column_stack([rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300)]).tolist(),
        None: np.column_stack([rng.uniform(-5, 5, 40), rng.uniform(170, 180, 40)]).tolist(),
    }
    rows = [((name, 1), float(a), float(b)) for name, places in sets.items() for a, b in places]
    frame = spark.createDataFrame(rows, "set struct<name: string, day: int>, latitude double, longitude double")
    sizes = []
    written = distances.materialize
    monkeypatch.setattr(distances, "materialize", lambda df: sizes.append((out := written(df)).count()) or out)
    found = {r.set.name: r.km for r in greatest_distance(frame).collect()}
    assert found == {name: pytest.approx(furthest(places), abs=1e-4) for name, places in sets.items()}
    assert max(sizes) < 50_000  # the city alone has over a million pairs
    assert greatest_distance(frame.limit(0)).count() == 0


def test_notation_and_repeated_rows_do_not_matter(spark, tmp_path):
    day = dt.date(1990, 5, 1)
    sites = [site_row(1, "0", "0"), site_row(2, " +0,0 ", "1."), site_row(2, " +0,0 ", "1."), site_row(3, "0", "181"), site_row(4, None, "0"), site_row(5, "0", "0")]
    gatherings = [gathering_row(k, day, rid, site) for k, (rid, site) in enumerate([(1, 1), (1, 2), (1, 2), (1, 3), (1, 4), (1, 99), (2, 1), (2, 3), (3, 1), (3, 5)])]
    folder = write_folder(spark, tmp_path / "data", site=sites, gathering=gatherings)
    found = sorted(map(tuple, collector_day_distances(spark, folder).collect()))
    assert found == [(day, 1, 2, pytest.approx(6371 * np.pi / 180)), (day, 3, 2, 0)]
