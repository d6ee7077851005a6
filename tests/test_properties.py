"""Laws of cleaning on random small imports (values invented by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from herbarium.model import REQUIRED_FIELDS
from herbarium.operators import cleaning
from tests.conftest import staging_frame, staging_row

ROW = st.fixed_dictionaries(
    {
        "specimen_id": st.one_of(st.none(), st.integers(1, 6)),
        "missing": st.sets(st.sampled_from([c for c in REQUIRED_FIELDS if c != "specimen_id"]), max_size=2),
        "cost": st.sampled_from(["1", "1.0", "", " 2"]),
        "batch": st.integers(1, 3),
        "day": st.integers(1, 3),
    }
)


def _rows(specs):
    rows = []
    for s in specs:
        changes = {c: None for c in s["missing"]}
        changes.setdefault("specimen_cost", s["cost"])
        rows.append(
            staging_row(
                s["specimen_id"],
                import_batch=s["batch"],
                imported_at=dt.datetime(2007, s["batch"], s["day"]),
                **changes,
            )
        )
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(specs=st.lists(ROW, min_size=1, max_size=12), parts=st.integers(1, 4))
def test_clean_laws(spark, specs, parts):
    rows = _rows(specs)
    df = staging_frame(spark, rows)
    out = cleaning.clean_staging(df.repartition(parts)).collect()
    ids = [r["specimen_id"] for r in out]
    assert len(ids) == len(set(ids))
    complete_ids = {r[0] for r in rows if r[0] is not None and all(v is not None for v in _required(r))}
    assert set(ids) == complete_ids
    inputs = {tuple(staging_frame(spark, [r]).first()) for r in rows}
    assert {tuple(r) for r in out} <= inputs
    again = cleaning.clean_staging(df.repartition(parts + 1)).collect()
    assert sorted(map(tuple, out), key=repr) == sorted(map(tuple, again), key=repr)


def _required(row):
    from herbarium.model import STAGING_COLUMNS

    return [row[STAGING_COLUMNS.index(c)] for c in REQUIRED_FIELDS]
