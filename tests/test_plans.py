"""The physical plans of the main jobs stay distributed and inside the JVM."""

import contextlib
import io

import pytest

from herbarium.jobs import loads, staging


def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_completeness_filter_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(staging.project_entity_columns(spark, sf001).where("site_id IS NOT NULL"))
    assert "PushedFilters: [IsNotNull(site_id)]" in plan
    assert "ReadSchema: struct<site_id:bigint,latitude:string,longitude:string,site_description:string>" in plan
    plan = _plan(staging.drop_incomplete_rows(spark, sf001))
    assert "IsNotNull(gathering_responsible)" in plan.split("PushedFilters")[1].split("\n")[0]
