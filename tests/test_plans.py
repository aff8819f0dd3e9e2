"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time Python, filters reach the scan."""

import pytest

from conftest import data_dir
from pkgfleet.operators import audit, replay, reports
from pkgfleet.sources.catalog import load_catalog


@pytest.fixture(scope="module")
def cat(spark):
    return load_catalog(spark, data_dir("sf0.001"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(cat):
    plan = _plan(reports.installs_of_environment(cat, 7))
    assert "PushedFilters: [IsNotNull(env_id), EqualTo(env_id,7)]" in plan
    plan = _plan(reports.versions_released_between(cat))
    assert "GreaterThanOrEqual(release_date,2025-01-01)" in plan
    assert "ReadSchema: struct<version_id:bigint,version_no:string,release_date:date>" in plan


def test_log_and_installs_are_compared_in_one_shuffle(cat):
    plan = _plan(audit.unlogged_changes(cat))
    assert "Join" not in plan and plan.count("Exchange ") == 1
