"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from conftest import data_dir, duck_rows, normalized, spark_rows
from pkgfleet.operators.sql import reference_names, reference_sql
from pkgfleet.plans import jobs

JOBS = {name: getattr(jobs, name) for name in reference_names() if hasattr(jobs, name)}
JOBS["load_catalog"] = jobs.load_catalog_counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, name, folder):
    location = data_dir(folder)
    got = normalized(spark_rows(JOBS[name](spark, location)))
    want = normalized(duck_rows(location, reference_sql(name)))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
