"""Upgrades, missing dependencies, build order, raw imports and install periods against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import catalog_models as models
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from replay_model import load
from small_catalog import catalog

from pkgfleet.operators import admission, audit, integrity, reports
from pkgfleet.schema import SNAPSHOT_TABLES
from pkgfleet.sources.catalog import load_catalog

SOURCES = ("made-up 1", "made-up 2", "sf0.001", "odd")


@pytest.fixture(scope="module", params=SOURCES)
def both(request, spark):
    """A catalog and the same tables as lists of dicts."""
    if request.param.startswith("made-up"):
        rows = models.made_up_rows(int(request.param[-1]))
        return catalog(spark, **rows), models.as_dicts(rows)
    folder = data_dir(request.param)
    return load_catalog(spark, folder), {t: load(folder, t) for t in SNAPSHOT_TABLES}


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _held(df) -> dict:
    found = defaultdict(set)
    for r in df.select("env_id", "version_id").collect():
        found[r["env_id"]].add(r["version_id"])
    return found


def test_imports_equal_inserting_row_by_row(both):
    cat, tables = both
    judged = admission.judge_rows(cat)
    found = {(t, r["outcome"]): r["count"] for t, rows in judged.items() for r in rows.groupBy("outcome").count().collect()}
    if "app_user" not in tables:
        tables = tables | {"app_user": [r.asDict() for r in cat.app_user.collect()]}
    assert found == models.import_outcomes(tables)
    clean = cat.replace(**{t: rows.where("outcome = 'ADMITTED'").drop("outcome") for t, rows in judged.items()})
    clean = clean.replace(install_audit_log=cat.install_audit_log.limit(0))
    for check in (integrity.key_violations, integrity.column_violations, integrity.orphan_rows, reports.snapshot_conflicts):
        assert check(clean).isEmpty()


def test_a_refused_name_stays_free_for_the_next_row(spark):
    users = [(1, "Ana", "a@x"), (2, "ANA", "b@x"), (3, "Bo", "B@x"), (4, "bo", "c@x"), (5, None, "d@x"), (6, "Cy", "D@X")]
    rows = admission.judge_rows(catalog(spark, app_user=users))["app_user"]
    assert {r["user_id"]: r["outcome"] for r in rows.collect()} == {
        1: "ADMITTED", 2: "DUPLICATE", 3: "ADMITTED", 4: "DUPLICATE", 5: "INVALID", 6: "ADMITTED"
    }


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_periods_hold_what_was_installed_at_any_moment(spark, source):
    folder = data_dir(source)
    cat = load_catalog(spark, folder)
    found = audit.install_periods(cat).cache()
    log = [r.asDict() for r in cat.install_audit_log.collect()]
    assert _rows(found) == Counter(models.periods(log))
    times = sorted(r["action_timestamp"] for r in log if r["action_timestamp"] is not None)
    tied = next((a for a, b in zip(times, times[1:]) if a == b), times[0])
    for t in (tied, times[len(times) // 2], times[-1] + dt.timedelta(days=1)):
        at = F.lit(t.astimezone(dt.timezone.utc))
        then = found.where((F.col("installed_at") <= at) & (F.col("removed_at").isNull() | (F.col("removed_at") > at)))
        want = audit.installs_as_of(cat, t.astimezone(dt.timezone.utc))
        assert _rows(then.select("env_id", "version_id")) == _rows(want.select("env_id", "version_id"))
