"""Appends with defaults, ids beside explicit ones, cascades, and a catalog that later runs can read."""

import datetime as dt
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from small_catalog import INSTALLS, catalog, requests

from pkgfleet.operators import provisioning, replay
from pkgfleet.plans import jobs
from pkgfleet.sources.catalog import load_catalog


def test_omitted_columns_take_defaults_and_nulls_stay(spark):
    cat = catalog(spark)
    given = spark.createDataFrame([(2, 501)], "env_id long, version_id long")
    cat = provisioning.append_rows(cat, "environment_package", given)
    cat = provisioning.append_rows(cat, "environment_package", given.withColumn("is_active", F.lit(None)))
    assert sorted(map(str, cat.environment_package.collect())) == sorted(map(str, [*map(_install, INSTALLS), _install((2, 501, 1)), _install((2, 501, None))]))
    log = given.withColumns({"audit_id": F.lit(1), "action": F.lit("INSTALLED")})
    now, null = (provisioning.complete_rows("install_audit_log", x).first()["action_timestamp"] for x in (log, log.withColumn("action_timestamp", F.lit(None))))
    assert abs(now - dt.datetime.now(now.tzinfo)) < dt.timedelta(days=1) and null is None
    with pytest.raises(ValueError, match="no column colour"):
        provisioning.append_rows(cat, "environment", given.withColumn("colour", F.lit(1)))


def _install(values):
    from pyspark.sql import Row

    return Row(env_id=values[0], version_id=values[1], is_active=values[2])


def test_explicit_ids_are_kept_and_others_continue_above_them(spark):
    # Environments 9 and 4 are lost; groups 30 and 20 ask for new ones.
    asked = [(30, 11, "a", 101, None), (20, 99, "b", None, None), (30, 11, "a", 102, None)]
    cat = catalog(spark, environment_package=[*INSTALLS, (9, 101, 1), (9, 102, 1), (4, 101, 1)], env_setup_request=asked)
    rows = {tuple(r) for r in provisioning.assign_environment_ids(cat).collect()}
    assert rows == {(9, None), (4, None), (10, 20), (11, 30)}
    nothing = catalog(spark, environment=[], environment_package=[], env_setup_request=asked)
    assert {tuple(r) for r in provisioning.assign_environment_ids(nothing).collect()} == {(1, 20), (2, 30)}


def test_deleted_environments_and_versions_take_their_rows_along(spark):
    cat = provisioning.cascade_delete_versions(provisioning.cascade_delete_environments(catalog(spark), [2]), [301])
    assert {r["env_id"] for r in cat.environment.collect()} == {1, 3}
    assert {(r["env_id"], r["version_id"]) for r in cat.environment_package.collect()} == {(1, 101), (3, 101)}
    assert {r["dependent_version_id"] for r in cat.version_dependency.collect()} == {201, 302, 401}
    assert [(r["version_id_1"], r["version_id_2"]) for r in cat.conflict_pair.collect()] == [(101, 201)]
    assert cat.package_version.count() == 6 and cat.software_package.count() == 5


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_two_runs_in_a_row_never_hand_out_an_id_twice(spark, source):
    location, target = data_dir(source), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = load_catalog(spark, location)
    for _ in range(2):
        counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in jobs.advance_catalog(spark, location, data_dir(source), target).collect()}
        location = jobs.latest_reload(spark, target)
        after = load_catalog(spark, location)
        assert after.change_request is None
        for table, (n_before, n_after) in counts.items():
            assert n_before == before.table(table).count() and n_after == after.table(table).count()
        for table, key in (("environment", "env_id"), ("package_version", "version_id"), ("install_audit_log", "audit_id")):
            new = after.table(table).join(before.table(table), key, "left_anti")
            assert before.table(table).exceptAll(after.table(table)).isEmpty()
            assert new.count() == new.select(key).distinct().count() == counts[table][1] - counts[table][0] > 0
        before = after
    assert jobs.outdated_installs(spark, location).count() > 0
    with pytest.raises(KeyError, match="change_request"):
        jobs.apply_removals(spark, location)


def test_new_versions_and_conflicts_count_in_the_same_run(spark):
    at = dt.datetime(2026, 1, 1)
    cat = catalog(
        spark,
        version_submission=[(1, 50, "3.0", None, at, 10, "any")],
        conflict_report=[(1, at, 102, 501, "new")],
        env_setup_request=[(7, 11, "fresh", 501, at)],
        change_request=requests((1, 502), (4, 102), (4, 502), (2, 501)),
    )
    from pkgfleet.operators.advance import apply_feeds

    moved = apply_feeds(cat)
    pairs = {(r["env_id"], r["version_id"]) for r in moved.environment_package.collect()}
    # Version 502 and environment 4 are new; 102 and 501 now conflict.
    assert pairs == {(e, v) for e, v, _ in INSTALLS} | {(4, 501), (1, 502), (4, 502)}
    log = moved.install_audit_log.orderBy("audit_id").collect()
    assert [(r["audit_id"], r["env_id"], r["version_id"]) for r in log] == [(1, 4, 501), (2, 1, 502), (3, 4, 502)]
    assert replay.merged_installs(moved.environment_package).count() == len(pairs)
