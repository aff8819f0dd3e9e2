"""Results on the small hand-built catalog, worked out by hand, and the edge cases around them."""

import datetime as dt

import pytest

from pkgfleet.operators import audit, feeds, integrity, provisioning, replay, reports
from small_catalog import ENVIRONMENTS, INSTALLS, VERSIONS, catalog, requests


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def verdicts(df):
    return [r["verdict"] for r in df.orderBy("seq").collect()]


@pytest.fixture(scope="module")
def cat(spark):
    return catalog(spark)


def test_searches(cat):
    assert ids(reports.search_descriptions(cat, "colour"), "package_id") == [10, 40]
    assert ids(reports.search_descriptions(cat, "COLOUR"), "package_id") == [10, 40]
    assert ids(reports.search_names(cat, "colour"), "package_id") == []
    assert ids(reports.search_names(cat, "R"), "package_id") == [10, 20, 50]
    assert ids(reports.search_names(cat, "h_rb"), "package_id") == [20]
    assert ids(reports.search_names(cat, "l%n"), "package_id") == [10]
    with pytest.raises(ValueError):
        reports.search_names(cat, "")


def test_accents_and_case(spark):
    # Made-up names with accents and case variants.
    cat = catalog(
        spark,
        software_package=[(1, "Café-Tools", "Grâphics Suite"), (2, "cafe-tools ", None), (3, "CAFE-TOOLS", "x")],
        environment=[(1, 11, "Ünïcode_env", dt.date(2025, 1, 1)), (2, 1, "unicode_env", dt.date(2025, 1, 1))],
    )
    assert ids(reports.search_descriptions(cat, "graphics"), "package_id") == [1]
    assert ids(reports.search_names(cat, "CAFÉ-tools"), "package_id") == [1, 2, 3]
    assert ids(reports.environments_by_name(cat, "UNICODE_ENV"), "env_id") == [1, 2]
    keys = {(r["key_name"], r["key_value"], r["n"]) for r in integrity.key_violations(cat).collect()}
    assert ("package_name", "CAFE-TOOLS", 2) in keys


def test_release_window_and_standalone(cat):
    assert ids(reports.versions_released_between(cat), "version_id") == [301, 302, 501]
    assert ids(reports.standalone_versions(cat), "version_id") == [101, 102, 501]


def test_outdated_installs_in_order_of_user(cat):
    # Lantern 1.0 is older than 1.1; willow's versions tie and quill has no date.
    rows = [tuple(r)[2:] for r in reports.outdated_installs(cat).collect()]
    first = dt.date(2024, 3, 1)
    assert rows == [("mira", "north", "lantern", "1.0", first), ("tomas", "NORTH", "lantern", "1.0", first)]


@pytest.mark.parametrize("date", [dt.date(2024, 9, 1), None])
def test_ties_and_null_dates_are_not_outdated(spark, date):
    versions = [(101, 10, "1.0", date)] + VERSIONS[1:]
    assert reports.outdated_installs(catalog(spark, package_version=versions)).count() == 0


def test_counts_and_sets(cat):
    assert {r["env_id"]: r["installed_count"] for r in reports.install_counts(cat).collect()} == {1: 2, 2: 3, 3: 1}
    assert [reports.oversized_environments(cat, n).count() for n in (3, 2, 1)] == [0, 1, 2]
    assert ids(reports.most_versioned_packages(cat), "package_id") == [10, 30]
    assert ids(reports.common_versions(cat, 1, 2), "version_id") == []
    assert ids(reports.common_versions(cat, 1, 3), "version_id") == [101]
    assert ids(reports.versions_only_in(cat, 1, 3), "version_id") == [301]
    assert ids(reports.versions_only_in(cat, 2, 1), "version_id") == [102, 201, 401]
    assert reports.installed_packages(cat).count() == 6
    assert reports.versions_in_every_environment(cat).count() == 0
    assert reports.active_conflicts(cat).count() == 0


def test_rollup_spells_a_name_one_way(cat):
    # "north" and "NORTH" are one name, and 0.1 is installed only in "north".
    rows = {(r["env_name"], r["version_no"]): r["count"] for r in reports.install_rollup(cat).collect()}
    assert rows == {
        ("NORTH", "1.0"): 2, ("NORTH", "0.1"): 1, ("south", "1.1"): 1, ("south", "5"): 1, ("south", "7.0"): 1,
        ("NORTH", None): 3, ("south", None): 3, (None, None): 6,
    }
    assert {r["env_name"]: r["total_packages"] for r in reports.environment_summary(cat).collect()} == {"NORTH": 3, "south": 3}


def test_division_edges(spark):
    everywhere = INSTALLS + [(1, 501, 1), (2, 501, 1), (3, 501, 0)]
    assert ids(reports.versions_in_every_environment(catalog(spark, environment_package=everywhere)), "version_id") == [501]
    one_more = ENVIRONMENTS + [(4, 11, "empty", dt.date(2025, 4, 1))]
    more = catalog(spark, environment_package=everywhere, environment=one_more)
    assert reports.versions_in_every_environment(more).count() == 0
    assert reports.versions_in_every_environment(catalog(spark, environment=[], environment_package=[])).count() == 7


def test_late_conflict_is_reported(spark):
    late = [(301, 101, "found later")]
    rows = [tuple(r) for r in reports.active_conflicts(catalog(spark, conflict_pair=late)).collect()]
    assert rows == [("north", "lantern", "1.0", "willow", "0.1")]
    inactive = [(e, v, 0 if v == 301 else a) for e, v, a in INSTALLS]
    assert reports.active_conflicts(catalog(spark, conflict_pair=late, environment_package=inactive)).count() == 0


def test_integrity_is_clean_on_valid_data(cat):
    assert integrity.key_violations(cat).count() == 0
    assert integrity.column_violations(cat).count() == 0
    assert integrity.orphan_rows(cat).count() == 0


def test_integrity_rules_trip(spark):
    # Made-up dirty rows: a repeated key, a null name, an overlong name, a reversed pair, an orphan.
    cat = catalog(
        spark,
        app_user=[(11, "mira", "a@example.org"), (11, None, "b@example.org"), (12, "x" * 101, "c@example.org")],
        conflict_pair=[(201, 101, "reversed"), (301, 401, None), (401, 777, None)],
    )
    keys = {(r["table_name"], r["key_name"], r["key_value"]) for r in integrity.key_violations(cat).collect()}
    assert ("app_user", "user_id", "11") in keys
    cols = {(r["table_name"], r["key_value"], r["column_name"], r["rule"]) for r in integrity.column_violations(cat).collect()}
    assert ("app_user", "11", "username", "NOT_NULL") in cols
    assert ("app_user", "12", "username", "TOO_LONG") in cols
    assert ("conflict_pair", "201,101", "version_id_1", "PAIR_ORDER") in cols
    orphans = {(r["table_name"], r["key_value"], r["column_name"]) for r in integrity.orphan_rows(cat).collect()}
    assert orphans == {("conflict_pair", "401,777", "version_id_2")}
    canon = {(r["version_id_1"], r["version_id_2"]): r["n_rows"] for r in integrity.canonical_conflicts(cat).collect()}
    assert canon == {(101, 201): 1, (301, 401): 1, (401, 777): 1}


def test_screen_dependencies(spark):
    declared = [(501, 50, None), (501, 99, None), (555, 10, None), (201, 10, "a"), (201, 10, "b"), (301, 20, None)]
    rows = integrity.screen_dependencies(catalog(spark, version_dependency=declared)).collect()
    assert {(r["dependent_version_id"], r["required_package_id"]): r["verdict"] for r in rows} == {
        (501, 50): "SELF_DEPENDENCY", (501, 99): "UNKNOWN_PACKAGE", (555, 10): "UNKNOWN_VERSION",
        (201, 10): "DUPLICATE", (301, 20): "ACCEPTED",
    }


def replay_of(spark, reqs, **overrides):
    return replay.replay_change_requests(catalog(spark, change_request=reqs, **overrides))


def test_conflict_duplicate_unknown(spark):
    # Harbor 5 conflicts with lantern 1.0, which environment 3 has.
    assert verdicts(replay_of(spark, requests((3, 201), (1, 301), (1, 999), (99, 301)))) == [
        "CONFLICT", "DUPLICATE", "UNKNOWN_VERSION", "UNKNOWN_ENV",
    ]


def test_order_matters(spark):
    # The middle one conflicts with both others; the first keeps it out, so the last may come in.
    conflicts = [(301, 501, "a"), (401, 501, "b")]
    assert verdicts(replay_of(spark, requests((3, 301), (3, 501), (3, 401)), conflict_pair=conflicts)) == [
        "INSTALLED", "CONFLICT", "INSTALLED",
    ]


def test_removal_makes_room_and_inactive_installs_still_conflict(spark):
    reqs = requests((3, 101), op="REMOVE") + requests((3, 201), start_seq=2) + requests((3, 201), (3, 201), op="REMOVE", start_seq=3)
    reqs += [(5, None, 3, 201, " purge ", None)]
    assert verdicts(replay_of(spark, reqs)) == ["REMOVED", "INSTALLED", "REMOVED", "NOT_INSTALLED", "INVALID_OP"]
    assert verdicts(replay_of(spark, requests((3, 201)), environment_package=[(3, 101, 0)])) == ["CONFLICT"]


def test_replay_writes_follow_verdicts(spark):
    cat = catalog(spark, change_request=requests((3, 101), op="REMOVE") + requests((3, 201), start_seq=2))
    v = replay.replay_change_requests(cat)
    pairs = {(r["env_id"], r["version_id"]) for r in replay.next_installs(cat.environment_package, v).collect()}
    assert pairs == {(e, v) for e, v, _ in INSTALLS} - {(3, 101)} | {(3, 201)}
    log = replay.audit_entries(cat.install_audit_log, v).orderBy("seq").collect()
    assert [(r["audit_id"], r["action"]) for r in log] == [(1, "REMOVED"), (2, "INSTALLED")]


def test_atomic_group_rolls_back(spark):
    cat = catalog(spark, change_request=requests((3, 501), (3, 201), txn_id=7) + requests((3, 501), start_seq=3))
    assert verdicts(replay.apply_atomic_installs(cat)) == ["ROLLED_BACK", "CONFLICT", "INSTALLED"]


def test_a_request_between_two_members_applies_after_the_group(spark):
    # The group stands at its first request, so the removal in between comes after both installs.
    group = requests((3, 301), txn_id=7) + requests((3, 501), txn_id=7, start_seq=3)
    cat = catalog(spark, change_request=group + requests((3, 501), op="REMOVE", start_seq=2))
    v = replay.apply_atomic_installs(cat)
    assert verdicts(v) == ["INSTALLED", "REMOVED", "INSTALLED"]
    table = replay.next_installs(cat.environment_package, v, atomic=True)
    assert ids(table.where("env_id = 3"), "version_id") == [101, 301]


def test_dry_run_conflicts(spark):
    cat = catalog(spark, change_request=requests((3, 201), (3, 501), (2, 301)))
    assert sorted(tuple(r) for r in replay.conflicting_candidates(cat).collect()) == [(2, 301), (3, 201)]


def test_create_environments(spark):
    t = dt.datetime(2026, 2, 1, 8, 0, 0)
    setup = [(10, 11, "fine", 102, t), (10, 11, "fine", 501, t), (11, 11, "bad", 102, t), (11, 11, "bad", 9999, t),
             (12, 9, "nobody", 102, t), (13, 11, "clash", 101, t), (13, 11, "clash", 201, t), (14, 11, "twice", 501, t),
             (14, 11, "twice", 501, t), (15, 11, "torn", 102, t), (15, 12, "torn", 501, t)]
    made = provisioning.create_environments(catalog(spark, env_setup_request=setup))
    got = {r["txn_id"]: (r["verdict"], r["env_id"], r["n_installs"]) for r in made.verdicts.collect()}
    assert got == {10: ("CREATED", 4, 2), 11: ("UNKNOWN_VERSION", None, 0), 12: ("UNKNOWN_USER", None, 0),
                   13: ("CONFLICT", None, 0), 14: ("REPEATED_VERSION", None, 0), 15: ("INCONSISTENT", None, 0)}
    assert [tuple(r) for r in made.environments.collect()] == [(4, 11, "fine", dt.date(2026, 2, 1))]
    assert sorted(tuple(r) for r in made.installs.collect()) == [(4, 102, 1), (4, 501, 1)]
    assert sorted((r["audit_id"], r["version_id"]) for r in made.audit.collect()) == [(1, 102), (2, 501)]


def test_register_versions(spark):
    t, d = dt.datetime(2026, 3, 1), dt.date(2026, 3, 1)
    subs = [(20, 50, "9", d, t, 50, "itself"), (21, 20, "6", d, t, 10, None), (21, 20, "6", d, t, 40, None),
            (22, 20, "7", None, t, None, None), (23, 99, "1", d, t, None, None), (24, 20, "8", d, t, 77, None),
            (25, 20, "9", d, t, 10, None), (25, 20, "9", d, t, 10, None), (26, 20, "10", d, t, 10, None),
            (26, 20, "11", d, t, 40, None)]
    made = provisioning.register_versions(catalog(spark, version_submission=subs))
    got = {r["txn_id"]: (r["verdict"], r["version_id"], r["n_dependencies"]) for r in made.verdicts.collect()}
    assert got == {20: ("SELF_DEPENDENCY", None, 0), 21: ("REGISTERED", 502, 2), 22: ("REGISTERED", 503, 0),
                   23: ("UNKNOWN_PACKAGE", None, 0), 24: ("UNKNOWN_REQUIRED", None, 0), 25: ("DUPLICATE", None, 0),
                   26: ("INCONSISTENT", None, 0)}
    assert sorted(tuple(r)[:2] for r in made.dependencies.collect()) == [(502, 10), (502, 40)]


def test_cascades(cat):
    left = provisioning.cascade_delete_packages(cat, [10])
    counts = {t: left.table(t).count() for t in ("package_version", "environment_package", "version_dependency", "conflict_pair")}
    assert counts == {"package_version": 5, "environment_package": 3, "version_dependency": 3, "conflict_pair": 1}
    gone = provisioning.cascade_delete_users(cat, [12])
    assert (gone.app_user.count(), gone.environment.count(), gone.environment_package.count()) == (1, 1, 2)


def test_feeds(spark):
    reqs = requests((1, 501), (2, 501)) + requests((1, 501), start_seq=1)
    reqs += [(3, dt.datetime(2025, 12, 30), 3, None, "install ", None), (4, None, None, 555, "??", None)]
    cat = catalog(spark, change_request=reqs)
    rows = {r["seq"]: r for r in feeds.dedupe_change_requests(cat).collect()}
    assert rows[1]["copies"] == 2 and rows[3]["op"] == "INSTALL" and not rows[3]["valid"]
    problems = {(r["seq"], r["problem"]) for r in feeds.quarantine_change_requests(cat).collect()}
    assert problems == {(3, "NULL_VERSION"), (4, "BAD_OP"), (4, "NULL_ENV"), (4, "NULL_TS"), (4, "UNKNOWN_VERSION")}
    # Request 2 came at 12:01 on January 1, two and a half days and a minute later.
    late = [(r["seq"], r["lag_seconds"]) for r in feeds.late_change_requests(cat).collect()]
    assert late == [(3, 60 * (60 * 60 + 1))]


def test_audit_history(spark):
    ts = dt.datetime
    log = [(1, 1, 5, "INSTALLED", ts(2024, 6, 1)), (2, 1, 5, "REMOVED", ts(2024, 7, 1)), (3, 1, 6, "INSTALLED", ts(2024, 7, 1)),
           (4, 2, 5, "INSTALLED", ts(2024, 7, 1)), (5, 2, 5, "REMOVED", ts(2024, 7, 1)), (6, 3, 3, "INSTALLED", None),
           (7, 1, 5, "INSTALLED", ts(2025, 2, 1))]
    cat = catalog(spark, install_audit_log=log)
    present = sorted((r["env_id"], r["version_id"]) for r in audit.installs_as_of(cat).collect())
    assert present == [(1, 6)]
    daily = {(r["day"], r["action"]): r["n_rows"] for r in audit.audit_daily_activity(cat).collect()}
    assert daily[(dt.date(2024, 7, 1), "INSTALLED")] == 2 and len(daily) == 4


def test_a_refused_install_blocks_nothing(spark):
    conflicts = [(301, 501, "a"), (401, 501, "b")]
    cat = catalog(spark, change_request=requests((3, 301), (3, 501), (3, 401), (3, 501)), conflict_pair=conflicts)
    solved = replay.replay_requests(
        replay.distinct_requests(cat.change_request),
        cat.environment_package,
        cat.environment,
        cat.package_version,
        replay.ConflictIndex.build(cat.conflict_pair),
    )
    assert verdicts(solved) == ["INSTALLED", "CONFLICT", "INSTALLED", "CONFLICT"]
