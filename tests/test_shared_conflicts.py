"""Conflicts with a version that every environment holds must not cost a row per environment and partner."""

import datetime as dt

import pytest
import small_catalog

from pkgfleet.functions.conflicts import held_together
from pkgfleet.operators import admission, replay, reports

ENVS, PARTNERS = 200, 50


def _most_joined_rows(df) -> int:
    """Rows made by the largest join when ``df`` runs."""
    frame = df._jdf
    frame.collectToPython()
    open_nodes, most = [frame.queryExecution().executedPlan()], 0
    while open_nodes:
        node = open_nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            open_nodes.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            open_nodes.append(node.plan())
            continue
        if "Join" in name:
            most = max(most, node.metrics().apply("numOutputRows").value())
        children = node.children()
        open_nodes.extend(children.apply(i) for i in range(children.size()))
    return most


@pytest.fixture(scope="module")
def catalog(spark):
    """Version 1 is in every environment and conflicts with 50 versions, of which one environment holds one; all made up."""
    envs = range(1, ENVS + 1)
    day, older = dt.date(2025, 1, 1), dt.date(2024, 1, 1)
    return small_catalog.catalog(
        spark,
        software_package=[(p, f"pkg-{p}", None) for p in range(1, PARTNERS + 2)],
        # Version 1000 is an older release of version 1's package.
        package_version=[(v, v, "1.0", day) for v in range(1, PARTNERS + 2)] + [(1000, 1, "0.9", older)],
        version_dependency=[],
        environment=[(e, 11, f"env-{e}", day) for e in envs],
        environment_package=[(e, v, 1) for e in envs for v in (1, 1000)] + [(7, 2, 1)],
        conflict_pair=[(1, v, None) for v in range(2, PARTNERS + 2)],
        change_request=small_catalog.requests(*[(e, 1) for e in envs], (7, 2)),
    )


@pytest.mark.parametrize(
    "report, rows",
    [
        (reports.snapshot_conflicts, 1),
        (reports.active_conflicts, 1),
        (reports.environment_health, ENVS),
        (reports.upgrade_candidates, ENVS),
        (replay.conflicting_candidates, 2),
    ],
)
def test_reports_do_not_pair_every_environment_with_every_partner(catalog, report, rows):
    found = report(catalog)
    assert found.count() == rows
    assert _most_joined_rows(found) <= 3 * ENVS


@pytest.mark.parametrize("job, module, step", [
    (replay.replay_change_requests, replay, "connected_components"),
    (replay.apply_atomic_installs, replay, "connected_components"),
    (replay.atomic_group_profile, replay, "connected_components"),
    (lambda cat: admission._clashing_installs(cat.environment_package, cat.conflict_pair), admission, "refused_items"),
])
def test_jobs_link_only_conflicts_that_meet(catalog, monkeypatch, job, module, step):
    most, original = [], getattr(module, step)
    monkeypatch.setattr(module, step, lambda rows: most.append(_most_joined_rows(rows)) or original(rows))
    job(catalog).count()
    assert most and max(most) <= 3 * ENVS


@pytest.mark.parametrize("job", [replay.replay_change_requests, replay.apply_atomic_installs])
def test_only_requests_that_meet_a_conflict_are_replayed_in_order(catalog, monkeypatch, job):
    folded, original = [], replay._fold
    monkeypatch.setattr(replay, "_fold", lambda rows, *rest, **options: folded.append(rows.count()) or original(rows, *rest, **options))
    verdicts = {r["seq"]: r["verdict"] for r in job(catalog).collect()}
    assert folded == [2]  # both requests of environment 7
    assert verdicts == {seq: "CONFLICT" if seq in (7, ENVS + 1) else "DUPLICATE" for seq in range(1, ENVS + 2)}


def test_each_meeting_is_found_from_either_side(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (4, 5)], "version_id bigint, partner_id bigint")
    first = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (1, 2), (1, 4)], "env_id bigint, version_id bigint")
    second = first.toDF("env_id", "partner_id").union(spark.createDataFrame([(3, 3)], "env_id bigint, partner_id bigint"))
    found = held_together(pairs, first, second).select("env_id", "version_id", "partner_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 2, 1), (3, 1, 3)]
