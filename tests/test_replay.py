"""The distributed replay gives the same verdicts, snapshot and audit rows as a sequential walk."""

from collections import Counter

import pytest

from conftest import data_dir
from pkgfleet.plans import jobs
from replay_model import Model

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_matches_sequential_walk(spark, folder):
    location = data_dir(folder)
    model = Model(location)
    want = model.replay()
    rows = jobs.replay_change_requests(spark, location).collect()
    got = {r["seq"]: r["verdict"] for r in rows}
    assert len(rows) == len(got) == len(want)
    diff = [(s, got.get(s), v) for s, v in want.items() if got.get(s) != v]
    assert not diff, diff[:10]
    by_seq = {r["seq"]: r for r in model.requests}
    for r in rows[:500]:
        src = by_seq[r["seq"]]
        assert (r["env_id"], r["version_id"], r["op"]) == (src["env_id"], src["version_id"], src["op"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_snapshot_matches_sequential_walk(spark, folder):
    location = data_dir(folder)
    model = Model(location)
    verdicts = model.replay()
    rows = jobs.next_install_snapshot(spark, location).collect()
    assert {(r["env_id"], r["version_id"]) for r in rows} == model.final_pairs()
    assert len(rows) == len({(r["env_id"], r["version_id"]) for r in rows})
    last_effective = {}
    for r in model.requests:
        if verdicts[r["seq"]] in ("INSTALLED", "REMOVED"):
            last_effective[(r["env_id"], r["version_id"])] = verdicts[r["seq"]]
    start = {}
    for r in model.start_rows:
        start.setdefault((r["env_id"], r["version_id"]), []).append(r["is_active"])
    for r in rows:
        pair = (r["env_id"], r["version_id"])
        if last_effective.get(pair) == "INSTALLED":
            assert r["is_active"] == 1
        else:
            flags = start[pair]
            want = 1 if 1 in flags else min((f for f in flags if f is not None), default=None)
            assert r["is_active"] == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_entries_continue_the_log(spark, folder):
    location = data_dir(folder)
    model = Model(location)
    verdicts = model.replay()
    rows = sorted(jobs.replay_audit_entries(spark, location).collect(), key=lambda r: r["seq"])
    effective = [s for s in sorted(verdicts) if verdicts[s] in ("INSTALLED", "REMOVED")]
    assert [r["seq"] for r in rows] == effective
    assert [r["audit_id"] for r in rows] == list(range(model.audit_max + 1, model.audit_max + 1 + len(rows)))
    assert all(r["action"] == verdicts[r["seq"]] for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcome_counts_and_blocked_counts(spark, folder):
    location = data_dir(folder)
    model = Model(location)
    verdicts = model.replay()
    counts = {r["verdict"]: r["n"] for r in jobs.replay_outcome_counts(spark, location).collect()}
    assert counts == dict(Counter(verdicts.values()))
    assert sum(counts.values()) == len(model.requests)
    blocked = {r["version_id"]: (r["conflicts"], r["environments"], r["attempts"]) for r in jobs.blocked_install_counts(spark, location).collect()}
    want = {}
    for r in model.requests:
        if r["op"] != "INSTALL":
            continue
        c, envs, attempts = want.get(r["version_id"], (0, set(), 0))
        if verdicts[r["seq"]] == "CONFLICT":
            c += 1
            envs = envs | {r["env_id"]}
        want[r["version_id"]] = (c, envs, attempts + 1)
    want = {v: (c, len(e), a) for v, (c, e, a) in want.items() if c > 0}
    assert blocked == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_installs_alone_and_removals_alone(spark, folder):
    location = data_dir(folder)
    want = Model(location).replay(only_op="INSTALL")
    got = {r["seq"]: r["verdict"] for r in jobs.apply_installs(spark, location).collect()}
    assert got == want
    want = Model(location).replay(only_op="REMOVE")
    got = {r["seq"]: r["verdict"] for r in jobs.apply_removals(spark, location).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_atomic_groups_match_sequential_walk(spark, folder):
    location = data_dir(folder)
    want = Model(location).replay_atomic()
    got = {r["seq"]: r["verdict"] for r in jobs.apply_atomic_installs(spark, location).collect()}
    assert len(got) == len(want)
    diff = [(s, got.get(s), v) for s, v in want.items() if got.get(s) != v]
    assert not diff, diff[:10]


def test_stream_equals_batch_replay(spark):
    location = data_dir("sf0.01")
    batch = {r["seq"]: r["verdict"] for r in jobs.replay_change_requests(spark, location).collect()}
    streamed = {r["seq"]: r["verdict"] for r in jobs.stream_change_requests(spark, location).collect()}
    assert streamed == batch


def test_replay_does_not_depend_on_partitioning(spark):
    location = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = {r["seq"]: r["verdict"] for r in jobs.replay_change_requests(spark, location).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = {r["seq"]: r["verdict"] for r in jobs.replay_change_requests(spark, location).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_replay_has_no_python_udf_outside_the_fold(spark):
    from pkgfleet.operators import replay
    from pkgfleet.sources.catalog import load_catalog

    cat = load_catalog(spark, data_dir("sf0.001"))
    plan = replay.replay_change_requests(cat)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert plan.count("MapInPandas") <= 1
