"""Properties without reference SQL: shortest depths, approximation bounds, typed loading, reload round trip."""

import os
import tempfile
from collections import defaultdict, deque

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from pkgfleet.operators import reports
from pkgfleet.plans import jobs
from pkgfleet.schema import ALL_TABLES
from pkgfleet.sources.catalog import SchemaMismatch, load_catalog, read_table


def _bfs_depths(folder):
    deps = pq.read_table(os.path.join(folder, "version_dependency.parquet")).to_pylist()
    versions = pq.read_table(os.path.join(folder, "package_version.parquet")).to_pylist()
    pkg_of = {v["version_id"]: v["package_id"] for v in versions}
    direct = defaultdict(set)
    for d in deps:
        direct[d["dependent_version_id"]].add(d["required_package_id"])
    step = defaultdict(set)
    for v, reqs in direct.items():
        if v in pkg_of:
            step[pkg_of[v]] |= reqs
    out = {}
    for root, reqs in direct.items():
        dist = {p: 1 for p in reqs}
        queue = deque(reqs)
        while queue:
            p = queue.popleft()
            for q in step.get(p, ()):
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
        for p, d in dist.items():
            out[(root, p)] = d
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closure_depths_are_breadth_first_distances(spark, folder):
    location = data_dir(folder)
    got = {(r[0], r[1]): r[2] for r in jobs.closure_depths(spark, location).collect()}
    assert got == _bfs_depths(location)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reach_is_within_five_percent(spark, folder):
    location = data_dir(folder)
    cat = load_catalog(spark, location)
    exact = {r["package_id"]: r["environments"] for r in reports.package_install_reach(cat).collect()}
    est = {r["package_id"]: r["environments_est"] for r in reports.approx_package_reach(cat).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_size_quantiles_meet_their_rank_bounds(spark):
    cat = load_catalog(spark, data_dir("sf0.01"))
    sizes = sorted(r["installed_count"] for r in reports.install_counts(cat).collect())
    n = len(sizes)
    rows = {r["q"]: r["size"] for r in reports.approx_environment_size_quantiles(cat).collect()}
    assert set(rows) == {0.5, 0.9, 0.99, 1.0}
    assert rows[1.0] == sizes[-1]
    for q, s in rows.items():
        assert s in sizes
        assert sum(x <= s for x in sizes) >= (q - 0.01) * n
        assert sum(x >= s for x in sizes) >= (1 - q - 0.01) * n


def _copy_catalog(source, change=None):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ALL_TABLES:
        data = pq.read_table(os.path.join(source, f"{table}.parquet"))
        if change and table == change[0]:
            data = change[1](data)
        pq.write_table(data, os.path.join(folder, f"{table}.parquet"))
    return folder


def test_load_fails_on_missing_or_mistyped_column(spark):
    source = data_dir("sf0.001")
    missing = _copy_catalog(source, ("environment", lambda t: t.drop(["created_at"])))
    with pytest.raises(SchemaMismatch, match="environment"):
        load_catalog(spark, missing)
    mistyped = _copy_catalog(
        source, ("app_user", lambda t: t.set_column(0, "user_id", pa.array([str(x) for x in t["user_id"].to_pylist()])))
    )
    with pytest.raises(SchemaMismatch, match="app_user"):
        load_catalog(spark, mistyped)
    narrow = _copy_catalog(source, ("app_user", lambda t: t.set_column(0, "user_id", t["user_id"].cast(pa.int32()))))
    assert read_table(spark, narrow, "app_user").schema["user_id"].dataType.simpleString() == "bigint"


def test_reload_round_trip_and_replace(spark):
    source = data_dir("odd")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["table_name"]: r["rows_written"] for r in jobs.reload_catalog(spark, source, target).collect()}
    older = jobs.latest_reload(spark, target)
    again = {r["table_name"]: r["rows_written"] for r in jobs.reload_catalog(spark, source, target).collect()}
    newer = jobs.latest_reload(spark, target)
    assert first == again and newer != older
    original = load_catalog(spark, source)
    copied = load_catalog(spark, newer, feeds=False)
    for table in ("environment_package", "conflict_pair", "app_user", "install_audit_log"):
        a = sorted(map(tuple, original.table(table).collect()), key=repr)
        b = sorted(map(tuple, copied.table(table).collect()), key=repr)
        assert a == b
    assert first["install_audit_log"] == original.install_audit_log.count()
    with pytest.raises(ValueError):
        jobs.reload_catalog(spark, source, source)


def test_validate_catalog_counts_and_writes(spark):
    rows = {(r["table_name"], r["rule"]): r["n_rows"] for r in jobs.validate_catalog(spark, data_dir("odd")).collect()}
    assert rows
    assert all(n > 0 for n in rows.values())
    assert ("conflict_pair", "PAIR_ORDER") in rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conflict_components_match_union_find(spark, folder):
    location = data_dir(folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pq.read_table(os.path.join(location, "conflict_pair.parquet")).to_pylist():
        a, b = r["version_id_1"], r["version_id_2"]
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(vs), len(vs)) for vs in members.values() for v in vs}
    got = {r[0]: (r[1], r[2]) for r in jobs.conflict_components(spark, location).collect()}
    assert got == want
