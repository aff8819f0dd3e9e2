"""Log reconciliation, monthly outdated installs and linked requests against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from catalog_models import partners, periods
from conftest import data_dir
from pyspark.sql import functions as F
from replay_model import distinct_requests, load

from pkgfleet.operators import audit, replay
from pkgfleet.sources.catalog import load_catalog

FOLDERS = ["sf0.001", "odd"]


def _pairs(df) -> Counter:
    return Counter((r["env_id"], r["version_id"]) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciled_log_gives_the_stored_installs(spark, folder):
    cat = load_catalog(spark, data_dir(folder))
    new = audit.missing_audit_entries(cat)
    start = cat.install_audit_log.agg(F.max("audit_id")).first()[0]
    rows = sorted(new.collect(), key=lambda r: (r["env_id"], r["version_id"]))
    assert rows and [r["audit_id"] for r in rows] == list(range(start + 1, start + 1 + len(rows)))
    after = cat.replace(install_audit_log=cat.install_audit_log.unionByName(new))
    assert _pairs(audit.installs_as_of(after, dt.datetime(2100, 1, 1))) == _pairs(cat.environment_package.select("env_id", "version_id").distinct())
    assert audit.missing_audit_entries(after).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_counts_equal_a_look_at_each_month(spark, folder):
    cat, versions = load_catalog(spark, data_dir(folder)), {r["version_id"]: r for r in load(data_dir(folder), "package_version")}
    log = [r.asDict() for r in cat.install_audit_log.collect()]
    times = [r["action_timestamp"] for r in log if r["action_timestamp"] is not None]
    released = defaultdict(list)
    for r in versions.values():
        if r["release_date"] is not None:
            released[r["package_id"]].append(r["release_date"])
    held, want = periods(log), set()
    for month in (dt.date(y, m, 1) for y in range(2023, 2027) for m in range(1, 13)):
        at = dt.datetime.combine(month, dt.time())
        if min(times) < at <= max(times):
            now = [(env, versions[v]) for _, env, v, since, until in held if v in versions and since <= at and (until is None or until > at)]
            old = [env for env, v in now if v["release_date"] and any(v["release_date"] < d <= month for d in released[v["package_id"]])]
            want.add((month, len(now), len(old), len(set(old))))
    assert want and {tuple(r) for r in audit.outdated_installs_by_month(cat).select("month", "installs", "outdated", "environments").collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_linked_requests_equal_a_walk_along_all_links(spark, folder):
    requests = distinct_requests(load(data_dir(folder), "change_request"))
    clash, touched = partners({"conflict_pair": load(data_dir(folder), "conflict_pair")}), defaultdict(list)
    for r in requests:
        touched[r["env_id"], "group", r["txn_id"] if r["txn_id"] is not None else -r["seq"]].append(r)
        if r["version_id"] is not None:
            touched[r["env_id"], "version", r["version_id"]].append(r)
    seen, want = set(), set()
    for first in requests:
        if first["seq"] in seen:
            continue
        members, ahead = {first["seq"]: first}, [first]
        while ahead:
            r = ahead.pop()
            keys = [("group", r["txn_id"] if r["txn_id"] is not None else -r["seq"])]
            keys += [("version", v) for v in (r["version_id"], *clash.get(r["version_id"], ())) if v is not None]
            for near in (x for kind, k in keys for x in touched.get((r["env_id"], kind, k), ())):
                if near["seq"] not in members:
                    members[near["seq"]] = near
                    ahead.append(near)
        seen |= set(members)
        groups = {r["txn_id"] if r["txn_id"] is not None else -r["seq"] for r in members.values()}
        want.add((first["env_id"], min(members), len(members), len(groups)))
    found = replay.atomic_group_profile(load_catalog(spark, data_dir(folder)))
    assert Counter(tuple(r) for r in found.select("env_id", "component", "requests", "groups").collect()) == Counter(want)
