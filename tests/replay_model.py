"""A plain sequential model of the install/removal triggers, used to check the Spark replay.

It walks the requests one by one in seq order with a Python set per
environment, exactly as the triggers would, with no partitioning at all.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

EFFECTIVE = ("INSTALLED", "REMOVED")


def load(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_requests(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    out = []
    for seq in sorted(seen):
        r = dict(seen[seq])
        r["op"] = (r["op"] or "").strip().upper()
        out.append(r)
    return out


class Model:
    def __init__(self, folder: str):
        self.envs = {r["env_id"] for r in load(folder, "environment")}
        self.versions = {r["version_id"] for r in load(folder, "package_version")}
        self.partners = defaultdict(set)
        for r in load(folder, "conflict_pair"):
            a, b = r["version_id_1"], r["version_id_2"]
            if a is not None and b is not None and a != b:
                self.partners[a].add(b)
                self.partners[b].add(a)
        self.start_rows = load(folder, "environment_package")
        self.state = defaultdict(set)
        for r in self.start_rows:
            self.state[r["env_id"]].add(r["version_id"])
        self.requests = distinct_requests(load(folder, "change_request"))
        self.audit_max = max((r["audit_id"] for r in load(folder, "install_audit_log")), default=0)

    def step(self, r, undo=None):
        env, ver, op = r["env_id"], r["version_id"], r["op"]
        held = self.state[env] if env is not None else set()
        if op == "INSTALL":
            if env is None or env not in self.envs:
                return "UNKNOWN_ENV"
            if ver is None or ver not in self.versions:
                return "UNKNOWN_VERSION"
            if self.partners.get(ver, set()) & held:
                return "CONFLICT"
            if ver in held:
                return "DUPLICATE"
            held.add(ver)
            if undo is not None:
                undo.append(("add", env, ver))
            return "INSTALLED"
        if op == "REMOVE":
            if env is not None and ver in held:
                held.discard(ver)
                if undo is not None:
                    undo.append(("drop", env, ver))
                return "REMOVED"
            return "NOT_INSTALLED"
        return "INVALID_OP"

    def replay(self, only_op: str | None = None):
        out = {}
        for r in self.requests:
            if only_op is not None and r["op"] != only_op:
                continue
            out[r["seq"]] = self.step(r)
        return out

    def replay_atomic(self):
        groups = defaultdict(list)
        for r in self.requests:
            key = ("txn", r["txn_id"], r["env_id"]) if r["txn_id"] is not None else ("one", r["seq"])
            groups[key].append(r)
        out = {}
        for members in sorted(groups.values(), key=lambda m: m[0]["seq"]):
            undo = []
            verdicts = [self.step(r, undo) for r in members]
            if all(v in EFFECTIVE for v in verdicts):
                for r, v in zip(members, verdicts):
                    out[r["seq"]] = v
                continue
            for action, env, ver in reversed(undo):
                if action == "add":
                    self.state[env].discard(ver)
                else:
                    self.state[env].add(ver)
            failed = next(i for i, v in enumerate(verdicts) if v not in EFFECTIVE)
            for i, r in enumerate(members):
                out[r["seq"]] = verdicts[i] if i == failed else "ROLLED_BACK"
        return out

    def final_pairs(self):
        return {(env, v) for env, held in self.state.items() for v in held}
