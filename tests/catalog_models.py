"""Plain Python versions of the catalog jobs that decide row by row, to check the Spark ones against.

Tables are lists of dicts. Nothing is partitioned: every function walks its rows in the stated order.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pkgfleet.functions.text import fold
from pkgfleet.schema import FOREIGN_KEYS, MAX_LENGTH, NULLABLE, PRIMARY_KEYS, SCHEMAS, UNIQUE_TEXT

OLD = dt.date.min


def made_up_rows(seed: int, packages: int = 14, environments: int = 40) -> dict[str, list[tuple]]:
    """Invented tables with many conflicts, shared release dates, missing dates, unknown ids and repeats."""
    rng = random.Random(seed)
    versions = [(10 * p + k, p, f"{k}", None if rng.random() < 0.1 else dt.date(2024, 1, rng.randrange(1, 6))) for p in range(1, packages + 1) for k in range(3)]
    ids = [v[0] for v in versions] + [999]
    installs = [(e, rng.choice(ids), rng.choice([1, 0, None])) for e in range(1, environments + 3) for _ in range(rng.randrange(12))]
    return {
        "software_package": [(p, f"package {p}", None) for p in range(1, packages + 1)],
        "package_version": versions,
        "environment": [(e, 1, f"env {e}", dt.date(2025, 1, 1)) for e in range(1, environments + 1)],
        "environment_package": installs,
        "conflict_pair": [(rng.choice(ids), rng.choice(ids), None) for _ in range(4 * packages)],
        "version_dependency": [(rng.choice(ids), rng.randrange(1, packages + 2), None) for _ in range(3 * packages)],
    }


def as_dicts(rows: dict[str, list[tuple]]) -> dict[str, list[dict]]:
    return {table: [dict(zip(SCHEMAS[table].names, row)) for row in data] for table, data in rows.items()}


def partners(tables) -> dict[int, set[int]]:
    found = defaultdict(set)
    for r in tables["conflict_pair"]:
        a, b = r["version_id_1"], r["version_id_2"]
        if a != b:
            found[a].add(b)
            found[b].add(a)
    return found


def held(tables) -> dict[int, set[int]]:
    known = {r["env_id"] for r in tables["environment"]}
    found = defaultdict(set)
    for r in tables["environment_package"]:
        if r["env_id"] in known:
            found[r["env_id"]].add(r["version_id"])
    return found


def upgrades(tables) -> tuple[set, dict[int, set[int]]]:
    """Reported rows, and what each environment holds afterwards."""
    clash, state = partners(tables), held(tables)
    of = {r["version_id"]: r for r in tables["package_version"]}
    newest = {}
    for r in of.values():
        if r["release_date"] is not None:
            newest[r["package_id"]] = max(newest.get(r["package_id"], (OLD, 0)), (r["release_date"], r["version_id"]))
    report = set()
    for env, have in state.items():
        old = defaultdict(set)
        for v in have:
            if v in of and of[v]["release_date"] is not None and of[v]["release_date"] < newest[of[v]["package_id"]][0]:
                old[of[v]["package_id"]].add(v)
        left, moved = sorted(old), True
        while moved:
            moved = False
            for p in list(left):
                target = newest[p][1]
                if not clash[target] & (have - old[p]):
                    have -= old[p]
                    have.add(target)
                    left.remove(p)
                    moved = True
        report |= {(env, p, newest[p][1], len(old[p]), "BLOCKED" if p in left else "UPGRADED") for p in old}
    return report, state


def missing_dependencies(tables) -> tuple[set, dict[int, set[int]]]:
    clash, state = partners(tables), held(tables)
    of = {r["version_id"]: r["package_id"] for r in tables["package_version"]}
    versions, needs = defaultdict(list), defaultdict(set)
    for r in tables["package_version"]:
        versions[r["package_id"]].append((r["release_date"] or OLD, r["version_id"]))
    for r in tables["version_dependency"]:
        needs[r["dependent_version_id"]].add(r["required_package_id"])
    report = {}
    for env, have in state.items():
        number = 0
        while True:
            number += 1
            lacking = {p for v in have for p in needs[v]} - {of.get(v) for v in have}
            choice = {}
            for p in sorted(lacking):
                report.setdefault((env, p), (None, None))
                fits = [v for v in sorted(versions[p], reverse=True) if not clash[v[1]] & have]
                if fits:
                    choice[p] = fits[0][1]
            new = {p: v for p, v in choice.items() if not any(q < p and choice[q] in clash[v] for q in choice)}
            if not new:
                break
            for p, v in new.items():
                report[env, p] = (v, number)
                have.add(v)
    return {(*key, *value) for key, value in report.items()}, state


def build_order(tables) -> set:
    packages = {r["package_id"] for r in tables["software_package"]}
    of = {r["version_id"]: r["package_id"] for r in tables["package_version"]}
    needs = defaultdict(set)
    for r in tables["version_dependency"]:
        p, q = of.get(r["dependent_version_id"]), r["required_package_id"]
        if p in packages and q in packages:
            needs[p].add(q)

    def reached(p):
        seen, ahead = set(), [p]
        while ahead:
            for q in needs[ahead.pop()] - seen:
                seen.add(q)
                ahead.append(q)
        return seen

    reach = {p: reached(p) for p in packages}
    group = {p: min([p, *(q for q in reach[p] if p in reach[q])]) for p in packages}
    tier = {}
    for p in sorted(packages, key=lambda p: len(reach[p] | {p})):
        below = [tier[group[q]] for q in reach[p] if group[q] != group[p]]
        tier[group[p]] = 1 + max(below, default=0)
    return {(p, group[p], tier[group[p]]) for p in packages}


def import_outcomes(tables) -> Counter:
    """Rows per table and outcome when they enter empty tables one by one."""
    admitted, counts = defaultdict(list), Counter()
    order = ("app_user", "software_package", "package_version", "environment", "version_dependency", "conflict_pair", "environment_package")
    for table in order:
        names = SCHEMAS[table].names
        ids = {(parent, column): {r[column] for r in admitted[parent]} for child, _, parent, column in FOREIGN_KEYS if child == table}
        own = {r["version_id"]: r["package_id"] for r in admitted["package_version"]}
        clash = partners({"conflict_pair": admitted["conflict_pair"]})
        inside, taken = defaultdict(set), set()
        for r in sorted(tables[table], key=lambda r: [(r[c] is None, r[c]) for c in names[:2]]):
            keys = {(PRIMARY_KEYS[table], tuple(r[c] for c in PRIMARY_KEYS[table]))} | {(c, fold(r[c])) for c in UNIQUE_TEXT.get(table, ())}
            if (
                any(r[c] is None for c in names if c not in NULLABLE.get(table, ()))
                or any(r[c] is not None and len(r[c]) > n for c, n in MAX_LENGTH.get(table, {}).items())
                or (table == "conflict_pair" and r["version_id_1"] >= r["version_id_2"])
            ):
                outcome = "INVALID"
            elif any(child == table and r[column] not in ids[parent, pcol] for child, column, parent, pcol in FOREIGN_KEYS):
                outcome = "ORPHAN"
            elif table == "version_dependency" and own[r["dependent_version_id"]] == r["required_package_id"]:
                outcome = "SELF_DEPENDENCY"
            elif table == "environment_package" and clash[r["version_id"]] & inside[r["env_id"]]:
                outcome = "CONFLICT"
            elif keys & taken:
                outcome = "DUPLICATE"
            else:
                outcome = "ADMITTED"
                admitted[table].append(r)
                taken |= keys
                if table == "environment_package":
                    inside[r["env_id"]].add(r["version_id"])
            counts[table, outcome] += 1
    return counts


def periods(log: list[dict]) -> set:
    found, open_at = set(), {}
    for r in sorted((r for r in log if r["action_timestamp"] is not None), key=lambda r: (r["action_timestamp"], r["audit_id"])):
        pair = r["env_id"], r["version_id"]
        if r["action"] == "INSTALLED":
            open_at.setdefault(pair, (r["audit_id"], *pair, r["action_timestamp"]))
        elif pair in open_at:
            found.add((*open_at.pop(pair), r["action_timestamp"]))
    return found | {(*row, None) for row in open_at.values()}
