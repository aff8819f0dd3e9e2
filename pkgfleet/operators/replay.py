"""Ordered replay of install and removal requests, as the catalog's triggers apply them.

Requests apply one at a time in ``seq`` order; each sees the installs left by
earlier accepted requests, and a refused request changes nothing. An INSTALL
is checked in this order: unknown environment, unknown version, conflict with
anything already in the environment (active or not), duplicate, else
installed. A REMOVE drops the pair if present.

How the replay runs without any environment becoming one sequential task:

* Verdicts that need no state (bad op, unknown ids) come from joins.
* Within an environment, two versions are linked when they conflict and both are
  requested or installed there. A version without links needs no fold at all:
  after any INSTALL the pair is present and after any REMOVE it is absent, so each
  verdict follows from the previous request on the same pair (a ``lag`` window).
* The rest is keyed by environment and connected component of those links.
  Requests in different components cannot influence each other, so each component is
  replayed by itself, in a sorted ``mapInPandas`` stream whose only state is what
  is installed of that component.

Atomic groups (requests sharing ``env_id`` and ``txn_id``) succeed or fail as a
whole, which links the versions of their members as well. Lone requests without
any link take the window path here too.
"""

from __future__ import annotations

from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pkgfleet.functions.components import connected_components
from pkgfleet.functions.conflicts import canonical_pairs, held_together, partner_pairs
from pkgfleet.functions.counting import distinct_counts
from pkgfleet.functions.sequencing import assign_ids
from pkgfleet.functions.text import normalized_op
from pkgfleet.sources.catalog import Catalog
from pkgfleet.sources.locations import materialize

INSTALL, REMOVE = "INSTALL", "REMOVE"
EFFECTIVE = ("INSTALLED", "REMOVED")
_NONE = -(2**63)  # stands for a null id inside fold keys

_FOLD_OUT = StructType([StructField("seq", LongType(), False), StructField("verdict", StringType(), False)])


class ConflictIndex:
    """Conflict partners of each version, computed once per conflict table.

    ``pairs`` holds ``(version_id, partner_id)`` in both directions and
    ``partners`` one array per version. Each is computed on first use.
    """

    def __init__(self, conflict_pair: DataFrame):
        self._conflict_pair = conflict_pair

    @staticmethod
    def build(conflict_pair: DataFrame) -> ConflictIndex:
        return ConflictIndex(conflict_pair)

    @cached_property
    def pairs(self) -> DataFrame:
        return materialize(partner_pairs(self._conflict_pair))

    @cached_property
    def partners(self) -> DataFrame:
        return materialize(self.pairs.groupBy("version_id").agg(F.sort_array(F.collect_list("partner_id")).alias("partners")))

    @cached_property
    def components(self) -> DataFrame:
        """``(version_id, comp)``: the connected component of each version with a partner."""
        edges = canonical_pairs(self._conflict_pair).select(F.col("version_lo").alias("src"), F.col("version_hi").alias("dst"))
        return connected_components(edges).select(F.col("node").alias("version_id"), F.col("component").alias("comp"))


def distinct_requests(change_request: DataFrame) -> DataFrame:
    """One row per ``seq`` (redelivered copies collapse), with ``op`` trimmed and upper-cased; ``stored_op`` is as given."""
    return (
        change_request.groupBy("seq")
        .agg(
            F.first("ts").alias("ts"),
            F.first("env_id").alias("env_id"),
            F.first("version_id").alias("version_id"),
            F.first("op").alias("_op"),
            F.first("txn_id").alias("txn_id"),
            F.count(F.lit(1)).alias("copies"),
        )
        .withColumn("op", normalized_op("_op"))
        .withColumnRenamed("_op", "stored_op")
    )


def classify(requests: DataFrame, environment: DataFrame, package_version: DataFrame) -> DataFrame:
    """Add ``pre_verdict``: the verdict of requests that need no install state, else null."""
    env_ok = environment.select("env_id").distinct().withColumn("_env_ok", F.lit(True))
    ver_ok = package_version.select("version_id").distinct().withColumn("_ver_ok", F.lit(True))
    op = F.col("op")
    pre = (
        F.when(~op.isin(INSTALL, REMOVE), F.lit("INVALID_OP"))
        .when((op == INSTALL) & F.col("_env_ok").isNull(), F.lit("UNKNOWN_ENV"))
        .when((op == INSTALL) & F.col("_ver_ok").isNull(), F.lit("UNKNOWN_VERSION"))
        .when((op == REMOVE) & (F.col("env_id").isNull() | F.col("version_id").isNull()), F.lit("NOT_INSTALLED"))
    )
    return (
        requests.join(env_ok, "env_id", "left")
        .join(ver_ok, "version_id", "left")
        .withColumn("pre_verdict", pre)
        .drop("_env_ok", "_ver_ok")
    )


def _window_verdicts(rows: DataFrame, start_pairs: DataFrame) -> DataFrame:
    present = start_pairs.withColumn("_present", F.lit(True))
    w = Window.partitionBy("env_id", "version_id").orderBy("seq")
    prev = F.lag("op").over(w)
    before = F.when(prev.isNull(), F.coalesce(F.col("_present"), F.lit(False))).otherwise(prev == INSTALL)
    verdict = F.when(
        F.col("op") == INSTALL, F.when(before, F.lit("DUPLICATE")).otherwise(F.lit("INSTALLED"))
    ).otherwise(F.when(before, F.lit("REMOVED")).otherwise(F.lit("NOT_INSTALLED")))
    return rows.join(present, ["env_id", "version_id"], "left").withColumn("verdict", verdict).drop("_present")


def _fold_partitions(atomic: bool):
    """Per-partition fold over rows sorted by (key, kind, group, seq)."""

    def run(batches):
        state: set = set()
        cur = None
        group = None
        pending: list[list] = []  # [seq, verdict]
        undo: list[tuple[str, int]] = []
        out_seq: list[int] = []
        out_verdict: list[str] = []

        def close_group():
            nonlocal pending, undo
            if not pending:
                return
            if all(v in EFFECTIVE for _, v in pending):
                for s, v in pending:
                    out_seq.append(s)
                    out_verdict.append(v)
            else:
                for action, ver in reversed(undo):
                    if action == "add":
                        state.discard(ver)
                    else:
                        state.add(ver)
                failed = next(i for i, (_, v) in enumerate(pending) if v not in EFFECTIVE)
                for i, (s, v) in enumerate(pending):
                    out_seq.append(s)
                    out_verdict.append(v if i == failed else "ROLLED_BACK")
            pending = []
            undo = []

        for pdf in batches:
            k1 = pdf["_k1"].to_numpy()
            k2 = pdf["_k2"].to_numpy()
            kind = pdf["_kind"].to_numpy()
            grp = pdf["_grp"].to_numpy()
            seq = pdf["seq"].to_numpy()
            ver = pdf["_ver"].to_numpy()
            op = pdf["op"].to_numpy()
            pre = pdf["pre_verdict"].to_numpy()
            partners = pdf["partners"].to_numpy()
            for i in range(len(pdf)):
                key = (k1[i], k2[i])
                if key != cur:
                    close_group()
                    state = set()
                    cur = key
                    group = None
                if kind[i] == 0:
                    state.add(ver[i])
                    continue
                if atomic and grp[i] != group:
                    close_group()
                    group = grp[i]
                v = ver[i]
                if pre[i] is not None:
                    verdict = pre[i]
                elif op[i] == INSTALL:
                    ps = partners[i]
                    if ps is not None and any(p in state for p in ps):
                        verdict = "CONFLICT"
                    elif v in state:
                        verdict = "DUPLICATE"
                    else:
                        state.add(v)
                        if atomic:
                            undo.append(("add", v))
                        verdict = "INSTALLED"
                else:
                    if v in state:
                        state.discard(v)
                        if atomic:
                            undo.append(("drop", v))
                        verdict = "REMOVED"
                    else:
                        verdict = "NOT_INSTALLED"
                if atomic:
                    pending.append([int(seq[i]), verdict])
                else:
                    out_seq.append(int(seq[i]))
                    out_verdict.append(verdict)
            if out_seq:
                yield pd.DataFrame({"seq": out_seq, "verdict": out_verdict})
                out_seq.clear()
                out_verdict.clear()
        close_group()
        if out_seq:
            yield pd.DataFrame({"seq": out_seq, "verdict": out_verdict})

    return run


def _node(env: str, version: str) -> F.Column:
    return F.struct(F.col(env).alias("e"), F.col(version).alias("c"))


def _components(requested: DataFrame, start_pairs: DataFrame, conflicts: ConflictIndex, groups: DataFrame | None = None) -> DataFrame:
    """``(_node, component)`` for the (environment, version) nodes whose requests may depend on each other.

    ``requested(e, v)`` are linked to what conflicts with them and is requested or
    installed in the same environment; ``groups(src, dst)`` adds further links.
    """
    able = conflicts.partners.select(F.col("version_id").alias("v"))
    requested = materialize(requested.join(able, "v", "left_semi").select("e", "v").distinct())
    installed = start_pairs.select(F.col("env_id").alias("e"), F.col("version_id").alias("v")).join(able, "v", "left_semi").select("e", "v")
    present = materialize(requested.unionByName(installed.join(requested.select("e").distinct(), "e", "left_semi")).distinct())
    linked = held_together(conflicts.pairs, requested.toDF("env_id", "version_id"), present.toDF("env_id", "partner_id"))
    links = linked.select(_node("env_id", "version_id").alias("src"), _node("env_id", "partner_id").alias("dst"))
    return connected_components(links if groups is None else links.unionByName(groups)).withColumnRenamed("node", "_node")


def _fold(keyed: DataFrame, components: DataFrame, start_pairs: DataFrame, conflicts: ConflictIndex, atomic: bool) -> DataFrame:
    """``(seq, verdict)`` for requests ``keyed`` by ``_key``, each key replayed in order of ``_grp`` and ``seq``."""
    seeds = (
        start_pairs.select("version_id", _node("env_id", "version_id").alias("_node"))
        .join(components.withColumnRenamed("component", "_key"), "_node")
    )
    requests = keyed.join(conflicts.partners, "version_id", "left").select(
        "_key", F.lit(1).alias("_kind"), "_grp", "seq", F.coalesce("version_id", F.lit(_NONE)).alias("_ver"), "op", "pre_verdict", "partners"
    )
    installed = seeds.select("_key", F.lit(0).alias("_kind"), F.lit(_NONE).alias("_grp"), F.lit(_NONE).alias("seq"), F.col("version_id").alias("_ver"))
    rows = requests.unionByName(installed, allowMissingColumns=True)
    return (
        rows.select(F.col("_key.e").alias("_k1"), F.col("_key.c").alias("_k2"), *rows.drop("_key").columns)
        .repartition("_k1", "_k2")
        .sortWithinPartitions("_k1", "_k2", "_kind", "_grp", "seq")
        .mapInPandas(_fold_partitions(atomic), _FOLD_OUT)
    )


_OUT_COLS = ["seq", "ts", "env_id", "version_id", "op", "txn_id", "verdict"]


def replay_requests(
    requests: DataFrame,
    start_installs: DataFrame,
    environment: DataFrame,
    package_version: DataFrame,
    conflicts: ConflictIndex | None,
) -> DataFrame:
    """Verdicts for distinct, normalized ``requests`` applied in ``seq`` order to ``start_installs``.

    ``start_installs`` holds ``env_id, version_id`` pairs (duplicates allowed).
    ``conflicts`` may be None when no request is an INSTALL.
    Returns seq, ts, env_id, version_id, op, txn_id, verdict.
    """
    start_pairs = start_installs.select("env_id", "version_id").distinct()
    classified = materialize(classify(requests, environment, package_version))
    stateless = classified.where(F.col("pre_verdict").isNotNull()).withColumn("verdict", F.col("pre_verdict"))
    stateful = classified.where(F.col("pre_verdict").isNull())
    if conflicts is None:
        return stateless.select(_OUT_COLS).unionByName(_window_verdicts(stateful, start_pairs).select(_OUT_COLS))
    components = _components(stateful.select(F.col("env_id").alias("e"), F.col("version_id").alias("v")), start_pairs, conflicts)
    keys = components.select(F.col("_node.e").alias("env_id"), F.col("_node.c").alias("version_id"), F.col("component").alias("_key"))
    tagged = materialize(stateful.join(keys, ["env_id", "version_id"], "left").withColumn("_grp", F.col("seq")))
    linked = tagged.where(F.col("_key").isNotNull())
    solved = _fold(linked, components, start_pairs, conflicts, atomic=False)
    return (
        stateless.select(_OUT_COLS)
        .unionByName(_window_verdicts(tagged.where(F.col("_key").isNull()), start_pairs).select(_OUT_COLS))
        .unionByName(linked.join(solved, "seq").select(_OUT_COLS))
    )


def replay_atomic_requests(
    requests: DataFrame,
    start_installs: DataFrame,
    environment: DataFrame,
    package_version: DataFrame,
    conflicts: ConflictIndex,
) -> DataFrame:
    """As ``replay_requests``, but requests sharing ``(env_id, txn_id)`` succeed or fail together.

    Groups apply in order of their lowest ``seq``. In a failed group the first
    failing member keeps its verdict, the others become ROLLED_BACK, and the
    group changes nothing. Lone requests on pairs that no group member touches, and
    that conflict with nothing requested or installed in their environment, take the
    window path; only the rest is folded.
    """
    start_pairs = start_installs.select("env_id", "version_id").distinct()
    node = F.struct(F.coalesce("env_id", F.lit(_NONE)).alias("e"), F.coalesce("version_id", F.lit(_NONE)).alias("c"))
    classified = materialize(classify(requests, environment, package_version).withColumn("_node", node))
    group = Window.partitionBy("txn_id", "_node.e")
    members = classified.where("txn_id is not null").withColumns(
        {"_grp": F.min("seq").over(group), "_lead": F.min("_node").over(group), "_multi": F.count(F.lit(1)).over(group) > 1}
    )
    alone = {"_grp": F.col("seq"), "_lead": F.col("_node"), "_multi": F.lit(False)}
    tagged = materialize(members.unionByName(classified.where("txn_id is null").withColumns(alone)))
    in_groups = tagged.where("_multi")
    # A lone request without a verdict yet reads the installs, as all members of groups do.
    requested = tagged.where("(_multi or pre_verdict is null) and version_id is not null").select("_node.e", F.col("version_id").alias("v"))
    group_links = in_groups.where("_node != _lead").select(F.col("_node").alias("src"), F.col("_lead").alias("dst"))
    components = _components(requested, start_pairs, conflicts, group_links)
    # Groups whose members all name one version have no link, but are replayed as a whole too.
    apart = in_groups.select("_node").distinct().join(components, "_node", "left_anti")
    components = materialize(components.unionByName(apart.withColumn("component", F.col("_node"))))
    keyed = materialize(tagged.join(components.withColumnRenamed("component", "_key"), "_node", "left"))
    stateless = keyed.where("not _multi and pre_verdict is not null").withColumn("verdict", F.col("pre_verdict"))
    simple = keyed.where("pre_verdict is null and _key is null")
    linked = keyed.where("_multi or (pre_verdict is null and _key is not null)")
    solved = _fold(linked, components, start_pairs, conflicts, atomic=True)
    return (
        stateless.select(_OUT_COLS)
        .unionByName(_window_verdicts(simple, start_pairs).select(_OUT_COLS))
        .unionByName(linked.join(solved, "seq").select(_OUT_COLS))
    )


def merged_installs(environment_package: DataFrame) -> DataFrame:
    """One row per installed pair; ``is_active`` is 1 if any stored row is active, else the smallest non-null flag, else null."""
    flag = F.when(F.max(F.col("is_active") == 1), F.lit(1)).otherwise(F.min("is_active")).cast("int")
    return environment_package.groupBy("env_id", "version_id").agg(flag.alias("is_active"))


def next_installs(start: DataFrame, verdicts: DataFrame, atomic: bool = False) -> DataFrame:
    """The install table after the replay: kept starting pairs plus pairs it installed.

    Pairs installed by the replay get ``is_active`` 1; kept starting pairs are merged as in :func:`merged_installs`. With
    ``atomic``, an environment's requests of one ``txn_id`` took effect where its first one stands.
    """
    unit = F.col("seq")
    if atomic:
        groups = verdicts.where("txn_id is not null").groupBy("txn_id", "env_id").agg(F.min("seq").alias("_unit"))
        verdicts = verdicts.join(groups, ["txn_id", "env_id"], "left")
        unit = F.coalesce("_unit", "seq")
    flags = merged_installs(start).withColumnRenamed("is_active", "_flag").withColumn("_start", F.lit(True))
    last = (
        verdicts.where(F.col("verdict").isin(*EFFECTIVE))
        .groupBy("env_id", "version_id")
        .agg(F.max(F.struct(unit.alias("unit"), "seq", "verdict")).alias("_last"))
    )
    both = flags.join(last, ["env_id", "version_id"], "full")
    keep = (F.col("_last").isNull() & F.col("_start")) | (F.col("_last.verdict") == "INSTALLED")
    return both.where(keep).select(
        "env_id",
        "version_id",
        F.when(F.col("_last.verdict") == "INSTALLED", F.lit(1)).otherwise(F.col("_flag")).cast("int").alias("is_active"),
    )


def audit_entries(install_audit_log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Audit rows for requests that took effect, numbered after the log's largest ``audit_id`` in ``seq`` order."""
    effective = verdicts.where(F.col("verdict").isin(*EFFECTIVE)).select(
        "seq",
        "env_id",
        "version_id",
        F.col("verdict").alias("action"),
        F.col("ts").alias("action_timestamp"),
    )
    start = install_audit_log.agg(F.max("audit_id")).scalar()
    return assign_ids(effective, "seq", start, "audit_id").select(
        "audit_id", "seq", "env_id", "version_id", "action", "action_timestamp"
    )


# --- catalog-level operators ------------------------------------------------


def replay_change_requests(cat: Catalog, conflicts: ConflictIndex | None = None) -> DataFrame:
    """Every distinct request replayed in ``seq`` order; seq, env_id, version_id, op, verdict."""
    conflicts = conflicts or ConflictIndex.build(cat.conflict_pair)
    return replay_requests(
        distinct_requests(cat.table("change_request")),
        cat.environment_package,
        cat.environment,
        cat.package_version,
        conflicts,
    )


def apply_installs(cat: Catalog) -> DataFrame:
    """Best-effort bulk install of the INSTALL requests alone; removals are ignored."""
    reqs = distinct_requests(cat.table("change_request")).where(F.col("op") == INSTALL)
    return replay_requests(
        reqs, cat.environment_package, cat.environment, cat.package_version, ConflictIndex.build(cat.conflict_pair)
    )


def apply_removals(cat: Catalog) -> DataFrame:
    """Uninstall the REMOVE requests alone, with no check for versions that still need them."""
    reqs = distinct_requests(cat.table("change_request")).where(F.col("op") == REMOVE)
    return replay_requests(reqs, cat.environment_package, cat.environment, cat.package_version, None)


def apply_atomic_installs(cat: Catalog) -> DataFrame:
    """Replay in which requests sharing an environment and ``txn_id`` succeed or fail together."""
    return replay_atomic_requests(
        distinct_requests(cat.table("change_request")),
        cat.environment_package,
        cat.environment,
        cat.package_version,
        ConflictIndex.build(cat.conflict_pair),
    )


def outcome_counts(verdicts: DataFrame) -> DataFrame:
    """Number of distinct requests per verdict."""
    return verdicts.groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))


def blocked_install_counts(verdicts: DataFrame) -> DataFrame:
    """Per version refused for conflicts: CONFLICT verdicts, their environments, and all INSTALL attempts."""
    installs = verdicts.where(F.col("op") == INSTALL)
    per_version = installs.groupBy("version_id").agg(
        F.sum((F.col("verdict") == "CONFLICT").cast("long")).alias("conflicts"),
        F.count(F.lit(1)).alias("attempts"),
    )
    envs = distinct_counts(installs.where(F.col("verdict") == "CONFLICT"), ["version_id"], "env_id", "environments")
    return per_version.where(F.col("conflicts") > 0).join(envs, "version_id", "left").select(
        "version_id",
        "conflicts",
        F.coalesce("environments", F.lit(0)).cast("long").alias("environments"),
        "attempts",
    )


def conflict_components(cat: Catalog) -> DataFrame:
    """Connected components of the conflict graph: ``version_id, component_id, component_size``.

    Two versions share a component when a chain of stored conflicts links them;
    ordered installs in one environment can only influence each other within a
    component. ``component_id`` is the smallest version id of the component.
    Versions without any conflict are absent.
    """
    comps = ConflictIndex.build(cat.conflict_pair).components
    sizes = comps.groupBy("comp").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "comp").select("version_id", F.col("comp").alias("component_id"), "component_size")


def atomic_group_profile(cat: Catalog) -> DataFrame:
    """How many requests of the all-or-nothing replay depend on one another: ``env_id, component, requests, groups``.

    Requests of one environment are linked when they are in one group, name one version, or
    name conflicting versions. A component is named by its smallest ``seq``.
    """
    rows = distinct_requests(cat.table("change_request")).select("seq", "env_id", "version_id", "txn_id")
    rows = rows.withColumn("e", F.coalesce("env_id", F.lit(_NONE)))
    groups = rows.where("txn_id is not null").groupBy("e", "txn_id").agg(F.min("seq").alias("_first"), F.min("version_id").alias("_lead"))

    def node(kind: int, column: str) -> F.Column:
        return F.when(F.col(column).isNotNull(), F.struct("e", F.lit(kind).alias("kind"), F.col(column).alias("id")))

    # A request stands at its version; without one, at its group's smallest version, or else at its group or itself.
    at = F.coalesce(node(0, "version_id"), node(0, "_lead"), node(1, "txn_id"), node(2, "seq"))
    rows = materialize(rows.join(groups, ["e", "txn_id"], "left").withColumn("_node", at))
    grouped = rows.where("version_id != _lead").select(F.col("_node").alias("src"), node(0, "_lead").alias("dst"))
    versions = rows.where("version_id is not null").select(F.col("e").alias("env_id"), "version_id").distinct()
    lo, hi = (versions.withColumnRenamed("version_id", end) for end in ("version_lo", "version_hi"))
    clashes = held_together(canonical_pairs(cat.conflict_pair), lo, hi, ("version_lo", "version_hi")).withColumnRenamed("env_id", "e")
    parts = connected_components(grouped.unionByName(clashes.select(node(0, "version_lo").alias("src"), node(0, "version_hi").alias("dst"))))
    # Requests are counted per node first, so that a component of very many is summed in parts.
    leads = F.coalesce(F.col("seq") == F.col("_first"), F.lit(True)).cast("long")
    nodes = rows.groupBy("_node").agg(
        F.min("env_id").alias("env_id"), F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(leads).alias("groups")
    )
    return (
        nodes.join(parts.withColumnRenamed("node", "_node"), "_node", "left")
        .groupBy(F.coalesce("component", "_node").alias("_part"))
        .agg(F.min("env_id").alias("env_id"), F.min("first").alias("component"), F.sum("n").alias("requests"), F.sum("groups").alias("groups"))
        .drop("_part")
    )


def conflicting_candidates(cat: Catalog) -> DataFrame:
    """Dry run of the conflict check against the stored snapshot; candidates are not compared with each other."""
    cands = (
        cat.table("change_request").where((normalized_op("op") == INSTALL) & F.col("env_id").isNotNull() & F.col("version_id").isNotNull())
        .select("env_id", "version_id")
        .distinct()
    )
    held = cat.environment_package.select("env_id", F.col("version_id").alias("partner_id")).distinct()
    return held_together(partner_pairs(cat.conflict_pair), cands, held).select("env_id", "version_id").distinct()
