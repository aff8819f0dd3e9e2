"""From one catalog to the next: all change feeds applied in turn, each to what the one before left."""

from __future__ import annotations

from pkgfleet.operators import feeds, provisioning, replay
from pkgfleet.operators.provisioning import append_rows
from pkgfleet.sources.catalog import Catalog
from pkgfleet.sources.locations import materialize


def apply_feeds(cat: Catalog) -> Catalog:
    """Register submitted versions, add reported conflicts, create requested environments, replay change requests.

    So requests may install new versions, reported conflicts block them, and new
    environments start with their base installs. Ids continue above the largest
    stored ones, and the audit log gets a row for every install and removal.
    """
    versions = provisioning.register_versions(cat)
    cat = append_rows(cat, "package_version", materialize(versions.versions))
    cat = append_rows(cat, "version_dependency", materialize(versions.dependencies))
    cat = cat.replace(conflict_pair=materialize(feeds.merge_conflict_reports(cat).drop("source")))
    created = provisioning.create_environments(cat)
    cat = append_rows(cat, "environment", materialize(created.environments))
    cat = append_rows(cat, "environment_package", materialize(created.installs))
    cat = append_rows(cat, "install_audit_log", materialize(created.audit))
    verdicts = materialize(replay.replay_change_requests(cat))
    entries = materialize(replay.audit_entries(cat.install_audit_log, verdicts).drop("seq"))
    installs = replay.next_installs(cat.environment_package, verdicts)
    return append_rows(cat, "install_audit_log", entries).replace(environment_package=materialize(installs))
