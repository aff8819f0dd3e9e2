"""A small catalog for results that are worked out by hand.

Five packages depend on each other in a chain: quill needs willow, willow needs
harbor, harbor needs lantern. Anchor stands alone. Two environments share a name
but for its case. All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pkgfleet.schema import SCHEMAS
from pkgfleet.sources.catalog import Catalog

D = dt.date

USERS = [(11, "mira", "mira@example.org"), (12, "tomas", "tomas@example.org")]
PACKAGES = [
    (10, "lantern", "Light and colour maths"),
    (20, "harbor", "Container shipping"),
    (30, "willow", "Tree structures"),
    (40, "quill", "Writes text in colour"),
    (50, "anchor", "Holds things in place"),
]
# Both versions of willow came out on one day; quill has no date.
VERSIONS = [
    (101, 10, "1.0", D(2024, 3, 1)),
    (102, 10, "1.1", D(2024, 9, 1)),
    (201, 20, "5", D(2024, 5, 5)),
    (301, 30, "0.1", D(2025, 2, 2)),
    (302, 30, "0.2", D(2025, 2, 2)),
    (401, 40, "7.0", None),
    (501, 50, "2.0", D(2025, 6, 1)),
]
DEPENDENCIES = [(201, 10), (301, 20), (302, 20), (401, 30)]
CONFLICTS = [(101, 201, "two clocks"), (301, 401, "same port")]
ENVIRONMENTS = [(1, 11, "north", D(2025, 1, 1)), (2, 12, "south", D(2025, 1, 2)), (3, 12, "NORTH", D(2025, 1, 3))]
INSTALLS = [(1, 101, 1), (1, 301, 1), (2, 102, 1), (2, 201, 1), (2, 401, 1), (3, 101, 1)]
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def catalog(spark, **overrides) -> Catalog:
    """The small catalog; keyword arguments replace whole tables by lists of tuples."""
    rows = {
        "app_user": USERS,
        "software_package": PACKAGES,
        "package_version": VERSIONS,
        "environment": ENVIRONMENTS,
        "environment_package": INSTALLS,
        "version_dependency": [(a, b, None) for a, b in DEPENDENCIES],
        "conflict_pair": CONFLICTS,
        "install_audit_log": [],
        "change_request": [],
        "env_setup_request": [],
        "version_submission": [],
        "conflict_report": [],
    }
    rows.update(overrides)
    return Catalog(**{name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()})


def requests(*pairs, op="INSTALL", start_seq=1, txn_id=None):
    """Change requests for ``(env_id, version_id)`` pairs, in the given order."""
    return [(start_seq + i, T0 + dt.timedelta(minutes=i), env, ver, op, txn_id) for i, (env, ver) in enumerate(pairs)]
