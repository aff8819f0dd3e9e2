"""Declared schemas and integrity rules of the package catalog.

The catalog has eight snapshot tables (users, packages, versions, environments,
installs, dependencies, conflicts and the install audit log) and four change
feeds. Every rule the integrity operators check is stated here once, as data,
so one generic operator covers all tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Snapshot tables, in the order they are usually reported.
SNAPSHOT_TABLES = (
    "app_user",
    "software_package",
    "package_version",
    "environment",
    "environment_package",
    "version_dependency",
    "conflict_pair",
    "install_audit_log",
)

# Feeds of proposed changes.
FEED_TABLES = ("change_request", "env_setup_request", "version_submission", "conflict_report")

ALL_TABLES = SNAPSHOT_TABLES + FEED_TABLES

SCHEMAS: dict[str, StructType] = {
    "app_user": _schema(("user_id", LongType()), ("username", StringType()), ("email", StringType())),
    "software_package": _schema(
        ("package_id", LongType()), ("package_name", StringType()), ("description", StringType())
    ),
    "package_version": _schema(
        ("version_id", LongType()),
        ("package_id", LongType()),
        ("version_no", StringType()),
        ("release_date", DateType()),
    ),
    "environment": _schema(
        ("env_id", LongType()),
        ("user_id", LongType()),
        ("env_name", StringType()),
        ("created_at", DateType()),
    ),
    "environment_package": _schema(
        ("env_id", LongType()), ("version_id", LongType()), ("is_active", IntegerType())
    ),
    "version_dependency": _schema(
        ("dependent_version_id", LongType()),
        ("required_package_id", LongType()),
        ("constraint_desc", StringType()),
    ),
    "conflict_pair": _schema(
        ("version_id_1", LongType()), ("version_id_2", LongType()), ("reason", StringType())
    ),
    "install_audit_log": _schema(
        ("audit_id", LongType()),
        ("env_id", LongType()),
        ("version_id", LongType()),
        ("action", StringType()),
        ("action_timestamp", TimestampType()),
    ),
    "change_request": _schema(
        ("seq", LongType()),
        ("ts", TimestampType()),
        ("env_id", LongType()),
        ("version_id", LongType()),
        ("op", StringType()),
        ("txn_id", LongType()),
    ),
    "env_setup_request": _schema(
        ("txn_id", LongType()),
        ("user_id", LongType()),
        ("env_name", StringType()),
        ("version_id", LongType()),
        ("requested_at", TimestampType()),
    ),
    "version_submission": _schema(
        ("txn_id", LongType()),
        ("package_id", LongType()),
        ("version_no", StringType()),
        ("release_date", DateType()),
        ("submitted_at", TimestampType()),
        ("required_package_id", LongType()),
        ("constraint_desc", StringType()),
    ),
    "conflict_report": _schema(
        ("report_id", LongType()),
        ("reported_at", TimestampType()),
        ("version_id_a", LongType()),
        ("version_id_b", LongType()),
        ("reason", StringType()),
    ),
}

# Primary key of every snapshot table: the columns that identify a row in reports.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "app_user": ("user_id",),
    "software_package": ("package_id",),
    "package_version": ("version_id",),
    "environment": ("env_id",),
    "environment_package": ("env_id", "version_id"),
    "version_dependency": ("dependent_version_id", "required_package_id"),
    "conflict_pair": ("version_id_1", "version_id_2"),
    "install_audit_log": ("audit_id",),
}

# Unique text columns besides the primary keys; compared ignoring case and accents.
UNIQUE_TEXT: dict[str, tuple[str, ...]] = {
    "app_user": ("username", "email"),
    "software_package": ("package_name",),
}

# Columns that may hold NULL; every other snapshot column is required.
NULLABLE = {
    "software_package": {"description"},
    "package_version": {"release_date"},
    "environment_package": {"is_active"},
    "version_dependency": {"constraint_desc"},
    "conflict_pair": {"reason"},
    "install_audit_log": {"action_timestamp"},
}

# SQL for the values of columns that a new row leaves out; any other omitted column is null.
DEFAULTS: dict[str, dict[str, str]] = {
    "environment_package": {"is_active": "1"},
    "install_audit_log": {"action_timestamp": "current_timestamp()"},
}

# Maximum text lengths in characters (VARCHAR sizes of the catalog).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "app_user": {"username": 100, "email": 255},
    "software_package": {"package_name": 100},
    "package_version": {"version_no": 50},
    "environment": {"env_name": 100},
    "version_dependency": {"constraint_desc": 255},
    "conflict_pair": {"reason": 255},
    "install_audit_log": {"action": 50},
}

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("package_version", "package_id", "software_package", "package_id"),
    ("environment", "user_id", "app_user", "user_id"),
    ("environment_package", "env_id", "environment", "env_id"),
    ("environment_package", "version_id", "package_version", "version_id"),
    ("version_dependency", "dependent_version_id", "package_version", "version_id"),
    ("version_dependency", "required_package_id", "software_package", "package_id"),
    ("conflict_pair", "version_id_1", "package_version", "version_id"),
    ("conflict_pair", "version_id_2", "package_version", "version_id"),
)

# Largest-id columns, used to number new rows.
ID_COLUMNS: dict[str, str] = {
    "app_user": "user_id",
    "software_package": "package_id",
    "package_version": "version_id",
    "environment": "env_id",
    "install_audit_log": "audit_id",
}
