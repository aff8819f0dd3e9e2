"""Dependency and installation analytics for package catalogs, on Spark.

The library reads a catalog of users, packages, versions, environments,
installs, dependencies, conflicts and an install audit log, plus feeds of
proposed changes, and answers questions about them with DataFrame jobs:
searches and reports, transitive dependency closures and cycles, integrity
checks, ordered replay of installs and removals with conflict checks and
all-or-nothing groups, and streaming versions of the same.
"""

import sys

try:
    from pyspark import cloudpickle

    # Ship this package's Python code (the text-fold UDF and the replay fold)
    # to Python workers by value, so executors need not have it installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
