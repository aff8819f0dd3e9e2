"""Intermediate tables: read back whole, and in few tasks however many parts they were put together from."""

from functools import reduce

from pyspark.sql import DataFrame
from small_catalog import catalog
from pkgfleet.sources.locations import materialize


def test_rows_of_many_parts_are_read_in_few_tasks(spark):
    parts = [spark.range(10 * i, 10 * i + 10, numPartitions=8) for i in range(20)]
    rows = materialize(reduce(DataFrame.union, parts))
    assert sorted(r["id"] for r in rows.collect()) == list(range(200))
    assert rows.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
