"""Placing rows in partitions by hash, by key range or by a user rule,
and reporting the partition each row actually sits in.

The reported id is ``spark_partition_id()`` evaluated right after the
exchange, so it is the physical placement, not a recomputed formula.
Explicit partition counts are kept by adaptive execution (it never
coalesces a user-numbered repartition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def hash_partition(df: DataFrame, n: int, *keys: str | Column) -> DataFrame:
    """Hash-partition into n partitions: equal keys (nulls included) land together."""
    return with_partition_id(df.repartition(n, *keys))


def range_partition(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """Range-partition into n partitions of ascending, non-overlapping key
    ranges (boundaries from a sample of the keys); nulls sort first."""
    return with_partition_id(df.repartitionByRange(n, *order))


def custom_partition(df: DataFrame, n: int, partition_expr: Column) -> DataFrame:
    """Route each row to the partition number a user rule computes.

    ``repartitionById`` sends a row to exactly partition `partition_expr`
    (taken modulo n), unlike ``repartition(n, expr)``, which would hash it.
    """
    return with_partition_id(df.repartitionById(n, partition_expr))
