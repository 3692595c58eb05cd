"""First-n, top-n and ordering operators.

Per-group limits use ``row_number`` windows, which Spark plans as a
``WindowGroupLimit``: each task keeps at most n rows per group before the
shuffle, so the rows of a heavily skewed key never travel whole.  Global
limits use ``orderBy().limit()``, planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id() that hold the row's index within its partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def first_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The n first rows under `order` (all rows if fewer)."""
    return df.orderBy(*order).limit(n)


def first_n_per_group(df: DataFrame, n: int, by: list[str], order: list[Column],
                      rank_name: str | None = None) -> DataFrame:
    """Up to n rows per group of `by` (null keys form one group), the first
    under `order`; with `rank_name` the 1-based place is kept."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name)
    return ranked.drop("_rank")


def top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first n rows of a global order with their 1-based rank.

    The rank is computed after the limit, over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def sort_partitions(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Sort rows inside each partition only, and report where they are.

    Adds ``partition_id`` and ``position`` (0-based within the partition).
    Both come from ``monotonically_increasing_id()``, evaluated after the
    local sort, whose upper bits are the partition index and lower 33 bits
    the row's index in it; so no shuffle or window is needed.
    """
    if num_partitions:
        df = df.repartition(num_partitions)
    ordered = df.sortWithinPartitions(*order)
    row_id = F.monotonically_increasing_id()
    return ordered.select("*", F.spark_partition_id().alias("partition_id"),
                          (row_id.bitwiseAND(F.lit(_ROW_INDEX_MASK))).alias("position"))
