"""Checks of counting sources that should emit 1, 2, 3, ... without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gap_report(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: max_value, rows, distinct_values, missing (integers 1..max
    never emitted) and repeated (rows beyond the first per value).

    Values are first reduced to one row per (key, value) with a
    multiplicity, by a partially aggregated shuffle, so a source that emits
    most of the data does not stall one task on raw rows.
    """
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(key).agg(
        F.max(value).alias("max_value"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(F.col(value) >= 1, 1).otherwise(0)).alias("_in_range"),
    ).select(key, "max_value", "rows", "distinct_values",
             (F.col("max_value") - F.col("_in_range")).alias("missing"),
             (F.col("rows") - F.col("distinct_values")).alias("repeated"))
