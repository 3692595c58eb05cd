"""Tumbling and sliding time windows over tables and streams.

Windows are epoch-aligned and half-open ``[start, end)``; a sliding window
of size s and slide d puts every row in s/d windows.  The aggregates are
native and incremental: a streaming job keeps one running value per
window and key in its state store, never the window's elements.  Without
keys the aggregation still runs in parallel: each task folds its rows
per window before the shuffle on the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _window(time_col: str, size: str, slide: str | None) -> Column:
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def window_agg(df: DataFrame, time_col: str, size: str, aggs: list[Column],
               keys: list[str | Column] | None = None, slide: str | None = None) -> DataFrame:
    """Aggregate per (window, keys...); returns window_start, window_end,
    the keys and the aggregates."""
    keys = keys or []
    grouped = df.groupBy(_window(time_col, size, slide).alias("window"), *keys).agg(*aggs)
    # groupBy output is the window, then the keys, then the aggregates.
    rest = grouped.columns[1:]
    return grouped.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *rest)


def window_sum(df: DataFrame, time_col: str, size: str, value: str,
               keys: list[str | Column] | None = None, slide: str | None = None,
               name: str = "total") -> DataFrame:
    """64-bit sum of `value` per window (and keys); never wraps."""
    return window_agg(df, time_col, size, [F.sum(F.col(value).cast("bigint")).alias(name)], keys, slide)


def window_count(df: DataFrame, time_col: str, size: str,
                 keys: list[str | Column] | None = None, slide: str | None = None,
                 name: str = "count") -> DataFrame:
    """Rows per window (and keys)."""
    return window_agg(df, time_col, size, [F.count(F.lit(1)).alias(name)], keys, slide)
