"""Bounded-memory summaries: heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """(item, approx_count) of the values of `column` whose share may reach
    `support`.

    Every item with true count >= support * N is returned, no item with
    true count < (support - 2 * error) * N is, and each returned count lies
    within error * N of the true one (N = non-null rows).  Each task keeps a
    frequent-items sketch of bounded size, and the sketches are merged; its
    error is below 8 / (tracked items).
    """
    tracked = min(1_000_000, max(1_000, math.ceil(8 / error)))
    most = min(tracked, math.ceil(1 / max(support - 2 * error, 1 / tracked)) + 1)
    known = df.where(F.col(column).isNotNull())
    top = known.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("entry"))
            .select(F.col("entry.item").alias("item"), F.col("entry.count").alias("approx_count"), "n")
            .where(F.col("approx_count") >= (support - error) * F.col("n")).drop("n"))
