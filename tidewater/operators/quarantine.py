"""Setting aside rows that fail validation.

Rejected rows are written to a quarantine table (Parquet) while a
job-wide counter tallies them during the same write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.user_functions import count_rows


def write_quarantine(spark: SparkSession, rejected: DataFrame, path: str,
                     counts: dict | None = None) -> DataFrame:
    """Append `rejected` to the quarantine table at `path` and return it.

    When `counts` is given, ``counts["rejected"]`` receives the number of
    rows written, counted across all tasks during the write.
    """
    observed, observation = count_rows(rejected, "rejected")
    observed.write.mode("append").parquet(path)
    if counts is not None:
        counts["rejected"] = int(observation.get["rejected"])
    return spark.read.parquet(path)
