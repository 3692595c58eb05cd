"""Counting sources: streams that emit 1, 2, 3, ... until stopped.

* `sequence_stream` emits one sequence at a given rate (Spark's ``rate``
  source, values shifted to start at 1) and stops with ``query.stop()``.
* With ``instances=p`` every value is emitted once per instance, as p
  parallel copies of a counting source would; the copies are made with
  ``explode`` in place, not by a join.
* `repeatable_sequence_stream` uses ``rate-micro-batch``: a fixed number
  of values per micro-batch with event times derived from the batch, so a
  run can be repeated exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _replicate(df: DataFrame, instances: int) -> DataFrame:
    if instances <= 1:
        return df.withColumn("instance", F.lit(0))
    return df.withColumn("instance", F.explode(F.sequence(F.lit(0), F.lit(instances - 1))))


def sequence_stream(spark: SparkSession, rows_per_second: int = 1, instances: int = 1,
                    num_partitions: int | None = None) -> DataFrame:
    """(value, emitted_at, instance): 1, 2, 3, ... at `rows_per_second`."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    rows = reader.load().select((F.col("value") + 1).alias("value"), F.col("timestamp").alias("emitted_at"))
    return _replicate(rows, instances)


def repeatable_sequence_stream(spark: SparkSession, rows_per_batch: int = 10, instances: int = 1,
                               advance_millis_per_batch: int = 1000, start_millis: int = 0) -> DataFrame:
    """Like `sequence_stream`, with a fixed number of values per micro-batch
    and event times that depend only on the batch number."""
    rows = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_batch))
            .option("advanceMillisPerBatch", str(advance_millis_per_batch))
            .option("startTimestamp", str(start_millis)).load()
            .select((F.col("value") + 1).alias("value"), F.col("timestamp").alias("emitted_at")))
    return _replicate(rows, instances)
