"""Keeping CPU-heavy row work spread over the cluster.

Tokenizing text costs far more than reading it.  A large input is read in
many splits and needs nothing here.  A small table stored as one Parquet
row group, however, is read by a single task, and every line would then
be cut in that task.  `spread` hands such an input to all cores with a
round-robin repartition, and leaves a well-split input untouched, so no
shuffle is added at scale.

Where a task keeps what it finds in its text, as when words are counted per
file, its memory depends on how much text it gets.  `text_partitions` tells
how many partitions keep that amount the same however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that one task counts words in: 16 MB, before compression.
TASK_TEXT_BYTES = 16 << 20


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """`df`, repartitioned round-robin if it has fewer than `min_partitions`
    partitions (default: the cluster's default parallelism).

    A streaming input is always spread, because its micro-batches come in
    as few splits as there are new files.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(target)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def text_partitions(df: DataFrame, text_col: str, task_bytes: int | None = None) -> int:
    """How many partitions give each task at most about `task_bytes` of
    `text_col` (default: TASK_TEXT_BYTES), but no fewer than the cluster's
    default parallelism.

    The text is measured (one scan of that column), because the size of a
    compressed file says little about the text in it.
    """
    size = df.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-size // (task_bytes or TASK_TEXT_BYTES)))
