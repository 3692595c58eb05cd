"""Streaming word counts over received lines.

`sliding_word_counts` is the job body: tokens cut at every single ASCII
white-space character (case kept, Java's empty-token rules), counted per
word in 2-second windows that advance every second on the arrival time.
`start_sliding_word_count` runs it live and restartable.  Each micro-batch
writes the counts of its own lines as a small part, and `current_counts` adds
up the parts if there are several.  Parts are merged in levels
(`sources/parts.py`), so a job of many months is read from a few dozen folders.
No watermark is involved, so a line counts however late it comes, and a
replayed batch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import socket_tokens
from tidewater.sources import parts

COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint"


def sliding_word_counts(lines: DataFrame, time_col: str = "arrived_at", size: str = "2 seconds",
                        slide: str = "1 second", tokenizer=socket_tokens) -> DataFrame:
    """(window_start, window_end, word, count) over sliding windows.

    `size` is a multiple of `slide`.  Tokens are counted once, in slices as
    long as `slide`; each window then adds up its slices.  A stream groups by
    whole windows, which tell it when they close.  A batch groups by their
    start alone, so that no row is shuffled with an end that follows from it.
    """
    tokens = lines.select(time_col, F.explode(tokenizer(F.col("line"))).alias("word"))
    if lines.isStreaming:
        slices = tokens.groupBy(F.window(time_col, slide).alias("slice"), "word").agg(F.count("*").alias("count"))
        counted = slices.groupBy(F.window(F.window_time("slice"), size, slide).alias("w"), "word").agg(F.sum("count").alias("count"))
        return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    slices = tokens.groupBy(F.window(time_col, slide)["start"].alias("slice"), "word").agg(F.count("*").alias("count"))
    counted = slices.groupBy(F.window("slice", size, slide)["start"].alias("window_start"), "word").agg(F.sum("count").alias("count"))
    return counted.select("window_start", _later("window_start", size).alias("window_end"), "word", "count")


def _later(time_col: str, duration: str) -> Column:
    """The time `duration` after `time_col`, with days of 24 hours in every
    time zone, as windows have them."""
    seconds = F.expr(f"CAST(CAST(INTERVAL '{duration}' AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    return F.timestamp_micros(F.unix_micros(time_col) + (seconds * 1_000_000).cast("long"))


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))


def start_sliding_word_count(lines: DataFrame, root: str, checkpoint: str, time_col: str = "arrived_at",
                             trigger: dict | None = None) -> StreamingQuery:
    """Start the sliding word count, with its counts under `root`.

    Restarting with the same `root` and `checkpoint` goes on where it
    stopped, with nothing lost or counted twice.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        parts.write_part(sliding_word_counts(batch, time_col), root, batch_id, combine=_add_up)

    return (lines.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """(window_start, window_end, word, count) over all batches so far."""
    return parts.read_parts(spark, root, COUNTS_SCHEMA, combine=_add_up)


def processing_time_word_counts(lines: DataFrame, size: str = "2 seconds", slide: str = "1 second",
                                clock_col: str = "processed_at", end_marker=None,
                                time_col: str = "arrived_at") -> DataFrame:
    """Sliding word counts timed by the engine's clock, not the data.

    Each line is stamped with ``current_timestamp()`` (one value per
    micro-batch) and counted in the windows of that time.  `end_marker`,
    when given, is the time carried by an end-of-input control row, which
    keeps its own time so that it can close the last windows.
    """
    clock = F.current_timestamp()
    if end_marker is not None:
        clock = F.when(F.col(time_col) == F.lit(end_marker), F.col(time_col)).otherwise(clock)
    stamped = lines.withColumn(clock_col, clock).withWatermark(clock_col, "0 seconds")
    return sliding_word_counts(stamped, clock_col, size, slide)
