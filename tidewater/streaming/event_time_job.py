"""The event-time window job as a live stream with a per-record watermark.

Spark's built-in watermark moves between micro-batches.  This job keeps
the per-record rule instead, whatever the batching: it runs in
``foreachBatch`` and, for each micro-batch,

1. parses the lines, setting aside those that do not parse;
2. judges every record against the watermark in force before it, using
   the largest event time of earlier batches (the carried clock) and the
   running maximum inside the batch (`tidewater.operators.event_time.replay`);
3. routes late records to a side table;
4. merges the accepted records into the open windows (one row per key
   and window: count, earliest, latest; never the elements);
5. emits the windows whose last millisecond the new watermark has reached,
   once, and keeps the rest open.

State lives in versioned tables under `root` (`tidewater.sources.versioned`):
``windows`` (partitioned by ``closed``: emitted in this batch, or still
open), ``late``, ``rejected`` and ``clock``.  Version n of
each is written by batch n, the clock last, so the committed state is the
latest clock version and batch n always builds on the state committed
before it; a replayed batch rewrites the same versions.  `close_all`
emits the remaining windows at end of input.  `compact` gathers the
outputs of all committed batches into one folder per output, so readers
of a long-running job open one compacted folder plus the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import event_time
from tidewater.sources import versioned

WINDOWS_SCHEMA = "key string, window_start_ms bigint, count bigint, earliest_ms bigint, latest_ms bigint"
STORED_WINDOWS_SCHEMA = WINDOWS_SCHEMA + ", closed boolean"
LATE_SCHEMA = "seq bigint, key string, event_ms bigint, window_start timestamp, watermark_ms bigint"
REJECTED_SCHEMA = "seq bigint, arrived_at timestamp, line string"
CLOCK_SCHEMA = "max_ms bigint"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def committed_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    return versioned.latest_version(spark, _path(root, "clock"), before)


def _at(spark: SparkSession, root: str, name: str, version: int | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versioned.version_path(_path(root, name), version))


def _windows(spark: SparkSession, root: str, version: int | None, closed: bool) -> DataFrame:
    stored = _at(spark, root, "windows", version, STORED_WINDOWS_SCHEMA)
    return stored.where(F.col("closed") == F.lit(closed)).drop("closed")


def _carried_max(spark: SparkSession, root: str, version: int | None) -> int | None:
    row = _at(spark, root, "clock", version, CLOCK_SCHEMA).first()
    return None if row is None else row[0]


def judge_batch(batch: DataFrame, batch_id: int, root: str, size_ms: int = event_time.WINDOW_MS,
                delay_ms: int = event_time.DELAY_MS, final: bool = False) -> None:
    """foreachBatch body: judge one micro-batch and advance the state."""
    spark = batch.sparkSession
    before = committed_version(spark, root, before=batch_id)
    carried = _carried_max(spark, root, before)
    lines = batch.select("seq", "arrived_at", "line")
    judged = event_time.replay(event_time.valid_records(lines), size_ms, delay_ms, carried_max=carried)
    judged = judged.persist()
    try:
        batch_max = judged.agg(F.max("event_ms")).first()[0]
        highest = max(v for v in (carried, batch_max, 0) if v is not None)
        watermark = highest - delay_ms
        merged = (_windows(spark, root, before, closed=False)
                  .unionByName(event_time.accepted_windows(judged))
                  .groupBy("key", "window_start_ms").agg(
                      F.sum("count").alias("count"), F.min("earliest_ms").alias("earliest_ms"),
                      F.max("latest_ms").alias("latest_ms")))
        closes = F.lit(True) if final else (F.col("window_start_ms") <= F.lit(watermark - size_ms + 1))
        versioned.write_version(event_time.late_records(judged), _path(root, "late"), batch_id)
        versioned.write_version(event_time.invalid_lines(lines), _path(root, "rejected"), batch_id)
        versioned.write_version(merged.withColumn("closed", closes), _path(root, "windows"), batch_id,
                                partition_by=["closed"])
        clock = spark.createDataFrame([(highest if (carried is not None or batch_max is not None) else None,)],
                                      CLOCK_SCHEMA)
        versioned.write_version(clock, _path(root, "clock"), batch_id)
    finally:
        judged.unpersist()


def start(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the job on a stream of (seq, arrived_at, line)."""
    return (lines.writeStream.foreachBatch(lambda b, i: judge_batch(b, i, root))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def close_all(spark: SparkSession, root: str) -> None:
    """End of input: emit every window still open, as one more batch with
    no records (nothing to judge, so the open windows move to the output)."""
    last = committed_version(spark, root)
    batch_id = 0 if last is None else last + 1
    closing = _windows(spark, root, last, closed=False).withColumn("closed", F.lit(True))
    versioned.write_version(closing, _path(root, "windows"), batch_id, partition_by=["closed"])
    versioned.write_version(spark.createDataFrame([], LATE_SCHEMA), _path(root, "late"), batch_id)
    versioned.write_version(spark.createDataFrame([], REJECTED_SCHEMA), _path(root, "rejected"), batch_id)
    versioned.write_version(_at(spark, root, "clock", last, CLOCK_SCHEMA), _path(root, "clock"), batch_id)


def _output_paths(spark: SparkSession, root: str, name: str, leaf: str = "") -> list[str]:
    """Folders holding the committed output `name`: the latest compaction,
    then every committed batch after it."""
    committed = versioned.versions(spark, _path(root, "clock"))
    compacted = versioned.latest_version(spark, _path(root, f"{name}-compacted"))
    paths = []
    if compacted is not None:
        paths.append(versioned.version_path(_path(root, f"{name}-compacted"), compacted))
    start = -1 if compacted is None else compacted
    batches = [f"{versioned.version_path(_path(root, name), v)}{leaf}" for v in committed if v > start]
    return paths + versioned.existing(spark, batches)


def _committed_union(spark: SparkSession, root: str, name: str, schema: str, leaf: str = "") -> DataFrame:
    paths = _output_paths(spark, root, name, leaf)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, root: str) -> None:
    """Gather the committed emitted windows, late records and rejected
    lines into one folder each, numbered by the last batch they include."""
    committed = committed_version(spark, root)
    if committed is None:
        return
    outputs = [("late", LATE_SCHEMA, ""), ("rejected", REJECTED_SCHEMA, ""),
               ("windows", WINDOWS_SCHEMA, "/closed=true")]
    for name, schema, leaf in outputs:
        gathered = _committed_union(spark, root, name, schema, leaf)
        versioned.write_version(gathered, _path(root, f"{name}-compacted"), committed)


def emitted_windows(spark: SparkSession, root: str, size_ms: int = event_time.WINDOW_MS) -> DataFrame:
    """Every window the job has emitted, with bounds and the printed report."""
    stored = _committed_union(spark, root, "windows", WINDOWS_SCHEMA, "/closed=true")
    return event_time.format_windows(stored, size_ms)


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record the job has dropped as late, with the watermark it missed."""
    return _committed_union(spark, root, "late", LATE_SCHEMA)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that did not parse."""
    return _committed_union(spark, root, "rejected", REJECTED_SCHEMA)
