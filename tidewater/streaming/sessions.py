"""Activity sessions from a stream of ``key,epoch_millis`` lines.

A key's session ends where it is silent for longer than a gap.  Each
micro-batch writes the sessions of its own lines as a small part, and
`current_sessions` joins the parts that touch.  So a late line extends a
session or joins two, a replayed batch replaces itself, and arrival order
doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import event_time
from tidewater.sources import parts
from tidewater.sources.text import render_tuple

GAP_MS = 30 * 60 * 1000
PARTS_SCHEMA = "key string, first_ms bigint, last_ms bigint, records bigint"


def _together(parts: DataFrame, by: list) -> DataFrame:
    return parts.groupBy("key", *by).agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                                         F.sum("records").alias("records"))


def join_sessions(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Join the parts (key, first_ms, last_ms, records) of a key that lie at
    most `gap_ms` apart."""
    order = Window.partitionBy("key").orderBy("first_ms", "last_ms")
    before = F.max("last_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # As decimals, because 64-bit times can lie more than 64 bits apart.
    silent = F.col("first_ms").cast("decimal(20,0)") - before.cast("decimal(20,0)") > gap_ms
    numbered = parts.withColumn("_new", F.coalesce(silent, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return _together(numbered, ["_session"]).drop("_session")


def sessions(lines: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions of the valid lines.  Records of one gap-long slice of time
    belong together anyway; they are counted before the shuffle, so a busy
    key sends one row per slice and task."""
    records = event_time.parse(lines).where("event_ms IS NOT NULL").select(
        "key", F.col("event_ms").alias("first_ms"), F.col("event_ms").alias("last_ms"), F.lit(1).alias("records"),
        event_time.window_start_ms(F.col("event_ms"), gap_ms).alias("slice"))
    return join_sessions(_together(records, ["slice"]).drop("slice"), gap_ms)


def start_sessions(lines: DataFrame, root: str, checkpoint: str, gap_ms: int = GAP_MS,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start finding sessions in a stream of ``line``, kept under `root`.
    Restart with the same `root` and `checkpoint` to go on."""
    def add(batch: DataFrame, number: int) -> None:
        parts.write_part(sessions(batch, gap_ms), root, number, combine=lambda found: join_sessions(found, gap_ms))

    return (lines.writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start())


def current_sessions(spark: SparkSession, root: str, gap_ms: int = GAP_MS) -> DataFrame:
    """The sessions so far, with ``printed``, their text
    ``(key,first_ms,last_ms,records)``."""
    return join_sessions(parts.read_parts(spark, root, PARTS_SCHEMA), gap_ms).select("*", render_tuple("key", "first_ms", "last_ms", "records").alias("printed"))
