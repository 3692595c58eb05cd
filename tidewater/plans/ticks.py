"""Jobs over the counting sources' output ``ticks`` (tick_id, source_id,
value, emitted_at): global and keyed window sums, routing, merging and a
sequence check.

The stream jobs read the table as a file stream and run to completion
(`tidewater.streaming.runner.run_finite`); every window is emitted once,
when the watermark passes its end, and end of input closes the rest.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import partitioning, routing, sequences, windows
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming import connections
from tidewater.streaming.runner import run_finite

TICKS_WINDOW_SUM_SQL = """
SELECT to_timestamp((epoch_us(emitted_at) // 2000000) * 2) AS window_start,
       to_timestamp((epoch_us(emitted_at) // 2000000) * 2 + 2) AS window_end,
       sum(value)::BIGINT AS total
FROM ticks GROUP BY 1, 2"""
EVEN_TICKS_WINDOW_SUM_SQL = TICKS_WINDOW_SUM_SQL.replace("FROM ticks", "FROM ticks WHERE value % 2 = 0")
TICK_UNION_WINDOW_SUM_SQL = TICKS_WINDOW_SUM_SQL.replace(
    "FROM ticks", "FROM (SELECT * FROM ticks UNION ALL SELECT * FROM ticks)")
REPLICATED_TICKS_WINDOW_SUM_SQL = TICKS_WINDOW_SUM_SQL.replace("sum(value)::BIGINT", "(2 * sum(value))::BIGINT")
TICKS_KEYED_WINDOW_SUM_SQL = """
SELECT source_id, to_timestamp((epoch_us(emitted_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(emitted_at) // 5000000) * 5 + 5) AS window_end,
       sum(value)::BIGINT AS total
FROM ticks GROUP BY 1, 2, 3"""
TICKS_SUM_PER_SOURCE_SQL = "SELECT source_id, sum(value)::BIGINT AS total, count(*)::BIGINT AS rows FROM ticks GROUP BY 1"
TICK_SEQUENCE_GAP_REPORT_SQL = """
SELECT source_id, max(value) AS max_value, count(*)::BIGINT AS rows,
       count(DISTINCT value)::BIGINT AS distinct_values,
       (max(value) - count(DISTINCT value) FILTER (WHERE value >= 1))::BIGINT AS missing,
       (count(*) - count(DISTINCT value))::BIGINT AS repeated
FROM ticks GROUP BY 1"""
PARITY_SPLIT_SELECT_SQL = "SELECT tick_id, value, ['even'] AS routes FROM ticks WHERE value % 2 = 0"
CONNECT_COMAP_SQL = """
SELECT tick_id, 'num' AS side, value AS num, NULL::VARCHAR AS text FROM ticks
UNION ALL SELECT tick_id, 'str', NULL, 'str_' || value::VARCHAR FROM ticks"""
PARITY_PARTITION_ROUTE_SQL = "SELECT tick_id, value, (value % 2)::INTEGER AS partition_id FROM ticks"
LIFECYCLE_SOURCE_TICKS_SQL = "SELECT tick_id, source_id, value, emitted_at FROM ticks"
INCREMENT_BOUNDED_STREAM_SQL = "SELECT tick_id, value + 1 AS value_plus_one FROM ticks"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "ticks")


def _global_sum(stream: DataFrame) -> DataFrame:
    return windows.window_sum(stream, "emitted_at", "2 seconds", "value")


def ticks_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all values per global 2-second window."""
    return run_finite(spark, _stream(spark, data_dir), _global_sum, "ticks-window-sum",
                      time_col="emitted_at", single_batch=True)


def even_ticks_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of even values per global 2-second window."""
    def job(stream):
        return _global_sum(routing.keep_even(stream, "value"))
    # The end-of-input row carries an even value so that it passes the filter.
    return run_finite(spark, _stream(spark, data_dir), job, "even-ticks-window-sum", time_col="emitted_at",
                      end_values={"value": 0}, single_batch=True)


def tick_union_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two independent subscriptions to the ticks stream, merged, summed
    per global 2-second window (every row counts twice)."""
    merged = routing.union_streams(_stream(spark, data_dir), _stream(spark, data_dir))
    return run_finite(spark, merged, _global_sum, "tick-union-window-sum", time_col="emitted_at", single_batch=True)


def replicated_ticks_window_sum(spark: SparkSession, data_dir: str, instances: int = 2) -> DataFrame:
    """Every value emitted by each of `instances` parallel copies of its
    source, summed per global 2-second window.

    The copies are made in place with ``explode`` (no join); each window's
    total is `instances` times the single-source total.
    """
    def job(stream):
        copies = stream.withColumn("instance", F.explode(F.sequence(F.lit(0), F.lit(instances - 1))))
        return _global_sum(copies)
    return run_finite(spark, _stream(spark, data_dir), job, "replicated-ticks-window-sum",
                      time_col="emitted_at", single_batch=True)


def ticks_keyed_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, the sum of its values per 5-second window."""
    def job(stream):
        summed = windows.window_sum(stream, "emitted_at", "5 seconds", "value", keys=["source_id"])
        return summed.select("source_id", "window_start", "window_end", "total")
    return run_finite(spark, _stream(spark, data_dir), job, "ticks-keyed-window-sum", time_col="emitted_at", single_batch=True)


def ticks_sum_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and row count of values per source."""
    ticks = read_table(spark, data_dir, "ticks")
    return ticks.groupBy("source_id").agg(F.sum(F.col("value").cast("bigint")).alias("total"),
                                          F.count(F.lit(1)).alias("rows"))


def tick_sequence_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: largest value, rows, distinct values, skipped and repeated values."""
    return sequences.gap_report(read_table(spark, data_dir, "ticks"), "source_id", "value")


def parity_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows tagged with the route even or odd, the even route selected."""
    def job(stream):
        tagged = routing.tag_routes(stream.select("tick_id", "value"), routing.parity_routes("value"))
        return routing.select_routes(tagged, ["even"])
    return run_finite(spark, _stream(spark, data_dir), job, "parity-split-select")


def connect_comap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and their "str_" texts merged into one stream, one mapping per side."""
    numbers = _stream(spark, data_dir).select("tick_id", "value")
    texts = _stream(spark, data_dir).select("tick_id", F.col("value").cast("string").alias("value"))
    merged = routing.connect_map(
        numbers, texts,
        lambda a: a.select("tick_id", F.col("value").alias("num")),
        lambda b: b.select("tick_id", F.concat(F.lit("str_"), F.col("value")).alias("text")),
        sides=("num", "str"))
    return run_finite(spark, merged, lambda s: s.select("tick_id", "side", "num", "text"), "connect-comap")


def parity_partition_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rows placed in partition value mod 2, with the partition they sit in."""
    def job(stream):
        routed = partitioning.custom_partition(stream.select("tick_id", "value"), 2, F.pmod("value", F.lit(2)).cast("int"))
        return routed
    return run_finite(spark, _stream(spark, data_dir), job, "parity-partition-route")


def increment_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finite ticks table as a stream that ends by itself, values plus one."""
    def job(stream):
        return stream.select("tick_id", (F.col("value") + 1).alias("value_plus_one"))
    return run_finite(spark, _stream(spark, data_dir), job, "increment-bounded-stream")


def lifecycle_source_ticks(spark: SparkSession, data_dir: str, connect=nullcontext, instances: int = 2) -> DataFrame:
    """Every tick, read by instances that each open a connection and close it
    again; the run fails if one stays open or a value is lost or repeated."""
    base = shared_dir(spark, "lifecycle-source")
    ticks = read_table_stream(spark, data_dir, "ticks").select("tick_id", "source_id", "value", "emitted_at")
    connections.start_connected(ticks, f"{base}/ticks", f"{base}/checkpoint", connect, instances,
                                {"availableNow": True}).awaitTermination()
    return connections.landed_rows(spark, f"{base}/ticks", ticks.schema)
