"""Jobs over number_lines (seq, arrived_at, line): integer lines received
on a socket, summed and counted in 5-second arrival windows.

A line is valid when, after trimming spaces and tabs, it is an optional
sign and ASCII digits fitting a signed 32-bit integer; everything else is
set aside rather than failing the job.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import trimmed_strict_int
from tidewater.operators import quarantine, user_functions, windows
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming import window_fold
from tidewater.streaming.runner import run_finite

LOG = logging.getLogger(__name__)

# DuckDB oracles over a view number_lines.  VALID_NUMBERS_SQL keeps the
# lines that parse; the class [ \t] is space and tab.
VALID_NUMBERS_SQL = r"""
SELECT seq, arrived_at, TRY_CAST(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) AS value
FROM number_lines
WHERE regexp_full_match(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?[0-9]+')
  AND TRY_CAST(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) IS NOT NULL"""
INCREMENTAL_WINDOW_SUM_SQL = f"""
SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrived_at) // 5000000) * 5 + 5) AS window_end,
       1 AS key, sum(value)::BIGINT AS total
FROM ({VALID_NUMBERS_SQL}) GROUP BY 1, 2"""
WINDOW_COUNT_REPORT_SQL = f"""
SELECT window_start, window_end, count,
       'WINDOW:TimeWindow{{start=' || epoch_ms(window_start) || ', end=' || epoch_ms(window_end)
       || '}},count:' || count AS report
FROM (SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start,
             to_timestamp((epoch_us(arrived_at) // 5000000) * 5 + 5) AS window_end,
             count(*)::BIGINT AS count
      FROM ({VALID_NUMBERS_SQL}) GROUP BY 1, 2)"""
WINDOW_FUNCTION_JUMPS_SQL = f"""
SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 5) AS window_end, 1 AS key, count(*)::BIGINT AS n,
       max(jump)::BIGINT AS largest_jump
FROM (SELECT w, abs(value::BIGINT - lag(value) OVER (PARTITION BY w ORDER BY arrived_at, seq)) AS jump
      FROM (SELECT *, epoch_us(arrived_at) // 5000000 AS w FROM ({VALID_NUMBERS_SQL}))) GROUP BY w"""
WINDOW_FOLD_RECORDS_SQL = f"""
SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 5) AS window_end, 1 AS key, value::BIGINT AS value, arrived_at, seq
FROM (SELECT *, epoch_us(arrived_at) // 5000000 AS w FROM ({VALID_NUMBERS_SQL}))
QUALIFY row_number() OVER (PARTITION BY w ORDER BY value DESC, arrived_at, seq) = 1"""
NUMBER_LINE_QUARANTINE_SQL = f"""
SELECT seq, arrived_at, line FROM number_lines
EXCEPT ALL
SELECT n.seq, n.arrived_at, n.line FROM number_lines n
JOIN (SELECT DISTINCT seq FROM ({VALID_NUMBERS_SQL})) v USING (seq)"""


# The end-of-input row carries a valid number so that it passes the filter.
END_VALUES = {"line": "0"}


def _valid(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("value", trimmed_strict_int("line"))
            .where(F.col("value").isNotNull()))


def _window_sum(stream: DataFrame) -> DataFrame:
    summed = windows.window_sum(_valid(stream), "arrived_at", "5 seconds", "value",
                                keys=[F.lit(1).alias("key")])
    return summed.select("window_start", "window_end", F.col("key").cast("int"), "total")


def incremental_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of valid integers per 5-second arrival window, under the key 1."""
    return run_finite(spark, read_table_stream(spark, data_dir, "number_lines"), _window_sum,
                      "incremental-window-sum", time_col="arrived_at", end_values=END_VALUES,
                      single_batch=True)


def _window_report(stream: DataFrame) -> DataFrame:
    counted = windows.window_count(_valid(stream), "arrived_at", "5 seconds")
    report = F.format_string("WINDOW:TimeWindow{start=%d, end=%d},count:%d",
                             F.unix_millis("window_start"), F.unix_millis("window_end"), F.col("count"))
    return counted.select("window_start", "window_end", "count", report.alias("report"))


def window_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per 5-second arrival window, with the printed report line."""
    return run_finite(spark, read_table_stream(spark, data_dir, "number_lines"), _window_report,
                      "window-count-report", time_col="arrived_at", end_values=END_VALUES,
                      single_batch=True)


def largest_jump(key, start, end, values: np.ndarray) -> list[tuple]:
    """The greatest difference between neighbouring values; none for one value."""
    steps = np.abs(np.diff(np.asarray(values, dtype=np.int64)))
    return [(start, end, key, len(values), int(steps.max()) if len(steps) else None)]


JUMP_SCHEMA = "window_start timestamp, window_end timestamp, key int, n bigint, largest_jump bigint"


def window_function_jumps(spark: SparkSession, data_dir: str, fn=largest_jump, schema: str = JUMP_SCHEMA) -> DataFrame:
    """The caller's function over the valid integers of each 5-second arrival
    window, in arrival order; by default the largest jump."""
    def job(stream: DataFrame) -> DataFrame:
        return user_functions.call_per_window(_valid(stream), "arrived_at", "5 seconds", "value", ["arrived_at", "seq"],
                                              fn, schema, key=F.lit(1))
    return run_finite(spark, read_table_stream(spark, data_dir, "number_lines"), job, "window-function-jumps",
                      time_col="arrived_at", end_values=END_VALUES, single_batch=True)


def larger(kept: dict, new: dict) -> dict:
    """The record with the larger value; the earlier one of equals."""
    return new if new["value"] > kept["value"] else kept


def window_fold_records(spark: SparkSession, data_dir: str, fold: window_fold.Fold = larger) -> DataFrame:
    """Fold the valid integers of each 5-second arrival window with the
    caller's function of two records (key, value, arrived_at, seq); by default
    the peak and when it came."""
    root = shared_dir(spark, "window-fold")
    records = _valid(read_table_stream(spark, data_dir, "number_lines")).select(
        F.lit(1).alias("key"), F.col("value").cast("long"), "arrived_at", "seq")
    window_fold.start_window_fold(records, f"{root}/kept", f"{root}/checkpoint", fold, "arrived_at", "5 seconds",
                                  ["arrived_at", "seq"], ["key"], trigger={"availableNow": True}).awaitTermination()
    return window_fold.kept_records(spark, f"{root}/kept", records.schema, ["key"])


def number_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose line is null or not a 32-bit integer, written to a
    quarantine table while they are counted; returns that table."""
    lines = read_table(spark, data_dir, "number_lines").select("seq", "arrived_at", "line")
    bad = lines.where(trimmed_strict_int("line").isNull())
    counts: dict = {}
    table = quarantine.write_quarantine(spark, bad, shared_dir(spark, "number-quarantine"), counts)
    LOG.info("number_line_quarantine: %d rows rejected", counts["rejected"])
    return table
