"""Jobs over timed_lines (seq, arrived_at, line): ``key,epoch_millis``
lines for the event-time window job with a 10-second watermark and
3-second windows, its late-data audits, and per-key and per-hour metrics.

Every record is judged against the watermark in force when it arrived,
so the output is exactly what a per-record watermark gives, whatever the
batching.  The window summary and the late-record audit run the live
stream job (`tidewater.streaming.event_time_job`) over the table; the
other reports replay arrival order in batch
(`tidewater.operators.event_time.replay`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import event_time, quarantine
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming import event_time_job
from tidewater.streaming.runner import FiniteRun

# DuckDB oracles over a view timed_lines.  JUDGED_SQL parses the lines and
# applies the per-record watermark rule along arrival order.
PARSED_SQL = r"""
WITH parsed AS (
  SELECT seq, arrived_at, line, split_part(line, ',', 1) AS key,
         CASE WHEN regexp_full_match(split_part(line, ',', 2), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(line, ',', 2) AS BIGINT) END AS e
  FROM timed_lines),
valid AS (SELECT * FROM parsed WHERE e IS NOT NULL)
"""
JUDGED_SQL = PARSED_SQL + r""",
judged0 AS (
  SELECT *, e - ((e % 3000) + 3000) % 3000 AS ws,
         greatest(coalesce(max(e) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS wm,
         greatest(coalesce(max(e) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 0) AS mx
  FROM valid),
judged AS (SELECT *, ws + 3000 - 1 <= wm AS dropped FROM judged0)
"""
FMT = "'%Y-%m-%d %H:%M:%S.%g'"
EVENT_TIME_WINDOW_SUMMARY_SQL = JUDGED_SQL + f"""
SELECT key, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(ws + 3000) AT TIME ZONE 'UTC') AS window_end, count(*)::BIGINT AS count,
       (epoch_ms(min(e)) AT TIME ZONE 'UTC') AS earliest, (epoch_ms(max(e)) AT TIME ZONE 'UTC') AS latest,
       '(' || key || '),' || count(*) || ',' || strftime(epoch_ms(min(e)), {FMT}) || ',' ||
       strftime(epoch_ms(max(e)), {FMT}) || ',' || strftime(epoch_ms(ws), {FMT}) || ',' ||
       strftime(epoch_ms(ws + 3000), {FMT}) AS report
FROM judged WHERE NOT dropped GROUP BY key, ws"""
EVENT_TIME_WINDOW_VALUES_SQL = JUDGED_SQL + """
SELECT key, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, list_sort(list(e)) AS event_times
FROM judged WHERE NOT dropped GROUP BY key, ws"""
EVENT_TIME_WINDOW_BACKFILL_SQL = JUDGED_SQL + """
SELECT key, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, count(*)::BIGINT AS count, (epoch_ms(min(e)) AT TIME ZONE 'UTC') AS earliest,
       (epoch_ms(max(e)) AT TIME ZONE 'UTC') AS latest, count(*) FILTER (WHERE dropped)::BIGINT AS dropped
FROM judged GROUP BY key, ws"""
LATE_RECORD_AUDIT_SQL = JUDGED_SQL + """
SELECT seq, key, e AS event_ms, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, wm AS watermark_ms FROM judged WHERE dropped"""
LATE_SHARE_PER_HOUR_SQL = JUDGED_SQL + """
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*)::BIGINT AS valid,
       count(*) FILTER (WHERE dropped)::BIGINT AS dropped,
       (count(*) FILTER (WHERE dropped))::DOUBLE / count(*) AS late_share
FROM judged GROUP BY 1"""
WATERMARK_TRACE_SQL = JUDGED_SQL + f"""
SELECT seq, key, e AS event_ms, mx AS max_ms, mx - 10000 AS watermark_ms,
       'key:' || key || ',eventtime:[' || e || '|' || strftime(epoch_ms(e), {FMT}) ||
       '],currentMaxTimestamp:[' || mx || '|' || strftime(epoch_ms(mx), {FMT}) ||
       '],watermark:[' || (mx - 10000) || '|' || strftime(epoch_ms(mx - 10000), {FMT}) || ']' AS report
FROM judged"""
TIMED_LINE_QUARANTINE_SQL = PARSED_SQL + "SELECT seq, arrived_at, line FROM parsed WHERE e IS NULL"
KEY_MINUTE_COUNTS_SQL = PARSED_SQL + """
SELECT key, (epoch_ms(e - ((e % 60000) + 60000) % 60000) AT TIME ZONE 'UTC') AS minute_start, count(*)::BIGINT AS count
FROM valid GROUP BY 1, 2"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_lines").select("seq", "arrived_at", "line")


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_time.replay(event_time.valid_records(_lines(spark, data_dir)))


def run_event_time_job(spark: SparkSession, data_dir: str) -> str:
    """Run the event-time stream job over timed_lines to the end of input;
    returns the folder of its state and output tables."""
    run = FiniteRun(spark, "event-time-job")
    root = f"{run.base}/state"
    lines = read_table_stream(spark, data_dir, "timed_lines")
    event_time_job.start(lines, root, run.checkpoint, trigger={"availableNow": True}).awaitTermination()
    event_time_job.close_all(spark, root)
    return root


def event_time_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 3-second event-time window of accepted records: bounds,
    count, earliest, latest and the printed report, as emitted by the
    stream job."""
    return event_time_job.emitted_windows(spark, run_event_time_job(spark, data_dir))


def event_time_window_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and window, the sorted list of accepted event times."""
    return event_time.window_values(_judged(spark, data_dir))


def event_time_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and window, all valid records counted, late ones included,
    beside how many the live job dropped."""
    return event_time.window_backfill(_judged(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record the stream job dropped as late, with the watermark it
    missed, from the side table the job routes them to."""
    return event_time_job.late_records(spark, run_event_time_job(spark, data_dir))


def late_share_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: valid records, dropped records, dropped share."""
    return event_time.late_share(_judged(spark, data_dir))


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid record in arrival order: event time, running maximum,
    watermark and the printed trace line."""
    return event_time.trace(_judged(spark, data_dir))


def timed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose line does not parse as key,millis, written to a
    quarantine table; returns that table."""
    bad = event_time.invalid_lines(_lines(spark, data_dir))
    return quarantine.write_quarantine(spark, bad, shared_dir(spark, "timed-quarantine"))


def key_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and event-time minute, all valid records (late included)."""
    records = event_time.valid_records(_lines(spark, data_dir))
    start = event_time.window_start_ms(F.col("event_ms"), 60000)
    return (records.groupBy("key", start.alias("_start")).agg(F.count(F.lit(1)).alias("count"))
            .select("key", event_time.to_time("_start").alias("minute_start"), "count"))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per arrival hour: records, and approximate 50th, 95th and 99th
    percentiles of (arrival millis - event millis)."""
    return event_time.delay_quantiles(event_time.valid_records(_lines(spark, data_dir)), accuracy)
