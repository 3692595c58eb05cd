"""Event-time windows with a bounded-out-of-orderness watermark.

The job parses ``key,epoch_millis`` lines, puts each record in the
``[floor(e / size) * size, + size)`` window of its event time, and keeps a
watermark equal to the largest event time seen so far (starting from 0)
minus a delay.  A record is late, and dropped, when its window's last
millisecond is at or behind the watermark in force before it arrived.

`replay` computes that per-record rule exactly for a table of arrivals:
the watermark before a record is a running maximum over arrival order,
computed in parallel by `tidewater.operators.running.prior_max`.  A record
delivered twice may count itself as an earlier arrival.  That changes nothing:
its own event time can't make it late.

`stream_windows` is the live form on Structured Streaming: the same
parsing and windows, ``withWatermark`` with the same delay and append
output, so each window is emitted once when the watermark passes its end.
Spark advances the watermark between micro-batches rather than per
record, so in a live run a record is judged against the watermark of the
previous micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parse import key_millis
from tidewater.operators.running import prior_max

WINDOW_MS = 3000
DELAY_MS = 10000
# 0001-01-01 and the end of 9999 in epoch milliseconds: what a timestamp can print.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
# Print format of event times and window bounds, in UTC.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``key`` and ``event_ms``; ``event_ms`` is null for an invalid or null line."""
    key, millis = key_millis(F.col(line_col))
    return lines.withColumn("key", key).withColumn("event_ms", millis)


def valid_records(lines: DataFrame) -> DataFrame:
    """(seq, arrived_at, key, event_ms) of the lines that parse."""
    return parse(lines).where(F.col("event_ms").isNotNull()).select("seq", "arrived_at", "key", "event_ms")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Rows whose line is null or does not parse, unchanged."""
    return parse(lines).where(F.col("event_ms").isNull()).select("seq", "arrived_at", "line")


def window_start_ms(event_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of `event_ms` (floor, also for
    negatives); null where it would not fit 64 bits."""
    return F.try_subtract(event_ms, F.pmod(event_ms, F.lit(size_ms).cast("bigint")))


def to_time(millis: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    millis = F.col(millis) if isinstance(millis, str) else millis
    return F.when(millis.between(FIRST_MS, LAST_MS), F.timestamp_millis(F.greatest(F.least(
        millis, F.lit(LAST_MS)), F.lit(FIRST_MS))))


def format_millis(millis: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, whatever
    the session time zone (``date_format`` prints in the session zone, so
    the instant is shifted by that zone's offset first).  A time that no
    timestamp can hold prints as ``null``."""
    return F.coalesce(F.date_format(F.to_utc_timestamp(to_time(millis), F.current_timezone()), TIME_FORMAT), F.lit("null"))


def replay(records: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
           buckets: int | None = None, carried_max: int | None = None) -> DataFrame:
    """Judge every valid record in arrival order (arrived_at, seq).

    Returns one row per record with ``window_start_ms``, ``watermark_ms``
    (in force before the record), ``max_ms`` (largest event time including
    the record, from 0) and ``dropped``.  `carried_max` is the largest event
    time of records that arrived before `records` (a stream's earlier batches).
    """
    judged = prior_max(records, ["arrived_at", "seq"], "event_ms", "_prior", buckets)
    if carried_max is not None:
        judged = judged.withColumn("_prior", F.greatest("_prior", F.lit(carried_max).cast("bigint")))
    start = window_start_ms(F.col("event_ms"), size_ms)
    watermark = F.greatest(F.coalesce("_prior", F.lit(0)), F.lit(0)) - F.lit(delay_ms)
    return judged.select(
        "arrived_at", "seq", "key", "event_ms",
        start.alias("window_start_ms"),
        watermark.alias("watermark_ms"),
        F.greatest(F.coalesce("_prior", F.lit(0)), F.col("event_ms"), F.lit(0)).alias("max_ms"),
        # A window start below 64 bits is long past.
        F.coalesce(start <= watermark - F.lit(size_ms - 1), F.lit(True)).alias("dropped"))


def accepted_windows(judged: DataFrame) -> DataFrame:
    """(key, window_start_ms, count, earliest_ms, latest_ms) of accepted records."""
    return judged.where(~F.col("dropped")).groupBy("key", "window_start_ms").agg(
        F.count("*").alias("count"), F.min("event_ms").alias("earliest_ms"),
        F.max("event_ms").alias("latest_ms"))


def window_summary(judged: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per (key, window) of accepted records: bounds, count, earliest,
    latest and the printed report ``(key),count,earliest,latest,start,end``."""
    return format_windows(accepted_windows(judged), size_ms)


def format_windows(summary: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Window rows (key, window_start_ms, count, earliest_ms, latest_ms)
    with timestamps and the printed report."""
    end_ms = F.try_add(F.col("window_start_ms"), F.lit(size_ms))
    report = F.concat_ws(",", F.concat(F.lit("("), F.col("key"), F.lit(")")), F.col("count").cast("string"),
                         format_millis(F.col("earliest_ms")), format_millis(F.col("latest_ms")),
                         format_millis(F.col("window_start_ms")), format_millis(end_ms))
    return summary.select(
        "key", to_time("window_start_ms").alias("window_start"),
        to_time(end_ms).alias("window_end"), "count",
        to_time("earliest_ms").alias("earliest"), to_time("latest_ms").alias("latest"),
        report.alias("report"))


def window_values(judged: DataFrame) -> DataFrame:
    """Per (key, window) of accepted records, every accepted event time
    sorted ascending."""
    accepted = judged.where(~F.col("dropped"))
    return (accepted.groupBy("key", "window_start_ms").agg(F.sort_array(F.collect_list("event_ms")).alias("event_times"))
            .select("key", to_time("window_start_ms").alias("window_start"), "event_times"))


def window_backfill(judged: DataFrame) -> DataFrame:
    """Per (key, window) of all valid records, late ones included, with
    how many of them the live rule drops."""
    summary = judged.groupBy("key", "window_start_ms").agg(
        F.count("*").alias("count"), F.min("event_ms").alias("earliest_ms"),
        F.max("event_ms").alias("latest_ms"), F.count_if("dropped").alias("dropped"))
    return summary.select(
        "key", to_time("window_start_ms").alias("window_start"), "count",
        to_time("earliest_ms").alias("earliest"), to_time("latest_ms").alias("latest"), "dropped")


def late_records(judged: DataFrame) -> DataFrame:
    """Every dropped record with the watermark it missed."""
    return judged.where(F.col("dropped")).select(
        "seq", "key", "event_ms", to_time("window_start_ms").alias("window_start"), "watermark_ms")


def trace(judged: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per record: event time, running maximum and watermark, with the
    printed trace line."""
    watermark = F.col("max_ms") - F.lit(delay_ms)

    def stamp(c: Column) -> Column:
        return F.concat(F.lit("["), c.cast("string"), F.lit("|"), format_millis(c), F.lit("]"))

    report = F.concat(F.lit("key:"), F.col("key"), F.lit(",eventtime:"), stamp(F.col("event_ms")),
                      F.lit(",currentMaxTimestamp:"), stamp(F.col("max_ms")),
                      F.lit(",watermark:"), stamp(watermark))
    return judged.select("seq", "key", "event_ms", "max_ms", watermark.alias("watermark_ms"),
                                    report.alias("report"))


def late_share(judged: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per arrival hour: valid records, dropped records and their share."""
    per_hour = judged.groupBy(F.window("arrived_at", size).alias("w")).agg(
        F.count("*").alias("valid"), F.count_if("dropped").alias("dropped"))
    return per_hour.select(F.col("w.start").alias("hour_start"), "valid", "dropped",
                           (F.col("dropped") / F.col("valid")).cast("double").alias("late_share"))


def stream_windows(lines: DataFrame, size: str = "3 seconds", delay: str = "10 seconds") -> DataFrame:
    """The live event-time job on a stream of (seq, arrived_at, line):
    per key and event-time window, count, earliest and latest event time,
    emitted once when the watermark passes the window's end."""
    records = parse(lines).where(F.col("event_ms").isNotNull())
    timed = records.withColumn("event_time", to_time("event_ms")).withWatermark("event_time", delay)
    grouped = timed.groupBy("key", F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("count"), F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"))
    return grouped.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "count", "earliest", "latest")


def delay_quantiles(records: DataFrame, accuracy: int = 10000, size: str = "1 hour") -> DataFrame:
    """Per arrival window: records ``n`` and approximate 50th, 95th and 99th
    percentiles of the delay (arrival millis, truncated, minus event millis).

    ``percentile_approx`` keeps a mergeable quantile summary per window, so
    it is partially aggregated before the shuffle; its rank error is at
    most n / `accuracy`, and it is exact while a window's summary has not
    needed compressing.
    """
    delays = records.withColumn("delay_ms", F.try_subtract(F.unix_millis("arrived_at"), F.col("event_ms")))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    per_window = delays.groupBy(F.window("arrived_at", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_window.select(F.col("w.start").alias("hour_start"), "n",
                             F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
