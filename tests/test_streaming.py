"""Stream jobs under stops, restarts, replays and late data, with
made-up inputs written as files into a watched folder.

Every input row in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import socket_tokens
from tidewater.operators import event_time
from tidewater.operators.running import prior_max
from tidewater.plans.word_stream import landed_lines, start_ingest
from tidewater.sources import  kv_list
from tidewater.streaming import word_merge
from tidewater.streaming.runner import FiniteRun, run_finite, start_to_files
from tidewater.streaming.word_count import current_counts, sliding_word_counts, start_sliding_word_count

LINES_SCHEMA = "seq bigint, arrived_at timestamp, line string"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def drop_file(spark, folder, rows, schema=LINES_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def land_in_pieces(spark, table, folder, pieces, run):
    """Write `table` as several files, latest rows first, and call `run`
    after each."""
    rows = table.orderBy(F.desc(table.columns[0])).collect()
    size = len(rows) // pieces + 1
    for at in range(0, len(rows), size):
        drop_file(spark, folder, rows[at:at + size], table.schema)
        run(spark.readStream.schema(table.schema).parquet(folder))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sliding_counts_whatever_the_order_and_restarts(spark, tmp_path, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/word_lines.parquet")
    root, checkpoint = str(tmp_path / "counts"), str(tmp_path / "cp")
    land_in_pieces(spark, lines, str(tmp_path / "in"), 3, lambda stream: start_sliding_word_count(
        stream, root, checkpoint, trigger={"availableNow": True}).awaitTermination())
    assert same(current_counts(spark, root), sliding_word_counts(lines))


def test_ingest_lands_each_seq_once_whatever_the_order(spark, tmp_path, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/word_lines.parquet").select("seq", "arrived_at", "line")
    root, checkpoint = str(tmp_path / "lines"), str(tmp_path / "cp")
    land_in_pieces(spark, lines, str(tmp_path / "in"), 3, lambda stream: start_ingest(
        stream, root, checkpoint, trigger={"availableNow": True}).awaitTermination())
    assert landed_lines(spark, root).count() == lines.select("seq").distinct().count()


MERGE_SCHEMA = "file_path string, line_no int, line string"


def test_any_64_bit_event_time_is_survived(spark, tmp_path):
    from tidewater.plans import event_time as jobs
    times = [9223372036854775807, -9223372036854775808, 10**17, 5000, -1]
    rows = [(k, at_ms(k), f"k,{t}") for k, t in enumerate(times)]
    drop_file(spark, str(tmp_path / "timed_lines.parquet"), rows)
    for job in (jobs.event_time_window_summary, jobs.event_time_window_values, jobs.event_time_window_backfill,
                jobs.late_record_audit, jobs.late_share_per_hour, jobs.watermark_trace, jobs.key_minute_counts,
                jobs.arrival_delay_quantiles):
        assert job(spark, str(tmp_path)).collect(), job.__name__
    assert sum(r["count"] for r in jobs.key_minute_counts(spark, str(tmp_path)).collect()) == len(times)


def test_list_push_newest_first(spark, tmp_path):
    folder = "file:" + str(tmp_path / "lists")
    factory = kv_list.file_list_client_factory(folder)
    schema = "k string, line string, seq bigint"
    kv_list.push_lists(spark.createDataFrame([("l_words", "a", 1), ("l_words", "b", 2)], schema),
                       0, "k", "line", ["seq"], factory)
    kv_list.push_lists(spark.createDataFrame([("l_words", "c", 3), ("l_words", None, 4)], schema),
                       1, "k", "line", ["seq"], factory)
    got = sorted((r.position, r.value) for r in kv_list.list_contents(spark, folder).collect())
    assert got == [(0, "c"), (1, "b"), (2, "a")]


# Event times (ms) of four files of one made-up key, in arrival order.
LATE_FILES = [[1000, 2000, 4000], [14500], [500, 3500], [30000]]


def _timed_rows(files):
    rows, seq = [], 0
    for i, times in enumerate(files):
        for t in times:
            seq += 1
            rows.append((seq, at_ms(100000 + seq), f"k,{t}"))
    return rows


def test_replay_applies_the_per_record_watermark(spark):
    lines = spark.createDataFrame(_timed_rows(LATE_FILES), LINES_SCHEMA)
    judged = event_time.replay(event_time.valid_records(lines), buckets=3)
    got = sorted((r["count"], r.earliest.timestamp() * 1000, r.latest.timestamp() * 1000)
                 for r in event_time.window_summary(judged).collect())
    assert got == [(1, 14500, 14500), (1, 30000, 30000), (2, 1000, 2000), (2, 3500, 4000)]
    late = event_time.late_records(judged).collect()
    assert [(r.event_ms, r.watermark_ms) for r in late] == [(500, 4500)]
    trace = sorted((r.seq, r.watermark_ms) for r in event_time.trace(judged).collect())
    assert [w for _, w in trace] == [-9000, -8000, -6000, 4500, 4500, 4500, 20000]


def test_live_event_time_job_one_run_per_file(spark, tmp_path):
    folder = str(tmp_path / "in")
    run = FiniteRun(spark, "t", base=str(tmp_path / "run"))
    rows = _timed_rows(LATE_FILES)
    drop_file(spark, folder, rows[:3])
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(folder)
    windows = event_time.stream_windows(lines)
    emitted = []
    offset = 3
    for times in LATE_FILES[1:] + [[]]:
        start_to_files(windows, run.sink, run.checkpoint).awaitTermination()
        emitted.append(sorted((int(r.window_start.timestamp() * 1000), r["count"])
                              for r in spark.read.parquet(run.sink).collect()))
        if times:
            drop_file(spark, folder, rows[offset:offset + len(times)])
            offset += len(times)
    assert emitted[-1] == [(0, 2), (3000, 2), (12000, 1)]


def test_prior_max_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(50), i, rng.randrange(-1000, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "t int, seq int, v int")
    got = {r.seq: r.prior_max for r in prior_max(df, ["t", "seq"], "v", buckets=6).collect()}
    best = None
    for t, seq, v in sorted(rows):
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_prior_max_moves_rows_once_and_splits_repeated_rows(spark):
    from pyspark.sql import Window
    rows = spark.range(9000).select(F.greatest(F.col("id"), F.lit(4000)).alias("t"), (F.col("id") * 7919 % 9000).alias("v"))
    found = prior_max(rows, ["t"], "v", buckets=9)
    placed = found.select("t", F.spark_partition_id().alias("p")).groupBy("p").agg(F.count("*").alias("n"), F.min("t").alias("low"))
    assert placed.agg(F.max("n")).first()[0] < 2500
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan
    want = rows.where("t > 4000").select("t", F.greatest(F.max("v").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)), F.lit(
        rows.where("t = 4000").agg(F.max("v")).first()[0])).alias("prior_max"))
    assert same(found.where("t > 4000").select("t", "prior_max"), want)


@pytest.mark.parametrize("end_values", [None, {"line": "0"}])
def test_end_of_input_closes_windows_only_when_it_passes_filters(spark, tmp_path, end_values):
    folder = str(tmp_path / "in")
    drop_file(spark, folder, [(1, at_ms(100), "5"), (2, at_ms(7100), "x"), (3, at_ms(7200), "6")])
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(folder)

    def job(s):
        valid = s.withColumn("value", F.col("line").try_cast("int")).where(F.col("value").isNotNull())
        return valid.groupBy(F.window("arrived_at", "5 seconds")).agg(F.sum("value").alias("total"))

    got = run_finite(spark, lines, job, "t", time_col="arrived_at",
                     run=FiniteRun(spark, "t", base=str(tmp_path / "run")), end_values=end_values)
    totals = sorted(r.total for r in got.collect())
    assert totals == ([5] if end_values is None else [5, 6])


def test_sliding_counts_on_a_table(spark):
    lines = spark.createDataFrame([(1, at_ms(500), "a\tb"), (2, at_ms(600), None)], LINES_SCHEMA)
    got = sorted((r.word, r["count"]) for r in sliding_word_counts(lines).collect())
    assert got == [("a", 1), ("a", 1), ("b", 1), ("b", 1)]


def test_event_time_job_is_exact_whatever_the_batching(spark, tmp_path):
    from tidewater.streaming import event_time_job
    folder = str(tmp_path / "in")
    run = FiniteRun(spark, "t", base=str(tmp_path / "run"))
    root = str(tmp_path / "state")
    rows = _timed_rows(LATE_FILES)
    rows.append((99, at_ms(200000), "not a record"))
    offset = 0
    for i, times in enumerate(LATE_FILES):
        chunk = rows[offset:offset + len(times)] + ([rows[-1]] if i == 0 else [])
        offset += len(times)
        drop_file(spark, folder, chunk)
        lines = spark.readStream.schema(LINES_SCHEMA).parquet(folder)
        event_time_job.start(lines, root, run.checkpoint, trigger={"availableNow": True}).awaitTermination()
        if i == 1:
            emitted = sorted(int(r.window_start.timestamp() * 1000)
                             for r in event_time_job.emitted_windows(spark, root).collect())
            assert emitted == [0]
        if i == 2:
            event_time_job.compact(spark, root)
    event_time_job.close_all(spark, root)
    got = sorted((int(r.window_start.timestamp() * 1000), r["count"], r.report)
                 for r in event_time_job.emitted_windows(spark, root).collect())
    assert [(s, c) for s, c, _ in got] == [(0, 2), (3000, 2), (12000, 1), (30000, 1)]
    assert got[0][2] == "(k),2,1970-01-01 00:00:01.000,1970-01-01 00:00:02.000,1970-01-01 00:00:00.000,1970-01-01 00:00:03.000"
    late = event_time_job.late_records(spark, root).collect()
    assert [(r.event_ms, r.watermark_ms) for r in late] == [(500, 4500)]
    assert [r.line for r in event_time_job.rejected_lines(spark, root).collect()] == ["not a record"]


def test_text_folder_as_a_line_stream(spark, tmp_path):
    from tidewater.sources.text import read_lines_stream
    folder = tmp_path / "socket"
    folder.mkdir()
    # Made-up lines as typed into a socket, landed as text files.
    (folder / "part-1.txt").write_text("a b c a\n")
    (folder / "part-2.txt").write_text("a  c\n\n")
    lines = read_lines_stream(spark, str(folder))
    run = FiniteRun(spark, "t", base=str(tmp_path / "run"))
    got = run_finite(spark, lines, lambda s: s.select(F.explode(F.split("line", " ")).alias("w")), "t", run=run)
    assert sorted(r.w for r in got.collect()) == ["", "", "a", "a", "a", "b", "c", "c"]


def test_word_merge_stream_across_restarts(spark, tmp_path):
    folder, root, checkpoint = (str(tmp_path / name) for name in ("in", "merge", "cp"))

    def merge():
        lines = spark.readStream.schema(MERGE_SCHEMA).parquet(folder)
        word_merge.start_word_merge(lines, root, checkpoint, trigger={"availableNow": True}).awaitTermination()

    drop_file(spark, folder, [("f1", 1, "a b"), ("f1", 2, " A")], MERGE_SCHEMA)
    merge()
    # The rest of f1 arrives with a repeat of its beginning.
    drop_file(spark, folder, [("f1", 1, "a b"), ("f1", 3, "b\tc"), ("f3", 1, "")], MERGE_SCHEMA)
    merge()
    got = sorted(tuple(r) for r in word_merge.current_totals(spark, root).collect())
    assert got == [("a", 2), ("b", 2), ("c", 1)]


def test_stream_in_many_micro_batches_equals_the_table(spark, tmp_path, sf001):
    from tidewater.operators.windows import window_sum
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    ordered = ticks.orderBy("emitted_at", "tick_id").collect()
    folder = str(tmp_path / "ticks")
    quarter = len(ordered) // 4 + 1
    for i in range(4):
        spark.createDataFrame(ordered[i * quarter:(i + 1) * quarter], ticks.schema).coalesce(1) \
            .write.mode("append").parquet(folder)
    stream = spark.readStream.schema(ticks.schema).option("maxFilesPerTrigger", "1").parquet(folder)
    run = FiniteRun(spark, "t", base=str(tmp_path / "run"))

    def job(s):
        return window_sum(s, "emitted_at", "2 seconds", "value")

    streamed = run_finite(spark, stream, job, "t", time_col="emitted_at", run=run)
    batch = job(ticks)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_split_stream_to_one_sink_per_route(spark, tmp_path):
    from tidewater.operators.routing import parity_routes
    from tidewater.streaming import routes
    folder = str(tmp_path / "in")
    schema = "tick_id bigint, value bigint"
    drop_file(spark, folder, [(v, v) for v in range(1, 4)], schema)
    targets = {"even": str(tmp_path / "even"), "odd": str(tmp_path / "odd")}
    stream = spark.readStream.schema(schema).parquet(folder)
    checkpoint = str(tmp_path / "cp")
    routes.start_route_split(stream, parity_routes("value"), targets, checkpoint,
                             trigger={"availableNow": True}).awaitTermination()
    drop_file(spark, folder, [(v, v) for v in range(4, 7)], schema)
    routes.start_route_split(stream, parity_routes("value"), targets, checkpoint,
                             trigger={"availableNow": True}).awaitTermination()
    out_schema = "tick_id bigint, value bigint, routes array<string>"
    assert sorted(r.value for r in routes.read_route(spark, targets["even"], out_schema).collect()) == [2, 4, 6]
    assert sorted(r.value for r in routes.read_route(spark, targets["odd"], out_schema).collect()) == [1, 3, 5]


def test_list_push_replayed_batch_replaces_its_records(spark, tmp_path):
    folder = str(tmp_path / "lists")
    factory = kv_list.file_list_client_factory(folder)
    schema = "k string, line string, seq bigint"
    first = spark.createDataFrame([("l", "a", 1), ("l", "b", 2)], schema)
    kv_list.push_lists(first, 0, "k", "line", ["seq"], factory)
    kv_list.push_lists(first, 0, "k", "line", ["seq"], factory)
    kv_list.push_lists(spark.createDataFrame([("l", "c", 3)], schema), 1, "k", "line", ["seq"], factory)
    got = sorted((r.position, r.value) for r in kv_list.list_contents(spark, folder).collect())
    assert got == [(0, "c"), (1, "b"), (2, "a")]


@pytest.mark.parametrize("size, slide", [("2 seconds", "1 second"), ("1 minute", "20 seconds"), ("2 days", "1 day")])
def test_a_batch_shuffles_window_starts_only(spark, size, slide):
    lines = spark.createDataFrame([
        (1, at_ms(-1), "a b a"), (2, at_ms(0), "a"), (2, at_ms(0), "a"), (3, at_ms(1000), ""), (4, at_ms(2500), " b"),
        (5, at_ms(3000), None), (6, None, "a")], LINES_SCHEMA)
    tokens = lines.select("arrived_at", F.explode(socket_tokens("line")).alias("word"))
    direct = tokens.groupBy(F.window("arrived_at", size, slide).alias("w"), "word").count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        counts = sliding_word_counts(lines, size=size, slide=slide)
        assert same(counts, direct.select("w.start", "w.end", "word", "count"))
        assert "hashpartitioning(window#" not in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_counts_are_added_up_only_if_several_batches_hold_them(spark, tmp_path):
    folder, root, checkpoint = (str(tmp_path / name) for name in ("in", "counts", "cp"))
    batches = [[(1, at_ms(0), "a a b"), (2, at_ms(900), "a"), (2, at_ms(900), "a"), (3, at_ms(1500), None)], [(4, at_ms(100), "a ")]]
    shuffles = []
    for batch in batches:
        drop_file(spark, folder, batch)
        start_sliding_word_count(spark.readStream.schema(LINES_SCHEMA).parquet(folder), root, checkpoint,
                                 trigger={"availableNow": True}).awaitTermination()
        counts = current_counts(spark, root)
        assert same(counts, sliding_word_counts(spark.read.parquet(folder)))
        shuffles.append("Exchange" in counts._jdf.queryExecution().executedPlan().toString())
    assert shuffles == [False, True]
