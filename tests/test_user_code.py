"""Counting sources, user functions over rows, partitions and windows,
and the console rendering.

Every input row in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators import table_functions
from tidewater.operators import user_functions as uf
from tidewater.operators.windows import window_sum
from tidewater.sources import generators
from tidewater.sources.text import console_lines
from tidewater.streaming import window_fold

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def numbers(spark, upto=6):
    # Values 1..upto, value v at v - 1 seconds after the epoch.
    return spark.createDataFrame([(v, EPOCH + dt.timedelta(seconds=v - 1)) for v in range(1, upto + 1)],
                                 "value bigint, ts timestamp")


def test_window_sums_of_the_counting_demo(spark):
    df = numbers(spark)
    assert [r.total for r in window_sum(df, "ts", "2 seconds", "value").orderBy("window_start").collect()] == [3, 7, 11]
    even = df.where(F.pmod("value", F.lit(2)) == 0)
    assert [r.total for r in window_sum(even, "ts", "2 seconds", "value").orderBy("window_start").collect()] == [2, 4, 6]
    keyed = window_sum(df.withColumn("key", F.lit(1)), "ts", "5 seconds", "value", keys=["key"])
    assert sorted(r.total for r in keyed.collect()) == [6, 15]


def test_window_apply(spark):
    df = numbers(spark).withColumn("key", F.lit(1))

    def describe(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values("value")
        return pd.DataFrame({"key": [ordered.key.iloc[0]], "window_start": [ordered.window_start.iloc[0]],
                             "count": [len(ordered)], "first": [ordered.value.iloc[0]]})

    applied = uf.window_apply(df, "ts", "5 seconds", ["key"], describe,
                              "key int, window_start timestamp, count long, first long")
    assert sorted((r["count"], r.first) for r in applied.collect()) == [(1, 6), (5, 1)]


def test_any_function_folds_windows_in_arrival_order_across_batches_and_restarts(spark, tmp_path):
    rng = random.Random(4)
    rows = sorted((EPOCH + dt.timedelta(milliseconds=rng.randrange(40_000)), seq, "ab"[seq % 2], rng.randrange(100))
                  for seq in range(300))
    schema = "arrived_at timestamp, seq bigint, key string, value bigint"

    def chain(kept: dict, new: dict) -> dict:
        return new | {"value": (kept["value"] * 31 + new["value"]) % 1_000_003}

    want = {}
    for row in rows:
        record = dict(zip(("arrived_at", "seq", "key", "value"), row, strict=True))
        place = (record["key"], int((row[0] - EPOCH).total_seconds() // 5))
        want[place] = chain(want[place], record) if place in want else record
    (tmp_path / "in").mkdir()
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    for at in range(0, 300, 23):
        spark.createDataFrame(rows[at:at + 23], schema).write.mode("append").parquet(str(tmp_path / "in"))
        if at % 2:
            window_fold.start_window_fold(stream, str(tmp_path / "kept"), str(tmp_path / "cp"), chain, "arrived_at", "5 seconds",
                                          ["arrived_at", "seq"], ["key"], trigger={"availableNow": True}).awaitTermination()
    window_fold.start_window_fold(stream, str(tmp_path / "kept"), str(tmp_path / "cp"), chain, "arrived_at", "5 seconds",
                                  ["arrived_at", "seq"], ["key"], trigger={"availableNow": True}).awaitTermination()
    got = window_fold.kept_records(spark, str(tmp_path / "kept"), stream.schema, ["key"]).select(
        "key", (F.unix_seconds("window_start") / 5).cast("int").alias("w"), "value", "seq").collect()
    assert {(r.key, r.w): (r.value, r.seq) for r in got} == {k: (r["value"], r["seq"]) for k, r in want.items()}


def test_column_functions_from_python(spark):
    lines = spark.createDataFrame([(1, "two words"), (2, " naïve_x!"), (3, ""), (4, None)], "id int, line string")
    length = uf.vectorized(lambda s: s.str.len(), "int")
    assert sorted(r[0] for r in lines.where("id < 4").select(length("line")).collect()) == [0, 9, 9]
    parts = uf.per_value(lambda line: ["none"] if line is None else line.split(), "array<string>")
    assert [r[0] for r in lines.orderBy("id").select(parts("line")).collect()] == [["two", "words"], ["naïve_x!"], [], ["none"]]


def test_a_table_function_keeps_its_state_along_a_group(spark):
    lines = [(f, n, n, text) for f, texts in {
        "a": ["", "one", "two ", "\t", " ", "three", "four", "five", "six", "seven", "", "eight"], "b": [" \r"], "c": ["nine"] * 9,
    }.items() for n, text in enumerate(texts, 10)]
    random.Random(1).shuffle(lines)
    df = spark.createDataFrame(lines, "file_path string, line_no int, line_id bigint, line string").repartition(4)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        got = sorted(map(tuple, table_functions.apply_to_groups(
            df, table_functions.Paragraphs, table_functions.Paragraphs.SCHEMA, ["file_path"], ["line_no", "line_id"]).collect()))
    finally:
        spark.conf.set(size, before)
    assert got == [("a", 1, 11, 12, 2, "one\ntwo "), ("a", 2, 15, 19, 5, "three\nfour\nfive\nsix\nseven"), ("a", 3, 21, 21, 1, "eight"),
                   ("c", 1, 10, 18, 9, "\n".join(["nine"] * 9))]


def test_map_partitions_tokenizer(spark):
    lines = spark.createDataFrame([(1, "low tide"), (2, "tide-pool, low")], "line_id bigint, line string")
    got = [r.token for r in uf.tokenize_partitions(lines).orderBy("line_id", "pos").collect()]
    assert got == ["low", "tide", "tide", "pool", "low"]


def test_counter_and_side_file(spark, tmp_path):
    ports = spark.createDataFrame([(f"port {k}",) for k in range(7)], "value string").repartition(8)
    observed, observation = uf.count_rows(ports, "n")
    assert observed.count() == 7
    assert observation.get["n"] == 7
    side = tmp_path / "side.txt"
    side.write_text("ebb\nflow\n")
    got = uf.attach_side_file(spark, ports, str(side)).collect()
    assert len({r.value for r in got}) == 7 and {r.side_lines for r in got} == {2}


def test_console_lines(spark):
    df = spark.createDataFrame([(7, "pier"), (8, None)], "id int, name string")
    assert sorted(r.line for r in console_lines(df).collect()) == ["(7,pier)", "(8,null)"]


def test_repeatable_sequence_with_instances(spark, tmp_path):
    stream = generators.repeatable_sequence_stream(spark, rows_per_batch=3, instances=2)
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "cp")).trigger(processingTime="200 milliseconds").start())
    deadline = time.time() + 60
    try:
        # The source never runs dry, so wait for two completed batches, then stop.
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
            time.sleep(0.2)
    finally:
        query.stop()
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    values = sorted(r.value for r in got)
    assert values[:6] == [1, 1, 2, 2, 3, 3]
    assert {r.instance for r in got} == {0, 1}
