"""Batch text jobs against DuckDB oracles, made-up edge rows and laws.

Lines built here are made up for the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import duck_views
from tidewater.functions import text as tokens
from tidewater.operators import parallelism
from tidewater.plans import text_batch as tb


EDGE_LINES = ["", " ", " a", "a  b", "a b ", "café x", "a\x0bb", "\tA B  c\t", "x y z", "Tab tab"]


def test_java_split_edge_cases(spark):
    df = spark.createDataFrame([(s,) for s in EDGE_LINES], "s string")
    got = df.select(tokens.words("s").alias("w"), tokens.words_with_empty("s").alias("we"),
                    tokens.socket_tokens("s").alias("st"), tokens.word_tokens("s").alias("wt")).collect()
    rows = {s: r for s, r in zip(EDGE_LINES, got)}
    assert rows[""].we == [""] and rows[""].st == [""] and rows[""].wt == [""] and rows[""].w == []
    assert rows[" "].we == [] and rows[" "].st == [] and rows[" "].wt == []
    assert rows[" a"].we == ["", "a"] and rows[" a"].w == ["a"]
    assert rows["a  b"].st == ["a", "", "b"] and rows["a  b"].we == ["a", "b"]
    assert rows["a b "].st == ["a", "b"]
    assert rows["café x"].wt == ["caf", "x"] and rows["café x"].w == ["café", "x"]
    assert rows["a\x0bb"].w == ["a", "b"]
    assert rows["\tA B  c\t"].st == ["", "A", "B", "", "c"]
    assert rows["x y z"].w == ["x y", "z"]


def test_partition_tokenize_edges(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(EDGE_LINES)], "line_id bigint, line string")
    from tidewater.operators.user_functions import tokenize_partitions
    got = sorted(tuple(r) for r in tokenize_partitions(df.repartition(3)).collect())
    want = []
    for i, s in enumerate(EDGE_LINES):
        for p, t in enumerate(df.where(F.col("line_id") == i).select(tokens.word_tokens("line")).first()[0], 1):
            want.append((i, p, t))
    assert got == sorted(want)


def test_word_count_file_job(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("High tide\nhigh  wind\n")
    out = str(tmp_path / "out")
    tb.word_count_files(spark, str(src), out)
    parts = [p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    assert sorted(parts[0].read_text().splitlines()) == ["high 2", "tide 1", "wind 1"]


def test_counted_text_write(spark, sf001, duck):
    duck_views(duck, sf001)
    got = tb.counted_text_write(spark, sf001).collect()[0].rows_written
    assert got == duck.execute("select count(*) from text_lines").fetchone()[0]


def test_long_separator_runs_do_not_backtrack(spark):
    # A made-up line with long separator runs in the middle and at the end.
    line = "a" + " " * 5000 + "b" + "!" * 5000 + "c" + "\t" * 3000
    df = spark.createDataFrame([(line,)], "s string")
    got = df.select(tokens.words_with_empty("s"), tokens.socket_tokens("s"), tokens.word_tokens("s")).first()
    assert got[0] == ["a", "b" + "!" * 5000 + "c"]
    assert len(got[1]) == 5001 and got[1][0] == "a" and got[1][-1] == "b" + "!" * 5000 + "c"
    assert got[2] == ["a", "b", "c"]


def test_counted_write_keeps_every_line_unchanged(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    out = str(tmp_path / "lines")
    assert tb.write_counted(lines.repartition(5), out) == lines.count()
    back = spark.read.option("lineSep", "\n").text(out)
    assert sorted(r.value for r in back.collect()) == sorted(r.line for r in lines.collect())


def test_read_lines_names_the_file(spark, tmp_path):
    from tidewater.sources.text import read_lines
    (tmp_path / "a.TXT").write_text("x\ny\n")
    (tmp_path / "b.txt").write_text("z\n")
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line)
                 for r in read_lines(spark, str(tmp_path), with_file=True).collect())
    assert got == [("a.TXT", "x"), ("a.TXT", "y"), ("b.txt", "z")]


def test_words_per_file_are_counted_in_bounded_tasks(spark, tmp_path, monkeypatch):
    """Three times the text gives more tasks, not larger ones."""
    monkeypatch.setattr(parallelism, "TASK_TEXT_BYTES", 20_000)
    largest = {}
    for files in (50, 150):
        lines = spark.range(files * 40).select(
            F.col("id").alias("line_id"), F.concat(F.lit("f"), F.col("id") % files).alias("file_path"),
            F.floor(F.col("id") / files).cast("int").alias("line_no"),
            F.concat_ws(" ", *(F.concat(F.lit(f"w{i}x"), F.col("id")) for i in range(10))).alias("line"))
        lines.write.parquet(f"{tmp_path}/{files}/text_lines.parquet")
        counts = tb.word_count_per_file(spark, f"{tmp_path}/{files}")
        sizes = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == files * 400
        largest[files] = max(sizes)
    assert largest[150] < 1.5 * largest[50]


def test_words_of_a_file_in_several_blocks_are_added_up(spark, tmp_path):
    rows = [(i, "long.txt", n, line) for i, (n, line) in enumerate(
        [(1, "Tide wind"), (999, "tide"), (1000, "tide sand"), (12000, "wind TIDE"), (12000, "sand wind reef")])]
    rows += [(9, "short.txt", 1, "reef"), (10, "empty.txt", 1, " ")]
    spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, line string").write.parquet(
        f"{tmp_path}/text_lines.parquet")
    got = sorted(tuple(r) for r in tb.top_words_per_file(spark, str(tmp_path)).collect())
    assert got == [("long.txt", 1, "tide", 4), ("long.txt", 2, "wind", 3), ("long.txt", 3, "sand", 2),
                   ("short.txt", 1, "reef", 1)]
    profile = {r.file_path: (r.tokens, r.distinct_words) for r in tb.text_file_profile(spark, str(tmp_path)).collect()}
    assert profile == {"long.txt": (10, 4), "short.txt": (1, 1), "empty.txt": (0, 0)}


def test_search_weights_cut_and_count_the_text_once(spark, tmp_path):
    rows = [("f", 1, "a b A"), ("f", 1, "a b A"), ("f", 2500, "b"), ("g", 1, None), ("g", 2, "b"), ("h", 1, "")]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(str(tmp_path / "text_lines.parquet"))
    weights = tb.file_search_weights(spark, str(tmp_path))
    got = {(r.file_path, r.word): (r["count"], r.files, round(r.weight, 9)) for r in weights.collect()}
    once, twice = round(4 * math.log(4 / 2), 9), math.log(4 / 3)
    assert got == {("f", "a"): (4, 1, once), ("f", "b"): (3, 2, round(3 * twice, 9)), ("g", "b"): (1, 2, round(twice, 9))}
    plan = weights._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan
    assert plan.count("Generate explode") == 1, plan
