"""Jobs over word_lines (seq, arrived_at, line): lines received on a text
socket.  Streaming word counts, ingestion, list pushes, and per-window
word statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import words
from tidewater.operators import sketches, windows
from tidewater.operators.parallelism import spread
from tidewater.operators.words import top_words
from tidewater.session import large_state, shared_dir
from tidewater.sources import kv_list
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming.runner import END_OF_INPUT_TIME, FiniteRun, run_finite, start_to_files
from tidewater.streaming.word_count import (current_counts, processing_time_word_counts, sliding_word_counts,
                                            start_sliding_word_count)

INGEST_SCHEMA = "seq bigint, arrived_at timestamp, line string"

# DuckDB oracles over a view word_lines.
SOCKET_TOKENS_SQL = r"""
WITH cut AS (SELECT arrived_at, line, regexp_replace(line, '[\t\n\x0B\f\r ]+$', '') AS stripped
             FROM word_lines WHERE line IS NOT NULL),
pieces AS (SELECT arrived_at, CASE WHEN line = '' THEN ['']
                                   WHEN stripped = '' THEN []::VARCHAR[]
                                   ELSE regexp_split_to_array(stripped, '[\t\n\x0B\f\r ]') END AS arr FROM cut),
tokens AS (SELECT arrived_at, unnest(arr) AS word FROM pieces)
"""
SLIDING_WORD_COUNT_SQL = SOCKET_TOKENS_SQL + r"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 2) AS window_end, word, count(*)::BIGINT AS count
FROM (SELECT word, unnest([(epoch_us(arrived_at) // 1000000)::BIGINT - 1,
                           (epoch_us(arrived_at) // 1000000)::BIGINT]) AS s FROM tokens)
GROUP BY s, word"""
WORD_LINE_INGEST_SQL = "SELECT DISTINCT seq, arrived_at, line FROM word_lines"
WORD_LIST_PUSH_SQL = """
SELECT 'l_words' AS list_key,
       (count(*) OVER () - row_number() OVER (ORDER BY arrived_at, seq))::BIGINT AS position,
       line AS value
FROM word_lines WHERE line IS NOT NULL"""
WORDS_SQL = r"""
WITH tokens AS (
  SELECT arrived_at, word FROM (
    SELECT arrived_at, unnest(regexp_split_to_array(lower(line), '[\t\n\x0B\f\r ]+')) AS word
    FROM word_lines WHERE line IS NOT NULL) WHERE word <> '')
"""
TOP_WORDS_PER_HOUR_SQL = WORDS_SQL + """
SELECT window_start, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank FROM (
    SELECT date_trunc('hour', arrived_at) AS window_start, word, count(*)::BIGINT AS count
    FROM tokens GROUP BY 1, 2)) WHERE rank <= 5"""
DISTINCT_WORDS_PER_MINUTE_SQL = WORDS_SQL + """
SELECT date_trunc('minute', arrived_at) AS window_start, count(DISTINCT word)::BIGINT AS distinct_words,
       count(*)::BIGINT AS tokens
FROM tokens GROUP BY 1"""


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "word_lines")


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2-second window sliding by 1 second on arrival, and word, the
    number of tokens; every window emitted once when it closes."""
    return run_finite(spark, _stream(spark, data_dir), sliding_word_counts, "sliding-word-count",
                      time_col="arrived_at", single_batch=True)


def checkpointed_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding word count as a restartable job: counts are kept per
    micro-batch and added up, whatever the batching and restarts."""
    base = shared_dir(spark, "checkpointed-sliding-word-count")
    lines = read_table_stream(spark, data_dir, "word_lines")
    start_sliding_word_count(lines, f"{base}/counts", f"{base}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return current_counts(spark, f"{base}/counts")


def start_ingest(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start landing lines in a table of files under `root`, each seq once.

    Spark's state store remembers every seq, so a repeat is dropped however
    late it comes and the landed lines are never read again.
    """
    fresh = lines.select("seq", "arrived_at", "line").dropDuplicates(["seq"])
    with large_state(lines.sparkSession):
        return start_to_files(fresh, root, checkpoint, trigger=trigger or {"processingTime": "1 second"})


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines landed so far."""
    return spark.read.schema(INGEST_SCHEMA).parquet(root)


def word_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line stream landed in a table once per seq."""
    base = shared_dir(spark, "word-line-ingest")
    lines = read_table_stream(spark, data_dir, "word_lines", schema=INGEST_SCHEMA)
    start_ingest(lines, f"{base}/lines", f"{base}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return landed_lines(spark, f"{base}/lines")


def word_list_push(spark: SparkSession, data_dir: str, list_key: str = "l_words") -> DataFrame:
    """Every non-null line pushed onto the list `list_key`, newest first.

    The pushes go through a recording list client into the shared folder;
    the result describes the final list as (list_key, position, value).
    """
    folder = shared_dir(spark, "list-pushes")
    factory = kv_list.file_list_client_factory(folder)

    def push(batch, batch_id):
        keyed = batch.withColumn("list_key", F.lit(list_key))
        kv_list.push_lists(keyed, batch_id, "list_key", "line", ["arrived_at", "seq"], factory)

    run = FiniteRun(spark, "word-list-push")
    query = (_stream(spark, data_dir).writeStream.foreachBatch(push)
             .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return kv_list.list_contents(spark, folder)


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = spread(read_table(spark, data_dir, "word_lines").select("arrived_at", "line"))
    return lines.select("arrived_at", F.explode(words(F.col("line"))).alias("word"))


def top_words_per_hour(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most frequent lower-cased words of each arrival hour."""
    counts = windows.window_count(_tokens(spark, data_dir), "arrived_at", "1 hour", keys=["word"])
    return top_words(counts.select("window_start", "word", "count"), n, by=["window_start"])


def distinct_words_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct words and tokens per arrival minute."""
    per_word = windows.window_count(_tokens(spark, data_dir), "arrived_at", "1 minute", keys=["word"])
    return per_word.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_words"),
                                                F.sum("count").alias("tokens"))


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per arrival hour (HyperLogLog++, 1% relative
    standard deviation) beside the exact number of tokens."""
    per_hour = windows.window_agg(
        _tokens(spark, data_dir), "arrived_at", "1 hour",
        [F.approx_count_distinct("word", 0.01).alias("approx_distinct"), F.count(F.lit(1)).alias("tokens")])
    return per_hour.select("window_start", "approx_distinct", "tokens")


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.002,
                     error: float = 0.0005) -> DataFrame:
    """Words whose share of all tokens may reach `support`, with counts
    within `error` of the total, from bounded-memory summaries."""
    found = sketches.heavy_hitters(_tokens(spark, data_dir), "word", support, error)
    return found.select(F.col("item").alias("word"), "approx_count")


def processing_clock_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding word counts in windows of the engine's processing time."""
    def job(stream):
        return processing_time_word_counts(stream, end_marker=END_OF_INPUT_TIME)
    return run_finite(spark, _stream(spark, data_dir), job, "processing-clock-word-count",
                      time_col="arrived_at", set_watermark=False, single_batch=True)
