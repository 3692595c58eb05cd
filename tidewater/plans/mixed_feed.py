"""Jobs over a feed in which text, integers and ``key,millis`` events arrive
mixed: the lines of word_lines, number_lines and timed_lines as one stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import key_millis, trimmed_strict_int
from tidewater.functions.text import words
from tidewater.operators.routing import tag_routes, union_streams
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table_stream
from tidewater.streaming.routes import start_route_tables

FEEDS = ["word_lines", "number_lines", "timed_lines"]
ROUTED_SCHEMA = "feed string, seq bigint, arrived_at timestamp, line string, route string"

# DuckDB SQL over views of the three tables.
MIXED_FEED_ROUTER_SQL = r"""
WITH feed AS (
  SELECT 'word_lines' AS feed, seq, arrived_at, line FROM word_lines UNION ALL
  SELECT 'number_lines', seq, arrived_at, line FROM number_lines UNION ALL
  SELECT 'timed_lines', seq, arrived_at, line FROM timed_lines),
cut AS (SELECT *, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS trimmed, string_split(line, ',')[2] AS millis FROM feed)
SELECT feed, seq, arrived_at, line,
       CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') AND TRY_CAST(trimmed AS INTEGER) IS NOT NULL THEN 'numbers'
            WHEN regexp_full_match(millis, '[+-]?[0-9]+') AND TRY_CAST(millis AS BIGINT) IS NOT NULL THEN 'events'
            WHEN regexp_matches(line, '[^\t\n\x0B\f\r ]') THEN 'words' ELSE 'rejected' END AS route
FROM cut"""


def readable_by(line: Column) -> Column:
    """The one job that can read a line: numbers, events or words; else rejected."""
    route = (F.when(trimmed_strict_int(line).isNotNull(), "numbers")
             .when(key_millis(line)[1].isNotNull(), "events")
             .when(F.size(words(line)) > 0, "words").otherwise("rejected"))
    return F.array(route)


def mixed_feed_router(spark: SparkSession, data_dir: str, routes: Callable[[Column], Column] = readable_by) -> DataFrame:
    """Send every line of the mixed feed to the tables of its routes.

    routes: makes an array of route names of a line.  A Python function of
    one line becomes such a function through `user_functions.per_value`.
    """
    feed = union_streams(*(read_table_stream(spark, data_dir, name).select(F.lit(name).alias("feed"), "seq", "arrived_at", "line")
                           for name in FEEDS))
    root = shared_dir(spark, "mixed-feed")
    tagged = tag_routes(feed, routes(F.col("line")))
    start_route_tables(tagged, f"{root}/routes", f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return spark.read.schema(ROUTED_SCHEMA).parquet(f"{root}/routes")
