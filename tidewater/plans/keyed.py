"""Ranking and partitioning jobs over keyed_values (seq, k, v).

``seq`` is the insertion order; ``k`` is heavily skewed and may be null;
``v`` compares by code point (Spark's binary string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import partitioning, ranking
from tidewater.sources.tables import read_table

FIRST_N_ROWS_SQL = "SELECT seq, k, v FROM keyed_values ORDER BY seq LIMIT 3"
FIRST_N_PER_KEY_SQL = """
SELECT seq, k, v FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq) AS r FROM keyed_values) WHERE r <= 2"""
TOP_N_PER_KEY_SQL = """
SELECT seq, k, v, r::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY v COLLATE "C" ASC NULLS LAST, seq) AS r
  FROM keyed_values) WHERE r <= 2"""
TOP_N_ROWS_SQL = """
SELECT r::INTEGER AS rank, seq, k, v FROM (
  SELECT *, row_number() OVER (ORDER BY k ASC NULLS LAST, v COLLATE "C" DESC NULLS LAST, seq) AS r
  FROM keyed_values) WHERE r <= 3"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_values").select("seq", "k", "v")


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n rows with the smallest seq."""
    return ranking.first_n(_rows(spark, data_dir), n, [F.col("seq").asc()])


def first_n_per_key(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Up to n earliest-inserted rows per k (null k is one group)."""
    return ranking.first_n_per_group(_rows(spark, data_dir), n, ["k"], [F.col("seq").asc()])


def top_n_per_key(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n first rows per k by v ascending (nulls last), seq breaking ties."""
    order = [F.col("v").asc_nulls_last(), F.col("seq").asc()]
    ranked = ranking.first_n_per_group(_rows(spark, data_dir), n, ["k"], order, rank_name="rank")
    return ranked.select("seq", "k", "v", F.col("rank").cast("int"))


def sorted_partitions(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Rows sorted inside each partition by k ascending (nulls first), v
    descending (nulls last), with partition_id and 0-based position."""
    order = [F.col("k").asc_nulls_first(), F.col("v").desc_nulls_last()]
    return ranking.sort_partitions(_rows(spark, data_dir), order, num_partitions)


def top_n_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n rows by k ascending, v descending (nulls last), seq."""
    order = [F.col("k").asc_nulls_last(), F.col("v").desc_nulls_last(), F.col("seq").asc()]
    top = ranking.top_n(_rows(spark, data_dir), n, order)
    return top.select(F.col("rank").cast("int"), "seq", "k", "v")


def hash_partition_rows(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every row with the partition a hash of k put it in."""
    return partitioning.hash_partition(_rows(spark, data_dir), n, "k")


def range_partition_rows(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every row with the partition of its k range."""
    return partitioning.range_partition(_rows(spark, data_dir), n, F.col("k").asc_nulls_first())
