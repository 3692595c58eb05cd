"""User code that needs a whole partition or a file on every worker.

* `tokenize_partitions` sets up a tokenizer once per partition and cuts
  every line of that partition with Arrow compute kernels (``mapInArrow``),
  so no Python runs per row.
* `attach_side_file` ships a small file to every executor with
  ``SparkContext.addFile`` and reads it once per task, before the task's
  first row.
* `count_rows` tallies rows across all tasks while passing them on, and is
  read after the action that consumed them (Spark's ``Observation``).
* `vectorized` turns a pandas function into a Column function (Arrow
  batches, no per-row calls), usable wherever an operator takes a Column.
* `per_value` does the same for a plain Python function of one value.
* `call_per_window` hands a function each window's ordered values;
  `window_apply` hands each (key, window) group to a pandas function.

Functions that return any number of rows are in `table_functions`; those that
fold a window record by record are in `tidewater.streaming.window_fold`.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.session import ship_package


class PatternTokenizer:
    """Cuts text with Java ``String.split`` rules, on Arrow arrays.

    `separator_class` is an RE2 character class; with `runs` a separator is
    a run of such characters, else a single one.
    """

    def __init__(self, separator_class: str, runs: bool = True):
        self.separator = separator_class + ("+" if runs else "")
        self.trailing = separator_class + "+\\z"

    def split(self, text: pa.Array) -> pa.ListArray:
        stripped = pc.replace_substring_regex(text, self.trailing, "")
        pieces = pc.split_pattern_regex(stripped, self.separator)
        # A non-empty line made only of separators has no tokens.
        only_separators = pc.and_(pc.equal(stripped, ""), pc.not_equal(text, ""))
        empty = pa.scalar([], type=pieces.type)
        return pc.if_else(only_separators, empty, pieces)


# Separators of the case-sensitive vocabulary: characters other than
# ASCII letters, ASCII digits and underscore (cut at runs of them).
NON_WORD_RE2 = "[^A-Za-z0-9_]"


def tokenize_partitions(df: DataFrame, id_col: str = "line_id", text_col: str = "line",
                        separator_class: str = NON_WORD_RE2) -> DataFrame:
    """One row per token occurrence: (id, pos, token), pos 1-based per line.

    The tokenizer is built once per partition; each Arrow batch is cut in
    one vectorised call.
    """
    schema = f"{id_col} bigint, pos int, token string"
    ship_package(df.sparkSession)

    def per_partition(batches):
        tokenizer = PatternTokenizer(separator_class, runs=True)
        for batch in batches:
            ids = batch.column(id_col)
            lists = tokenizer.split(batch.column(text_col))
            if isinstance(lists, pa.ChunkedArray):
                lists = lists.combine_chunks()
            flat = pc.list_flatten(lists)
            parents = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
            offsets = lists.offsets.to_numpy()
            pos = (np.arange(len(flat), dtype=np.int64) - offsets[parents] + 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pc.take(ids, pa.array(parents)), pa.array(pos), flat],
                names=[id_col, "pos", "token"])

    return df.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(per_partition, schema)


def attach_side_file(spark: SparkSession, df: DataFrame, path: str,
                     column: str = "side_lines") -> DataFrame:
    """Pass `df` through unchanged, adding the line count of a side file.

    The file is distributed with ``addFile`` and looked up on the worker by
    its base name (the name Spark registers it under); each task loads it
    once, before processing its first batch.
    """
    ship_package(spark)
    spark.sparkContext.addFile(path)
    name = os.path.basename(path.rstrip("/"))
    schema = StructType(df.schema.fields + [StructField(column, LongType(), False)])

    def per_task(batches):
        with open(SparkFiles.get(name), "rb") as handle:
            side_lines = sum(1 for _ in handle)
        for batch in batches:
            yield batch.append_column(column, pa.array(np.full(batch.num_rows, side_lines, dtype=np.int64)))

    return df.mapInArrow(per_task, schema)


def count_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a job-wide row counter to `df`.

    Returns the observed DataFrame and the `Observation`; after an action
    over the DataFrame completes, ``observation.get[name]`` is the number
    of rows that passed, summed over every task.
    """
    observation = Observation(f"count_{name}")
    return df.observe(observation, F.count(F.lit(1)).alias(name)), observation


def vectorized(fn, return_type: str):
    """A Column function from ``fn(pandas.Series, ...) -> pandas.Series``."""
    return F.pandas_udf(fn, return_type)


def per_value(fn: Callable[[object], object], return_type: str) -> Callable[[Column], Column]:
    """A Column function from a Python function of one value, nulls included."""
    return vectorized(lambda values: pd.Series([fn(None if v is pd.NA or v != v else v) for v in values], dtype=object), return_type)


def call_per_window(df: DataFrame, time_col: str, size: str, value: str, order: list[str],
                    fn: Callable[[object, object, object, np.ndarray], Iterable[tuple]], schema: str, key: Column) -> DataFrame:
    """Call ``fn(key, window_start, window_end, values)`` once per key and
    window, with all its values in `order`; `fn` returns rows of `schema`.

    df: a table or a stream with a watermark; a stream calls `fn` when the
    window closes.  A call sees a whole window, so windows must fit into
    memory: choose `size` by the arrival rate of the busiest key.
    """
    from tidewater.operators.windows import window_agg
    ship_package(df.sparkSession)
    items = F.collect_list(F.struct(*order, F.col(value).alias("_value"))).alias("items")
    grouped = window_agg(df, time_col, size, [items], [key.alias("key")])
    ready = grouped.select("key", "window_start", "window_end",
                           F.transform(F.sort_array("items"), lambda item: item["_value"]).alias("values"))
    names = StructType.fromDDL(schema).names

    def call(batches):
        for batch in batches:
            rows = [row for window in batch.itertuples(index=False) for row in fn(*window)]
            yield pd.DataFrame(rows, columns=names)

    return ready.mapInPandas(call, schema)


def window_apply(df: DataFrame, time_col: str, size: str, keys: list[str], fn, schema: str) -> DataFrame:
    """Run ``fn(pandas.DataFrame) -> pandas.DataFrame`` on every (keys,
    window) group of a table; the group carries ``window_start`` and
    ``window_end`` columns."""
    windowed = df.withColumn("_w", F.window(time_col, size)).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w")
    return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)
