"""Routing, splitting and merging of rows and streams.

* `tag_routes` / `select_routes`: give every row a list of route names and
  keep the rows on some routes (a split stream).
* `connect_map`: merge two differently typed inputs, each mapped by its
  own function to a shared schema with a ``side`` tag; rows are not paired.
* `union_streams`: merge inputs of one schema, keeping duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_even(df: DataFrame, value: str) -> DataFrame:
    return df.where(F.pmod(F.col(value), F.lit(2)) == 0)


def parity_routes(value: str) -> Column:
    """["even"] for even values, ["odd"] for odd ones."""
    return F.array(F.when(F.pmod(F.col(value), F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd")))


def tag_routes(df: DataFrame, routes: Column, name: str = "routes") -> DataFrame:
    """Attach an array of route names; null entries are removed."""
    return df.withColumn(name, F.array_compact(routes))


def select_routes(df: DataFrame, names: list[str], column: str = "routes") -> DataFrame:
    """Rows whose route list contains any of `names`."""
    wanted = F.array(*[F.lit(n) for n in names])
    return df.where(F.arrays_overlap(F.col(column), wanted))


def union_streams(*inputs: DataFrame) -> DataFrame:
    """Merge inputs of the same columns, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b), inputs)


def connect_map(left: DataFrame, right: DataFrame, map_left: Callable[[DataFrame], DataFrame],
                map_right: Callable[[DataFrame], DataFrame], sides: tuple[str, str] = ("left", "right"),
                side_col: str = "side") -> DataFrame:
    """Map each input with its own function and merge the results.

    Columns missing on one side are filled with typed nulls, and a
    `side_col` column says which input a row came from.
    """
    a = map_left(left).withColumn(side_col, F.lit(sides[0]))
    b = map_right(right).withColumn(side_col, F.lit(sides[1]))
    return a.unionByName(b, allowMissingColumns=True)
