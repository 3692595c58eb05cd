"""Keyed joins, outer joins with a printed placeholder, and lookups.

Left joins are written as an inner join plus an anti join against the
distinct keys of the other side.  With that shape a key that holds a large
share of one side is handled by adaptive execution's skew-join splitting
(which covers inner joins but not full outer joins), and the anti join's
build side is collapsed to one row per key by partial aggregation first.
The shape relies on the key being unique on the side whose unmatched rows
are added (a person id, a lookup name); `outer_join` says so where it
matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text printed for the fields of an absent join side.
MISSING_TEXT = "null"

def _missing(value: str | None) -> Column:
    return F.lit(value).cast("string")


def inner_join(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Pairs of rows with equal `key`; null keys never match."""
    return left.join(right, key, "inner").select(*columns)


def left_join(left: DataFrame, right: DataFrame, key: str, columns: list[str],
              missing: str | None = MISSING_TEXT) -> DataFrame:
    """Every left row with each matching right row; a left row without a
    match appears once with the right side's fields set to `missing`.

    A matched right field that is itself null stays null.
    """
    right_fields = [c for c in columns if c in right.columns and c != key]
    matched = inner_join(left, right, key, columns)
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, key, "left_anti").select(
        *[(_missing(missing).alias(c) if c in right_fields else F.col(c)) for c in columns])
    return matched.unionByName(unmatched)


def right_join(left: DataFrame, right: DataFrame, key: str, columns: list[str],
               missing: str | None = MISSING_TEXT) -> DataFrame:
    """Every right row with each matching left row; left fields are
    `missing` when there is none.

    One right outer join: `left`'s key should be unique (a person id), and a
    key that holds much of `right` is split by adaptive execution.
    """
    left_fields = [c for c in columns if c in left.columns and c != key]
    joined = left.withColumn("_present", F.lit(True)).join(right, key, "right")
    return joined.select(*[(F.when(F.col("_present"), F.col(c)).otherwise(_missing(missing)).alias(c)
                            if c in left_fields else F.col(c)) for c in columns])


def full_join(left: DataFrame, right: DataFrame, key: str, columns: list[str],
              missing: str | None = MISSING_TEXT) -> DataFrame:
    """Rows of both sides; the key comes from whichever side is present and
    the absent side's fields are `missing`.  A right join plus the left rows
    whose key `right` lacks, because Spark can't split a full outer join."""
    right_fields = [c for c in columns if c in right.columns and c != key]
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    left_only = left.join(right_keys, key, "left_anti").select(
        *[(_missing(missing).alias(c) if c in right_fields else F.col(c)) for c in columns])
    return right_join(left, right, key, columns, missing).unionByName(left_only)


def cross_with_values(df: DataFrame, name: str, values: list, data_type: str = "int") -> DataFrame:
    """Cartesian product of `df` with a literal list of values.

    Written as an ``explode`` of a literal array, so each row is repeated in
    place: no join, no broadcast and no shuffle.
    """
    literal = F.array(*[F.lit(v).cast(data_type) for v in values])
    return df.withColumn(name, F.explode(literal))


def latest_per_key(df: DataFrame, key: str, value: str, time_col: str) -> DataFrame:
    """One row per non-null `key`: the `value` of its latest `time_col`;
    among rows sharing that time the largest value wins, null lowest.

    Two hash aggregations with primitive buffers: the largest value per
    (key, time) (``max`` skips nulls), then the value at the latest time
    per key (``max_by``, unambiguous once times are unique per key).  A
    single ``max`` over a struct would force a sort-based aggregation, and
    both steps here combine partially, so a key with many records does not
    gather in one task.
    """
    per_time = (df.where(F.col(key).isNotNull())
                .groupBy(key, time_col).agg(F.max(value).alias(value)))
    return per_time.groupBy(key).agg(F.max_by(value, time_col).alias(value))


def lookup(df: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
    """Add `value` from a one-row-per-key lookup `table` to every row of `df`.

    Never multiplies rows: `table` must have unique keys (as built by
    `latest_per_key`).  Adaptive execution broadcasts the table if its
    measured bytes allow it.
    """
    return df.join(table.select(key, value), key, "left")


def lookup_misses(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose `key` is null or absent from `table`."""
    keys = table.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_anti")
