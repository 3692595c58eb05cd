"""Running aggregates along a global order, computed in parallel.

An unpartitioned ``Window.orderBy`` would move every row to one task.
`prior_max` cuts the order into buckets instead, as a parallel scan does:

1. A sample of the rows gives the bounds between the buckets.  A row that is
   repeated so often that it fills several buckets is dealt out over them.
2. One aggregation gives each bucket's maximum, a number per bucket.
3. The rows move once, to their buckets.  The maximum before a row is the
   running maximum inside its bucket or that of all earlier buckets.

Bounds and maxima are constants of the final plan, so a lost task finds the
same buckets again, and nothing has to be written in between.
"""

from __future__ import annotations

from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows in the sample for each bucket.
SAMPLED = 40


def default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def _bucket(df: DataFrame, order: list[str], buckets: int) -> Column:
    """The bucket of each row: a search tree of comparisons with the bounds."""
    sample = sorted(map(tuple, df.select(*order).orderBy(F.rand(17)).limit(SAMPLED * buckets).collect()))
    bounds = [sample[len(sample) * k // buckets] for k in range(1, buckets)] if sample else []
    row = F.struct(*order)
    # Each bound with the number of bounds below it and up to it.
    runs = [(bound, sum(1 for _ in same)) for bound, same in groupby(bounds)]
    ends = list(accumulate(n for _, n in runs))
    types = [df.schema[name].dataType for name in order]

    def tree(low: int, high: int) -> Column:
        if low == high:
            return F.lit(ends[low - 1] if low else 0)
        at = (low + high) // 2
        bound, times = runs[at]
        bound = F.struct(*(F.lit(v).cast(t).alias(name) for v, t, name in zip(bound, types, order, strict=True)))
        some = F.lit(ends[at] - times) + F.pmod(F.monotonically_increasing_id(), F.lit(times + 1)).cast("int")
        return F.when(row < bound, tree(low, at)).when(row == bound, some).otherwise(tree(at + 1, high))

    return tree(0, len(runs))


def prior_max(df: DataFrame, order: list[str], value: str, name: str = "prior_max",
              buckets: int | None = None) -> DataFrame:
    """Add `name`: the maximum of `value` over all rows earlier in `order`
    (null for the first row).

    The columns of `order` must not be null.  Rows that are equal in them
    come in any order.
    """
    buckets = buckets or default_buckets(df)
    placed = df.withColumn("_bucket", _bucket(df, order, buckets))
    highest = {r._bucket: r.top for r in placed.groupBy("_bucket").agg(F.max(value).alias("top")).collect()}
    before, top = [], None
    for bucket in range(buckets):
        before.append(F.lit(top).cast(df.schema[value].dataType))
        top = max((v for v in (top, highest.get(bucket)) if v is not None), default=None)
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn(name, F.greatest(F.max(value).over(inside), F.get(F.array(*before), F.col("_bucket")))).drop("_bucket")
