"""Folding windows with the caller's own function while records arrive.

A window keeps one record.  For every further one, in arrival order, the
function gets the kept record and the new one, and its result is kept.

Spark sorts each micro-batch by window and arrival, on disk if need be, and a
task walks through it with one record in hand, so a window of any size fits.
What a micro-batch leaves in its windows is written as a small part.  The
next one goes on from there: it looks up the windows that it continues, which
are recent ones, and the file statistics let Spark pass over all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tidewater.session import ship_package
from tidewater.sources import parts

BOUNDS = ["window_start", "window_end"]

Fold = Callable[[dict, dict], dict]


def _kept_schema(records: StructType) -> StructType:
    """A window, its record, and the micro-batch that left it."""
    bounds = [StructField(name, TimestampType()) for name in BOUNDS]
    return StructType([*bounds, *(StructField(f.name, f.dataType) for f in records), StructField("_batch", LongType())])


def _latest(kept: DataFrame, by: list[str]) -> DataFrame:
    last = Window.partitionBy("window_start", *by).orderBy(F.desc("_batch"))
    return kept.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").drop("_rank")


def _walk(batches: Iterator[pa.RecordBatch], fold: Fold, by: list[str]) -> Iterator[pa.RecordBatch]:
    place = kept = schema = None
    for batch in batches:
        schema, done = batch.schema, []
        for record in batch.to_pylist():
            here = [record[name] for name in ("window_start", *by)]
            own = {name: record.pop(name) for name in (*BOUNDS, "_batch")}
            if here != place:
                if place is not None:
                    done.append(kept | bounds)
                place, kept, bounds = here, record, own
            else:
                kept = fold(kept, record)
        yield pa.RecordBatch.from_pylist(done, schema)
    if place is not None:
        yield pa.RecordBatch.from_pylist([kept | bounds], schema)


def start_window_fold(records: DataFrame, root: str, checkpoint: str, fold: Fold, time_col: str, size: str,
                      order: list[str], by: list[str], trigger: dict | None = None) -> StreamingQuery:
    """Start folding a stream of records, with the kept ones under `root`.

    fold: makes one record of the kept and the new one, both as dicts.
    order: columns that give the arrival order.  by: columns that records of
    one window must share; `fold` leaves them as they are.

    Restart with the same `root` and `checkpoint` to go on.  A record that
    arrives in a later micro-batch than its successors is folded after them.
    """
    ship_package(records.sparkSession)
    schema = _kept_schema(records.schema)

    def ordered(rows: DataFrame) -> DataFrame:
        # Sorted by time, so that files hold windows of one period.
        return _latest(rows, by).sort("window_start")

    def add(batch: DataFrame, number: int) -> None:
        new = batch.withColumn("_window", F.window(time_col, size)).select(
            F.col("_window.start").alias("window_start"), F.col("_window.end").alias("window_end"), *batch.columns,
            F.lit(number).cast("long").alias("_batch"))
        low, high = new.agg(F.min("window_start"), F.max("window_start")).first()
        if low is None:
            return
        before = parts.read_parts(batch.sparkSession, root, schema, before=number)
        before = _latest(before.where(F.col("window_start").between(low, high)), by)
        rows = before.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        rows = rows.repartition("window_start", *by).sortWithinPartitions("window_start", *by, "_new", *order)
        kept = rows.drop("_new").mapInArrow(lambda batches: _walk(batches, fold, by), schema)
        parts.write_part(kept.withColumn("_batch", F.lit(number).cast("long")), root, number, combine=ordered)

    return (records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def kept_records(spark: SparkSession, root: str, records: StructType, by: list[str]) -> DataFrame:
    """Each window so far with the record that it keeps."""
    return _latest(parts.read_parts(spark, root, _kept_schema(records)), by).drop("_batch")
