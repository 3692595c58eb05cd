"""Running a streaming job over a finite input to completion.

A live job runs with a processing-time trigger and never ends.  When the
input is known to be finite (a replay of a table, a backfill, a test), the
job is run with the ``availableNow`` trigger instead, and two things need
care:

* End of input must close every window.  Spark only closes a window once
  the watermark passes its end, and the watermark only moves when data
  arrives.  `run_finite` therefore unions the input with an end-of-input
  control stream; after the data has been consumed it writes one control
  row whose time lies far in the future, and runs the query again from
  its checkpoint.  The watermark then passes every real window and all of
  them are emitted once; the control row's own window never closes, so it
  produces no output.  Spark pushes filters that do not read the time
  column below the watermark operator, so the control row must pass the
  job's row filters to reach it: a job with filters supplies field values
  that do (`end_values`); other fields are null.
* When every input is consumed in a single micro-batch (a file source
  without per-trigger limits, run with ``availableNow``), the control row
  may be written before the start instead: it joins the data's only
  batch, where nothing is judged late yet, and the following no-data
  batch emits every real window.  That saves a restart and two
  micro-batches (`single_batch`).
* The result must be exactly once.  The sink is a file sink with a
  checkpoint under the session's shared folder, so a restarted run neither
  loses nor repeats output; it is returned read back as a batch table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tidewater.session import shared_dir

# Event time of the end-of-input control row: later than any real record.
END_OF_INPUT_TIME = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


class FiniteRun:
    """Folders of one finite run: sink, checkpoint and control input."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.spark = spark
        self.base = base or shared_dir(spark, name)
        self.sink = f"{self.base}/sink"
        self.checkpoint = f"{self.base}/checkpoint"
        self.control = f"{self.base}/end-of-input"

    def control_stream(self, schema: StructType) -> DataFrame:
        schema = _nullable(schema)
        # The folder must exist before the stream starts; an empty write creates it.
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.control)
        return self.spark.readStream.schema(schema).parquet(self.control)

    def end_input(self, schema: StructType, time_col: str, values: dict | None = None) -> None:
        schema = _nullable(schema)
        values = dict(values or {})
        values[time_col] = END_OF_INPUT_TIME
        row = tuple(values.get(f.name) for f in schema.fields)
        self.spark.createDataFrame([row], schema).write.mode("append").parquet(self.control)


def start_to_files(result: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
                   trigger: dict | None = None, query_name: str | None = None):
    """Start `result` writing Parquet files to `sink`, checkpointed at `checkpoint`."""
    writer = (result.writeStream.format("parquet").outputMode(output_mode)
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_finite(spark: SparkSession, source: DataFrame, job: Callable[[DataFrame], DataFrame],
               name: str, time_col: str | None = None, delay: str = "0 seconds",
               output_mode: str = "append", run: FiniteRun | None = None,
               set_watermark: bool = True, end_values: dict | None = None,
               single_batch: bool = False) -> DataFrame:
    """Run ``job(source)`` over all currently available input and return
    its complete output as a batch DataFrame.

    With `time_col`, the watermark ``withWatermark(time_col, delay)`` is
    set on the input (before `job` filters anything) and end of input
    closes every window, as described in the module docstring.  A job
    that derives its own time column passes ``set_watermark=False`` and
    declares the watermark itself; the control row still arrives with
    `time_col` set to `END_OF_INPUT_TIME`.  Pass ``single_batch=True``
    only when `source` delivers all its input in one micro-batch.
    """
    run = run or FiniteRun(spark, name)
    stream = source
    if time_col:
        stream = source.unionByName(run.control_stream(source.schema))
        if set_watermark:
            stream = stream.withWatermark(time_col, delay)
    result = job(stream)
    if time_col and single_batch:
        run.end_input(source.schema, time_col, end_values)
    start_to_files(result, run.sink, run.checkpoint, output_mode).awaitTermination()
    if time_col and not single_batch:
        run.end_input(source.schema, time_col, end_values)
        start_to_files(result, run.sink, run.checkpoint, output_mode).awaitTermination()
    return spark.read.parquet(run.sink)
