"""Reading a stream through instances that each hold a connection.

An instance is one task of a micro-batch.  It opens its connection before
its first row and closes it after its last, also when it fails or is
stopped.

Every task attempt notes its opening and its closing in a log of its own, a
file each, at once and apart from the rows it returns.  So an attempt that
dies with its connection open leaves a trace, even though Spark runs the task
again and the rows come out right.  A micro-batch counts only if every
opening has its closing and every row came through once.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, nullcontext

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tidewater.session import ship_package
from tidewater.sources import versioned

Connect = Callable[[], AbstractContextManager]


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, given by URI or plain path."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_connected(rows: DataFrame, connect: Connect, log: str, instances: int = 2) -> DataFrame:
    """`rows` read by `instances` tasks.

    connect: makes the connection; entering opens it, leaving closes it.
    log: a shared folder for the openings and closings of this reading.
    """
    ship_package(rows.sparkSession)

    def note(event: str) -> None:
        task = TaskContext.get()
        system, folder = _folder(log)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{task.partitionId()}-{task.taskAttemptId()}-{event}"):
            pass

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        note("opened")
        connection = ExitStack()
        try:
            connection.enter_context(connect())
            yield first
            yield from batches
        finally:
            connection.__exit__(*sys.exc_info())
            note("closed")

    schema = StructType([StructField(f.name, f.dataType, True) for f in rows.schema])
    return rows.repartition(instances).mapInArrow(read, schema)


def left_open(log: str) -> list[str]:
    """Task attempts, as ``<partition>-<attempt>``, that opened a connection
    and never reported it closed."""
    system, folder = _folder(log)
    names = [f.base_name for f in system.get_file_info(fs.FileSelector(folder, allow_not_found=True))]
    opened, closed = ({n.removesuffix(f"-{event}") for n in names if n.endswith(event)} for event in ("opened", "closed"))
    return sorted(opened - closed)


def _check(rows: DataFrame, written: DataFrame, log: str) -> None:
    open_ = left_open(log)
    if open_:
        raise RuntimeError(f"connections left open by task attempts {', '.join(open_)}; see {log}")
    digest = [F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))]
    if rows.agg(*digest).first() != written.agg(*digest).first():
        raise RuntimeError("rows were lost or repeated on their way through the connections")


def start_connected(stream: DataFrame, root: str, checkpoint: str, connect: Connect = nullcontext,
                    instances: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Start landing `stream` under `root`, read through connections.  Restart
    with the same `root` and `checkpoint` to go on; a replayed micro-batch
    replaces itself and is judged by its own openings and closings."""
    def land(batch: DataFrame, number: int) -> None:
        log = f"{root}/connections/{number}-{uuid.uuid4().hex}"
        versioned.write_version(read_connected(batch, connect, log, instances), f"{root}/rows", number)
        _check(batch, batch.sparkSession.read.parquet(versioned.version_path(f"{root}/rows", number)), log)

    return (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def landed_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows landed so far."""
    return versioned.read_batches(spark, f"{root}/rows", schema, versioned.versions(spark, f"{root}/rows"))
