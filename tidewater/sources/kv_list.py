"""Pushing rows onto key-value store lists (``LPUSH`` semantics).

`push_lists` writes one micro-batch: rows are grouped by list key into
writer tasks, ordered by the given arrival columns inside each task, and
prepended one by one through a client created once per task and closed at
its end.  One list key maps to one writer task, which is what keeps the
list order defined.

Delivery is at-least-once: Structured Streaming replays a micro-batch
after a failure, and a list push is not idempotent.  The client receives
the batch id, so a store that records it can discard a replay.

The client comes from a caller-supplied factory, so connection details
never live in this package.  `FileListClient` records pushes as JSON lines
in a folder and `list_contents` rebuilds the lists from such records.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import ship_package


def _local_folder(folder: str) -> str:
    """A ``file:`` URI as a plain path; other schemes cannot be written
    with local file calls."""
    if folder.startswith("file://"):
        return folder[len("file://"):]
    if folder.startswith("file:"):
        return folder[len("file:"):]
    if "://" in folder:
        raise ValueError(f"FileListClient needs a local or mounted folder, not {folder}")
    return folder


class FileListClient:
    """A list client that records every push as a JSON line.

    One file per batch and writer partition, under `folder`.  Each record
    holds the list key, the value, the batch id and the push's index within
    its task.  The file is written under a temporary name and renamed into
    place on close, so a retried task or a replayed batch replaces its
    earlier attempt instead of adding to it.  The folder must be reachable
    from every executor.
    """

    def __init__(self, folder: str, batch_id: int, partition_id: int):
        folder = _local_folder(folder)
        os.makedirs(folder, exist_ok=True)
        name = f"batch-{batch_id:09d}-part-{partition_id:05d}.jsonl"
        self._final = os.path.join(folder, name)
        self._partial = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
        self._handle = open(self._partial, "w", encoding="utf-8")
        self._batch_id = batch_id
        self._index = 0

    def lpush(self, key: str, value: str) -> None:
        record = {"list_key": key, "value": value, "batch_id": self._batch_id, "push_index": self._index}
        self._handle.write(json.dumps(record, ensure_ascii=False) + "\n")
        self._index += 1

    def close(self) -> None:
        self._handle.close()
        os.replace(self._partial, self._final)

    def abort(self) -> None:
        """Drop this attempt's partial file (a failed task)."""
        self._handle.close()
        os.remove(self._partial)


def file_list_client_factory(folder: str) -> Callable[[int, int], FileListClient]:
    def factory(batch_id: int, partition_id: int) -> FileListClient:
        return FileListClient(folder, batch_id, partition_id)
    return factory


def push_lists(batch: DataFrame, batch_id: int, key_col: str, value_col: str, order: list[str],
               client_factory: Callable[[int, int], object]) -> None:
    """Prepend each row's value to the list named by its key, in `order`."""
    ship_package(batch.sparkSession)
    rows = (batch.where(F.col(value_col).isNotNull())
            .select(F.col(key_col).alias("k"), F.col(value_col).alias("v"), *order)
            .repartition("k").sortWithinPartitions("k", *order))

    def write_partition(partition):
        from pyspark import TaskContext
        client = None
        try:
            for row in partition:
                if client is None:
                    client = client_factory(batch_id, TaskContext.get().partitionId())
                client.lpush(row["k"], row["v"])
        except BaseException:
            if client is not None and hasattr(client, "abort"):
                client.abort()
                client = None
            raise
        finally:
            if client is not None:
                client.close()

    rows.foreachPartition(write_partition)


def list_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The lists as recorded by `FileListClient`: (list_key, position, value),
    position 0 being the head (the value pushed last).

    Pushes are ordered by (batch id, index within the batch's single writer
    for that key).  Offsets of each batch come from a window over the small
    table of per-batch counts, so no task sees a whole list.
    """
    pushes = spark.read.schema("list_key string, value string, batch_id bigint, push_index bigint").json(folder)
    per_batch = pushes.groupBy("list_key", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("list_key").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_batch.select(
        "list_key", "batch_id",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("list_key")).alias("total"))
    return (pushes.join(offsets, ["list_key", "batch_id"])
            .select("list_key",
                    (F.col("total") - 1 - F.col("offset") - F.col("push_index")).alias("position"),
                    "value"))
