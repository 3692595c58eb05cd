"""Sending the routes of a split stream to sinks of their own.

Each micro-batch is tagged with its route names once, persisted, and
written to one table per selected route, so the input is read once however
many routes are written.  Each route table is versioned by batch id
(`tidewater.sources.versioned`), so a replayed micro-batch rewrites its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.routing import select_routes, tag_routes
from tidewater.sources import versioned


def write_routes(batch: DataFrame, batch_id: int, targets: dict[str, str], column: str = "routes") -> None:
    """foreachBatch body: write the rows of each route to its target folder."""
    batch = batch.persist()
    try:
        for route, folder in targets.items():
            versioned.write_version(select_routes(batch, [route], column), folder, batch_id)
    finally:
        batch.unpersist()


def start_route_split(stream: DataFrame, routes: Column, targets: dict[str, str], checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Tag `stream` with `routes` and write each route named in `targets`."""
    tagged = tag_routes(stream, routes)
    return (tagged.writeStream.foreachBatch(lambda b, i: write_routes(b, i, targets))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def start_route_tables(tagged: DataFrame, root: str, checkpoint: str, column: str = "routes",
                       trigger: dict | None = None) -> StreamingQuery:
    """Write a stream to one table per route name, ``<root>/route=<name>``,
    for names that aren't known beforehand.  A row goes once to each of its
    different routes; a row without routes goes nowhere."""
    routed = tagged.withColumn("route", F.explode(F.array_distinct(column))).drop(column)
    return (routed.writeStream.format("parquet").partitionBy("route").option("path", root)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_route(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Everything written to one route's folder."""
    found = versioned.versions(spark, folder)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[versioned.version_path(folder, v) for v in found])
