"""Loading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside `data_dir` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` of `data_dir` as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Read table `name` of `data_dir` as a file stream.

    A streaming file source must be pointed at a folder, so the folder is
    watched with a glob that admits only this table's file(s).  The schema
    is `schema` when given (a DDL string or StructType; columns it leaves
    out are not read), else the table's own, as a file stream needs it up
    front.
    """
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(schema if schema is not None else batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)


def watch_parquet(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch `folder` for new Parquet files and read them with `schema`.

    The schema is given, not inferred: columns written as plain binary are
    read as the strings the schema names.  Each file is read once; the
    query checkpoint records which files were seen, so a restarted query
    skips them.  Poll with a ``processingTime`` trigger (e.g. 1 second).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
