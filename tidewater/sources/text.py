"""Text files: one record per line in, delimited or plain lines out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Read a text file or folder, one row per line, as column ``line``.

    With `with_file`, a ``file_path`` column names the file each line came
    from.  Line separators (``\\n``, ``\\r\\n``, ``\\r``) are not part of the
    line.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_file:
        df = df.select(F.input_file_name().alias("file_path"), "line")
    return df


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      line_sep: str | None = None) -> DataFrame:
    """Watch a folder for new text files; each new line becomes a row (``line``).

    This is the replayable form of a line socket: the file source records
    which files it has read in the query checkpoint.  With `line_sep` only
    that text ends a line.
    """
    reader = spark.readStream
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).withColumnRenamed("value", "line")


def render_delimited(df: DataFrame, field_sep: str = " ", null_text: str = "null") -> DataFrame:
    """One ``line`` per row: fields joined by `field_sep`, no quoting.

    Nulls are written as `null_text` (``concat_ws`` alone would skip them
    and shift the fields).
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    return df.select(F.concat_ws(field_sep, *fields).alias("line"))


def write_lines(df: DataFrame, path: str, num_files: int | None = None, mode: str = "overwrite") -> None:
    """Write a single string column as text, one record per row.

    `num_files` fixes the number of output files; 1 gives one file.  The
    reduction is a ``repartition``, not a ``coalesce``, so the work before
    the write keeps its full parallelism and only the writing is narrowed.
    """
    if num_files:
        df = df.repartition(num_files)
    df.write.mode(mode).option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, path: str, field_sep: str = " ", row_sep: str = "\n",
                    num_files: int | None = None, mode: str = "overwrite") -> None:
    """Write tuples as unquoted delimited lines (no header)."""
    rendered = render_delimited(df, field_sep)
    if num_files:
        rendered = rendered.repartition(num_files)
    rendered.write.mode(mode).option("lineSep", row_sep).text(path)


def render_tuple(*cols: Column | str) -> Column:
    """Render fields as a tuple, ``(1,zs)``; a null field prints as ``null``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def console_lines(df: DataFrame, *cols: str) -> DataFrame:
    """Rows rendered as tuples, ``(1,zs)``, in one column ``line``, ready to
    print with ``show`` or stream to the console sink."""
    return df.select(render_tuple(*(cols or df.columns)).alias("line"))


def start_console(stream: DataFrame, output_mode: str = "append", rows: int = 2_000_000_000):
    """Print a stream's rows to standard output as they are emitted, all of
    them unless `rows` limits a micro-batch."""
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("numRows", str(rows)).option("truncate", "false").start())
