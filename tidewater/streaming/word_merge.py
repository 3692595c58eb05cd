"""Keeping a word-count table current as text files arrive.

A line is known by (file_path, line_no).  Spark's state store remembers the
lines counted so far, so a repeat isn't counted again however late it comes,
while the rest of a file that arrives in pieces is, and a batch costs as much
after a year as on the first day.

Each micro-batch adds the word counts of its new lines as a small part;
`current_totals` adds the parts up.  A stop at any point resumes from the
last finished batch, and a replayed batch replaces its part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.words import word_count
from tidewater.session import large_state
from tidewater.sources import parts

TOTALS_SCHEMA = "word string, total bigint"


def _add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("word").agg(F.sum("total").alias("total"))


def current_totals(spark, root: str) -> DataFrame:
    """The word totals over all complete batches."""
    return _add_up(parts.read_parts(spark, root, TOTALS_SCHEMA))


def add_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """foreachBatch body: add the word counts of one batch of new lines."""
    counts = word_count(batch.select("line"), "line").select("word", F.col("count").alias("total"))
    parts.write_part(counts, root, batch_id, combine=_add_up)


def start_word_merge(lines: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start merging arriving text files (file_path, line_no, line) into the
    totals under `root`."""
    fresh = lines.select("file_path", "line_no", "line").dropDuplicates(["file_path", "line_no"])
    with large_state(lines.sparkSession):
        return (fresh.writeStream.foreachBatch(lambda b, i: add_batch(b, i, root))
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())
