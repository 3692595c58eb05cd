"""The caller's own table functions over ordered groups of rows.

A table function is a class.  Spark makes one instance per group, calls its
``eval`` with one Arrow batch of the group's rows after another, in order,
and at the end its ``terminate``.  Both yield Arrow tables.  State kept on the
instance lasts from batch to batch, so a group needn't fit into memory.  One
task handles a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import WHITESPACE_CHARS
from tidewater.session import ship_package


def apply_to_groups(df: DataFrame, function: type, schema: str, by: list[str], order: list[str]) -> DataFrame:
    """Run `function` over the rows of each group, in order; returns its rows, of `schema`."""
    ship_package(df.sparkSession)
    return F.arrow_udtf(function, returnType=schema)(df.asTable().partitionBy(*by).orderBy(*order))


class Paragraphs:
    """The paragraphs of a file: longest runs of lines that aren't blank.

    Takes file_path, line_no and line.  A blank line is empty or has ASCII
    white space only.
    """

    SCHEMA = "file_path string, paragraph bigint, first_line int, last_line int, lines bigint, text string"

    def __init__(self):
        self.path = None
        self.count = 0
        # First line, last line, number of lines and texts of the paragraph that may go on.
        self.open: tuple | None = None

    def _rows(self, found: list[tuple]) -> pa.Table:
        first = self.count + 1
        self.count += len(found)
        return pa.table({
            "file_path": pa.array([self.path] * len(found), pa.string()),
            "paragraph": pa.array(range(first, self.count + 1), pa.int64()),
            "first_line": pa.array([f[0] for f in found], pa.int32()), "last_line": pa.array([f[1] for f in found], pa.int32()),
            "lines": pa.array([f[2] for f in found], pa.int64()),
            "text": pa.array(["\n".join(f[3]) for f in found], pa.string())})

    def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
        self.path = rows.column("file_path")[0].as_py()
        lines, numbers = rows.column("line"), rows.column("line_no").to_numpy()
        full = pc.not_equal(pc.utf8_trim(lines, WHITESPACE_CHARS), "").fill_null(False).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(full, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        bounds = pa.array(np.append(0, np.cumsum(ends - starts)), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, lines.filter(pa.array(full)).cast(pa.string())), "\n").to_pylist()
        found = [(int(numbers[s]), int(numbers[e - 1]), int(e - s), [t]) for s, e, t in zip(starts, ends, texts, strict=True)]
        if self.open and full[0]:
            first, _, count, before = self.open
            _, last, more, text = found[0]
            before += text
            found[0] = (first, last, count + more, before)
        elif self.open:
            found.insert(0, self.open)
        self.open = found.pop() if full[-1] else None
        yield self._rows(found)

    def terminate(self) -> Iterator[pa.Table]:
        if self.open:
            yield self._rows([self.open])
