"""Strict number parsing for text lines.

Lines typed into a socket or written into files carry signs, spaces,
fractions, exponents, separators and out-of-range values.  These
expressions accept exactly an optional sign followed by ASCII digits whose
value fits the target integer type, and return null for anything else, so
a job can route the nulls to a quarantine table instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional + or - followed by one or more ASCII digits, nothing else.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """bigint value of `text` when it is a signed ASCII-digit string fitting
    64 bits, else null.  No white space is accepted."""
    text = _col(text)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column | str) -> Column:
    """int value of `text` when it is a signed ASCII-digit string fitting
    32 bits, else null."""
    text = _col(text)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def trimmed_strict_int(text: Column | str) -> Column:
    """`strict_int` after removing leading and trailing spaces and tabs."""
    return strict_int(F.trim(_col(text), F.lit(" \t")))


def trimmed_strict_long(text: Column | str) -> Column:
    """`strict_long` after removing leading and trailing spaces."""
    return strict_long(F.trim(_col(text), F.lit(" ")))


def key_millis(line: Column | str) -> tuple[Column, Column]:
    """(key, epoch millis) of a ``key,millis[,more...]`` line.

    The line is cut at every comma; the key is the first piece exactly as
    written (it may be empty), the time the second piece parsed with
    `strict_long`.  Further pieces are ignored.  The time is null when the
    line has no second piece or it is not a 64-bit integer, which marks the
    line invalid.
    """
    line = _col(line)
    pieces = F.split(line, ",")
    key = F.element_at(pieces, 1)
    millis = strict_long(F.when(F.size(pieces) >= 2, F.element_at(pieces, 2)))
    return key, millis
