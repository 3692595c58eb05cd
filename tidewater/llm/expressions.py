"""Helpers for building native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once per row and hand it to `body`; a plain reference
    inside a lambda would be computed again for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
