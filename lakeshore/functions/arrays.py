"""Array column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(c, index: int) -> Column:
    """Zero-based element of an array; NULL when absent (never an error)."""
    return F.get(F.col(c) if isinstance(c, str) else c, index)
