"""Text cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs, no-break spaces and case stay."""
    return F.btrim(col, F.lit(" "))
