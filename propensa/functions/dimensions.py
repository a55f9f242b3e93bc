"""Lookups in repeated ``(index, value)`` custom-dimension arrays.

The arrays behave as a sparse map, but entries may repeat or be missing, so
they are searched with higher-order functions rather than converted to maps
(``map_from_entries`` fails on a repeated key).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entries(dims: Column, index: int) -> Column:
    """All entries of ``dims`` with the given index (NULL when ``dims`` is)."""
    return F.filter(dims, lambda d: d["index"] == F.lit(index))


def value(dims: Column, index: int) -> Column:
    """Value of the first entry with the given index, NULL when there is none."""
    return F.get(entries(dims, index), 0)["value"]


def count(dims: Column, index: int) -> Column:
    """Number of entries with the given index; 0 for a NULL array."""
    return F.coalesce(F.array_size(entries(dims, index)), F.lit(0))
