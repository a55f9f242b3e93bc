"""Cutting long lineages.

``checkpoint()`` writes a DataFrame to the shared checkpoint folder so a lost
executor recomputes from there instead of from the sources.  An eager
checkpoint evaluates its input twice (once to count, once to write) unless
the input is cached, so the input is persisted for the duration of the
write and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def cut(df: DataFrame) -> DataFrame:
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
