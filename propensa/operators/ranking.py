"""Exact ranks and running counts without a single-task window.

A window partitioned only by a class or a model would put each whole group
in one task.  These helpers first cut the ordering value (a number in
[0, 1]: a hash draw, or a probability after :func:`spread`) into equal-width
buckets, total each bucket (a small table: groups x buckets), turn the bucket totals into
running offsets, and finish with a window per (group, bucket).  Results are
exact; only the work split depends on the bucket count.  Values outside
[0, 1] fall into the edge buckets, which keeps the order and only costs
balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def bucket_of(value: Column, buckets: int) -> Column:
    raw = F.floor(value * F.lit(buckets)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1))


def spread(score: Column) -> Column:
    """A number in [0, 1] that never falls as ``score`` rises and gives the
    scores near 0 and near 1, where most lie, as much room as those between."""
    near_0 = F.log2(F.greatest(score, F.lit(2.0**-30))) / 30 + 1
    near_1 = -F.log2(F.greatest(1 - score, F.lit(2.0**-30))) / 30
    return (F.least(near_0, F.lit(1.0)) + F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) + F.greatest(near_1, F.lit(0.0))) / 3


def uniform_draw(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A seeded pseudo-random number in [0, 1) derived from the row's keys
    only, so it does not depend on partitioning or row order."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    name: str = "rank",
) -> DataFrame:
    """Add the 1-based position of each row within ``groups`` ordered by
    (``value``, ``tiebreak``); ``value`` should lie in [0, 1)."""
    b = "_bucket"
    tagged = df.withColumn(b, bucket_of(F.col(value), buckets))
    totals = tagged.groupBy(*groups, b).agg(F.count("*").alias("_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    local = Window.partitionBy(*groups, b).orderBy(value, *tiebreak)
    return (
        tagged.join(offsets, [*groups, b])
        .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("bigint"))
        .drop(b, "_offset")
    )


def running_below(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    sums: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """For a frame with one row per (groups, value), add ``<c>_below``: the sum
    of ``c`` over rows of the same group with a strictly smaller ``value``."""
    b = "_bucket"
    tagged = df.withColumn(b, bucket_of(spread(F.col(value)), buckets))
    totals = tagged.groupBy(*groups, b).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before_bucket = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        b,
        *[F.coalesce(F.sum(f"_t_{c}").over(before_bucket), F.lit(0)).alias(f"_o_{c}") for c in sums],
    )
    before_value = Window.partitionBy(*groups, b).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(offsets, [*groups, b])
    for c in sums:
        out = out.withColumn(
            f"{c}_below", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(before_value), F.lit(0))
        )
    return out.drop(b, *[f"_o_{c}" for c in sums])
