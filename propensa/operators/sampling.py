"""Exact, seeded, partition-independent sampling by class.

``sampleBy`` draws a Bernoulli per row, so class counts vary run to run.
Here every row gets a hash draw from its key and a seed; each class keeps
its rows with the smallest draws up to an exact quota.  Ranks come from
:func:`propensa.operators.ranking.rank_within`, so no class is sorted in a
single task.  Only the class counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.operators import ranking


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}


def stratified_quota(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) in total, floor shares first,
    then one each to the largest fractional remainders (ties: smaller class
    value first)."""
    n = sum(counts.values())
    total = math.ceil(fraction * n)
    exact = {c: total * k / n for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def _quota_of(label: Column, quota: dict[int, int]) -> Column:
    expr = F.lit(0).cast("bigint")
    for c, q in quota.items():
        expr = F.when(label == F.lit(c), F.lit(q)).otherwise(expr)
    return expr


def ranked(df: DataFrame, label: str, key: str, seed: int, purpose: str) -> DataFrame:
    """Rows with their 1-based rank within their class by seeded draw."""
    drawn = df.withColumn("_draw", ranking.uniform_draw(seed, purpose, key))
    return ranking.rank_within(drawn, [label], "_draw", [key], name="_rank")


def stratified_split(df: DataFrame, label: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test quotas."""
    quota = stratified_quota(class_counts(df, label), fraction)
    return (
        ranked(df, label, key, seed, "split")
        .withColumn(
            "split",
            F.when(F.col("_rank") <= _quota_of(F.col(label), quota), F.lit("test")).otherwise(F.lit("train")),
        )
        .drop("_draw", "_rank")
    )


def undersample(df: DataFrame, label: str, key: str, ratio: float, seed: int) -> DataFrame:
    """Keep every label-1 row and floor(n1 / ratio) label-0 rows drawn without
    replacement (all label-0 rows when there are not more than that)."""
    counts = class_counts(df, label)
    keep0 = math.floor(counts.get(1, 0) / ratio)
    if counts.get(0, 0) <= keep0:
        return df
    r = ranked(df, label, key, seed, "undersample")
    return r.where((F.col(label) != 0) | (F.col("_rank") <= keep0)).drop("_draw", "_rank")


def bounded(df: DataFrame, label: str, key: str, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows by seeded draw, classes keeping their shares; all
    rows if there are not more."""
    counts = class_counts(df, label)
    if sum(counts.values()) <= most:
        return df
    quota = stratified_quota(counts, most / sum(counts.values()))
    return ranked(df, label, key, seed, "bound").where(F.col("_rank") <= _quota_of(F.col(label), quota)).drop("_draw", "_rank")
