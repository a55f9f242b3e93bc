"""Approximate counts and quantiles: fixed-size sketches per group, merged
across tasks, so memory per group stays bounded however many rows or users a
group holds.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): it
keeps an exact coupon list while a group is small and switches to 2^14
registers (about 0.8% relative standard error) when it grows, so small
groups, where a 5% bound means "exact", are counted exactly.  Values are
fed as 64-bit hashes: the sketch ignores empty strings, which are real ids
here.  Quantiles use the Greenwald-Khanna summary of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.config import SAMPLE
from propensa.plans import ingest
from propensa.sources import sessions, tables

# log2 of the HLL register count once a group outgrows the exact list.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: 1 / 10000 of a group's rows.
QUANTILE_ACCURACY = 10000
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def distinct_estimate(value: str) -> Column:
    """Sketch estimate of the distinct non-NULL values of a column."""
    v = F.col(value)
    sketch = F.hll_sketch_agg(F.when(v.isNotNull(), F.xxhash64(v)), HLL_LG_K)
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct identified users per session day."""
    clean = sessions.clean(spark, tables_dir, user_id=sessions.user_id())
    return clean.groupBy("date").agg(
        distinct_estimate("user_id").alias("users_estimate")
    )


def approx_section_reach(spark: SparkSession, tables_dir: str, week=SAMPLE.week) -> DataFrame:
    """Approximate distinct identified users per site section in the window."""
    hits = ingest.explode_hits(spark, tables_dir, week)
    return (
        hits.where(F.col("user_id").isNotNull() & F.col("section").isNotNull())
        .groupBy("section")
        .agg(distinct_estimate("user_id").alias("users_estimate"))
    )


def approx_distinct_sections(spark: SparkSession, tables_dir: str, week=SAMPLE.week) -> DataFrame:
    """Approximate distinct sections per identified user in the window."""
    hits = ingest.explode_hits(spark, tables_dir, week)
    return (
        hits.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(distinct_estimate("section").alias("sections_estimate"))
    )


def approx_proba_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the stored scores per model and week."""
    qs = F.array(*[F.lit(q) for q in DECILES])
    per_group = (
        tables.predictions(spark, tables_dir)
        .where(F.col("proba").isNotNull())
        .groupBy("model", "predicted_week")
        .agg(F.percentile_approx("proba", qs, QUANTILE_ACCURACY).alias("values"))
    )
    return per_group.select(
        "model", "predicted_week", F.posexplode(qs).alias("i", "q"), "values"
    ).select("model", "predicted_week", "q", F.col("values")[F.col("i")].alias("value"))
