"""What one user did on one day, in a form that can be merged over days.

Features and labels of any window follow from the states of its days: totals
add up, flags take their maximum, sections their union, and the latest profile
is the smallest by an order that has the newest day first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.operators import features


def user_days(facts: DataFrame) -> DataFrame:
    """(date, user_id, transfers, conversions, investment, sections, profile)
    from clean session facts, for identified users with hits.

    Sections are grouped first, so that a user with very many sessions on a day
    is spread over tasks."""
    rows = features.identified(facts).select("*", F.posexplode_outer("sections").alias("pos", "section"))
    once = F.col("pos").isNull() | (F.col("pos") == 0)
    by_section = rows.groupBy("date", "user_id", "section").agg(
        F.sum(F.when(once, F.col("transfers"))).alias("t"),
        F.sum(F.when(once, F.col("conversions"))).alias("c"),
        F.max(F.col("investment").cast("bigint")).alias("i"),
        F.min(features.profile_struct()).alias("p"),
    )
    return by_section.groupBy("date", "user_id").agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("conversions"),
        F.max("i").alias("investment"),
        F.array_sort(F.collect_list("section")).alias("sections"),
        F.min("p").alias("profile"),
    )


def merged(states: DataFrame, feature_days: Column | None = None, label_days: Column | None = None) -> DataFrame:
    """The same summary as :func:`propensa.operators.features.user_summary`,
    from the states of the days; a user has one state a day at most."""
    inside = feature_days if feature_days is not None else F.lit(True)
    totals = [
        F.coalesce(F.sum(F.when(inside, F.col("transfers"))), F.lit(0)).cast("bigint").alias("transferencias"),
        F.coalesce(F.sum(F.when(inside, F.col("conversions"))), F.lit(0)).cast("bigint").alias("pf"),
        F.coalesce(F.max(F.when(inside, F.col("investment"))), F.lit(0)).cast("bigint").alias("seccion_inversiones"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.when(inside, F.col("sections")))))).cast("bigint").alias("distinct_sections"),
        F.min(F.when(inside, F.col("profile"))).alias("profile"),
    ]
    if label_days is not None:
        totals.append(F.max(F.when(label_days, (F.col("conversions") > 0).cast("bigint"))).alias("label"))
    return states.groupBy("user_id").agg(*totals)
