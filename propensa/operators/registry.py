"""Model registry operators: which model a run on a given day uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.functions import dates


def runs(registry: DataFrame) -> DataFrame:
    """Registry rows with a readable ISO ``training_date`` as (day, model)."""
    return registry.select(
        dates.strict_iso_date(F.col("training_date")).alias("trained"),
        F.col("file_name_in_bucket").alias("model"),
    ).where(F.col("trained").isNotNull())


def model_for(registry: DataFrame, day: dt.date) -> tuple[str, dt.date] | None:
    """The newest model trained strictly before ``day`` (ties: smallest name)."""
    row = (
        runs(registry)
        .where(F.col("trained") < F.lit(day))
        .orderBy(F.col("trained").desc(), F.col("model").asc())
        .select("model", "trained")
        .first()
    )
    return (row["model"], row["trained"]) if row else None


def model_as_of(spark: SparkSession, registry: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For every day in ``[first, last]``, the model a run anchored that day uses.

    An as-of join without a range join: each training date is expanded into
    the days it serves (the day after it up to the next training date) and the
    calendar is joined to that on equality.  The distinct training dates are
    one per training run, so ordering them in one window is cheap.
    """
    best = runs(registry).groupBy("trained").agg(F.min("model").alias("model"))
    following = Window.orderBy("trained")
    with_next = best.withColumn("next", F.lead("trained").over(following))
    start = F.greatest(F.date_add("trained", 1), F.lit(first))
    end = F.least(F.coalesce("next", F.lit(last)), F.lit(last))
    # Days from the day after training up to the next training day: on that
    # day the newer model is not yet eligible (strictly before).
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    served = with_next.select("model", "trained", F.explode(days).alias("day"))
    calendar = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )
    return calendar.join(served, "day", "left").select(
        "day", "model", F.col("trained").alias("training_date")
    )
