"""Calibrating scores by isotonic regression, one curve for each group."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.operators import lineage


def calibrated(scores: DataFrame, pairs: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """``scores`` with ``calibrated``: the value at ``score`` of the curve that
    never falls and lies closest (least squares) to the labels of the group's
    ``pairs``.  It is linear between neighbouring scores of the pairs and flat
    beyond them; NULL without a score or without pairs in the group.

    The groups are models, of which each training run adds one, so a fit for
    each is affordable.  MLlib pools neighbours inside every partition before
    what is left of the curve meets on the driver."""
    points = lineage.cut(
        pairs.where(F.col(score).isNotNull())
        .groupBy(group, score)
        .agg(F.avg(F.col(label).cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
    )
    scores = lineage.cut(scores)
    groups = sorted(r[0] for r in points.select(group).distinct().collect())
    curve = IsotonicRegression(featuresCol=score, labelCol="label", weightCol="weight", predictionCol="calibrated")
    known = F.col(group).isin(groups) & F.col(score).isNotNull()
    parts = [scores.where(~F.coalesce(known, F.lit(False))).withColumn("calibrated", F.lit(None).cast("double"))]
    for g in groups:
        model = curve.fit(points.where(F.col(group) == g))
        parts.append(model.transform(scores.where((F.col(group) == g) & F.col(score).isNotNull())))
    return reduce(DataFrame.unionByName, parts)
