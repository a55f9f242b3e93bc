"""Classification metrics as grouped aggregations.

Scores and labels stay on the executors: confusion counts are four
``count_if`` in one aggregation, and the exact ROC AUC counts positives and
negatives per distinct score, then accumulates them with
:mod:`propensa.operators.ranking` instead of sorting a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.operators import ranking


def predicted_class(score: Column, threshold: float, inclusive: bool = True) -> Column:
    """1 when the score reaches the threshold (``>=``, or ``>`` when not
    inclusive), 0 below it, NULL for a NULL score."""
    hit = score >= F.lit(threshold) if inclusive else score > F.lit(threshold)
    return F.when(score.isNull(), F.lit(None)).when(hit, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def confusion_aggs(pred: Column, label: Column) -> list[Column]:
    return [
        F.count_if((pred == 0) & (label == 0)).cast("bigint").alias("tn"),
        F.count_if((pred == 1) & (label == 0)).cast("bigint").alias("fp"),
        F.count_if((pred == 0) & (label == 1)).cast("bigint").alias("fn"),
        F.count_if((pred == 1) & (label == 1)).cast("bigint").alias("tp"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def precision(tp: Column, fp: Column) -> Column:
    return _ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return _ratio(tp, tp + fn)


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return _ratio(2 * tp, 2 * tp + fp + fn)


def with_rates(df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 (0 when undefined) from tn/fp/fn/tp."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return df.withColumns(
        {"precision": precision(tp, fp), "recall": recall(tp, fn), "f1_score": f1(tp, fp, fn)}
    )


def confusion(
    df: DataFrame, groups: Sequence[str], score: str, label: str, threshold: float, inclusive: bool = True
) -> DataFrame:
    pred = predicted_class(F.col(score), threshold, inclusive)
    return df.groupBy(*groups).agg(*confusion_aggs(pred, F.col(label)))


def score_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per (groups, distinct score)."""
    return df.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("neg"),
    )


def roc_auc(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs
    ordered correctly, ties counting one half; NULL without both classes.

    AUC = sum over scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    """
    counts = ranking.running_below(score_counts(df, groups, score, label), groups, "score", ["neg"])
    credit = F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg").cast("double") / 2)
    agg = counts.groupBy(*groups).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(credit).alias("_credit"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *groups,
        "positives",
        "negatives",
        F.when(pairs > 0, F.col("_credit") / pairs).alias("roc_auc"),
    )


def roc_points(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """One ROC point per (group, distinct score s): tpr and fpr of the rule
    ``score >= s``; groups lacking a class are left out."""
    counts = ranking.running_below(score_counts(df, groups, score, label), groups, "score", ["pos", "neg"])
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (
        counts.join(totals.where((F.col("P") > 0) & (F.col("N") > 0)), list(groups))
        .select(
            *groups,
            "score",
            F.col("pos").alias("positives_at"),
            F.col("neg").alias("negatives_at"),
            ((F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"),
            ((F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"),
        )
    )


def sweep_thresholds(start: str = "0.00", stop: str = "1.00", step: str = "0.05") -> list[float]:
    """Thresholds as the doubles nearest the exact decimals (0.15, not 3 * 0.05)."""
    lo, hi, st = Decimal(start), Decimal(stop), Decimal(step)
    n = int((hi - lo) / st)
    return [float(lo + st * i) for i in range(n + 1)]


def threshold_sweep(
    df: DataFrame, groups: Sequence[str], score: str, label: str, thresholds: Sequence[float]
) -> DataFrame:
    """Confusion counts and rates for every threshold (class 1 when score >= t).

    Each row is reduced to the number of thresholds it reaches, so the data is
    counted once per group and threshold level (at most len+1 cells), never
    once per threshold.  The per-group cells are a bounded array from which
    each threshold's counts are read off.
    """
    level = sum((F.col(score) >= F.lit(t)).cast("int") for t in thresholds)
    cells = df.groupBy(*groups, level.alias("level")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    per_group = cells.groupBy(*groups).agg(F.collect_list(F.struct("level", "pos", "neg")).alias("cells"))
    grid = per_group.select(
        *groups, "cells", F.posexplode(F.array(*[F.lit(t) for t in thresholds])).alias("j", "threshold")
    )

    def total(field: str, reached: bool) -> Column:
        chosen = F.filter(
            "cells", (lambda c: c["level"] > F.col("j")) if reached else (lambda c: c["level"] <= F.col("j"))
        )
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda acc, c: acc + c[field])

    counts = grid.select(
        *groups,
        "threshold",
        total("neg", False).alias("tn"),
        total("neg", True).alias("fp"),
        total("pos", False).alias("fn"),
        total("pos", True).alias("tp"),
    )
    return with_rates(counts)


def binned_roc_auc(df: DataFrame, groups: Sequence[str], score: str, label: str, bins: int = 1000) -> DataFrame:
    """ROC AUC from ``bins`` equal-width score bins: pairs in the same bin
    count one half.  Work and memory are bounded by groups x bins."""
    binned = df.withColumn("_bin", ranking.bucket_of(F.col(score), bins).cast("double") / bins)
    return roc_auc(binned, groups, "_bin", label)
