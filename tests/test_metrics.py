"""Confusion counts, rates and exact AUC on a hand-worked score list."""

import math

import pytest
from pyspark.sql import functions as F

from propensa.operators import metrics
from propensa.plans import evaluation

SCORES = [(0.9, 1), (0.5, 1), (0.5, 0), (0.4, 1), (0.2, 0), (0.1, 0)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [("m", "2024-03-18", s, y) for s, y in SCORES],
        "model string, predicted_week string, predicted_value double, true_value bigint",
    )


def _one(df):
    return df.collect()[0].asDict()


@pytest.mark.parametrize(
    "threshold,strict,expected",
    [
        (0.5, False, (2, 1, 1, 2, 2 / 3, 2 / 3, 2 / 3)),
        (0.5, True, (3, 0, 2, 1, 1.0, 1 / 3, 1 / 2)),
        (0.95, False, (3, 0, 3, 0, 0.0, 0.0, 0.0)),
    ],
)
def test_summary(rows, threshold, strict, expected):
    t = math.nextafter(threshold, math.inf) if strict else threshold
    r = _one(evaluation.summarize(rows, t))
    got = (r["tn"], r["fp"], r["fn"], r["tp"], r["precision"], r["recall"], r["f1_score"])
    assert got == pytest.approx(expected)
    assert r["roc_auc"] == pytest.approx(5 / 6)


def test_auc_needs_both_classes(rows):
    r = _one(metrics.roc_auc(rows.where("true_value = 1"), ["model"], "predicted_value", "true_value"))
    assert r["roc_auc"] is None and r["positives"] == 3 and r["negatives"] == 0


def test_auc_does_not_depend_on_row_order(rows):
    a = _one(metrics.roc_auc(rows, ["model"], "predicted_value", "true_value"))
    b = _one(metrics.roc_auc(rows.repartition(5).orderBy(F.rand(3)), ["model"], "predicted_value", "true_value"))
    assert a["roc_auc"] == b["roc_auc"] == pytest.approx(5 / 6)


def test_roc_points_area_equals_auc(rows):
    pts = sorted(
        (r["fpr"], r["tpr"]) for r in metrics.roc_points(rows, ["model"], "predicted_value", "true_value").collect()
    )
    pts = [(0.0, 0.0)] + pts
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(5 / 6)
    assert pts[-1] == (1.0, 1.0)


def test_threshold_sweep_laws(rows):
    sweep = sorted(
        metrics.threshold_sweep(rows, ["model"], "predicted_value", "true_value", metrics.sweep_thresholds()).collect(),
        key=lambda r: r["threshold"],
    )
    assert len(sweep) == 21
    assert {r["tp"] + r["fn"] for r in sweep} == {3}
    assert all(a["tp"] >= b["tp"] and a["fp"] >= b["fp"] for a, b in zip(sweep, sweep[1:]))
    at_half = next(r for r in sweep if r["threshold"] == 0.5)
    assert (at_half["tn"], at_half["fp"], at_half["fn"], at_half["tp"]) == (2, 1, 1, 2)


def test_binned_auc_close_to_exact(rows):
    r = _one(metrics.binned_roc_auc(rows, ["model"], "predicted_value", "true_value", 1000))
    assert r["roc_auc"] == pytest.approx(5 / 6)
