"""Jobs that watch and choose models, on small rows made up for the tests."""

import pytest

from propensa import config
from propensa.operators import calibration, features, ranking
from propensa.plans import monitoring


def test_calibration_never_falls_and_is_flat_outside(spark):
    # Labels 0, 1, 0, 1 by rising score: the two in the middle are pooled at 1/2.
    pairs = spark.createDataFrame(
        [("m", 0.2, 0), ("m", 0.4, 1), ("m", 0.6, 0), ("m", 0.8, 1), ("m", None, 1)], "model string, proba double, label bigint"
    )
    rows = [("m", 0.1), ("m", 0.3), ("m", 0.5), ("m", 0.7), ("m", 0.9), ("m", None), ("other", 0.5)]
    scores = spark.createDataFrame(rows, "model string, proba double")
    got = {(r.model, r.proba): r.calibrated for r in calibration.calibrated(scores, pairs, "model", "proba", "label").collect()}
    expected = dict(zip(rows, (0.0, 0.25, 0.5, 0.75, 1.0, None, None), strict=True))
    assert got == pytest.approx(expected)
    none = calibration.calibrated(scores, pairs.limit(0), "model", "proba", "label").collect()
    assert len(none) == len(rows) and all(r.calibrated is None for r in none)


def feature_table(spark, pf, user_type):
    names = [c for c in config.FEATURE_COLUMNS if c not in ("query_date", "user_id")]
    rows = [tuple(p if n == "pf" else t if n == "user_type" else 0 for n in names) for p, t in zip(pf, user_type, strict=True)]
    return spark.createDataFrame(rows, ", ".join(f"{n} bigint" for n in names))


def test_input_drift(spark):
    train, batch = feature_table(spark, [0, 1, 2, 5], [1, 1, 1, 2]), feature_table(spark, [0, 0, 0, 9], [1, 1, 2, 3])
    got = {r.feature: tuple(r)[1:] for r in monitoring.input_drift(train, batch).collect()}
    assert len(got) == 17
    assert got["pf"] == (2.0, 2.25, 0.5)
    assert got["user_type_1"] == (0.75, 0.5, 0.25) and got["user_type_3"] == (0.0, 0.25, 0.25)
    assert got["inversor"] == (0.0, 0.0, 0.0)
    empty = {r.feature: tuple(r)[1:] for r in monitoring.input_drift(train, batch.limit(0)).collect()}
    assert len(empty) == 17 and empty["pf"] == (2.0, None, None)


def test_incomplete_rows_go(spark):
    rows = [("a", 1, "0"), ("b", None, "1"), ("", 2, "1"), ("NULL", 3, "1"), (None, 1, "0")]
    got = features.drop_incomplete(spark.createDataFrame(rows, "user_id string, n bigint, label string"))
    assert sorted(map(tuple, got.collect())) == [("", 2, 1), ("NULL", 3, 1), ("a", 1, 0)]


def test_scores_near_zero_spread_over_buckets(spark):
    scores = spark.createDataFrame([(i / 100_000,) for i in range(1000)], "p double")
    buckets = scores.select("p", ranking.bucket_of(ranking.spread(scores.p), 1024).alias("b")).orderBy("p").collect()
    found = [r.b for r in buckets]
    assert found == sorted(found) and len(set(found)) > 50
