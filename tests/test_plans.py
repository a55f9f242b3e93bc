"""Physical-plan checks: filters reach the scan, nested reads stay narrow,
and no Python UDF runs in the jobs."""

from propensa.plans import evaluation, features, ingest, predictions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(features.scoring_features(spark, sf001))
    assert "GreaterThanOrEqual(date,20240501)" in plan and "LessThanOrEqual(date,20240629)" in plan
    for wide_field in ("pagePath", "fullVisitorId", "eventLabel", "totals", "device"):
        assert wide_field not in plan


def test_no_python_udfs(spark, sf001):
    for df in (
        features.training_set(spark, sf001),
        ingest.explode_hits(spark, sf001),
        evaluation.evaluate_all_weeks(spark, sf001),
        predictions.lookup_probability(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_one_scan_per_training_set(spark, sf001):
    plan = _plan(features.training_set(spark, sf001))
    assert plan.count("FileScan parquet") == 1
