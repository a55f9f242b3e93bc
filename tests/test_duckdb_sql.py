"""Every job with a SQL statement of its result is compared with DuckDB on
the shared tables and on the small copy with nulls, repeats and odd keys."""

import pytest

from propensa.plans import evaluation, features, history, ingest, monitoring, predictions, registry
from propensa.streaming import activity, lookups
from tests import oracle

CASES = [
    (ingest, "scan_sessions"),
    (ingest, "dedupe_sessions"),
    (ingest, "session_quality_report"),
    (ingest, "quarantine_sessions"),
    (ingest, "explode_hits"),
    (ingest, "session_dimensions"),
    (ingest, "portfolio_features"),
    (ingest, "event_funnel"),
    (features, "weekly_outcomes"),
    (features, "weekly_conversion_rate"),
    (evaluation, "due_predictions"),
    (evaluation, "evaluation_rows"),
    (evaluation, "threshold_scores"),
    (evaluation, "confusion_counts"),
    (evaluation, "score_auc"),
    (evaluation, "roc_curve"),
    (evaluation, "threshold_sweep"),
    (evaluation, "score_distribution"),
    (evaluation, "evaluate_week"),
    (evaluation, "evaluate_all_weeks"),
    (evaluation, "model_drift"),
    (monitoring, "late_outcome_changes"),
    (history, "audit_lookups"),
    (predictions, "latest_predictions"),
    (predictions, "top_scored_users"),
    (predictions, "lookup_probability"),
    (predictions, "lookup_summary"),
    (predictions, "model_usage"),
    (registry, "model_as_of"),
    (registry, "training_report"),
    (registry, "resolve_run_dates"),
    (activity, "stream_daily_activity"),
    (activity, "stream_user_activity"),
    (activity, "stream_weekly_outcomes"),
    (lookups, "stream_lookup_probability"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, tables, module, name):
    tables_dir = request.getfixturevalue(tables)
    df = getattr(module, name)(spark, tables_dir)
    oracle.assert_same(df, tables_dir, getattr(module, name.upper() + "_SQL"))
