"""Laws of the composed jobs on the shared tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propensa.plans import approx, cycles, evaluation, features, ingest, training
from propensa.sources import store


def test_sketches_within_five_percent(spark, sf001):
    clean = ingest.session_dimensions(spark, sf001)
    exact = {r["date"]: r["n"] for r in clean.groupBy("date").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in approx.approx_daily_users(spark, sf001).collect():
        assert abs(r["users_estimate"] - exact[r["date"]]) <= 0.05 * exact[r["date"]]
    hits = ingest.explode_hits(spark, sf001).where(F.col("user_id").isNotNull())
    exact_sections = {r["user_id"]: r["n"] for r in hits.groupBy("user_id").agg(F.count_distinct("section").alias("n")).collect()}
    for r in approx.approx_distinct_sections(spark, sf001).collect():
        assert abs(r["sections_estimate"] - exact_sections[r["user_id"]]) <= 0.05 * exact_sections[r["user_id"]]


def test_quantiles_are_ordered_and_present(spark, sf001):
    rows = approx.approx_proba_quantiles(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["model"], r["predicted_week"]), []).append((r["q"], r["value"]))
    for values in groups.values():
        ordered = [v for _, v in sorted(values)]
        assert ordered == sorted(ordered) and len(ordered) == 9


def test_holdout_counts_match_the_split(spark, sf001, scratch):
    target = store.Store(root=scratch, seed_dir=sf001, train_missing=True)
    metrics = training.holdout_metrics(spark, sf001, target=target).collect()[0]
    split = training.stratified_split(spark, sf001).where("split = 'test'")
    counts = {r["label"]: r["n"] for r in split.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert metrics["tn"] + metrics["fp"] == counts[0]
    assert metrics["fn"] + metrics["tp"] == counts[1]


def test_evaluation_log_appends(spark, sf001, scratch):
    target = store.Store(root=scratch, seed_dir=sf001)
    first = sorted(evaluation.evaluate_week(spark, sf001, target=target).collect())
    second = sorted(evaluation.evaluate_week(spark, sf001, target=target).collect())
    assert first == second
    assert spark.read.parquet(target.evaluations_path).count() == 2 * len(first)


def test_later_log_rows_win_but_for_this_run(spark, sf001, scratch):
    from propensa.sources import tables

    for name in ("ga_sessions", "predictions", "model_registry"):
        spark.read.parquet(tables.table_path(sf001, name)).write.parquet(f"{scratch}/{name}.parquet")
    target = store.Store(root=f"{scratch}/store", seed_dir=scratch)
    run = evaluation.evaluate_week(spark, scratch, dt.date(2024, 6, 23), target).first()
    now = evaluation.evaluate_week(spark, scratch, target=target).first()
    later = dt.datetime.now() + dt.timedelta(days=2)
    rows = [(r["model"], r["predicted_week"], later, 0.9, 0.9, 0.9, None, 1, 2, 3, 4) for r in (run, now)]
    schema = ("file_name_in_bucket string, predicted_week date, logged_at timestamp_ntz, f1_score double, precision double, "
              "recall double, roc_acu double, tn bigint, fp bigint, fn bigint, tp bigint")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/model_evaluation.parquet")
    got = {(r["model"], r["predicted_week"]): r["f1_score"] for r in evaluation.evaluation_log(spark, scratch, target=target).collect()}
    assert got[run["model"], run["predicted_week"]] == 0.9
    assert got[now["model"], now["predicted_week"]] == now["f1_score"]


def test_replay_resumes(spark, sf001, scratch):
    weeks = cycles.REPLAY_WEEKS
    resumed = store.Store(root=f"{scratch}/resumed", seed_dir=sf001)
    cycles.replay_weekly_cycles(spark, sf001, weeks[:2], target=resumed)
    assert cycles.completed_cycles(spark, resumed, weeks) == list(weeks[:2])
    got = sorted(cycles.replay_weekly_cycles(spark, sf001, weeks, target=resumed).collect())
    fresh = sorted(cycles.replay_weekly_cycles(spark, sf001, weeks, target=store.Store(root=f"{scratch}/fresh", seed_dir=sf001)).collect())
    assert got == fresh and len(got) >= 4
    assert cycles.completed_cycles(spark, resumed, weeks) == list(weeks)


def test_weekly_rate_matches_weekly_outcomes(spark, sf001):
    week = dt.date(2024, 6, 30)
    rate = [r for r in features.weekly_conversion_rate(spark, sf001).collect() if r["week"] == week][0]
    outcomes = features.weekly_outcomes(spark, sf001, week)
    assert rate["active"] == outcomes.count()
    assert rate["converters"] == outcomes.where("label = 1").count()
    assert rate["rate"] == pytest.approx(rate["converters"] / rate["active"])


def test_scoring_without_an_eligible_model_fails_clearly(spark, sf001, scratch):
    target = store.Store(root=scratch, seed_dir=sf001)
    with pytest.raises(LookupError, match="no registered model"):
        training.score_users(spark, sf001, week=dt.date(2023, 12, 4), target=target)
    assert target.snapshots(spark) == []


def test_resolve_run_dates(spark, scratch):
    from propensa.plans import registry
    from propensa.sources import tables
    from tests import builders

    at = dt.datetime(2024, 6, 17, 12, 0)
    # Made-up invocations covering each argument shape.
    calls = [
        (1, "modelTraining", at, ""),
        (2, "predictions", at, None),
        (3, "predictions", at, "week=2024-06-09"),
        (4, "predictions", at, "week=2024-6-9"),
        (5, "predictions", at, "week="),
        (6, "modelEvaluation", at, "week=2024-06-16&week=2024-06-23"),
        (7, "predictions", at, "foo=bar"),
        (8, "modelTraining", at, "trigger_date=2024-02-30"),
    ]
    builders.write_table(spark, scratch, "function_calls", calls, tables.FUNCTION_CALLS)
    got = {r["call_id"]: r for r in registry.resolve_run_dates(spark, scratch).collect()}
    d = dt.date
    assert (got[1]["valid"], got[1]["anchor"], got[1]["feature_start"], got[1]["target_end"]) == (True, d(2024, 6, 17), d(2024, 4, 10), d(2024, 6, 16))
    assert (got[2]["anchor"], got[2]["feature_end"], got[2]["target_start"]) == (d(2024, 6, 16), d(2024, 6, 15), None)
    assert got[3]["anchor"] == d(2024, 6, 9) and got[3]["feature_start"] == d(2024, 4, 10)
    assert [got[i]["valid"] for i in (4, 5, 8)] == [False, False, False]
    assert got[4]["anchor"] is None and got[4]["feature_start"] is None
    assert (got[6]["anchor"], got[6]["target_start"], got[6]["feature_start"]) == (d(2024, 6, 16), d(2024, 6, 9), None)
    assert got[7]["valid"] and got[7]["anchor"] == d(2024, 6, 16)


def test_section_reach_and_quantile_ranks(spark, sf001):
    from propensa.sources import tables

    hits = ingest.explode_hits(spark, sf001).where(F.col("user_id").isNotNull() & F.col("section").isNotNull())
    exact = {r["section"]: r["n"] for r in hits.groupBy("section").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in approx.approx_section_reach(spark, sf001).collect():
        assert abs(r["users_estimate"] - exact[r["section"]]) <= 0.05 * exact[r["section"]]
    scores = {}
    for r in tables.predictions(spark, sf001).where(F.col("proba").isNotNull()).collect():
        scores.setdefault((r["model"], r["predicted_week"]), []).append(r["proba"])
    for r in approx.approx_proba_quantiles(spark, sf001).collect():
        values = scores[(r["model"], r["predicted_week"])]
        n = len(values)
        below = sum(v < r["value"] for v in values)
        at_or_below = sum(v <= r["value"] for v in values)
        assert r["value"] in values
        assert below - 0.01 * n <= r["q"] * n <= at_or_below + 0.01 * n


def test_weekly_cycle_evaluates_before_scoring(spark, sf001, scratch):
    target = store.Store(root=scratch, seed_dir=sf001, train_missing=True)
    before = sorted(evaluation.evaluate(spark, sf001, target.predictions(spark), dt.date(2024, 6, 30)).collect())
    logged = sorted(cycles.weekly_cycle(spark, sf001, target=target).collect())
    assert logged == before
    assert target.snapshots(spark) == [1]
    # The scores of the week are stored now, but don't stand in the way of a repetition.
    assert sorted(evaluation.evaluate_week(spark, sf001, target=target).collect()) == before
    table = target.predictions(spark)
    assert table.where("predicted_week = '2024-06-30'").count() == features.scoring_features(spark, sf001).count()
    assert table.groupBy("user_id").count().where("count > 1").count() == 0


def test_backfill_reports_every_anchor(spark, scratch):
    """February has ten labelled users, but one converter only; March has nobody."""
    from tests import builders

    rows = []
    for n in range(10):
        rows.append(builders.session(2 * n, "2024-01-10", f"u{n}", "MASIVO", "no", None, ["V/home"]))
        rows.append(builders.session(2 * n + 1, "2024-02-01", f"u{n}", "MASIVO", "no", None, ["C/home" if n < 1 else "V/home"]))
    builders.write_sessions(spark, scratch, rows)
    got = training.retrain_backfill(
        spark, scratch, dt.date(2024, 2, 1), dt.date(2024, 3, 31), target=store.Store(root=f"{scratch}/store")
    ).collect()
    assert [(r["training_date"], r["status"]) for r in got] == [
        (dt.date(2024, 2, 5), "too few rows"), (dt.date(2024, 3, 4), "too few rows"),
    ]


def test_score_drift(spark, scratch):
    week, at = dt.date(2024, 4, 7), dt.datetime(2024, 4, 8)
    day = dt.timedelta(days=1)
    rows = [
        ("a", week, at, 0.2, "m1"), ("a", week, at, 0.2, "m1"),  # written twice
        ("a", week, at + day, 0.3, "m1"),  # scored again
        ("a", week + 14 * day, at, 0.75, "m2"),
        ("a", week + 21 * day, at, None, "m2"),
        ("b", week, at, 0.5, "m1"),
    ]
    schema = "user_id string, predicted_week date, scored_at timestamp_ntz, proba double, model string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/score_history.parquet")
    got = sorted(tuple(r) for r in evaluation.score_drift(spark, scratch).collect())
    assert got == [
        ("a", week + 14 * day, week, 0.75, 0.3, 0.45, "m2", "m1"),
        ("a", week + 21 * day, week + 14 * day, None, 0.75, None, "m2", "m2"),
    ]
