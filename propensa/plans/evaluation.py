"""Weekly evaluation: stored scores made seven days before W against the
conversions observed in W-7..W-1, with confusion counts, rates and ROC AUC.

All metrics of a (model, week) group come from one table of positive and
negative counts per distinct score, so the scores are scanned and shuffled
once whatever the number of metrics.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa import config
from propensa.config import SAMPLE, as_date
from propensa.functions import dates
from propensa.operators import features as feat
from propensa.operators import metrics, ranking
from propensa.sources import sessions, store, tables

GROUP = ("model", "predicted_week")
EVALUATION_COLUMNS = (
    "model", "predicted_week", "f1_score", "precision", "recall", "roc_auc", "tn", "fp", "fn", "tp",
)


def due_week(week: dt.date) -> dt.date:
    return week - dt.timedelta(days=config.EVALUATION_LAG_DAYS)


def due(predictions: DataFrame, week: dt.date) -> DataFrame:
    """Stored rows whose predicted_week text is exactly the ISO text of W-7."""
    return predictions.where(F.col("predicted_week") == F.lit(due_week(week).isoformat())).select(
        "user_id", "proba", "model", "predicted_week"
    )


def outcomes_for(spark: SparkSession, tables_dir: str, week: dt.date) -> DataFrame:
    start, end = config.OUTCOME_WINDOW.bounds(week)
    return feat.outcomes(sessions.activity_facts(spark, tables_dir, start, end))


def pair(due_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Due scores next to the observed outcome; users without activity in
    the outcome window are left out.  Every stored row counts once."""
    return due_rows.join(outcomes, "user_id", "inner").select(
        "user_id",
        F.col("proba").alias("predicted_value"),
        F.col("label").alias("true_value"),
        "model",
        F.to_date("predicted_week").alias("predicted_week"),
    )


def summarize(rows: DataFrame, threshold: float = config.WEEKLY_THRESHOLD) -> DataFrame:
    """Evaluation metrics per (model, predicted_week) of scored pairs
    (``predicted_value``, ``true_value``); NULL scores are dropped."""
    scored = rows.where(F.col("predicted_value").isNotNull())
    counts = ranking.running_below(
        metrics.score_counts(scored, GROUP, "predicted_value", "true_value"), GROUP, "score", ["neg"]
    )
    reached = F.col("score") >= F.lit(threshold)
    credit = F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg").cast("double") / 2)
    agg = counts.groupBy(*GROUP).agg(
        F.sum("pos").cast("bigint").alias("P"),
        F.sum("neg").cast("bigint").alias("N"),
        F.sum(F.when(reached, F.col("pos")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(reached, F.col("neg")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(credit).alias("credit"),
    )
    pairs = F.col("P").cast("double") * F.col("N").cast("double")
    out = agg.withColumns(
        {
            "fn": F.col("P") - F.col("tp"),
            "tn": F.col("N") - F.col("fp"),
            "roc_auc": F.when(pairs > 0, F.col("credit") / pairs),
        }
    )
    return metrics.with_rates(out).select(*EVALUATION_COLUMNS)


# ---------------------------------------------------------------- jobs


def due_predictions(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Stored predictions made exactly seven days before ``week``."""
    return due(tables.predictions(spark, tables_dir), as_date(week))


def evaluation_rows(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Due predictions paired with the outcome of the following week."""
    week = as_date(week)
    return pair(due(tables.predictions(spark, tables_dir), week), outcomes_for(spark, tables_dir, week))


def threshold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every stored score at the weekly threshold (>= 0.5)."""
    return tables.predictions(spark, tables_dir).select(
        "user_id",
        "proba",
        "predicted_week",
        metrics.predicted_class(F.col("proba"), config.WEEKLY_THRESHOLD).alias("predicted_class"),
    )


def confusion_counts(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """tn, fp, fn, tp of the due predictions per model at threshold 0.5."""
    rows = evaluation_rows(spark, tables_dir, week).where(F.col("predicted_value").isNotNull())
    return metrics.confusion(rows, GROUP, "predicted_value", "true_value", config.WEEKLY_THRESHOLD)


def score_auc(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Exact ROC AUC of the due predictions per model."""
    rows = evaluation_rows(spark, tables_dir, week).where(F.col("predicted_value").isNotNull())
    return metrics.roc_auc(rows, GROUP, "predicted_value", "true_value")


def roc_curve(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Exact ROC points of the due predictions, one per distinct score."""
    rows = evaluation_rows(spark, tables_dir, week).where(F.col("predicted_value").isNotNull())
    return metrics.roc_points(rows, GROUP, "predicted_value", "true_value")


def threshold_sweep(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Confusion counts and rates at thresholds 0.00, 0.05, ..., 1.00."""
    rows = evaluation_rows(spark, tables_dir, week).where(F.col("predicted_value").isNotNull())
    out = metrics.threshold_sweep(rows, GROUP, "predicted_value", "true_value", metrics.sweep_thresholds())
    return out.select(*GROUP, "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1_score")


def approx_roc_auc(
    spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week, bins: int = 1000
) -> DataFrame:
    """ROC AUC of the due predictions from ``bins`` equal score bins (pairs in
    one bin count one half); the error is at most the share of pairs that
    share a bin."""
    rows = evaluation_rows(spark, tables_dir, week).where(F.col("predicted_value").isNotNull())
    return metrics.binned_roc_auc(rows, GROUP, "predicted_value", "true_value", bins).withColumn(
        "bins", F.lit(bins).cast("bigint")
    )


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of stored scores per model and week in ten equal bins."""
    p = F.col("proba")
    bin_ = F.when(p >= 1, F.lit(9)).otherwise(F.floor(p * 10)).cast("bigint")
    return (
        tables.predictions(spark, tables_dir)
        .where(p.isNotNull())
        .groupBy("model", "predicted_week", bin_.alias("bin"))
        .agg(F.count("*").cast("bigint").alias("users"), F.avg("proba").alias("mean_proba"))
    )


def evaluate(spark: SparkSession, tables_dir: str, predictions: DataFrame, week: dt.date) -> DataFrame:
    """Metrics of the scores due at ``week`` in ``predictions``."""
    return summarize(pair(due(predictions, week), outcomes_for(spark, tables_dir, week)))


def evaluate_week(
    spark: SparkSession,
    tables_dir: str,
    week: dt.date | str = SAMPLE.week,
    target: store.Store | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Weekly evaluation of the stored scores, appended to the evaluation log.

    The scores are those from before ``week`` was scored, so an evaluation can
    be repeated later.  Each run's rows carry the evaluated week and a run id;
    the job returns this run's rows read back from the log, exactly as stored.
    A retry with the same ``run_id`` logs nothing more.
    """
    week = as_date(week)
    target = target or store.run_store(spark, tables_dir, "evaluate_week")
    run_id = run_id or uuid.uuid4().hex
    rows = evaluate(spark, tables_dir, target.predictions(spark, before=week), week).withColumns(
        {"evaluated_week": F.lit(week), "run_id": F.lit(run_id), "logged_at": F.current_timestamp()}
    )
    target.append_evaluations(rows, run_id)
    return target.evaluations(spark, run_id).select(*EVALUATION_COLUMNS)


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and scored week but the first: how much the probability changed
    since the user's scored week before.  The latest run of a week counts."""
    latest = (
        spark.read.parquet(tables.table_path(tables_dir, "score_history"))
        .groupBy("user_id", "predicted_week")
        .agg(F.max(F.struct("scored_at", "proba", "model")).alias("run"))
        .select("user_id", "predicted_week", "run.proba", "run.model")
    )
    # A user has one row for each weekly run, so these windows stay small.
    weeks = Window.partitionBy("user_id").orderBy("predicted_week")
    before = {f"previous_{name}": F.lag(column).over(weeks) for name, column in (("week", "predicted_week"), ("proba", "proba"), ("model", "model"))}
    return latest.withColumns(before).where("previous_week is not null").select(
        "user_id", "predicted_week", "previous_week", "proba", "previous_proba",
        (F.col("proba") - F.col("previous_proba")).alias("change"), "model", "previous_model",
    )


def evaluation_log(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week, target: store.Store | None = None) -> DataFrame:
    """Evaluate ``week`` and return the whole evaluation log, one row per model
    and predicted week.

    This run's rows win; otherwise the row logged last does, be it from the
    ``model_evaluation`` table or from an earlier run.  Logged values are never worked out
    again, as the scores behind them have been replaced."""
    target = target or store.run_store(spark, tables_dir, "evaluation_log")
    run_id = uuid.uuid4().hex
    evaluate_week(spark, tables_dir, week, target, run_id)
    metrics = ["f1_score", "precision", "recall", "roc_auc", "tn", "fp", "fn", "tp"]
    earlier = spark.read.parquet(tables.table_path(tables_dir, "model_evaluation")).select(
        F.lit(0).alias("own"), F.col("logged_at").cast("timestamp").alias("logged_at"), F.col("file_name_in_bucket").alias("model"),
        "predicted_week", *(F.col("roc_acu").alias(m) if m == "roc_auc" else F.col(m) for m in metrics),
    )
    own = target.evaluations(spark)
    logged = earlier.unionByName(
        own.select((F.col("run_id") == run_id).cast("int").alias("own"), "logged_at", "model", F.col("predicted_week").cast("date").alias("predicted_week"), *metrics)
    )
    return (
        logged.groupBy("model", "predicted_week")
        .agg(F.max(F.struct("own", "logged_at", *metrics)).alias("row"))
        .select(F.date_add("predicted_week", 7).alias("week"), "model", "predicted_week", *(F.col(f"row.{m}").alias(m) for m in metrics))
    )


def outcomes_after(spark: SparkSession, tables_dir: str, starts: list[dt.date]) -> DataFrame:
    """(week_start, user_id, label) for the seven days from each of ``starts``,
    in one pass over the sessions.

    The starts are few (one per scoring run); each session fact is tagged with
    those whose week covers its day."""
    if not starts:
        return spark.createDataFrame([], "week_start date, user_id string, label bigint")
    facts = sessions.activity_facts(spark, tables_dir, min(starts), max(starts) + dt.timedelta(days=6))
    covering = F.filter(
        F.array(*[F.lit(s) for s in starts]),
        lambda s: (F.col("date") >= s) & (F.col("date") <= F.date_add(s, 6)),
    )
    return feat.outcomes(facts.withColumn("week_start", F.explode(covering)), keys=["week_start"])


def scored_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored score with an ISO predicted_week next to the outcome of the
    week that followed it."""
    preds = tables.predictions(spark, tables_dir).withColumn(
        "week_start", dates.strict_iso_date(F.col("predicted_week"))
    ).where(F.col("week_start").isNotNull())
    starts = sorted(r["week_start"] for r in preds.select("week_start").distinct().collect())
    return preds.join(outcomes_after(spark, tables_dir, starts), ["week_start", "user_id"], "inner").select(
        "user_id",
        F.col("proba").alias("predicted_value"),
        F.col("label").alias("true_value"),
        "model",
        F.col("week_start").alias("predicted_week"),
    )


def evaluate_all_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate every ISO predicted_week still stored against its following week."""
    return summarize(scored_weeks(spark, tables_dir))


# DuckDB formulations of the sample-run evaluation (W = 2024-06-30), kept as
# independent checks.
_EVALUATION_INPUT_SQL = """
outcomes AS (
    SELECT user_id,
        CAST(max(CASE WHEN category = 'OP :: Constituir plazo fijo' AND action = 'Success' THEN 1 ELSE 0 END) AS BIGINT) AS label
    FROM hit_rows
    WHERE user_id IS NOT NULL AND day BETWEEN DATE '2024-06-23' AND DATE '2024-06-29'
    GROUP BY user_id
),
evaluation AS (
    SELECT p.user_id, p.proba AS predicted_value, o.label AS true_value, p.model,
        CAST(p.predicted_week AS DATE) AS predicted_week
    FROM predictions p JOIN outcomes o USING (user_id)
    WHERE p.predicted_week = '2024-06-23'
),"""

_EVALUATION_METRICS_SQL = """
scored AS (SELECT * FROM evaluation WHERE predicted_value IS NOT NULL),
counts AS (
    SELECT model, predicted_week,
        CAST(count_if(predicted_value < 0.5 AND true_value = 0) AS BIGINT) AS tn,
        CAST(count_if(predicted_value >= 0.5 AND true_value = 0) AS BIGINT) AS fp,
        CAST(count_if(predicted_value < 0.5 AND true_value = 1) AS BIGINT) AS fn,
        CAST(count_if(predicted_value >= 0.5 AND true_value = 1) AS BIGINT) AS tp
    FROM scored GROUP BY model, predicted_week
),
ranked AS (
    SELECT model, predicted_week, true_value,
        rank() OVER (PARTITION BY model, predicted_week ORDER BY predicted_value)
            + (count(*) OVER (PARTITION BY model, predicted_week, predicted_value) - 1) / 2.0 AS mid_rank
    FROM scored
),
auc AS (
    SELECT model, predicted_week,
        CAST(sum(CASE WHEN true_value = 1 THEN mid_rank ELSE 0 END)
             - count_if(true_value = 1) * (count_if(true_value = 1) + 1) / 2.0 AS DOUBLE) AS credit
    FROM ranked GROUP BY model, predicted_week
),
class_counts AS (
    SELECT model, predicted_week, CAST(count_if(true_value = 1) AS BIGINT) AS positives,
        CAST(count_if(true_value = 0) AS BIGINT) AS negatives
    FROM scored GROUP BY model, predicted_week
)"""

_EVALUATION_ROWS_SQL = _EVALUATION_INPUT_SQL + _EVALUATION_METRICS_SQL

_EVALUATION_SUMMARY_SQL = """
SELECT k.model, k.predicted_week,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_score,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE 1.0 * tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE 1.0 * tp / (tp + fn) END AS recall,
    CASE WHEN c.positives > 0 AND c.negatives > 0
         THEN coalesce(a.credit, 0) / (c.positives * c.negatives) END AS roc_auc,
    tn, fp, fn, tp
FROM counts k JOIN class_counts c USING (model, predicted_week)
LEFT JOIN auc a USING (model, predicted_week)"""

EVALUATION_ROWS_SQL = (
    "WITH " + sessions.CLEAN_SESSIONS_SQL + "," + _EVALUATION_ROWS_SQL + "\nSELECT * FROM evaluation"
)

CONFUSION_COUNTS_SQL = (
    "WITH " + sessions.CLEAN_SESSIONS_SQL + "," + _EVALUATION_ROWS_SQL + "\nSELECT * FROM counts"
)

SCORE_AUC_SQL = (
    "WITH " + sessions.CLEAN_SESSIONS_SQL + "," + _EVALUATION_ROWS_SQL + """
SELECT c.model, c.predicted_week, c.positives, c.negatives,
    CASE WHEN c.positives > 0 AND c.negatives > 0
         THEN coalesce(a.credit, 0) / (c.positives * c.negatives) END AS roc_auc
FROM class_counts c LEFT JOIN auc a USING (model, predicted_week)"""
)

EVALUATE_WEEK_SQL = (
    "WITH " + sessions.CLEAN_SESSIONS_SQL + "," + _EVALUATION_ROWS_SQL + _EVALUATION_SUMMARY_SQL
)

EVALUATE_ALL_WEEKS_SQL = (
    "WITH " + sessions.CLEAN_SESSIONS_SQL + """,
stored AS (
    SELECT *, CAST(try_strptime(predicted_week, '%Y-%m-%d') AS DATE) AS week_start
    FROM predictions WHERE regexp_full_match(predicted_week, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
weeks AS (SELECT DISTINCT week_start FROM stored WHERE week_start IS NOT NULL),
outcomes AS (
    SELECT w.week_start, h.user_id,
        CAST(max(CASE WHEN h.category = 'OP :: Constituir plazo fijo' AND h.action = 'Success' THEN 1 ELSE 0 END) AS BIGINT) AS label
    FROM hit_rows h JOIN weeks w ON h.day BETWEEN w.week_start AND w.week_start + 6
    WHERE h.user_id IS NOT NULL
    GROUP BY ALL
),
evaluation AS (
    SELECT p.user_id, p.proba AS predicted_value, o.label AS true_value, p.model, p.week_start AS predicted_week
    FROM stored p JOIN outcomes o ON p.week_start = o.week_start AND p.user_id = o.user_id
),""" + _EVALUATION_METRICS_SQL + _EVALUATION_SUMMARY_SQL
)

DUE_PREDICTIONS_SQL = "SELECT user_id, proba, model, predicted_week FROM predictions WHERE predicted_week = '2024-06-23'"

THRESHOLD_SCORES_SQL = """
SELECT user_id, proba, predicted_week,
    CAST(CASE WHEN proba IS NULL THEN NULL WHEN proba >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS predicted_class
FROM predictions"""

SCORE_DISTRIBUTION_SQL = """
SELECT model, predicted_week, CAST(CASE WHEN proba >= 1 THEN 9 ELSE floor(proba * 10) END AS BIGINT) AS bin,
    CAST(count(*) AS BIGINT) AS users, avg(proba) AS mean_proba
FROM predictions WHERE proba IS NOT NULL GROUP BY ALL"""

THRESHOLD_SWEEP_SQL = (
    "WITH " + sessions.CLEAN_SESSIONS_SQL + "," + _EVALUATION_ROWS_SQL + """,
grid AS (
    SELECT model, predicted_week, threshold,
        CAST(count_if(predicted_value < threshold AND true_value = 0) AS BIGINT) AS tn,
        CAST(count_if(predicted_value >= threshold AND true_value = 0) AS BIGINT) AS fp,
        CAST(count_if(predicted_value < threshold AND true_value = 1) AS BIGINT) AS fn,
        CAST(count_if(predicted_value >= threshold AND true_value = 1) AS BIGINT) AS tp
    FROM (
        SELECT *, unnest([0.00, 0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50,
                          0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95, 1.00]::DOUBLE[]) AS threshold
        FROM scored
    )
    GROUP BY ALL
)
SELECT model, predicted_week, threshold, tn, fp, fn, tp,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE 1.0 * tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE 1.0 * tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_score
FROM grid"""
)

ROC_CURVE_SQL = (
    "WITH " + sessions.CLEAN_SESSIONS_SQL + "," + _EVALUATION_ROWS_SQL + """,
per_score AS (
    SELECT model, predicted_week, predicted_value AS score,
        CAST(count_if(true_value = 1) AS BIGINT) AS positives_at, CAST(count_if(true_value = 0) AS BIGINT) AS negatives_at
    FROM scored GROUP BY ALL
)
SELECT p.model, p.predicted_week, p.score, p.positives_at, p.negatives_at,
    sum(p.positives_at) OVER w / c.positives AS tpr,
    sum(p.negatives_at) OVER w / c.negatives AS fpr
FROM per_score p JOIN class_counts c USING (model, predicted_week)
WHERE c.positives > 0 AND c.negatives > 0
WINDOW w AS (PARTITION BY p.model, p.predicted_week ORDER BY p.score DESC ROWS UNBOUNDED PRECEDING)"""
)


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered holdout quality of each model next to the quality its
    stored scores reached in later weeks.

    One row per (model, predicted_week) of ``evaluate_all_weeks`` whose model
    is registered: the registry's ROC AUC (averaged over repeated runs of
    the name), the observed weekly ROC AUC and their gap.  A growing
    negative gap flags a model that no longer ranks users as it did when
    trained.
    """
    registered = (
        tables.registry(spark, tables_dir)
        .groupBy(F.col("file_name_in_bucket").alias("model"))
        .agg(
            F.max(dates.strict_iso_date(F.col("training_date"))).alias("training_date"),
            F.count("*").cast("bigint").alias("registered_runs"),
            F.avg("roc_acu").alias("registered_roc_auc"),
        )
    )
    weekly = evaluate_all_weeks(spark, tables_dir).select(
        "model", "predicted_week", F.col("roc_auc").alias("observed_roc_auc")
    )
    return weekly.join(registered, "model").select(
        "model",
        "predicted_week",
        "training_date",
        "registered_runs",
        "registered_roc_auc",
        "observed_roc_auc",
        (F.col("observed_roc_auc") - F.col("registered_roc_auc")).alias("auc_gap"),
    )


MODEL_DRIFT_SQL = (
    "WITH weekly AS (\n" + EVALUATE_ALL_WEEKS_SQL + """
),
registered AS (
    SELECT file_name_in_bucket AS model, max(CAST(training_date AS DATE)) AS training_date,
        CAST(count(*) AS BIGINT) AS registered_runs, avg(roc_acu) AS registered_roc_auc
    FROM model_registry GROUP BY file_name_in_bucket
)
SELECT w.model, w.predicted_week, r.training_date, r.registered_runs, r.registered_roc_auc,
    w.roc_auc AS observed_roc_auc, w.roc_auc - r.registered_roc_auc AS auc_gap
FROM weekly w JOIN registered r USING (model)"""
)
