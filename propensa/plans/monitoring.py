"""Watching models in use: drifting inputs, late outcomes, overstated scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa import config
from propensa.config import SAMPLE, as_date
from propensa.operators import calibration
from propensa.plans import evaluation, features, predictions, registry
from propensa.sources import sessions, tables


def _model_inputs(rows: DataFrame, side: str) -> DataFrame:
    """(feature, value, side) for each model input of each row, unscaled."""
    codes = [code for _, code in config.USER_TYPE_CODES] + [config.USER_TYPE_OTHER]
    inputs = {name: F.col(name) for name in (*config.SCALED_FEATURES, *config.PASSTHROUGH_FEATURES)}
    inputs |= {f"user_type_{c}": (F.col("user_type") == c).cast("bigint") for c in codes}
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in inputs.items()))
    return rows.select(F.inline(pairs), F.lit(side).alias("side"))


def input_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per model input, its mean in both feature tables and the greatest
    distance between its two cumulative distributions."""
    counts = (
        _model_inputs(training, "train").union(_model_inputs(scoring, "scoring"))
        .groupBy("feature", "value")
        .agg(F.count_if(F.col("side") == "train").alias("t"), F.count_if(F.col("side") == "scoring").alias("s"))
    )
    # One row for each different value, and values are small counts or flags.
    all_ = Window.partitionBy("feature")
    below = all_.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = counts.withColumns({"all_t": F.sum("t").over(all_), "all_s": F.sum("s").over(all_)}).withColumn(
        "gap", F.abs(F.try_divide(F.sum("t").over(below), F.col("all_t")) - F.try_divide(F.sum("s").over(below), F.col("all_s")))
    )
    found = shares.groupBy("feature").agg(
        F.try_divide(F.sum(F.col("value") * F.col("t")), F.sum("t")).alias("train_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("s")), F.sum("s")).alias("scoring_mean"),
        F.max("gap").alias("distance"),
    )
    none = training.sparkSession.range(1).select(*(F.lit(0).alias(c) for c in training.columns))
    names = _model_inputs(none, "").select("feature")
    return names.join(found, "feature", "left")


def feature_drift(
    spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week, training_date: dt.date | str = SAMPLE.model_date
) -> DataFrame:
    """Compare the inputs that the model of ``training_date`` learned from with
    those it scores at ``week``."""
    return input_drift(
        features.training_set(spark, tables_dir, training_date), features.scoring_features(spark, tables_dir, week)
    )


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's current score with the conversion probability that users
    with such scores of the same model turned out to have.

    Training balances the classes, so raw scores overstate."""
    pairs = evaluation.scored_weeks(spark, tables_dir).withColumnsRenamed({"predicted_value": "proba", "true_value": "label"})
    current = predictions.latest_predictions(spark, tables_dir).select("user_id", "model", "predicted_week", "proba")
    return calibration.calibrated(current, pairs, "model", "proba", "label")


def late_outcome_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation run, the outcomes it could know when it was called next
    to those known now that late and corrected sessions are in."""
    anchors = registry.resolve_run_dates(spark, tables_dir).where("function = 'modelEvaluation' and valid")
    calls = tables.function_calls(spark, tables_dir).select("call_id", "called_at").join(
        anchors.select("call_id", F.col("anchor").alias("week"), "target_start", "target_end"), "call_id"
    )
    span = calls.agg(F.min("target_start"), F.max("target_end")).first()
    copy = ["exportedAt", "rejected", "user_id", "n_hits", "conversions"]
    delivered = sessions.raw(spark, tables_dir, span[0], span[1]).select(
        "session_id",
        "day",
        F.struct(
            "exportedAt",
            sessions.rejected().alias("rejected"),
            sessions.user_id().alias("user_id"),
            sessions.n_hits().alias("n_hits"),
            sessions.successes(config.CONVERSION_CATEGORY).alias("conversions"),
        ).alias("copy"),
    )
    days = calls.select("call_id", "called_at", F.explode(F.sequence("target_start", "target_end")).alias("day"))
    latest = (
        delivered.join(days, "day")
        .groupBy("call_id", "session_id")
        .agg(F.max(F.when(F.col("copy.exportedAt") <= F.col("called_at"), F.col("copy"))).alias("known"), F.max("copy").alias("final"))
    )
    views = F.array(*(F.struct(F.lit(v).alias("view"), *(F.col(v)[c].alias(c) for c in copy)) for v in ("known", "final")))
    converted = F.col("conversions") > 0
    users = (
        latest.select("call_id", F.inline(views))
        .where("not rejected and user_id is not null and n_hits > 0")
        .groupBy("call_id", "user_id")
        .agg(
            F.max(F.when(F.col("view") == "known", converted)).alias("known"),
            F.max(F.when(F.col("view") == "final", converted)).alias("final"),
        )
    )
    numbers = users.groupBy("call_id").agg(
        F.count("known").alias("active_known"),
        F.count("final").alias("active_final"),
        F.count_if("known").alias("converters_known"),
        F.count_if("final").alias("converters_final"),
        F.count_if(~F.col("known").eqNullSafe(F.col("final"))).alias("changed_users"),
    )
    return calls.select("call_id", "week").join(numbers, "call_id", "left").fillna(0, numbers.columns[1:])


# DuckDB formulation of the job above.
LATE_OUTCOME_CHANGES_SQL = """
WITH calls AS (
    SELECT call_id, called_at, CASE WHEN args LIKE '%week=%' THEN CAST(regexp_extract(args, '(?:^|&)week=([^&]*)', 1) AS DATE)
        ELSE CAST(called_at AS DATE) - 1 END AS week
    FROM function_calls
    WHERE function = 'modelEvaluation'
      AND (coalesce(args, '') NOT LIKE '%week=%'
           OR regexp_full_match(regexp_extract(args, '(?:^|&)week=([^&]*)', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
),
versions AS (
    SELECT c.call_id, v.view, s.*,
        row_number() OVER (PARTITION BY c.call_id, v.view, s.session_id ORDER BY s.exportedAt DESC) AS copy_rank
    FROM calls c CROSS JOIN (VALUES ('known'), ('final')) v(view)
    JOIN ga_sessions s ON strptime(s.date, '%Y%m%d')::DATE BETWEEN c.week - 7 AND c.week - 1
        AND (v.view = 'final' OR s.exportedAt <= c.called_at)
),
labels AS (
    SELECT call_id, view, list_filter(customDimensions, lambda d: d.index = 19)[1].value AS user_id,
        max(coalesce(len(list_filter(hits, lambda h: h.eventInfo.eventCategory = 'OP :: Constituir plazo fijo'
                                                  AND h.eventInfo.eventAction = 'Success')), 0) > 0) AS label
    FROM versions
    WHERE copy_rank = 1 AND len(hits) > 0
      AND len(list_filter(customDimensions, lambda d: d.index IN (2, 19, 35, 36)))
          = len(list_distinct(list_transform(list_filter(customDimensions, lambda d: d.index IN (2, 19, 35, 36)), lambda d: d.index)))
      AND list_max(list_transform(hits, lambda h: coalesce(len(list_filter(h.customDimensions, lambda d: d.index = 4)), 0))) < 2
    GROUP BY ALL
),
users AS (
    SELECT call_id, user_id, max(label) FILTER (WHERE view = 'known') AS known, max(label) FILTER (WHERE view = 'final') AS final
    FROM labels WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT c.call_id, c.week, count(u.known) AS active_known, count(u.final) AS active_final,
    count(*) FILTER (WHERE u.known) AS converters_known, count(*) FILTER (WHERE u.final) AS converters_final,
    count(*) FILTER (WHERE u.user_id IS NOT NULL AND u.known IS DISTINCT FROM u.final) AS changed_users
FROM calls c LEFT JOIN users u USING (call_id) GROUP BY c.call_id, c.week"""
