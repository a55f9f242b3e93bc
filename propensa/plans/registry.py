"""Registry and run-date jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.config import SAMPLE, as_date
from propensa.functions import dates
from propensa.operators import registry as reg
from propensa.sources import tables


def model_as_of(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | str = SAMPLE.span_start,
    last: dt.date | str = SAMPLE.span_end,
) -> DataFrame:
    """For every day of the span, the registered model a run that day uses."""
    return reg.model_as_of(spark, tables.registry(spark, tables_dir), as_date(first), as_date(last))


def training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered training run with its metrics rounded half-to-even
    to four places."""
    r = tables.registry(spark, tables_dir)
    return r.select(
        dates.strict_iso_date(F.col("training_date")).alias("training_date"),
        F.col("file_name_in_bucket").alias("model"),
        F.bround("f1_score", 4).alias("f1_score"),
        F.bround("precision", 4).alias("precision"),
        F.bround("recall", 4).alias("recall"),
        F.bround("roc_acu", 4).alias("roc_auc"),
    )


# Argument carrying the anchor date of each job entry point.
ANCHOR_ARGUMENT = (("modelTraining", "trigger_date"), ("predictions", "week"), ("modelEvaluation", "week"))


def _first_value(args, key: str):
    """First value of ``key`` in a URL query string, NULL when absent."""
    pairs = F.filter(
        F.transform(
            F.split(F.coalesce(args, F.lit("")), "&", -1),
            lambda p: F.transform(F.split(p, "=", 2), lambda x: F.coalesce(F.try_url_decode(x), x)),
        ),
        lambda kv: kv.getItem(0) == F.lit(key),
    )
    first = F.get(pairs, 0)
    return F.when(first.isNotNull(), F.coalesce(F.get(first, 1), F.lit("")))


def resolve_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job invocation's anchor date and the day windows that run reads.

    Without an anchor argument a run uses its UTC call day (training) or the
    day before (scoring, evaluation); a malformed anchor makes the call
    invalid and leaves every date NULL.
    """
    calls = tables.function_calls(spark, tables_dir)
    fn = F.col("function")
    key = F.lit(None).cast("string")
    for name, arg in reversed(ANCHOR_ARGUMENT):
        key = F.when(fn == F.lit(name), F.lit(arg)).otherwise(key)
    value = F.lit(None).cast("string")
    for name, arg in ANCHOR_ARGUMENT:
        value = F.when(fn == F.lit(name), _first_value(F.col("args"), arg)).otherwise(value)
    call_day = F.to_date("called_at")
    default = F.when(fn == F.lit("modelTraining"), call_day).otherwise(F.date_sub(call_day, 1))
    parsed = dates.strict_iso_date(F.col("value"))
    resolved = calls.withColumn("value", value).select(
        "call_id",
        "function",
        F.col("value").isNull() | parsed.isNotNull(),
        F.when(F.col("value").isNull(), default).otherwise(parsed),
    ).toDF("call_id", "function", "valid", "anchor")
    a = F.col("anchor")
    training, scoring = fn == F.lit("modelTraining"), fn == F.lit("predictions")
    evaluation = fn == F.lit("modelEvaluation")
    fw_start = F.when(training, F.date_sub(a, config.TRAINING_FEATURE_WINDOW.start)).when(
        scoring, F.date_sub(a, config.SCORING_FEATURE_WINDOW.start)
    )
    fw_end = F.when(training, F.date_sub(a, config.TRAINING_FEATURE_WINDOW.end)).when(
        scoring, F.date_sub(a, config.SCORING_FEATURE_WINDOW.end)
    )
    tw_start = F.when(training, F.date_sub(a, config.TRAINING_LABEL_WINDOW.start)).when(
        evaluation, F.date_sub(a, config.OUTCOME_WINDOW.start)
    )
    tw_end = F.when(training, F.date_sub(a, config.TRAINING_LABEL_WINDOW.end)).when(
        evaluation, F.date_sub(a, config.OUTCOME_WINDOW.end)
    )
    return resolved.select(
        "call_id",
        "function",
        "valid",
        "anchor",
        fw_start.alias("feature_start"),
        fw_end.alias("feature_end"),
        tw_start.alias("target_start"),
        tw_end.alias("target_end"),
    )


TRAINING_REPORT_SQL = """
SELECT CAST(training_date AS DATE) AS training_date, file_name_in_bucket AS model,
    round_even(f1_score, 4) AS f1_score, round_even(precision, 4) AS precision,
    round_even(recall, 4) AS recall, round_even(roc_acu, 4) AS roc_auc
FROM model_registry"""

MODEL_AS_OF_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
runs AS (
    SELECT CAST(training_date AS DATE) AS training_date, min(file_name_in_bucket) AS model
    FROM model_registry GROUP BY training_date
)
SELECT d.day, r.model, r.training_date
FROM days d ASOF LEFT JOIN runs r ON d.day > r.training_date"""

RESOLVE_RUN_DATES_SQL = """
WITH calls AS (
    SELECT *, CASE function WHEN 'modelTraining' THEN 'trigger_date'
                            WHEN 'predictions' THEN 'week' WHEN 'modelEvaluation' THEN 'week' END AS arg
    FROM function_calls
),
valued AS (
    SELECT *, list_filter(string_split(coalesce(args, ''), '&'), lambda p: split_part(p, '=', 1) = arg) AS pairs
    FROM calls
),
parsed AS (
    SELECT *, CASE WHEN len(pairs) > 0 THEN substr(pairs[1], length(arg) + 2) END AS value
    FROM valued
),
anchored AS (
    SELECT call_id, function,
        value IS NULL OR (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_strptime(value, '%Y-%m-%d') IS NOT NULL) AS valid,
        CASE WHEN value IS NULL
             THEN CAST(called_at AS DATE) - CASE WHEN function = 'modelTraining' THEN 0 ELSE 1 END
             WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END AS anchor
    FROM parsed
)
SELECT call_id, function, valid, anchor,
    CASE function WHEN 'modelTraining' THEN anchor - 68 WHEN 'predictions' THEN anchor - 60 END AS feature_start,
    CASE function WHEN 'modelTraining' THEN anchor - 8 WHEN 'predictions' THEN anchor - 1 END AS feature_end,
    CASE function WHEN 'modelTraining' THEN anchor - 7 WHEN 'modelEvaluation' THEN anchor - 7 END AS target_start,
    CASE function WHEN 'modelTraining' THEN anchor - 1 WHEN 'modelEvaluation' THEN anchor - 1 END AS target_end
FROM anchored"""
