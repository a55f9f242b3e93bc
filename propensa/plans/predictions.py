"""Jobs over the stored score table: current rows, merge, lookups, reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.config import SAMPLE, as_date
from propensa.operators import predictions as preds
from propensa.operators import registry as reg
from propensa.plans import features as feature_jobs
from propensa.sources import store, tables

TOP_USERS = 1000


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per user from the stored predictions."""
    return preds.latest(tables.predictions(spark, tables_dir))


def top_scored_users(spark: SparkSession, tables_dir: str, n: int = TOP_USERS) -> DataFrame:
    """The ``n`` users with the highest current probability (ties by user_id).

    A top-k: each task keeps its own best ``n`` before one final merge, so no
    global sort of all users is needed.
    """
    current = preds.latest(tables.predictions(spark, tables_dir)).where(F.col("proba").isNotNull())
    top = current.orderBy(F.col("proba").desc(), F.col("user_id").asc()).limit(n)
    ordered = Window.orderBy(F.col("proba").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(ordered).cast("bigint").alias("rank"), "user_id", "proba", "model", "predicted_week"
    )


def lookup_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every lookup request from the current stored scores."""
    requests = preds.unique_requests(tables.lookup_requests(spark, tables_dir))
    return preds.lookup(requests, preds.latest(tables.predictions(spark, tables_dir)))


def lookup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lookups per caller: requests, answered, missing and malformed ids."""
    requests = preds.unique_requests(tables.lookup_requests(spark, tables_dir))
    joined = preds.lookup(requests, preds.latest(tables.predictions(spark, tables_dir)), "requested_at", "caller")
    uid = F.col("user_id")
    missing = uid.isNull() | (uid == F.lit(""))
    return joined.groupBy(F.to_date("requested_at").alias("day"), "caller").agg(
        F.count("*").cast("bigint").alias("requests"),
        F.count_if("found").cast("bigint").alias("found"),
        F.count_if(missing).cast("bigint").alias("missing_id"),
        F.count_if(~missing & ~uid.rlike(r"^[0-9]+\z")).cast("bigint").alias("suspicious"),
    )


def model_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores per model and week, and whether the model is registered."""
    usage = tables.predictions(spark, tables_dir).groupBy("model", "predicted_week").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(F.col("proba").isNull()).cast("bigint").alias("null_scores"),
    )
    names = (
        tables.registry(spark, tables_dir)
        .select(F.col("file_name_in_bucket").alias("model"))
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    return usage.join(names, "model", "left").select(
        "model", "predicted_week", "rows", "null_scores", F.coalesce("registered", F.lit(False)).alias("registered")
    )


STAND_IN_MODULUS = 101


def number_mod(text, modulus: int) -> F.Column:
    """The text with surrounding spaces removed, read as a whole number of any
    length, modulo ``modulus``; 0 when empty or not all ASCII digits.
    Digits are folded one by one, so long ids never overflow."""
    trimmed = F.btrim(text, F.lit(" "))
    digits = F.split(trimmed, "", -1)
    folded = F.aggregate(
        digits, F.lit(0).cast("bigint"), lambda acc, d: (acc * 10 + d.cast("bigint")) % modulus
    )
    return F.when(trimmed.rlike(r"^[0-9]+\z"), folded).otherwise(F.lit(0).cast("bigint"))


def stand_in_scores(spark: SparkSession, tables_dir: str, week: dt.date, model: str) -> DataFrame:
    """Deterministic placeholder scores for the users scored at ``week``:
    ((n * 37 + day of month) mod 101) / 100, n the user id as a number.

    Used to exercise the merge and the evaluation replay without a model.
    """
    users = feature_jobs.scoring_features(spark, tables_dir, week).select("user_id")
    n = number_mod(F.col("user_id"), STAND_IN_MODULUS)
    return users.select(
        "user_id",
        (F.pmod(n * 37 + F.lit(week.day), F.lit(STAND_IN_MODULUS)).cast("double") / 100).alias("proba"),
        F.lit(model).alias("model"),
        F.lit(week.isoformat()).alias("predicted_week"),
    )


def merge_scores(spark: SparkSession, target: store.Store, new: DataFrame, week: dt.date) -> tuple[int, DataFrame]:
    """Add the new scores of ``week`` to the store's score table; returns the
    version written and the merged table."""
    version = target.write_scores(spark, new, week)
    return version, target.predictions(spark)


def upsert_predictions(
    spark: SparkSession,
    tables_dir: str,
    week: dt.date | str = SAMPLE.week,
    target: store.Store | None = None,
) -> DataFrame:
    """Merge the week's stand-in scores into the stored predictions.

    The model is the one a run anchored on ``week`` would use; only the new
    scores are written, and the merged table is read back.
    """
    week = as_date(week)
    target = target or store.run_store(spark, tables_dir, "upsert_predictions")
    chosen = reg.model_for(target.registry(spark), week)
    model = chosen[0] if chosen else None
    _, snapshot = merge_scores(spark, target, stand_in_scores(spark, tables_dir, week, model), week)
    return snapshot


# DuckDB formulations of the jobs above, kept as independent checks.
_LATEST_SQL = """
latest AS (
    SELECT user_id, proba, model, predicted_week, copies FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS copies,
            row_number() OVER (
                PARTITION BY user_id
                ORDER BY try_strptime(predicted_week, '%Y-%m-%d') DESC NULLS LAST,
                    proba IS NULL, proba DESC, model, predicted_week
            ) AS rn
        FROM predictions
    ) WHERE rn = 1
)"""

LATEST_PREDICTIONS_SQL = "WITH " + _LATEST_SQL + "\nSELECT * FROM latest"

TOP_SCORED_USERS_SQL = (
    "WITH " + _LATEST_SQL + """
SELECT CAST(row_number() OVER (ORDER BY proba DESC, user_id) AS BIGINT) AS rank, user_id, proba, model, predicted_week
FROM latest WHERE proba IS NOT NULL ORDER BY rank LIMIT 1000"""
)

LOOKUP_PROBABILITY_SQL = (
    "WITH " + _LATEST_SQL + """,
requests AS (SELECT DISTINCT ON (request_id) request_id, user_id FROM lookup_requests)
SELECT r.request_id, r.user_id, l.user_id IS NOT NULL AS found, l.proba, l.predicted_week
FROM requests r LEFT JOIN latest l ON r.user_id = l.user_id"""
)

LOOKUP_SUMMARY_SQL = (
    "WITH " + _LATEST_SQL + """,
requests AS (SELECT DISTINCT ON (request_id) * FROM lookup_requests)
SELECT CAST(r.requested_at AS DATE) AS day, r.caller, CAST(count(*) AS BIGINT) AS requests,
    CAST(count_if(l.user_id IS NOT NULL) AS BIGINT) AS found,
    CAST(count_if(r.user_id IS NULL OR r.user_id = '') AS BIGINT) AS missing_id,
    CAST(count_if(r.user_id IS NOT NULL AND r.user_id <> '' AND NOT regexp_full_match(r.user_id, '[0-9]+')) AS BIGINT) AS suspicious
FROM requests r LEFT JOIN latest l ON r.user_id = l.user_id GROUP BY ALL"""
)

MODEL_USAGE_SQL = """
SELECT model, predicted_week, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(proba IS NULL) AS BIGINT) AS null_scores,
    model IN (SELECT file_name_in_bucket FROM model_registry) AS registered
FROM predictions GROUP BY model, predicted_week"""
