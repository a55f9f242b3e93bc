"""Questions about the past, answered from the history of all scoring runs.

Every scoring run replaced rows of the score table.  From the history, each
user's row is known for every moment: it holds from one run that scored the
user to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.operators import predictions as preds
from propensa.plans import evaluation
from propensa.sources import tables


def score_periods(history: DataFrame) -> DataFrame:
    """(user_id, since, until, proba, model, predicted_week): the score table's
    row of a user from ``since`` on, until it was replaced (NULL: never).

    A missing new score leaves the stored one in place.  A user has one row for
    each scoring run, so the windows stay small."""
    runs = history.dropDuplicates(["user_id", "predicted_week", "scored_at"])
    order = Window.partitionBy("user_id").orderBy("scored_at", "predicted_week")
    return runs.select(
        "user_id",
        F.col("scored_at").alias("since"),
        F.lead("scored_at").over(order).alias("until"),
        F.last("proba", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("proba"),
        "model",
        "predicted_week",
    )


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(tables_dir, "score_history"))


def audit_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score that every lookup request was answered with when it was asked."""
    requests = preds.unique_requests(tables.lookup_requests(spark, tables_dir)).select("request_id", "requested_at", "user_id")
    periods = score_periods(_history(spark, tables_dir)).withColumnRenamed("user_id", "scored_user")
    at = F.col("requested_at")
    held = (F.col("since") <= at) & (F.col("until").isNull() | (F.col("until") > at))
    return requests.join(periods, (F.col("user_id") == F.col("scored_user")) & held, "left").select(
        "request_id", "requested_at", "user_id", F.col("since").isNotNull().alias("found"), "proba", "model", "predicted_week"
    )


def repeat_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation of every scored week, on the score table as it was before
    a later week was first scored."""
    history = _history(spark, tables_dir)
    # One row for each weekly run.
    first = history.groupBy("predicted_week").agg(F.min("scored_at").alias("first")).orderBy("predicted_week").collect()
    weeks = [r["predicted_week"] for r in first]
    replaced = [(w, min((r["first"] for r in first if r["predicted_week"] > w), default=None)) for w in weeks]
    ends = spark.createDataFrame(replaced, "predicted_week date, replaced timestamp_ntz")
    end = F.col("replaced")
    current = end.isNull() & F.col("until").isNull() | (F.col("since") < end) & (F.col("until").isNull() | (F.col("until") >= end))
    due = score_periods(history).join(ends, "predicted_week").where(current)
    outcomes = evaluation.outcomes_after(spark, tables_dir, weeks).withColumnRenamed("week_start", "predicted_week")
    pairs = due.join(outcomes, ["predicted_week", "user_id"]).select(
        "user_id", F.col("proba").alias("predicted_value"), F.col("label").alias("true_value"), "model", "predicted_week"
    )
    return evaluation.summarize(pairs)


AUDIT_LOOKUPS_SQL = """
WITH requests AS (SELECT DISTINCT ON (request_id) request_id, requested_at, user_id FROM lookup_requests),
answers AS (
    SELECT r.request_id, h.*
    FROM requests r JOIN score_history h ON r.user_id = h.user_id AND h.scored_at <= r.requested_at
)
SELECT r.request_id, r.requested_at, r.user_id, count(a.user_id) > 0 AS found,
    arg_max(a.proba, (a.scored_at, a.predicted_week)) FILTER (a.proba IS NOT NULL) AS proba,
    arg_max(a.model, (a.scored_at, a.predicted_week)) AS model,
    arg_max(a.predicted_week, (a.scored_at, a.predicted_week)) AS predicted_week
FROM requests r LEFT JOIN answers a USING (request_id) GROUP BY ALL"""
