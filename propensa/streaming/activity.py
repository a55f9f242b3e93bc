"""Session activity kept up to date from a stream of delivered session rows.

The stream reduces every delivered row to the few facts that the jobs count
and appends them to a table; the file sink's log makes this exactly-once
across restarts.  The results are read from this table by the rule of the
batch jobs: first the latest delivered copy of each session, then validation,
then the counts.  A correction therefore replaces what an earlier copy
counted, in whatever order the copies arrive, and no streaming state grows
with the number of sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.functions import dates
from propensa.operators import features
from propensa.sources import sessions, store, tables
from propensa.sources.sessions import CLEAN_SESSIONS_SQL

FIRST_OUTCOME_WEEK = dt.date(2024, 1, 7)
LAST_OUTCOME_WEEK = config.SAMPLE.week


def table_source(tables_dir: str, name: str) -> str:
    """A streaming source path that matches exactly one table file."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def session_facts(spark: SparkSession, name: str, source: str, out: str | None = None) -> DataFrame:
    """Clean sessions among all rows delivered under ``source`` so far."""
    base = out or store.stream_folder(spark, name, source)
    delivered = spark.readStream.schema(tables.SESSIONS).parquet(source).select(
        "session_id",
        "exportedAt",
        dates.shard_date(F.col("date")).alias("date"),
        sessions.user_id().alias("user_id"),
        sessions.n_hits().alias("n_hits"),
        sessions.successes(config.TRANSFER_CATEGORY).alias("transfers"),
        sessions.successes(config.CONVERSION_CATEGORY).alias("conversions"),
        sessions.sections().alias("sections"),
        sessions.visited(config.INVESTMENT_SECTION).cast("bigint").alias("investment"),
        sessions.rejected().alias("rejected"),
    )
    query = (
        delivered.writeStream.format("parquet")
        .option("path", f"{base}/facts")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    facts = spark.read.schema(delivered.schema).parquet(f"{base}/facts")
    return sessions.latest_copies(facts).where(~F.col("rejected") & F.col("date").isNotNull())


def daily_activity(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Per session day: clean sessions, identified users, successful deposit
    openings and converters among all rows delivered so far."""
    by_user = session_facts(spark, "daily_activity", source, out).groupBy("date", "user_id").agg(
        F.count("*").alias("sessions"), F.sum("conversions").alias("conversions")
    )
    known = F.col("user_id").isNotNull()
    return by_user.groupBy("date").agg(
        F.sum("sessions").alias("sessions"),
        F.count_if(known).alias("users"),
        F.sum("conversions").alias("conversions"),
        F.count_if(known & (F.col("conversions") > 0)).alias("converters"),
    )


def user_activity(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Per identified user, totals over all sessions delivered so far."""
    facts = session_facts(spark, "user_activity", source, out).where(F.col("user_id").isNotNull())
    totals = facts.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.max("date").alias("last_date"),
        F.sum("transfers").alias("transferencias"),
        F.sum("conversions").alias("pf"),
        F.max("investment").alias("seccion_inversiones"),
    )
    sections = (
        facts.select("user_id", F.explode("sections").alias("section")).distinct().groupBy("user_id").agg(F.count("*").alias("n"))
    )
    return totals.join(sections, "user_id", "left").select(
        "user_id", "sessions", "last_date", "transferencias", "pf", F.coalesce("n", F.lit(0)).cast("bigint").alias("distinct_sections"), "seccion_inversiones"
    )


def weekly_outcomes(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    first_week: dt.date = FIRST_OUTCOME_WEEK,
    last_week: dt.date = LAST_OUTCOME_WEEK,
) -> DataFrame:
    """Conversion outcome per (Sunday W, user) over days W-7..W-1, for every
    W in range; a late row updates the week of its own session day."""
    facts = features.identified(session_facts(spark, "weekly_outcomes", source, out))
    weeks = facts.withColumn("week", F.next_day("date", "Sun")).where(
        F.col("week").between(F.lit(first_week), F.lit(last_week))
    )
    return weeks.groupBy("week", "user_id").agg(F.max((F.col("conversions") > 0).cast("bigint")).alias("label"))


def stream_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity counts streamed from the session table."""
    return daily_activity(spark, table_source(tables_dir, "ga_sessions"))


def stream_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user running activity streamed from the session table."""
    return user_activity(spark, table_source(tables_dir, "ga_sessions"))


def stream_weekly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly conversion outcomes streamed from the session table."""
    return weekly_outcomes(spark, table_source(tables_dir, "ga_sessions"))


# DuckDB formulations of the final results of the streams above, kept as
# independent checks.
_CONVERSIONS_SQL = """,
session_totals AS (
    SELECT f.session_id, f.day, f.user_id, f.n_hits,
        coalesce(sum(CASE WHEN h.category = 'OP :: Constituir plazo fijo' AND h.action = 'Success' THEN 1 ELSE 0 END), 0) AS conversions,
        coalesce(sum(CASE WHEN h.category = 'OP :: Transferencias a terceros' AND h.action = 'Success' THEN 1 ELSE 0 END), 0) AS transfers
    FROM session_facts f LEFT JOIN hit_rows h USING (session_id)
    GROUP BY f.session_id, f.day, f.user_id, f.n_hits
)"""

STREAM_DAILY_ACTIVITY_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + _CONVERSIONS_SQL + """
SELECT day AS date, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(sum(conversions) AS BIGINT) AS conversions,
    CAST(count(DISTINCT CASE WHEN conversions > 0 THEN user_id END) AS BIGINT) AS converters
FROM session_totals GROUP BY day"""
)

STREAM_USER_ACTIVITY_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + _CONVERSIONS_SQL + """,
sections AS (
    SELECT user_id, CAST(count(DISTINCT section) AS BIGINT) AS distinct_sections,
        CAST(max(CASE WHEN section = 'inversiones' THEN 1 ELSE 0 END) AS BIGINT) AS seccion_inversiones
    FROM hit_rows WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT t.user_id, CAST(count(*) AS BIGINT) AS sessions, max(t.day) AS last_date,
    CAST(sum(t.transfers) AS BIGINT) AS transferencias, CAST(sum(t.conversions) AS BIGINT) AS pf,
    coalesce(any_value(s.distinct_sections), 0) AS distinct_sections,
    coalesce(any_value(s.seccion_inversiones), 0) AS seccion_inversiones
FROM session_totals t LEFT JOIN sections s USING (user_id)
WHERE t.user_id IS NOT NULL GROUP BY t.user_id"""
)

STREAM_WEEKLY_OUTCOMES_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + """,
weeks AS (SELECT CAST(w AS DATE) AS week FROM range(DATE '2024-01-07', DATE '2024-07-01', INTERVAL 7 DAY) t(w))
SELECT w.week, h.user_id,
    CAST(max(CASE WHEN h.category = 'OP :: Constituir plazo fijo' AND h.action = 'Success' THEN 1 ELSE 0 END) AS BIGINT) AS label
FROM hit_rows h JOIN weeks w ON h.day BETWEEN w.week - 7 AND w.week - 1
WHERE h.user_id IS NOT NULL
GROUP BY ALL"""
)
