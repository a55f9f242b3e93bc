"""Feature, label and profile jobs over the clean sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.config import SAMPLE, as_date
from propensa.functions import dates
from propensa.operators import features as feat
from propensa.operators import user_days
from propensa.sources import day_store, sessions, store, tables
from propensa.sources.sessions import CLEAN_SESSIONS_SQL


def _scoring_window(week: dt.date) -> tuple[dt.date, dt.date]:
    return config.SCORING_FEATURE_WINDOW.bounds(week)


def daily_profiles(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Distinct daily profiles of identified users in the scoring window of ``week``."""
    start, end = _scoring_window(as_date(week))
    return feat.daily_profiles(sessions.activity_facts(spark, tables_dir, start, end))


def latest_profile(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Each identified user's profile from their latest active day in the window."""
    start, end = _scoring_window(as_date(week))
    return feat.latest_profile(sessions.activity_facts(spark, tables_dir, start, end))


def user_activity(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Activity totals per identified user over the scoring window."""
    start, end = _scoring_window(as_date(week))
    return feat.user_activity(sessions.activity_facts(spark, tables_dir, start, end))


def scoring_features(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """One feature row per identified user active in the 60 days before ``week``."""
    week = as_date(week)
    start, end = _scoring_window(week)
    return feat.feature_rows(sessions.activity_facts(spark, tables_dir, start, end), week)


def training_set(
    spark: SparkSession, tables_dir: str, training_date: dt.date | str = SAMPLE.training_date
) -> DataFrame:
    """Features over D-68..D-8 joined to the conversion label of D-7..D-1.

    One scan and one dedupe cover both windows; the two branches split the
    deduped facts by day.
    """
    anchor = as_date(training_date)
    f_start, f_end = config.TRAINING_FEATURE_WINDOW.bounds(anchor)
    l_start, l_end = config.TRAINING_LABEL_WINDOW.bounds(anchor)
    facts = sessions.activity_facts(spark, tables_dir, f_start, l_end)
    return feat.training_rows(
        facts, F.col("date") <= F.lit(f_end), F.col("date") >= F.lit(l_start), stamp=F.lit(anchor)
    )


def refreshed_scoring_features(
    spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week, target: store.Store | None = None
) -> DataFrame:
    """The rows of :func:`scoring_features` from stored daily user states.

    Only days with new or corrected sessions are read; the others were
    summarised by an earlier run."""
    week = as_date(week)
    target = target or store.run_store(spark, tables_dir, "refreshed_scoring_features")
    start, end = _scoring_window(week)
    day_store.refresh(spark, tables_dir, target.user_days_path, start, end)
    summary = user_days.merged(day_store.read(spark, target.user_days_path, start, end))
    return summary.select(*feat.feature_columns(summary, F.lit(week)))


def refreshed_training_set(
    spark: SparkSession, tables_dir: str, training_date: dt.date | str = SAMPLE.training_date, target: store.Store | None = None
) -> DataFrame:
    """The rows of :func:`training_set` from stored daily user states."""
    anchor = as_date(training_date)
    target = target or store.run_store(spark, tables_dir, "refreshed_training_set")
    f_start, f_end = config.TRAINING_FEATURE_WINDOW.bounds(anchor)
    l_start, l_end = config.TRAINING_LABEL_WINDOW.bounds(anchor)
    day_store.refresh(spark, tables_dir, target.user_days_path, f_start, l_end)
    states = day_store.read(spark, target.user_days_path, f_start, l_end)
    summary = user_days.merged(states, F.col("date") <= F.lit(f_end), F.col("date") >= F.lit(l_start))
    return feat.labelled(summary, F.lit(anchor))


def weekly_outcomes(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Per identified user active in W-7..W-1, whether they converted."""
    start, end = config.OUTCOME_WINDOW.bounds(as_date(week))
    return feat.outcomes(sessions.activity_facts(spark, tables_dir, start, end))


def sundays(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]


def week_of(day) -> F.Column:
    """The Sunday W whose outcome window W-7..W-1 contains ``day``."""
    return F.next_day(day, "Sun")


def weekly_conversion_rate(
    spark: SparkSession,
    tables_dir: str,
    first_week: dt.date | str = dt.date(2024, 1, 14),
    last_week: dt.date | str = SAMPLE.week,
) -> DataFrame:
    """Active users, converters and conversion rate for every Sunday W in range.

    Every session belongs to exactly one outcome week, so all weeks come from
    one scan grouped by (week, user) instead of one job per week.
    """
    first_week, last_week = as_date(first_week), as_date(last_week)
    facts = sessions.activity_facts(
        spark, tables_dir, first_week - dt.timedelta(days=7), last_week - dt.timedelta(days=1)
    ).withColumn("week", week_of(F.col("date")))
    per_user = feat.outcomes(facts, keys=["week"])
    per_week = per_user.groupBy("week").agg(
        F.count("*").alias("active"), F.sum("label").cast("bigint").alias("converters")
    )
    weeks = spark.createDataFrame([(w,) for w in sundays(first_week, last_week)], "week date")
    # per_week holds at most one row per requested week: safe to broadcast.
    return (
        weeks.join(F.broadcast(per_week), "week", "left")
        .select(
            "week",
            F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
            F.coalesce("converters", F.lit(0)).cast("bigint").alias("converters"),
        )
        .withColumn("rate", F.try_divide(F.col("converters").cast("double"), F.col("active").cast("double")))
    )


def registry_anchors(spark: SparkSession, tables_dir: str) -> list[dt.date]:
    """Distinct training dates of the registry that are ISO dates (a handful
    of rows: one per monthly run)."""
    rows = (
        tables.registry(spark, tables_dir)
        .select(dates.strict_iso_date(F.col("training_date")).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(r["d"] for r in rows)


def training_sets(spark: SparkSession, tables_dir: str, anchors: list[dt.date]) -> DataFrame:
    """Training rows for several anchors in one pass.

    Each session fact is tagged with every anchor whose feature or label
    window contains its day (a literal array filter, no join), then features
    and labels are grouped by (anchor, user).
    """
    if not anchors:
        return training_set(spark, tables_dir, SAMPLE.training_date).where(F.lit(False))
    lo = min(config.TRAINING_FEATURE_WINDOW.bounds(a)[0] for a in anchors)
    hi = max(config.TRAINING_LABEL_WINDOW.bounds(a)[1] for a in anchors)
    facts = sessions.activity_facts(spark, tables_dir, lo, hi)
    anchor_array = F.array(*[F.lit(a) for a in anchors])
    f_lo, f_hi = config.TRAINING_FEATURE_WINDOW.start, config.TRAINING_FEATURE_WINDOW.end
    l_lo, l_hi = config.TRAINING_LABEL_WINDOW.start, config.TRAINING_LABEL_WINDOW.end
    covering = F.filter(
        anchor_array,
        lambda a: (F.col("date") >= F.date_sub(a, f_lo)) & (F.col("date") <= F.date_sub(a, l_hi)),
    )
    tagged = facts.withColumn("query_date", F.explode(covering))
    day, anchor = F.col("date"), F.col("query_date")
    return feat.training_rows(
        tagged,
        day <= F.date_sub(anchor, f_hi),
        day >= F.date_sub(anchor, l_lo),
        keys=["query_date"],
    )


def scoring_sets(spark: SparkSession, tables_dir: str, weeks: list[dt.date]) -> DataFrame:
    """Scoring features of several weeks (``query_date``) in one pass."""
    window = config.SCORING_FEATURE_WINDOW
    facts = sessions.activity_facts(spark, tables_dir, window.bounds(min(weeks))[0], window.bounds(max(weeks))[1])
    covering = F.filter(
        F.array(*[F.lit(w) for w in weeks]),
        lambda w: (F.col("date") >= F.date_sub(w, window.start)) & (F.col("date") <= F.date_sub(w, window.end)),
    )
    summary = feat.user_summary(facts.withColumn("query_date", F.explode(covering)), ["query_date"])
    return summary.select(*feat.feature_columns(summary, F.col("query_date")))


def training_sets_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for every anchor date the registry records, in one run."""
    return training_sets(spark, tables_dir, registry_anchors(spark, tables_dir))


# DuckDB formulations of the label jobs above, kept as independent checks.
_OUTCOMES_SQL = """
outcomes_{w} AS (
    SELECT user_id,
        CAST(max(CASE WHEN category = 'OP :: Constituir plazo fijo' AND action = 'Success' THEN 1 ELSE 0 END) AS BIGINT) AS label
    FROM hit_rows
    WHERE user_id IS NOT NULL AND day BETWEEN DATE '{lo}' AND DATE '{hi}'
    GROUP BY user_id
)"""

WEEKLY_OUTCOMES_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + ","
    + _OUTCOMES_SQL.format(w="o", lo="2024-06-23", hi="2024-06-29")
    + "\nSELECT * FROM outcomes_o"
)

WEEKLY_CONVERSION_RATE_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + """,
weeks AS (SELECT CAST(w AS DATE) AS week FROM range(DATE '2024-01-14', DATE '2024-07-01', INTERVAL 7 DAY) t(w)),
per_user AS (
    SELECT w.week, h.user_id,
        max(CASE WHEN h.category = 'OP :: Constituir plazo fijo' AND h.action = 'Success' THEN 1 ELSE 0 END) AS label
    FROM hit_rows h JOIN weeks w ON h.day BETWEEN w.week - 7 AND w.week - 1
    WHERE h.user_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.week, CAST(count(p.user_id) AS BIGINT) AS active, CAST(coalesce(sum(p.label), 0) AS BIGINT) AS converters,
    CASE WHEN count(p.user_id) = 0 THEN NULL ELSE coalesce(sum(p.label), 0) / count(p.user_id) END AS rate
FROM weeks w LEFT JOIN per_user p USING (week) GROUP BY w.week"""
)
