"""Session ingest jobs: scans, dedupe, validation and data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.config import SAMPLE, as_date
from propensa.functions import portfolio as pf
from propensa.sources import session_table, sessions, store
from propensa.sources.sessions import CLEAN_SESSIONS_SQL


def _window(week: dt.date | str) -> tuple[dt.date, dt.date]:
    return config.SCORING_FEATURE_WINDOW.bounds(as_date(week))


def scan_sessions(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """Clean sessions of the scoring window of ``week``: id, day, user, hit count."""
    start, end = _window(week)
    return sessions.clean(
        spark, tables_dir, start, end, user_id=sessions.user_id(), n_hits=sessions.n_hits()
    ).select("session_id", "date", "user_id", "n_hits")


def stored_sessions(
    spark: SparkSession,
    tables_dir: str,
    week: dt.date | str = SAMPLE.week,
    target: store.Store | None = None,
    buckets: int = session_table.BUCKETS,
) -> DataFrame:
    """The rows of :func:`scan_sessions` from sessions stored in buckets, where
    the latest copies are found without a shuffle.  New session files are
    added to the buckets first."""
    target = target or store.run_store(spark, tables_dir, "stored_sessions")
    delivered = session_table.load(spark, tables_dir, target.sessions_path, buckets)
    clean = sessions.cleaned(
        sessions.between(delivered, *_window(week)), user_id=sessions.user_id(), n_hits=sessions.n_hits()
    )
    return clean.select("session_id", "date", "user_id", "n_hits")


def session_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimensions the jobs use, flattened, one row per clean session."""
    return sessions.clean(
        spark,
        tables_dir,
        user_id=sessions.user_id(),
        user_type=sessions.user_type(),
        investor=sessions.investor(),
        portfolio=sessions.portfolio(),
        has_hits=sessions.n_hits() > 0,
    ).select("session_id", "date", "user_id", "user_type", "investor", "portfolio", "has_hits")


def explode_hits(spark: SparkSession, tables_dir: str, week: dt.date | str = SAMPLE.week) -> DataFrame:
    """One row per hit of the clean sessions in the scoring window of ``week``.

    Hits are narrowed to four fields before the dedupe shuffle and exploded
    after it, so each hit crosses the network once and only as those fields.
    """
    start, end = _window(week)
    clean = sessions.clean(
        spark, tables_dir, start, end, user_id=sessions.user_id(), hits=sessions.hit_records()
    )
    return clean.select(
        "session_id", "date", "user_id", F.posexplode("hits").alias("pos", "hit")
    ).select(
        "session_id",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        F.col("hit.hitNumber").alias("hitNumber"),
        "date",
        "user_id",
        F.col("hit.category").alias("category"),
        F.col("hit.action").alias("action"),
        F.col("hit.section").alias("section"),
    )


def _deliveries(spark: SparkSession, tables_dir: str, **latest) -> DataFrame:
    """Per session_id: delivered rows, distinct exports, latest export and the
    requested row-local facts of the latest copy.

    Exact repeats are first collapsed on (session_id, exportedAt), which
    aggregates map-side, then the export copies are folded per session.
    """
    raw = sessions.raw(spark, tables_dir).select(
        "session_id",
        "exportedAt",
        F.col("day").alias("date"),
        *[expr.alias(name) for name, expr in latest.items()],
    )
    names = ["date", *latest]
    per_export = raw.groupBy("session_id", "exportedAt").agg(
        F.count("*").alias("rows"), *[F.first(n).alias(n) for n in names]
    )
    return per_export.groupBy("session_id").agg(
        F.sum("rows").cast("bigint").alias("deliveries"),
        F.count("*").cast("bigint").alias("copies"),
        F.max(F.struct("exportedAt", *names)).alias("latest"),
    )


def dedupe_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session_id: latest export, delivered rows and distinct exports."""
    return _deliveries(spark, tables_dir).select(
        "session_id",
        F.col("latest.date").alias("date"),
        F.col("latest.exportedAt").alias("exportedAt"),
        "deliveries",
        "copies",
    )


def session_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session day: delivered rows, sessions, repeats, re-deliveries, and
    anonymous, hitless, late and quarantined sessions (latest copies)."""
    per_session = _deliveries(
        spark,
        tables_dir,
        anonymous=sessions.user_id().isNull(),
        no_hits=sessions.n_hits() == 0,
        quarantined=sessions.rejected(),
    )
    latest = F.col("latest")
    deadline = F.timestamp_add("HOUR", F.lit(3), F.date_add(latest["date"], 2).cast("timestamp_ntz"))
    return per_session.groupBy(latest["date"].alias("date")).agg(
        F.sum("deliveries").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("sessions"),
        (F.sum("deliveries") - F.sum("copies")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("copies") >= 2).cast("bigint").alias("redelivered"),
        F.count_if(latest["anonymous"]).cast("bigint").alias("anonymous"),
        F.count_if(latest["no_hits"]).cast("bigint").alias("no_hits"),
        F.count_if(latest["exportedAt"] >= deadline).cast("bigint").alias("late"),
        F.count_if(latest["quarantined"]).cast("bigint").alias("quarantined"),
    )


def quarantine_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rejected by validation (latest copies), one row per reason."""
    raw = sessions.raw(spark, tables_dir).select(
        "session_id", "exportedAt", F.col("day").alias("date"), sessions.problems().alias("problems")
    )
    latest = sessions.latest_copies(raw)
    return latest.select("session_id", "date", F.explode("problems").alias("p")).select(
        "session_id", "date", F.col("p.reason").alias("reason"), F.col("p.n").alias("n")
    )


def portfolio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding count and flags for every distinct raw portfolio text.

    The distinct texts are few next to the sessions, so the parsing runs after
    the count, once per text.
    """
    counts = (
        sessions.clean(spark, tables_dir, portfolio=sessions.portfolio())
        .where(F.col("portfolio").isNotNull())
        .groupBy(F.col("portfolio").alias("raw_portfolio"))
        .agg(F.count("*").cast("bigint").alias("sessions"))
    )
    norm = pf.normalize(F.col("raw_portfolio"))
    return counts.select(
        "raw_portfolio",
        norm.alias("portfolio"),
        pf.holding_count(norm).alias("n_portfolios"),
        *pf.holding_flags(norm),
        "sessions",
    )


# DuckDB formulations of the jobs above, kept as independent checks.
SCAN_SESSIONS_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + """
SELECT session_id, day AS date, user_id, CAST(n_hits AS BIGINT) AS n_hits
FROM session_facts WHERE day BETWEEN DATE '2024-05-01' AND DATE '2024-06-29'"""
)

SESSION_DIMENSIONS_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + """
SELECT session_id, day AS date, user_id, user_type, investor, portfolio, n_hits > 0 AS has_hits
FROM session_facts"""
)

EXPLODE_HITS_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + """
SELECT session_id, CAST(position AS BIGINT) AS position, hitNumber, day AS date, user_id, category, action, section
FROM hit_rows WHERE day BETWEEN DATE '2024-05-01' AND DATE '2024-06-29'"""
)

DEDUPE_SESSIONS_SQL = """
SELECT session_id, max_by(strptime(date, '%Y%m%d')::DATE, exportedAt) AS date, max(exportedAt) AS exportedAt,
    CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT exportedAt) AS BIGINT) AS copies
FROM ga_sessions GROUP BY session_id"""

QUARANTINE_SESSIONS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY exportedAt DESC) AS rn FROM ga_sessions
    ) WHERE rn = 1
),
counted AS (
    SELECT session_id, strptime(date, '%Y%m%d')::DATE AS date,
        len(list_filter(customDimensions, lambda d: d.index = 2)) AS c2,
        len(list_filter(customDimensions, lambda d: d.index = 19)) AS c19,
        len(list_filter(customDimensions, lambda d: d.index = 35)) AS c35,
        len(list_filter(customDimensions, lambda d: d.index = 36)) AS c36,
        coalesce(list_max(list_transform(hits, lambda h: coalesce(len(list_filter(h.customDimensions, lambda d: d.index = 4)), 0))), 0) AS c4
    FROM latest
)
SELECT session_id, date, 'duplicate_dimension_2' AS reason, CAST(c2 AS BIGINT) AS n FROM counted WHERE c2 >= 2
UNION ALL SELECT session_id, date, 'duplicate_dimension_19', c19 FROM counted WHERE c19 >= 2
UNION ALL SELECT session_id, date, 'duplicate_dimension_35', c35 FROM counted WHERE c35 >= 2
UNION ALL SELECT session_id, date, 'duplicate_dimension_36', c36 FROM counted WHERE c36 >= 2
UNION ALL SELECT session_id, date, 'duplicate_hit_section', c4 FROM counted WHERE c4 >= 2"""

SESSION_QUALITY_REPORT_SQL = """
WITH per_session AS (
    SELECT session_id, count(*) AS deliveries, count(DISTINCT exportedAt) AS copies,
        arg_max(strptime(date, '%Y%m%d')::DATE, exportedAt) AS date,
        max(exportedAt) AS exportedAt,
        arg_max(len(list_filter(customDimensions, lambda d: d.index = 19)) = 0, exportedAt) AS anonymous,
        arg_max(coalesce(len(hits), 0) = 0, exportedAt) AS no_hits,
        arg_max(
            len(list_filter(customDimensions, lambda d: d.index = 2)) >= 2
            OR len(list_filter(customDimensions, lambda d: d.index = 19)) >= 2
            OR len(list_filter(customDimensions, lambda d: d.index = 35)) >= 2
            OR len(list_filter(customDimensions, lambda d: d.index = 36)) >= 2
            OR coalesce(list_max(list_transform(hits, lambda h: coalesce(len(list_filter(h.customDimensions, lambda d: d.index = 4)), 0))), 0) >= 2,
            exportedAt) AS quarantined
    FROM ga_sessions GROUP BY session_id
)
SELECT date, CAST(sum(deliveries) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS sessions,
    CAST(sum(deliveries) - sum(copies) AS BIGINT) AS repeated_rows,
    CAST(count_if(copies >= 2) AS BIGINT) AS redelivered,
    CAST(count_if(anonymous) AS BIGINT) AS anonymous,
    CAST(count_if(no_hits) AS BIGINT) AS no_hits,
    CAST(count_if(exportedAt >= date + INTERVAL 2 DAY + INTERVAL 3 HOUR) AS BIGINT) AS late,
    CAST(count_if(quarantined) AS BIGINT) AS quarantined
FROM per_session GROUP BY date"""

PORTFOLIO_FEATURES_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + """
SELECT raw_portfolio, p AS portfolio,
    CAST(CASE WHEN p = 'sin_tenencia' THEN 0 ELSE len(string_split(p, ' ')) END AS BIGINT) AS n_portfolios,
    CAST(contains(p, 'acciones-ars') AS BIGINT) AS acciones_ars,
    CAST(contains(p, 'plazos-fijos-usd') AS BIGINT) AS plazos_fijos_usd,
    CAST(contains(p, 'plazos-fijos-ars') AS BIGINT) AS plazos_fijos_ars,
    CAST(contains(p, 'bonos-usd') AS BIGINT) AS bonos_usd,
    CAST(contains(p, 'bonos-ars') AS BIGINT) AS bonos_ars,
    CAST(contains(p, 'fima-usd') AS BIGINT) AS fima_usd,
    CAST(contains(p, 'fima-ars') AS BIGINT) AS fima_ars,
    CAST(contains(p, 'cedears-ars') AS BIGINT) AS cedears_ars,
    CAST(contains(p, 'cedears-usd') AS BIGINT) AS cedears_usd,
    sessions
FROM (
    SELECT raw_portfolio, sessions,
        CASE WHEN starts_with(p0, ' ') THEN substr(p0, 2) ELSE p0 END AS p
    FROM (
        SELECT portfolio AS raw_portfolio, CAST(count(*) AS BIGINT) AS sessions,
            replace(portfolio, 'sin tenencia', 'sin_tenencia') AS p0
        FROM session_facts WHERE portfolio IS NOT NULL GROUP BY portfolio
    )
)"""
)


# Tracked events of the funnel report: (name, category).
FUNNEL_EVENTS = (("transfer", config.TRANSFER_CATEGORY), ("deposit", config.CONVERSION_CATEGORY))


def _folded(text):
    return F.lower(F.trim(text))


def event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly funnel of the tracked operations with a spelling check.

    For every outcome week (Sunday W, days W-7..W-1) and tracked operation:
    hits started, succeeded (exact spelling, what the features count),
    succeeded only after case and space folding (missed by the features),
    errors and cancels, and identified users with an exact success.  Each
    clean session is summarised row-locally first, so only a few numbers
    per session and operation reach the shuffle.
    """
    hits = sessions.hit_records()

    def counts(category: str):
        def exact_cat(h):
            return h["category"] == F.lit(category)

        def folded_cat(h):
            return _folded(h["category"]) == F.lit(category.lower())

        def exact_success(h):
            return exact_cat(h) & (h["action"] == F.lit(config.SUCCESS_ACTION))

        def action(h):
            return _folded(h["action"])

        def n(pred):
            return F.coalesce(F.array_size(F.filter(hits, pred)), F.lit(0)).cast("bigint")

        return (
            n(lambda h: folded_cat(h) & (action(h) == "start")),
            n(exact_success),
            n(lambda h: folded_cat(h) & (action(h) == "success") & ~exact_success(h)),
            n(lambda h: folded_cat(h) & (action(h) == "error")),
            n(lambda h: folded_cat(h) & (action(h) == "cancel")),
        )

    per_session = []
    for name, category in FUNNEL_EVENTS:
        started, succeeded, variant, errors, cancels = counts(category)
        per_session.append(
            F.struct(
                F.lit(name).alias("event"),
                started.alias("started"),
                succeeded.alias("succeeded"),
                variant.alias("succeeded_variant_spelling"),
                errors.alias("errors"),
                cancels.alias("cancels"),
            )
        )
    clean = sessions.clean(spark, tables_dir, user_id=sessions.user_id(), funnel=F.array(*per_session))
    rows = clean.select(
        F.next_day("date", "Sun").alias("week"), "user_id", F.explode("funnel").alias("e")
    ).select("week", "user_id", "e.*")
    return rows.groupBy("week", "event").agg(
        F.sum("started").cast("bigint").alias("started"),
        F.sum("succeeded").cast("bigint").alias("succeeded"),
        F.sum("succeeded_variant_spelling").cast("bigint").alias("succeeded_variant_spelling"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.sum("cancels").cast("bigint").alias("cancels"),
        F.count_distinct(F.when(F.col("succeeded") > 0, F.col("user_id"))).cast("bigint").alias("converters"),
    )


EVENT_FUNNEL_SQL = (
    "WITH " + CLEAN_SESSIONS_SQL + """,
per_hit AS (
    SELECT f.session_id, CAST(f.day + INTERVAL 1 DAY * (7 - dayofweek(f.day)) AS DATE) AS week, f.user_id,
        h.category, h.action,
        unnest([{'event': 'transfer', 'category': 'OP :: Transferencias a terceros'},
                {'event': 'deposit', 'category': 'OP :: Constituir plazo fijo'}]) AS t
    FROM session_facts f LEFT JOIN hit_rows h ON h.session_id = f.session_id
),
per_session AS (
    SELECT week, user_id, t.event AS event,
        count_if(lower(trim(category)) = lower(t.category) AND lower(trim(action)) = 'start') AS started,
        count_if(category = t.category AND action = 'Success') AS succeeded,
        count_if(lower(trim(category)) = lower(t.category) AND lower(trim(action)) = 'success'
                 AND NOT (category = t.category AND action = 'Success')) AS succeeded_variant_spelling,
        count_if(lower(trim(category)) = lower(t.category) AND lower(trim(action)) = 'error') AS errors,
        count_if(lower(trim(category)) = lower(t.category) AND lower(trim(action)) = 'cancel') AS cancels
    FROM per_hit
    GROUP BY session_id, week, user_id, t.event
)
SELECT week, event, CAST(sum(started) AS BIGINT) AS started, CAST(sum(succeeded) AS BIGINT) AS succeeded,
    CAST(sum(succeeded_variant_spelling) AS BIGINT) AS succeeded_variant_spelling,
    CAST(sum(errors) AS BIGINT) AS errors, CAST(sum(cancels) AS BIGINT) AS cancels,
    CAST(count(DISTINCT CASE WHEN succeeded > 0 THEN user_id END) AS BIGINT) AS converters
FROM per_session GROUP BY week, event"""
)
