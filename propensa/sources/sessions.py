"""Session ingest: date-range scan, validation and latest-copy dedupe.

Rows of the analytics export can arrive twice unchanged or be re-delivered
later with a newer ``exportedAt``; a *clean session* is the latest delivered
copy of a ``session_id`` that passes validation.  Validation rejects a session
that repeats one of the profile dimensions (2, 19, 35, 36) or whose hits
repeat the section dimension, because a lookup in such a record is ambiguous.

Everything a job needs from a session is computed row-locally (array
higher-order functions, no explode) *before* the dedupe, so the shuffle on
``session_id`` moves narrow rows instead of whole nested sessions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.functions import dates
from propensa.functions import dimensions as dims
from propensa.sources import tables


def _dims() -> Column:
    return F.col("customDimensions")


def _hits() -> Column:
    return F.col("hits")


def raw(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    days: Collection[dt.date] | None = None,
) -> DataFrame:
    """Delivered session rows whose day lies in ``[start, end]`` and, if given,
    is one of ``days``.

    The bound is applied to the ``yyyyMMdd`` text so that it reaches the
    Parquet scan (or prunes ``date`` partitions), then re-checked on the parsed
    day.  ``day`` is added as a DATE column.
    """
    return between(tables.sessions(spark, tables_dir), start, end, days)


def between(
    df: DataFrame, start: dt.date | None = None, end: dt.date | None = None, days: Collection[dt.date] | None = None
) -> DataFrame:
    """Delivered sessions of a range of days, with ``day`` (see :func:`raw`)."""
    if days is not None:
        df = df.where(F.col("date").isin([dates.shard_text(d) for d in days]))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(dates.shard_text(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(dates.shard_text(end)))
    df = df.withColumn("day", dates.shard_date(F.col("date")))
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end))
    return df


# ---------------------------------------------------------------- row-local facts


def user_id() -> Column:
    return dims.value(_dims(), config.DIM_USER_ID)


def user_type() -> Column:
    return dims.value(_dims(), config.DIM_USER_TYPE)


def investor() -> Column:
    return dims.value(_dims(), config.DIM_INVESTOR)


def portfolio() -> Column:
    return dims.value(_dims(), config.DIM_PORTFOLIO)


def n_hits() -> Column:
    return F.coalesce(F.array_size(_hits()), F.lit(0)).cast("bigint")


def _is_event(hit: Column, category: str) -> Column:
    info = hit["eventInfo"]
    return (info["eventCategory"] == F.lit(category)) & (info["eventAction"] == F.lit(config.SUCCESS_ACTION))


def successes(category: str) -> Column:
    """Hits of the session with the given category and a ``Success`` action."""
    return F.coalesce(F.array_size(F.filter(_hits(), lambda h: _is_event(h, category))), F.lit(0)).cast("bigint")


def _section(hit: Column) -> Column:
    return dims.value(hit["customDimensions"], config.HIT_DIM_SECTION)


def sections() -> Column:
    """Distinct non-NULL section values of the session's hits (empty array if none)."""
    return F.coalesce(
        F.array_distinct(F.filter(F.transform(_hits(), _section), lambda s: s.isNotNull())),
        F.array().cast("array<string>"),
    )


def visited(section: str) -> Column:
    return F.coalesce(F.exists(_hits(), lambda h: _section(h) == F.lit(section)), F.lit(False))


def sections_before(category: str) -> Column:
    """Section values in the order of the hits, up to the first success of
    ``category``; of all hits if there is none."""
    reached = F.array_position(F.transform(_hits(), lambda h: F.coalesce(_is_event(h, category), F.lit(False))), True)
    hits = F.when(reached > 0, F.slice(_hits(), F.lit(1), (reached - 1).cast("int"))).otherwise(_hits())
    return F.filter(F.transform(hits, _section), lambda s: s.isNotNull())


def hit_records() -> Column:
    """Hits reduced to the fields the features read."""
    return F.transform(
        _hits(),
        lambda h: F.struct(
            h["hitNumber"].alias("hitNumber"),
            h["eventInfo"]["eventCategory"].alias("category"),
            h["eventInfo"]["eventAction"].alias("action"),
            _section(h).alias("section"),
        ),
    )


def _repeats_section(hit: Column) -> Column:
    return dims.count(hit["customDimensions"], config.HIT_DIM_SECTION) >= 2


def problems() -> Column:
    """Validation failures of one delivered row: ``array<struct<reason, n>>``.

    The counts are only computed for the (rare) rows that fail a check.
    """
    checks = [
        F.when(
            dims.count(_dims(), i) >= 2,
            F.struct(F.lit(f"duplicate_dimension_{i}").alias("reason"), dims.count(_dims(), i).cast("bigint").alias("n")),
        )
        for i in config.VALIDATED_DIMENSIONS
    ]
    worst_hit = F.array_max(
        F.transform(_hits(), lambda h: dims.count(h["customDimensions"], config.HIT_DIM_SECTION))
    )
    checks.append(
        F.when(
            F.exists(_hits(), _repeats_section),
            F.struct(F.lit("duplicate_hit_section").alias("reason"), worst_hit.cast("bigint").alias("n")),
        )
    )
    return F.filter(F.array(*checks), lambda p: p.isNotNull())


def rejected() -> Column:
    """True when the row fails validation; short-circuits on the first
    failed check and builds no reason records."""
    failed = F.coalesce(F.exists(_hits(), _repeats_section), F.lit(False))
    for i in config.VALIDATED_DIMENSIONS:
        failed = (dims.count(_dims(), i) >= 2) | failed
    return failed


# ---------------------------------------------------------------- dedupe


def latest_copies(df: DataFrame, key: str = "session_id", order: str = "exportedAt") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` value.

    A ``max`` over a struct led by ``order`` picks that row; rows tied on
    ``order`` are copies of one delivery, so the rest of the struct only
    makes the choice deterministic.  The aggregation runs partially before
    the shuffle, which collapses most repeats map-side; it measured about
    twice as fast as ``max_by`` and slightly ahead of a ``row_number``
    window, which cannot drop repeats before its shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(F.col(order), *others)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in (order, *others)])
    )


def clean(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    days: Collection[dt.date] | None = None,
    **columns: Column,
) -> DataFrame:
    """One row per clean session of the days that :func:`raw` takes, with ``session_id``,
    ``date`` and the requested row-local ``columns``."""
    return cleaned(raw(spark, tables_dir, start, end, days), **columns)


def cleaned(delivered: DataFrame, **columns: Column) -> DataFrame:
    """The clean sessions among delivered rows with ``day``."""
    projected = delivered.select(
        "session_id",
        "exportedAt",
        F.col("day").alias("date"),
        rejected().alias("_rejected"),
        *[expr.alias(name) for name, expr in columns.items()],
    )
    return latest_copies(projected).where(~F.col("_rejected")).drop("_rejected", "exportedAt")


def activity_facts(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    days: Collection[dt.date] | None = None,
) -> DataFrame:
    """Clean sessions reduced to what the feature and label jobs aggregate."""
    return clean(
        spark,
        tables_dir,
        start,
        end,
        days,
        user_id=user_id(),
        user_type=user_type(),
        investor=investor(),
        portfolio=portfolio(),
        n_hits=n_hits(),
        transfers=successes(config.TRANSFER_CATEGORY),
        conversions=successes(config.CONVERSION_CATEGORY),
        sections=sections(),
        investment=visited(config.INVESTMENT_SECTION),
    )


# DuckDB formulation of the clean sessions, used as an independent check of
# the jobs above: a CTE list defining clean_sessions (latest copy, valid),
# session_facts (dimensions flattened) and hit_rows (one row per hit).
CLEAN_SESSIONS_SQL = """
clean_sessions AS (
    SELECT session_id, strptime(date, '%Y%m%d')::DATE AS day, customDimensions, hits, exportedAt
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY exportedAt DESC) AS copy_rank
        FROM ga_sessions
    )
    WHERE copy_rank = 1
      AND len(list_filter(customDimensions, lambda d: d.index = 2)) < 2
      AND len(list_filter(customDimensions, lambda d: d.index = 19)) < 2
      AND len(list_filter(customDimensions, lambda d: d.index = 35)) < 2
      AND len(list_filter(customDimensions, lambda d: d.index = 36)) < 2
      AND coalesce(list_max(list_transform(hits, lambda h: coalesce(len(list_filter(h.customDimensions, lambda d: d.index = 4)), 0))), 0) < 2
),
session_facts AS (
    SELECT session_id, day,
        list_filter(customDimensions, lambda d: d.index = 19)[1].value AS user_id,
        list_filter(customDimensions, lambda d: d.index = 2)[1].value AS user_type,
        list_filter(customDimensions, lambda d: d.index = 35)[1].value AS investor,
        list_filter(customDimensions, lambda d: d.index = 36)[1].value AS portfolio,
        coalesce(len(hits), 0) AS n_hits,
        hits
    FROM clean_sessions
),
hit_rows AS (
    SELECT session_id, day, user_id, pos AS position, h.hitNumber AS hitNumber,
        h.eventInfo.eventCategory AS category, h.eventInfo.eventAction AS action,
        list_filter(h.customDimensions, lambda d: d.index = 4)[1].value AS section
    FROM (
        SELECT session_id, day, user_id, unnest(hits) AS h, unnest(range(1, len(hits) + 1)) AS pos
        FROM session_facts
        WHERE n_hits > 0
    )
)"""
