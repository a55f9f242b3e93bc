"""Per-user features and labels from clean session facts.

Input frames come from :func:`propensa.sources.sessions.activity_facts`: one
row per clean session with its profile dimensions and row-local hit totals.
All operators accept extra grouping ``keys`` (an anchor date, a week) so that
several anchors are computed in one pass over the sessions.

Every per-user summary is one two-level aggregation: first by (user,
section) over the sessions exploded by their distinct sections, then by user.
That gives sums, the exact distinct-section count and the latest profile from
a single scan and a single dedupe, and the first level spreads a user who owns
a large share of all sessions over tasks by section.  Both levels aggregate
partially before their shuffle.  The latest profile is a ``min`` over a
struct ordered (newest day, type, investor flag, portfolio) with NULL first,
which replaces a window and keeps the same tie-break.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa import config
from propensa.functions import portfolio as pf


def identified(facts: DataFrame) -> DataFrame:
    """Sessions of identified users that have at least one hit."""
    return facts.where(F.col("user_id").isNotNull() & (F.col("n_hits") > 0))


def profile_struct() -> Column:
    """Ordering key of a daily profile: newest day first, then the smallest
    (type, investor, raw portfolio), NULL first, after the defaults."""
    return F.struct(
        (-F.unix_date(F.col("date"))).alias("neg_day"),
        F.coalesce(F.col("user_type"), F.lit(config.USER_TYPE_MISSING)).alias("user_type"),
        F.coalesce(F.col("investor"), F.lit(config.INVESTOR_MISSING)).alias("inversor"),
        F.col("portfolio").alias("portfolio"),
    )


def user_summary(
    facts: DataFrame,
    keys: Sequence[str] = (),
    feature_days: Column | None = None,
    label_days: Column | None = None,
) -> DataFrame:
    """Per (keys, user): activity totals, distinct sections and latest profile
    over the sessions matching ``feature_days``; with ``label_days``, also the
    conversion label over those sessions and a flag of label-window activity.

    ``profile`` is NULL for users without feature-window sessions.
    """
    in_feat = feature_days if feature_days is not None else F.lit(True)
    rows = identified(facts).select("*", F.posexplode_outer("sections").alias("pos", "section"))
    once = in_feat & (F.col("pos").isNull() | (F.col("pos") == 0))
    level1 = [
        F.sum(F.when(once, F.col("transfers"))).alias("t"),
        F.sum(F.when(once, F.col("conversions"))).alias("c"),
        F.max(F.when(in_feat, F.col("investment").cast("bigint"))).alias("inv"),
        F.min(F.when(in_feat, profile_struct())).alias("profile"),
        F.max(F.when(in_feat & F.col("section").isNotNull(), F.lit(1))).alias("seen"),
    ]
    level2 = [
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("transferencias"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("pf"),
        F.coalesce(F.max("inv"), F.lit(0)).cast("bigint").alias("seccion_inversiones"),
        F.count(F.when(F.col("seen") == 1, F.lit(1))).cast("bigint").alias("distinct_sections"),
        F.min("profile").alias("profile"),
    ]
    if label_days is not None:
        level1.append(F.max(F.when(label_days, (F.col("conversions") > 0).cast("bigint"))).alias("lab"))
        level2.append(F.max("lab").alias("label"))
    return (
        rows.groupBy(*keys, "user_id", "section")
        .agg(*level1)
        .groupBy(*keys, "user_id")
        .agg(*level2)
    )


def user_activity(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Transfers, conversions, distinct sections and the investment-section
    flag per identified user with at least one hit."""
    return user_summary(facts, keys).select(
        *keys, "user_id", "transferencias", "pf", "distinct_sections", "seccion_inversiones"
    )


def daily_profiles(facts: DataFrame) -> DataFrame:
    """Distinct (day, user, type, investor flag, raw portfolio) rows."""
    p = profile_struct()
    return identified(facts).select(
        "date", "user_id", p["user_type"].alias("user_type"), p["inversor"].alias("inversor"), "portfolio"
    ).distinct()


def latest_profile(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each user's profile from the latest active day, portfolio normalised."""
    latest = identified(facts).groupBy(*keys, "user_id").agg(F.min(profile_struct()).alias("profile"))
    return latest.select(
        *keys,
        "user_id",
        F.date_from_unix_date(-F.col("profile.neg_day")).alias("latest_date"),
        F.col("profile.user_type").alias("user_type"),
        F.col("profile.inversor").alias("inversor"),
        pf.normalize(F.col("profile.portfolio")).alias("portfolio"),
    )


def user_type_code(user_type: Column) -> Column:
    expr = F.lit(config.USER_TYPE_OTHER)
    for name, code in reversed(config.USER_TYPE_CODES):
        expr = F.when(user_type == F.lit(name), F.lit(code)).otherwise(expr)
    return expr.cast("bigint")


def feature_columns(summary: DataFrame, stamp: Column) -> list[Column]:
    """The scoring-feature columns, in table order, from a user summary."""
    portfolio = pf.normalize(F.col("profile.portfolio"))
    return [
        stamp.cast("date").alias("query_date"),
        F.col("user_id"),
        pf.holding_count(portfolio).alias("n_portfolios"),
        *pf.holding_flags(portfolio),
        F.when(F.col("profile.inversor") == F.lit(config.INVESTOR_YES), F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("inversor"),
        user_type_code(F.col("profile.user_type")).alias("user_type"),
        F.col("pf"),
        F.col("transferencias"),
        F.col("distinct_sections"),
        F.col("seccion_inversiones"),
    ]


def feature_rows(facts: DataFrame, query_date: dt.date) -> DataFrame:
    """One scoring-feature row per identified user active in ``facts``."""
    summary = user_summary(facts)
    return summary.select(*feature_columns(summary, F.lit(query_date)))


def training_rows(
    facts: DataFrame, feature_days: Column, label_days: Column, keys: Sequence[str] = (), stamp: Column | None = None
) -> DataFrame:
    """Feature rows over ``feature_days`` joined (within one aggregation) to
    the label over ``label_days``; users active in only one window drop out."""
    return labelled(user_summary(facts, keys, feature_days, label_days), stamp if stamp is not None else F.col(keys[0]))


def labelled(summary: DataFrame, stamp: Column) -> DataFrame:
    """Feature columns and label of the users of a summary that have both."""
    summary = summary.where(F.col("profile").isNotNull() & F.col("label").isNotNull())
    return summary.select(*feature_columns(summary, stamp), F.col("label").cast("bigint").alias("label"))


def outcomes(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """1 if the identified user had a successful conversion among the window's
    hits, 0 if active without one; inactive users are absent."""
    return identified(facts).groupBy(*keys, "user_id").agg(
        F.max((F.col("conversions") > 0).cast("bigint")).alias("label")
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Rows of a feature table from outside that have no missing value in any
    column, with the label read as a whole number.  Empty text is a value."""
    return rows.na.drop(how="any").withColumn("label", F.col("label").cast("bigint"))
