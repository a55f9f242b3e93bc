"""Operators over the stored score table (user_id, proba, model, predicted_week).

The table is meant to hold one current row per user, but repeated users
occur; :func:`latest` reduces it deterministically before any join on
``user_id``, so joins see a unique key on the table side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions import dates

COLUMNS = ("user_id", "proba", "model", "predicted_week")
_NO_DATE = 1 << 40


def latest(predictions: DataFrame) -> DataFrame:
    """One row per user_id: latest predicted_week (read with or without zero
    padding; unreadable text ranks last), then non-NULL proba, then higher
    proba, then model ascending.  Values come back unchanged; ``copies``
    counts the user's stored rows.

    A ``min`` over an ordering struct replaces a window, so the reduction
    aggregates partially before the shuffle.
    """
    day = dates.loose_iso_date(F.col("predicted_week"))
    order = F.struct(
        F.coalesce(-F.unix_date(day).cast("bigint"), F.lit(_NO_DATE)).alias("k_week"),
        F.col("proba").isNull().alias("k_null"),
        (-F.col("proba")).alias("k_proba"),
        F.col("model").alias("model"),
        F.col("predicted_week").alias("predicted_week"),
        F.col("proba").alias("proba"),
    )
    return predictions.groupBy("user_id").agg(F.min(order).alias("w"), F.count("*").cast("bigint").alias("copies")).select(
        "user_id",
        F.col("w.proba").alias("proba"),
        F.col("w.model").alias("model"),
        F.col("w.predicted_week").alias("predicted_week"),
        "copies",
    )


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new scores into stored ones, both unique on user_id.

    Per column the new value wins when it is not NULL; users only on one side
    keep their row as it is.  A full outer join keyed on user_id: both sides
    are shuffled once on the key.
    """
    o = old.select(*[F.col(c).alias(f"old_{c}") if c != "user_id" else F.col(c) for c in COLUMNS])
    n = new.select(*[F.col(c).alias(f"new_{c}") if c != "user_id" else F.col(c) for c in COLUMNS])
    merged = o.join(n, "user_id", "full")
    return merged.select(
        "user_id",
        *[F.coalesce(F.col(f"new_{c}"), F.col(f"old_{c}")).alias(c) for c in COLUMNS[1:]],
    )


def overlaid(table: DataFrame, layers: Sequence[DataFrame]) -> DataFrame:
    """The score table with later scores laid over it, oldest first; each part
    is unique on user_id.

    The same rule as :func:`upsert`, for any number of merges at once: per
    column the newest value that is not NULL wins."""
    if not layers:
        return table
    parts = [part.select(*COLUMNS, F.lit(n).alias("_layer")) for n, part in enumerate([table, *layers])]
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("_layer", c)))[c].alias(c) for c in COLUMNS[1:]]
    return reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(*newest)


def lookup(requests: DataFrame, current: DataFrame, *keep: str) -> DataFrame:
    """Answer each request (unique request_id) from the current scores.

    Matching is plain equality on the raw text: no trimming or folding, and a
    NULL id matches nothing.  The test account is asked for often; the
    score side holds one row per user, and adaptive execution splits a hot
    request partition in this outer join.  ``keep`` names request columns
    carried to the answer.
    """
    scores = current.select("user_id", "proba", "predicted_week", F.lit(True).alias("_hit"))
    return requests.join(scores, "user_id", "left").select(
        "request_id",
        "user_id",
        *keep,
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "proba",
        "predicted_week",
    )


def unique_requests(requests: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows sharing a request_id are copies."""
    return requests.dropDuplicates(["request_id"])
