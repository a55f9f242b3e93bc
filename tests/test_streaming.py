"""Streams restart from their checkpoint without loss or double counting."""

import datetime as dt
import os

from pyspark.sql import functions as F

from propensa.sources import tables
from propensa.streaming import activity, lookups
from tests import builders


def _write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, tables.SESSIONS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_daily_activity_restart(spark, scratch):
    source = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    s = builders.session
    _write_part(spark, source, "part1", [
        s(1, "2024-03-10", "u1", hits=["C/home", "T/home"]),
        s(2, "2024-03-10", "u2", hits=["V/home"]),
        s(3, "2024-03-11", None, hits=["C/home"]),
    ])
    first = {r["date"]: tuple(r)[1:] for r in activity.daily_activity(spark, f"{source}/*", out).collect()}
    assert first[dt.date(2024, 3, 10)] == (2, 2, 1, 1)
    # A re-delivered copy, a late row for an earlier day and a rejected row.
    _write_part(spark, source, "part2", [
        s(1, "2024-03-10", "u1", hits=["C/home", "T/home"], exported_at=dt.datetime(2024, 3, 14)),
        s(4, "2024-03-10", "u1", hits=["C/home"], exported_at=dt.datetime(2024, 3, 20)),
        s(5, "2024-03-12", "u3", hits=[], extra_dims=[(19, "u4")]),
    ])
    again = {r["date"]: tuple(r)[1:] for r in activity.daily_activity(spark, f"{source}/*", out).collect()}
    assert again[dt.date(2024, 3, 10)] == (3, 2, 2, 1)
    assert again[dt.date(2024, 3, 11)] == (1, 0, 1, 0)
    assert dt.date(2024, 3, 12) not in again
    rerun = {r["date"]: tuple(r)[1:] for r in activity.daily_activity(spark, f"{source}/*", out).collect()}
    assert rerun == again


def test_user_activity_and_weekly_outcomes_restart(spark, scratch):
    source = os.path.join(scratch, "landing")
    s = builders.session
    _write_part(spark, source, "part1", [s(1, "2024-03-10", "u1", hits=["T/inversiones", "T/home"])])
    activity.user_activity(spark, f"{source}/*", os.path.join(scratch, "ua"))
    activity.weekly_outcomes(spark, f"{source}/*", os.path.join(scratch, "wo"))
    _write_part(spark, source, "part2", [
        s(1, "2024-03-10", "u1", hits=["T/inversiones", "T/home"], exported_at=dt.datetime(2024, 3, 13)),
        s(2, "2024-03-16", "u1", hits=["C/cuentas"]),
    ])
    ua = activity.user_activity(spark, f"{source}/*", os.path.join(scratch, "ua")).collect()
    assert [tuple(r) for r in ua] == [("u1", 2, dt.date(2024, 3, 16), 2, 1, 3, 1)]
    wo = activity.weekly_outcomes(spark, f"{source}/*", os.path.join(scratch, "wo")).collect()
    assert sorted(tuple(r) for r in wo) == [(dt.date(2024, 3, 17), "u1", 1)]


def test_lookup_stream_restart(spark, scratch):
    source = os.path.join(scratch, "requests")
    current = spark.createDataFrame([("a", 0.7, "m2", "2024-03-18")], "user_id string, proba double, model string, predicted_week string")
    ts = dt.datetime(2024, 3, 18, 10)
    spark.createDataFrame([(1, ts, "a", "crm"), (2, ts, "b", "crm")], tables.LOOKUP_REQUESTS).write.parquet(f"{source}/p1")
    lookups.lookup_stream(spark, f"{source}/*", current, os.path.join(scratch, "out"))
    spark.createDataFrame([(1, ts, "a", "crm"), (3, ts, None, "app")], tables.LOOKUP_REQUESTS).write.parquet(f"{source}/p2")
    got = lookups.lookup_stream(spark, f"{source}/*", current, os.path.join(scratch, "out"))
    assert sorted((r["request_id"], r["found"]) for r in got.collect()) == [(1, True), (2, False), (3, False)]
    assert got.where(F.col("request_id") == 1).count() == 1


def test_corrections_replace_earlier_copies(spark, scratch):
    """Session 1 is corrected and session 2 becomes invalid, in both orders of arrival."""
    s = builders.session
    old = [s(1, "2024-03-10", "u1", hits=["C/home"]), s(2, "2024-03-10", "u2", hits=["C/home"])]
    later = dt.datetime(2024, 3, 20)
    new = [
        s(1, "2024-03-10", "u3", hits=["V/home"], exported_at=later),
        s(2, "2024-03-10", "u2", hits=["C/home"], exported_at=later, extra_dims=[(19, "u4")]),
    ]
    for order, parts in (("forward", [old, new]), ("backward", [new, old])):
        source, out = os.path.join(scratch, order), os.path.join(scratch, order + "-out")
        for i, rows in enumerate(parts):
            _write_part(spark, source, f"part{i}", rows)
            got = activity.daily_activity(spark, f"{source}/*", out).collect()
        assert [tuple(r) for r in got] == [(dt.date(2024, 3, 10), 1, 1, 0, 0)]
        weeks = activity.weekly_outcomes(spark, f"{source}/*", out + "-weeks").collect()
        assert [tuple(r) for r in weeks] == [(dt.date(2024, 3, 17), "u3", 0)]


def test_replaced_file_starts_afresh(spark, scratch):
    source = os.path.join(scratch, "landing")
    s = builders.session
    _write_part(spark, source, "part1", [s(1, "2024-03-10", "u1", hits=["C/home"])])
    assert activity.daily_activity(spark, f"{source}/*").first()["sessions"] == 1
    _write_part(spark, source, "part2", [s(2, "2024-03-10", "u1", hits=["C/home"])])
    assert activity.daily_activity(spark, f"{source}/*").first()["sessions"] == 2
    _write_part(spark, source, "part1", [s(n, "2024-03-11", "u1", hits=["C/home"]) for n in (3, 4, 5)])
    got = {r["date"].day: r["sessions"] for r in activity.daily_activity(spark, f"{source}/*").collect()}
    assert got == {10: 1, 11: 3}


def test_replaced_scores_change_the_streamed_answers(spark, scratch):
    ts = dt.datetime(2024, 3, 18, 10)
    builders.write_table(spark, scratch, "lookup_requests", [(1, ts, "a", "crm")], tables.LOOKUP_REQUESTS)
    for proba in (0.1, 0.9):
        builders.write_table(spark, scratch, "predictions", [("a", proba, "m", "2024-03-18")], tables.PREDICTIONS)
        assert [r["proba"] for r in lookups.stream_lookup_probability(spark, scratch).collect()] == [proba]
