"""Sessions stored in buckets.  All sessions are made up for the tests."""

import datetime as dt
import os

from propensa.plans import ingest
from propensa.sources import store, tables
from tests import builders


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_copies_need_no_shuffle(spark, scratch):
    table = os.path.join(scratch, "ga_sessions.parquet")

    def deliver(rows):
        spark.createDataFrame(rows, tables.SESSIONS).coalesce(1).write.mode("append").parquet(table)

    target, week = store.Store(root=f"{scratch}/store"), dt.date(2024, 3, 18)
    deliver(builders.HAND_WORKED)
    first = ingest.stored_sessions(spark, scratch, week, target, buckets=4)
    assert rows_of(first) == rows_of(ingest.scan_sessions(spark, scratch, week)) != []
    corrected = builders.session(5, "2024-02-01", "someone-else", hits=["V/a", "V/b"], exported_at=dt.datetime(2024, 3, 15))
    deliver([corrected, builders.session(40, "2024-02-01", "u7", hits=["V/a"])])
    again = ingest.stored_sessions(spark, scratch, week, target, buckets=4)
    assert (5, dt.date(2024, 2, 1), "someone-else", 2) in rows_of(again)
    assert rows_of(again) == rows_of(ingest.scan_sessions(spark, scratch, week))
    assert "Exchange" not in plan_of(again) and "Exchange" in plan_of(ingest.scan_sessions(spark, scratch, week))
    # Another application knows nothing of the table but its folder.
    for name in spark.catalog.listTables():
        if name.name.startswith("sessions_"):
            spark.sql(f"DROP TABLE {name.name}")
    assert rows_of(ingest.stored_sessions(spark, scratch, week, target, buckets=4)) == rows_of(again)


def test_stored_sessions_equal_a_scan(spark, odd, scratch):
    target = store.Store(root=scratch)
    assert rows_of(ingest.stored_sessions(spark, odd, target=target, buckets=4)) == rows_of(ingest.scan_sessions(spark, odd))
