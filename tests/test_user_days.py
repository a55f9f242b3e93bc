"""Daily user states: equal to features from sessions, refreshed only where
deliveries changed.  All sessions are made up for the tests."""

import datetime as dt
import os

from propensa.plans import features
from propensa.sources import day_store, store, tables
from tests import builders


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_states_give_the_same_features(spark, sf001, odd, scratch):
    for name, folder in (("a", sf001), ("b", odd)):
        target = store.Store(root=f"{scratch}/{name}")
        got = features.refreshed_scoring_features(spark, folder, target=target)
        assert rows_of(got) == rows_of(features.scoring_features(spark, folder)) != []
        got = features.refreshed_training_set(spark, folder, target=target)
        assert rows_of(got) == rows_of(features.training_set(spark, folder)) != []


def test_only_changed_days_are_read(spark, scratch):
    table = os.path.join(scratch, "ga_sessions.parquet")

    def deliver(part, rows):
        spark.createDataFrame(rows, tables.SESSIONS).coalesce(1).write.mode("append").parquet(table)

    s, folder, week = builders.session, f"{scratch}/days", dt.date(2024, 3, 18)
    first, last = dt.date(2024, 1, 18), dt.date(2024, 3, 17)
    deliver(1, builders.HAND_WORKED)
    assert len(day_store.refresh(spark, scratch, folder, first, last)) == 11
    assert day_store.refresh(spark, scratch, folder, first, last) == []
    # A late session, an earlier delivery that arrives out of order, and a correction.
    deliver(2, [
        s(20, "2024-02-20", "u5", hits=["T/late"], exported_at=dt.datetime(2024, 3, 1)),
        s(21, "2024-03-10", "u9", hits=["V/home"], exported_at=dt.datetime(2024, 3, 10)),
        s(9, "2024-01-18", "u3", "EMINENT", "si", "bonos-ars", ["C/cuentas"], exported_at=dt.datetime(2024, 2, 1)),
    ])
    changed = day_store.refresh(spark, scratch, folder, first, last)
    assert changed == [dt.date(2024, 1, 18), dt.date(2024, 2, 20), dt.date(2024, 3, 10)]
    # A refresh that was stopped before its list of days was written.
    os.makedirs(f"{store.new_attempt(folder)}/states")
    target = store.Store(root=scratch, user_days_root=folder)
    assert rows_of(features.refreshed_scoring_features(spark, scratch, week, target)) == rows_of(features.scoring_features(spark, scratch, week))


def test_empty_table(spark, scratch):
    builders.write_sessions(spark, scratch, [])
    assert features.refreshed_scoring_features(spark, scratch, target=store.Store(root=f"{scratch}/store")).count() == 0
