"""Feature and label jobs on hand-worked sessions: window edges, missing
values, same-day ties, portfolio spacing and validation."""

import datetime as dt

import pytest

from propensa.plans import features, ingest
from tests import builders

TRAIN_ANCHOR = dt.date(2024, 3, 17)
SCORE_WEEK = dt.date(2024, 3, 18)
FLAGS = (
    "acciones_ars", "plazos_fijos_usd", "plazos_fijos_ars", "bonos_usd", "bonos_ars",
    "fima_usd", "fima_ars", "cedears_ars", "cedears_usd",
)


@pytest.fixture(scope="module")
def hand_worked(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand_worked"))
    builders.write_sessions(spark, folder, builders.HAND_WORKED)
    return folder


def _by_user(df):
    return {r["user_id"]: r.asDict() for r in df.collect()}


def _flags(row):
    return {f for f in FLAGS if row[f] == 1}


def test_training_rows(spark, hand_worked):
    rows = _by_user(features.training_set(spark, hand_worked, TRAIN_ANCHOR))
    assert set(rows) == {"u1", "u2"}
    u1, u2 = rows["u1"], rows["u2"]
    assert (u1["n_portfolios"], _flags(u1)) == (2, {"acciones_ars", "fima_usd"})
    assert (u1["inversor"], u1["user_type"], u1["pf"], u1["transferencias"]) == (1, 2, 1, 2)
    assert (u1["distinct_sections"], u1["seccion_inversiones"], u1["label"]) == (2, 1, 1)
    assert (u2["n_portfolios"], _flags(u2), u2["inversor"], u2["user_type"]) == (0, set(), 0, 3)
    assert (u2["pf"], u2["transferencias"], u2["distinct_sections"], u2["label"]) == (0, 0, 1, 0)
    assert all(r["query_date"] == TRAIN_ANCHOR for r in rows.values())


def test_scoring_rows(spark, hand_worked):
    rows = _by_user(features.scoring_features(spark, hand_worked, SCORE_WEEK))
    assert set(rows) == {"u1", "u2", "u3", "u4", "u5"}
    expected = {
        "u1": (1, {"bonos_ars"}, 1, 2, 1, 1, 1, 0),
        "u2": (0, set(), 0, 1, 1, 0, 1, 0),
        "u3": (1, set(), 0, 1, 0, 1, 1, 0),
        "u4": (2, {"cedears_ars"}, 0, 3, 1, 0, 1, 0),
        "u5": (1, {"bonos_ars"}, 0, 2, 0, 0, 2, 0),
    }
    for user, (n, flags, inv, utype, pf, tr, ds, si) in expected.items():
        r = rows[user]
        got = (r["n_portfolios"], _flags(r), r["inversor"], r["user_type"], r["pf"], r["transferencias"],
               r["distinct_sections"], r["seccion_inversiones"])
        assert got == (n, flags, inv, utype, pf, tr, ds, si), user


def test_sessions_outside_the_window_change_nothing(spark, hand_worked, tmp_path):
    extra = builders.HAND_WORKED + [
        builders.session(90, "2024-03-18", "u1", "OTRO", "si", "bonos-usd", ["C/inversiones"]),
        builders.session(91, "2024-01-10", "u1", "OTRO", "si", "bonos-usd", ["C/inversiones"]),
    ]
    builders.write_sessions(spark, str(tmp_path), extra)
    before = sorted(features.scoring_features(spark, hand_worked, SCORE_WEEK).collect())
    after = sorted(features.scoring_features(spark, str(tmp_path), SCORE_WEEK).collect())
    assert before == after


def test_repeated_dimension_quarantines_the_session(spark, tmp_path):
    rows = [
        builders.session(1, "2024-03-12", "u1", "MASIVO", "si", "bonos-ars", ["C/home"]),
        builders.session(2, "2024-03-11", "u2", "MASIVO", "si", None, ["C/home"], extra_dims=[(19, "u9")]),
        builders.session(3, "2024-03-11", "u3", "MASIVO", "si", None, ["C/home"]),
    ]
    builders.write_sessions(spark, str(tmp_path), rows)
    users = {r["user_id"] for r in features.weekly_outcomes(spark, str(tmp_path), SCORE_WEEK).collect()}
    assert users == {"u1", "u3"}
    reasons = [(r["session_id"], r["reason"], r["n"]) for r in ingest.quarantine_sessions(spark, str(tmp_path)).collect()]
    assert reasons == [(2, "duplicate_dimension_19", 2)]


def test_redelivered_copy_counts_once(spark, tmp_path):
    first = builders.session(1, "2024-03-12", "u1", "MASIVO", "si", None, ["T/home", "C/home"])
    later = builders.session(
        1, "2024-03-12", "u1", "MASIVO", "si", None, ["T/home", "C/home"],
        exported_at=dt.datetime(2024, 3, 15, 8, 0),
    )
    builders.write_sessions(spark, str(tmp_path), [first, first, later])
    row = features.user_activity(spark, str(tmp_path), SCORE_WEEK).collect()
    assert [(r["transferencias"], r["pf"]) for r in row] == [(1, 1)]
    report = ingest.session_quality_report(spark, str(tmp_path)).collect()[0]
    assert (report["rows"], report["sessions"], report["repeated_rows"], report["redelivered"], report["late"]) == (
        3, 1, 1, 1, 1,
    )


def test_backfill_equals_single_anchor_runs(spark, sf001):
    anchors = [dt.date(2024, 5, 6), dt.date(2024, 6, 3)]
    together = sorted(features.training_sets(spark, sf001, anchors).collect())
    apart = sorted(r for a in anchors for r in features.training_set(spark, sf001, a).collect())
    assert together == apart


def test_event_funnel_counts_spelling_variants_apart(spark, tmp_path):
    # Made-up hits: exact, case-variant and failed transfer events.
    rows = [
        (1, "20240311", [(19, "u1")], [
            (1, {"eventCategory": "OP :: Transferencias a terceros", "eventAction": "Start"}, []),
            (2, {"eventCategory": "OP :: Transferencias a terceros", "eventAction": "Success"}, []),
            (3, {"eventCategory": "op :: transferencias a terceros", "eventAction": "success"}, []),
            (4, {"eventCategory": "OP :: Transferencias a terceros", "eventAction": "Error"}, []),
            (5, {"eventCategory": "OP :: Constituir plazo fijo", "eventAction": "Cancel"}, []),
        ], dt.datetime(2024, 3, 12, 5)),
    ]
    from propensa.sources import tables

    builders.write_table(spark, str(tmp_path), "ga_sessions", rows, tables.SESSIONS)
    got = {r["event"]: r for r in ingest.event_funnel(spark, str(tmp_path)).collect()}
    t, d = got["transfer"], got["deposit"]
    assert t["week"] == dt.date(2024, 3, 17)
    assert (t["started"], t["succeeded"], t["succeeded_variant_spelling"], t["errors"], t["cancels"], t["converters"]) == (1, 1, 1, 1, 0, 1)
    assert (d["succeeded"], d["cancels"], d["converters"]) == (0, 1, 0)


def test_drop_incomplete(spark):
    rows = [("a", 1, "0"), ("b", None, "1"), ("", 2, "1"), ("NULL", 3, None)]
    got = features_of(spark.createDataFrame(rows, "user_id string, n_portfolios bigint, label string"))
    assert got == [("", 2, 1), ("a", 1, 0)]


def features_of(rows):
    from propensa.operators import features

    return sorted(tuple(r) for r in features.drop_incomplete(rows).collect())


def test_daily_profiles_by_hand(spark, scratch):
    s = builders.session
    builders.write_sessions(spark, scratch, [
        s(1, "2024-03-10", "u1", "MASIVO", "no", "bonos-ars", ["V/a"]),
        s(2, "2024-03-10", "u1", "MASIVO", "no", "bonos-ars", ["T/b"]),
        s(3, "2024-03-10", "u1", None, None, None, ["V/a"]),
        s(4, "2024-03-11", "u1", "MASIVO", "no", "bonos-ars", ["V/a"]),
        s(5, "2024-03-10", "u2", "MASIVO", "no", "", []),
        s(6, "2024-03-10", None, "MASIVO", "no", "", ["V/a"]),
        s(7, "2024-03-18", "u3", "MASIVO", "no", "", ["V/a"]),
    ])
    got = features.daily_profiles(spark, scratch, dt.date(2024, 3, 18)).collect()
    assert len(got) == 3
    assert {(r["date"].day, r["user_id"], r["portfolio"]) for r in got} == {(10, "u1", "bonos-ars"), (10, "u1", None), (11, "u1", "bonos-ars")}
