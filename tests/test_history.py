"""Past answers and evaluations from the history of scoring runs.  All rows are
made up for the tests."""

import datetime as dt

from propensa.operators import predictions as preds
from propensa.plans import evaluation, history
from propensa.sources import tables
from tests import builders

RUNS = "user_id string, predicted_week date, scored_at timestamp_ntz, proba double, model string"


def test_answers_at_the_time(spark, scratch):
    week, at, day = dt.date(2024, 3, 10), dt.datetime(2024, 3, 11, 9), dt.timedelta(days=1)
    runs = [("a", week, at, 0.2, "m1"), ("a", week, at, 0.2, "m1"), ("a", week + 7 * day, at + 7 * day, None, "m2"), ("b", week + 7 * day, at + 7 * day, None, "m2")]
    builders.write_table(spark, scratch, "score_history", runs, RUNS)
    asked = [(1, at - day, "a"), (2, at, "a"), (3, at + 8 * day, "a"), (4, at + 8 * day, "b"), (5, at + 8 * day, " a"), (6, at, None)]
    builders.write_table(spark, scratch, "lookup_requests", [(*r, "crm") for r in [*asked, asked[2]]], tables.LOOKUP_REQUESTS)
    got = {r["request_id"]: tuple(r)[3:] for r in history.audit_lookups(spark, scratch).collect()}
    missing = (False, None, None, None)
    assert got == {1: missing, 2: (True, 0.2, "m1", week), 3: (True, 0.2, "m2", week + 7 * day), 4: (True, None, "m2", week + 7 * day), 5: missing, 6: missing}


def test_evaluations_equal_those_of_the_table_at_the_time(spark, sf001):
    got = {}
    for r in history.repeat_evaluations(spark, sf001).collect():
        got.setdefault(r["predicted_week"], []).append(r)
    rows = spark.read.parquet(tables.table_path(sf001, "score_history")).distinct().collect()
    weeks = sorted({r["predicted_week"] for r in rows})
    assert set(got) <= set(weeks) and len(got) > 5
    for week in (weeks[0], weeks[4], weeks[-1]):
        end = min((r["scored_at"] for r in rows if r["predicted_week"] > week), default=dt.datetime.max)
        table = {}
        for r in sorted((r for r in rows if r["scored_at"] < end), key=lambda r: (r["scored_at"], r["predicted_week"])):
            before = table.get(r["user_id"], (None, None))
            proba = r["proba"] if r["proba"] is not None else before[1]
            table[r["user_id"]] = (r["user_id"], proba, r["model"], r["predicted_week"].isoformat())
        stored = spark.createDataFrame(list(table.values()), ", ".join(f"{c} {'double' if c == 'proba' else 'string'}" for c in preds.COLUMNS))
        assert sorted(got.get(week, [])) == sorted(evaluation.evaluate(spark, sf001, stored, week + dt.timedelta(days=7)).collect())
