"""Score table merge, snapshots, lookups and the as-of model choice."""

import datetime as dt
import os

import pytest

from propensa.operators import predictions as preds
from propensa.operators import registry as reg
from propensa.sources import store, tables
from tests import builders

SCHEMA = "user_id string, proba double, model string, predicted_week string"


def test_upsert_rules(spark):
    old = spark.createDataFrame(
        [("a", 0.2, "m1", "2024-03-11"), ("b", 0.4, "m1", "2024-03-11"), ("d", 0.3, "m1", "2024-03-11")], SCHEMA
    )
    new = spark.createDataFrame(
        [("a", 0.7, "m2", "2024-03-18"), ("c", 0.9, "m2", "2024-03-18"), ("d", None, "m2", "2024-03-18")], SCHEMA
    )
    merged = {r["user_id"]: tuple(r)[1:] for r in preds.upsert(old, new).collect()}
    assert merged == {
        "a": (0.7, "m2", "2024-03-18"),
        "b": (0.4, "m1", "2024-03-11"),
        "c": (0.9, "m2", "2024-03-18"),
        "d": (0.3, "m2", "2024-03-18"),
    }
    twice = {r["user_id"]: tuple(r)[1:] for r in preds.upsert(preds.upsert(old, new), new).collect()}
    assert twice == merged


def test_latest_row_per_user(spark):
    rows = spark.createDataFrame(
        [
            ("a", 0.1, "m1", "2024-6-9"),
            ("a", 0.2, "m2", "2024-06-02"),
            ("b", None, "m1", "2024-06-09"),
            ("b", 0.3, "m2", "2024-06-09"),
            ("c", 0.5, "m2", "2024-06-09"),
            ("c", 0.5, "m1", "2024-06-09"),
        ],
        SCHEMA,
    )
    got = {r["user_id"]: (r["proba"], r["model"], r["predicted_week"], r["copies"]) for r in preds.latest(rows).collect()}
    assert got == {"a": (0.1, "m1", "2024-6-9", 2), "b": (0.3, "m2", "2024-06-09", 2), "c": (0.5, "m1", "2024-06-09", 2)}


def test_lookup_is_exact_text_match(spark):
    current = spark.createDataFrame([("a", 0.7, "m2", "2024-03-18")], SCHEMA)
    # Made-up requests, including an injection-looking id.
    requests = spark.createDataFrame(
        [(1, "a"), (2, "z"), (3, '" OR "1"="1'), (4, None), (5, " a")], "request_id bigint, user_id string"
    )
    got = {r["request_id"]: (r["found"], r["proba"]) for r in preds.lookup(requests, current).collect()}
    assert got == {1: (True, 0.7), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_model_as_of(spark):
    registry = spark.createDataFrame(
        [("2024-02-17", "model-2024-02-17.pkl", 0.1, 0.1, 0.1, 0.1), ("2024-03-17", "model-2024-03-17.pkl", 0.1, 0.1, 0.1, 0.1),
         ("2024-03-17", "model-2024-03-17.zz.pkl", 0.1, 0.1, 0.1, 0.1)],
        tables.REGISTRY,
    )
    assert reg.model_for(registry, dt.date(2024, 3, 18))[0] == "model-2024-03-17.pkl"
    assert reg.model_for(registry, dt.date(2024, 3, 17))[0] == "model-2024-02-17.pkl"
    assert reg.model_for(registry, dt.date(2024, 2, 17)) is None
    days = {r["day"]: r["model"] for r in reg.model_as_of(spark, registry, dt.date(2024, 2, 16), dt.date(2024, 3, 19)).collect()}
    assert len(days) == 33
    assert days[dt.date(2024, 2, 17)] is None
    assert days[dt.date(2024, 2, 18)] == "model-2024-02-17.pkl"
    assert days[dt.date(2024, 3, 17)] == "model-2024-02-17.pkl"
    assert days[dt.date(2024, 3, 18)] == "model-2024-03-17.pkl"


def test_snapshots_survive_a_stopped_write(spark, scratch):
    target = store.Store(root=scratch)
    assert target.predictions(spark).count() == 0
    first = spark.createDataFrame([("a", 0.2, "m1", "2024-03-11")], SCHEMA)
    assert target.write_snapshot(spark, first) == 1
    # A write that stopped half way leaves a folder without its marker.
    os.makedirs(os.path.join(scratch, "predictions", "v=000002"))
    assert target.snapshots(spark) == [1]
    assert [r["proba"] for r in target.predictions(spark).collect()] == [0.2]
    second = spark.createDataFrame([("a", 0.7, "m2", "2024-03-18")], SCHEMA)
    assert target.write_snapshot(spark, second) == 3
    assert [r["proba"] for r in target.predictions(spark).collect()] == [0.7]


def test_missing_model_of_a_deployment_is_an_error(spark, scratch):
    from propensa.plans import training

    with pytest.raises(LookupError, match="no complete model"):
        training.ensure_model(spark, scratch, store.Store(root=scratch), "model-2024-03-17.pkl", dt.date(2024, 3, 17))


def test_version_key_follows_the_files(spark, scratch):
    path = f"{scratch}/tables/t.parquet"
    spark.range(3).write.parquet(path)
    first = store.version_key(spark, f"{scratch}/tables")
    assert store.version_key(spark, f"{scratch}/tables") == first
    spark.range(4).write.mode("overwrite").parquet(path)
    assert store.version_key(spark, f"{scratch}/tables") != first


def test_stand_in_number_of_any_length(spark):
    from pyspark.sql import functions as F

    from propensa.plans.predictions import number_mod

    ids = ["  123 ", "", "12a", "9" * 60, "\t5", "10000438461", "123\n4"]
    got = [r["m"] for r in spark.createDataFrame([(i,) for i in ids], "u string").select(number_mod(F.col("u"), 101).alias("m")).collect()]
    assert got == [123 % 101, 0, 0, int("9" * 60) % 101, 0, 10000438461 % 101, 0]


def scores(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_weekly_scores_are_laid_over_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "MOST_LAYERS", 2)
    builders.write_table(spark, scratch, "predictions", [("a", 0.1, "m0", "2024-03-03"), ("a", 0.2, "m0", "2024-3-4"), ("b", 0.3, "m0", "2024-03-04")], tables.PREDICTIONS)
    target = store.Store(root=f"{scratch}/store", seed_dir=scratch)
    table = preds.latest(tables.predictions(spark, scratch)).drop("copies")
    weeks = [dt.date(2024, 3, 10) + dt.timedelta(days=7 * i) for i in range(5)]
    states = []
    for i, week in enumerate(weeks):
        new = scores(spark, [("a", None if i == 1 else i / 10, f"m{i}", str(week)), (f"new{i}", 0.5, f"m{i}", str(week))])
        states.append(sorted(map(tuple, table.collect())))
        table = preds.upsert(table, new).checkpoint()
        target.write_scores(spark, new, week)
        assert sorted(map(tuple, target.predictions(spark).collect())) == sorted(map(tuple, table.collect()))
    kinds = [v.week for v in target.versions(spark)]
    assert kinds == [*weeks[:3], None, *weeks[3:]]
    assert spark.read.parquet(target.versions(spark)[4].path).count() == 2
    os.makedirs(f"{target.predictions_path}/v=000099-week-2024-05-05")  # a stopped write
    for week, state in zip(weeks[1:], states[1:]):
        assert sorted(map(tuple, target.predictions(spark, before=week).collect())) == state


def test_one_user_is_found_without_reading_all(spark, scratch):
    target = store.Store(root=scratch)
    table = spark.range(40_000).selectExpr("cast(id * 7 as string) as user_id", "0.5D as proba", "'m' as model", "'2024-03-10' as predicted_week")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a table would be one file
    target.write_snapshot(spark, table)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = len([f for f in os.listdir(f"{scratch}/predictions/v=000001") if f.endswith(".parquet")])
    found = target.predictions(spark).where("user_id = '70007'")
    plan = found._jdf.queryExecution().executedPlan()
    assert found._jdf.collectAsList().size() == 1
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert files > 1 and 0 < read < 40_000 / 2


def test_a_retried_append_adds_nothing(spark, scratch):
    target = store.Store(root=scratch)
    row = spark.createDataFrame([("2024-03-17", "m", 0.1, 0.1, 0.1, 0.1)], tables.REGISTRY)
    os.makedirs(f"{target.registry_path}/run=first/attempt=0")  # a stopped write
    for run in ("first", "first", "second"):
        target.append_registry(row, run)
    assert target.registry(spark).count() == 2
