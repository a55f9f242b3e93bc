"""Scaling, one-hot coding, slot order and the saved preparation."""

import pytest

from propensa import config
from propensa.operators import preprocess


def _rows(spark, data):
    cols = ["user_id", *config.SCALED_FEATURES, "user_type", *config.PASSTHROUGH_FEATURES, "label"]
    full = [(u, t, d, p, ut, *([1] * len(config.PASSTHROUGH_FEATURES)), 0) for u, t, d, p, ut in data]
    return spark.createDataFrame(full, ", ".join(f"{c} {'string' if c == 'user_id' else 'bigint'}" for c in cols))


def test_population_scaling_and_constant_column(spark):
    df = _rows(spark, [("a", 1, 5, 0, 1), ("b", 2, 5, 0, 2), ("c", 3, 5, 0, 3)])
    prep = preprocess.fit(df)
    got = {r["user_id"]: r for r in df.select("user_id", *prep.scaled()).collect()}
    assert got["a"]["transferencias_scaled"] == pytest.approx(-1.224745, abs=1e-6)
    assert got["b"]["transferencias_scaled"] == pytest.approx(0.0)
    assert got["c"]["transferencias_scaled"] == pytest.approx(1.224745, abs=1e-6)
    assert {r["distinct_sections_scaled"] for r in got.values()} == {0.0}


def test_one_hot_and_slot_order(spark):
    df = _rows(spark, [("a", 1, 1, 1, 1), ("b", 2, 2, 2, 2), ("c", 3, 3, 3, 3)])
    prep = preprocess.fit(df)
    assert prep.categories == (1, 2, 3) and prep.width == 17
    vec = {r["user_id"]: r["features"] for r in prep.transform(df, "user_id").collect()}
    assert vec["b"][3:6] == [0.0, 1.0, 0.0]
    slots = prep.to_frame(spark).orderBy("slot").collect()
    assert [s["feature"] for s in slots][:6] == ["transferencias", "distinct_sections", "pf", "user_type", "user_type", "user_type"]
    assert [s["kind"] for s in slots][-1] == "passthrough"


def test_saved_form_equals_direct_vector(spark):
    df = _rows(spark, [("a", 1, 4, 0, 1), ("b", 7, 2, 3, 3), ("c", 3, 3, 1, 1)])
    prep = preprocess.fit(df)
    direct = {r["user_id"]: r["features"] for r in prep.transform(df, "user_id").collect()}
    saved = prep.transformer().transform(df).collect()
    for r in saved:
        assert [r[s] for s in prep.slot_names()] == pytest.approx(direct[r["user_id"]])


def test_unseen_user_type_fails(spark):
    prep = preprocess.fit(_rows(spark, [("a", 1, 1, 1, 1), ("b", 2, 2, 2, 2)]))
    batch = _rows(spark, [("z", 1, 1, 1, 3)])
    with pytest.raises(Exception):
        prep.transform(batch, "user_id").collect()


def test_unfitted_preparation_round_trip(spark, scratch):
    from pyspark.ml import Pipeline

    df = _rows(spark, [("a", 1, 4, 0, 1), ("b", 7, 2, 3, 3), ("c", 3, 3, 1, 2)])
    path = f"{scratch}/unfitted"
    Pipeline(stages=[preprocess.Preparer()]).write().overwrite().save(path)
    fitted = Pipeline.load(path).fit(df)
    prep = preprocess.fit(df)
    direct = {r["user_id"]: r["features"] for r in prep.transform(df, "user_id").collect()}
    for r in fitted.transform(df).collect():
        assert [r[s] for s in prep.slot_names()] == pytest.approx(direct[r["user_id"]])


def test_scoring_uses_the_stored_slots(spark, sf001, scratch):
    from propensa.plans import training
    from propensa.sources import store

    target = store.Store(root=scratch, seed_dir=sf001)
    stored = preprocess.Preparation((100.0, 0.0, 0.0), (1.0, 1.0, 1.0), (1, 2, 3))
    path = store.new_attempt(target.preparations(config.model_name(config.SAMPLE.training_date)))
    stored.to_frame(spark).write.parquet(path)
    got = training.preprocess_scoring(spark, sf001, target=target).first()["features"]
    assert got[0] == round(got[0]) <= -50 and got[1] == round(got[1]) >= 0
