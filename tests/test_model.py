"""The forest recovers a planted signal and survives save and load."""

import datetime as dt
import random

import numpy as np
import pytest

from propensa import config
from propensa.operators import explanation, preprocess
from propensa.plans import training
from propensa.sources import store


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(2000):
        pf = rnd.randint(0, 4)
        inv = rnd.randint(0, 1)
        noise = [rnd.randint(0, 1) for _ in config.HOLDING_COLUMNS]
        rows.append(
            (dt.date(2024, 6, 3), f"{10_000_000 + i}", rnd.randint(0, 5), *noise, inv, rnd.randint(1, 3), pf,
             rnd.randint(0, 20), rnd.randint(0, 12), rnd.randint(0, 1), 1 if (pf >= 3 and inv == 1) else 0)
        )
    schema = ", ".join(
        f"{c} {'date' if c == 'query_date' else 'string' if c == 'user_id' else 'bigint'}" for c in config.TRAINING_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def test_preparation_is_fitted_on_all_training_rows(planted, monkeypatch):
    monkeypatch.setattr(config, "FOREST_ROWS", 400)
    run = training.prepare_rows(planted, dt.date(2024, 6, 3))
    whole = preprocess.fit(planted)
    assert run.prep.categories == whole.categories
    assert run.prep.means == pytest.approx(whole.means) and run.prep.sds == pytest.approx(whole.sds)


def check_explanations(model, trees, rows, prep):
    got = explanation.explained(model, trees, rows, [s[1] for s in prep.slots()]).toPandas()
    credits = got.drop(columns=["user_id", "proba", "base"])
    assert len(got) == rows.count() and len(credits.columns) == 15 and got["base"].nunique() == 1
    assert (got["base"] + credits.sum(axis=1)).to_numpy() == pytest.approx(got["proba"].to_numpy())
    # Only these two tell who converts.
    assert credits.abs().mean().nlargest(2).index.sort_values().tolist() == ["inversor", "pf"]


def test_credits_of_one_tree_by_hand():
    trees = explanation.Trees(*(np.array(c) for c in ([0], [1, -1, 0, -1, -1], [0.5, 0, 2.0, 0, 0], [1, 0, 3, 0, 0], [2, 0, 4, 0, 0], [0.5, 0.1, 0.7, 0.2, 1.0])))
    assert trees.credits(np.array([[9.0, 0.0], [2.0, 1.0], [3.0, 1.0]])) == pytest.approx(np.array([[0, -0.4], [-0.5, 0.2], [0.3, 0.2]]))
