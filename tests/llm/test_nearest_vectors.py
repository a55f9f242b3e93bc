"""Nearest vectors against a brute force.  All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.llm import nearest_vectors
from propensa.llm.nearest_vectors import Search


def by_hand(rows, k):
    whole = {
        i: [math.floor(64 * x) for x in v]
        for i, v in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in sorted(i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = 0.3 * rng.normal(size=(3, 8))
    crowd = [centres[i % 3] + rng.normal(size=8) * 0.01 for i in range(300)]
    spread = list(0.3 * rng.normal(size=(300, 8)))
    table = [(i, [float(x) for x in v]) for i, v in enumerate(crowd + spread)]
    table += [(1000 + i, table[5][1]) for i in range(30)]  # ties
    return [*table, (2000, None), (2005, []), (2010, [1.0, None]), (2015, [math.inf] * 8), (2020, [math.nan] * 8), (None, [1.0] * 8), (2025, [0.5]), (2030, [0.0] * 8)]


@pytest.mark.parametrize("config", [Search(k=7), Search(k=7, pivots=16, queries=10, block=100, blocks=3), Search(k=3, pivots=1, queries=1)])
def test_results_equal_brute_force(spark, rows, config):
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, team string").repartition(3)
    got = nearest_vectors.top_scores(df, F.col("vec_id") % 5 == 0, config=config).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == by_hand(rows, config.k)


def test_crowded_vectors_rule_out_others():
    rng = np.random.default_rng(1)
    pivots = np.floor(64 * np.eye(8))
    made = nearest_vectors.plan(pivots, [(0, 2, 500, 100), (1, 2, 500, 0)], Search())
    near = pivots[[0]] + rng.integers(-1, 2, (50, 8))
    assert made.wanted(near).all() and not made.wanted(pivots[1:]).any()


def test_large_components_and_few_rows(spark):
    df = spark.createDataFrame([(0, [2.0**24, 1.0]), (5, [2.0**24 - 1, 3.0]), (7, [1e300, 0.0])], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.id): r.score for r in nearest_vectors.top_scores(df, F.lit(True)).collect()}
    exact = 2**30 * (2**30 - 64) + 64 * 192
    assert got == {(0, 5): exact, (5, 0): exact}
    assert nearest_vectors.top_scores(df.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors.top_scores(df, F.lit(False)).count() == 0
    assert nearest_vectors.top_scores(df.limit(1), F.lit(True)).count() == 0
