"""Exact class quotas, seeded choices and SMOTE against a brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.operators import sampling


@pytest.fixture
def labelled(spark):
    rows = [(f"u{i:04d}", 1 if i < 100 else 0, [float(i % 3), float(i % 5), float((i * 7) % 4)]) for i in range(1000)]
    return spark.createDataFrame(rows, "user_id string, label bigint, features array<double>")


def _counts(df, label="label"):
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}


def test_quota_largest_remainder():
    assert sampling.stratified_quota({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    assert sum(sampling.stratified_quota({0: 13, 1: 5, 2: 4}, 0.2).values()) == 5


def test_split_is_independent_of_partitioning(labelled):
    a = {r["user_id"]: r["split"] for r in sampling.stratified_split(labelled, "label", "user_id", 0.2, 42).collect()}
    b = {
        r["user_id"]: r["split"]
        for r in sampling.stratified_split(labelled.repartition(7).orderBy(F.rand(1)), "label", "user_id", 0.2, 42).collect()
    }
    assert a == b


def _brute_force(rows, k):
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows])
    out = {}
    for i, u in enumerate(ids):
        d2 = np.round(((x - x[i]) ** 2).sum(axis=1), 9)
        order = sorted((d2[j], ids[j]) for j in range(len(ids)) if ids[j] != u)
        out[u] = [v for _, v in order[:k]]
    return out
