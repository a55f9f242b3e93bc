"""Why a forest gives a user their probability.

In every tree a user passes from the root to a leaf.  Each step changes the
share of converters among the training rows that came the same way; the change
is credited to the feature that the step tested.  The root's share and all
credits add up to the probability.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import forest

# Tasks get these functions by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Trees:
    """The nodes of all trees in a row; a leaf has slot -1."""

    roots: np.ndarray
    slot: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def credits(self, x: np.ndarray) -> np.ndarray:
        """What each slot adds to the share of each row, averaged over the trees."""
        out = np.zeros_like(x)
        for root in self.roots:
            row, node = np.arange(len(x)), np.full(len(x), root)
            while True:
                inner = self.slot[node] >= 0
                row, node = row[inner], node[inner]
                if not len(row):
                    break
                slot = self.slot[node]
                below = np.where(x[row, slot] <= self.cut[node], self.low[node], self.high[node])
                out[row, slot] += self.share[below] - self.share[node]
                node = below
        return out / len(self.roots)


def saved_trees(spark: SparkSession, path: str) -> Trees:
    """The trees of a model saved by :func:`propensa.operators.forest.save`.

    They are as large as the model itself, which the driver and all tasks that
    score users hold too; its fits are bounded by ``config.FOREST_ROWS``."""
    node = F.col("nodeData")
    nodes = (
        spark.read.parquet(f"{path}/stages/*/data")
        .select(
            F.regexp_extract(F.input_file_name(), "/stages/([^/]+)/", 1).alias("part"),
            "treeID",
            node["id"].alias("id"),
            node["split"]["featureIndex"].alias("slot"),
            F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("cut"),
            node["leftChild"].alias("low"),
            node["rightChild"].alias("high"),
            (node["impurityStats"][1] / (node["impurityStats"][0] + node["impurityStats"][1])).alias("share"),
        )
        .toPandas()
        .sort_values(["part", "treeID", "id"])
    )
    # Ids count from 0 in every tree.
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    first = np.repeat(roots, np.diff([*roots, len(nodes)]))
    low, high = (nodes[c].to_numpy() + first for c in ("low", "high"))
    return Trees(roots, nodes["slot"].to_numpy(), nodes["cut"].to_numpy(), low, high, nodes["share"].to_numpy())


def explained(model: PipelineModel, trees: Trees, batch: DataFrame, slots: Sequence[str]) -> DataFrame:
    """(user_id, proba, base) and a credit for each distinct name in ``slots``,
    the features that the model's input slots hold."""
    names = list(dict.fromkeys(slots))
    of_name = np.array([[slot == name for name in names] for slot in slots], np.float64)
    base = float(trees.share[trees.roots].mean())

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                credits = pd.DataFrame(trees.credits(np.stack(part["x"].to_list())) @ of_name, columns=names)
                yield pd.concat([part[["user_id", "proba"]].reset_index(drop=True).assign(base=base), credits], axis=1)

    prepared = forest.probability(model, batch, "user_id", vector_to_array(forest.MODEL_INPUT).alias("x"))
    return prepared.mapInPandas(run, f"user_id string, proba double, base double, {', '.join(f'{n} double' for n in names)}")
