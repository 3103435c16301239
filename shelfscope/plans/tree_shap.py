"""Exact Shapley values of tree models, feature by feature.

The worth of a set of known features is the model's expected prediction: at a
split on a known feature the row's own branch is taken, at any other split both
branches count by the training weight that reached them.

Seen from one leaf, a row either stays within the bounds that the path sets for
a feature or not. So a leaf's share in all Shapley values depends only on which
of its few features are within bounds; it is computed once for each such
pattern, and every row picks its own. A model's trees are small and bounded in
number, so each task holds them whole and rows are explained where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.model import with_vectors


@dataclass
class Leaf:
    """A leaf's value, and for each feature on its path the bounds and the share of training weight within them."""
    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def values(self, within: np.ndarray) -> np.ndarray:
        """What the leaf adds to each feature's Shapley value, for rows ``within`` its bounds or not."""
        count = len(self.features)
        out = np.empty(within.shape)
        weights = [factorial(k) * factorial(count - 1 - k) / factorial(count) for k in range(count)]
        for own in range(count):
            # Coefficient k sums over all sets of k other features: known ones count by the row, others by their share.
            sums = np.zeros((len(within), count))
            sums[:, 0] = 1
            for other in range(count):
                if other != own:
                    grown = sums * self.share[other]
                    grown[:, 1:] += sums[:, :-1] * within[:, other, None]
                    sums = grown
            out[:, own] = self.value * (within[:, own] - self.share[own]) * (sums @ weights)
        return out


class TreeModel:
    """Leaves of all trees, with the value that is expected before any feature is known."""

    def __init__(self, trees: list[dict[int, dict]], values: list[dict[int, float]]):
        self.leaves: list[Leaf] = []
        self.base = 0.0
        for nodes, value in zip(trees, values):
            self._walk(nodes, value, 0, {}, 1.0)

    def _walk(self, nodes: dict[int, dict], value: dict[int, float], at: int, path: dict[int, tuple], reached: float) -> None:
        node = nodes[at]
        if node["left"] < 0:
            self.base += value[at] * reached
            if path:
                features = sorted(path)
                self.leaves.append(Leaf(value[at], np.array(features), *np.array([path[f] for f in features]).T))
            return
        for child, is_left in ((node["left"], True), (node["right"], False)):
            part = nodes[child]["weight"] / node["weight"]
            low, high, share = path.get(node["feature"], (-np.inf, np.inf, 1.0))
            bounds = (low, min(high, node["threshold"])) if is_left else (max(low, node["threshold"]), high)
            self._walk(nodes, value, child, path | {node["feature"]: (*bounds, share * part)}, reached * part)

    def shapley_values(self, rows: np.ndarray) -> np.ndarray:
        """One value for each row and feature."""
        columns = np.ascontiguousarray(rows.T)
        out = np.zeros(columns.shape)
        for leaf in self.leaves:
            own, bits = columns[leaf.features], np.arange(len(leaf.features))
            within = (own > leaf.low[:, None]) & (own <= leaf.high[:, None])
            pattern = (within << bits[:, None]).sum(axis=0)
            seen = np.flatnonzero(np.bincount(pattern))
            shares = np.zeros((seen[-1] + 1, len(bits)))
            shares[seen] = leaf.values((seen[:, None] >> bits & 1).astype(float))
            out[leaf.features] += shares[pattern].T
        return out.T


def saved_trees(spark: SparkSession, kind: str, path: str, tree_weights: list[float]) -> TreeModel:
    """The trees of a saved random forest or gradient boosting, valued in probability or log-odds."""
    found = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    trees: dict[int, dict[int, dict]] = {}
    values: dict[int, dict[int, float]] = {}
    for r in found:
        stats = r["impurityStats"]
        threshold = (r["split"]["leftCategoriesOrThreshold"] or [None])[0]
        # A forest keeps the weight of each class, boosting the weight, sum and sum of squares.
        weight = sum(stats) if kind == "random_forest" else stats[0]
        trees.setdefault(r["treeID"], {})[r["id"]] = {
            "left": r["leftChild"], "right": r["rightChild"], "feature": r["split"]["featureIndex"], "threshold": threshold, "weight": weight}
        values.setdefault(r["treeID"], {})[r["id"]] = (
            stats[1] / weight / len(tree_weights) if kind == "random_forest" else 2 * tree_weights[r["treeID"]] * r["prediction"])
    return TreeModel([trees[i] for i in sorted(trees)], [values[i] for i in sorted(trees)])


def explain(kind: str, model, trees: TreeModel, encoded: DataFrame, names: list[str]) -> DataFrame:
    """Every row's ``prediction`` and one column of Shapley values for each encoded feature."""
    output = ("probability", 1) if kind == "random_forest" else ("rawPrediction", 2)  # boosting's raw score is half the log-odds
    keep = [c for c in encoded.columns if c not in names]
    scored = model.transform(with_vectors(encoded, names)).select(
        *keep, (vector_to_array(output[0])[1] * output[1]).alias("prediction"), vector_to_array("features").alias("_values"))

    def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(trees.shapley_values(np.stack(batch)))) if len(batch) else batch

    values = F.pandas_udf(values, "array<double>")
    return scored.withColumn("_values", values("_values")).select(*keep, "prediction", *[F.col("_values")[i].alias(n) for i, n in enumerate(names)])
