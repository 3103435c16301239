"""Attributions of tree models against enumeration of all feature sets."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from shelfscope import queries
from shelfscope.plans import tree_shap
from shelfscope.plans.model import with_vectors
from tests.oracle import data_dir

NAMES = ["a", "b", "c", "d"]


def worth(nodes, value, at, row, known):
    """Expected prediction of one tree when only the ``known`` features are given."""
    node = nodes[at]
    if node["left"] < 0:
        return value[at]
    left, right = (worth(nodes, value, node[side], row, known) for side in ("left", "right"))
    if node["feature"] in known:
        return left if row[node["feature"]] <= node["threshold"] else right
    share = nodes[node["left"]]["weight"] / node["weight"]
    return share * left + (1 - share) * right


@pytest.mark.parametrize("kind, trainer, settings", [
    ("random_forest", RandomForestClassifier, {"numTrees": 4, "maxDepth": 5, "weightCol": "w"}),
    ("gradient_boosting", GBTClassifier, {"maxIter": 4, "maxDepth": 3, "stepSize": 0.3})])
def test_values_match_enumeration(spark, tmp_path, monkeypatch, kind, trainer, settings):
    random = np.random.default_rng(4)
    data = [[float(v) for v in row] for row in random.normal(size=(300, 4)).round(1)]
    rows = [(*row, float(row[0] * row[1] + row[2] > 0.2), 1.0 + (row[3] > 0)) for row in data]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in [*NAMES, "label", "w"]))
    model = trainer(seed=3, **settings).fit(with_vectors(frame, NAMES))
    model.write().save(str(tmp_path / kind))
    seen = {}
    build = tree_shap.TreeModel.__init__
    monkeypatch.setattr(tree_shap.TreeModel, "__init__", lambda self, trees, values: (seen.update(trees=trees, values=values), build(self, trees, values))[1])
    trees = tree_shap.saved_trees(spark, kind, str(tmp_path / kind), model.treeWeights)
    total = lambda row, known: sum(worth(t, v, 0, row, known) for t, v in zip(seen["trees"], seen["values"]))
    found = tree_shap.explain(kind, model, trees, frame.select(*NAMES, F.col("label")), NAMES).collect()
    assert len(found) == 300 and len(trees.leaves) > 10
    for row, got in list(zip(data, found))[:40]:
        assert math.isclose(got.prediction, total(row, {0, 1, 2, 3}), abs_tol=1e-9)
        for own in range(4):
            others = [i for i in range(4) if i != own]
            want = sum(math.factorial(k) * math.factorial(3 - k) / 24 * (total(row, {*s, own}) - total(row, {*s}))
                       for k in range(4) for s in combinations(others, k))
            assert math.isclose(got[NAMES[own]], want, abs_tol=1e-9)
    if kind == "gradient_boosting":
        assert math.isclose(trees.base, np.mean([r.prediction for r in found]), abs_tol=1e-9)


def test_attributions_add_up_to_the_predictions_of_the_fitted_models(spark):
    base = data_dir("sf0.001")
    found = queries.tree_shap(spark, base).groupBy("model", "fiscal_year", "store_id", "category").agg(
        F.sum("shap_value").alias("s"), F.count(F.lit(1)).alias("n"), F.first("prediction").alias("p"), F.first("base_value").alias("b")).collect()
    p = queries.pipeline(spark, base)
    assert {r.n for r in found} == {len(p.names)} and len(found) == 2 * p.features.count()
    assert max(abs(r.b + r.s - r.p) for r in found) < 1e-9
    forest = {tuple(r)[:3]: r.probability for r in p.probabilities("random_forest", p.labelled).collect() if r.store_id}
    assert all(math.isclose(forest[tuple(r)[1:4]], r.p) for r in found if r.model == "random_forest" and r.store_id)


def test_predictions_come_with_the_drivers_of_their_own_model(spark):
    base = data_dir("sf0.001")
    p = queries.pipeline(spark, base)
    rows = queries.explained_predictions(spark, base).collect()
    selected = p.saved()[0]["model"]
    assert {r.model_version for r in rows} == {selected} and all(r.recommended_action and r.top_driver_1 for r in rows)
    if selected != "logistic_regression":
        wide, start = p.tree_shap(selected)
        sums = wide.select("*", sum(F.col(f"`{n}`") for n in p.names).alias("s")).collect()
        assert all(math.isclose(r.s + start, r.prediction, abs_tol=1e-9) for r in sums)


def test_all_cores_explain_feature_rows(spark):
    p = queries.pipeline(spark, data_dir("sf0.001"))
    found = p.tree_shap("gradient_boosting")[0].groupBy(F.spark_partition_id()).count().collect()
    assert len(found) == spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in found) == p.features.count()
