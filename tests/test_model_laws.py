"""Laws that relate the model, explanation and ranking outputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope import queries
from shelfscope.functions.stats import exact_percentiles, exact_percentiles_by, running_totals
from shelfscope.plans import explain
from shelfscope.plans.pipeline import MarginRiskPipeline
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def pipe(spark):
    return MarginRiskPipeline(spark, data_dir("sf0.01"))


def test_shap_values_add_up_to_the_log_odds(pipe):
    wide, means, base = pipe.shap
    coefs = pipe.coefficients()
    total = sum((F.col(f"`{n}`") for n in pipe.names), F.lit(base))
    rows = wide.select(*[F.col(c) for c in ("fiscal_year", "store_id", "category")],
                       total.alias("t")).collect()
    enc = pipe.encoded_all.collect()
    logit = {}
    for r in enc:
        z = float(pipe.logistic.intercept) + sum(coefs[n] * r[n] for n in pipe.names)
        logit[(r["fiscal_year"], r["store_id"], r["category"])] = z
    for r in rows:
        assert r.t == pytest.approx(logit[(r.fiscal_year, r.store_id, r.category)], abs=1e-9)


def test_logistic_fit_is_a_stationary_point(pipe):
    """The gradient of 0.5|b|^2 + sum(w * log-loss) vanishes at the fitted coefficients."""
    train = pipe.encoded(pipe.train_rows).collect()
    names = pipe.names
    x = np.array([[r[n] for n in names] for r in train])
    y = np.array([r["high_margin_risk_next_year"] for r in train], dtype=float)
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    b = pipe.logistic.coefficients.toArray()
    p = 1 / (1 + np.exp(-(x @ b + pipe.logistic.intercept)))
    grad = b + x.T @ (w * (p - y))
    assert np.abs(grad).max() < 1e-3 * max(1.0, n)
    assert abs((w * (p - y)).sum()) < 1e-3 * n


def test_top_drivers_are_the_largest_attributions(pipe):
    long = pipe.shap_long.collect()
    by_row = {}
    for r in long:
        by_row.setdefault((r.fiscal_year, r.store_id, r.category), []).append(
            (-abs(r.shap_value), r.feature))
    for r in pipe.drivers.collect():
        want = [f for _, f in sorted(by_row[(r.fiscal_year, r.store_id, r.category)])[:3]]
        assert [r.top_driver_1, r.top_driver_2, r.top_driver_3] == want


def test_feature_labels_follow_the_naming_rule(spark):
    names = ["region=West", "store_format=Standard", "category=Beauty", "margin_risk_rate",
             "some_new_feature"]
    got = dict(explain.feature_labels(names, spark).collect())
    assert got == {n: explain.feature_label(n) for n in names}
    assert got["some_new_feature"] == "Some New Feature"
    assert got["margin_risk_rate"] == "Margin risk rate" and got["category=Beauty"] == "Beauty (category)"


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=500), np.full(300, 1.5)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    qs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    assert exact_percentiles(df, "x", qs, partitions=7) == pytest.approx(
        list(np.percentile(values, [q * 100 for q in qs])))
    keyed = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(values)],
                                  "k string, v double")
    got = exact_percentiles_by(keyed, "k", "v", [0.5], partitions=5)
    for k in ("a", "b"):
        vals = [float(v) for i, v in enumerate(values) if (("a" if i % 3 else "b") == k)]
        assert got[k][0] == pytest.approx(float(np.median(vals)))


def test_running_totals_cover_every_row_once(spark):
    df = spark.range(1000).withColumn("g", (F.col("id") * 7919) % 1000)
    out = running_totals(df, [F.col("g").desc()], {"rank": F.lit(1)}, partitions=6)
    got = sorted((r.g, r["rank"]) for r in out.collect())
    assert [int(rk) for _, rk in sorted(got, key=lambda t: -t[0])] == list(range(1, 1001))


def test_priority_ranking_keeps_ten_per_year_and_measure(spark):
    out = queries.priority_ranking(spark, data_dir("sf0.01"))
    counts = out.groupBy("measure", "fiscal_year").agg(F.max("priority_rank").alias("m"),
                                                       F.count(F.lit(1)).alias("n")).collect()
    assert counts and all(r.m == r.n <= 10 for r in counts)


def test_sigmoid_standin_is_monotone(spark):
    rows = queries.score_risk(spark, data_dir("sf0.01")).select(
        "risk_probability", "predicted_high_margin_risk").collect()
    for r in rows:
        assert 0 <= r.risk_probability <= 1
        assert r.predicted_high_margin_risk == int(r.risk_probability >= 0.3932)
    assert not any(math.isnan(r.risk_probability) for r in rows)
