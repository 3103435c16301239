"""Estimated rates keep their laws and beat coarser estimates."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfscope import queries
from shelfscope.operators import rates
from shelfscope.sources.tables import read_table
from tests.oracle import data_dir


def log_loss(rate, lines, returned):
    return -(returned * np.log(rate) + (lines - returned) * np.log(1 - rate)).sum() / lines.sum()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_return_rates_predict_the_next_year(spark, size):
    rows = queries.return_rate_estimates(spark, data_dir(size)).toPandas()
    assert not rows.duplicated(rates.RETURN_GROUP).any() and rows["return_rate"].between(0, 1, "neither").all()
    by_category = rows.groupby("category", dropna=False)[["lines", "returned_lines"]].transform("sum")
    usual = (by_category["returned_lines"] / by_category["lines"]).clip(1e-6, 1 - 1e-6)
    mine, coarse = (log_loss(r, rows["test_lines"], rows["test_returned_lines"]) for r in (rows["return_rate"], usual))
    assert mine <= coarse * 1.01


def test_small_groups_lean_on_large_ones(spark):
    # Made-up counts: products return 10% or 30% of their lines, one has a single returned line.
    cells = [("c", f"p{i}", 1000, 100 if i % 2 else 300) for i in range(40)] + [("c", "small", 1, 1), ("c", "new", 0, 0)]
    found = {r.product_id: r.rate for r in rates.shrunken_rates(
        spark.createDataFrame(cells, "category string, product_id string, n long, k long"), "k", "n", (["category"], ["product_id"])).collect()}
    assert abs(found["p1"] - 0.1) < 0.01 and abs(found["p2"] - 0.3) < 0.01
    assert 0.2 < found["small"] < 0.4 and abs(found["new"] - 0.2) < 0.01


def test_tail_probabilities():
    cases = [(k, m) for m in (0.0, 1e-9, 0.3, 4.0, 60.0, 900.0) for k in (0, 1, 2, 5, 61, 70, 1000)]
    found = rates.poisson_tail(*map(pd.Series, zip(*cases)))
    for (k, mean), got in zip(cases, found):
        logs = lambda i: -mean + (i * math.log(mean) if mean else (0 if i == 0 else -math.inf)) - math.lgamma(i + 1)
        want = 1.0 if k == 0 else math.fsum(math.exp(logs(i)) for i in range(k, k + 4000))
        assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-300), (k, mean)


def test_hotspots_follow_the_false_discovery_rule(spark):
    base = data_dir("sf0.001")
    pairs = rates.loss_pairs(read_table(spark, base, "fact_sales"), read_table(spark, base, "fact_shrink_event"))
    # One made-up pair with losses far beyond the usual.
    pairs = pairs.withColumn("loss_events", F.when(F.col("store_id") == pairs.agg(F.max("store_id")).first()[0], F.col("loss_events") + 9).otherwise(F.col("loss_events")))
    everything = pairs.toPandas()
    chances = np.sort(rates.poisson_tail(everything["loss_events"], everything["expected_events"]))
    passed = [c for k, c in enumerate(chances, 1) if c <= 0.05 * k / len(chances)]
    found = rates.loss_hotspots(pairs).collect()
    assert passed and len(found) == (everything["loss_events"] > 0).sum()
    assert all(r.hotspot == (r.chance <= passed[-1]) for r in found)


def test_expected_lines_match_for_every_level(spark):
    base = data_dir("sf0.001")
    found = queries.demand_factors(spark, base).collect()
    value = {(r.factor, r.level): r for r in found}
    assert len(value) == len(found) and all(r.lower <= r.multiplier <= r.upper for r in found)
    stores, days = read_table(spark, base, "dim_store"), rates.factor_days(read_table(spark, base, "dim_calendar"))
    expected = queries.demand_index(spark, base).join(days, "date_id").join(stores, "store_id").toPandas()
    assert len(expected) == stores.count() * days.count()
    sizes = len(expected)
    for factor in rates.FACTORS:
        sums = expected.groupby(expected[factor].map(lambda v: None if pd.isna(v) else str(v).lower() if isinstance(v, bool) else f"{v:.0f}" if isinstance(v, float) else str(v)), dropna=False)["expected_lines"].agg(["sum", "size"])
        for level, row in sums.iterrows():
            own = value[factor, None if pd.isna(level) else level]
            assert math.isclose(row["sum"], own.lines, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(sum(value[factor, None if pd.isna(level) else level].multiplier * row["size"] for level, row in sums.iterrows()), sizes, rel_tol=1e-9)
