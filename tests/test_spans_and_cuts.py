"""Merged distinct counts against exact ones, and cuts of series against all possible cuts."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope import queries
from shelfscope.operators import change_points
from shelfscope.plans.warehouse import Warehouse
from shelfscope.sources.tables import Tables
from tests.oracle import data_dir

KEYS = ["store_id", "category"]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_any_span_is_within_five_percent(spark, size):
    base = data_dir(size)
    lines = Warehouse(Tables(spark, base)).int_sales_enriched.where("fiscal_quarter is not null").toPandas()
    at = lines["fiscal_year"] * 10 + lines["fiscal_quarter"]
    found = queries.transactions_any_span(spark, base).toPandas()
    keys = ["from_year", "from_quarter", "to_year", "to_quarter", "region", "category"]
    assert not found.duplicated(keys).any()
    spans = {(a, b) for a in at.unique() for b in at.unique() if a <= b}
    some = {(20231, 20254), (20232, 20241), (20243, 20243)}
    assert {(r.from_year * 10 + r.from_quarter, r.to_year * 10 + r.to_quarter) for r in found.itertuples()} == spans
    for first, last in some:
        inside = lines[(at >= first) & (at <= last)]
        own = found[(found["from_year"] * 10 + found["from_quarter"] == first) & (found["to_year"] * 10 + found["to_quarter"] == last)]
        got = {(r.region, r.category): r.transactions for r in own.itertuples()}
        want = {("All Regions", "All Categories"): inside["transaction_id"].nunique()}
        for names in (["region"], ["category"], ["region", "category"]):
            for key, rows in inside.groupby(names, dropna=False):
                key = dict(zip(names, [None if k != k else k for k in key]))
                want[key.get("region", "All Regions"), key.get("category", "All Categories")] = rows["transaction_id"].nunique()
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def total(lines, events, starts):
    out = 3 * np.log(len(lines)) * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(lines)]):
        e = events[a:b].sum()
        out -= 2 * e * np.log(e / lines[a:b].sum()) if e else 0
    return out


def test_cuts_are_the_best_of_all():
    random = np.random.default_rng(2)
    cut = 0
    for n in [1, 2, 3, *[9] * 60]:
        lines = random.integers(1, 60, n)
        events = random.binomial(lines, np.where(np.arange(n) < random.integers(0, n + 1), 0.05, 0.6))
        found = change_points.best_cuts(lines, events)
        least = min(total(lines, events, [0, *c]) for k in range(n) for c in combinations(range(1, n), k))
        assert found[0] == 0 and abs(total(lines, events, found) - least) < 1e-6
        cut += len(found) > 1
    assert cut > 10
    assert change_points.best_cuts(np.full(150, 7), np.zeros(150, int)) == [0]


def test_a_planted_shift_is_found_and_weeks_are_covered_once(spark):
    # Made-up series: the return rate of one store rises in week 30.
    rows = [(s, "c", f"2024-{1 + w // 4:02d}-{1 + 7 * (w % 4):02d}", 100, 40 if s == "A" and w >= 30 else 5, 2) for s in ("A", "B", None) for w in range(48)]
    weekly = spark.createDataFrame(rows, "store_id string, category string, week string, sales_lines long, `return` long, loss long").withColumn("week", F.to_date("week"))
    found = {(r.store_id, r.measure, str(r.first_week)): r for r in change_points.leakage_change_points(weekly).collect()}
    assert len(found) == 7 and found["A", "return", "2024-08-15"].rate == 0.4
    base = data_dir("odd")
    t = Tables(spark, base)
    weekly = change_points.weekly_rates(t.fact_sales, t.fact_return, t.fact_shrink_event, t.dim_calendar, t.dim_product)
    runs = queries.leakage_change_points(spark, base).groupBy("measure").agg(F.sum("sales_lines"), F.sum("events")).collect()
    sums = weekly.agg(F.sum("sales_lines"), F.sum("return"), F.sum("loss")).first()
    assert {tuple(r) for r in runs} == {("return", sums[0], sums[1]), ("loss", sums[0], sums[2])}
