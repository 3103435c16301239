"""Small hand-built cases with known answers for the core rules."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import enrich, marts, staging
from shelfscope.plans import features, model
from shelfscope.plans.scenarios import scenario_rows, score_scenarios


def calendar(spark, start, end):
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    rows = [(int(d.strftime("%Y%m%d")), d, d.year, (d.month - 1) // 3 + 1, d.month,
             d.strftime("%B"), d.isocalendar()[1], d.isoweekday(), d.strftime("%A"),
             d.isoweekday() >= 6, d.month in (11, 12)) for d in days]
    return spark.createDataFrame(rows, "date_id bigint, calendar_date date, year int, quarter int, "
                                       "month int, month_name string, week_of_year int, "
                                       "day_of_week int, day_name string, is_weekend boolean, "
                                       "is_holiday_season boolean")


def test_fiscal_calendar_boundaries(spark):
    cal = calendar(spark, dt.date(2023, 1, 20), dt.date(2026, 2, 3))
    got = {r["calendar_date"]: (r["fiscal_year"], r["fiscal_week"], r["fiscal_quarter"])
           for r in staging.fiscal_calendar(cal).collect()}
    assert got[dt.date(2023, 1, 29)] == (2023, 1, 1)
    assert got[dt.date(2023, 4, 29)] == (2023, 13, 1)
    assert got[dt.date(2023, 4, 30)] == (2023, 14, 2)
    assert got[dt.date(2024, 2, 3)] == (2023, 53, 4)
    assert got[dt.date(2024, 2, 4)] == (2024, 1, 1)
    assert got[dt.date(2026, 1, 31)] == (2025, 52, 4)
    assert got[dt.date(2026, 2, 1)] == (None, None, None)
    assert got[dt.date(2023, 1, 28)] == (None, None, None)


def _dims(spark):
    stores = spark.createDataFrame(
        [("S1", "Store one", "West", "CA", "X", "Standard", 100000, dt.date(2010, 1, 1), "High",
          True)],
        "store_id string, store_name string, region string, state string, city string, "
        "store_format string, store_size_sqft int, opened_date date, risk_profile string, "
        "fulfillment_enabled boolean")
    products = spark.createDataFrame(
        [("P1", "K1", "Shirt", "Apparel & Accessories", "Tops", "Owned Brand", D("10.00"),
          D("6.00"), D("0.4000"), "Low", "Low"),
         ("P2", "K2", "Jacket", "Apparel & Accessories", "Outer", "Owned Brand", D("30.00"),
          D("20.00"), D("0.3333"), "Low", "Low")],
        "product_id string, sku string, product_name string, category string, "
        "subcategory string, brand_type string, unit_price decimal(10,2), "
        "unit_cost decimal(10,2), margin_rate decimal(6,4), return_risk_level string, "
        "shrink_risk_level string")
    promos = spark.createDataFrame([], "promotion_id string, promotion_name string, "
                                       "promotion_type string, discount_pct decimal(6,4), "
                                       "start_date date, end_date date, category string, "
                                       "channel string")
    return stores, products, promos


def test_profitability_golden_case(spark):
    cal = calendar(spark, dt.date(2023, 1, 29), dt.date(2025, 3, 1))
    stores, products, promos = _dims(spark)
    t0 = dt.datetime(2023, 3, 1, 12)
    sales = spark.createDataFrame([
        ("L1", "T1", 20230301, "S1", "P1", None, "Store", 2, D("10.00"), D("0.1000"), D("9.00"),
         D("20.00"), D("18.00"), D("6.00"), D("6.00"), t0),
        ("L2", "T1", 20230301, "S1", "P2", None, "Store", 1, D("30.00"), D("0.0000"), D("30.00"),
         D("30.00"), D("30.00"), D("20.00"), D("10.00"), t0),
    ], "sales_id string, transaction_id string, date_id bigint, store_id string, "
       "product_id string, promotion_id string, channel string, quantity_sold int, "
       "unit_price decimal(10,2), discount_pct decimal(6,4), final_sale_price decimal(10,2), "
       "gross_revenue decimal(12,2), net_sales_revenue decimal(12,2), unit_cost decimal(10,2), "
       "gross_margin decimal(12,2), created_at timestamp_ntz")
    returns = spark.createDataFrame([
        ("R1", "L2", 20230305, "S1", "P2", "Store", "Changed Mind", 1, D("9.00"), "Opened", t0),
        # a refund in a year with no sales of this store-category
        ("R2", "L2", 20240305, "S1", "P2", "Store", "Changed Mind", 1, D("5.00"), "Opened", t0),
    ], "return_id string, sales_id string, date_id bigint, store_id string, product_id string, "
       "channel string, return_reason string, returned_units int, refund_amount decimal(12,2), "
       "return_condition string, created_at timestamp_ntz")
    shrink = spark.createDataFrame([
        ("E1", 20230310, "S1", "P1", "Theft", 1, D("6.00"), False, t0),
    ], "shrink_event_id string, date_id bigint, store_id string, product_id string, "
       "shrink_reason string, shrink_units int, estimated_shrink_value decimal(12,2), "
       "investigation_flag boolean, created_at timestamp_ntz")
    se = enrich.sales_enriched(sales, cal, stores, products, promos)
    re_ = enrich.returns_enriched(returns, sales, cal, stores, products)
    sh = enrich.int_shrink_enriched(shrink, cal, stores, products)
    rows = marts.mart_store_category_profitability(se, re_, sh).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.transactions, r.units_sold) == (1, 3)
    assert (r.gross_revenue, r.net_sales_revenue, r.gross_margin) == (D("50.00"), D("48.00"),
                                                                      D("16.00"))
    assert r.markdown_loss == D("2.00")
    assert r.return_adjusted_revenue == D("39.00")
    assert r.shrink_adjusted_margin == D("10.00")
    assert r.margin_at_risk == D("17.00")


def test_next_year_label_golden_case(spark):
    rows = spark.createDataFrame(
        [(2023, "A", "C", 0.10), (2024, "A", "C", 0.40), (2023, "B", "C", 0.20),
         (2025, "B", "C", 0.30)],
        "fiscal_year int, store_id string, category string, margin_risk_rate double")
    got = {(r.store_id, r.fiscal_year): (r.high_margin_risk_next_year,
                                         r.target_threshold_p75_margin_risk_rate)
           for r in features.next_year_label(rows).collect()}
    assert got[("A", 2023)] == (1, pytest.approx(0.325))
    assert got[("A", 2024)][0] is None
    assert got[("B", 2023)][0] is None
    assert got[("B", 2025)][0] is None


def test_threshold_and_metrics_golden_case(spark):
    pairs = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.7, 1), (0.4, 0), (0.3, 1), (0.2, 0)],
                                  "score double, label int")
    chosen = model.choose_threshold(model.precision_recall_curve(pairs), 0.55)
    assert chosen["threshold"] == pytest.approx(0.3)
    m = model.evaluate_classifier(pairs, chosen["threshold"])
    assert m["precision"] == pytest.approx(0.6)
    assert m["recall"] == pytest.approx(1.0)
    assert m["f1"] == pytest.approx(0.75)
    assert m["roc_auc"] == pytest.approx(2 / 3)
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (1, 2, 0, 3)


def test_model_choice_prefers_recall_above_floor():
    # published metrics of the three candidates
    candidates = [
        {"precision": 0.5776, "recall": 0.9490, "f1": 0.7181, "roc_auc": 0.9457},
        {"precision": 0.5852, "recall": 0.8061, "f1": 0.6781, "roc_auc": 0.9096},
        {"precision": 0.9275, "recall": 0.6531, "f1": 0.7665, "roc_auc": 0.8066},
    ]
    assert model.select_model(candidates, 0.55) == 0
    below = [dict(c, precision=0.1) for c in candidates]
    assert model.select_model(below, 0.55) == 2


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.2499,), (0.25,), (0.3932,), (0.75,)], "p double")
    got = [r.b for r in df.select(model.risk_band("p", 0.3932).alias("b")).collect()]
    assert got == ["Low", "Watch", "High Risk", "Critical"]


def test_custom_scenario_changes_nothing(spark):
    rows = spark.createDataFrame(
        [(2023, "S1", "C", 0.1, 0.2, 3.0, 0.05, 0.01, 0.02, 10.0, 12.0)],
        "fiscal_year int, store_id string, category string, inventory_stockout_rate double, "
        "inventory_overstock_rate double, avg_weeks_of_supply double, refund_rate_value double, "
        "shrink_rate_value double, markdown_loss_rate double, "
        "supplier_avg_lead_time_days double, fulfillment_avg_lead_time_days double")
    scored = {r.scenario: r for r in score_scenarios(scenario_rows(rows)).collect()}
    assert scored["Custom"].delta == 0
    assert scored["Custom"].scenario_type == "Stable scenario"
    assert scored["Operational stress test"].scenario_type == "Stress scenario"
    assert scored["Leakage reduction"].delta < 0


def test_calendar_builder_round_trips_the_stored_calendar(spark):
    import os
    from tests.oracle import data_dir
    stored = spark.read.parquet(os.path.join(data_dir("sf0.01"), "dim_calendar.parquet"))
    span = stored.agg(F.min("calendar_date").alias("a"), F.max("calendar_date").alias("b")).first()
    built = staging.build_calendar(spark, span["a"], span["b"])
    cols = stored.columns
    assert built.select(*cols).exceptAll(stored.select(*cols)).count() == 0
    assert stored.select(*cols).exceptAll(built.select(*cols)).count() == 0


def test_missing_columns_are_named(spark):
    from shelfscope.operators.quality import require_columns
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="b, c"):
        require_columns(df, ["a", "b", "c"])
