"""Checks fire on the tables with planted problems; plans have the intended shape."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shelfscope import queries
from shelfscope.operators.quality import require_empty
from tests.oracle import data_dir

ODD = "odd"


def _check_names(df):
    return {r["check"] for r in df.select("check").distinct().collect()}


def test_row_checks_fire_on_planted_rows(spark):
    import datetime as dt
    from decimal import Decimal as D

    from shelfscope.operators import quality

    # made-up rows, each with one planted problem
    sales = spark.createDataFrame([("L1", 1)], "sales_id string, quantity_sold int")
    returns = spark.createDataFrame(
        [("R1", "NOPE", 1, D("5.00")), ("R2", "L1", 3, D("5.00")), ("R3", "L1", 1, D("0.00")),
         ("R4", None, 1, D("1.00"))],
        "return_id string, sales_id string, returned_units int, refund_amount decimal(12,2)")
    got = {(r.return_id, r.check) for r in quality.return_integrity(returns, sales).collect()}
    assert got == {("R1", "no_matching_sale"), ("R2", "returned_more_than_sold"),
                   ("R3", "non_positive_refund"), ("R4", "no_matching_sale")}

    d = dt.date(2024, 3, 1)
    pos = spark.createDataFrame([("O1", d, "Delivered"), ("O2", d, "Open")],
                                "purchase_order_id string, order_date date, order_status string")
    ships = spark.createDataFrame([
        ("S1", "O1", d, d - dt.timedelta(days=1), 5, 5, False, 0),
        ("S2", "O1", d, d, 5, 6, True, 0),
        ("S3", "O2", d, d, 5, 5, False, 0),
        ("S4", "O9", d, d, 5, 5, False, 2),
        ("S5", "O1", d - dt.timedelta(days=2), None, 5, None, None, None),
    ], "shipment_id string, purchase_order_id string, shipped_date date, delivered_date date, "
       "shipped_units int, delivered_units int, delayed_flag boolean, delay_days int")
    got = {(r.shipment_id, r.check) for r in quality.shipment_integrity(ships, pos).collect()}
    assert got == {("S1", "delivered_before_shipped"), ("S2", "delivered_exceeds_shipped"),
                   ("S2", "flag_without_days"), ("S3", "order_not_delivered"),
                   ("S4", "no_matching_order"), ("S4", "days_without_flag"),
                   ("S5", "shipped_before_order")}

    dims = spark.createDataFrame([("X",)], "k string")
    inv = spark.createDataFrame([("I1", "X", "X", 20230129, 5, -1, 0, 0, 0, 0, D("1.00"))],
                                "inventory_snapshot_id string, store_id string, "
                                "product_id string, date_id bigint, "
                                "beginning_inventory_units int, ending_inventory_units int, "
                                "received_units int, sold_units int, returned_units int, "
                                "shrink_units int, inventory_value decimal(12,2)")
    got = {r.check for r in quality.inventory_integrity(
        inv, dims.withColumnRenamed("k", "store_id"), dims.withColumnRenamed("k", "product_id"),
        spark.createDataFrame([(20230130,)], "date_id bigint")).collect()}
    assert got == {"negative_ending_inventory_units", "no_matching_date"}

    keys = spark.createDataFrame([("A",), ("A",), (None,), (None,), ("B",)], "k string")
    dup = quality.check_unique(keys, "t", "k").collect()
    assert [(r.key_value, r.occurrences) for r in dup] == [("A", 2)]

    marts = {"mart_supplier_performance": spark.createDataFrame(
        [(1.5, 0.1), (0.2, -0.1), (None, 0.3)], "delay_rate double, short_shipment_rate double")}
    bounds = (("mart_supplier_performance", ("delay_rate", "short_shipment_rate"), ()),)
    got = {r.rate_name: r.invalid_rows for r in quality.check_rate_bounds(marts, bounds).collect()}
    assert got == {"delay_rate": 1, "short_shipment_rate": 1}


def test_key_and_reference_checks_are_consistent_on_odd_rows(spark):
    base = data_dir(ODD)
    for r in queries.check_unique_keys(spark, base).collect():
        assert r.key_value is not None and r.occurrences > 1
    for r in queries.check_accepted_values(spark, base).collect():
        assert r.value is not None and r.occurrences > 0
    rels = queries.check_relationships(spark, base).collect()
    assert len(rels) == 21
    for r in rels:
        assert r.orphan_rows >= r.orphan_values >= 0


def test_failing_checks_can_stop_a_run(spark):
    df = spark.createDataFrame([("fact_sales", "sales_id", "L1", 2)],
                               "table_name string, key_column string, key_value string, "
                               "occurrences bigint")
    with pytest.raises(AssertionError):
        require_empty(df, "check_unique_keys")
    empty = df.limit(0)
    assert require_empty(empty, "check_unique_keys") is empty


def test_mart_totals_reconcile_with_enriched_sales(spark):
    rows = {r.measure: r for r in queries.reconcile_marts(spark, data_dir("sf0.01")).collect()}
    assert rows["net_sales_revenue"].difference == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python_and_broadcast_the_calendar(spark):
    df = queries.mart_executive_summary(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_the_needed_columns(spark):
    df = queries.sales_by_channel(spark, data_dir("sf0.01"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    formatted = buf.getvalue()
    schema_line = [line for line in formatted.splitlines() if "ReadSchema" in line][0]
    assert "gross_margin" not in schema_line and "unit_cost" not in schema_line


def test_top_k_is_limited_before_the_shuffle(spark):
    df = queries.priority_ranking(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_current_lines_drop_superseded_versions_before_the_shuffle(spark):
    df = queries.sales_by_channel(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
    assert df.agg(F.sum("sales_lines")).first()[0] == \
        spark.read.parquet(data_dir("sf0.01") + "/fact_sales.parquet") \
             .select("sales_id").distinct().count()


def test_facts_are_not_shuffled_to_look_up_stores_and_products(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if both were beyond it
    try:
        for job in (queries.int_sales_enriched, queries.int_shrink_enriched, queries.int_inventory_enriched):
            assert "SortMergeJoin" not in _plan(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(setting, before)


def test_transactions_are_shuffled_without_sums_and_store_names(spark):
    from shelfscope.operators import marts

    # made-up lines; a transaction can have several, and keys can be NULL
    sales = spark.createDataFrame(
        [(2024, "S1", "Toys", "East", "One", "Mall", "T1", 1), (2024, "S1", "Toys", "East", "One", "Mall", "T1", 2),
         (2024, "S1", "Toys", "East", "One", "Mall", "T2", None), (2024, "S1", "Toys", "East", "One", "Mall", None, 4),
         (None, "S2", None, None, None, None, "T3", 8), (None, "S2", None, None, None, None, "T4", 16),
         (2024, "S3", "Toys", "West", "Three", "Mall", None, None)],
        "fiscal_year int, store_id string, category string, region string, store_name string, store_format string, "
        "transaction_id string, quantity_sold int")
    for c in ("gross_revenue", "net_sales_revenue", "gross_margin", "markdown_loss"):
        sales = sales.withColumn(c, F.col("quantity_sold").cast("decimal(12,2)"))
    none = sales.select("fiscal_year", "store_id", "category").limit(0)
    for c in ("returned_units", "refund_amount", "shrink_units", "estimated_shrink_value"):
        none = none.withColumn(c, F.lit(0))
    mart = marts.mart_store_category_profitability(sales, none, none)
    got = {(r.store_id, r.store_name, r.transactions, r.units_sold, r.net_sales_revenue) for r in mart.collect()}
    assert got == {("S1", "One", 2, 7, 7), ("S2", None, 2, 24, 24), ("S3", "Three", 0, None, None)}
    assert dict(mart.dtypes)["net_sales_revenue"] == "decimal(22,2)"
    assert "distinct transaction_id" not in _plan(mart)


def test_unique_keys_are_dealt_out_before_they_are_counted(spark):
    plan = _plan(queries.check_unique_keys(spark, data_dir("sf0.001")))
    assert plan.rindex("HashAggregate") < plan.index("Exchange")  # the plan's last step comes first


def test_candidates_are_judged_on_one_feature_table(spark, monkeypatch):
    built, build = [], queries.pipeline
    monkeypatch.setattr(queries, "pipeline", lambda *args: built.append(args) or build(*args))
    assert queries.select_model(spark, data_dir("sf0.01")).where("selected").count() == 1
    assert len(built) == 1
