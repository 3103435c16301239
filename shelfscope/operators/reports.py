"""Report tables over the marts and raw facts: KPI sheets, trends, rankings, breakdowns.

Reports read marts (already small) or aggregate facts with map-side partial
aggregation. Stacked breakdowns are computed with grouping sets, so the fact
is scanned and shuffled once however many breakdowns are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small, ratio, true_count
from shelfscope.functions.stats import exact_percentiles
from shelfscope.operators.marts import attach

MONEY = 2
RATE = 4


def _money(c: str, dtype: str) -> F.Column:
    return F.round(F.col(c), MONEY).cast(dtype).alias(c)


def _rate(c: str | F.Column, name: str) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, RATE).alias(name)


def quarterly_kpis(executive: DataFrame) -> DataFrame:
    """The quarterly KPI sheet: money to cents, rates to four places, in period order."""
    return executive.select(
        "fiscal_year", "fiscal_quarter", "total_transactions", "units_sold",
        _money("net_sales_revenue", "decimal(22,2)"), _money("gross_margin", "decimal(22,2)"),
        _rate("gross_margin_rate", "gross_margin_rate"),
        _money("refund_amount", "decimal(22,2)"), _money("shrink_value", "decimal(22,2)"),
        _money("markdown_loss", "decimal(32,2)"), _money("margin_at_risk", "decimal(33,2)"),
        _rate("stockout_snapshot_rate", "stockout_snapshot_rate"),
        _rate("overstock_snapshot_rate", "overstock_snapshot_rate"),
        _rate("fulfillment_delay_rate", "fulfillment_delay_rate"),
    ).orderBy(F.col("fiscal_year").asc_nulls_last(), F.col("fiscal_quarter").asc_nulls_last())


def annual_trend(executive: DataFrame) -> DataFrame:
    """Quarters rolled up to fiscal years; the margin rate is recomputed from the sums.

    ``total_transactions`` adds quarterly distinct counts, so a transaction
    spanning quarters is counted once per quarter.
    """
    agg = executive.groupBy("fiscal_year").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("net_sales_revenue").alias("net_sales_revenue"),
        F.sum("gross_margin").alias("gross_margin"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum("shrink_value").alias("shrink_value"),
        F.sum("markdown_loss").alias("markdown_loss"),
        F.sum("margin_at_risk").alias("margin_at_risk"))
    return agg.select(
        "fiscal_year", "total_transactions", "units_sold",
        _money("net_sales_revenue", "decimal(32,2)"), _money("gross_margin", "decimal(32,2)"),
        _rate(ratio("gross_margin", "net_sales_revenue"), "gross_margin_rate"),
        _money("refund_amount", "decimal(32,2)"), _money("shrink_value", "decimal(32,2)"),
        _money("markdown_loss", "decimal(38,2)"), _money("margin_at_risk", "decimal(38,2)"),
    ).orderBy(F.col("fiscal_year").asc_nulls_last())


def category_leakage_ranking(leakage: DataFrame) -> DataFrame:
    """Categories ranked within each fiscal year by leakage as a share of net revenue."""
    agg = leakage.groupBy("fiscal_year", "category").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("net_sales_revenue").alias("net_sales_revenue"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum("shrink_value").alias("shrink_value"),
        F.sum("return_shrink_leakage_value").alias("return_shrink_leakage_value"))
    rate = F.round(ratio("return_shrink_leakage_value", "net_sales_revenue"), RATE)
    ranked = agg.withColumn("leakage_rate", rate)
    # One window partition per fiscal year: a handful of categories each.
    w = Window.partitionBy("fiscal_year").orderBy(F.col("leakage_rate").desc_nulls_last())
    return ranked.select(
        "fiscal_year", "category", "units_sold",
        _money("net_sales_revenue", "decimal(32,2)"), _money("refund_amount", "decimal(32,2)"),
        _money("shrink_value", "decimal(32,2)"),
        _money("return_shrink_leakage_value", "decimal(33,2)"), "leakage_rate",
        F.dense_rank().over(w).alias("leakage_rank"),
    ).orderBy(F.col("fiscal_year").asc_nulls_first(), "leakage_rank",
              F.col("category").asc_nulls_first())


def supplier_risk_summary(supplier_mart: DataFrame) -> DataFrame:
    """Declared delay risk against observed, shipment-weighted delay rates."""
    agg = supplier_mart.groupBy("delay_risk_level").agg(
        F.count(F.lit(1)).alias("supplier_category_quarter_rows"),
        F.sum("shipment_count").alias("shipment_count"),
        F.sum("delayed_shipments").alias("delayed_shipments"),
        F.avg("avg_delay_days").alias("avg_delay_days"))
    return agg.select(
        "delay_risk_level", "supplier_category_quarter_rows", "shipment_count",
        "delayed_shipments",
        _rate(ratio("delayed_shipments", "shipment_count"), "weighted_delay_rate"),
        F.round("avg_delay_days", 2).alias("avg_delay_days"),
    ).orderBy(F.col("weighted_delay_rate").desc_nulls_last(),
              F.col("delay_risk_level").asc_nulls_first())


def inventory_risk_summary(inventory_mart: DataFrame) -> DataFrame:
    """Snapshot-weighted stockout and overstock rates per fiscal year and category."""
    agg = inventory_mart.groupBy("fiscal_year", "category").agg(
        F.sum("snapshot_count").alias("snapshot_count"),
        F.sum("stockout_snapshots").alias("stockout_snapshots"),
        F.sum("overstock_snapshots").alias("overstock_snapshots"),
        F.sum("sold_units").alias("sold_units"),
        F.sum("ending_inventory_units").alias("ending_inventory_units"))
    return agg.select(
        "fiscal_year", "category", "snapshot_count", "stockout_snapshots",
        _rate(ratio("stockout_snapshots", "snapshot_count"), "stockout_rate"),
        "overstock_snapshots",
        _rate(ratio("overstock_snapshots", "snapshot_count"), "overstock_rate"),
        "sold_units", "ending_inventory_units",
    ).orderBy(F.col("fiscal_year").asc_nulls_last(), F.col("overstock_rate").desc_nulls_last(),
              F.col("category").asc_nulls_first())


def stacked_breakdowns(df: DataFrame, dimensions: Sequence[tuple[str, str]],
                       measures: dict[str, F.Column], order_by: str) -> DataFrame:
    """Several one-column breakdowns of ``df`` stacked as (breakdown, value, measures...).

    ``dimensions`` pairs a breakdown label with its column. Computed with one
    grouping-sets aggregate; a NULL value is its own group within each
    breakdown.
    """
    cols = [c for _, c in dimensions]
    agg = (df.groupingSets([[c] for c in cols], *cols)
             .agg(*[m.alias(k) for k, m in measures.items()], F.grouping_id().alias("_gid")))
    n = len(cols)
    label, value = None, None
    for i, (name, c) in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        v = F.col(c).cast("string")
        value = F.when(cond, v) if value is None else value.when(cond, v)
    names = list(measures)
    order = {name: i for i, (name, _) in enumerate(dimensions)}
    out = agg.select(label.alias("breakdown"), value.alias("value"), *names)
    rank = F.lit(None).cast("int")
    for name, i in order.items():
        rank = F.when(F.col("breakdown") == name, F.lit(i)).otherwise(rank)
    return (out.withColumn("_order", rank)
               .orderBy("_order", F.col(order_by).desc_nulls_last(), F.col("value").asc_nulls_first())
               .drop("_order"))


def sales_by_channel(current_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per channel value exactly as stored, largest first."""
    return (current_lines.groupBy("channel").agg(
                F.count(F.lit(1)).alias("sales_lines"),
                F.sum("quantity_sold").alias("units_sold"),
                F.sum("net_sales_revenue").alias("net_sales_revenue"))
            .orderBy(F.col("net_sales_revenue").desc_nulls_last(),
                     F.col("channel").asc_nulls_first()))


def returns_breakdown(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines, units and refunds by channel, by reason and by product category."""
    rows = returns.join(products.select("product_id", "category"), "product_id", "left")
    return stacked_breakdowns(
        rows, [("channel", "channel"), ("return_reason", "return_reason"),
               ("category", "category")],
        {"return_lines": F.count(F.lit(1)), "returned_units": F.sum("returned_units"),
         "refund_amount": F.sum("refund_amount")}, "refund_amount")


def shrink_breakdown(shrink: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock-loss events, units and value by reason, category, store and product risk."""
    rows = (shrink
            .join(products.select("product_id", "category",
                                  F.col("shrink_risk_level").alias("product_shrink_risk")),
                  "product_id", "left")
            .join(stores.select("store_id", F.col("risk_profile").alias("store_risk_profile")),
                  "store_id", "left"))
    return stacked_breakdowns(
        rows, [("shrink_reason", "shrink_reason"), ("category", "category"),
               ("store_risk_profile", "store_risk_profile"),
               ("product_shrink_risk", "product_shrink_risk")],
        {"events": F.count(F.lit(1)), "shrink_units": F.sum("shrink_units"),
         "shrink_value": F.sum("estimated_shrink_value"),
         "investigated": true_count(F.col("investigation_flag"))}, "shrink_value")


def order_status_breakdown(pos: DataFrame) -> DataFrame:
    """Order lines, distinct orders, units and ordered cost per status as stored."""
    return (pos.groupBy("order_status").agg(
                F.count(F.lit(1)).alias("order_lines"),
                F.count_distinct("purchase_order_id").alias("distinct_orders"),
                F.sum("ordered_units").alias("ordered_units"),
                F.sum(F.col("ordered_units") * F.col("unit_cost")).cast("decimal(32,2)")
                .alias("ordered_cost"))
            .orderBy(F.col("order_lines").desc(), F.col("order_status").asc_nulls_first()))


def shipment_delay_by_supplier_risk(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delay rate and mean delay per declared supplier delay-risk level."""
    rows = shipments.join(broadcast_if_small(suppliers.select("supplier_id", "delay_risk_level")),
                          "supplier_id", "left")
    agg = rows.groupBy("delay_risk_level").agg(
        F.count(F.lit(1)).alias("shipments"),
        true_count(F.col("delayed_flag")).alias("delayed"),
        F.avg("delay_days").alias("avg_delay_days"))
    return agg.select("delay_risk_level", "shipments", "delayed",
                      ratio("delayed", "shipments").alias("delay_rate"), "avg_delay_days") \
              .orderBy(F.col("delay_rate").desc_nulls_last(),
                       F.col("delay_risk_level").asc_nulls_first())


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each value of ``column`` (NULL included), most common first."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    total = df.count()
    return (counts.select("value", "row_count", ratio("row_count", F.lit(total)).alias("share"))
                  .orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_first()))


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of a numeric column."""
    p25, p50, p75 = exact_percentiles(df, column, [0.25, 0.5, 0.75])
    x = F.col(column).cast("double")
    return df.agg(
        F.count(x).alias("non_null_count"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"),
        F.lit(p25).cast("double").alias("p25"), F.lit(p50).cast("double").alias("p50"),
        F.lit(p75).cast("double").alias("p75"), F.max(x).alias("max"))


def derived_kpis(sales_enriched: DataFrame, inventory_enriched: DataFrame,
                 delivered_fulfillment: DataFrame) -> DataFrame:
    """Discount amount, cost of goods sold, shrink unit rate and supplier fill rate."""
    keys = ["fiscal_year", "category"]
    sales = sales_enriched.groupBy(*keys).agg(
        F.sum(F.col("gross_revenue") - F.col("net_sales_revenue")).alias("discount_amount"),
        F.sum(F.col("quantity_sold") * F.col("unit_cost")).alias("cost_of_goods_sold"))
    inv = inventory_enriched.groupBy(*keys).agg(
        F.sum("shrink_units").alias("_shrink"),
        F.sum("available_inventory_units").alias("_available"))
    ful = delivered_fulfillment.groupBy(*keys).agg(
        F.sum("delivered_units").alias("_delivered"),
        F.sum("ordered_units").alias("_ordered"))
    j = attach(sales, [inv, ful], keys)
    return j.select(
        *keys, F.col("discount_amount").cast("decimal(23,2)").alias("discount_amount"),
        F.col("cost_of_goods_sold").cast("decimal(32,2)").alias("cost_of_goods_sold"),
        ratio("_shrink", "_available").alias("shrink_unit_rate"),
        ratio("_delivered", "_ordered").alias("supplier_fill_rate"))
