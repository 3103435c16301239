"""The six marts.

Each secondary fact is aggregated to the mart's grain before it is joined to
the sales grain, so joins never fan out and every shuffle carries partial
aggregates rather than fact rows. Groups are equality-joined: NULL keys never
match, and missing measures become 0. A grain with returns or shrink but no
sales adds no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import ratio, true_count


def attach(base: DataFrame, others: list[DataFrame], keys: list[str]) -> DataFrame:
    """Left-join pre-aggregated frames on plain equality of ``keys``."""
    out = base
    for i, other in enumerate(others):
        renamed = other.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys],
                               *[c for c in other.columns if c not in keys])
        cond = reduce(lambda a, b: a & b,
                      [F.col(k) == F.col(f"_k{i}_{k}") for k in keys])
        out = out.join(renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
    return out


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _totals_and_transactions(sales: DataFrame, keys: list[str], attributes: list[str],
                             totals: list[str]) -> DataFrame:
    """Sums of ``totals`` per key and attributes, with the key's distinct transactions.

    ``attributes`` depend on the keys. A plain distinct count would shuffle every
    transaction together with them and its share of all sums. Here each line
    counts in two rows, one for the sums, which add up before the shuffle, and
    one with its keys and transaction only.
    """
    twice = sales.withColumn("_counted", F.explode(F.array(F.lit(False), F.lit(True))))
    summed = {c: F.when(~F.col("_counted"), F.col(c)) for c in attributes + totals}
    transaction = F.when(F.col("_counted"), F.col("transaction_id")).alias("_transaction")
    once = twice.groupBy(*keys, "_counted", *[summed[c].alias(c) for c in attributes], transaction) \
                .agg(*[F.sum(summed[c]).alias(c) for c in totals])
    groups = once.groupBy(*keys, "_counted", *attributes).agg(
        F.count("_transaction").alias("transactions"), *[F.max(c).alias(c) for c in totals])
    return (groups.withColumn("transactions", F.max("transactions").over(Window.partitionBy(*keys)))
                  .filter(~F.col("_counted")).drop("_counted"))


def mart_store_category_profitability(sales_enriched: DataFrame, returns_enriched: DataFrame,
                                      shrink_enriched: DataFrame) -> DataFrame:
    keys = ["fiscal_year", "store_id", "category"]
    sales = _totals_and_transactions(
        sales_enriched.withColumnRenamed("quantity_sold", "units_sold"), keys,
        ["region", "store_name", "store_format"],
        ["units_sold", "gross_revenue", "net_sales_revenue", "gross_margin", "markdown_loss"])
    returns = returns_enriched.groupBy(*keys).agg(
        F.sum("returned_units").alias("returned_units"),
        F.sum("refund_amount").alias("refund_amount"))
    shrink = shrink_enriched.groupBy(*keys).agg(
        F.sum("shrink_units").alias("shrink_units"),
        F.sum("estimated_shrink_value").alias("shrink_value"))
    joined = attach(sales, [returns, shrink], keys)
    return joined.select(
        *keys, "region", "store_name", "store_format", "transactions", "units_sold",
        "gross_revenue", "net_sales_revenue", "gross_margin",
        ratio("gross_margin", "net_sales_revenue").alias("gross_margin_rate"),
        "markdown_loss",
        _zero("returned_units").alias("returned_units"),
        _zero("refund_amount").alias("refund_amount"),
        _zero("shrink_units").alias("shrink_units"),
        _zero("shrink_value").alias("shrink_value"),
        (F.col("net_sales_revenue") - _zero("refund_amount")).alias("return_adjusted_revenue"),
        (F.col("gross_margin") - _zero("shrink_value")).alias("shrink_adjusted_margin"),
        (_zero("refund_amount") + _zero("shrink_value") + _zero("markdown_loss"))
        .alias("margin_at_risk"))


def mart_executive_summary(sales_enriched: DataFrame, returns_enriched: DataFrame,
                           shrink_enriched: DataFrame, inventory_enriched: DataFrame,
                           delivered_fulfillment: DataFrame) -> DataFrame:
    """Quarterly view over all five facts; fulfillment is dated by delivery."""
    keys = ["fiscal_year", "fiscal_quarter"]
    sales = sales_enriched.groupBy(*keys).agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count(F.lit(1)).alias("sales_lines"),
        F.sum("quantity_sold").alias("units_sold"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_sales_revenue").alias("net_sales_revenue"),
        F.sum("gross_margin").alias("gross_margin"),
        F.sum("markdown_loss").alias("markdown_loss"))
    returns = returns_enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum("returned_units").alias("returned_units"),
        F.sum("refund_amount").alias("refund_amount"))
    shrink = shrink_enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shrink_events"),
        F.sum("shrink_units").alias("shrink_units"),
        F.sum("estimated_shrink_value").alias("shrink_value"),
        true_count(F.col("investigation_flag")).alias("investigation_events"))
    inventory = inventory_enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("inventory_snapshots"),
        F.avg("inventory_value").alias("avg_snapshot_inventory_value"),
        true_count(F.col("stockout_flag")).alias("stockout_snapshots"),
        true_count(F.col("overstock_flag")).alias("overstock_snapshots"))
    fulfillment = delivered_fulfillment.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        true_count(F.col("delayed_flag")).alias("delayed_shipments"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.sum("short_shipped_units").alias("short_shipped_units"))
    j = attach(sales, [returns, shrink, inventory, fulfillment], keys)
    return j.select(
        *keys, "total_transactions", "sales_lines", "units_sold", "gross_revenue",
        "net_sales_revenue", "gross_margin",
        ratio("gross_margin", "net_sales_revenue").alias("gross_margin_rate"),
        "markdown_loss",
        _zero("return_lines").alias("return_lines"),
        _zero("returned_units").alias("returned_units"),
        _zero("refund_amount").alias("refund_amount"),
        (F.col("net_sales_revenue") - _zero("refund_amount")).alias("return_adjusted_revenue"),
        ratio(_zero("returned_units"), "units_sold").alias("unit_return_rate"),
        _zero("shrink_events").alias("shrink_events"),
        _zero("shrink_units").alias("shrink_units"),
        _zero("shrink_value").alias("shrink_value"),
        _zero("investigation_events").alias("investigation_events"),
        (F.col("gross_margin") - _zero("shrink_value")).alias("shrink_adjusted_margin"),
        _zero("inventory_snapshots").alias("inventory_snapshots"),
        F.coalesce(F.col("avg_snapshot_inventory_value"), F.lit(0.0))
        .alias("avg_snapshot_inventory_value"),
        _zero("stockout_snapshots").alias("stockout_snapshots"),
        _zero("overstock_snapshots").alias("overstock_snapshots"),
        ratio("stockout_snapshots", "inventory_snapshots").alias("stockout_snapshot_rate"),
        ratio("overstock_snapshots", "inventory_snapshots").alias("overstock_snapshot_rate"),
        _zero("shipment_count").alias("shipment_count"),
        _zero("delayed_shipments").alias("delayed_shipments"),
        F.coalesce(F.col("avg_delay_days"), F.lit(0.0)).alias("avg_delay_days"),
        _zero("short_shipped_units").alias("short_shipped_units"),
        ratio("delayed_shipments", "shipment_count").alias("fulfillment_delay_rate"),
        (_zero("refund_amount") + _zero("shrink_value") + _zero("markdown_loss"))
        .alias("margin_at_risk"))


def mart_return_shrink_leakage(sales_enriched: DataFrame, returns_enriched: DataFrame,
                               shrink_enriched: DataFrame) -> DataFrame:
    keys = ["fiscal_year", "fiscal_quarter", "category"]
    sales = sales_enriched.groupBy(*keys).agg(
        F.sum("quantity_sold").alias("units_sold"),
        F.sum("net_sales_revenue").alias("net_sales_revenue"),
        F.sum("gross_margin").alias("gross_margin"))
    returns = returns_enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum("returned_units").alias("returned_units"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum(F.when(F.col("return_loss_flag"), F.col("refund_amount")).otherwise(0))
        .alias("damaged_unsellable_refund_amount"))
    shrink = shrink_enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shrink_events"),
        F.sum("shrink_units").alias("shrink_units"),
        F.sum("estimated_shrink_value").alias("shrink_value"),
        F.sum(F.when(F.col("theft_related_flag"), F.col("estimated_shrink_value")).otherwise(0))
        .alias("theft_related_shrink_value"),
        true_count(F.col("investigation_flag")).alias("investigation_events"))
    j = attach(sales, [returns, shrink], keys)
    return j.select(
        *keys, "units_sold", "net_sales_revenue", "gross_margin",
        _zero("return_lines").alias("return_lines"),
        _zero("returned_units").alias("returned_units"),
        _zero("refund_amount").alias("refund_amount"),
        _zero("damaged_unsellable_refund_amount").alias("damaged_unsellable_refund_amount"),
        ratio(_zero("returned_units"), "units_sold").alias("unit_return_rate"),
        (F.col("net_sales_revenue") - _zero("refund_amount")).alias("return_adjusted_revenue"),
        _zero("shrink_events").alias("shrink_events"),
        _zero("shrink_units").alias("shrink_units"),
        _zero("shrink_value").alias("shrink_value"),
        _zero("theft_related_shrink_value").alias("theft_related_shrink_value"),
        _zero("investigation_events").alias("investigation_events"),
        (F.col("gross_margin") - _zero("shrink_value")).alias("shrink_adjusted_margin"),
        (_zero("refund_amount") + _zero("shrink_value")).alias("return_shrink_leakage_value"))


def mart_inventory_health(inventory_enriched: DataFrame) -> DataFrame:
    keys = ["fiscal_year", "fiscal_week", "date_id", "region", "store_format", "category"]
    agg = inventory_enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.sum("beginning_inventory_units").alias("beginning_inventory_units"),
        F.sum("received_units").alias("received_units"),
        F.sum("returned_units").alias("returned_units"),
        F.sum("sold_units").alias("sold_units"),
        F.sum("shrink_units").alias("shrink_units"),
        F.sum("ending_inventory_units").alias("ending_inventory_units"),
        F.avg(F.col("inventory_value").cast("double")).alias("avg_inventory_value"),
        F.sum("inventory_value").alias("cumulative_snapshot_inventory_value"),
        true_count(F.col("stockout_flag")).alias("stockout_snapshots"),
        true_count(F.col("hard_stockout_flag")).alias("hard_stockout_snapshots"),
        true_count(F.col("overstock_flag")).alias("overstock_snapshots"),
        F.avg("weeks_of_supply_proxy").alias("avg_weeks_of_supply_proxy"))
    return agg.select(
        *keys, "snapshot_count", "beginning_inventory_units", "received_units",
        "returned_units", "sold_units", "shrink_units", "ending_inventory_units",
        "avg_inventory_value", "cumulative_snapshot_inventory_value", "stockout_snapshots",
        "hard_stockout_snapshots", "overstock_snapshots",
        ratio("stockout_snapshots", "snapshot_count").alias("stockout_rate"),
        ratio("overstock_snapshots", "snapshot_count").alias("overstock_rate"),
        ratio("sold_units", "beginning_inventory_units").alias("sell_through_rate"),
        "avg_weeks_of_supply_proxy")


def mart_fulfillment_reliability(delivered_fulfillment: DataFrame) -> DataFrame:
    keys = ["fiscal_year", "fiscal_quarter", "fiscal_week", "supplier_region",
            "delay_risk_level", "supplier_reliability_band", "category"]
    agg = delivered_fulfillment.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.count_distinct("supplier_id").alias("supplier_count"),
        F.sum("ordered_units").alias("ordered_units"),
        F.sum("shipped_units").alias("shipped_units"),
        F.sum("delivered_units").alias("delivered_units"),
        F.sum("short_shipped_units").alias("short_shipped_units"),
        true_count(F.col("delayed_flag")).alias("delayed_shipments"),
        true_count(F.col("short_shipment_flag")).alias("short_shipments"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.avg("actual_lead_time_days").alias("avg_actual_lead_time_days"),
        F.avg("actual_transit_days").alias("avg_actual_transit_days"))
    delay_rate = ratio("delayed_shipments", "shipment_count")
    return agg.select(
        *keys, "shipment_count", "supplier_count", "ordered_units", "shipped_units",
        "delivered_units", "short_shipped_units", "delayed_shipments", "short_shipments",
        delay_rate.alias("delay_rate"), (F.lit(1.0) - delay_rate).alias("on_time_delivery_rate"),
        ratio("short_shipments", "shipment_count").alias("short_shipment_rate"),
        "avg_delay_days", "max_delay_days", "avg_actual_lead_time_days",
        "avg_actual_transit_days")


# Delay-rate cut-offs of the supplier performance status, tested top-down.
SUPPLIER_STATUS = ((0.25, "High Delay Concern"), (0.12, "Moderate Delay Concern"))


def mart_supplier_performance(delivered_fulfillment: DataFrame) -> DataFrame:
    keys = ["fiscal_year", "fiscal_quarter", "supplier_id", "supplier_name", "supplier_region",
            "delay_risk_level", "reliability_score", "category"]
    agg = delivered_fulfillment.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.count_distinct("store_id").alias("stores_served"),
        F.count_distinct("product_id").alias("products_supplied"),
        F.sum("ordered_units").alias("ordered_units"),
        F.sum("shipped_units").alias("shipped_units"),
        F.sum("delivered_units").alias("delivered_units"),
        F.sum("short_shipped_units").alias("short_shipped_units"),
        true_count(F.col("delayed_flag")).alias("delayed_shipments"),
        true_count(F.col("short_shipment_flag")).alias("short_shipments"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.avg("actual_lead_time_days").alias("avg_actual_lead_time_days"))
    delay_rate = ratio("delayed_shipments", "shipment_count")
    status = F.when(delay_rate >= SUPPLIER_STATUS[0][0], SUPPLIER_STATUS[0][1]) \
              .when(delay_rate >= SUPPLIER_STATUS[1][0], SUPPLIER_STATUS[1][1]) \
              .otherwise("Reliable")
    return agg.select(
        *keys, "shipment_count", "stores_served", "products_supplied", "ordered_units",
        "shipped_units", "delivered_units", "short_shipped_units", "delayed_shipments",
        "short_shipments", delay_rate.alias("delay_rate"),
        ratio("short_shipments", "shipment_count").alias("short_shipment_rate"),
        "avg_delay_days", "max_delay_days", "avg_actual_lead_time_days",
        status.alias("supplier_performance_status"))
