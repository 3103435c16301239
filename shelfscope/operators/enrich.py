"""Enriched facts: each fact left-joined to its dimensions and fiscal period.

Join strategy. The calendar (one row per day), suppliers and promotions have
a fixed size whatever the volume of facts, so they are broadcast outright.
Stores and products grow with the business, but far more slowly than the
facts: the few columns needed of them are broadcast up to a lower limit, so
that facts are not shuffled once more for each join. Beyond it the planner
sort-merge joins them, with adaptive skew splitting for the flagship store's
hot partitions. Every explicit broadcast is behind a size check
(:func:`broadcast_if_small`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small, days_between, ratio
from shelfscope.operators.current import current_sales_lines, distinct_returns
from shelfscope.operators.staging import (available_units, band, fiscal_calendar,
                                          hard_stockout_flag, markdown_per_unit,
                                          reliability_band, return_loss_flag, sell_through,
                                          short_shipment_flag, theft_related_flag)

# Estimates follow the compressed files; in memory, rows of two short columns take about ten times as much.
GROWING_DIM_LIMIT_BYTES = 16 * 1024 * 1024

SHRINK_VALUE_BANDS = ((250, "High Value Event"), (100, "Medium Value Event"))


def fixed_dim(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose row count does not grow with the facts.

    The size is still checked against the optimizer's estimate; an oversized
    input falls back to a shuffle join.
    """
    return broadcast_if_small(df)


def growing_dim(df: DataFrame) -> DataFrame:
    """Broadcast the needed columns of a dimension that grows with the business, while they are small."""
    return broadcast_if_small(df, GROWING_DIM_LIMIT_BYTES)


def fiscal_days(calendar: DataFrame) -> DataFrame:
    return fixed_dim(fiscal_calendar(calendar).select(
        "date_id", "calendar_date", "fiscal_year", "fiscal_quarter", "fiscal_week"))


def sales_enriched(sales: DataFrame, calendar: DataFrame, stores: DataFrame,
                   products: DataFrame, promotions: DataFrame,
                   current: bool = True) -> DataFrame:
    """Current sales lines with period, store, product and promotion attributes.

    Keeps the line's own measures (unit price and cost too) so marts and
    KPIs can reuse one plan; callers select what they need and Catalyst prunes
    the rest.
    """
    lines = current_sales_lines(sales) if current else sales
    days = fiscal_days(calendar).drop("calendar_date")
    store_attrs = growing_dim(stores.select("store_id", "store_name", "region", "store_format",
                                            F.col("risk_profile").alias("store_risk_profile")))
    product_attrs = growing_dim(products.select("product_id", "category"))
    promo_attrs = fixed_dim(promotions.select("promotion_id", "promotion_type"))
    return (lines
            .join(days, "date_id", "left")
            .join(store_attrs, "store_id", "left")
            .join(product_attrs, "product_id", "left")
            .join(promo_attrs, "promotion_id", "left")
            .withColumn("markdown_loss", F.col("quantity_sold") * markdown_per_unit())
            .withColumn("gross_margin_rate", ratio("gross_margin", "net_sales_revenue")))


INT_SALES_COLUMNS = (
    "sales_id", "transaction_id", "date_id", "fiscal_year", "fiscal_quarter", "fiscal_week",
    "store_id", "store_name", "region", "store_format", "store_risk_profile", "product_id",
    "category", "promotion_id", "promotion_type", "channel", "quantity_sold", "gross_revenue",
    "net_sales_revenue", "gross_margin", "markdown_loss", "gross_margin_rate")


def int_sales_enriched(sales, calendar, stores, products, promotions) -> DataFrame:
    return sales_enriched(sales, calendar, stores, products, promotions).select(
        *INT_SALES_COLUMNS)


def returns_by_period(returns: DataFrame, calendar: DataFrame, stores: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Distinct returns with the return's period, store and product, without the sale.

    What the marts aggregate; skipping the join to the original sale saves a
    shuffle of the whole sales table.
    """
    days = fiscal_days(calendar).select("date_id", "fiscal_year", "fiscal_quarter")
    return (distinct_returns(returns)
            .join(days, "date_id", "left")
            .join(growing_dim(stores.select("store_id", "region")), "store_id", "left")
            .join(growing_dim(products.select("product_id", "category")), "product_id", "left")
            .withColumn("return_loss_flag", return_loss_flag()))


def returns_enriched(returns: DataFrame, sales: DataFrame, calendar: DataFrame,
                     stores: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct returns with the return's period, store, product and original sale."""
    original = current_sales_lines(sales).select(
        "sales_id",
        F.col("quantity_sold").alias("original_quantity_sold"),
        F.col("net_sales_revenue").alias("original_net_sales_revenue"))
    days = fiscal_days(calendar).select("date_id", "fiscal_year", "fiscal_quarter")
    return (distinct_returns(returns)
            .join(original, "sales_id", "left")
            .join(days, "date_id", "left")
            .join(growing_dim(stores.select("store_id", "region")), "store_id", "left")
            .join(growing_dim(products.select("product_id", "category")), "product_id", "left")
            .withColumn("return_loss_flag", return_loss_flag())
            .withColumn("refund_to_sale_ratio",
                        ratio("refund_amount", "original_net_sales_revenue")))


INT_RETURNS_COLUMNS = (
    "return_id", "sales_id", "date_id", "fiscal_year", "fiscal_quarter", "store_id", "region",
    "product_id", "category", "channel", "return_reason", "return_condition",
    "return_loss_flag", "returned_units", "refund_amount", "original_quantity_sold",
    "original_net_sales_revenue", "refund_to_sale_ratio")


def int_returns_enriched(returns, sales, calendar, stores, products) -> DataFrame:
    return returns_enriched(returns, sales, calendar, stores, products).select(
        *INT_RETURNS_COLUMNS)


def int_shrink_enriched(shrink: DataFrame, calendar: DataFrame, stores: DataFrame,
                        products: DataFrame) -> DataFrame:
    days = fiscal_days(calendar).select("date_id", "fiscal_year", "fiscal_quarter")
    return (shrink
            .join(days, "date_id", "left")
            .join(growing_dim(stores.select("store_id", "region",
                                            F.col("risk_profile").alias("store_risk_profile"))),
                  "store_id", "left")
            .join(growing_dim(products.select("product_id", "category")), "product_id", "left")
            .select("shrink_event_id", "date_id", "fiscal_year", "fiscal_quarter", "store_id",
                    "region", "store_risk_profile", "product_id", "category", "shrink_reason",
                    theft_related_flag().alias("theft_related_flag"), "shrink_units",
                    "estimated_shrink_value", "investigation_flag",
                    band("estimated_shrink_value", SHRINK_VALUE_BANDS, "Low Value Event")
                    .alias("shrink_value_band")))


def int_inventory_enriched(inventory: DataFrame, calendar: DataFrame, stores: DataFrame,
                           products: DataFrame) -> DataFrame:
    days = fiscal_days(calendar).select("date_id", "fiscal_year", "fiscal_quarter",
                                        "fiscal_week")
    return (inventory
            .join(days, "date_id", "left")
            .join(growing_dim(stores.select("store_id", "region", "store_format")), "store_id", "left")
            .join(growing_dim(products.select("product_id", "category")), "product_id", "left")
            .select("inventory_snapshot_id", "date_id", "fiscal_year", "fiscal_quarter",
                    "fiscal_week", "store_id", "region", "store_format", "product_id",
                    "category", "beginning_inventory_units", "ending_inventory_units",
                    "received_units", "sold_units", "returned_units", "shrink_units",
                    available_units().alias("available_inventory_units"),
                    sell_through().alias("sell_through_rate"), "stockout_flag",
                    "overstock_flag", hard_stockout_flag().alias("hard_stockout_flag"),
                    "inventory_value",
                    ratio("ending_inventory_units", "sold_units").alias("weeks_of_supply_proxy"),
                    F.when(F.col("stockout_flag"), "Stockout Risk")
                     .when(F.col("overstock_flag"), "Overstock Risk")
                     .otherwise("Healthy").alias("inventory_health_status")))


def fulfillment_enriched(shipments: DataFrame, pos: DataFrame, suppliers: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Shipments joined to their order lines on ``purchase_order_id`` (k lines give k rows)."""
    lines = pos.select("purchase_order_id", "po_line_id", "order_date", "ordered_units")
    supplier_attrs = fixed_dim(suppliers.select(
        "supplier_id", "supplier_name", "supplier_region", "delay_risk_level",
        "reliability_score", reliability_band("reliability_score")
        .alias("supplier_reliability_band")))
    return (shipments.drop("expected_delivery_date")
            .join(lines, "purchase_order_id", "left")
            .join(supplier_attrs, "supplier_id", "left")
            .join(growing_dim(products.select("product_id", "category")), "product_id", "left")
            .withColumn("short_shipped_units", F.col("shipped_units") - F.col("delivered_units"))
            .withColumn("short_shipment_flag", short_shipment_flag())
            .withColumn("actual_lead_time_days", days_between("delivered_date", "order_date"))
            .withColumn("actual_transit_days", days_between("delivered_date", "shipped_date"))
            .withColumn("fulfillment_status",
                        F.when(F.col("delayed_flag"), "Delayed")
                         .when(F.col("short_shipment_flag"), "Short Shipped")
                         .otherwise("On Time / Complete")))


INT_FULFILLMENT_COLUMNS = (
    "shipment_id", "po_line_id", "purchase_order_id", "supplier_id", "supplier_region",
    "delay_risk_level", "supplier_reliability_band", "reliability_score", "store_id",
    "product_id", "category", "order_date", "shipped_date", "delivered_date", "ordered_units",
    "shipped_units", "delivered_units", "short_shipped_units", "delayed_flag",
    "short_shipment_flag", "delay_days", "actual_lead_time_days", "actual_transit_days",
    "fulfillment_status")


def int_fulfillment_enriched(shipments, pos, suppliers, products) -> DataFrame:
    return fulfillment_enriched(shipments, pos, suppliers, products).select(
        *INT_FULFILLMENT_COLUMNS)


def dated_by_delivery(fulfillment: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fulfillment rows with the fiscal period of their delivery day.

    Deliveries on days without a fiscal year (outside the years, missing from
    the calendar, or still in transit) are dropped.
    """
    days = (fiscal_days(calendar)
            .filter(F.col("fiscal_year").isNotNull())
            .select(F.col("calendar_date").alias("delivered_date"), "fiscal_year",
                    "fiscal_quarter", "fiscal_week"))
    return fulfillment.join(days, "delivered_date", "inner")
