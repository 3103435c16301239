"""Staging models: one row per source row, typed and with derived columns.

Staging keeps the stored values (no trimming or case changes) and adds the
bands, flags and per-row measures that the enriched facts and marts reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import band, days_between, flag_in, ratio
from shelfscope.functions.fiscal import (FISCAL_YEARS, fiscal_quarter_of_week, fiscal_week,
                                         fiscal_year)

# Size, price, reliability and discount band cut-offs, tested top-down.
STORE_SIZE_BANDS = ((170000, "Large"), (90000, "Standard"))
PRICE_BANDS = ((100, "High Price"), (25, "Mid Price"))
RELIABILITY_BANDS = ((90, "Reliable"), (80, "Moderate"))
# Return conditions that lose the goods, and shrink reasons that count as theft.
LOSS_CONDITIONS = ("Damaged", "Unsellable")
THEFT_REASONS = ("Theft", "Organized Retail Crime")


def fiscal_calendar(calendar: DataFrame, years=FISCAL_YEARS) -> DataFrame:
    """Calendar days with ``calendar_`` parts and fiscal year, quarter and week."""
    day = F.col("calendar_date")
    week = fiscal_week(day, years)
    return calendar.select(
        "date_id", "calendar_date",
        F.col("year").alias("calendar_year"),
        F.col("quarter").alias("calendar_quarter"),
        F.col("month").alias("calendar_month"),
        fiscal_year(day, years).cast("int").alias("fiscal_year"),
        fiscal_quarter_of_week(week).alias("fiscal_quarter"),
        week.alias("fiscal_week"),
    )


def stg_stores(stores: DataFrame) -> DataFrame:
    return stores.select(
        "store_id", "region", "store_format", "risk_profile",
        band("store_size_sqft", STORE_SIZE_BANDS, "Small").alias("store_size_band"))


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", "category", "unit_price", "unit_cost",
        (F.col("unit_price") - F.col("unit_cost")).alias("unit_margin"),
        band("unit_price", PRICE_BANDS, "Low Price").alias("price_band"))


def reliability_band(score) -> F.Column:
    return band(score, RELIABILITY_BANDS, "Unstable")


def stg_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id", "supplier_region", "reliability_score", "delay_risk_level",
        reliability_band("reliability_score").alias("supplier_reliability_band"))


def stg_promotions(promotions: DataFrame) -> DataFrame:
    discount = F.col("discount_pct")
    return promotions.select(
        "promotion_id",
        (days_between("end_date", "start_date") + 1).alias("promotion_duration_days"),
        F.when(discount >= 0.30, "Deep Discount").when(discount >= 0.15, "Moderate Discount")
         .when(discount > 0, "Light Discount").otherwise("No Discount").alias("discount_band"))


def markdown_per_unit() -> F.Column:
    return F.col("unit_price") - F.col("final_sale_price")


def stg_sales(sales: DataFrame) -> DataFrame:
    return sales.select(
        "sales_id", "created_at", "quantity_sold", "net_sales_revenue",
        ratio("gross_margin", "net_sales_revenue").alias("gross_margin_rate"),
        markdown_per_unit().alias("markdown_amount_per_unit"),
        (F.col("quantity_sold") * markdown_per_unit()).alias("markdown_loss"))


def return_loss_flag() -> F.Column:
    return flag_in("return_condition", LOSS_CONDITIONS)


def stg_returns(returns: DataFrame) -> DataFrame:
    return returns.select(
        "return_id", "sales_id", "returned_units", "refund_amount", "return_condition",
        return_loss_flag().alias("return_loss_flag"))


def theft_related_flag() -> F.Column:
    return flag_in("shrink_reason", THEFT_REASONS)


def stg_shrink_events(shrink: DataFrame) -> DataFrame:
    return shrink.select(
        "shrink_event_id", "shrink_reason", "shrink_units", "estimated_shrink_value",
        theft_related_flag().alias("theft_related_flag"))


def stg_purchase_orders(pos: DataFrame) -> DataFrame:
    return pos.select(
        "po_line_id", "purchase_order_id", "order_status",
        days_between("expected_delivery_date", "order_date").alias("expected_lead_time_days"),
        (F.col("ordered_units") * F.col("unit_cost")).alias("ordered_cost"))


def short_shipment_flag() -> F.Column:
    return F.coalesce(F.col("delivered_units") < F.col("shipped_units"), F.lit(False))


def stg_shipments(shipments: DataFrame) -> DataFrame:
    return shipments.select(
        "shipment_id", "purchase_order_id", "delayed_flag", "delay_days",
        days_between("delivered_date", "shipped_date").alias("actual_transit_days"),
        (F.col("shipped_units") - F.col("delivered_units")).alias("short_shipped_units"),
        short_shipment_flag().alias("short_shipment_flag"))


def available_units() -> F.Column:
    return (F.col("beginning_inventory_units") + F.col("received_units")
            + F.col("returned_units"))


def sell_through() -> F.Column:
    return ratio("sold_units", "beginning_inventory_units")


def hard_stockout_flag() -> F.Column:
    return F.coalesce((F.col("sold_units") > 0) & (F.col("ending_inventory_units") == 0),
                      F.lit(False))


def stg_inventory_snapshots(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "inventory_snapshot_id",
        available_units().alias("available_inventory_units"),
        sell_through().alias("sell_through_rate"),
        hard_stockout_flag().alias("hard_stockout_flag"))


def build_calendar(spark, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``: the calendar dimension.

    ``week_of_year`` is the ISO week, ``day_of_week`` runs Monday = 1 to
    Sunday = 7, and November and December are the holiday season.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end)))
                                 .alias("calendar_date"))
    d = F.col("calendar_date")
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("bigint").alias("date_id"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"), F.month(d).isin(11, 12).alias("is_holiday_season"))
