"""Weekly demand and the purchase orders a cadence-and-cover policy would place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small, lookup
from shelfscope.functions.fiscal import CALENDAR_END, CALENDAR_START
from shelfscope.operators.current import current_sales_lines

# Weeks between orders by category (others 4), and order pack sizes (others 4).
ORDER_CADENCE_WEEKS = {
    "Food & Beverage": 1, "Household Essentials": 2, "Beauty": 3, "Home Furnishings & Decor": 5,
}
DEFAULT_CADENCE = 4
PACK_SIZE = {"Food & Beverage": 12, "Household Essentials": 12, "Beauty": 6}
DEFAULT_PACK = 4


def weekly_demand(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Units per store, product, ISO year and ISO week, with first sale day and holiday flag."""
    days = broadcast_if_small(calendar.select("date_id", F.col("calendar_date").alias("day"),
                                       "is_holiday_season"))
    lines = (current_sales_lines(sales)
             .filter(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
             .join(days, "date_id", "inner"))
    agg = (lines.groupBy("store_id", "product_id",
                         F.extract(F.lit("YEAROFWEEK"), F.col("day")).cast("int").alias("iso_year"),
                         F.weekofyear("day").cast("int").alias("iso_week"))
                .agg(F.min("day").alias("first_sale_date"),
                     F.sum("quantity_sold").cast("bigint").alias("units"),
                     F.bool_or("is_holiday_season").alias("any_holiday")))
    return (agg.join(products.select("product_id", "category", "unit_cost"), "product_id", "left")
               .select("store_id", "product_id", "iso_year", "iso_week", "first_sale_date",
                       "units", "category", "unit_cost", "any_holiday"))


def main_supplier(pos: DataFrame) -> DataFrame:
    """Each product's most frequent supplier in the order lines (ties to the smallest id)."""
    counts = (pos.filter(F.col("product_id").isNotNull() & F.col("supplier_id").isNotNull())
                 .groupBy("product_id", "supplier_id").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("product_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("supplier_id").alias("s"))).alias("b"))
    return best.select("product_id", F.col("b.s").alias("supplier_id"))


def replenishment_plan(demand: DataFrame, pos: DataFrame, suppliers: DataFrame,
                       cover: float = 2, start: dt.date = CALENDAR_START,
                       end: dt.date = CALENDAR_END) -> DataFrame:
    cadence = lookup("category", ORDER_CADENCE_WEEKS, DEFAULT_CADENCE)
    pack = lookup("category", PACK_SIZE, DEFAULT_PACK)
    due = demand.filter(F.pmod(F.col("iso_week"), cadence) == 0)
    lead = broadcast_if_small(suppliers.select("supplier_id", "average_lead_time_days"))
    rows = due.join(main_supplier(pos), "product_id", "left").join(lead, "supplier_id", "left")
    need = F.ceil(F.greatest(F.col("units"), F.lit(1)) * F.lit(cover))
    order_date = F.greatest(F.col("first_sale_date"), F.lit(start))
    expected = F.date_add(order_date, F.col("average_lead_time_days"))
    return rows.select(
        "store_id", "product_id", "iso_year", "iso_week", "supplier_id",
        order_date.alias("order_date"),
        (pack * F.ceil(need / pack)).cast("bigint").alias("planned_units"),
        expected.alias("expected_delivery_date"),
        (expected > F.lit(end)).alias("open_at_end"))
