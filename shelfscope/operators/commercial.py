"""Why revenue and margin moved: restated quarters, margin bridges and promotion effects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small, ratio, true_count, zero_if_null
from shelfscope.operators.current import current_sales_lines
from shelfscope.operators.enrich import fiscal_days
from shelfscope.operators.pricing import ALL_CATEGORIES, ALL_CHANNELS

BASE_DAYS = 28
BRIDGE_YEARS = (2024, 2025)


def _money(total: Column) -> Column:
    return zero_if_null(total).cast("decimal(22,2)")


def revenue_restatement(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue known when each fiscal quarter closed, and what late lines and corrections added.

    All versions of a line meet once, in the shuffle by ``sales_id``; the
    version that was current at the close is chosen in the same stage.
    """
    days = fiscal_days(calendar).where("fiscal_quarter is not null")
    closes = days.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.date_add(F.max("calendar_date"), 1).cast("timestamp_ntz").alias("close"))
    periods = broadcast_if_small(days.join(closes, ["fiscal_year", "fiscal_quarter"])
                                 .select("date_id", "fiscal_year", "fiscal_quarter", "close"))
    version = F.struct("created_at", "date_id", zero_if_null("net_sales_revenue").alias("revenue"))
    lines = (sales.select("sales_id", version.alias("version"))
             .withColumn("now", F.max("version").over(Window.partitionBy("sales_id")))
             .withColumn("date_id", F.col("now.date_id"))
             .join(periods, "date_id")
             .groupBy("sales_id", "fiscal_year", "fiscal_quarter")
             .agg(F.first("now").alias("now"),
                  F.max(F.when(F.col("version.created_at") < F.col("close"), F.col("version")))
                  .alias("then")))
    late = F.col("then").isNull()
    corrected = F.col("now.created_at") > F.col("then.created_at")
    now, then = F.col("now.revenue"), F.col("then.revenue")
    return lines.groupBy("fiscal_year", "fiscal_quarter").agg(
        _money(F.sum(then)).alias("reported_revenue"),
        F.count_if(late).alias("late_lines"),
        _money(F.sum(F.when(late, now))).alias("late_revenue"),
        true_count(corrected).alias("corrected_lines"),
        _money(F.sum(F.when(corrected, now - then))).alias("correction_amount"),
        _money(F.sum(now)).alias("current_revenue"))


def margin_bridge(lines: DataFrame, years: tuple[int, ...] = BRIDGE_YEARS) -> DataFrame:
    """Change in gross margin per store and category, from each year's predecessor to it.

    ``lines`` are enriched sales lines. Each product's years are summed side by
    side in one aggregate. Products sold in both years are split into price,
    cost and volume; the others are the change of range.
    """
    needed = sorted({y for year in years for y in (year - 1, year)})

    def in_year(year: int) -> Column:
        def total(column: str) -> Column:
            return zero_if_null(F.sum(F.when(F.col("fiscal_year") == year, F.col(column))))

        return F.struct(F.count_if(F.col("fiscal_year") == year).alias("lines"),
                        total("quantity_sold").alias("units"),
                        total("net_sales_revenue").alias("revenue"),
                        total("gross_margin").alias("margin")).alias(f"y{year}")

    products = (lines.where(F.col("fiscal_year").isin(needed))
                .groupBy("store_id", "category", "product_id").agg(*map(in_year, needed)))
    steps = F.explode(F.array(*(F.struct(F.lit(year).alias("fiscal_year"),
                                         F.col(f"y{year - 1}").alias("before"),
                                         F.col(f"y{year}").alias("after")) for year in years)))
    rows = (products.select("store_id", "category", steps.alias("step"))
            .select("store_id", "category", "step.*").where("before.lines + after.lines > 0"))

    def number(name: str) -> Column:
        return F.col(name).cast("double")

    q0, q1 = number("before.units"), number("after.units")
    r0, r1 = number("before.revenue"), number("after.revenue")
    m0, m1 = number("before.margin"), number("after.margin")
    both = (q0 > 0) & (q1 > 0)
    growth = F.try_divide(q1, q0)

    def effect(value: Column, where: Column, name: str) -> Column:
        return F.sum(F.when(where, value).otherwise(0.0)).alias(name)

    return rows.groupBy("fiscal_year", "store_id", "category").agg(
        _money(F.sum("before.margin")).alias("previous_margin"),
        effect(r1 - growth * r0, both, "price_effect"),
        effect(growth * (r0 - m0) - (r1 - m1), both, "cost_effect"),
        effect((growth - 1) * m0, both, "volume_effect"),
        effect(m1 - m0, ~both, "range_effect"),
        _money(F.sum("after.margin")).alias("current_margin"))


def promotion_effect(sales: DataFrame, promotions: DataFrame, products: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """Daily units and margin while each promotion ran, against the four weeks before it.

    Sales are first summed by day, category and channel, so what meets the
    promotions no longer grows with the sales.
    """
    days = broadcast_if_small(calendar.select("date_id", F.col("calendar_date").alias("day")))
    totals = (current_sales_lines(sales).join(days, "date_id")
              .join(products.select("product_id", "category"), "product_id")
              .where("category is not null and channel is not null")
              .groupBy("day", "category", "channel")
              .agg(F.sum("quantity_sold").alias("units"), F.sum("gross_margin").alias("margin")))

    first, last = F.col("start_date"), F.col("end_date")
    spans = ((first, last, False), (F.date_sub(first, BASE_DAYS), F.date_sub(first, 1), True))
    bounds = calendar.agg(F.min("calendar_date").alias("a"), F.max("calendar_date").alias("b")).first()
    known = promotions.where("start_date is not null and end_date is not null")

    def spread(start: Column, end: Column, base: bool) -> DataFrame:
        start, end = F.greatest(start, F.lit(bounds["a"])), F.least(end, F.lit(bounds["b"]))
        return known.where(start <= end).select(
            "promotion_id", F.col("category").alias("for_category"), F.col("channel").alias("for_channel"),
            F.lit(base).alias("base"), F.explode(F.sequence(start, end)).alias("day"))

    covered = (reduce(DataFrame.unionByName, (spread(*span) for span in spans))
               .join(days.select("day"), "day"))
    fits = ((F.col("for_category").isin(ALL_CATEGORIES) | (F.col("for_category") == F.col("category")))
            & (F.col("for_channel").isin(ALL_CHANNELS) | (F.col("for_channel") == F.col("channel"))))
    daily = (covered.join(totals, "day", "left").groupBy("promotion_id", "base", "day")
             .agg(F.sum(F.when(fits, F.col("units"))).alias("units"),
                  F.sum(F.when(fits, F.col("margin"))).alias("margin")))

    def per_day(column: str, base: bool) -> Column:
        own = F.col("base") == base
        return ratio(zero_if_null(F.sum(F.when(own, F.col(column)))), F.count_if(own))

    found = daily.groupBy("promotion_id").agg(
        F.count_if(~F.col("base")).cast("int").alias("promotion_days"),
        F.count_if("base").cast("int").alias("base_days"),
        per_day("units", False).alias("units_per_day"), per_day("margin", False).alias("margin_per_day"),
        per_day("units", True).alias("base_units_per_day"),
        per_day("margin", True).alias("base_margin_per_day"))
    return (promotions.select("promotion_id").join(found, "promotion_id", "left")
            .fillna(0, ["promotion_days", "base_days"])
            .withColumn("unit_lift", ratio("units_per_day", "base_units_per_day") - 1)
            .withColumn("margin_effect", (F.col("margin_per_day") - F.col("base_margin_per_day"))
                        * F.col("promotion_days")))
