"""When a store-category's return or loss rate moved to a new level.

Each series of weeks is cut where that explains its events best: every stretch has
its own rate, and every cut must earn a penalty. The best of all possible cuts is
found by dynamic programming, series by series; a series has one entry a week,
so it is small however many lines it stands for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import join_same_keys
from shelfscope.operators.current import current_sales_lines
from shelfscope.operators.inventory import calendar_anchor, week_start

SERIES = ["store_id", "category"]
TIE = 1e-9


def weekly_rates(sales: DataFrame, returns: DataFrame, shrink: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines, returned ones and loss events per store, category and week with sales."""
    weeks = calendar.select("date_id", week_start(F.col("calendar_date"), calendar_anchor(calendar)).alias("week"))
    categories = products.select("product_id", "category")
    back = returns.select("sales_id").distinct().withColumn("returned", F.lit(1))
    sold = (current_sales_lines(sales).select("sales_id", "date_id", "store_id", "product_id").join(weeks, "date_id")
            .join(categories, "product_id", "left").join(back, "sales_id", "left")
            .groupBy(*SERIES, "week").agg(F.count(F.lit(1)).alias("sales_lines"), F.count("returned").alias("return")))
    lost = (shrink.select("date_id", "store_id", "product_id").join(weeks, "date_id").join(categories, "product_id", "left")
            .groupBy(*SERIES, "week").agg(F.count(F.lit(1)).alias("loss")))
    return join_same_keys(sold, lost, [*SERIES, "week"], "left").fillna(0, ["loss"])


def best_cuts(lines: np.ndarray, events: np.ndarray) -> list[int]:
    """Where the stretches of the least total start. Of equal totals, the one with fewer cuts is taken."""
    n = len(lines)
    total_lines, total_events = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (lines, events))
    penalty, least, cuts, start = 3 * np.log(n), np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        own_lines, own_events = total_lines[end] - total_lines[:end], total_events[end] - total_events[:end]
        fit = -2 * own_events * np.log(np.where(own_events > 0, own_events, 1) / np.where(own_events > 0, own_lines, 1))
        totals = least[:end] + fit + penalty * (np.arange(end) > 0)
        number = cuts[:end] + (np.arange(end) > 0)
        close = totals <= totals.min() + TIE * (1 + abs(totals.min()))
        start[end] = min(np.flatnonzero(close), key=lambda at: number[at])
        least[end], cuts[end] = totals[start[end]], number[start[end]]
    found = [start[n]]
    while found[-1] > 0:
        found.append(start[found[-1]])
    return [int(at) for at in reversed(found)]


def leakage_change_points(weekly: DataFrame) -> DataFrame:
    """One row per stretch of weeks with a steady rate, for returns and for losses."""
    week = F.struct("week", "sales_lines", F.col("value").alias("events"))
    series = (weekly.unpivot([*SERIES, "week", "sales_lines"], ["return", "loss"], "measure", "value")
              .groupBy(*SERIES, "measure").agg(F.sort_array(F.collect_list(week)).alias("weeks")))

    def cut(lines: pd.Series, events: pd.Series) -> pd.Series:
        return pd.Series([best_cuts(*pair) for pair in zip(lines, events)])

    starts = F.pandas_udf(cut, "array<int>")(F.col("weeks.sales_lines"), F.col("weeks.events"))
    runs = series.withColumn("starts", starts).select(*SERIES, "measure", "weeks", "starts", F.posexplode("starts").alias("i", "start"))
    end = F.coalesce(F.get("starts", F.col("i") + 1), F.size("weeks"))
    runs = runs.withColumn("run", F.slice("weeks", F.col("start") + 1, end - F.col("start")))

    def total(name: str) -> F.Column:
        return F.aggregate(f"run.{name}", F.lit(0).cast("bigint"), lambda a, b: a + b)

    return runs.select(*SERIES, "measure", F.col("run")[0]["week"].alias("first_week"), F.element_at("run", -1)["week"].alias("last_week"),
                       total("sales_lines").alias("sales_lines"), total("events").alias("events")).withColumn("rate", F.col("events") / F.col("sales_lines"))
