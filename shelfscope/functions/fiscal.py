"""The retailer's fiscal calendar.

Fiscal years run Sunday to Saturday in 52- or 53-week years. Only the years
listed here are defined; every other day has NULL fiscal columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# (fiscal year, first day, last day) of the three modelled fiscal years.
FISCAL_YEARS = (
    (2023, dt.date(2023, 1, 29), dt.date(2024, 2, 3)),
    (2024, dt.date(2024, 2, 4), dt.date(2025, 2, 1)),
    (2025, dt.date(2025, 2, 2), dt.date(2026, 1, 31)),
)

# First and last day of the business span.
CALENDAR_START = FISCAL_YEARS[0][1]
CALENDAR_END = FISCAL_YEARS[-1][2]
CALENDAR_END_ID = int(CALENDAR_END.strftime("%Y%m%d"))


def fiscal_year(day: Column, years=FISCAL_YEARS) -> Column:
    expr = None
    for year, start, end in years:
        cond = day.between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(year)) if expr is None else expr.when(cond, F.lit(year))
    return expr


def fiscal_year_start(day: Column, years=FISCAL_YEARS) -> Column:
    expr = None
    for _, start, end in years:
        cond = day.between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(start)) if expr is None else expr.when(cond, F.lit(start))
    return expr


def fiscal_week(day: Column, years=FISCAL_YEARS) -> Column:
    return (F.floor(F.datediff(day, fiscal_year_start(day, years)) / 7) + 1).cast("int")


def fiscal_quarter_of_week(week: Column) -> Column:
    return (F.when(week <= 13, 1).when(week <= 26, 2).when(week <= 39, 3)
            .when(week.isNotNull(), 4)).cast("int")
