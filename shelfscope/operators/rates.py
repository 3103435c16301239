"""How often lines are returned, goods are lost and stores sell, estimated from what happened.

Estimates for small groups lean on larger ones. How strongly they do is measured,
not set: by how much groups differ beyond chance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import join_same_keys
from shelfscope.functions.stats import running_totals
from shelfscope.operators.current import current_sales_lines
from shelfscope.operators.staging import fiscal_calendar

LEARNING_YEARS, TEST_YEAR = (2023, 2024), 2025
RETURN_GROUP = ["product_id", "channel", "holiday_season"]
# From coarse to fine: each step corrects what the steps before expect.
RETURN_STEPS = (["category"], ["category", "channel"], ["category", "holiday_season"], ["product_id"], RETURN_GROUP)


def shrunken_rates(cells: DataFrame, events: str, lines: str, steps: Sequence[list[str]]) -> DataFrame:
    """``cells`` with a ``rate`` of ``events`` per line, above 0 and below 1.

    All cells start at the overall rate. In every step, groups of cells are
    corrected by the ratio of their events to the expected ones; the ratio is drawn
    towards 1, the more so the less groups differ beyond chance.
    """
    total = cells.agg(F.sum(events), F.sum(lines)).first()
    out = cells.withColumn("rate", F.lit(((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)))
    for keys in steps:
        groups = out.groupBy(*keys).agg(F.sum(events).cast("double").alias("_events"), F.sum(F.col(lines) * F.col("rate")).alias("_expected"))
        spread = groups.agg(F.sum((F.col("_events") - F.col("_expected")) ** 2 - F.col("_expected")), F.sum(F.col("_expected") ** 2)).first()
        variance = max(spread[0] or 0.0, 0.0) / spread[1] if spread[1] else 0.0
        if variance:
            ratio = (F.col("_events") + 1 / variance) / (F.col("_expected") + 1 / variance)
            out = join_same_keys(out, groups.select(*keys, ratio.alias("_ratio")), keys).withColumn("rate", F.col("rate") * F.col("_ratio")).drop("_ratio")
    return out.withColumn("rate", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), "rate")))


def sold_lines(sales: DataFrame, returns: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current sales lines on calendar days with their return group, and whether anything of them came back."""
    days = fiscal_calendar(calendar).select("date_id", "fiscal_year").join(
        calendar.select("date_id", F.col("is_holiday_season").alias("holiday_season")), "date_id")
    back = returns.select("sales_id").distinct().withColumn("returned", F.lit(1))
    return (current_sales_lines(sales).select("sales_id", "date_id", "product_id", F.lower(F.trim("channel")).alias("channel"))
            .join(days, "date_id").join(products.select("product_id", "category"), "product_id", "left").join(back, "sales_id", "left")
            .withColumn("returned", F.coalesce("returned", F.lit(0))))


def return_rate_estimates(lines: DataFrame) -> DataFrame:
    """Return rate per product, channel and season from the learning years, beside what the test year brought."""
    learning, test = F.col("fiscal_year").isin(*LEARNING_YEARS), F.col("fiscal_year") == TEST_YEAR
    cells = lines.where(learning | test).groupBy(*RETURN_GROUP, "category").agg(
        F.count_if(learning).alias("lines"), F.count_if(learning & (F.col("returned") == 1)).alias("returned_lines"),
        F.count_if(test).alias("test_lines"), F.count_if(test & (F.col("returned") == 1)).alias("test_returned_lines")).checkpoint()
    return shrunken_rates(cells, "returned_lines", "lines", RETURN_STEPS).select(
        *RETURN_GROUP, "category", "lines", "returned_lines", F.col("rate").alias("return_rate"), "test_lines", "test_returned_lines")


def return_propensity(lines: DataFrame) -> DataFrame:
    """Estimated probability that each line is returned, from all lines of its kind."""
    cells = lines.groupBy(*RETURN_GROUP, "category").agg(F.count(F.lit(1)).alias("lines"), F.sum("returned").alias("returned_lines")).checkpoint()
    rates = shrunken_rates(cells, "returned_lines", "lines", RETURN_STEPS).select(*RETURN_GROUP, F.col("rate").alias("return_probability"))
    return join_same_keys(lines.select("sales_id", *RETURN_GROUP), rates, RETURN_GROUP).select("sales_id", "return_probability")


# losses ---------------------------------------------------------------------------

FALSE_SHARE = 0.05


def poisson_tail(events: pd.Series, expected: pd.Series) -> pd.Series:
    """Probability of at least ``events`` events where ``expected`` are expected."""
    k, mean = events.to_numpy(float), expected.to_numpy(float)
    steps = np.arange(1, int(k.max(initial=0)) + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(steps))])[k.astype(int)]
    with np.errstate(divide="ignore", invalid="ignore"):
        first = np.exp(np.where(mean > 0, k * np.log(mean), -np.inf) - mean - log_factorial)
        # Terms fall from the mean on: above it the tail is summed, below it what is missing to 1.
        above, term, n = first.copy(), first.copy(), k.copy()
        while (term > above * 1e-17).any():
            n += 1
            term = np.where(k > mean, term * mean / n, 0.0)
            above += term
        below, term, n = np.zeros_like(first), np.where(k > mean, 0.0, first), k.copy()
        while (term > below * 1e-17).any():
            term = np.where(n > 0, term * n / mean, 0.0)
            below += term
            n -= 1
    return pd.Series(np.where(k == 0, 1.0, np.where(k > mean, above, 1 - below)))


def loss_pairs(sales: DataFrame, shrink: DataFrame) -> DataFrame:
    """Sales lines and loss events of each store and product, and the events that both their usual losses let expect."""
    pair = ["store_id", "product_id"]
    sold = current_sales_lines(sales).where("store_id is not null and product_id is not null").groupBy(*pair).agg(F.count(F.lit(1)).alias("sales_lines"))
    lost = shrink.groupBy(*pair).agg(F.count(F.lit(1)).alias("loss_events"), F.sum("estimated_shrink_value").alias("loss_value"))
    pairs = sold.join(lost, pair, "left").fillna(0, ["loss_events", "loss_value"]).checkpoint()
    for side in pair:
        own = pairs.groupBy(side).agg((F.sum("loss_events") / F.sum("sales_lines")).alias(f"_{side}"))
        pairs = pairs.join(own, side)
    overall = pairs.agg(F.sum("loss_events") / F.sum("sales_lines")).first()[0]
    expected = F.col("_store_id") * F.col("_product_id") * F.col("sales_lines") / F.lit(overall) if overall else F.lit(0.0)
    return pairs.withColumn("expected_events", expected).drop("_store_id", "_product_id")


def loss_hotspots(pairs: DataFrame) -> DataFrame:
    """Pairs with losses, and whether these are too many for chance; of those marked, 5% are expected to be false."""
    tail = F.pandas_udf(poisson_tail, "double")
    judged = pairs.withColumn("chance", tail("loss_events", "expected_events")).checkpoint()
    ranks = running_totals(judged.groupBy("chance").agg(F.count(F.lit(1)).alias("n")), [F.col("chance").asc()], {"position": F.col("n")})
    limit = ranks.where(F.col("chance") <= FALSE_SHARE * F.col("position") / judged.count()).agg(F.max("chance")).first()[0]
    return judged.where("loss_events > 0").select(
        "store_id", "product_id", "sales_lines", "loss_events", F.col("loss_value").cast("decimal(22,2)").alias("loss_value"), "expected_events", "chance",
        (F.col("chance") <= F.lit(-1.0 if limit is None else limit)).alias("hotspot"))


def shrink_propensity(sales: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per day, store and product with sales: the chance of at least one loss event, by the lines sold."""
    rate = F.col("expected_events") / F.col("sales_lines")
    days = current_sales_lines(sales).groupBy("date_id", "store_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    return days.join(pairs.select("store_id", "product_id", rate.alias("_rate")), ["store_id", "product_id"]).select(
        "date_id", "store_id", "product_id", (1 - F.exp(-F.col("lines") * F.col("_rate"))).alias("shrink_probability"))


# demand ---------------------------------------------------------------------------

FACTORS = ["month", "day_of_week", "fiscal_year", "store_format", "fulfillment_enabled"]
STORE_GROUPS = 20


def factor_days(calendar: DataFrame) -> DataFrame:
    return fiscal_calendar(calendar).select("date_id", "fiscal_year").join(calendar.select("date_id", "month", "day_of_week"), "date_id")


def demand_cells(sales: DataFrame, calendar: DataFrame, stores: DataFrame) -> pd.DataFrame:
    """Store-days and sales lines for each combination of factor levels and group of stores.

    There are some thousands of combinations, however many stores and lines. Days
    and stores are counted apart and multiplied, so days without sales count too.
    """
    days = factor_days(calendar)
    group = F.pmod(F.xxhash64("store_id"), F.lit(STORE_GROUPS)).alias("stores")
    places = stores.select("store_id", "store_format", "fulfillment_enabled", group)
    sold = (current_sales_lines(sales).select("date_id", "store_id").join(days, "date_id").join(places, "store_id")
            .groupBy(*FACTORS, "stores").agg(F.count(F.lit(1)).alias("lines")).toPandas())
    dates = days.groupBy(*FACTORS[:3]).agg(F.count(F.lit(1)).alias("days")).toPandas()
    kinds = places.groupBy(*FACTORS[3:], "stores").agg(F.count(F.lit(1)).alias("places")).toPandas()
    cells = dates.merge(kinds, how="cross")
    for frame in (cells, sold):  # NULL is a level of its own
        frame[FACTORS] = frame[FACTORS].map(lambda v: "" if pd.isna(v) else str(v).lower() if isinstance(v, bool) else f"={v:.0f}" if isinstance(v, float) else f"={v}")
    cells = cells.merge(sold, "left", [*FACTORS, "stores"])
    return cells.assign(store_days=cells["days"] * cells["places"], lines=cells["lines"].fillna(0))


def fit_factors(cells: pd.DataFrame, rounds: int = 2000) -> tuple[float, dict[str, pd.Series]]:
    """Base and multipliers of a Poisson regression: expected lines equal the actual ones for every level."""
    multipliers = {f: pd.Series(1.0, sorted(cells[f].unique())) for f in FACTORS}
    codes = {f: m.index.get_indexer(cells[f]) for f, m in multipliers.items()}
    actual = {f: np.bincount(codes[f], cells["lines"], len(multipliers[f])) for f in FACTORS}
    days = cells["store_days"].to_numpy(float)
    expected = days * (cells["lines"].sum() / days.sum())
    for _ in range(rounds):
        worst = 0.0
        for f in FACTORS:
            now = np.bincount(codes[f], expected, len(multipliers[f]))
            change = np.divide(actual[f], now, out=np.ones_like(now), where=now > 0)
            worst = max(worst, np.abs(change - 1).max(initial=0, where=actual[f] > 0))
            multipliers[f] *= change
            expected *= change[codes[f]]
        if worst < 1e-13:
            break
    base = cells["lines"].sum() / days.sum()
    for f in FACTORS:
        mean = (multipliers[f].to_numpy()[codes[f]] * days).sum() / days.sum()
        if mean > 0:
            multipliers[f] /= mean
            base *= mean
    return base, multipliers


def demand_factors(cells: pd.DataFrame) -> pd.DataFrame:
    """Multipliers with 95% intervals from leaving out one group of stores at a time."""
    if not len(cells) or not cells["lines"].sum():
        return pd.DataFrame(columns=["factor", "level", "lines", "multiplier", "lower", "upper"])
    base, found = fit_factors(cells)
    others = [fit_factors(rest) for group in sorted(cells["stores"].unique()) if (rest := cells[cells["stores"] != group])["lines"].sum() > 0]

    def row(factor: str, level: str | None, lines: float, value: float, left_out: list[float]) -> tuple:
        known = np.log([v for v in left_out if v > 0]) if value > 0 else []
        n = len(known)
        error = np.sqrt((n - 1) / n * ((known - np.mean(known)) ** 2).sum()) if n > 1 else np.inf
        reach = np.exp(min(700.0, error * (1.96 + 2.4 / max(1, n - 1) + 8.4 / max(1, n - 1) ** 3))) if value > 0 else 1.0  # close to Student's t
        return factor, level, int(lines), value, value / reach, min(value * reach, np.finfo(float).max)

    rows = [row("base", None, cells["lines"].sum(), base, [b for b, _ in others])]
    for f in FACTORS:
        lines = cells.groupby(f)["lines"].sum()
        rows += [row(f, level[1:] if level[:1] == "=" else level or None, lines[level], value, [m[f].get(level, 0.0) for _, m in others])
                 for level, value in found[f].items()]
    return pd.DataFrame(rows, columns=["factor", "level", "lines", "multiplier", "lower", "upper"])


def demand_index(factors: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Expected sales lines of every store on every calendar day, by the fitted factors."""
    base = factors.where("factor = 'base'").agg(F.max("multiplier").alias("base")).scalar()

    def share(rows: DataFrame, names: Sequence[str], out: str) -> DataFrame:
        rows = rows.withColumn(out, F.lit(1.0))
        for name in names:
            own = factors.where(F.col("factor") == name).select(F.col("level").alias(f"_{name}"), F.col("multiplier").alias("_m"))
            rows = rows.join(F.broadcast(own), F.col(name).cast("string").eqNullSafe(F.col(f"_{name}"))).withColumn(out, F.col(out) * F.col("_m")).drop("_m", f"_{name}")
        return rows

    days = share(factor_days(calendar), FACTORS[:3], "_day").agg(F.collect_list(F.struct("date_id", "_day")).alias("days")).scalar()
    return share(stores.select("store_id", *FACTORS[3:]), FACTORS[3:], "_store").select("store_id", "_store", F.inline(days)).select(
        "date_id", "store_id", (base * F.col("_store") * F.col("_day")).alias("expected_lines"))
