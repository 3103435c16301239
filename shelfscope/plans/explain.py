"""Explanations of model scores, and reports over the scored rows.

For a logistic model the exact SHAP value of an encoded feature is
``coefficient * (x - background mean)`` in log-odds. The background is the
whole scoring set, reduced to one mean per feature by a single aggregate;
everything else is per-row column arithmetic, so explaining all rows costs
one pass and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import join_same_keys
from shelfscope.functions.stats import running_totals
from shelfscope.plans.features import KEYS, NUMERIC

INCREASES = "Increases predicted risk"

# What to do about a feature that drives the risk up. Features that nobody can act on have no entry.
ADVICE = {
    "Bring forward the next orders of the items that ran out, and keep more of them in reserve.": (
        "inventory_stockout_rate", "inventory_sell_through_rate"),
    "Stop reordering what is piling up, and move the surplus to stores that still sell it.": (
        "inventory_overstock_rate", "avg_weeks_of_supply", "avg_inventory_value"),
    "Go through the goods that customers bring back most, and settle their faults with the makers.": (
        "refund_amount", "refund_rate_value"),
    "Count the shelves with the largest losses, and find out at which step the goods vanish.": (
        "shrink_value", "shrink_rate_value"),
    "End the price cuts that brought no additional sales.": ("markdown_loss", "markdown_loss_rate", "margin_at_risk", "margin_risk_rate"),
    "Hold the late suppliers to firm dates, and order earlier until they keep them.": (
        "supplier_delay_rate", "supplier_avg_delay_days", "supplier_avg_lead_time_days", "supplier_reliability_score",
        "fulfillment_delay_rate", "fulfillment_avg_delay_days", "fulfillment_avg_lead_time_days"),
    "Claim the missing units of incomplete deliveries, and confirm quantities before they ship.": (
        "supplier_short_shipment_rate", "fulfillment_short_shipment_rate"),
    "Review price and purchase cost of the items that sell most here.": (
        "gross_margin", "gross_margin_rate", "gross_margin_dollars_per_unit"),
}
DEFAULT_ACTION = "No single cause stands out: walk through this department's figures with its manager."


def feature_label(name: str) -> str:
    """``category=Beauty`` reads Beauty (category); ``avg_weeks_of_supply`` reads Average weeks of supply.

    Features that the library doesn't build itself are written in title case.
    """
    group, is_level, level = name.partition("=")
    words = " ".join("average" if word == "avg" else word for word in group.split("_"))
    if is_level:
        return f"{level} ({words})"
    return words[:1].upper() + words[1:] if name in NUMERIC else words.title()


def _looked_up(key: F.Column, values: dict[str, str]) -> F.Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)


def feature_labels(names: list[str], spark) -> DataFrame:
    """Readable label of every encoded feature of a fitted model."""
    return spark.createDataFrame([(n, feature_label(n)) for n in names], "feature string, label string")


def recommend_action(drivers: list[tuple[F.Column, F.Column]]) -> F.Column:
    """Advice on the strongest driver that raises the risk and can be acted on; ``drivers`` are features with their effects."""
    advice = {feature: action for action, features in ADVICE.items() for feature in features}
    return F.coalesce(*[F.when(effect == INCREASES, _looked_up(feature, advice)) for feature, effect in drivers], F.lit(DEFAULT_ACTION))


def effect(value: F.Column) -> F.Column:
    return (F.when(value > 0, INCREASES)
             .when(value < 0, "Reduces predicted risk").otherwise("Neutral"))


def background_means(encoded: DataFrame, names: list[str]) -> dict[str, float]:
    row = encoded.agg(*[F.avg(F.col(f"`{n}`")).alias(f"m{i}") for i, n in enumerate(names)]).first()
    return {n: float(row[f"m{i}"]) for i, n in enumerate(names)}


def shap_wide(encoded: DataFrame, names: list[str], coefficients: dict[str, float],
              means: dict[str, float]) -> DataFrame:
    """One column per encoded feature: ``coefficient * (x - mean)``."""
    return encoded.select(*KEYS, *[
        (F.lit(coefficients[n]) * (F.col(f"`{n}`") - F.lit(means[n]))).alias(n) for n in names])


def shap_long(wide: DataFrame, names: list[str]) -> DataFrame:
    return wide.unpivot(list(KEYS), names, "feature", "shap_value")


def base_value(intercept: float, coefficients: dict[str, float], means: dict[str, float]) -> float:
    return intercept + sum(coefficients[n] * means[n] for n in coefficients)


def feature_importance(long: DataFrame) -> DataFrame:
    return (long.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap_value"))
                .orderBy(F.col("mean_abs_shap_value").desc(), "feature"))


def top_drivers(wide: DataFrame, names: list[str], k: int = 3) -> DataFrame:
    """The ``k`` largest attributions per row (ties by feature name), without a shuffle."""
    items = F.array(*[F.struct((-F.abs(F.col(f"`{n}`"))).alias("neg_abs"),
                               F.lit(n).alias("feature"),
                               F.col(f"`{n}`").alias("value")) for n in names])
    top = F.slice(F.array_sort(items), 1, k)
    out = wide.select(*KEYS, top.alias("_top"))
    cols = []
    for i in range(k):
        item = F.col("_top")[i]
        cols += [item["feature"].alias(f"top_driver_{i + 1}"),
                 effect(item["value"]).alias(f"top_driver_{i + 1}_effect"),
                 item["value"].alias(f"top_driver_{i + 1}_shap_value")]
    return out.select(*KEYS, *cols)


def driver_actions(drivers: DataFrame, k: int = 3) -> DataFrame:
    """Per row, the recommended action for its top ``k`` drivers."""
    own = [(F.col(f"top_driver_{i}"), F.col(f"top_driver_{i}_effect")) for i in range(1, k + 1)]
    return drivers.select(*KEYS, recommend_action(own).alias("recommended_action"))


def explained_predictions(predictions: DataFrame, drivers: DataFrame, names: list[str], k: int = 3) -> DataFrame:
    """Predictions with readable driver labels, effects and one recommended action."""
    labels = {name: feature_label(name) for name in names}
    own = [(F.col(f"top_driver_{i}"), F.col(f"top_driver_{i}_effect")) for i in range(1, k + 1)]
    shown = [c for i, (feature, effect) in enumerate(own, 1) for c in (_looked_up(feature, labels).alias(f"top_driver_{i}"), effect)]
    return join_same_keys(predictions, drivers.select(*KEYS, *shown, recommend_action(own).alias("recommended_action")), list(KEYS), "left")


def prediction_summary(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Overall and per-year counts of scored rows, flags and known outcomes."""
    rows = join_same_keys(predictions, labels.select(*KEYS, "high_margin_risk_next_year"),
                          list(KEYS), "left")
    measures = [F.count(F.lit(1)).alias("rows"),
                F.count_distinct("store_id").alias("distinct_stores"),
                F.count_distinct("category").alias("distinct_categories"),
                F.avg("risk_probability").alias("avg_probability"),
                F.count_if(F.col("predicted_high_margin_risk") == 1).alias("flagged"),
                F.count("high_margin_risk_next_year").alias("rows_with_outcome"),
                F.count_if(F.col("high_margin_risk_next_year").isNull())
                .alias("rows_without_outcome")]
    overall = rows.agg(*measures).select(F.lit("all").alias("scope"), "*")
    per_year = rows.groupBy(F.coalesce(F.col("fiscal_year").cast("string"), F.lit("null"))
                            .alias("scope")).agg(*measures)
    return overall.unionByName(per_year)


def risk_exposure(predictions: DataFrame, features: DataFrame) -> DataFrame:
    rows = join_same_keys(predictions, features.select(*KEYS, "net_sales_revenue"), list(KEYS))
    flagged = F.col("predicted_high_margin_risk") == 1
    agg = rows.groupBy("fiscal_year").agg(
        F.coalesce(F.sum(F.when(flagged, F.col("net_sales_revenue"))), F.lit(0.0))
        .alias("revenue_exposed"),
        F.count_if(flagged).alias("flagged_count"),
        F.count_if(F.col("predicted_risk_band") == "Critical").alias("critical_count"),
        F.sum("net_sales_revenue").alias("total_revenue"))
    return agg.withColumn("exposed_share",
                          F.try_divide(F.col("revenue_exposed"), F.col("total_revenue")))


# Case modes of the worklist: (band or None, low, high) on the probability.
WORKLIST_MODES = {
    "all": None,
    "borderline": (None, 0.30, 0.80),
    "high_risk": ("High Risk", 0.45, 0.80),
    "watch": ("Watch", 0.25, 0.40),
    "critical": (None, 0.90, None),
}


def risk_worklist(predictions: DataFrame, year: int, mode: str = "all",
                  category: str | None = None, band: str | None = None) -> DataFrame:
    """A ranked worklist for one year; an empty mode falls back to the whole year."""
    base = predictions.filter(F.col("fiscal_year") == year)
    if category:
        base = base.filter(F.col("category") == category)
    if band:
        base = base.filter(F.col("predicted_risk_band") == band)
    p, t = F.col("risk_probability"), F.col("decision_threshold")
    if mode == "near_threshold":
        picked = base.filter(F.abs(p - t) <= 0.10)
    elif mode == "all":
        picked = base
    elif mode not in WORKLIST_MODES:
        raise ValueError(f"unknown worklist mode {mode!r}; choose from {', '.join(['all', 'near_threshold', *WORKLIST_MODES])}")
    else:
        want_band, low, high = WORKLIST_MODES[mode]
        cond = p >= low
        if high is not None:
            cond = cond & (p <= high)
        if want_band:
            cond = cond & (F.col("predicted_risk_band") == want_band)
        picked = base.filter(cond)
    if picked.limit(1).count() == 0:
        picked = base
    ranked = running_totals(picked, [F.col("risk_probability").desc(), F.col("store_id").asc(),
                                     F.col("category").asc()], {"worklist_rank": F.lit(1)})
    return ranked.select(F.col("worklist_rank").cast("int"), "fiscal_year", "store_id",
                         "category", "risk_probability", "predicted_risk_band") \
                 .orderBy("worklist_rank")


# Priority measures: (rate, volume) pairs whose product ranks store-categories.
PRIORITY_MEASURES = {
    "margin_risk": ("margin_risk_rate", "net_sales_revenue"),
    "stockout": ("inventory_stockout_rate", "net_sales_revenue"),
    "overstock": ("inventory_overstock_rate", "avg_inventory_value"),
}


def priority_ranking(features: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` store-categories per year and measure by rate times volume.

    A ``row_number() <= k`` filter: Spark keeps only the top ``k`` per group in
    each map task before the shuffle, so a year with many rows costs no more
    than ``k`` rows per task in the exchange.
    """
    from pyspark.sql import Window
    scored = features.select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), (F.col(r) * F.col(v)).alias("score"))
        for m, (r, v) in PRIORITY_MEASURES.items()])).alias("_m")).select(
        "fiscal_year", "store_id", "category", "_m.measure", "_m.score")
    scored = scored.filter(F.col("score").isNotNull())
    w = Window.partitionBy("measure", "fiscal_year").orderBy(
        F.col("score").desc(), F.col("store_id").asc(), F.col("category").asc())
    return (scored.withColumn("priority_rank", F.row_number().over(w))
                  .filter(F.col("priority_rank") <= k)
                  .select("measure", "fiscal_year", "priority_rank", "store_id", "category",
                          "score"))
