"""Store-category-year features and the next-year high-margin-risk label.

Coarser-grain inventory, fulfillment and supplier features are aggregated
from the marts first, then attached to the store-category-year rows, so the
joins never fan out. Missing features stay NULL; the model's imputer fills
them with training statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import join_same_keys, ratio, ratio_or_zero
from shelfscope.functions.stats import exact_percentiles
from shelfscope.operators.marts import attach
from shelfscope.operators.quality import require_columns

KEYS = ("fiscal_year", "store_id", "category")
ID_COLUMNS = ("fiscal_year", "store_id", "store_name")
CATEGORICAL = ("region", "store_format", "category")
PROFITABILITY_MEASURES = ("net_sales_revenue", "gross_margin", "gross_margin_rate",
                          "margin_at_risk", "markdown_loss", "refund_amount", "shrink_value",
                          "transactions", "units_sold")
INVENTORY_FEATURES = ("inventory_stockout_rate", "inventory_overstock_rate",
                      "inventory_sell_through_rate", "avg_weeks_of_supply", "avg_inventory_value")
FULFILLMENT_FEATURES = ("fulfillment_shipment_count", "fulfillment_delay_rate",
                        "fulfillment_short_shipment_rate", "fulfillment_avg_delay_days",
                        "fulfillment_avg_lead_time_days")
SUPPLIER_FEATURES = ("supplier_count", "supplier_shipment_count", "supplier_delay_rate",
                     "supplier_short_shipment_rate", "supplier_avg_delay_days",
                     "supplier_avg_lead_time_days", "supplier_reliability_score")
RATIO_FEATURES = ("margin_risk_rate", "markdown_loss_rate", "refund_rate_value",
                  "shrink_rate_value", "gross_margin_dollars_per_unit", "revenue_per_transaction",
                  "units_per_transaction")
NUMERIC = (PROFITABILITY_MEASURES + INVENTORY_FEATURES + FULFILLMENT_FEATURES
           + SUPPLIER_FEATURES + RATIO_FEATURES)
LABEL = "high_margin_risk_next_year"
TARGET_COLUMNS = ("next_year_margin_risk_rate", "target_threshold_p75_margin_risk_rate", LABEL)


def inventory_features(inventory_mart: DataFrame) -> DataFrame:
    """Plain (unweighted) means of the inventory mart's weekly rows."""
    return inventory_mart.groupBy("fiscal_year", "region", "store_format", "category").agg(
        F.avg("stockout_rate").alias("inventory_stockout_rate"),
        F.avg("overstock_rate").alias("inventory_overstock_rate"),
        F.avg("sell_through_rate").alias("inventory_sell_through_rate"),
        F.avg("avg_weeks_of_supply_proxy").alias("avg_weeks_of_supply"),
        F.avg("avg_inventory_value").alias("avg_inventory_value"))


def fulfillment_features(fulfillment_mart: DataFrame) -> DataFrame:
    agg = fulfillment_mart.groupBy("fiscal_year", "category").agg(
        F.sum("shipment_count").alias("fulfillment_shipment_count"),
        F.sum("delayed_shipments").alias("_delayed"),
        F.sum("short_shipments").alias("_short"),
        F.avg("avg_delay_days").alias("fulfillment_avg_delay_days"),
        F.avg("avg_actual_lead_time_days").alias("fulfillment_avg_lead_time_days"))
    return agg.select(
        "fiscal_year", "category", "fulfillment_shipment_count",
        ratio("_delayed", "fulfillment_shipment_count").alias("fulfillment_delay_rate"),
        ratio("_short", "fulfillment_shipment_count").alias("fulfillment_short_shipment_rate"),
        "fulfillment_avg_delay_days", "fulfillment_avg_lead_time_days")


def supplier_features(supplier_mart: DataFrame) -> DataFrame:
    agg = supplier_mart.groupBy("fiscal_year", "category").agg(
        F.count_distinct("supplier_id").alias("supplier_count"),
        F.sum("shipment_count").alias("supplier_shipment_count"),
        F.sum("delayed_shipments").alias("_delayed"),
        F.sum("short_shipments").alias("_short"),
        F.avg("avg_delay_days").alias("supplier_avg_delay_days"),
        F.avg("avg_actual_lead_time_days").alias("supplier_avg_lead_time_days"),
        F.avg(F.col("reliability_score").cast("double")).alias("supplier_reliability_score"))
    return agg.select(
        "fiscal_year", "category", "supplier_count", "supplier_shipment_count",
        ratio("_delayed", "supplier_shipment_count").alias("supplier_delay_rate"),
        ratio("_short", "supplier_shipment_count").alias("supplier_short_shipment_rate"),
        "supplier_avg_delay_days", "supplier_avg_lead_time_days", "supplier_reliability_score")


def margin_risk_features(profitability: DataFrame, inventory: DataFrame, fulfillment: DataFrame,
                         supplier: DataFrame) -> DataFrame:
    """Feature rows for store-category-years with positive net revenue."""
    require_columns(profitability, ("fiscal_year", "store_id", "store_name", "region",
                                    "store_format", "category") + PROFITABILITY_MEASURES,
                    "profitability mart")
    base = profitability.filter(F.col("net_sales_revenue") > 0).select(
        "fiscal_year", "store_id", "store_name", "region", "store_format", "category",
        *[F.col(c).cast("double").alias(c) for c in PROFITABILITY_MEASURES])
    joined = attach(base, [inventory], ["fiscal_year", "region", "store_format", "category"])
    joined = attach(joined, [fulfillment, supplier], ["fiscal_year", "category"])
    net = F.col("net_sales_revenue")
    ratios = {
        "margin_risk_rate": ratio_or_zero("margin_at_risk", net),
        "markdown_loss_rate": ratio_or_zero("markdown_loss", net),
        "refund_rate_value": ratio_or_zero("refund_amount", net),
        "shrink_rate_value": ratio_or_zero("shrink_value", net),
        "gross_margin_dollars_per_unit": ratio_or_zero("gross_margin", "units_sold"),
        "revenue_per_transaction": ratio_or_zero(net, "transactions"),
        "units_per_transaction": ratio_or_zero("units_sold", "transactions"),
    }
    return joined.select(
        "fiscal_year", "store_id", "store_name", "region", "store_format", "category",
        *PROFITABILITY_MEASURES,
        *[F.col(c).cast("double").alias(c)
          for c in INVENTORY_FEATURES + FULFILLMENT_FEATURES + SUPPLIER_FEATURES],
        *[c.alias(n) for n, c in ratios.items()])


def next_year_label(features: DataFrame, q: float = 0.75,
                    threshold_years: tuple[int, ...] | None = None) -> DataFrame:
    """Label each row by whether next year's margin-risk rate reaches the percentile cut-off.

    The cut-off is the exact ``q`` percentile of ``margin_risk_rate`` over all
    rows, or over ``threshold_years`` only when given (to keep later years out
    of the training label).
    """
    basis = features
    if threshold_years:
        basis = features.filter(F.col("fiscal_year").isin(list(threshold_years)))
    (threshold,) = exact_percentiles(basis, "margin_risk_rate", [q])
    nxt = features.select(F.col("store_id").alias("_s"), F.col("category").alias("_c"),
                          (F.col("fiscal_year") - 1).alias("_y"),
                          F.col("margin_risk_rate").alias("next_year_margin_risk_rate"))
    cond = ((F.col("store_id") == F.col("_s")) & (F.col("category") == F.col("_c"))
            & (F.col("fiscal_year") == F.col("_y")))
    t = F.lit(threshold).cast("double")
    nyr = F.col("next_year_margin_risk_rate")
    return (features.select(*KEYS).join(nxt, cond, "left")
            .select(*KEYS, "next_year_margin_risk_rate",
                    t.alias("target_threshold_p75_margin_risk_rate"),
                    F.when(nyr >= t, 1).when(nyr < t, 0).cast("int").alias(LABEL)))


def labelled_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The 42-column table: features plus next-year targets."""
    return join_same_keys(features, labels, list(KEYS), "left").select(
        *features.columns, *TARGET_COLUMNS)


def risk_thresholds(features: DataFrame) -> DataFrame:
    p50, p75, p90 = exact_percentiles(features, "margin_risk_rate", [0.5, 0.75, 0.9])
    return features.select(
        *KEYS, "margin_risk_rate", F.lit(p50).cast("double").alias("p50"),
        F.lit(p75).cast("double").alias("p75"), F.lit(p90).cast("double").alias("p90"),
        (F.col("margin_risk_rate") >= F.lit(p75)).cast("int").alias("current_high_risk"))


def chronological_split(labels: DataFrame, train_year: int = 2023,
                        test_year: int = 2024) -> DataFrame:
    """Mark labelled rows of the training and test years; every row stays for scoring."""
    labelled = F.col(LABEL).isNotNull()
    out = labels.select(*KEYS, F.when(labelled & (F.col("fiscal_year") == train_year), "train")
                        .when(labelled & (F.col("fiscal_year") == test_year), "test")
                        .otherwise("score_only").alias("split"))
    present = {r["split"] for r in out.filter(F.col("split") != "score_only")
               .select("split").distinct().collect()}
    for side in ("train", "test"):
        if side not in present:
            raise ValueError(f"the {side} split is empty")
    return out


def feature_drift(features: DataFrame, train_year: int = 2023,
                  columns=NUMERIC) -> DataFrame:
    """Per fiscal year and numeric feature: mean, deviation and the shift from the training year.

    ``standardized_shift`` is (year mean - training mean) / training population
    deviation (NULL when that deviation is 0), so a stale model shows up as
    features drifting away from what it was fitted on. One pass: the features
    are unpivoted and aggregated per (feature, year).
    """
    cols = list(columns)
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    long = features.selectExpr("fiscal_year", f"stack({len(cols)}, {stack}) as (feature, value)")
    stats = long.groupBy("feature", "fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_pop"))
    base = stats.filter(F.col("fiscal_year") == train_year).select(
        "feature", F.col("mean").alias("train_mean"), F.col("std_pop").alias("train_std"))
    out = stats.join(base, "feature", "left")
    return out.select(
        "feature", "fiscal_year", "rows", "non_null", "mean", "std_pop", "train_mean",
        ratio(F.col("mean") - F.col("train_mean"), "train_std").alias("standardized_shift"))
