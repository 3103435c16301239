"""Named jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one reads the
raw Parquet tables of ``base`` and composes the operators into one lazy plan;
nothing is collected here.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.fiscal import CALENDAR_END
from shelfscope.operators import (change_points, commercial, propensity, quality,
                                  rates, replenishment, reports, spans, staging)
from shelfscope.operators.current import current_sales_lines, distinct_returns
from shelfscope.session import output_path, shared_dir
from shelfscope.plans import warehouse as wh
from shelfscope.sources import loading, sinks, versions
from shelfscope.functions.columns import join_same_keys, sigmoid
from shelfscope.plans import calibration, explain, features, model, scenarios
from shelfscope.plans.pipeline import TEST_YEAR, MarginRiskPipeline
from shelfscope.plans.warehouse import Warehouse
from shelfscope.sources.tables import Tables, table_path


def warehouse(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse(Tables(spark, base))


# staging -----------------------------------------------------------------

def fiscal_calendar(spark: SparkSession, base: str) -> DataFrame:
    return staging.fiscal_calendar(Tables(spark, base).dim_calendar)


def stg_stores(spark, base):
    return staging.stg_stores(Tables(spark, base).dim_store)


def stg_products(spark, base):
    return staging.stg_products(Tables(spark, base).dim_product)


def stg_suppliers(spark, base):
    return staging.stg_suppliers(Tables(spark, base).dim_supplier)


def stg_promotions(spark, base):
    return staging.stg_promotions(Tables(spark, base).dim_promotion)


def stg_sales(spark, base):
    return staging.stg_sales(Tables(spark, base).fact_sales)


def stg_returns(spark, base):
    return staging.stg_returns(Tables(spark, base).fact_return)


def stg_shrink_events(spark, base):
    return staging.stg_shrink_events(Tables(spark, base).fact_shrink_event)


def stg_purchase_orders(spark, base):
    return staging.stg_purchase_orders(Tables(spark, base).fact_purchase_order)


def stg_shipments(spark, base):
    return staging.stg_shipments(Tables(spark, base).fact_shipment)


def stg_inventory_snapshots(spark, base):
    return staging.stg_inventory_snapshots(Tables(spark, base).fact_inventory_snapshot)


# enriched facts ------------------------------------------------------------

def int_sales_enriched(spark, base):
    return warehouse(spark, base).int_sales_enriched


def int_returns_enriched(spark, base):
    return warehouse(spark, base).int_returns_enriched


def int_shrink_enriched(spark, base):
    return warehouse(spark, base).int_shrink_enriched


def int_inventory_enriched(spark, base):
    return warehouse(spark, base).int_inventory_enriched


def int_fulfillment_enriched(spark, base):
    return warehouse(spark, base).int_fulfillment_enriched


# marts ---------------------------------------------------------------------

def mart_store_category_profitability(spark, base):
    return warehouse(spark, base).mart_store_category_profitability


def mart_executive_summary(spark, base):
    return warehouse(spark, base).mart_executive_summary


def mart_return_shrink_leakage(spark, base):
    return warehouse(spark, base).mart_return_shrink_leakage


def mart_inventory_health(spark, base):
    return warehouse(spark, base).mart_inventory_health


def mart_fulfillment_reliability(spark, base):
    return warehouse(spark, base).mart_fulfillment_reliability


def mart_supplier_performance(spark, base):
    return warehouse(spark, base).mart_supplier_performance


# reports ---------------------------------------------------------------------

def quarterly_kpis(spark, base):
    return reports.quarterly_kpis(warehouse(spark, base).mart_executive_summary)


def annual_trend(spark, base):
    return reports.annual_trend(warehouse(spark, base).mart_executive_summary)


def transactions_any_span(spark, base):
    """Distinct transactions for any span of quarters; the summaries are stored, and all answers come from them."""
    w = warehouse(spark, base)
    sinks.replace_table(spans.transaction_summaries(w.sales_enriched), "summaries", "transactions")
    return spans.transactions_any_span(sinks.read_back(spark, "summaries", "transactions"), w.fiscal_calendar)


def leakage_change_points(spark, base):
    t = Tables(spark, base)
    return change_points.leakage_change_points(change_points.weekly_rates(
        t.fact_sales, t.fact_return, t.fact_shrink_event, t.dim_calendar, t.dim_product))


def category_leakage_ranking(spark, base):
    return reports.category_leakage_ranking(warehouse(spark, base).mart_return_shrink_leakage)


def supplier_risk_summary(spark, base):
    return reports.supplier_risk_summary(warehouse(spark, base).mart_supplier_performance)


def inventory_risk_summary(spark, base):
    return reports.inventory_risk_summary(warehouse(spark, base).mart_inventory_health)


def sales_by_channel(spark, base):
    return reports.sales_by_channel(current_sales_lines(Tables(spark, base).fact_sales))


def returns_breakdown(spark, base):
    t = Tables(spark, base)
    return reports.returns_breakdown(distinct_returns(t.fact_return), t.dim_product)


def shrink_breakdown(spark, base):
    t = Tables(spark, base)
    return reports.shrink_breakdown(t.fact_shrink_event, t.dim_product, t.dim_store)


def order_status_breakdown(spark, base):
    return reports.order_status_breakdown(Tables(spark, base).fact_purchase_order)


def shipment_delay_by_supplier_risk(spark, base):
    t = Tables(spark, base)
    return reports.shipment_delay_by_supplier_risk(t.fact_shipment, t.dim_supplier)


def value_distribution(spark, base, table="fact_return", column="return_condition"):
    return reports.value_distribution(Tables(spark, base)[table], column)


def describe_column(spark, base, table="fact_return", column="refund_amount"):
    return reports.describe_column(Tables(spark, base)[table], column)


def derived_kpis(spark, base):
    w = warehouse(spark, base)
    return reports.derived_kpis(w.sales_enriched, w.int_inventory_enriched,
                                w.delivered_fulfillment)


# data checks -------------------------------------------------------------------

def check_unique_keys(spark, base, strict: bool = False):
    """Repeated keys; with ``strict``, any of them ends the run with an error."""
    found = quality.check_unique_keys(Tables(spark, base))
    return quality.require_empty(found, "check_unique_keys") if strict else found


def check_accepted_values(spark, base, strict: bool = False):
    """Values outside the declared lists; with ``strict``, any of them ends the run with an error."""
    found = quality.check_accepted_values(Tables(spark, base))
    return quality.require_empty(found, "check_accepted_values") if strict else found


def check_relationships(spark, base):
    return quality.check_relationships(Tables(spark, base))


def check_not_null(spark, base):
    return quality.check_not_null(Tables(spark, base))


def check_rate_bounds(spark, base):
    w = warehouse(spark, base)
    return quality.check_rate_bounds({m: w.mart(m) for m in Warehouse.MART_NAMES})


def return_integrity(spark, base):
    t = Tables(spark, base)
    return sinks.quarantine(quality.return_integrity(
        distinct_returns(t.fact_return), current_sales_lines(t.fact_sales)), "return_integrity")


def shrink_integrity(spark, base):
    t = Tables(spark, base)
    return sinks.quarantine(quality.shrink_integrity(
        t.fact_shrink_event, current_sales_lines(t.fact_sales), t.dim_product, t.dim_store,
        t.dim_calendar), "shrink_integrity")


def purchase_order_integrity(spark, base):
    t = Tables(spark, base)
    return sinks.quarantine(quality.purchase_order_integrity(
        t.fact_purchase_order, t.dim_supplier, t.dim_product, t.dim_store),
        "purchase_order_integrity")


def shipment_integrity(spark, base):
    t = Tables(spark, base)
    return sinks.quarantine(quality.shipment_integrity(t.fact_shipment, t.fact_purchase_order),
                            "shipment_integrity")


def inventory_integrity(spark, base):
    t = Tables(spark, base)
    return sinks.quarantine(quality.inventory_integrity(
        t.fact_inventory_snapshot, t.dim_store, t.dim_product, t.dim_calendar),
        "inventory_integrity")


def reconcile_inventory(spark, base):
    t = Tables(spark, base)
    return quality.reconcile_inventory(
        t.fact_inventory_snapshot, current_sales_lines(t.fact_sales), distinct_returns(t.fact_return),
        t.fact_shrink_event, t.fact_shipment, CALENDAR_END)


def reconcile_marts(spark, base):
    w = warehouse(spark, base)
    return quality.reconcile_marts(w.mart_store_category_profitability, w.sales_enriched,
                                   w.returns_by_period, w.int_shrink_enriched)


def table_row_counts(spark, base):
    w = warehouse(spark, base)
    return quality.table_row_counts(w.t, {m: w.mart(m) for m in Warehouse.MART_NAMES})


# pricing and promotions ----------------------------------------------------------


def promotion_effect(spark, base):
    t = Tables(spark, base)
    return commercial.promotion_effect(t.fact_sales, t.dim_promotion, t.dim_product, t.dim_calendar)


def margin_bridge(spark, base):
    return commercial.margin_bridge(warehouse(spark, base).int_sales_enriched)


def revenue_restatement(spark, base):
    t = Tables(spark, base)
    return commercial.revenue_restatement(t.fact_sales, t.dim_calendar)


# inventory ledger and replenishment ---------------------------------------------


def weekly_demand(spark, base):
    t = Tables(spark, base)
    return replenishment.weekly_demand(t.fact_sales, t.dim_calendar, t.dim_product)


def replenishment_plan(spark, base):
    t = Tables(spark, base)
    return replenishment.replenishment_plan(weekly_demand(spark, base), t.fact_purchase_order,
                                            t.dim_supplier)


def delay_propensity(spark, base):
    t = Tables(spark, base)
    return propensity.delay_propensity(t.fact_purchase_order, t.dim_supplier, t.dim_product)


def return_rate_estimates(spark, base):
    """Return rate per product, channel and season, learned from earlier years and shown beside the latest."""
    return rates.return_rate_estimates(_sold_lines(spark, base))


def return_propensity(spark, base):
    return rates.return_propensity(_sold_lines(spark, base))


def _sold_lines(spark, base) -> DataFrame:
    t = Tables(spark, base)
    shared_dir(spark)
    return rates.sold_lines(t.fact_sales, t.fact_return, t.dim_product, t.dim_calendar)


def loss_hotspots(spark, base):
    """Products that get lost in particular stores more often than both usually lose."""
    return rates.loss_hotspots(_loss_pairs(spark, base))


def shrink_propensity(spark, base):
    return rates.shrink_propensity(Tables(spark, base).fact_sales, _loss_pairs(spark, base))


def _loss_pairs(spark, base) -> DataFrame:
    t = Tables(spark, base)
    shared_dir(spark)
    return rates.loss_pairs(t.fact_sales, t.fact_shrink_event)


def demand_factors(spark, base):
    """How season, weekday, year, store format and fulfillment service multiply a store's daily sales lines."""
    t = Tables(spark, base)
    found = rates.demand_factors(rates.demand_cells(t.fact_sales, t.dim_calendar, t.dim_store))
    return spark.createDataFrame([tuple(None if v is None else v for v in row) for row in found.astype(object).itertuples(index=False)],
                                 "factor string, level string, lines bigint, multiplier double, lower double, upper double")


def demand_index(spark, base):
    """Expected sales lines per day and store by the fitted demand factors."""
    t = Tables(spark, base)
    return rates.demand_index(demand_factors(spark, base), t.dim_calendar, t.dim_store)


# features and labels -------------------------------------------------------------

def pipeline(spark, base) -> MarginRiskPipeline:
    return MarginRiskPipeline(spark, base)


def inventory_features(spark, base):
    return features.inventory_features(warehouse(spark, base).mart_inventory_health)


def fulfillment_features(spark, base):
    return features.fulfillment_features(warehouse(spark, base).mart_fulfillment_reliability)


def supplier_features(spark, base):
    return features.supplier_features(warehouse(spark, base).mart_supplier_performance)


def margin_risk_features(spark, base):
    return pipeline(spark, base).features


def next_year_label(spark, base):
    return pipeline(spark, base).labels


def margin_risk_drift(spark, base):
    return features.feature_drift(pipeline(spark, base).features)


def risk_thresholds(spark, base):
    return features.risk_thresholds(pipeline(spark, base).features)


def chronological_split(spark, base):
    return pipeline(spark, base).split


def preprocess_features(spark, base):
    p = pipeline(spark, base)
    return model.encoded_long(p.encoded_all, p.names)


def build_margin_risk_features(spark, base):
    """The 42-column feature table; training and scoring sets are written alongside."""
    p = pipeline(spark, base)
    sinks.replace_table(p.labelled, "ml", "margin_risk_features", ["fiscal_year"])
    sinks.replace_table(p.train_rows, "ml", "margin_risk_training")
    sinks.replace_table(p.labelled, "ml", "margin_risk_scoring")
    return sinks.read_back(spark, "ml", "margin_risk_features").select(*p.labelled.columns)


# model ---------------------------------------------------------------------------

def train_logistic(spark, base):
    """Fits the model anew on every call; the jobs that explain or score with it use the saved one."""
    p = pipeline(spark, base)
    return model.coefficient_table(p.fit_logistic(), p.names, spark)


def train_random_forest(spark, base):
    p = pipeline(spark, base)
    p.fit_trees("random_forest")
    return p.probabilities("random_forest", p.labelled).select(
        "fiscal_year", "store_id", "category", "probability")


def train_gradient_boosting(spark, base):
    p = pipeline(spark, base)
    p.fit_trees("gradient_boosting")
    return p.probabilities("gradient_boosting", p.labelled).select(
        "fiscal_year", "store_id", "category", "probability")


def train_margin_risk_model(spark, base):
    results = pipeline(spark, base).train_and_save()
    return spark.createDataFrame(
        [(r["model"], float(r["threshold"]), float(r["accuracy"]), float(r["precision"]),
          float(r["recall"]), float(r["f1"]), float(r["roc_auc"]), bool(r["selected"]))
         for r in results],
        "model string, threshold double, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, selected boolean")


def score_margin_risk(spark, base):
    p = pipeline(spark, base)
    sinks.replace_table(p.predictions, "ml", "margin_risk_predictions", ["fiscal_year"])
    return sinks.read_back(spark, "ml", "margin_risk_predictions").select(
        *p.predictions.columns)


def calibrated_margin_risk(spark, base):
    """Probabilities that match observed frequencies, each from models that haven't seen the row's store."""
    p = pipeline(spark, base)
    rows = calibration.store_folds(p.labelled).checkpoint()
    return calibration.calibrated_rows(rows, p.model_dir("calibrated"))


def standin_pairs(spark, base, score: str = "margin_risk_rate"):
    """FY2024 labelled rows scored by one feature clipped to [0, 1]."""
    return _standin_pairs(pipeline(spark, base), score)


def _standin_pairs(p: MarginRiskPipeline, score: str) -> DataFrame:
    rows = p.labelled.filter((F.col("fiscal_year") == TEST_YEAR)
                             & F.col("high_margin_risk_next_year").isNotNull())
    return rows.select(model.clipped_score(score).alias("score"),
                       F.col("high_margin_risk_next_year").alias("label"))


def precision_recall_curve(spark, base):
    return model.precision_recall_curve(standin_pairs(spark, base))


def choose_threshold(spark, base):
    r = model.choose_threshold(model.precision_recall_curve(standin_pairs(spark, base)))
    return spark.createDataFrame([(r["threshold"], r["precision"], r["recall"], r["f1"],
                                   r["floor_met"])],
                                 "threshold double, precision double, recall double, f1 double, "
                                 "floor_met boolean")


def evaluate_classifier(spark, base):
    pairs = standin_pairs(spark, base)
    t = model.choose_threshold(model.precision_recall_curve(pairs))["threshold"]
    m = model.evaluate_classifier(pairs, t)
    return spark.createDataFrame(
        [(m["threshold"], m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"],
          m["tn"], m["fp"], m["fn"], m["tp"])],
        "threshold double, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, tn bigint, fp bigint, fn bigint, tp bigint")


# Stand-in candidates: single features used as scores, to test model selection.
STANDIN_CANDIDATES = ("margin_risk_rate", "markdown_loss_rate", "refund_rate_value")


def select_model(spark, base):
    """Metrics of every candidate; all are judged on one feature table, built once."""
    p = pipeline(spark, base)
    results = []
    for name in STANDIN_CANDIDATES:
        pairs = _standin_pairs(p, name)
        t = model.choose_threshold(model.precision_recall_curve(pairs))["threshold"]
        results.append({"candidate": name, **model.evaluate_classifier(pairs, t)})
    best = model.select_model(results)
    return spark.createDataFrame(
        [(r["candidate"], r["threshold"], r["precision"], r["recall"], r["f1"], r["roc_auc"],
          i == best) for i, r in enumerate(results)],
        "candidate string, threshold double, precision double, recall double, f1 double, "
        "roc_auc double, selected boolean")


def score_risk(spark, base):
    return model.standin_scores(pipeline(spark, base).features)


def risk_bands(spark, base):
    return score_risk(spark, base).select(
        "fiscal_year", "store_id", "category", "risk_probability",
        F.col("predicted_risk_band").alias("band"))


def check_key_alignment(spark, base):
    p = pipeline(spark, base)
    keys = ["fiscal_year", "store_id", "category"]
    feats = p.features.select(*keys)
    preds = model.standin_scores(p.features).select(*keys)
    out = (feats.exceptAll(preds).select(F.lit("missing_in_predictions").alias("side"), *keys)
           .unionByName(preds.exceptAll(feats)
                        .select(F.lit("missing_in_features").alias("side"), *keys)))
    return quality.require_empty(out, "check_key_alignment")


# explanations ------------------------------------------------------------------

def linear_shap(spark, base):
    return pipeline(spark, base).shap_long


def feature_importance(spark, base):
    return explain.feature_importance(pipeline(spark, base).shap_long)


def top_drivers(spark, base):
    return pipeline(spark, base).drivers


def tree_shap(spark, base):
    """Exact attributions of both tree models: in probability for the forest, in log-odds for boosting."""
    p = pipeline(spark, base)
    parts = []
    for name in ("random_forest", "gradient_boosting"):
        wide, start = p.tree_shap(name)
        parts.append(wide.unpivot([*features.KEYS, "prediction"], p.names, "feature", "shap_value").select(
            F.lit(name).alias("model"), *features.KEYS, "feature", "prediction", F.lit(start).alias("base_value"), "shap_value"))
    return parts[0].unionByName(parts[1])


def feature_labels(spark, base):
    return explain.feature_labels(pipeline(spark, base).names, spark)


def recommend_actions(spark, base):
    return pipeline(spark, base).explained.select(
        "fiscal_year", "store_id", "category", "top_driver_1", "top_driver_2",
        "top_driver_3", "recommended_action")


def explained_predictions(spark, base):
    return pipeline(spark, base).explained


def explain_margin_risk(spark, base):
    """Attributions, importance and drivers are written; the explained predictions are returned."""
    p = pipeline(spark, base)
    values = explain.shap_long(p.selected_shap, p.names)
    sinks.replace_table(values, "ml", "margin_risk_shap_values", ["fiscal_year"])
    sinks.replace_table(explain.feature_importance(values), "ml", "margin_risk_feature_importance")
    sinks.replace_table(p.explained, "ml", "margin_risk_explained_predictions")
    return sinks.read_back(spark, "ml", "margin_risk_explained_predictions")


def publish_ml_outputs(spark, base):
    return pipeline(spark, base).publish()


def export_ml_files(spark, base):
    """Header CSV folders of the feature, training, scoring, prediction and driver sets."""
    p = pipeline(spark, base)
    sets = {"features": p.labelled, "training": p.train_rows, "scoring": p.labelled,
            "predictions": p.predictions, "drivers": p.explained}
    rows = []
    for name, df in sets.items():
        path = sinks.export_csv(df, "exports", f"margin_risk_{name}")
        rows.append((name, path))
    paths = spark.createDataFrame(rows, "file_set string, path string")
    counts = None
    for name, _ in rows:
        c = spark.read.option("header", True).csv(output_path(
            spark, "exports", f"margin_risk_{name}")).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("file_set"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return paths.join(counts, "file_set")


def prediction_summary(spark, base):
    p = pipeline(spark, base)
    return explain.prediction_summary(score_risk(spark, base), p.labels)


def risk_exposure(spark, base):
    p = pipeline(spark, base)
    return explain.risk_exposure(model.standin_scores(p.features), p.features)


def risk_worklist(spark, base, year: int = TEST_YEAR, mode: str = "near_threshold",
                  category: str | None = None, band: str | None = None):
    return explain.risk_worklist(score_risk(spark, base), year, mode, category, band)


def priority_ranking(spark, base):
    return explain.priority_ranking(pipeline(spark, base).features)


# what-if scenarios ---------------------------------------------------------------

def apply_scenarios(spark, base):
    return scenarios.apply_scenarios(pipeline(spark, base).features)


def score_scenarios(spark, base):
    return scenarios.score_scenarios(scenarios.scenario_rows(pipeline(spark, base).features))


def changed_levers(spark, base):
    return scenarios.changed_levers(scenarios.scenario_rows(pipeline(spark, base).features))


def scenario_contributions(spark, base):
    return scenarios.scenario_contributions(
        scenarios.scenario_rows(pipeline(spark, base).features))


def lever_ranges(spark, base):
    p = pipeline(spark, base)
    return scenarios.lever_ranges(p.features, scenarios.scenario_rows(p.features))


def scenario_reports(spark, base):
    p = pipeline(spark, base)
    rows = scenarios.scenario_rows(p.features)
    return scenarios.scenario_reports(scenarios.score_scenarios(rows),
                                      scenarios.changed_levers(rows), p.features,
                                      explain.driver_actions(p.drivers))


def scenario_lever_overrides(spark, base):
    """Every planner's override re-scored by the stand-in lever model."""
    return scenarios.score_overrides(spark.read.parquet(f"{base}/scenario_override.parquet"),
                                     pipeline(spark, base).features)


def what_if_batch(spark, base):
    """Every row under every preset, re-scored by the fitted logistic model."""
    p = pipeline(spark, base)
    rows = scenarios.scenario_rows(p.features)
    coefs = p.coefficients()
    enc = p.encoder
    z_before, z_after = F.lit(float(p.logistic.intercept)), F.lit(float(p.logistic.intercept))
    feats = p.features.select(*[c for c in p.features.columns
                                if c not in scenarios.LEVERS or c in features.KEYS])
    joined = join_same_keys(rows, feats, list(features.KEYS), "left")
    for name, col in zip(enc.encoded_names, enc.columns(scale=True)):
        base_col = name.split("=")[0]
        if base_col in scenarios.LEVERS:
            med, mean, sd = enc.medians[name], enc.means[name], enc.scales[name]
            zb = (F.coalesce(F.col(f"b_{name}"), F.lit(med)) - mean) / sd
            za = (F.coalesce(F.col(f"a_{name}"), F.lit(med)) - mean) / sd
        else:
            zb = za = col
        z_before = z_before + F.lit(coefs[name]) * zb
        z_after = z_after + F.lit(coefs[name]) * za
    threshold = p.logistic_threshold()
    scored = scenarios.score_scenarios(joined, threshold, sigmoid(z_before), sigmoid(z_after))
    reports = scenarios.scenario_reports(scored, scenarios.changed_levers(rows), p.features,
                                         explain.driver_actions(p.drivers))
    return join_same_keys(scored, reports.drop("scenario_type"), [*features.KEYS, "scenario"],
                          "left")


# loading, warehouse build and validation ------------------------------------------

def load_dimensions(spark, base):
    return loading.load_dimensions(spark, base)


def load_fact_sales(spark, base):
    return loading.load_fact_sales(spark, base)


def load_fact_returns(spark, base):
    return loading.load_fact_returns(spark, base)


def load_fact_shrink_events(spark, base):
    return loading.load_fact_shrink_events(spark, base)


def load_purchase_orders_shipments(spark, base):
    return loading.load_purchase_orders_shipments(spark, base)


def load_inventory_snapshots(spark, base):
    return loading.load_inventory_snapshots(spark, base)


def reload_dim_store(spark, base):
    return loading.reload_dim_store(spark, base)


def run_warehouse_models(spark, base):
    return wh.run_warehouse_models(spark, base)


def gated_warehouse_build(spark, base):
    return wh.gated_warehouse_build(spark, base)


def run_declared_data_tests(spark, base):
    return wh.run_declared_data_tests(spark, base)


def validate_marts_report(spark, base):
    return wh.validate_marts_report(spark, base)


# sales stream ---------------------------------------------------------------------
