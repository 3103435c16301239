"""The warehouse model graph over one set of raw tables.

``Warehouse`` names every staging, enriched and mart model as a lazily built
DataFrame, so a job that needs several of them composes one plan and shares
the common subplans (Spark reuses identical exchanges within a query).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators import enrich, marts, staging
from shelfscope.sources.tables import Tables


class Warehouse:
    def __init__(self, tables: Tables):
        self.t = tables

    # staging -------------------------------------------------------------
    @cached_property
    def fiscal_calendar(self) -> DataFrame:
        return staging.fiscal_calendar(self.t.dim_calendar)

    # enriched facts ------------------------------------------------------
    @cached_property
    def sales_enriched(self) -> DataFrame:
        t = self.t
        return enrich.sales_enriched(t.fact_sales, t.dim_calendar, t.dim_store, t.dim_product,
                                     t.dim_promotion)

    @cached_property
    def int_sales_enriched(self) -> DataFrame:
        return self.sales_enriched.select(*enrich.INT_SALES_COLUMNS)

    @cached_property
    def returns_enriched(self) -> DataFrame:
        t = self.t
        return enrich.returns_enriched(t.fact_return, t.fact_sales, t.dim_calendar,
                                       t.dim_store, t.dim_product)

    @cached_property
    def returns_by_period(self) -> DataFrame:
        t = self.t
        return enrich.returns_by_period(t.fact_return, t.dim_calendar, t.dim_store,
                                        t.dim_product)

    @cached_property
    def int_returns_enriched(self) -> DataFrame:
        return self.returns_enriched.select(*enrich.INT_RETURNS_COLUMNS)

    @cached_property
    def int_shrink_enriched(self) -> DataFrame:
        t = self.t
        return enrich.int_shrink_enriched(t.fact_shrink_event, t.dim_calendar, t.dim_store,
                                          t.dim_product)

    @cached_property
    def int_inventory_enriched(self) -> DataFrame:
        t = self.t
        return enrich.int_inventory_enriched(t.fact_inventory_snapshot, t.dim_calendar,
                                             t.dim_store, t.dim_product)

    @cached_property
    def fulfillment_enriched(self) -> DataFrame:
        t = self.t
        return enrich.fulfillment_enriched(t.fact_shipment, t.fact_purchase_order,
                                           t.dim_supplier, t.dim_product)

    @cached_property
    def int_fulfillment_enriched(self) -> DataFrame:
        return self.fulfillment_enriched.select(*enrich.INT_FULFILLMENT_COLUMNS)

    @cached_property
    def delivered_fulfillment(self) -> DataFrame:
        return enrich.dated_by_delivery(self.fulfillment_enriched, self.t.dim_calendar)

    # marts ---------------------------------------------------------------
    @cached_property
    def mart_store_category_profitability(self) -> DataFrame:
        return marts.mart_store_category_profitability(
            self.sales_enriched, self.returns_by_period, self.int_shrink_enriched)

    @cached_property
    def mart_executive_summary(self) -> DataFrame:
        return marts.mart_executive_summary(
            self.sales_enriched, self.returns_by_period, self.int_shrink_enriched,
            self.int_inventory_enriched, self.delivered_fulfillment)

    @cached_property
    def mart_return_shrink_leakage(self) -> DataFrame:
        return marts.mart_return_shrink_leakage(
            self.sales_enriched, self.returns_by_period, self.int_shrink_enriched)

    @cached_property
    def mart_inventory_health(self) -> DataFrame:
        return marts.mart_inventory_health(self.int_inventory_enriched)

    @cached_property
    def mart_fulfillment_reliability(self) -> DataFrame:
        return marts.mart_fulfillment_reliability(self.delivered_fulfillment)

    @cached_property
    def mart_supplier_performance(self) -> DataFrame:
        return marts.mart_supplier_performance(self.delivered_fulfillment)

    MART_NAMES = ("mart_store_category_profitability", "mart_executive_summary",
                  "mart_return_shrink_leakage", "mart_inventory_health",
                  "mart_fulfillment_reliability", "mart_supplier_performance")

    def mart(self, name: str) -> DataFrame:
        if name not in self.MART_NAMES:
            raise KeyError(name)
        return getattr(self, name)


# building and checking the whole graph ------------------------------------------

STAGING_MODELS = ("fiscal_calendar", "stg_stores", "stg_products", "stg_suppliers",
                  "stg_promotions", "stg_sales", "stg_returns", "stg_shrink_events",
                  "stg_purchase_orders", "stg_shipments", "stg_inventory_snapshots")
ENRICHED_MODELS = ("int_sales_enriched", "int_returns_enriched", "int_shrink_enriched",
                   "int_inventory_enriched", "int_fulfillment_enriched")


def staging_models(t: Tables) -> dict[str, DataFrame]:
    return {
        "fiscal_calendar": staging.fiscal_calendar(t.dim_calendar),
        "stg_stores": staging.stg_stores(t.dim_store),
        "stg_products": staging.stg_products(t.dim_product),
        "stg_suppliers": staging.stg_suppliers(t.dim_supplier),
        "stg_promotions": staging.stg_promotions(t.dim_promotion),
        "stg_sales": staging.stg_sales(t.fact_sales),
        "stg_returns": staging.stg_returns(t.fact_return),
        "stg_shrink_events": staging.stg_shrink_events(t.fact_shrink_event),
        "stg_purchase_orders": staging.stg_purchase_orders(t.fact_purchase_order),
        "stg_shipments": staging.stg_shipments(t.fact_shipment),
        "stg_inventory_snapshots": staging.stg_inventory_snapshots(t.fact_inventory_snapshot),
    }


def build_models(spark, base: str) -> dict[str, DataFrame]:
    """Publish staging as views, then enriched facts, then marts, in dependency order.

    Enriched facts are written first and the marts are computed from the
    written tables, so each layer reads the one before it as stored. Marts are
    partitioned by ``fiscal_year``. Returns every model as stored.
    """
    from shelfscope.sources import sinks
    t = Tables(spark, base)
    w = Warehouse(t)
    out: dict[str, DataFrame] = {}
    for name, df in staging_models(t).items():
        out[name] = sinks.publish_view(df, name)
    for name in ENRICHED_MODELS:
        sinks.replace_table(getattr(w, name), "enriched", name)
        out[name] = sinks.read_back(spark, "enriched", name)
    sales, returns, shrink = (out["int_sales_enriched"], out["int_returns_enriched"],
                              out["int_shrink_enriched"])
    names = enrich.fixed_dim(t.dim_supplier.select("supplier_id", "supplier_name"))
    delivered = enrich.dated_by_delivery(
        out["int_fulfillment_enriched"].join(names, "supplier_id", "left"), t.dim_calendar)
    built = {
        "mart_store_category_profitability": marts.mart_store_category_profitability(
            sales, returns, shrink),
        "mart_executive_summary": marts.mart_executive_summary(
            sales, returns, shrink, out["int_inventory_enriched"], delivered),
        "mart_return_shrink_leakage": marts.mart_return_shrink_leakage(sales, returns, shrink),
        "mart_inventory_health": marts.mart_inventory_health(out["int_inventory_enriched"]),
        "mart_fulfillment_reliability": marts.mart_fulfillment_reliability(delivered),
        "mart_supplier_performance": marts.mart_supplier_performance(delivered),
    }
    for name, df in built.items():
        sinks.replace_table(df, "marts", name, ["fiscal_year"])
        out[name] = sinks.read_back(spark, "marts", name)
    return out


def run_warehouse_models(spark, base: str) -> DataFrame:
    """Build every model and report its row count."""
    models = build_models(spark, base)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("model_name"), "row_count")
             for name, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns that must not be NULL, by model; the first of each is its key where the model has one.
NOT_NULL = {
    "dim_calendar": "date_id calendar_date",
    "dim_store": "store_id region store_format risk_profile fulfillment_enabled",
    "dim_product": "product_id category unit_price unit_cost margin_rate return_risk_level shrink_risk_level",
    "dim_supplier": "supplier_id supplier_region average_lead_time_days reliability_score delay_risk_level",
    "dim_promotion": "promotion_id promotion_type discount_pct start_date end_date",
    "fact_sales": "sales_id transaction_id date_id store_id product_id channel quantity_sold net_sales_revenue gross_margin",
    "fact_return": "return_id sales_id date_id store_id product_id returned_units refund_amount return_condition",
    "fact_shrink_event": "shrink_event_id date_id store_id product_id shrink_reason shrink_units estimated_shrink_value",
    "fact_purchase_order": "po_line_id purchase_order_id supplier_id product_id store_id order_status ordered_units",
    "fact_shipment": "shipment_id purchase_order_id supplier_id product_id store_id shipped_units delivered_units "
                     "delayed_flag delay_days",
    "fact_inventory_snapshot": "inventory_snapshot_id date_id store_id product_id beginning_inventory_units "
                               "ending_inventory_units received_units sold_units returned_units shrink_units "
                               "stockout_flag overstock_flag inventory_value",
    "fiscal_calendar": "date_id calendar_date fiscal_year fiscal_week fiscal_quarter",
    "stg_stores": "store_id region store_format risk_profile",
    "stg_products": "product_id category unit_price unit_cost",
    "stg_suppliers": "supplier_id supplier_region reliability_score delay_risk_level",
    "stg_promotions": "promotion_id discount_band",
    "stg_sales": "sales_id quantity_sold net_sales_revenue",
    "stg_returns": "return_id sales_id returned_units refund_amount return_condition",
    "stg_shrink_events": "shrink_event_id shrink_reason shrink_units estimated_shrink_value",
    "stg_purchase_orders": "po_line_id purchase_order_id order_status ordered_cost",
    "stg_shipments": "shipment_id purchase_order_id delayed_flag delay_days",
    "stg_inventory_snapshots": "inventory_snapshot_id",
    "int_sales_enriched": "sales_id date_id store_id product_id fiscal_year category net_sales_revenue gross_margin",
    "int_returns_enriched": "return_id sales_id date_id store_id product_id fiscal_year refund_amount returned_units",
    "int_shrink_enriched": "shrink_event_id date_id store_id product_id fiscal_year shrink_units estimated_shrink_value "
                           "shrink_reason",
    "int_inventory_enriched": "inventory_snapshot_id date_id store_id product_id fiscal_year ending_inventory_units "
                              "inventory_value stockout_flag overstock_flag",
    "int_fulfillment_enriched": "shipment_id purchase_order_id supplier_id store_id product_id delayed_flag delay_days "
                                "fulfillment_status",
    "mart_executive_summary": "fiscal_year fiscal_quarter total_transactions units_sold net_sales_revenue gross_margin "
                              "gross_margin_rate return_adjusted_revenue shrink_adjusted_margin margin_at_risk",
    "mart_inventory_health": "fiscal_year fiscal_week date_id region store_format category snapshot_count sold_units "
                             "ending_inventory_units avg_inventory_value stockout_rate overstock_rate",
    "mart_return_shrink_leakage": "fiscal_year fiscal_quarter category units_sold net_sales_revenue gross_margin "
                                  "refund_amount shrink_value return_shrink_leakage_value",
    "mart_fulfillment_reliability": "fiscal_year fiscal_quarter fiscal_week supplier_region delay_risk_level "
                                    "supplier_reliability_band category shipment_count delay_rate on_time_delivery_rate "
                                    "avg_delay_days",
    "mart_store_category_profitability": "fiscal_year region store_id store_name store_format category transactions "
                                         "units_sold net_sales_revenue gross_margin gross_margin_rate margin_at_risk",
    "mart_supplier_performance": "fiscal_year fiscal_quarter supplier_id supplier_name supplier_region delay_risk_level "
                                 "category shipment_count delay_rate short_shipment_rate "
                                 "supplier_performance_status",
}
LEVELS = ("Low", "Medium", "High")
YEARS, QUARTERS = (2023, 2024, 2025), (1, 2, 3, 4)
MODEL_VALUES = {
    "fiscal_calendar": {"fiscal_year": YEARS, "fiscal_quarter": QUARTERS},
    "stg_stores": {"risk_profile": LEVELS},
    "stg_suppliers": {"delay_risk_level": LEVELS},
    "stg_purchase_orders": {"order_status": ("Delivered", "Cancelled", "Open")},
    "int_inventory_enriched": {"inventory_health_status": ("Stockout Risk", "Overstock Risk", "Healthy")},
    "int_fulfillment_enriched": {"fulfillment_status": ("Delayed", "Short Shipped", "On Time / Complete")},
    "mart_executive_summary": {"fiscal_year": YEARS, "fiscal_quarter": QUARTERS},
    "mart_inventory_health": {"fiscal_year": YEARS},
    "mart_return_shrink_leakage": {"fiscal_year": YEARS, "fiscal_quarter": QUARTERS},
    "mart_fulfillment_reliability": {"fiscal_year": YEARS, "fiscal_quarter": QUARTERS, "delay_risk_level": LEVELS},
    "mart_store_category_profitability": {"fiscal_year": YEARS},
    "mart_supplier_performance": {"fiscal_year": YEARS, "fiscal_quarter": QUARTERS, "delay_risk_level": LEVELS,
                                  "supplier_performance_status": ("High Delay Concern", "Moderate Delay Concern", "Reliable")},
}


def declared_tests() -> list[tuple[str, str, str, str, object]]:
    """All declared data tests as (layer, model, test, column, argument)."""
    from shelfscope.operators.quality import ACCEPTED_VALUES, CATEGORIES, RELATIONSHIPS
    layers = {"dim": "source", "fact": "source", "stg": "staging", "fiscal": "staging", "int": "enriched", "mart": "mart"}
    tests = []
    for table, column, values in ACCEPTED_VALUES:
        tests.append(("source", table, "accepted_values", column, tuple(values)))
    for child, column, parent, key in RELATIONSHIPS:
        tests.append(("source", child, "relationships", column, (parent, key)))
    for model, columns in NOT_NULL.items():
        layer = layers[model.split("_")[0]]
        columns = columns.split()
        tests += [(layer, model, "not_null", c, None) for c in columns]
        if layer != "mart":
            tests.append((layer, model, "unique", columns[0], None))
        values = dict(MODEL_VALUES.get(model, {}))
        if model in ("stg_products", "mart_return_shrink_leakage"):
            values["category"] = tuple(CATEGORIES)
        tests += [(layer, model, "accepted_values", c, v) for c, v in values.items()]
    return tests


def run_declared_data_tests(spark, base: str) -> DataFrame:
    """Build every model once and run all declared tests; one row per test with its failing-row count.

    Each model is read once for all its NULL and value tests.
    """
    from shelfscope.operators.quality import orphans
    t = Tables(spark, base)
    models = build_models(spark, base)
    frame = lambda layer, name: t[name] if layer == "source" else models[name]
    parts, by_model = [], {}

    def row(layer, name, test, column):
        return [F.lit(x).alias(n) for n, x in (("layer", layer), ("model", name), ("test", test), ("column_name", column))]

    for layer, name, test, column, arg in declared_tests():
        df, c = frame(layer, name), F.col(column)
        if test == "unique":
            bad = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        elif test == "relationships":
            bad = orphans(df.select(column), column, t[arg[0]], arg[1])
        else:
            failing = c.isNull() if test == "not_null" else c.isNotNull() & ~c.isin(list(arg))
            by_model.setdefault((layer, name), []).append(
                F.struct(*row(layer, name, test, column), F.count_if(failing).alias("failures")))
            continue
        parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(*row(layer, name, test, column), "failures"))
    for (layer, name), counts in by_model.items():
        parts.append(frame(layer, name).agg(F.array(*counts).alias("tests")).select(F.inline("tests")))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


# What each model beyond staging is computed from.
MODEL_TABLES = {
    "int_sales_enriched": "fact_sales dim_calendar dim_store dim_product dim_promotion",
    "int_returns_enriched": "fact_return fact_sales dim_calendar dim_store dim_product",
    "int_shrink_enriched": "fact_shrink_event dim_calendar dim_store dim_product",
    "int_inventory_enriched": "fact_inventory_snapshot dim_calendar dim_store dim_product",
    "int_fulfillment_enriched": "fact_shipment fact_purchase_order dim_supplier dim_product",
    "mart_store_category_profitability": "fact_sales fact_return fact_shrink_event dim_calendar dim_store dim_product",
    "mart_executive_summary": "fact_sales fact_return fact_shrink_event fact_inventory_snapshot fact_shipment "
                              "fact_purchase_order dim_calendar dim_store dim_product dim_supplier",
    "mart_return_shrink_leakage": "fact_sales fact_return fact_shrink_event dim_calendar dim_store dim_product",
    "mart_inventory_health": "fact_inventory_snapshot dim_calendar dim_store dim_product",
    "mart_fulfillment_reliability": "fact_shipment fact_purchase_order dim_supplier dim_product dim_calendar",
    "mart_supplier_performance": "fact_shipment fact_purchase_order dim_supplier dim_product dim_calendar",
}
STAGED_TABLES = {
    "fiscal_calendar": "dim_calendar", "stg_stores": "dim_store", "stg_products": "dim_product",
    "stg_suppliers": "dim_supplier", "stg_promotions": "dim_promotion", "stg_sales": "fact_sales",
    "stg_returns": "fact_return", "stg_shrink_events": "fact_shrink_event", "stg_purchase_orders": "fact_purchase_order",
    "stg_shipments": "fact_shipment", "stg_inventory_snapshots": "fact_inventory_snapshot",
}
# Foreign keys without which a fact can't be used, besides every table's own key.
NEEDED_KEYS = {
    "fact_sales": ("date_id", "store_id", "product_id"), "fact_inventory_snapshot": ("date_id", "store_id", "product_id"),
    "fact_return": ("sales_id",), "fact_purchase_order": ("purchase_order_id",), "fact_shipment": ("purchase_order_id",),
}


class DataTestsFailed(RuntimeError):
    """Raw tables broke their declared tests; the failing keys are stored."""


def source_violations(t: Tables) -> DataFrame:
    """Repeated keys, and how many rows lack a needed one, per raw table."""
    from shelfscope.operators.quality import check_unique_keys
    from shelfscope.sources.tables import PRIMARY_KEYS, RAW_TABLES
    parts = [check_unique_keys(t)]
    for table in RAW_TABLES:
        columns = (PRIMARY_KEYS[table], *NEEDED_KEYS.get(table, ()))
        missing = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("key_column"),
                                     F.lit(None).cast("string").alias("key_value"),
                                     F.count_if(F.col(c).isNull()).alias("occurrences")) for c in columns])
        parts.append(t[table].agg(missing.alias("m")).select(F.inline("m")).where("occurrences > 0"))
    return reduce(DataFrame.unionByName, parts)


def gated_warehouse_build(spark, base: str, strict: bool = False) -> DataFrame:
    """Build the models whose raw tables pass their tests; the others keep what they had.

    Failing keys go to the quarantine table ``source_tests``. With ``strict``,
    any of them ends the run before a model is built.
    """
    from shelfscope.sources import sinks
    t = Tables(spark, base)
    stored = sinks.quarantine(source_violations(t), "source_tests")
    failed = {r.table_name for r in stored.select("table_name").distinct().collect()}
    if failed and strict:
        raise DataTestsFailed(f"{', '.join(sorted(failed))}: see the quarantine table source_tests")
    w, staged, parts = Warehouse(t), staging_models(t), []
    for name, needed in {**STAGED_TABLES, **MODEL_TABLES}.items():
        bad = sorted(failed & set(needed.split()))
        columns = [F.lit(name).alias("model_name"), F.lit("held" if bad else "built").alias("status"),
                   F.array(*map(F.lit, bad)).cast("array<string>").alias("failed_tables")]
        if bad:
            parts.append(spark.range(1).select(*columns, F.lit(None).cast("bigint").alias("row_count")))
            continue
        if name in staged:
            model = sinks.publish_view(staged[name], name)
        else:
            layer, by = ("marts", ["fiscal_year"]) if name.startswith("mart_") else ("enriched", None)
            sinks.replace_table(getattr(w, name), layer, name, by)
            model = sinks.read_back(spark, layer, name)
        parts.append(model.agg(F.count(F.lit(1)).alias("row_count")).select(*columns, "row_count"))
    return reduce(DataFrame.unionByName, parts)


def validate_marts_report(spark, base: str) -> DataFrame:
    """The mart validation report as long rows: section, item, metric, value.

    Sections: row counts, mart-to-enriched reconciliation, rate bounds and the
    annual, category-leakage, supplier-risk and inventory-risk trend tables.
    """
    from shelfscope.operators import quality, reports
    t = Tables(spark, base)
    w = Warehouse(t)
    marts_by_name = {m: w.mart(m) for m in Warehouse.MART_NAMES}

    def long(df: DataFrame, section: str, item_cols: list[str]) -> DataFrame:
        item = F.concat_ws(" / ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                                    for c in item_cols])
        metrics = [c for c in df.columns if c not in item_cols]
        cast = df.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in metrics])
        return cast.unpivot("item", metrics, "metric", "value") \
                   .select(F.lit(section).alias("section"), "item", "metric", "value")

    sections = [
        long(quality.table_row_counts(t, marts_by_name), "row_counts", ["table_name"]),
        long(quality.reconcile_marts(w.mart_store_category_profitability, w.sales_enriched,
                                     w.returns_by_period, w.int_shrink_enriched),
             "reconciliation", ["measure"]),
        long(quality.check_rate_bounds(marts_by_name), "rate_bounds", ["mart_name", "rate_name"]),
        long(reports.annual_trend(w.mart_executive_summary), "annual_trend", ["fiscal_year"]),
        long(reports.category_leakage_ranking(w.mart_return_shrink_leakage),
             "category_leakage", ["fiscal_year", "category"]),
        long(reports.supplier_risk_summary(w.mart_supplier_performance), "supplier_risk",
             ["delay_risk_level"]),
        long(reports.inventory_risk_summary(w.mart_inventory_health), "inventory_risk",
             ["fiscal_year", "category"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
