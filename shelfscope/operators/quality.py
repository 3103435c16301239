"""Data checks: key uniqueness, accepted values, relationships, NULLs, bounds,
per-row integrity and reconciliations.

Checks return DataFrames of violations or counts so they can be stored,
compared between runs, or turned into a failing run with :func:`require_empty`.
Per-row integrity checks emit one row per failing record and check name,
built in one pass over the fact after the joins they need.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small, estimated_bytes, ratio
from shelfscope.sources.tables import PRIMARY_KEYS, RAW_TABLES

# Declared value lists.
CHANNELS = ("Store", "Online", "Drive Up", "Same-Day Delivery")
CATEGORIES = ("Apparel & Accessories", "Beauty", "Household Essentials", "Food & Beverage",
              "Home Furnishings & Decor", "Hardlines")
RISK_LEVELS = ("Low", "Medium", "High")
ORDER_STATUSES = ("Delivered", "Cancelled", "Open")

ACCEPTED_VALUES = (
    ("fact_sales", "channel", CHANNELS),
    ("fact_return", "channel", CHANNELS),
    ("dim_product", "category", CATEGORIES),
    ("dim_promotion", "category", CATEGORIES + ("All Categories",)),
    ("dim_promotion", "channel", CHANNELS + ("All Channels",)),
    ("dim_store", "risk_profile", RISK_LEVELS),
    ("dim_product", "return_risk_level", RISK_LEVELS),
    ("dim_product", "shrink_risk_level", RISK_LEVELS),
    ("dim_supplier", "delay_risk_level", RISK_LEVELS),
    ("fact_purchase_order", "order_status", ORDER_STATUSES),
)

# (child table, child column, parent table, parent column)
RELATIONSHIPS = tuple(
    [(f, "store_id", "dim_store", "store_id") for f in
     ("fact_sales", "fact_return", "fact_shrink_event", "fact_purchase_order", "fact_shipment",
      "fact_inventory_snapshot")]
    + [(f, "product_id", "dim_product", "product_id") for f in
       ("fact_sales", "fact_return", "fact_shrink_event", "fact_purchase_order", "fact_shipment",
        "fact_inventory_snapshot")]
    + [(f, "date_id", "dim_calendar", "date_id") for f in
       ("fact_sales", "fact_return", "fact_shrink_event", "fact_inventory_snapshot")]
    + [(f, "supplier_id", "dim_supplier", "supplier_id") for f in
       ("fact_purchase_order", "fact_shipment")]
    + [("fact_sales", "promotion_id", "dim_promotion", "promotion_id"),
       ("fact_return", "sales_id", "fact_sales", "sales_id"),
       ("fact_shipment", "purchase_order_id", "fact_purchase_order", "purchase_order_id")])


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail with the list of missing columns; otherwise pass ``df`` through."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")
    return df


def require_empty(df: DataFrame, what: str) -> DataFrame:
    """Fail the run when a check returns any row; otherwise pass ``df`` through."""
    bad = df.limit(5).collect()
    if bad:
        raise AssertionError(f"{what} failed: {bad}")
    return df


# key, value and reference checks -------------------------------------------

def check_unique(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL key values that occur more than once."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1)
              .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                      F.col(key).cast("string").alias("key_value"),
                      F.col("n").alias("occurrences")))


# Estimated bytes of stored key columns that one task counts, so that its table of keys stays small.
KEY_BYTES_PER_TASK = 4 * 1024 * 1024
# Tables that don't come from files have no known size; their estimate is far above this.
UNKNOWN_BYTES = 1 << 50


def check_unique_keys(tables) -> DataFrame:
    """Non-NULL key values that occur more than once, over all raw tables.

    Almost every key is new, so counting before the shuffle would only hold all
    keys of a file in memory. Keys are dealt out first, to more tasks the more
    keys there are.
    """
    keys = _union(tables[t].filter(F.col(PRIMARY_KEYS[t]).isNotNull())
                  .select(F.lit(t).alias("table_name"), F.lit(PRIMARY_KEYS[t]).alias("key_column"),
                          F.col(PRIMARY_KEYS[t]).cast("string").alias("key_value")) for t in RAW_TABLES)
    sizes = [estimated_bytes(tables[t].select(PRIMARY_KEYS[t])) for t in RAW_TABLES]
    stored = sum(size for size in sizes if size < UNKNOWN_BYTES)
    tasks = max(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), stored // KEY_BYTES_PER_TASK)
    return (keys.repartition(tasks, "table_name", "key_value").groupBy("table_name", "key_column", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1"))


def check_accepted_values(tables, rules=ACCEPTED_VALUES) -> DataFrame:
    """Per table and column, each non-NULL value outside its list and how often it occurs."""
    parts = []
    for table, column, values in rules:
        df = tables[table]
        parts.append(df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
                       .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
                       .select(F.lit(table).alias("table_name"),
                               F.lit(column).alias("column_name"),
                               F.col(column).cast("string").alias("value"), "occurrences"))
    return _union(parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row (an anti join)."""
    keys = parent.select(F.col(key).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_relationships(tables, relationships=RELATIONSHIPS) -> DataFrame:
    """One row per relationship: orphan rows and distinct orphan values (zeros included)."""
    parts = []
    for child, column, parent, key in relationships:
        bad = orphans(tables[child].select(column), column, tables[parent], key)
        parts.append(bad.agg(F.count(F.lit(1)).alias("orphan_rows"),
                             F.count_distinct(column).alias("orphan_values"))
                        .select(F.lit(child).alias("child_table"),
                                F.lit(column).alias("child_column"),
                                "orphan_rows", "orphan_values"))
    return _union(parts)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """NULL count per column of one table, from a single aggregate."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"'{table}' as table_name",
                          f"stack({len(cols)}, {stack}) as (column_name, null_count)",
                          "_rows as row_count") \
              .select("table_name", "column_name", "row_count", "null_count")


def check_not_null(tables, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    return _union(null_counts(tables[t], t) for t in names)


# Rates that must lie in [0, 1] per mart; sell-through only has a lower bound.
RATE_BOUNDS = (
    ("mart_executive_summary", ("gross_margin_rate", "unit_return_rate", "stockout_snapshot_rate",
                                "overstock_snapshot_rate", "fulfillment_delay_rate"), ()),
    ("mart_inventory_health", ("stockout_rate", "overstock_rate"), ("sell_through_rate",)),
    ("mart_fulfillment_reliability", ("delay_rate", "on_time_delivery_rate",
                                      "short_shipment_rate"), ()),
    ("mart_supplier_performance", ("delay_rate", "short_shipment_rate"), ()),
)


def check_rate_bounds(marts: dict[str, DataFrame], bounds=RATE_BOUNDS) -> DataFrame:
    parts = []
    for mart, unit_rates, lower_only in bounds:
        rates = list(unit_rates) + list(lower_only)
        conds = [(F.col(r) < 0) | (F.col(r) > 1) for r in unit_rates] + \
                [F.col(r) < 0 for r in lower_only]
        agg = marts[mart].agg(*[F.count_if(c).alias(f"_r{i}") for i, c in enumerate(conds)])
        stack = ", ".join(f"'{r}', _r{i}" for i, r in enumerate(rates))
        parts.append(agg.selectExpr(f"'{mart}' as mart_name",
                                    f"stack({len(rates)}, {stack}) as (rate_name, invalid_rows)"))
    return _union(parts)


# per-row integrity ---------------------------------------------------------

def failing_checks(df: DataFrame, id_column: str, checks: Sequence[tuple[str, F.Column]]) -> DataFrame:
    """One row per record and check whose condition is true (NULL never fails)."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in checks])
    return (df.select(id_column, F.explode(F.array_compact(names)).alias("check")))


def return_integrity(returns: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Returns with no sale, more units than the sale, or a refund at or below zero."""
    sale = current_lines.select(F.col("sales_id").alias("_sid"),
                                F.col("quantity_sold").alias("_qty"))
    rows = returns.join(sale, returns.sales_id == sale._sid, "left")
    return failing_checks(rows, "return_id", [
        ("no_matching_sale", F.col("_sid").isNull()),
        ("returned_more_than_sold", F.col("returned_units") > F.col("_qty")),
        ("non_positive_refund", F.col("refund_amount") <= 0),
    ])


def _with_found(df: DataFrame, column: str, parent: DataFrame, key: str, flag: str,
                broadcast: bool = False) -> DataFrame:
    keys = parent.select(F.col(key).alias(f"_{flag}")).distinct() \
                 .withColumn(flag, F.lit(True))
    if broadcast:
        keys = broadcast_if_small(keys)
    return df.join(keys, df[column] == keys[f"_{flag}"], "left").drop(f"_{flag}")


def shrink_integrity(shrink: DataFrame, current_lines: DataFrame, products: DataFrame,
                     stores: DataFrame, calendar: DataFrame) -> DataFrame:
    activity = (current_lines.select("date_id", "store_id", "product_id").distinct()
                .withColumn("_active", F.lit(True)))
    rows = _with_found(shrink, "product_id", products, "product_id", "_product")
    rows = _with_found(rows, "store_id", stores, "store_id", "_store")
    rows = _with_found(rows, "date_id", calendar, "date_id", "_date", broadcast=True)
    rows = rows.join(activity, ["date_id", "store_id", "product_id"], "left")
    return failing_checks(rows, "shrink_event_id", [
        ("no_matching_product", F.col("_product").isNull()),
        ("no_matching_store", F.col("_store").isNull()),
        ("no_matching_date", F.col("_date").isNull()),
        ("no_sales_activity", F.col("_active").isNull()),
        ("non_positive_units", F.col("shrink_units") <= 0),
        ("non_positive_value", F.col("estimated_shrink_value") <= 0),
    ])


def purchase_order_integrity(pos: DataFrame, suppliers: DataFrame, products: DataFrame,
                             stores: DataFrame) -> DataFrame:
    rows = _with_found(pos, "supplier_id", suppliers, "supplier_id", "_supplier", broadcast=True)
    rows = _with_found(rows, "product_id", products, "product_id", "_product")
    rows = _with_found(rows, "store_id", stores, "store_id", "_store")
    return failing_checks(rows, "po_line_id", [
        ("no_matching_supplier", F.col("_supplier").isNull()),
        ("no_matching_product", F.col("_product").isNull()),
        ("no_matching_store", F.col("_store").isNull()),
        ("non_positive_units", F.col("ordered_units") <= 0),
        ("non_positive_cost", F.col("unit_cost") <= 0),
        ("expected_before_order", F.col("expected_delivery_date") < F.col("order_date")),
    ])


def shipment_integrity(shipments: DataFrame, pos: DataFrame) -> DataFrame:
    """Shipment checks against their order lines, pre-aggregated per order so nothing fans out."""
    orders = pos.groupBy(F.col("purchase_order_id").alias("_po")).agg(
        F.bool_or(F.col("order_status").isNotNull() & (F.col("order_status") != "Delivered"))
        .alias("_undelivered"),
        F.max("order_date").alias("_latest_order"))
    rows = shipments.join(orders, shipments.purchase_order_id == orders._po, "left")
    return failing_checks(rows, "shipment_id", [
        ("no_matching_order", F.col("_po").isNull()),
        ("order_not_delivered", F.col("_undelivered")),
        ("non_positive_shipped", F.col("shipped_units") <= 0),
        ("non_positive_delivered", F.col("delivered_units") <= 0),
        ("delivered_exceeds_shipped", F.col("delivered_units") > F.col("shipped_units")),
        ("shipped_before_order", F.col("shipped_date") < F.col("_latest_order")),
        ("delivered_before_shipped", F.col("delivered_date") < F.col("shipped_date")),
        ("negative_delay", F.col("delay_days") < 0),
        ("flag_without_days", F.col("delayed_flag") & (F.col("delay_days") <= 0)),
        ("days_without_flag", ~F.col("delayed_flag") & (F.col("delay_days") > 0)),
    ])


INVENTORY_MEASURES = ("beginning_inventory_units", "ending_inventory_units", "received_units",
                      "sold_units", "returned_units", "shrink_units", "inventory_value")


def inventory_integrity(inventory: DataFrame, stores: DataFrame, products: DataFrame,
                        calendar: DataFrame) -> DataFrame:
    rows = _with_found(inventory, "store_id", stores, "store_id", "_store")
    rows = _with_found(rows, "product_id", products, "product_id", "_product")
    rows = _with_found(rows, "date_id", calendar, "date_id", "_date", broadcast=True)
    return failing_checks(rows, "inventory_snapshot_id", [
        ("no_matching_store", F.col("_store").isNull()),
        ("no_matching_product", F.col("_product").isNull()),
        ("no_matching_date", F.col("_date").isNull()),
    ] + [(f"negative_{c}", F.col(c) < 0) for c in INVENTORY_MEASURES])


# reconciliations -------------------------------------------------------------

def _totals(df: DataFrame, side: str, **sums: F.Column) -> DataFrame:
    """One-row totals of a frame, as long rows (measure, side, total)."""
    agg = df.agg(*[c.alias(k) for k, c in sums.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in sums)
    return agg.selectExpr(f"stack({len(sums)}, {stack}) as (measure, total)") \
              .withColumn("side", F.lit(side))


def _side_by_side(parts: list[DataFrame], left: str, right: str, order: list[str]) -> DataFrame:
    """Pivot (measure, side, total) rows into one row per measure with both totals."""
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    agg = rows.groupBy("measure").agg(
        F.max(F.when(F.col("side") == "a", F.col("total"))).alias(left),
        F.max(F.when(F.col("side") == "b", F.col("total"))).alias(right))
    rank = F.lit(len(order))
    for i, m in enumerate(order):
        rank = F.when(F.col("measure") == m, i).otherwise(rank)
    return agg.orderBy(rank)


def reconcile_inventory(inventory: DataFrame, current_lines: DataFrame, returns: DataFrame,
                        shrink: DataFrame, shipments: DataFrame, end_date) -> DataFrame:
    """Ledger totals against the movement facts; one row per measure."""
    z = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    parts = [
        _totals(current_lines, "a", sold=z("quantity_sold")),
        _totals(returns, "a", returned=z("returned_units")),
        _totals(shrink, "a", shrink=z("shrink_units")),
        _totals(shipments.filter(F.col("delivered_date") <= F.lit(end_date)), "a",
                received=z("delivered_units")),
        _totals(inventory, "b", sold=z("sold_units"), returned=z("returned_units"),
                shrink=z("shrink_units"), received=z("received_units")),
    ]
    out = _side_by_side(parts, "fact_total", "inventory_total",
                        ["sold", "returned", "shrink", "received"])
    return out.select("measure", "fact_total", "inventory_total",
                      (F.col("inventory_total") - F.col("fact_total")).alias("difference"))


def reconcile_marts(profitability: DataFrame, sales_enriched: DataFrame,
                    returns_enriched: DataFrame, shrink_enriched: DataFrame) -> DataFrame:
    """Mart totals against enriched-fact totals for sales, returns and shrink."""
    dec = "decimal(32,2)"
    s = lambda c: F.sum(c).cast(dec)
    parts = [
        _totals(profitability, "a", net_sales_revenue=s("net_sales_revenue"),
                refund_amount=s("refund_amount"), shrink_value=s("shrink_value")),
        _totals(sales_enriched, "b", net_sales_revenue=s("net_sales_revenue")),
        _totals(returns_enriched, "b", refund_amount=s("refund_amount")),
        _totals(shrink_enriched, "b", shrink_value=s("estimated_shrink_value")),
    ]
    out = _side_by_side(parts, "mart_total", "enriched_total",
                        ["net_sales_revenue", "refund_amount", "shrink_value"])
    return out.select("measure", "mart_total", "enriched_total",
                      (F.col("mart_total") - F.col("enriched_total")).alias("difference"))


def table_row_counts(tables, marts: dict[str, DataFrame],
                     names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Row counts of the raw tables (as read) and of the marts, sorted by name."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in names]
    parts += [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(m).alias("table_name"), "row_count") for m, df in marts.items()]
    return _union(parts).orderBy("table_name")
