"""Loading jobs: read raw inputs with their declared schemas and replace the raw tables.

Inputs are read with the declared schema and fail on a missing file or a
value that does not fit its type (CSV values must be written as their type's
values are; Parquet rejects a type it cannot read as declared). Each raw table is replaced whole; a table
without a ``created_at`` column gets one load time shared by every row of the
run, so a rerun leaves the same rows. Nothing is cleaned or deduplicated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType, StringType, StructType

from shelfscope.functions.columns import ratio, true_count
from shelfscope.operators import quality, reports
from shelfscope.operators.current import current_sales_lines
from shelfscope.sources import sinks, versions
from shelfscope.sources.tables import DIMENSIONS, RAW_SCHEMAS, read_table

RAW = "raw"


def read_raw_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """A CSV with a header line, by column name whatever the order, with the table's own types.

    ``created_at`` may be left out; any other missing column, an unknown one or
    a value that doesn't fit its type is an error. An empty field is NULL, a
    quoted empty one is empty text.
    """
    schema = StructType.fromDDL(RAW_SCHEMAS[table])
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("nullValue", None).option("emptyValue", "").option("enforceSchema", False))
    names = reader.csv(path).columns
    wanted = [f for f in schema.fields if f.name != "created_at" or f.name in names]
    if sorted(names) != sorted(f.name for f in wanted):
        raise ValueError(f"{path}: its columns are {', '.join(sorted(names))}; {table} has {', '.join(sorted(schema.names))}")
    text = reader.schema(", ".join(f"`{n}` string" for n in names)).option("mode", "FAILFAST").csv(path)
    return text.select(*[_fitting(f.name, f.dataType, table) for f in wanted])


def _fitting(name: str, kind: DataType, table: str) -> F.Column:
    """The value of a text column in its own type; one that would be rounded, cut or misread is an error."""
    value = F.col(name)
    if isinstance(kind, StringType):
        return value
    if isinstance(kind, DecimalType):
        form = rf"[+-]?\d+(\.\d{{0,{kind.scale}}}0*)?"
    elif isinstance(kind, IntegralType):
        form = r"[+-]?\d+"
    elif isinstance(kind, BooleanType):
        form = "(?i:true|false)"
    else:
        form = r"\d{4}-\d\d-\d\d" + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?" * (not isinstance(kind, DateType))
    typed = value.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"malformed value in {table}.{name}, which is {kind.simpleString()}: "), value))
    return F.when(value.isNull() | (value.rlike(f"^{form}$") & typed.isNotNull()), typed).otherwise(wrong).alias(name)


def load_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replace all raw tables from ``<folder>/<table>.csv`` and profile every column of what arrived.

    The new tables become current together, once all are written. So a load that
    fails, be it by a bad value or while writing, leaves every raw table as it was.
    """
    frames = {t: read_raw_csv(spark, t, f"{folder.rstrip('/')}/{t}.csv") for t in RAW_SCHEMAS}
    at, parts = load_time(), []
    versions.switch(spark, RAW, {table: sinks.write_version(_stamped(df, at), RAW, table) for table, df in frames.items()})
    for table, df in frames.items():
        stored = sinks.read_back(spark, RAW, table)
        found = []
        for f in stored.select(*df.columns).schema.fields:
            low, high = (_as_text(g(f.name), f.dataType.simpleString()) for g in (F.min, F.max))
            found.append(F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                                  F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(f.name).isNull()).alias("null_count"),
                                  low.alias("min_value"), high.alias("max_value")))
        parts.append(stored.agg(F.array(*found).alias("c")).select(F.inline("c")))
    return reduce(DataFrame.unionByName, parts)


def _as_text(value: F.Column, kind: str) -> F.Column:
    if kind.startswith("timestamp"):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def read_raw(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return read_raw_csv(spark, table, f"{base.rstrip('/')}/{table}.csv")
    df = read_table(spark, base, table)
    df.schema  # resolves the path now: a missing input fails here
    return df


def load_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stamped(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    return df if "created_at" in df.columns else sinks.stamp_load_time(df, loaded_at)


def refresh_table(df: DataFrame, table: str, loaded_at: dt.datetime) -> DataFrame:
    """Replace a raw table with ``df``; returns the stored table."""
    sinks.replace_table(_stamped(df, loaded_at), RAW, table)
    return sinks.read_back(df.sparkSession, RAW, table)


def _counts(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in frames.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def load_dimensions(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Replace the five dimension tables and report rows loaded per table."""
    at = load_time()
    stored = {t: refresh_table(read_raw(spark, base, t, fmt), t, at) for t in DIMENSIONS}
    return _counts(stored)


def reload_dim_store(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Replace the store table alone and report stores per risk profile as stored."""
    stored = refresh_table(read_raw(spark, base, "dim_store", fmt), "dim_store", load_time())
    return (stored.groupBy("risk_profile").agg(F.count(F.lit(1)).alias("store_count"))
                  .orderBy(F.col("store_count").desc(), F.col("risk_profile").asc_nulls_last()))


def load_fact_sales(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Replace the raw sales table; write its NULL profile and channel breakdown; return the summary."""
    sales = refresh_table(read_raw(spark, base, "fact_sales", fmt), "fact_sales", load_time())
    sinks.replace_table(quality.null_counts(sales, "fact_sales"), "load_reports",
                        "fact_sales_nulls")
    sinks.replace_table(reports.sales_by_channel(sales), "load_reports", "fact_sales_by_channel")
    return sales.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sales_id").alias("distinct_sales_ids"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        F.min("date_id").alias("min_date_id"), F.max("date_id").alias("max_date_id"),
        F.sum("quantity_sold").cast("bigint").alias("total_units"),
        F.sum("net_sales_revenue").alias("total_net_revenue"),
        F.count_if(F.col("store_id").isNull()).alias("null_store_ids"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_ids"),
        F.count_if(F.col("channel").isNull()).alias("null_channels"))


def load_fact_returns(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Replace the raw returns table; write its breakdowns; return the summary with integrity counts."""
    returns = refresh_table(read_raw(spark, base, "fact_return", fmt), "fact_return", load_time())
    sales = read_raw(spark, base, "fact_sales", fmt)
    products = read_raw(spark, base, "dim_product", fmt)
    sinks.replace_table(reports.returns_breakdown(returns, products), "load_reports",
                        "fact_return_breakdown")
    sale = current_sales_lines(sales).select(F.col("sales_id").alias("_sid"),
                                             F.col("quantity_sold").alias("_qty"))
    rows = returns.join(sale, returns.sales_id == sale._sid, "left")
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("return_id").alias("distinct_return_ids"),
        F.sum("returned_units").cast("bigint").alias("total_returned_units"),
        F.sum("refund_amount").alias("total_refund"),
        F.count_if(F.col("_sid").isNull()).alias("orphan_returns"),
        true_count(F.col("returned_units") > F.col("_qty")).alias("over_returned"),
        true_count(F.col("refund_amount") <= 0).alias("non_positive_refunds"))


def load_fact_shrink_events(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Replace the raw shrink table; write integrity checks and breakdowns; return the summary."""
    shrink = refresh_table(read_raw(spark, base, "fact_shrink_event", fmt), "fact_shrink_event",
                           load_time())
    products = read_raw(spark, base, "dim_product", fmt)
    stores = read_raw(spark, base, "dim_store", fmt)
    sales = read_raw(spark, base, "fact_sales", fmt)
    calendar = read_raw(spark, base, "dim_calendar", fmt)
    sinks.replace_table(quality.shrink_integrity(shrink, current_sales_lines(sales), products,
                                                 stores, calendar),
                        "load_reports", "fact_shrink_event_integrity")
    sinks.replace_table(reports.shrink_breakdown(shrink, products, stores), "load_reports",
                        "fact_shrink_event_breakdown")
    agg = shrink.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("shrink_event_id").alias("distinct_event_ids"),
        F.min("date_id").alias("min_date_id"), F.max("date_id").alias("max_date_id"),
        F.sum("shrink_units").cast("bigint").alias("total_units"),
        F.sum("estimated_shrink_value").alias("total_value"),
        true_count(F.col("investigation_flag")).alias("investigated"))
    return agg.withColumn("investigation_rate", ratio("investigated", "row_count"))


def load_purchase_orders_shipments(spark: SparkSession, base: str,
                                   fmt: str = "parquet") -> DataFrame:
    """Replace the order-line and shipment tables; write checks and breakdowns; return both summaries."""
    at = load_time()
    pos = refresh_table(read_raw(spark, base, "fact_purchase_order", fmt), "fact_purchase_order",
                        at)
    shipments = refresh_table(read_raw(spark, base, "fact_shipment", fmt), "fact_shipment", at)
    suppliers = read_raw(spark, base, "dim_supplier", fmt)
    products = read_raw(spark, base, "dim_product", fmt)
    stores = read_raw(spark, base, "dim_store", fmt)
    sinks.replace_table(quality.purchase_order_integrity(pos, suppliers, products, stores),
                        "load_reports", "fact_purchase_order_integrity")
    sinks.replace_table(quality.shipment_integrity(shipments, pos), "load_reports",
                        "fact_shipment_integrity")
    sinks.replace_table(reports.order_status_breakdown(pos), "load_reports",
                        "fact_purchase_order_by_status")
    sinks.replace_table(reports.shipment_delay_by_supplier_risk(shipments, suppliers),
                        "load_reports", "fact_shipment_delay_by_supplier_risk")

    def summary(df, name, id_col, units, day):
        return df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct(id_col).alias("distinct_ids"),
                      F.count_distinct("purchase_order_id").alias("distinct_orders"),
                      F.sum(units).cast("bigint").alias("total_units"),
                      F.min(day).alias("min_date"), F.max(day).alias("max_date")) \
                 .select(F.lit(name).alias("table_name"), "*")

    return summary(pos, "fact_purchase_order", "po_line_id", "ordered_units", "order_date") \
        .unionByName(summary(shipments, "fact_shipment", "shipment_id", "shipped_units",
                             "shipped_date"))


def load_inventory_snapshots(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Replace the raw inventory table; write integrity and reconciliation; return the summary."""
    from shelfscope.functions.fiscal import CALENDAR_END
    from shelfscope.operators.current import distinct_returns
    inv = refresh_table(read_raw(spark, base, "fact_inventory_snapshot", fmt),
                        "fact_inventory_snapshot", load_time())
    stores = read_raw(spark, base, "dim_store", fmt)
    products = read_raw(spark, base, "dim_product", fmt)
    calendar = read_raw(spark, base, "dim_calendar", fmt)
    sinks.replace_table(quality.inventory_integrity(inv, stores, products, calendar),
                        "load_reports", "fact_inventory_snapshot_integrity")
    sinks.replace_table(quality.reconcile_inventory(
        inv, current_sales_lines(read_raw(spark, base, "fact_sales", fmt)),
        distinct_returns(read_raw(spark, base, "fact_return", fmt)),
        read_raw(spark, base, "fact_shrink_event", fmt),
        read_raw(spark, base, "fact_shipment", fmt), CALENDAR_END),
        "load_reports", "fact_inventory_snapshot_reconciliation")
    sums = {f"total_{k}": c for k, c in (
        ("beginning", "beginning_inventory_units"), ("received", "received_units"),
        ("sold", "sold_units"), ("returned", "returned_units"), ("shrink", "shrink_units"),
        ("ending", "ending_inventory_units"))}
    agg = inv.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("inventory_snapshot_id").alias("distinct_snapshot_ids"),
        F.min("date_id").alias("min_date_id"), F.max("date_id").alias("max_date_id"),
        *[F.sum(c).cast("bigint").alias(k) for k, c in sums.items()],
        F.sum("inventory_value").alias("total_value"),
        true_count(F.col("stockout_flag")).alias("_stockouts"),
        true_count(F.col("overstock_flag")).alias("_overstocks"))
    return agg.select("row_count", "distinct_snapshot_ids", "min_date_id", "max_date_id",
                      *sums, "total_value",
                      ratio("_stockouts", "row_count").alias("stockout_rate"),
                      ratio("_overstocks", "row_count").alias("overstock_rate"))
