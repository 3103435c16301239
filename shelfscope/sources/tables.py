"""Declared schemas of the eleven raw tables and a lazy reader over a folder.

A folder holds one Parquet dataset per table, named after the table
(``fact_sales.parquet``). Reading with the declared schema keeps column types
stable whatever the writer chose, and leaves pruning and filter pushdown to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark DDL of each raw table.
RAW_SCHEMAS: dict[str, str] = {
    "dim_calendar": (
        "date_id BIGINT, calendar_date DATE, year INT, quarter INT, month INT, month_name STRING, "
        "week_of_year INT, day_of_week INT, day_name STRING, is_weekend BOOLEAN, "
        "is_holiday_season BOOLEAN"),
    "dim_store": (
        "store_id STRING, store_name STRING, region STRING, state STRING, city STRING, "
        "store_format STRING, store_size_sqft INT, opened_date DATE, risk_profile STRING, "
        "fulfillment_enabled BOOLEAN"),
    "dim_product": (
        "product_id STRING, sku STRING, product_name STRING, category STRING, subcategory STRING, "
        "brand_type STRING, unit_price DECIMAL(10,2), unit_cost DECIMAL(10,2), "
        "margin_rate DECIMAL(6,4), return_risk_level STRING, shrink_risk_level STRING"),
    "dim_supplier": (
        "supplier_id STRING, supplier_name STRING, supplier_region STRING, "
        "average_lead_time_days INT, reliability_score DECIMAL(5,2), delay_risk_level STRING"),
    "dim_promotion": (
        "promotion_id STRING, promotion_name STRING, promotion_type STRING, "
        "discount_pct DECIMAL(6,4), start_date DATE, end_date DATE, category STRING, channel STRING"),
    "fact_sales": (
        "sales_id STRING, transaction_id STRING, date_id BIGINT, store_id STRING, product_id STRING, "
        "promotion_id STRING, channel STRING, quantity_sold INT, unit_price DECIMAL(10,2), "
        "discount_pct DECIMAL(6,4), final_sale_price DECIMAL(10,2), gross_revenue DECIMAL(12,2), "
        "net_sales_revenue DECIMAL(12,2), unit_cost DECIMAL(10,2), gross_margin DECIMAL(12,2), "
        "created_at TIMESTAMP_NTZ"),
    "fact_return": (
        "return_id STRING, sales_id STRING, date_id BIGINT, store_id STRING, product_id STRING, "
        "channel STRING, return_reason STRING, returned_units INT, refund_amount DECIMAL(12,2), "
        "return_condition STRING, created_at TIMESTAMP_NTZ"),
    "fact_shrink_event": (
        "shrink_event_id STRING, date_id BIGINT, store_id STRING, product_id STRING, "
        "shrink_reason STRING, shrink_units INT, estimated_shrink_value DECIMAL(12,2), "
        "investigation_flag BOOLEAN, created_at TIMESTAMP_NTZ"),
    "fact_purchase_order": (
        "purchase_order_id STRING, po_line_id STRING, supplier_id STRING, product_id STRING, "
        "store_id STRING, order_date DATE, expected_delivery_date DATE, ordered_units INT, "
        "unit_cost DECIMAL(10,2), order_status STRING"),
    "fact_shipment": (
        "shipment_id STRING, purchase_order_id STRING, supplier_id STRING, product_id STRING, "
        "store_id STRING, shipped_date DATE, expected_delivery_date DATE, delivered_date DATE, "
        "shipped_units INT, delivered_units INT, delayed_flag BOOLEAN, delay_days INT"),
    "fact_inventory_snapshot": (
        "inventory_snapshot_id STRING, date_id BIGINT, store_id STRING, product_id STRING, "
        "beginning_inventory_units INT, ending_inventory_units INT, received_units INT, "
        "sold_units INT, returned_units INT, shrink_units INT, stockout_flag BOOLEAN, "
        "overstock_flag BOOLEAN, inventory_value DECIMAL(12,2)"),
}

DIMENSIONS = ("dim_calendar", "dim_store", "dim_product", "dim_supplier", "dim_promotion")
FACTS = ("fact_sales", "fact_return", "fact_shrink_event", "fact_purchase_order",
         "fact_shipment", "fact_inventory_snapshot")
RAW_TABLES = DIMENSIONS + FACTS

# Primary key of each raw table.
PRIMARY_KEYS = {name: ddl.split(" ", 1)[0] for name, ddl in RAW_SCHEMAS.items()}
PRIMARY_KEYS["fact_purchase_order"] = "po_line_id"  # an order has several lines


def column_names(name: str) -> list[str]:
    """Column names of a raw table, from its declared schema."""
    return [part.strip().split(" ")[0] for part in RAW_SCHEMAS[name].split(", ")]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw table; the declared schema is applied when there is one."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, base).fact_sales``.

    Each attribute is a DataFrame over the Parquet scan; nothing is read until
    an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


class FrameTables(Tables):
    """The same interface over DataFrames already in hand (tests, pipelines)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._frames:
            raise AttributeError(name)
        return self._frames[name]
