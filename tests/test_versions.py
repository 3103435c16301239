"""Changed input is noticed, and a failed load changes nothing."""

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfscope import queries
from shelfscope.sources import loading, sinks, versions
from shelfscope.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_table
from tests.oracle import data_dir


@pytest.fixture
def tables(tmp_path):
    """A copy of the raw tables that a test may change."""
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for table in RAW_TABLES:
        shutil.copy(f"{data_dir('sf0.001')}/{table}.parquet", folder)
    return folder


def rewrite(spark, folder, table, change):
    """Replace a table's file with a changed one of the same name."""
    df = change(read_table(spark, folder, table))
    df.coalesce(1).write.parquet(f"{folder}/new")
    part = next(f for f in os.listdir(f"{folder}/new") if f.endswith(".parquet"))
    os.replace(f"{folder}/new/{part}", f"{folder}/{table}.parquet")
    shutil.rmtree(f"{folder}/new")


def test_a_version_changes_with_every_file(spark, tables):
    seen = [versions.input_version(spark, tables, RAW_TABLES)]
    assert versions.input_version(spark, tables, RAW_TABLES) == seen[0]
    rewrite(spark, tables, "dim_store", lambda df: df.withColumn("city", F.lit("x")))
    seen.append(versions.input_version(spark, tables, RAW_TABLES))
    os.mkdir(f"{tables}/parts")
    os.replace(f"{tables}/dim_supplier.parquet", f"{tables}/parts/a.parquet")
    os.replace(f"{tables}/parts", f"{tables}/dim_supplier.parquet")
    seen.append(versions.input_version(spark, tables, RAW_TABLES))
    shutil.copy(f"{tables}/dim_supplier.parquet/a.parquet", f"{tables}/dim_supplier.parquet/b.parquet")
    seen.append(versions.input_version(spark, tables, RAW_TABLES))
    assert len(set(seen)) == 4


def test_changed_tables_train_another_model(spark, tables):
    before = {r.feature: r.coefficient for r in queries.train_logistic(spark, tables).collect()}
    kept = queries.pipeline(spark, tables)
    assert kept.coefficients() == {k: v for k, v in before.items() if k != "(intercept)"}
    first = queries.linear_shap(spark, tables).select("store_id").first()[0]
    rewrite(spark, tables, "dim_store", lambda df: df.withColumn(
        "region", F.when(F.col("store_id") == first, "Alps").otherwise(F.col("region"))))
    rewrite(spark, tables, "fact_return", lambda df: df.withColumn("refund_amount", (F.col("refund_amount") * F.when(
        F.col("store_id") == first, 3).otherwise(1)).cast("decimal(12,2)")))
    p = queries.pipeline(spark, tables)
    sums = queries.linear_shap(spark, tables).groupBy("fiscal_year", "store_id", "category").agg(F.sum("shap_value").alias("s"))
    now = {r.feature: r.coefficient for r in queries.train_logistic(spark, tables).collect()}
    assert "region=Alps" in now and "region=Alps" not in before
    scored = {(r.fiscal_year, r.store_id, r.category): r.probability for r in p.probabilities("logistic_regression", p.labelled).collect()}
    base = p.shap[2]
    for r in sums.collect():
        odds = scored[r.fiscal_year, r.store_id, r.category]
        assert abs(math.log(odds / (1 - odds)) - base - r.s) < 1e-6


def test_readers_find_whole_tables(spark):
    sinks.replace_table(spark.range(3), "test_layer", "numbers")
    old = sinks.read_back(spark, "test_layer", "numbers")
    broken = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("broken off"))).alias("id"))
    with pytest.raises(Exception, match="broken off"):
        sinks.replace_table(broken, "test_layer", "numbers")
    assert old.count() == sinks.read_back(spark, "test_layer", "numbers").count() == 3
    sinks.replace_table(old.union(spark.range(2)), "test_layer", "numbers")  # made from its own earlier version
    assert sinks.read_back(spark, "test_layer", "numbers").count() == 5
    with pytest.raises(LookupError, match="no table letters"):
        sinks.read_back(spark, "test_layer", "letters")


@pytest.mark.parametrize("table, column, value", [
    ("dim_promotion", "discount_pct", "0.123456"), ("dim_promotion", "start_date", "2024-01-01 junk"), ("dim_promotion", "start_date", "2024"),
    ("dim_promotion", "end_date", "2024-02-30"), ("fact_shipment", "delay_days", "1.5"), ("fact_shipment", "delay_days", "99999999999"),
    ("fact_shipment", "delayed_flag", "yes"), ("fact_sales", "net_sales_revenue", "12345678901.00"), ("fact_sales", "created_at", "2024-01-01 25:00:00")])
def test_a_bad_value_leaves_all_tables_as_they_were(spark, tmp_path, table, column, value):
    sinks.replace_table(spark.range(7), "raw", "dim_calendar")
    for name, schema in RAW_SCHEMAS.items():
        names = [part.split(" ")[0] for part in schema.split(", ")]
        row = [value if (name, c) == (table, column) else "" for c in names]
        (tmp_path / f"{name}.csv").write_text(",".join(names) + "\n" + ",".join(row) + "\n")
    with pytest.raises(Exception, match=f"malformed value in {table}.{column}"):
        loading.load_csv_tables(spark, str(tmp_path))
    assert sinks.read_back(spark, "raw", "dim_calendar").count() == 7


def test_strict_checks_end_the_run(spark):
    for check in (queries.check_unique_keys, queries.check_accepted_values):
        assert check(spark, data_dir("sf0.001")).count() > 0
        with pytest.raises(Exception, match=check.__name__):
            check(spark, data_dir("sf0.001"), strict=True)
