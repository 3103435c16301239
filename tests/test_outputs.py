"""What a job writes is found by the next session, and bad input stops a load."""

import math
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import explain, scenarios, warehouse
from shelfscope.sources import loading
from shelfscope.sources.tables import FrameTables, RAW_SCHEMAS
from tests.oracle import data_dir

SESSION = """
import sys
from shelfscope import queries
from shelfscope.session import build_session
from shelfscope.sources import sinks
from shelfscope.streaming import sales
spark = build_session("local[2]", 2, extra={"spark.shelfscope.outputDir": sys.argv[1]})
if sys.argv[3] == "write":
    queries.load_dimensions(spark, sys.argv[2]).collect()
    print("rows", queries.stream_sales_ingest(spark, sys.argv[2]).count())
else:
    sinks.read_back(spark, "raw", "dim_store").count()
    print("rows", sales.current_lines(spark, sales.stream_root(spark, "sales_ingest", sys.argv[2])).count())
"""


def _csv(folder, table, text):
    path = os.path.join(folder, f"{table}.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # A made-up supplier table with its columns out of order.
    good = ("supplier_region,supplier_id,supplier_name,reliability_score,delay_risk_level,average_lead_time_days\r\n"
            'Europe,S1,"a ""b"", c\nd",1.50,"",7\r\n,S2, é ,,Low,\r\n')
    rows = loading.read_raw_csv(spark, "dim_supplier", _csv(folder, "good", good)).collect()
    assert [(r.supplier_id, r.supplier_name, r.supplier_region, r.delay_risk_level, r.average_lead_time_days) for r in rows] == [
        ("S1", 'a "b", c\nd', "Europe", "", 7), ("S2", " é ", None, "Low", None)]
    for bad in (good.replace("supplier_region", "region", 1), good.replace(",average_lead_time_days", ",x"),):
        with pytest.raises(ValueError, match="columns"):
            loading.read_raw_csv(spark, "dim_supplier", _csv(folder, "bad", bad))
    with pytest.raises(Exception, match="(?i)malformed"):
        loading.read_raw_csv(spark, "dim_supplier", _csv(folder, "value", good.replace(",7", ",seven"))).collect()


def test_declared_tests_name_existing_columns(spark):
    t = warehouse.Tables(spark, data_dir("sf0.001"))
    w, staged = warehouse.Warehouse(t), warehouse.staging_models(t)
    for layer, model, _, column, _ in warehouse.declared_tests():
        frame = t[model] if layer == "source" else staged[model] if model in staged else getattr(w, model)
        assert column in frame.columns, (model, column)


def test_a_dirty_table_holds_its_models_or_ends_the_run(spark):
    base = data_dir("sf0.001")
    built = {r.model_name: r for r in warehouse.gated_warehouse_build(spark, base).collect()}
    assert built["stg_sales"].status == "held" and built["stg_sales"].failed_tables == ["fact_sales"]
    assert built["mart_inventory_health"].status == "built" and built["mart_inventory_health"].row_count > 0
    with pytest.raises(warehouse.DataTestsFailed, match="fact_sales"):
        warehouse.gated_warehouse_build(spark, base, strict=True)


def test_missing_and_repeated_keys_are_listed(spark):
    frames = {n: spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()}
    frames["dim_store"] = spark.createDataFrame([("A",), ("A",), (None,)], "store_id string").select(
        "store_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in frames["dim_store"].schema.fields[1:]])
    found = warehouse.source_violations(FrameTables(spark, frames)).collect()
    assert sorted((r.table_name, r.key_value or "", r.occurrences) for r in found) == [("dim_store", "", 1), ("dim_store", "A", 2)]


KEYS = "fiscal_year int, store_id string, category string"


def test_an_override_changes_the_score_as_computed_by_hand(spark):
    levers = ", ".join(f"{c} double" for c in scenarios.OVERRIDE_LEVERS)
    features = spark.createDataFrame([(2024, "S", "C", 0.3, 0.1, 0.2, 5.0, 0.01, None, 0.02, 10.0, 9.0)], f"{KEYS}, {levers}")
    none = [None] * 7
    overrides = spark.createDataFrame(
        [(1, 2024, "S", "C", 0.5, 1.7, *none), (2, 2024, "S", "C", None, None, *none), (3, 2024, "S", None, 0.5, None, *none)],
        f"override_id long, {KEYS}, {levers}")
    got = {r.override_id: r for r in scenarios.score_overrides(overrides, features).collect()}
    logit = -3 + 4 * 0.1 + 4 * 0.2 + 10 * (0.01 + 0.02) + 0.05 * 10
    assert math.isclose(got[1].original_probability, 1 / (1 + math.exp(-logit)))
    assert math.isclose(got[1].scenario_probability, 1 / (1 + math.exp(-(logit - 4 * 0.2 + 4 * 0.9))))
    assert got[1].changed_levers == ["gross_margin_rate", "inventory_stockout_rate"]
    assert got[2].delta == 0 and got[2].changed_levers == []
    assert got[3].original_probability is None and got[3].changed_levers is None and got[3].scenario_type is None


def test_reports_tell_what_moved_and_what_to_do(spark):
    scored = spark.createDataFrame(
        [(2024, "S", "C", "Inventory recovery", 0.5, 0.4, -0.1, "High", "Medium", "Risk reduction scenario"),
         (2024, "S", "C", "Custom", 0.5, 0.5, 0.0, "High", "High", "Stable scenario"),
         (2024, "T", "C", "Custom", 0.2, 0.3, 0.1, "Low", "Low", "Risk escalation scenario")],
        f"{KEYS}, scenario string, original_probability double, scenario_probability double, delta double, "
        "original_band string, scenario_band string, scenario_type string")
    levers = spark.createDataFrame([(2024, "S", "C", "Inventory recovery", "supplier_avg_lead_time_days", 9.0, 7.0)],
                                   f"{KEYS}, scenario string, lever string, before double, after double")
    facts = spark.createDataFrame([(2024, "S", "C", 2.5e6, 900.0), (2024, "T", "C", None, 1500.0)],
                                  f"{KEYS}, net_sales_revenue double, margin_at_risk double")
    actions = spark.createDataFrame([(2024, "S", "C", "Do this.")], f"{KEYS}, recommended_action string")
    text = {(r.store_id, r.scenario): r.narrative for r in scenarios.scenario_reports(scored, levers, facts, actions).collect()}
    assert text == {
        ("S", "Inventory recovery"): "Risk falls by 10.0 points (High before, Medium after). "
                                     "Changed: Supplier average lead time days. Next step: Do this.",
        ("S", "Custom"): "Risk hardly moves: 0.0 points (still High). Nothing was changed. Next step: Do this.",
        ("T", "Custom"): "Risk rises by 10.0 points (still Low). Nothing was changed. Next step: " + explain.DEFAULT_ACTION}


def test_an_unknown_worklist_mode_is_an_error(spark):
    with pytest.raises(ValueError, match="unknown worklist mode"):
        explain.risk_worklist(spark.createDataFrame([(2024, 0.5, 0.4)], "fiscal_year int, risk_probability double, decision_threshold double"), 2024, "watsh")
