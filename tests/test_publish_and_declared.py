"""Publishing cleans non-finite numbers; the declared-test runner agrees with the checks."""

import math

from pyspark.sql import functions as F

from shelfscope import queries
from shelfscope.plans.pipeline import finite_doubles
from tests.oracle import data_dir


def test_non_finite_doubles_become_null(spark):
    df = spark.createDataFrame([(1, float("inf"), "a"), (2, float("-inf"), "b"),
                                (3, float("nan"), "c"), (4, 0.5, "d")],
                               "k int, x double, s string")
    got = {r.k: r.x for r in finite_doubles(df).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 0.5}
    assert all(not (isinstance(v, float) and math.isnan(v)) for v in got.values())


def test_declared_unique_tests_match_the_key_check(spark):
    base = data_dir("odd")
    declared = queries.run_declared_data_tests(spark, base)
    unique = {r.model: r.failures for r in declared.filter(
        (F.col("layer") == "source") & (F.col("test") == "unique")).collect()}
    dupes = {}
    for r in queries.check_unique_keys(spark, base).collect():
        dupes[r.table_name] = dupes.get(r.table_name, 0) + 1
    assert len(unique) == 11
    for table, failures in unique.items():
        assert failures == dupes.get(table, 0)
    assert declared.filter(F.col("passed") != (F.col("failures") == 0)).count() == 0
