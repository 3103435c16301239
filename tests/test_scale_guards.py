"""Guards that keep plans safe as the tables grow."""

from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small, estimated_bytes
from shelfscope.session import DEFAULT_CONF


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_needs_a_small_size_estimate(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(200_000).withColumn("v", F.col("id") * 2)
        small = spark.range(10).withColumnRenamed("id", "k")
        assert estimated_bytes(small) < estimated_bytes(big)
        hinted = big.join(broadcast_if_small(small), big.id == F.col("k"))
        assert "BroadcastHashJoin" in _plan(hinted)
        refused = big.join(broadcast_if_small(small, limit=1), big.id == F.col("k"))
        assert "BroadcastHashJoin" not in _plan(refused)
        assert refused.count() == hinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sessions_enable_adaptive_skew_handling():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
