"""Current versions of re-delivered rows.

Sales lines can arrive twice (a batch loaded again) or be corrected later with
a newer ``created_at``; the line with the latest ``created_at`` per
``sales_id`` is the current one. Returns can repeat as exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by key to as many tasks as the session shuffles to; these are not merged into larger ones."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_per_key(df: DataFrame, key: str | list[str], order: Column | str) -> DataFrame:
    """Keep the row with the greatest ``order`` per key.

    A ``row_number() = 1`` filter: Spark inserts a partial group limit before
    the shuffle, so each map task already drops superseded versions, unless rows
    are dealt out by key already. The key is (nearly) unique, so no partition is hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(order_col.desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_sales_lines(sales: DataFrame) -> DataFrame:
    """One row per ``sales_id``: the version with the latest ``created_at``.

    Few lines have several versions, and those seldom lie in one input file. So
    lines are dealt out first and sorted once, in parts that fit in memory.
    """
    return latest_per_key(dealt_out(sales, "sales_id"), "sales_id", "created_at")


def distinct_returns(returns: DataFrame) -> DataFrame:
    """Returns with repeated rows counted once."""
    return returns.distinct()
