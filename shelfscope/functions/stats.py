"""Exact order statistics and running totals without a single-partition step.

``percentile`` keeps every value of a group in one aggregation buffer, and a
window with no partition key sends a whole table to one task. Neither scales
to a full fact table. The helpers here range-partition the data instead:

* values are first reduced to (key, value, count) with map-side combining, so
  a value repeated a billion times is one row and a hot key cannot overload a
  partition;
* each range partition computes its local running total; only the partition
  totals (one row per partition) reach the driver, which turns them into
  offsets that are broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small
from shelfscope.session import shared_dir


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _stable(df: DataFrame) -> DataFrame:
    """Materialise a range-partitioned frame so partition ids stay fixed on reuse."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def exact_percentiles_by(df: DataFrame, key: str, value: str, quantiles: Sequence[float],
                         partitions: int | None = None) -> dict:
    """Per key, percentiles with linear interpolation between order statistics.

    Same definition as PostgreSQL ``percentile_cont`` or NumPy ``linear``: with
    ``h = (n - 1) q``, the result is ``x[floor h] + (h - floor h)(x[ceil h] - x[floor h])``.
    NULL and NaN values are ignored; a key with no values gets NULLs.
    """
    spark = df.sparkSession
    values = (df.select(F.col(key).alias("k"), F.col(value).cast("double").alias("v"))
                .filter(F.col("v").isNotNull() & ~F.isnan("v")))
    counted = values.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    ranged = _stable(counted.repartitionByRange(_partitions(spark, partitions), "k", "v")
                            .withColumn("pid", F.spark_partition_id()))
    totals = (ranged.groupBy("k", "pid").agg(F.sum("n").alias("n"))
                    .orderBy("k", "pid").collect())
    offsets, size = {}, {}
    for r in totals:
        offsets[(r["k"], r["pid"])] = size.get(r["k"], 0)
        size[r["k"]] = size.get(r["k"], 0) + r["n"]
    wanted = {}
    for k, n in size.items():
        ranks = set()
        for q in quantiles:
            h = (n - 1) * q
            ranks.update({math.floor(h), math.ceil(h)})
        wanted[k] = ranks
    spans = []
    for r in totals:
        start = offsets[(r["k"], r["pid"])]
        spans.extend((r["k"], r["pid"], rank - start) for rank in wanted[r["k"]]
                     if start <= rank < start + r["n"])
    hits = []
    if spans:
        lookup = spark.createDataFrame([(k, p, local) for k, p, local in spans],
                                       f"k {_type_of(counted, 'k')}, pid int, local bigint")
        w = Window.partitionBy("k", "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        local = (ranged.join(broadcast_if_small(lookup.select("k", "pid").distinct()), ["k", "pid"])
                       .withColumn("upto", F.sum("n").over(w))
                       .withColumn("since", F.col("upto") - F.col("n")))
        hits = (local.join(broadcast_if_small(lookup), ["k", "pid"])
                     .filter((F.col("since") <= F.col("local")) & (F.col("local") < F.col("upto")))
                     .select("k", "pid", "local", "v").collect())
    at = {(r["k"], offsets[(r["k"], r["pid"])] + r["local"]): r["v"] for r in hits}
    out = {}
    for k, n in size.items():
        res = []
        for q in quantiles:
            h = (n - 1) * q
            lo, hi = at[(k, math.floor(h))], at[(k, math.ceil(h))]
            res.append(lo + (h - math.floor(h)) * (hi - lo))
        out[k] = res
    return out


def _type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def exact_percentiles(df: DataFrame, column: str, quantiles: Sequence[float],
                      partitions: int | None = None) -> list[float | None]:
    """Percentiles of one column over the whole frame (see :func:`exact_percentiles_by`)."""
    res = exact_percentiles_by(df.withColumn("_all", F.lit(1)), "_all", column, quantiles,
                               partitions)
    return res.get(1, [None for _ in quantiles])


def running_totals(df: DataFrame, order: Sequence[F.Column], sums: dict[str, F.Column],
                   partitions: int | None = None) -> DataFrame:
    """Add running totals over a global order, inclusive of the current row.

    ``order`` must identify rows uniquely (add a tie-breaker otherwise). The
    frame is range-partitioned on the order; each partition sums locally and
    adds the broadcast total of all earlier partitions.
    """
    spark = df.sparkSession
    base = df
    for name, c in sums.items():
        base = base.withColumn(f"_x_{name}", c)
    ranged = _stable(base.repartitionByRange(_partitions(spark, partitions), *order)
                         .withColumn("_pid", F.spark_partition_id()))
    totals = (ranged.groupBy("_pid").agg(*[F.sum(f"_x_{n}").alias(n) for n in sums])
                    .orderBy("_pid").collect())
    rows, running = [], {n: 0 for n in sums}
    for r in totals:
        rows.append((r["_pid"], *[running[n] for n in sums]))
        for n in sums:
            running[n] += r[n] or 0
    schema = "_pid int, " + ", ".join(f"_o_{n} double" for n in sums)
    offsets = spark.createDataFrame([tuple([p] + [float(x) for x in rest]) for p, *rest in rows],
                                    schema)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(broadcast_if_small(offsets), "_pid")
    for n in sums:
        out = out.withColumn(n, (F.col(f"_o_{n}") + F.sum(f"_x_{n}").over(w)))
    return out.drop("_pid", *[f"_x_{n}" for n in sums], *[f"_o_{n}" for n in sums])
