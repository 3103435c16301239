"""Distinct transactions over any span of quarters, from small stored summaries.

Quarterly distinct counts can't be added: a transaction may have lines in several
quarters, regions and categories. Sketches can be merged, so one sketch for each
quarter, region and category answers every span without reading a sales line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
QUARTER = ["fiscal_year", "fiscal_quarter"]


def transaction_summaries(sales_enriched: DataFrame) -> DataFrame:
    """One sketch of the transaction ids per fiscal quarter, region and category."""
    known = F.col("fiscal_year").isNotNull() & F.col("fiscal_quarter").isNotNull()
    return (sales_enriched.where(known).groupBy(*QUARTER, "region", "category")
            .agg(F.hll_sketch_agg("transaction_id", F.lit(SKETCH_BITS)).alias("transactions")))


def transactions_any_span(summaries: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Distinct transactions for each span of quarters, region and category, totals included."""
    def either(name: str, everything: str) -> F.Column:
        # The total stands apart from a region or category of the same name, and from NULL.
        return F.explode(F.array(F.struct(F.lit(False).alias("total"), F.col(name).alias("name")), F.struct(F.lit(True).alias("total"), F.lit(everything).alias("name"))))

    merged = F.hll_union_agg("transactions").alias("transactions")
    groups = (summaries.withColumn("region", either("region", "All Regions")).withColumn("category", either("category", "All Categories"))
              .groupBy(*QUARTER, "region", "category").agg(merged))
    quarters = fiscal_days.select(*QUARTER).distinct().where("fiscal_year is not null and fiscal_quarter is not null")
    ends = quarters.agg(F.array_sort(F.collect_list(F.struct(*QUARTER))).alias("quarters")).scalar()  # four a year
    now = F.struct(*QUARTER)
    spans = (groups.withColumn("now", now).withColumn("first", F.explode(ends)).where(F.col("first") <= F.col("now"))
             .withColumn("last", F.explode(ends)).where(F.col("last") >= F.col("now")))
    return spans.groupBy("first", "last", "region", "category").agg(F.hll_sketch_estimate(F.hll_union_agg("transactions")).cast("double").alias("transactions")).select(
        F.col("first.fiscal_year").alias("from_year"), F.col("first.fiscal_quarter").alias("from_quarter"),
        F.col("last.fiscal_year").alias("to_year"), F.col("last.fiscal_quarter").alias("to_quarter"),
        F.col("region.name").alias("region"), F.col("category.name").alias("category"), "transactions")
