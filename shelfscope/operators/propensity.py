"""Rule-based likelihood that an order line ships late.

The rule is a sum of table lookups, written as one column expression so it runs
inside generated code with no Python in the loop.
Lookup misses (NULL or unknown values) take the stated default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import broadcast_if_small, clip, lookup

HOLIDAY_MONTHS = (11, 12)

# --- late shipment -----------------------------------------------------------
# Base delay probability by supplier delay risk (others 0.07).
DELAY_BASE = {"High": 0.28, "Medium": 0.16}
DELAY_BASE_DEFAULT = 0.07
DELAY_REGION = ("Asia-Pacific", 0.07)
DELAY_CATEGORIES = (("Hardlines", "Apparel & Accessories", "Home Furnishings & Decor"), 0.03)
DELAY_HOLIDAY = 0.06
# Reliability adjustments: -0.04 at 92 or above, +0.05 below 78.
DELAY_RELIABLE = (92, -0.04)
DELAY_UNRELIABLE = (78, 0.05)
DELAY_BOUNDS = (0.02, 0.45)


def delay_propensity(pos: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Probability that each order line ships late."""
    rows = (pos.join(broadcast_if_small(suppliers.select("supplier_id", "delay_risk_level",
                                                  "supplier_region", "reliability_score")),
                     "supplier_id", "left")
               .join(products.select("product_id", "category"), "product_id", "left"))
    p = (lookup("delay_risk_level", DELAY_BASE, DELAY_BASE_DEFAULT)
         + F.when(F.col("supplier_region") == DELAY_REGION[0], DELAY_REGION[1]).otherwise(0.0)
         + F.when(F.col("category").isin(*DELAY_CATEGORIES[0]), DELAY_CATEGORIES[1]).otherwise(0.0)
         + F.when(F.month("order_date").isin(*HOLIDAY_MONTHS), DELAY_HOLIDAY).otherwise(0.0)
         + F.when(F.col("reliability_score") >= DELAY_RELIABLE[0], DELAY_RELIABLE[1])
            .when(F.col("reliability_score") < DELAY_UNRELIABLE[0], DELAY_UNRELIABLE[1])
            .otherwise(0.0))
    return rows.select("po_line_id",
                       clip(p, *DELAY_BOUNDS).cast("double").alias("delay_probability"))
