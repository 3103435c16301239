"""Batch what-if analysis: every feature row under every scenario preset, in one job.

Each row is expanded to one row per scenario by exploding a literal array of
presets (no join), the levers are multiplied and clipped as column
expressions, and the rows are re-scored in place. The output grows as rows x
scenarios and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import join_same_keys, sigmoid
from shelfscope.functions.stats import exact_percentiles_by
from shelfscope.plans.explain import DEFAULT_ACTION, feature_label
from shelfscope.plans.features import KEYS
from shelfscope.plans.model import risk_band

RATE_LEVERS = ("inventory_stockout_rate", "inventory_overstock_rate", "refund_rate_value",
               "shrink_rate_value", "markdown_loss_rate")
OTHER_LEVERS = ("avg_weeks_of_supply", "supplier_avg_lead_time_days",
                "fulfillment_avg_lead_time_days")
LEVERS = ("inventory_stockout_rate", "inventory_overstock_rate", "avg_weeks_of_supply",
          "refund_rate_value", "shrink_rate_value", "markdown_loss_rate",
          "supplier_avg_lead_time_days", "fulfillment_avg_lead_time_days")
STRESS = "Operational stress test"

# Lever multipliers of each preset; Custom changes nothing.
PRESETS = {
    "Inventory recovery": {"inventory_stockout_rate": 0.70, "inventory_overstock_rate": 0.70,
                           "avg_weeks_of_supply": 0.70},
    "Return reduction": {"refund_rate_value": 0.55, "markdown_loss_rate": 0.75},
    "Leakage reduction": {"refund_rate_value": 0.60, "shrink_rate_value": 0.60,
                          "markdown_loss_rate": 0.60},
    "Supply chain improvement": {"supplier_avg_lead_time_days": 0.80,
                                 "fulfillment_avg_lead_time_days": 0.85},
    STRESS: {"inventory_stockout_rate": 1.60, "inventory_overstock_rate": 1.50,
             "avg_weeks_of_supply": 1.50, "refund_rate_value": 1.75, "shrink_rate_value": 2.00,
             "markdown_loss_rate": 1.50, "supplier_avg_lead_time_days": 1.20,
             "fulfillment_avg_lead_time_days": 1.20},
    "Custom": {},
}

# Stand-in linear model on the levers (NULL as 0), used to score scenarios
# without a fit: logit = -3 + 4 stockout + 4 overstock + 10 (refund + shrink
# + markdown) + 0.05 supplier lead time.
STANDIN_INTERCEPT = -3.0
STANDIN_COEFFICIENTS = {
    "inventory_stockout_rate": 4.0, "inventory_overstock_rate": 4.0, "refund_rate_value": 10.0,
    "shrink_rate_value": 10.0, "markdown_loss_rate": 10.0, "supplier_avg_lead_time_days": 0.05,
}
STANDIN_THRESHOLD = 0.3932
# A lever counts as changed above these gaps.
RATE_TOLERANCE = 0.0005
OTHER_TOLERANCE = 0.05


def _preset_array(presets: dict) -> F.Column:
    return F.array(*[
        F.struct(F.lit(name).alias("scenario"),
                 *[F.lit(m.get(lever)).cast("double").alias(lever) for lever in LEVERS])
        for name, m in presets.items()])


def scenario_rows(features: DataFrame, presets: dict = PRESETS) -> DataFrame:
    """Keys, scenario, and each lever before (``b_``) and after (``a_``) the scenario."""
    rows = features.select(*KEYS, *[F.col(c).cast("double").alias(f"b_{c}") for c in LEVERS],
                           F.explode(_preset_array(presets)).alias("_s"))
    after = []
    for lever in LEVERS:
        m = F.col(f"_s.{lever}")
        scaled = F.coalesce(F.col(f"b_{lever}"), F.lit(0.0)) * m
        scaled = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)) if lever in RATE_LEVERS \
            else F.greatest(scaled, F.lit(0.0))
        after.append(F.when(m.isNull(), F.col(f"b_{lever}")).otherwise(scaled).alias(f"a_{lever}"))
    return rows.select(*KEYS, F.col("_s.scenario").alias("scenario"),
                       *[f"b_{c}" for c in LEVERS], *after)


def apply_scenarios(features: DataFrame, presets: dict = PRESETS) -> DataFrame:
    rows = scenario_rows(features, presets)
    return rows.select(*KEYS, "scenario", *[F.col(f"a_{c}").alias(c) for c in LEVERS])


def standin_logit(prefix: str, coefficients=STANDIN_COEFFICIENTS,
                  intercept=STANDIN_INTERCEPT) -> F.Column:
    z = F.lit(intercept)
    for lever, c in coefficients.items():
        z = z + F.lit(c) * F.coalesce(F.col(f"{prefix}{lever}"), F.lit(0.0))
    return z


def scenario_type(scenario: F.Column, p_new: F.Column, delta: F.Column, band_old: F.Column,
                  band_new: F.Column) -> F.Column:
    return (F.when((scenario == STRESS) | ((p_new >= 0.90) & (delta >= 0.20)), "Stress scenario")
             .when(delta <= -0.05, "Risk reduction scenario")
             .when(delta >= 0.05, "Risk escalation scenario")
             .when(band_old != band_new, "Band movement scenario")
             .otherwise("Stable scenario"))


def score_scenarios(rows: DataFrame, threshold: float = STANDIN_THRESHOLD,
                    before: F.Column | None = None, after: F.Column | None = None) -> DataFrame:
    """New probability, band, change and type per row and scenario.

    ``before`` and ``after`` are the two probabilities; by default the
    stand-in lever model.
    """
    before = before if before is not None else sigmoid(standin_logit("b_"))
    after = after if after is not None else sigmoid(standin_logit("a_"))
    scored = rows.select(*KEYS, "scenario", before.alias("original_probability"),
                         after.alias("scenario_probability"))
    delta = F.col("scenario_probability") - F.col("original_probability")
    scored = scored.select(*KEYS, "scenario", "original_probability", "scenario_probability",
                           delta.alias("delta"),
                           risk_band("original_probability", threshold).alias("original_band"),
                           risk_band("scenario_probability", threshold).alias("scenario_band"))
    return scored.withColumn("scenario_type", scenario_type(
        F.col("scenario"), F.col("scenario_probability"), F.col("delta"),
        F.col("original_band"), F.col("scenario_band")))


def changed_levers(rows: DataFrame) -> DataFrame:
    """Levers a scenario moves by more than their tolerance, NULL read as 0."""
    items = F.array(*[F.struct(
        F.lit(c).alias("lever"),
        F.coalesce(F.col(f"b_{c}"), F.lit(0.0)).alias("before"),
        F.coalesce(F.col(f"a_{c}"), F.lit(0.0)).alias("after"),
        F.lit(RATE_TOLERANCE if c in RATE_LEVERS else OTHER_TOLERANCE).alias("tol"))
        for c in LEVERS])
    out = rows.select(*KEYS, "scenario", F.inline(items))
    return (out.filter(F.abs(F.col("after") - F.col("before")) > F.col("tol"))
               .select(*KEYS, "scenario", "lever", "before", "after"))


def scenario_contributions(rows: DataFrame, k: int = 5,
                           coefficients=STANDIN_COEFFICIENTS) -> DataFrame:
    """Top ``k`` uncentred contributions ``coefficient * value`` before and after."""
    levers = [c for c, v in coefficients.items() if v != 0]

    def ranked(prefix: str, stage: str) -> F.Column:
        items = F.array(*[F.struct(
            (-F.abs(F.lit(coefficients[c]) * F.coalesce(F.col(f"{prefix}{c}"), F.lit(0.0))))
            .alias("neg_abs"), F.lit(c).alias("lever"),
            (F.lit(coefficients[c]) * F.coalesce(F.col(f"{prefix}{c}"), F.lit(0.0)))
            .alias("contribution")) for c in levers])
        return F.struct(F.lit(stage).alias("stage"), F.slice(F.array_sort(items), 1, k)
                        .alias("top"))

    stages = rows.select(*KEYS, "scenario",
                         F.explode(F.array(ranked("b_", "before"), ranked("a_", "after")))
                         .alias("_st"))
    out = stages.select(*KEYS, "scenario", F.col("_st.stage").alias("stage"),
                        F.posexplode("_st.top").alias("pos", "item"))
    c = F.col("item.contribution")
    return out.select(*KEYS, "scenario", "stage", (F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("item.lever").alias("lever"), F.round(c, 3).alias("contribution"),
                      F.when(c >= 0, "Increases").otherwise("Reduces").alias("effect"))


def lever_ranges(features: DataFrame, rows: DataFrame) -> DataFrame:
    """How far each lever can plausibly go within a year, per row, scenario and lever.

    The measure is how store-categories really moved from one fiscal year to the
    next: the bounds are the current value plus the exact 5th and 95th percentile
    of those changes, within what the lever can be. They always include the current and
    the scenario's value. Without two years in a row there is nothing
    to go by, and they are just these two values.
    """
    before = Window.partitionBy("store_id", "category").orderBy("fiscal_year")
    moves = features.select(
        (F.col("fiscal_year") - F.lag("fiscal_year").over(before)).alias("years"),
        *[(F.col(c) - F.lag(c).over(before)).cast("double").alias(c) for c in LEVERS]).where("years = 1")
    usual = exact_percentiles_by(moves.unpivot("years", list(LEVERS), "lever", "value"), "lever", "value", [0.05, 0.95])
    bounds = []
    for lever in LEVERS:
        down, up = (move or 0.0 for move in usual.get(lever, (0.0, 0.0)))
        now, then = (F.coalesce(F.col(f"{side}_{lever}"), F.lit(0.0)) for side in "ba")
        most = F.lit(1.0 if lever in RATE_LEVERS else float("inf"))
        bounds.append(F.struct(F.lit(lever).alias("lever"), now.alias("current"), then.alias("preset"),
                               F.least(F.greatest(F.lit(0.0), now + down), now, then).alias("low"),
                               F.greatest(F.least(most, now + up), now, then).alias("high")))
    return rows.select(*KEYS, "scenario", F.inline(F.array(*bounds)))


def money_text(value: F.Column) -> F.Column:
    """$1.2M, $3.4K or $567, as in the scenario reports."""
    a = F.abs(value)
    return (F.when(value.isNull(), "N/A")
             .when(a >= 1_000_000, F.format_string("$%.1fM", value / 1_000_000))
             .when(a >= 1_000, F.format_string("$%.1fK", value / 1_000))
             .otherwise(F.concat(F.lit("$"), F.format_number(value, 0))))


def pct_text(value: F.Column) -> F.Column:
    return F.when(value.isNull(), "N/A").otherwise(F.format_string("%.1f%%", value * 100))


def scenario_reports(scored: DataFrame, levers: DataFrame, features: DataFrame,
                     actions: DataFrame) -> DataFrame:
    """Narrative and one-line summary per row and scenario.

    ``actions`` holds a ``recommended_action`` per row (keys). Up to three
    changed levers are named, in the order of ``LEVERS``.
    """
    label = F.create_map(*[F.lit(x) for lever in LEVERS for x in (lever, feature_label(lever))])
    order = F.create_map(*[x for i, k in enumerate(LEVERS) for x in (F.lit(k), F.lit(i))])
    moved = levers.groupBy(*KEYS, "scenario").agg(F.sort_array(F.collect_list(F.struct(
        order[F.col("lever")].alias("o"), label[F.col("lever")].alias("l")))).alias("_changed"))
    # What belongs to a store-category-year is joined once, not per scenario.
    facts = join_same_keys(features.select(*KEYS, "net_sales_revenue", "margin_at_risk"),
                           actions.select(*KEYS, "recommended_action"), list(KEYS), "left")
    rows = join_same_keys(join_same_keys(scored, moved, [*KEYS, "scenario"], "left"), facts, list(KEYS), "left")
    names = F.transform(F.slice(F.coalesce(F.col("_changed"), F.array()), 1, 3), lambda s: s["l"])
    points = F.format_string("%.1f points", F.abs(F.col("delta") * 100))
    t, old, new = F.col("scenario_type"), F.col("original_band"), F.col("scenario_band")
    movement = (F.when(t == "Stress scenario", F.concat(F.lit("Under this strain the risk moves by "), points))
                 .when(t == "Risk reduction scenario", F.concat(F.lit("Risk falls by "), points))
                 .when(t == "Risk escalation scenario", F.concat(F.lit("Risk rises by "), points))
                 .otherwise(F.concat(F.lit("Risk hardly moves: "), points)))
    band = F.when(old == new, F.concat(F.lit("still "), new)).otherwise(F.concat(old, F.lit(" before, "), new, F.lit(" after")))
    cause = F.when(F.size(names) == 0, "Nothing was changed.") \
             .otherwise(F.concat(F.lit("Changed: "), F.array_join(names, ", "), F.lit(".")))
    narrative = F.concat(movement, F.lit(" ("), band, F.lit("). "), cause, F.lit(" Next step: "),
                         F.coalesce(F.col("recommended_action"), F.lit(DEFAULT_ACTION)))
    summary = F.format_string("%s: %s -> %s (%s), %s of net revenue, %s margin at risk",
                              F.col("scenario"), pct_text(F.col("original_probability")),
                              pct_text(F.col("scenario_probability")), F.col("scenario_type"),
                              money_text(F.col("net_sales_revenue")),
                              money_text(F.col("margin_at_risk")))
    return rows.select(*KEYS, "scenario", "scenario_type", narrative.alias("narrative"),
                       summary.alias("summary"))


# Levers that planners may set row by row, and their weight in the stand-in model.
OVERRIDE_LEVERS = ("gross_margin_rate", *LEVERS)
OVERRIDE_COEFFICIENTS = {**STANDIN_COEFFICIENTS, "gross_margin_rate": -4.0}


def score_overrides(overrides: DataFrame, features: DataFrame,
                    threshold: float = STANDIN_THRESHOLD) -> DataFrame:
    """Re-score store-category-years under the lever values that each row of ``overrides`` sets.

    A lever left NULL stays as it is; rates are clipped to [0, 1], the others
    to 0 and more. A row whose keys match no features has NULL results.
    """
    rates = (*RATE_LEVERS, "gross_margin_rate")
    now = features.select(*[F.col(k).alias(f"_{k}") for k in KEYS],
                          *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"b_{c}") for c in OVERRIDE_LEVERS],
                          F.lit(True).alias("_found"))
    rows = overrides.join(now, [overrides[k] == now[f"_{k}"] for k in KEYS], "left")

    def after(lever: str) -> F.Column:
        value = F.greatest(F.col(lever).cast("double"), F.lit(0.0))
        value = F.least(value, F.lit(1.0)) if lever in rates else value
        return F.when(F.col(lever).isNull(), F.col(f"b_{lever}")).otherwise(value)

    rows = rows.withColumns({f"a_{c}": after(c) for c in OVERRIDE_LEVERS})
    old = standin_logit("b_")
    new = old
    for lever, weight in OVERRIDE_COEFFICIENTS.items():
        new = new + F.lit(weight) * (F.col(f"a_{lever}") - F.col(f"b_{lever}"))
    moved = F.array_sort(F.filter(F.array(*[
        F.when(F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) > (RATE_TOLERANCE if c in rates else OTHER_TOLERANCE), c)
        for c in OVERRIDE_LEVERS]), lambda c: c.isNotNull()))
    scored = rows.select("override_id", *KEYS, "_found", sigmoid(old).alias("original_probability"),
                         sigmoid(new).alias("scenario_probability"), moved.alias("changed_levers"))
    delta = F.col("scenario_probability") - F.col("original_probability")
    scored = scored.withColumns({"delta": delta, "original_band": risk_band("original_probability", threshold),
                                 "scenario_band": risk_band("scenario_probability", threshold)})
    kind = scenario_type(F.lit(""), F.col("scenario_probability"), F.col("delta"), F.col("original_band"),
                         F.col("scenario_band"))
    results = {"original_probability": F.col("original_probability"), "scenario_probability": F.col("scenario_probability"),
               "delta": F.col("delta"), "original_band": F.col("original_band"), "scenario_band": F.col("scenario_band"),
               "scenario_type": kind, "changed_levers": F.col("changed_levers")}
    return scored.select("override_id", *KEYS, *[F.when(F.col("_found"), c).alias(n) for n, c in results.items()])
