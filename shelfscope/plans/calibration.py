"""Margin-risk probabilities that match observed frequencies on stores the model hasn't seen.

Stores are dealt to five folds. For each fold, everything is fitted on the other
four: their stores are divided again, each part is scored by a model fitted on the
remaining parts, and an isotonic curve maps these scores to observed
frequencies. The decision threshold is chosen on the same scores. A row of the fold
itself gets the mean score of the part models, mapped by that curve.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import join_same_keys
from shelfscope.functions.stats import running_totals
from shelfscope.plans import model as mdl
from shelfscope.plans.features import KEYS, LABEL

FOLDS, PARTS = 5, 3


def store_folds(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``fold`` of their store, and the ``part`` it belongs to when it isn't in the fold at hand."""
    stores = rows.select("store_id").distinct().withColumn("_order", F.xxhash64("store_id"))
    ranked = running_totals(stores, [F.col("_order").asc(), F.col("store_id").asc()], {"_rank": F.lit(1)})
    place = F.col("_rank").cast("int") - 1
    dealt = ranked.select("store_id", (place % FOLDS + 1).alias("fold"), (F.floor(place / FOLDS) % PARTS).cast("int").alias("part"))
    return join_same_keys(rows, dealt, ["store_id"])


def calibrated_rows(rows: DataFrame, save_to: str) -> DataFrame:
    """Raw and calibrated probability, threshold and decision for every row; models are saved below ``save_to``.

    ``rows`` has the features, the label (NULL where unknown), ``fold`` and ``part``.
    """
    return reduce(DataFrame.unionByName, [_fold(rows, fold, f"{save_to}/fold-{fold}") for fold in range(1, FOLDS + 1)])


def _scored(rows: DataFrame, encoder: mdl.Encoder, fitted, out: str) -> DataFrame:
    keep = [c for c in (*KEYS, LABEL, "fold", "part", "raw") if c in rows.columns]
    return mdl.positive_probability(fitted, encoder.encode(rows, keep), encoder.encoded_names, out)


def _fold(rows: DataFrame, fold: int, save_to: str) -> DataFrame:
    known = rows.where((F.col("fold") != fold) & F.col(LABEL).isNotNull())
    encoder = mdl.fit_encoder(known)
    unseen, scored = [], []
    for part in range(PARTS):
        train = encoder.encode(known.where(F.col("part") != part), [LABEL])
        fitted = mdl.train_logistic(train, encoder.encoded_names, tolerance=1e-5, iterations=40)
        fitted.write().overwrite().save(f"{save_to}/part-{part}")
        unseen.append(_scored(known.where(F.col("part") == part), encoder, fitted, "raw"))
        scored.append(_scored(rows.where(F.col("fold") == fold), encoder, fitted, "raw"))
    pairs = reduce(DataFrame.unionByName, unseen).withColumn("label", F.col(LABEL).cast("double")).checkpoint()
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(pairs)
    curve.write().overwrite().save(f"{save_to}/curve")
    chosen = mdl.choose_threshold(mdl.precision_recall_curve(curve.transform(pairs), "calibrated"))["threshold"]
    own = reduce(DataFrame.unionByName, scored).groupBy(*KEYS, LABEL, "fold").agg(F.avg("raw").alias("raw"))
    probability = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated"))
    return curve.transform(own).select(
        *KEYS, "fold", F.col("raw").alias("raw_probability"), probability.alias("risk_probability"), F.lit(chosen).alias("decision_threshold"),
        (probability >= F.lit(chosen)).cast("int").alias("predicted_high_margin_risk"), LABEL)
