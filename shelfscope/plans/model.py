"""Margin-risk classifier: preprocessing, MLlib candidates, threshold tuning and selection.

Preprocessing is written as column expressions from statistics fitted on the
training rows (exact medians, population deviations, modes), because MLlib's
own ``Imputer`` uses an approximate median, ``StandardScaler`` the sample
deviation and ``OneHotEncoder`` drops a level. Only fitted statistics,
coefficients and metrics reach the driver; scoring stays on the executors.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import clip, sigmoid
from shelfscope.functions.stats import exact_percentiles_by, running_totals
from shelfscope.operators.quality import require_columns
from shelfscope.plans.features import CATEGORICAL, KEYS, LABEL, NUMERIC

PRECISION_FLOOR = 0.55
MODEL_NAMES = ("logistic_regression", "random_forest", "gradient_boosting")


# preprocessing ----------------------------------------------------------------

@dataclass
class Encoder:
    """Statistics fitted on training rows, applied as column expressions to any rows."""
    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    categorical: list[str]
    modes: dict[str, str | None]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def encoded_names(self) -> list[str]:
        return self.numeric + [f"{c}={v}" for c in self.categorical for v in self.levels[c]]

    def columns(self, scale: bool = True) -> list:
        """Encoded feature columns, named as :attr:`encoded_names`."""
        out = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            if scale:
                x = (x - F.lit(self.means[c])) / F.lit(self.scales[c])
            out.append(x.alias(c))
        for c in self.categorical:
            filled = F.coalesce(F.col(c), F.lit(self.modes[c]))
            for v in self.levels[c]:
                out.append(F.coalesce((filled == F.lit(v)).cast("double"), F.lit(0.0))
                           .alias(f"{c}={v}"))
        return out

    def encode(self, df: DataFrame, keep: list[str], scale: bool = True) -> DataFrame:
        return df.select(*keep, *self.columns(scale))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "Encoder":
        return Encoder(**json.loads(text))


def fit_encoder(train: DataFrame, numeric=NUMERIC, categorical=CATEGORICAL) -> Encoder:
    """Medians, means, population deviations, modes and levels from the training rows."""
    numeric, categorical = list(numeric), list(categorical)
    require_columns(train, numeric + categorical + [LABEL], "training rows")
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in numeric)
    long = train.selectExpr(f"stack({len(numeric)}, {stack}) as (feature, value)")
    medians = {k: v[0] for k, v in exact_percentiles_by(long, "feature", "value", [0.5]).items()}
    medians = {c: (medians.get(c) if medians.get(c) is not None else 0.0) for c in numeric}
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in numeric]
    moments = train.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                        *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).first()
    means = {c: float(moments[f"m{i}"] or 0.0) for i, c in enumerate(numeric)}
    scales = {}
    for i, c in enumerate(numeric):
        s = moments[f"s{i}"]
        scales[c] = float(s) if s else 1.0
    cstack = ", ".join(f"'{c}', `{c}`" for c in categorical)
    counts = (train.selectExpr(f"stack({len(categorical)}, {cstack}) as (feature, value)")
                   .filter(F.col("value").isNotNull())
                   .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).collect())
    modes, levels = {}, {}
    for c in categorical:
        rows = [(r["n"], r["value"]) for r in counts if r["feature"] == c]
        modes[c] = min(rows, key=lambda t: (-t[0], t[1]))[1] if rows else None
        levels[c] = sorted({v for _, v in rows})
    return Encoder(numeric, medians, means, scales, categorical, modes, levels)


def encoded_long(encoded: DataFrame, names: list[str], keys=KEYS) -> DataFrame:
    """One row per record and encoded feature: keys, feature, value."""
    return encoded.unpivot(list(keys), names, "feature", "value")


def class_weights(train: DataFrame, label: str = LABEL) -> dict[int, float]:
    """Balanced weights ``n / (2 * rows of the class)``."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    return {k: n / (len(counts) * v) for k, v in counts.items()}


def with_vectors(df: DataFrame, names: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=names, outputCol="features",
                           handleInvalid="keep").transform(df)


def _weighted(train: DataFrame, weights: dict[int, float]) -> DataFrame:
    w = None
    for k, v in weights.items():
        cond = F.col(LABEL) == k
        w = F.when(cond, F.lit(v)) if w is None else w.when(cond, F.lit(v))
    return train.withColumn("w", w).withColumn("label", F.col(LABEL).cast("double"))


# training ---------------------------------------------------------------------

def train_logistic(train_encoded: DataFrame, names: list[str], tolerance: float = 1e-10,
                   iterations: int = 1000) -> LogisticRegressionModel:
    """L2 logistic regression with balanced weights, minimising
    ``0.5 |b|^2 + sum(weight * log-loss)``; MLlib scales the loss by the weight
    total (``n`` for balanced weights), hence ``regParam = 1 / n``."""
    weights = class_weights(train_encoded)
    n = train_encoded.count()
    data = with_vectors(_weighted(train_encoded, weights), names)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                            regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                            maxIter=iterations, tol=tolerance, fitIntercept=True, family="binomial")
    return lr.fit(data)


def coefficient_table(model: LogisticRegressionModel, names: list[str], spark) -> DataFrame:
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def train_random_forest(train_unscaled: DataFrame, names: list[str]):
    """300 trees, depth 8, at least 5 rows per leaf, balanced weights, seed 42."""
    data = with_vectors(_weighted(train_unscaled, class_weights(train_unscaled)), names)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="w",
                                numTrees=300, maxDepth=8, minInstancesPerNode=5, seed=42,
                                featureSubsetStrategy="sqrt")
    return rf.fit(data)


def train_gradient_boosting(train_unscaled: DataFrame, names: list[str]):
    """200 rounds of depth-3 trees, learning rate 0.05, log-loss, unweighted, seed 42."""
    data = with_vectors(train_unscaled.withColumn("label", F.col(LABEL).cast("double")), names)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=200, stepSize=0.05,
                        maxDepth=3, seed=42, lossType="logistic")
    return gbt.fit(data)


def positive_probability(model, encoded: DataFrame, names: list[str],
                         out: str = "probability") -> DataFrame:
    scored = model.transform(with_vectors(encoded, names))
    keep = [c for c in encoded.columns if c not in names]
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def load_model(kind: str, path: str):
    return {"logistic_regression": LogisticRegressionModel,
            "random_forest": RandomForestClassificationModel,
            "gradient_boosting": GBTClassificationModel}[kind].load(path)


# evaluation -------------------------------------------------------------------

def precision_recall_curve(pairs: DataFrame, score: str = "score",
                           label: str = "label") -> DataFrame:
    """Precision, recall and F1 at every distinct score (positive at ``score >= s``)."""
    per_score = pairs.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.count(F.lit(1)).alias("n"))
    per_score = per_score.withColumn("neg", F.col("n") - F.col("pos"))
    cum = running_totals(per_score, [F.col("threshold").desc()],
                         {"tp": F.col("pos"), "fp": F.col("neg")})
    positives = pairs.agg(F.sum(F.col(label).cast("long"))).first()[0] or 0
    tp, fp = F.col("tp").cast("long"), F.col("fp").cast("long")
    precision = tp / (tp + fp)
    recall = tp / F.lit(positives) if positives else F.lit(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)) \
          .otherwise(0.0)
    return cum.select("threshold", tp.alias("tp"), fp.alias("fp"),
                      precision.cast("double").alias("precision"),
                      recall.cast("double").alias("recall"), f1.cast("double").alias("f1"))


def choose_threshold(curve: DataFrame, floor: float = PRECISION_FLOOR) -> dict:
    """Best recall among points meeting the precision floor, else best F1."""
    met = curve.filter(F.col("precision") >= floor)
    best = met.orderBy(F.col("recall").desc(), F.col("f1").desc(), F.col("precision").desc(),
                       F.col("threshold").asc()).limit(1).collect()
    floor_met = bool(best)
    if not best:
        best = curve.orderBy(F.col("f1").desc(), F.col("recall").desc(),
                             F.col("precision").desc(), F.col("threshold").asc()).limit(1).collect()
    r = best[0]
    return {"threshold": float(r["threshold"]), "precision": float(r["precision"]),
            "recall": float(r["recall"]), "f1": float(r["f1"]), "floor_met": floor_met}


def evaluate_classifier(pairs: DataFrame, threshold: float, score: str = "score",
                        label: str = "label") -> dict:
    """Confusion counts and metrics at ``score >= threshold``; exact ROC-AUC with ties as half."""
    pos = F.col(label) == 1
    hit = F.col(score) >= F.lit(threshold)
    c = pairs.agg(F.count_if(~pos & ~hit).alias("tn"), F.count_if(~pos & hit).alias("fp"),
                  F.count_if(pos & ~hit).alias("fn"), F.count_if(pos & hit).alias("tp")).first()
    tn, fp, fn, tp = (int(c[k]) for k in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return {"threshold": threshold, "accuracy": (tp + tn) / n if n else 0.0,
            "precision": precision, "recall": recall, "f1": f1,
            "roc_auc": roc_auc(pairs, score, label), "tn": tn, "fp": fp, "fn": fn, "tp": tp}


def roc_auc(pairs: DataFrame, score: str = "score", label: str = "label") -> float:
    """Chance that a random positive outscores a random negative (ties half); 0 if a class is absent."""
    per_score = pairs.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.count(F.lit(1)).alias("n"))
    per_score = per_score.withColumn("neg", F.col("n") - F.col("pos"))
    cum = running_totals(per_score, [F.col("s").asc()], {"neg_upto": F.col("neg")})
    r = cum.agg(F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") * 0.5)).alias("u"),
                F.sum("pos").alias("p"), F.sum("neg").alias("q")).first()
    p, q = (r["p"] or 0), (r["q"] or 0)
    return float(r["u"]) / (p * q) if p and q else 0.0


def select_model(candidates: list[dict], floor: float = PRECISION_FLOOR) -> int:
    """Index of the chosen candidate: best (recall, AUC, F1) above the floor, else (F1, recall, AUC)."""
    ok = [i for i, m in enumerate(candidates) if m["precision"] >= floor]
    if ok:
        return max(ok, key=lambda i: (candidates[i]["recall"], candidates[i]["roc_auc"],
                                      candidates[i]["f1"], -i))
    return max(range(len(candidates)), key=lambda i: (candidates[i]["f1"],
                                                      candidates[i]["recall"],
                                                      candidates[i]["roc_auc"], -i))


# scoring ----------------------------------------------------------------------

def risk_band(p, t) -> F.Column:
    """Critical at ``max(t + 0.25, 0.75)``; High Risk at ``t``; Watch at ``max(0.6 t, 0.25)``."""
    p = F.col(p) if isinstance(p, str) else p
    t = F.col(t) if isinstance(t, str) else F.lit(t)
    return (F.when(p >= F.greatest(t + 0.25, F.lit(0.75)), "Critical")
             .when(p >= t, "High Risk")
             .when(p >= F.greatest(t * 0.6, F.lit(0.25)), "Watch")
             .otherwise("Low"))


def score_rows(scored: DataFrame, probability: str, threshold: float, version: str) -> DataFrame:
    p = F.col(probability)
    return scored.select(
        *KEYS, p.cast("double").alias("risk_probability"),
        F.lit(threshold).cast("double").alias("decision_threshold"),
        (p >= F.lit(threshold)).cast("int").alias("predicted_high_margin_risk"),
        risk_band(p, threshold).alias("predicted_risk_band"),
        F.lit(version).alias("model_version"))


# A fixed linear scorer on the margin-risk rate, used to check the scoring and
# explanation steps independently of a fit.
STANDIN_SLOPE = 20.0
STANDIN_INTERCEPT = -2.0
STANDIN_THRESHOLD = 0.3932


def standin_scores(features: DataFrame) -> DataFrame:
    p = sigmoid(F.lit(STANDIN_SLOPE) * F.col("margin_risk_rate") + F.lit(STANDIN_INTERCEPT))
    return score_rows(features.withColumn("_p", p), "_p", STANDIN_THRESHOLD, "standin_linear")


def clipped_score(column: str) -> F.Column:
    return clip(F.col(column), 0.0, 1.0)
