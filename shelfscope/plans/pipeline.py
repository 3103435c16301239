"""The margin-risk pipeline over one set of raw tables.

``MarginRiskPipeline`` builds the feature table once (checkpointed in the
shared folder, which cuts the long mart lineage and survives executor loss),
fits the encoder on the training rows and exposes every later step as a
lazily built, cached attribute. Models are saved together with their encoder,
and reused only for the very version of the raw tables that they were fitted on.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import join_same_keys
from shelfscope.plans import explain, features as feat, model as mdl, tree_shap
from shelfscope.plans.warehouse import Warehouse
from shelfscope.session import output_path
from shelfscope.sources import sinks, versions
from shelfscope.sources.tables import RAW_TABLES, Tables

TRAIN_YEAR = 2023
TEST_YEAR = 2024
# The raw tables that features and labels come from.
INPUT_TABLES = tuple(t for t in RAW_TABLES if t != "dim_promotion")


class MarginRiskPipeline:
    def __init__(self, spark: SparkSession, base: str, train_year: int = TRAIN_YEAR,
                 test_year: int = TEST_YEAR):
        self.spark = spark
        self.base = base
        self.w = Warehouse(Tables(spark, base))
        self.train_year = train_year
        self.test_year = test_year

    # features ------------------------------------------------------------
    @cached_property
    def inventory_features(self) -> DataFrame:
        return feat.inventory_features(self.w.mart_inventory_health)

    @cached_property
    def fulfillment_features(self) -> DataFrame:
        return feat.fulfillment_features(self.w.mart_fulfillment_reliability)

    @cached_property
    def supplier_features(self) -> DataFrame:
        return feat.supplier_features(self.w.mart_supplier_performance)

    @cached_property
    def features(self) -> DataFrame:
        built = feat.margin_risk_features(self.w.mart_store_category_profitability,
                                          self.inventory_features, self.fulfillment_features,
                                          self.supplier_features)
        return self._materialise(built)

    @cached_property
    def labels(self) -> DataFrame:
        return self._materialise(feat.next_year_label(self.features))

    @cached_property
    def labelled(self) -> DataFrame:
        return feat.labelled_features(self.features, self.labels)

    @cached_property
    def split(self) -> DataFrame:
        return feat.chronological_split(self.labels, self.train_year, self.test_year)

    def _rows(self, side: str) -> DataFrame:
        year = self.train_year if side == "train" else self.test_year
        return self.labelled.filter((F.col("fiscal_year") == year) & F.col(feat.LABEL).isNotNull())

    @cached_property
    def train_rows(self) -> DataFrame:
        self.split  # an empty training or test year is an error
        return self._rows("train")

    @cached_property
    def test_rows(self) -> DataFrame:
        return self._rows("test")

    def _materialise(self, df: DataFrame) -> DataFrame:
        output_path(self.spark)
        return df.checkpoint(eager=True)

    # encoding ------------------------------------------------------------
    @cached_property
    def encoder(self) -> mdl.Encoder:
        """The encoder of all models of this input version."""
        path = self.model_dir("encoder.json")
        if self._exists(path):
            return mdl.Encoder(**self._read_json(path))
        fitted = mdl.fit_encoder(self.train_rows)
        self._write_json(path, json.loads(fitted.to_json()))
        return fitted

    @property
    def names(self) -> list[str]:
        return self.encoder.encoded_names

    def encoded(self, rows: DataFrame, scale: bool = True) -> DataFrame:
        keep = list(feat.KEYS) + ([feat.LABEL] if feat.LABEL in rows.columns else [])
        return self.encoder.encode(rows, keep, scale)

    @cached_property
    def encoded_all(self) -> DataFrame:
        return self._materialise(self.encoded(self.labelled))

    # models --------------------------------------------------------------
    @cached_property
    def logistic(self):
        """The saved logistic model; fitted and saved first when there is none."""
        path = self.model_dir("logistic")
        if not self._exists(path):
            return self.fit_logistic()
        return mdl.load_model("logistic_regression", path)

    def fit_logistic(self):
        """Fit the logistic model anew and save it."""
        model = mdl.train_logistic(self.encoded(self.train_rows), self.names)
        model.write().overwrite().save(self.model_dir("logistic"))
        self.__dict__["logistic"] = model
        return model

    def _exists(self, path: str) -> bool:
        """Whether a model or file was saved there; only a missing path means no."""
        return versions.read_or_none(lambda: self.spark.read.text(path, recursiveFileLookup=True)) is not None

    @cached_property
    def random_forest(self):
        return self._saved_trees("random_forest")

    @cached_property
    def gradient_boosting(self):
        return self._saved_trees("gradient_boosting")

    def _saved_trees(self, name: str):
        path = self.model_dir(name)
        return mdl.load_model(name, path) if self._exists(path) else self.fit_trees(name)

    def fit_trees(self, name: str):
        """Fit a tree model anew and save it."""
        train = {"random_forest": mdl.train_random_forest, "gradient_boosting": mdl.train_gradient_boosting}[name]
        model = train(self.encoded(self.train_rows, scale=False), self.names)
        model.write().overwrite().save(self.model_dir(name))
        self.__dict__[name] = model
        return model

    def candidate(self, name: str):
        return getattr(self, {"logistic_regression": "logistic",
                              "random_forest": "random_forest",
                              "gradient_boosting": "gradient_boosting"}[name])

    def probabilities(self, name: str, rows: DataFrame) -> DataFrame:
        scaled = name == "logistic_regression"
        return mdl.positive_probability(self.candidate(name), self.encoded(rows, scaled),
                                        self.names)

    def coefficients(self) -> dict[str, float]:
        return dict(zip(self.names, (float(c) for c in self.logistic.coefficients.toArray())))

    # model selection -----------------------------------------------------
    def evaluate_candidates(self) -> list[dict]:
        out = []
        for name in mdl.MODEL_NAMES:
            pairs = self.probabilities(name, self.test_rows).select(
                F.col("probability").alias("score"), F.col(feat.LABEL).alias("label"))
            pairs = self._materialise(pairs)
            chosen = mdl.choose_threshold(mdl.precision_recall_curve(pairs))
            metrics = mdl.evaluate_classifier(pairs, chosen["threshold"])
            out.append({"model": name, **metrics, "floor_met": chosen["floor_met"]})
        return out

    def logistic_threshold(self) -> float:
        """Decision threshold of the logistic candidate, tuned on the test year."""
        pairs = self.probabilities("logistic_regression", self.test_rows).select(
            F.col("probability").alias("score"), F.col(feat.LABEL).alias("label"))
        return mdl.choose_threshold(mdl.precision_recall_curve(pairs))["threshold"]

    @cached_property
    def input_version(self) -> str:
        return versions.input_version(self.spark, self.base, INPUT_TABLES)

    def model_dir(self, *parts: str) -> str:
        """Model artefacts of this version of the raw tables."""
        tag = hashlib.sha1(f"{self.base} {self.input_version}".encode()).hexdigest()[:12]
        return output_path(self.spark, "models", "margin_risk", tag, *parts)

    def train_and_save(self) -> list[dict]:
        """Fit the three candidates, tune thresholds on the test year and save the chosen one."""
        self.fit_logistic()
        self.fit_trees("random_forest")
        self.fit_trees("gradient_boosting")
        results = self.evaluate_candidates()
        best = mdl.select_model(results)
        for i, r in enumerate(results):
            r["selected"] = i == best
        chosen = results[best]
        meta = {"model": chosen["model"], "threshold": chosen["threshold"],
                "encoded_features": self.names, "numeric_features": self.encoder.numeric,
                "categorical_features": self.encoder.categorical,
                "encoder": json.loads(self.encoder.to_json()),
                "train_year": self.train_year, "test_year": self.test_year}
        metrics = [{k: v for k, v in r.items()} for r in results]
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        self._write_json(self.model_dir("model_metadata.json"), meta)
        self._write_json(self.model_dir("model_metrics.json"), metrics)
        self._write_json(self.model_dir("runs", f"{stamp}.json"),
                         {"run_at": stamp, "selected": chosen["model"], "metrics": metrics})
        return results

    def _write_json(self, path: str, payload) -> None:
        text = json.dumps(payload, indent=2, default=float)
        self.spark.createDataFrame([(text,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(path)

    def _read_json(self, path: str):
        rows = self.spark.read.text(path, wholetext=True).collect()
        return json.loads(rows[0][0])

    def saved(self) -> tuple[dict, object]:
        """The saved model and its metadata; trains first when none is saved yet."""
        if not self._exists(self.model_dir("model_metadata.json")):
            self.train_and_save()
        meta = self._read_json(self.model_dir("model_metadata.json"))
        return meta, self.candidate(meta["model"])

    # scoring -------------------------------------------------------------
    @cached_property
    def predictions(self) -> DataFrame:
        """Every feature row scored by the saved model, with its label."""
        meta, model = self.saved()
        encoder = mdl.Encoder(**meta["encoder"])
        scaled = meta["model"] == "logistic_regression"
        rows = encoder.encode(self.labelled, list(feat.KEYS), scaled)
        probs = mdl.positive_probability(model, rows, meta["encoded_features"], "_p")
        scored = mdl.score_rows(probs, "_p", meta["threshold"], meta["model"])
        out = join_same_keys(scored, self.labels.select(*feat.KEYS, feat.LABEL), list(feat.KEYS),
                             "left")
        return self._materialise(out)

    # explanation ---------------------------------------------------------
    @cached_property
    def shap(self) -> tuple[DataFrame, dict[str, float], float]:
        coefs = self.coefficients()
        means = explain.background_means(self.encoded_all, self.names)
        wide = explain.shap_wide(self.encoded_all, self.names, coefs, means)
        return wide, means, explain.base_value(float(self.logistic.intercept), coefs, means)

    @property
    def shap_wide(self) -> DataFrame:
        return self.shap[0]

    @cached_property
    def shap_long(self) -> DataFrame:
        return explain.shap_long(self.shap_wide, self.names)

    @cached_property
    def drivers(self) -> DataFrame:
        return explain.top_drivers(self.shap_wide, self.names)

    def tree_shap(self, name: str) -> tuple[DataFrame, float]:
        """Shapley values of a tree model for every feature row, one column per encoded feature, and their base value.

        Feature rows are small but take long to explain, so each core gets a share of them.
        """
        model = self.candidate(name)
        trees = tree_shap.saved_trees(self.spark, name, self.model_dir(name), model.treeWeights)
        rows = self.encoded(self.labelled.select(*self.features.columns), scale=False).repartition(self.spark.sparkContext.defaultParallelism)
        return tree_shap.explain(name, model, trees, rows, self.names), trees.base

    @cached_property
    def selected_shap(self) -> DataFrame:
        """Attributions of the model that gives the predictions, one column per encoded feature."""
        name = self.saved()[0]["model"]
        return self.shap_wide if name == "logistic_regression" else self._materialise(self.tree_shap(name)[0].drop("prediction"))

    @cached_property
    def explained(self) -> DataFrame:
        """The predictions with the drivers of the model that made them."""
        return explain.explained_predictions(self.predictions, explain.top_drivers(self.selected_shap, self.names), self.names)

    def publish(self) -> DataFrame:
        """Replace the three published tables with one shared load time; return a summary."""
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        tables = {
            "margin_risk_predictions": self.predictions,
            "margin_risk_explained_predictions": self.explained,
            "margin_risk_feature_importance": explain.feature_importance(explain.shap_long(self.selected_shap, self.names)),
        }
        counts = []
        for name, df in tables.items():
            clean = sinks.stamp_load_time(finite_doubles(df), loaded_at) \
                .withColumnRenamed("created_at", "loaded_at")
            sinks.replace_table(clean, "published", name)
            stored = sinks.read_back(self.spark, "published", name)
            counts.append(stored.agg(F.count(F.lit(1)).alias("row_count"),
                                     F.max("loaded_at").alias("loaded_at"))
                                .select(F.lit(name).alias("table_name"), "row_count",
                                        "loaded_at"))
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


def finite_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN and +/-infinity in double columns into NULL before publishing."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "double":
            c = F.col(f"`{f.name}`")
            cols.append(F.when(F.isnan(c) | (F.abs(c) == float("inf")), None).otherwise(c)
                        .alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


