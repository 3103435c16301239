"""Calibrated probabilities keep their laws."""

from shelfscope import queries
from tests.oracle import data_dir


def test_folds_are_even_and_probabilities_rise_with_scores(spark):
    base = data_dir("sf0.001")
    rows = queries.calibrated_margin_risk(spark, base).toPandas()
    assert len(rows) == queries.margin_risk_features(spark, base).count()
    stores = rows.fillna({"store_id": ""}).groupby("store_id")["fold"].agg(["nunique", "first"])
    assert (stores["nunique"] == 1).all() and stores["first"].value_counts().agg(lambda n: n.max() - n.min()) <= 1
    assert rows[["raw_probability", "risk_probability"]].stack().between(0, 1).all()
    for _, fold in rows.sort_values("raw_probability").groupby("fold"):
        assert fold["risk_probability"].is_monotonic_increasing and fold["decision_threshold"].nunique() == 1
    assert (rows["predicted_high_margin_risk"] == (rows["risk_probability"] >= rows["decision_threshold"])).all()
    known = rows.dropna(subset="high_margin_risk_next_year")
    assert len(known) < 200 or abs(known["risk_probability"].mean() - known["high_margin_risk_next_year"].mean()) < 0.1
