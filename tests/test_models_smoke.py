"""Jobs without a fixed result: calibration, competing risks, segment models, network scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lapselens.config import TrainingSettings
from lapselens.plans import evaluation, models


def test_isotonic_is_monotone_and_bounded(spark, sf001):
    rows = evaluation.calibrate_isotonic(spark, sf001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model_name"], []).append((r["y_prob"], r["calibrated"], r["n"], r["positives"]))
    for pts in by_model.values():
        pts.sort()
        fitted = [c for _, c, _, _ in pts]
        assert all(0.0 <= c <= 1.0 for c in fitted)
        assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))
        # The fit keeps the overall event rate (least squares with weights).
        total = sum(n for _, _, n, _ in pts)
        assert sum(c * n for _, c, n, _ in pts) / total == pytest.approx(sum(p for *_, p in pts) / total, abs=1e-9)


def test_temperature_lowers_validation_log_loss(spark, sf001):
    for r in evaluation.calibrate_temperature(spark, sf001).collect():
        assert r["temperature"] > 0
        assert r["val_log_loss_after"] <= r["val_log_loss_before"] + 1e-9


def test_competing_risk_probabilities_sum_to_one(spark, sf001):
    df = models.competing_risk_scores(spark, sf001)
    total = F.col("p_stay") + F.col("p_surrender") + F.col("p_death") + F.col("p_other")
    bad = df.filter(F.abs(total - 1.0) > 1e-9).count()
    assert bad == 0 and df.count() > 0


def test_segment_models_score_every_current_snapshot(spark, sf001):
    from lapselens.operators.point_in_time import latest_snapshots
    from lapselens.sources.tables import read_table

    scored = models.segment_models(spark, sf001)
    keys = latest_snapshots(read_table(spark, sf001, "policy_snapshots")).count()
    assert scored.count() == keys
    assert scored.filter((F.col("lapse_prob") < 0) | (F.col("lapse_prob") > 1)).count() == 0


def test_network_scores_every_panel_row(spark, sf001):
    df = models.score_embedding_mlp(spark, sf001, settings=TrainingSettings(epochs=2))
    probs = [r["lapse_prob"] for r in df.select("lapse_prob").collect()]
    assert probs and all(0.0 <= p <= 1.0 and not math.isnan(p) for p in probs)
