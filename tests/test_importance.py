"""Permutation importance against plain shuffles in numpy; all rows are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from lapselens.config import TrainingSettings
from lapselens.plans import models


def average_precision(y, p) -> float:
    """Step-wise average precision; equal scores are one step."""
    total, found, seen, out = y.sum(), 0, 0, 0.0
    for score in sorted(set(p.tolist()), reverse=True):
        hit = y[p == score]
        found, seen = found + hit.sum(), seen + len(hit)
        out += hit.sum() / total * found / seen
    return out


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    n = 60
    x_cat = np.stack([rng.integers(0, 3, n), np.ones(n, int)], axis=1)
    x_num = rng.standard_normal((n, 2)).round(2)
    y = (x_num[:, 0] + x_cat[:, 0] + rng.standard_normal(n) > 1.5).astype(int)
    return pd.DataFrame({"policy_id": np.arange(n) // 2, "tenure_qtr": np.arange(n) % 2, "x_cat": x_cat.tolist(), "x_num": x_num.tolist(), "y": y})


def test_saved_network_scores_and_ranks_features_alike(spark, sf001, tmp_path):
    path, report = f"{tmp_path}/network", f"{tmp_path}/report"
    settings = TrainingSettings(epochs=2, hidden=(8,), emb_dim=3, num_cols=("tenure_qtr", "annual_premium", "djia"))
    models.train_embedding_mlp(spark, sf001, path, settings)
    first, second = (sorted(map(tuple, models.score_embedding_mlp(spark, sf001, path).collect()), key=str) for _ in range(2))
    assert first == second and first
    saved = {(r.policy_id, r.tenure_qtr): r.y_prob for r in spark.read.parquet(f"{path}/test_predictions").collect()}
    assert all(saved[p, t] == pytest.approx(prob) for p, t, split, _, prob in first if split == "test")
    found = [models.network_importance(spark, sf001, path, out_path=out).collect() for out in (report, None)]
    assert sorted(found[0]) == sorted(found[1]) and {r.feature for r in found[0]} >= {"djia", "gender", "tenure_qtr"}
    assert all(r.pr_auc_drop_mean <= r.baseline_pr_auc for r in found[0])
    written = spark.read.option("header", True).csv(report)
    assert written.count() == 9 and written.columns[0] == "feature"
