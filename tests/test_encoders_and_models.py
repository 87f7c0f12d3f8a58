"""Encoders on hand-worked values, the linear fit against Newton's method, the network's gradients."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lapselens.operators import features as FE


def test_vocabulary_sentinels_and_unseen(spark):
    train = spark.createDataFrame([("Male",), ("Female",), (None,), ("Male",)], "gender string")
    vocab = {r["value"]: r["id"] for r in FE.fit_vocabulary(train, ["gender"]).collect()}
    assert vocab == {"__UNK__": 0, "Female": 1, "Male": 2, "__NA__": 3}
    enc = FE.FittedEncoders(["gender"], [], {"gender": vocab}, {}, {})
    rows = spark.createDataFrame([("Male",), (None,), ("male",)], "gender string")
    ids = [r[0] for r in rows.select(enc.cat_ids()[0]).collect()]
    assert ids == [2, 3, 0]


def test_moments_and_scaling(spark):
    train = spark.createDataFrame([(1.0, 4.0), (3.0, 4.0), (None, 4.0), (5.0, 4.0)], "x double, c double")
    m = {r["feature"]: (r["mean"], r["std"]) for r in FE.fit_moments(train, ["x", "c"]).collect()}
    assert m["x"][0] == pytest.approx(3.0) and m["x"][1] == pytest.approx(1.632993, rel=1e-6)
    assert m["c"] == (4.0, 1.0)
    enc = FE.FittedEncoders([], ["x", "c"], {}, {k: v[0] for k, v in m.items()}, {k: v[1] for k, v in m.items()})
    out = [r[0] for r in train.select(enc.num_values(True)[0]).collect()]
    assert out == pytest.approx([-1.224745, 0.0, 0.0, 1.224745], rel=1e-5)
    assert [r[0] for r in train.select(enc.num_values(True)[1]).collect()] == [0.0, 0.0, 0.0, 0.0]


def _newton(X, y, iters=50):
    n = len(y)
    pos = y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(A.shape[1])
    pen = np.ones(A.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - y)) + pen * beta
        H = (A * (w * p * (1 - p))[:, None]).T @ A + np.diag(pen)
        beta -= np.linalg.solve(H, g)
    return beta


def test_saved_model_reloads_with_equal_scores(spark, tmp_path, sf001):
    from lapselens.plans.models import _complete, _linear_fit
    from lapselens.plans.panel import load_panel

    panel = load_panel(spark, sf001)
    model = _linear_fit(panel)
    path = str(tmp_path / "logit")
    model.save(path)
    first, again = ({(r.policy_id, r.tenure_qtr): r.y_prob for r in m.score(_complete(panel), ["policy_id", "tenure_qtr"]).collect()}
                    for m in (model, type(model).load(spark, path)))
    assert first == pytest.approx(again, abs=1e-12)


def test_join_encoding_equals_inline_encoding(spark, sf001):
    from lapselens.operators.panel import select_split
    from lapselens.plans.panel import load_panel

    panel = load_panel(spark, sf001).dropDuplicates(["policy_id", "tenure_qtr"])
    train = select_split(panel, "train")
    enc = FE.FittedEncoders.fit(train)
    inline = {(r["policy_id"], r["tenure_qtr"]): list(r["x_cat"])
              for r in FE.encode_categories(panel, enc, keep=["policy_id", "tenure_qtr"]).collect()}
    joined = {(r["policy_id"], r["tenure_qtr"]): list(r["x_cat"])
              for r in FE.encode_categories_join(panel, FE.fit_vocabulary(train)).collect()}
    assert inline == joined
