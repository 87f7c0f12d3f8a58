"""Learned surrender probabilities and the contacts they pay for; all scores are made up."""

from __future__ import annotations

import numpy as np
import pytest

from lapselens.operators import calibration, outreach
from lapselens.plans import operations


def least_squares_map(scores, y) -> tuple[list[float], list[float]]:
    """Distinct scores and their non-decreasing means, by merging neighbours that fall."""
    blocks = []
    for s in sorted(set(scores)):
        blocks.append([[s], [b for a, b in zip(scores, y) if a == s]])
        while len(blocks) > 1 and np.mean(blocks[-2][1]) >= np.mean(blocks[-1][1]):
            xs, ys = blocks.pop()
            blocks[-1][0] += xs
            blocks[-1][1] += ys
    return [s for xs, _ in blocks for s in xs], [float(np.mean(ys)) for xs, ys in blocks for _ in xs]


def test_map_equals_pooled_means_between_at_and_beyond_scores(spark):
    rng = np.random.default_rng(8)
    scores = np.round(rng.uniform(0.2, 0.8, 200), 2).tolist()
    y = [int(rng.random() < s * s) for s in scores]
    learned = calibration.probability_map(spark.createDataFrame(list(zip(scores, y)), "y_prob double, y_true int"))
    x = [0.0, 1.0, 0.05, 0.95, *rng.uniform(0, 1, 200).tolist(), *scores]
    rows = spark.createDataFrame(list(enumerate(x)), "id long, risk double")
    found = {r.id: r.p for r in calibration.look_up_probability(rows, learned, "risk", "p").collect()}
    expected = np.interp(x, *least_squares_map(scores, y))
    assert [found[i] for i in range(len(x))] == pytest.approx(expected.tolist(), abs=1e-12)


def test_contacts_end_with_budget_and_value(spark):
    learned = calibration.probability_map(spark.createDataFrame([(0.2, 0), (0.6, 1)], "y_prob double, y_true int"))
    run = spark.createDataFrame([(1, 0.6), (2, 0.4), (3, 0.6), (4, 0.2), (5, None), (6, 0.3), (7, 0.9)], "policy_id long, lapse_risk double")

    def contacts(cost, budget):
        return [(r.policy_id, r.rank, round(r.surrender_probability, 6), round(r.expected_value, 6))
                for r in outreach.calibrated_outreach(run, learned, 100.0, 0.5, cost, budget).orderBy("rank").collect()]

    assert contacts(20.0, 59.0) == [(7, 1, 1.0, 30.0), (1, 2, 1.0, 30.0)]
    assert contacts(20.0, 500.0) == [(7, 1, 1.0, 30.0), (1, 2, 1.0, 30.0), (3, 3, 1.0, 30.0), (2, 4, 0.5, 5.0)]
    assert [c[0] for c in contacts(0.0, 1.0)] == [7, 1, 3, 2, 6]
    assert contacts(20.0, 5.0) == []
    nothing = calibration.probability_map(spark.createDataFrame([], "y_prob double, y_true int"))
    assert outreach.calibrated_outreach(run, nothing, 100.0, 0.5, 20.0, 500.0).collect() == []


def test_map_is_saved_with_model_and_run_date(spark, sf001, tmp_path):
    rows = operations.calibrated_outreach(spark, sf001, map_path=f"{tmp_path}/map").collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1)) and len(rows) <= 100
    assert all(r.expected_value == pytest.approx(1000 * r.surrender_probability - 10) for r in rows)
    saved = spark.read.parquet(f"{tmp_path}/map")
    assert [tuple(map(str, r)) for r in saved.select("model_name", "as_of_date").distinct().collect()] == [("logit_base", "2008-12-31")]
    assert operations.calibrated_outreach(spark, sf001, as_of_date="2007-12-31").collect() == []
