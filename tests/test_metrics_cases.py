"""Metric values worked out by hand, and metrics against brute-force definitions."""

from __future__ import annotations

import math
import random

import pytest

from lapselens.operators import metrics, ranking

Y = [1, 0, 1, 0, 1, 0, 0, 0, 0, 0]
P = [0.9, 0.8, 0.8, 0.6, 0.5, 0.5, 0.3, 0.2, 0.2, 0.1]


def _frame(spark, ys, ps, group="g"):
    rows = [(group, i + 1, 1, y, p) for i, (y, p) in enumerate(zip(ys, ps))]
    return spark.createDataFrame(rows, "grp string, policy_id long, tenure_qtr long, y_true int, y_prob double")


def test_hand_worked_report(spark):
    df = _frame(spark, Y, P)
    r = metrics.classification_report(df, ["grp"], ["policy_id", "tenure_qtr"]).first()
    assert r["pr_auc"] == pytest.approx(13 / 18)
    assert r["roc_auc"] == pytest.approx(6 / 7)
    assert r["brier"] == pytest.approx(0.173)
    assert r["precision_at_10"] == pytest.approx(1.0)
    assert r["base_rate"] == pytest.approx(0.3)
    assert r["lift_at_decile"] == pytest.approx(10 / 3)
    pk = metrics.precision_at_k(df, ["grp"], ["policy_id", "tenure_qtr"], 0.25).first()
    assert pk["k"] == 2 and pk["precision"] == pytest.approx(0.5)


def test_all_negative_group(spark):
    df = _frame(spark, [0] * 10, P)
    r = metrics.classification_report(df, ["grp"], ["policy_id", "tenure_qtr"]).first()
    assert math.isnan(r["roc_auc"]) and r["pr_auc"] == 0.0
    assert math.isinf(r["lift_at_decile"])


def _brute_ap(ys, ps):
    pos = sum(ys)
    if pos == 0:
        return 0.0
    total = 0.0
    for t in sorted(set(ps), reverse=True):
        sel = [y for y, p in zip(ys, ps) if p >= t]
        at = [y for y, p in zip(ys, ps) if p == t]
        total += sum(at) * (sum(sel) / len(sel))
    return total / pos


def _brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_tied_scores_match_brute_force_and_ignore_partitioning(spark):
    rng = random.Random(7)
    ys = [1 if rng.random() < 0.2 else 0 for _ in range(600)]
    ps = [round(rng.random(), 1) for _ in range(600)]
    df = _frame(spark, ys, ps).repartition(7)
    r = metrics.ranking_summary(metrics.score_steps(df, ["grp"]), ["grp"]).first()
    assert r["pr_auc"] == pytest.approx(_brute_ap(ys, ps))
    assert r["roc_auc"] == pytest.approx(_brute_auc(ys, ps))
    order = sorted(range(600), key=lambda i: (-ps[i], i + 1))
    k = max(1, round(600 * 0.1))
    expect = sum(ys[i] for i in order[:k]) / k
    got = metrics.precision_at_k(df, ["grp"], ["policy_id", "tenure_qtr"]).first()["precision"]
    assert got == pytest.approx(expect)


def test_lift_bins_and_calibration(spark):
    rng = random.Random(3)
    n = 53
    ys = [1 if rng.random() < 0.3 else 0 for _ in range(n)]
    ps = [round(rng.random(), 2) for _ in range(n)]
    df = _frame(spark, ys, ps)
    lt = {r["decile"]: r["count"] for r in metrics.lift_table(df, ["grp"], ["policy_id", "tenure_qtr"]).collect()}
    order = sorted(range(n), key=lambda i: (-ps[i], i + 1))
    bins = {}
    for r, _ in enumerate(order, start=1):
        b = max(1, -((-(r - 1) * 10) // (n - 1)))
        bins[f"D{b}"] = bins.get(f"D{b}", 0) + 1
    assert lt == bins
    cal = metrics.calibration_table(df, ["grp"]).collect()
    assert sum(r["count"] for r in cal) == n


def test_bucketed_rank_equals_plain_window(spark):
    rng = random.Random(11)
    rows = [("a" if i % 3 else "b", rng.choice([0.1, 0.5, 0.5, 0.5, 0.9]), i % 17, i, 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, s double, k1 long, k2 long, w double")
    order = [("s", False), ("k1", True), ("k2", True)]
    got = ranking.rank_rows(df, order, ["g"], rows_per_bucket=100, running_sums={"cw": "w"})
    want = ranking.rank_rows_plain(df, order, ["g"])
    a = {(r["g"], r["k2"]): (r["rank"], r["cw"]) for r in got.collect()}
    b = {(r["g"], r["k2"]): r["rank"] for r in want.collect()}
    assert {k: v[0] for k, v in a.items()} == b
    assert all(v[1] == pytest.approx(float(v[0])) for v in a.values())


def test_bucketed_rank_spreads_exact_copies(spark):
    rows = [("a", 0.5, 7)] * 900 + [("a", float(i % 5) / 10, i) for i in range(300)] + [("b", 0.5, 7)] * 50
    df = spark.createDataFrame(rows, "g string, s double, k long")
    got = ranking.rank_rows(df, [("s", False), ("k", True)], ["g"], rows_per_bucket=64, spread_ties=True).collect()
    for g in ("a", "b"):
        ranked = sorted((r["rank"], -r["s"], r["k"]) for r in got if r["g"] == g)
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1))
        keys = [(r[1], r[2]) for r in ranked]
        assert keys == sorted(keys)


@pytest.mark.parametrize("digits", [1, 6])
def test_scores_without_events_need_no_rank(spark, monkeypatch, digits):
    rng = random.Random(11)
    ys = [1 if rng.random() < 0.05 else 0 for _ in range(3000)]
    ps = [round(rng.random(), digits) for _ in range(3000)]
    df = _frame(spark, ys, ps).union(_frame(spark, [0] * 10, P, "none")).localCheckpoint()
    # Many small ranges, so that equal scores lie in several of them.
    monkeypatch.setattr(metrics, "ROWS_PER_BUCKET", 100)
    steps = metrics.score_steps(df, ["grp"], events_only=True)
    found, every = ({r["grp"]: r for r in metrics.ranking_summary(s, ["grp"]).collect()} for s in (steps, metrics.score_steps(df, ["grp"])))
    assert steps.count() <= sum(ys) + 2 * 32
    for column in ("n", "positives", "pr_auc", "roc_auc"):
        assert found["g"][column] == pytest.approx(every["g"][column], rel=1e-12)
    assert found["g"]["pr_auc"] == pytest.approx(_brute_ap(ys, ps)) and found["g"]["roc_auc"] == pytest.approx(_brute_auc(ys, ps))
    assert found["none"]["n"] == 10 and found["none"]["pr_auc"] == 0.0 and math.isnan(found["none"]["roc_auc"])


def test_scores_are_not_gathered_by_group(spark, monkeypatch):
    # Rows of one large group must stay spread over tasks, however many distinct scores there are.
    monkeypatch.setattr(metrics, "BROADCAST_MAX_ROWS", 1, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        steps = metrics.score_steps(_frame(spark, Y, P), ["grp"])
        plan = steps._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert {r["p_tot"] for r in steps.collect()} == {3}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
