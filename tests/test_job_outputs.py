"""Jobs that write: reports, models, predictions, upserted histories, quarantines and views."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lapselens.operators import history
from lapselens.plans import evaluation, models, operations


def test_score_batch_upserts_history_and_keeps_audit(spark, tmp_path, sf001):
    hist = str(tmp_path / "history")
    audit = str(tmp_path / "audit")
    first = operations.score_batch(spark, sf001, history_path=hist, audit_path=audit,
                                   scored_at=dt.datetime(2009, 1, 5, 1, 0, 0))
    n = first.count()
    assert n == first.select("policy_id", "as_of_date").distinct().count()
    assert first.select("scored_at").distinct().count() == 1
    operations.score_batch(spark, sf001, history_path=hist, audit_path=audit,
                           scored_at=dt.datetime(2009, 1, 6, 1, 0, 0))
    current = history.read_current(spark, hist)
    assert current.count() == n
    assert current.agg(F.min("scored_at")).first()[0] == dt.datetime(2009, 1, 6, 1, 0, 0)
    checks = spark.read.parquet(audit)
    assert checks.select("check").distinct().count() == 8


def test_quarantines_name_failed_checks(spark, tmp_path, odd_dir):
    q1 = str(tmp_path / "raw_q")
    counts = {r["check"]: r["failing"] for r in operations.raw_policy_checks(spark, odd_dir, quarantine_path=q1).collect()}
    bad = spark.read.parquet(q1)
    for check, failing in counts.items():
        assert bad.filter(F.array_contains("failed_checks", check)).count() == failing
    q2 = str(tmp_path / "snap_q")
    gates = operations.quality_gates(spark, odd_dir, quarantine_path=q2)
    total = {}
    for r in gates.collect():
        total[r["check"]] = total.get(r["check"], 0) + r["failing"]
    snap_bad = spark.read.parquet(q2)
    for check, failing in total.items():
        assert snap_bad.filter(F.array_contains("failed_checks", check)).count() == failing


def test_feature_view_written_by_run_date(spark, tmp_path, sf001):
    out = str(tmp_path / "view")
    view = operations.feature_view(spark, sf001, out_path=out)
    back = spark.read.parquet(out)
    assert back.count() == view.count()
    assert back.select("feature_version").distinct().count() == 1
    assert any(n.startswith("as_of_date=") for n in os.listdir(out))


def test_train_logistic_writes_model_report_and_predictions(spark, tmp_path, sf001):
    out = str(tmp_path / "logit")
    report = models.train_logistic(spark, sf001, out_path=out)
    assert sorted(r["split"] for r in report.collect()) == ["test", "train", "val"]
    preds = spark.read.parquet(f"{out}/test_predictions")
    assert preds.columns == ["policy_id", "tenure_qtr", "y_true", "y_prob"]
    saved = spark.read.json(f"{out}/metrics")
    assert saved.select("target").first()[0] == "y_surrender_next"
    loaded = models.SparseLogit.load(spark, f"{out}/model")
    assert loaded.coefficients().where("feature = 'intercept'").count() == 1


def test_report_json_nests_splits_per_model(spark, tmp_path, sf001):
    out = str(tmp_path / "report")
    evaluation.classification_report(spark, sf001, out_path=out)
    rows = spark.read.json(out).collect()
    assert {r["model_name"] for r in rows} == {"embed_mlp", "logit_base"}
    assert all(len(r["splits"]) >= 1 for r in rows)


def test_latest_snapshot_rerun_is_stable(spark, tmp_path, sf001):
    out = str(tmp_path / "snap")
    a = operations.latest_snapshot(spark, sf001, out_path=out)
    b = operations.latest_snapshot(spark, sf001, out_path=out)
    assert a.count() == b.count() == a.select("policy_id", "as_of_date").distinct().count()


def test_a_rerun_rewrites_only_its_run_date(spark, tmp_path):
    path, schema = f"{tmp_path}/history", "policy_id long, as_of_date date, model_name string, lapse_risk double, scored_at timestamp"
    key, dates = ["policy_id", "as_of_date", "model_name"], [dt.date(2008, m, 30) for m in (3, 6, 9)]

    def rows(when, dates, risk):
        return spark.createDataFrame([(i, d, "m", risk, dt.datetime(2009, 1, when)) for d in dates for i in range(5)], schema)

    history.upsert_latest(spark, path, rows(2, dates, 0.1), key, "scored_at", "as_of_date")
    before = {r[0] for r in history.read_current(spark, path).select(F.input_file_name()).distinct().collect()}
    merged = history.upsert_latest(spark, path, rows(3, dates[1:2], 0.9).union(rows(1, dates[1:2], 0.5)), key, "scored_at", "as_of_date")
    after = {r[0] for r in merged.select(F.input_file_name()).distinct().collect()}
    assert {f for f in before if "2008-06-30" not in f} == {f for f in after & before}
    assert {(r.as_of_date, r.lapse_risk) for r in merged.collect()} == {(dates[0], 0.1), (dates[1], 0.9), (dates[2], 0.1)}
    assert merged.count() == 15 and merged.columns == rows(2, dates, 0.1).columns
    assert history.upsert_latest(spark, path, rows(2, [], 0.1), key, "scored_at", "as_of_date").count() == 15
