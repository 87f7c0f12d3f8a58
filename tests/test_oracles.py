"""Each job against its DuckDB statement, on the dirty tables and a clean scale."""

from __future__ import annotations

import pytest

from lapselens.plans import book, drivers, evaluation, features, operations, panel, streams
from tests.conftest import assert_same_rows, duck_query

JOBS = [
    (panel, "build_panel"), (panel, "policy_exposure"), (panel, "detect_duration_scale"),
    (panel, "split_summary"), (panel, "target_profile"), (panel, "hazard_by_tenure"), (panel, "segment_rates"),
    (panel, "survival_curve"),
    (features, "fit_vocabulary"), (features, "fit_moments"), (features, "category_cardinalities"),
    (features, "class_weights"), (features, "encode_categories"), (features, "impute_standardize"),
    (features, "assemble_features"),
    (evaluation, "average_precision"), (evaluation, "roc_auc"), (evaluation, "brier_score"),
    (evaluation, "precision_at_k"), (evaluation, "lift_at_decile"), (evaluation, "classification_report"),
    (evaluation, "compare_models"), (evaluation, "pr_curve"), (evaluation, "lift_table"),
    (evaluation, "calibration_table"),
    (drivers, "top_coefficients"), (drivers, "top_drivers"),
    (operations, "latest_snapshot"), (operations, "dedupe_payments"), (operations, "score_history_upsert"),
    (operations, "payment_features"), (operations, "service_features"), (operations, "term_features"),
    (operations, "feature_view"), (operations, "macro_enrich"), (operations, "snapshot_panel"),
    (operations, "cohort_performance"), (operations, "delinquency_lapse_profile"), (operations, "score_logistic"),
    (operations, "score_drift"), (operations, "population_stability"), (operations, "category_mix_shift"),
    (operations, "run_completeness"), (operations, "contact_list"), (operations, "budgeted_outreach"),
    (operations, "expected_value_curve"), (operations, "raw_policy_checks"), (operations, "quality_gates"),
    (operations, "validate_records"), (operations, "premium_persistency"), (operations, "score_backtest"),
    (panel, "cohort_retention"), (panel, "cohort_retention_by_family"), (panel, "lapse_experience"),
    (operations, "renewal_cliff"), (operations, "monitoring_report"), (operations, "outreach_group_audit"),
    (operations, "score_reasons"), (operations, "surrender_forecast"),
    (evaluation, "challenger_test"), (book, "inforce_movement"), (book, "request_follow_up"),
    (streams, "score_stream"), (streams, "stream_payment_features"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, module, name):
    df = getattr(module, name)(spark, odd_dir)
    assert_same_rows(df, duck_query(odd_dir, getattr(module, name.upper() + "_SQL")))


@pytest.mark.parametrize("module,name", JOBS[:15] + JOBS[27:37], ids=[n for _, n in JOBS[:15] + JOBS[27:37]])
def test_job_matches_sql_small_scale(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(df, duck_query(sf001, getattr(module, name.upper() + "_SQL")))


@pytest.mark.parametrize("module,name", [(evaluation, "challenger_test"), (book, "inforce_movement"), (book, "request_follow_up")])
def test_newer_job_matches_sql_small_scale(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(df, duck_query(sf001, getattr(module, name.upper() + "_SQL")))
