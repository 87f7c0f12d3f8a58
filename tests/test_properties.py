"""Property tests: panel size and labels, encoder isolation, metric invariance."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapselens.operators import features as FE
from lapselens.operators import metrics
from lapselens.operators import panel as P

COLS = ("policy_id bigint, issue_date date, duration_raw double, acc_death_rider string, gender string, "
        "premium_frequency string, risk_state string, underwriting_age string, living_place string, "
        "annual_premium double, djia double, termination_cause string, surrender int, death int, other int, allcause int")

policy = st.tuples(
    st.dates(min_value=dt.date(1995, 1, 1), max_value=dt.date(2009, 6, 30)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
    st.sampled_from([(0, 0, 0, 0), (1, 0, 0, 1), (0, 1, 0, 1), (0, 0, 1, 1), (1, 0, 0, 0)]),
)


def _quarters(issue: dt.date, end: dt.date) -> int:
    return (end.year * 4 + (end.month - 1) // 3 + 1) - (issue.year * 4 + (issue.month - 1) // 3 + 1) + 1


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(policy, min_size=1, max_size=25), st.integers(min_value=1, max_value=3))
def test_panel_rows_and_single_positive(spark, policies, h):
    rows = []
    for i, (issue, dur, flags) in enumerate(policies):
        s, d, o, a = flags
        rows.append((i + 1, issue, None if dur is None else float(dur), "NoRider", "Male", "Annual", "NonSmoker",
                     "Middle", "Other", 0.1, 0.0, None, s, d, o, a))
    df = spark.createDataFrame(rows, COLS)
    panel = P.build_panel_frame(df, P.PanelSpec(horizon_qtrs=h, duration_scale=1)).cache()
    expected = 0
    for issue, dur, _ in policies:
        total = dur if dur is not None else _quarters(issue, dt.date(2008, 12, 31))
        expected += max(0, total - h)
    assert panel.count() == expected
    per_policy = panel.groupBy("policy_id").agg(F.sum("y_any_next").alias("pos")).collect()
    assert all(r["pos"] <= 1 for r in per_policy)
    panel.unpersist()


def test_encoders_ignore_validation_and_test_rows(spark, sf001):
    from lapselens.plans.panel import load_panel

    panel = load_panel(spark, sf001)
    base = FE.FittedEncoders.fit(P.select_split(panel, "train"))
    changed = panel.withColumn(
        "gender", F.when(F.col("split") != "train", F.lit("Unseen")).otherwise(F.col("gender"))
    ).withColumn("annual_premium", F.when(F.col("split") != "train", F.lit(1e6)).otherwise(F.col("annual_premium")))
    again = FE.FittedEncoders.fit(P.select_split(changed, "train"))
    assert base.vocab == again.vocab and base.mean == again.mean and base.std == again.std


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_report_ignores_partitioning(spark, sf001, parts):
    from lapselens.plans.evaluation import GROUP, KEYS, holdout

    df = holdout(spark, sf001)
    a = {tuple(r[:2]): tuple(r[2:]) for r in metrics.classification_report(df, GROUP, KEYS).collect()}
    b = {tuple(r[:2]): tuple(r[2:]) for r in metrics.classification_report(df.repartition(parts), GROUP, KEYS).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], nan_ok=True)
