"""Physical plans: no Cartesian products or nested-loop joins, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from lapselens.plans import drivers, evaluation, operations, panel


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    panel.build_panel, evaluation.classification_report, evaluation.lift_table,
    operations.payment_features, operations.service_features, operations.feature_view,
    operations.cohort_performance, operations.expected_value_curve, drivers.permute_column,
])
def test_no_cartesian_or_nested_loop_joins(spark, sf001, job):
    text = _plan(job(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_panel_is_a_generate_without_python(spark, sf001):
    text = _plan(panel.build_panel(spark, sf001))
    assert "Generate" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = _plan(operations.contact_list(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("model_version" not in s and "feature_version" not in s for s in scans)
    assert "PushedFilters" in text
