"""Approximate monitoring jobs stay inside their error bands."""

from __future__ import annotations

import bisect

from lapselens.operators.history import latest_per_key
from lapselens.plans import operations
from lapselens.plans.operations import DISTINCT_PAYERS_EXACT_SQL
from lapselens.sources.tables import read_table
from tests.conftest import duck_query


def test_distinct_payers_within_five_percent(spark, sf01):
    approx = {r["paid_month"]: r["payers"] for r in operations.distinct_payers_approx(spark, sf01).collect()}
    _, rows = duck_query(sf01, DISTINCT_PAYERS_EXACT_SQL)
    exact = {m: n for m, n in rows}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_score_quantiles_inside_rank_band(spark, sf01):
    got = operations.score_quantiles_approx(spark, sf01).collect()
    scores = latest_per_key(read_table(spark, sf01, "policy_scores"), ["policy_id", "as_of_date", "model_name"], "scored_at")
    by_group = {}
    for r in scores.filter("lapse_risk IS NOT NULL").select("as_of_date", "model_name", "lapse_risk").collect():
        by_group.setdefault((r[0], r[1]), []).append(r[2])
    for vals in by_group.values():
        vals.sort()
    for r in got:
        vals = by_group[(r["as_of_date"], r["model_name"])]
        n, q, v = len(vals), r["q"], r["value"]
        below = bisect.bisect_left(vals, v)
        at_or_below = bisect.bisect_right(vals, v)
        assert v in vals
        assert below <= q * n + 0.001 * n and at_or_below >= q * n - 0.001 * n
