"""Outcome labels, repeatable shuffles and exact quantile positions, on hand-made rows."""

from __future__ import annotations

import datetime

from lapselens.operators import metrics
from lapselens.operators import point_in_time as pit


def test_records_without_an_id_label_nobody(spark):
    day = datetime.date(2007, 1, 1)
    records = spark.createDataFrame(
        [(None, day, 4.0, 1, 1)], "policy_id long, issue_date date, duration_raw double, surrender int, allcause int")
    keys = spark.createDataFrame([(1, datetime.date(2007, 12, 31))], "policy_id long, as_of_date date")
    assert pit.next_quarter_surrender(keys, pit.policy_end_dates(records, 1)).count() == 0


def test_whole_positions_are_order_statistics(spark):
    rows = spark.range(91).selectExpr("'a' as g", "cast(id as double) / 91 as x")
    edges = metrics.interpolated_quantiles(rows, ["g"], "x", [i / 10 for i in range(11)]).first()["edges"]
    assert edges == [9 * i / 91 for i in range(11)]
