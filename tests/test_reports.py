"""Reports and the pairing of facts with run dates, on hand-made rows."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from lapselens import runtime
from lapselens.operators import monitoring, portfolio
from lapselens.operators import point_in_time as pit


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_facts_meet_the_run_dates_of_their_window(spark):
    runs = ["2007-12-30", "2007-12-31", "2008-01-01", "2008-03-31"]
    keys = spark.createDataFrame([(1, day(d)) for d in runs + runs[:1]], "policy_id long, as_of_date date")
    facts = spark.createDataFrame(
        [("a", day("2007-12-31"), day("2008-01-01")), ("b", day("2008-01-02"), day("2008-03-30")),
         ("c", day("2008-03-31"), day("2008-03-01")), ("d", day("2001-01-01"), day("2009-01-01"))],
        "fact string, start date, stop date")
    seen = pit.seen_by_runs(facts, pit.run_calendar(keys), F.col("start"), F.col("stop"))
    assert sorted((r.fact, str(r.as_of_date)) for r in seen.collect()) == [
        ("a", "2007-12-31"), ("a", "2008-01-01"), *[("d", d) for d in runs]]


def test_lookup_tables_are_measured_by_bytes(spark):
    narrow = spark.range(100)
    wide = narrow.select(F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("ids"))
    assert runtime.table_bytes(narrow) == 100 * 24
    assert runtime.table_bytes(wide) > 100 * 1000
    assert runtime.table_bytes(narrow.limit(0)) == 0


def test_expected_surrenders_follow_the_training_lapse_table(spark):
    rows = [("train", 1, "m", 1), ("train", 1, "m", 0), ("train", 2, "f", 0), ("train", 2, None, 0),
            ("test", 1, "m", 1), ("test", 2, "m", 0), ("test", 9, None, 0)]
    panel = spark.createDataFrame(rows, "split string, tenure_qtr long, gender string, y_surrender_next int")
    found = {r.level: (r.n, r.actual, r.expected, r.ae_ratio) for r in portfolio.lapse_experience(panel, ["gender"]).collect()}
    # Tenure 9 was never trained on, so it takes the overall rate of 1 in 4.
    assert found == {"m": (2, 1, 0.5, 2.0), None: (1, 0, 0.25, 0.0)}


def test_run_report_compares_a_run_with_the_one_before(spark):
    first, second = day("2007-12-31"), day("2008-03-31")
    scores = spark.createDataFrame(
        [(1, first, "m", 0.2), (2, first, "m", 0.2), (1, second, "m", 0.4), (9, second, "m", 0.2)],
        "policy_id long, as_of_date date, model_name string, lapse_risk double")
    keys = spark.createDataFrame([(p, d) for p in (1, 2, 3) for d in (first, second)], "policy_id long, as_of_date date")
    known = spark.createDataFrame(
        [(first, "m", 2, 1, 0.1, 1.5)],
        "as_of_date date, model_name string, n long, positives long, brier double, lift_at_decile double")
    a, b = monitoring.run_report(scores, keys, known).orderBy("as_of_date").collect()
    assert (a.delivered, a.missing, a.previous_run, a.mean_change, a.score_psi, a.surrender_rate) == (2, 1, None, None, None, 0.5)
    assert (b.delivered, b.missing, b.previous_run, b.surrender_rate) == (2, 2, first, None)
    assert math.isclose(b.mean_change, 0.1)
    # Half of the scores left the only bin that the first run filled.
    floor = monitoring.SHARE_FLOOR
    assert math.isclose(b.score_psi, (0.5 - 1) * math.log(0.5) + (0.5 - floor) * math.log(0.5 / floor))
