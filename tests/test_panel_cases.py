"""Hand-worked panel cases: the exporter's CSV layout and calendar edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lapselens.operators import panel as P
from lapselens.sources.policy_raw import read_policy_raw

HEADER = (
    "policy_id,issue.date,duration,acc.death.rider,gender,premium.frequency,risk.state,underwriting.age,"
    "living.place,annual.premium,DJIA,termination.cause,surrender,death,other,allcause"
)


def _csv(tmp_path, lines, name="raw.csv"):
    path = os.path.join(tmp_path, name)
    with open(path, "w") as fh:
        fh.write(HEADER + "\n" + "\n".join(lines) + "\n")
    return path


def test_export_layout_smoke(spark, tmp_path):
    path = _csv(str(tmp_path), [
        "71,2004-05-17,0.06,Rider,Female,SupraAnnual,Smoker,Old,South,1.4,0.3,surrender,1,0,0,1",
        "72,2006-02-28,,NoRider,Male,Annual,NonSmoker,Young,Midwest,-0.7,0.3,,0,0,0,0",
    ])
    policies = P.normalize_policies(read_policy_raw(spark, path))
    assert P.duration_scale_value(policies) == 100
    panel = P.build_panel_frame(policies)
    # Policy 71 is seen for 5 quarters before its sixth; 72 from Q1 2006 to Q4 2008 has 12, so 11 rows.
    assert panel.count() == 16
    counts = {r["split"]: (r["n"], r["surrender_rate"]) for r in P.split_summary(panel).collect()}
    assert counts["train"][0] == 9 and counts["val"][0] == 4 and counts["test"][0] == 3
    assert counts["train"][1] == pytest.approx(1 / 9)
    leaving = panel.filter("policy_id = 71").orderBy("tenure_qtr").collect()
    assert [(r["tenure_qtr"], r["y_surrender_next"], r["y_any_next"]) for r in leaving] == [
        (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 1, 1)]


EDGE = [
    "1,2006-08-31,5,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,surrender,1,0,0,1",
    "2,2000-01-01,1,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,surrender,1,0,0,1",
    "3,2008-10-01,,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,,0,0,0,0",
    "4,2008-09-30,,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,,0,0,0,0",
    "5,2006-12-31,2.5,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,death,0,1,0,1",
    "6,2009-06-01,,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,,0,0,0,0",
    "7,2007-12-31,8,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,other,0,0,1,1",
    "8,,2,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,surrender,1,0,0,0",
]


def test_calendar_edge_cases(spark, tmp_path):
    policies = P.normalize_policies(read_policy_raw(spark, _csv(str(tmp_path), EDGE)))
    assert P.duration_scale_value(policies) == 1
    panel = P.build_panel_frame(policies).cache()
    assert panel.count() == 15
    counts = {r["split"]: r["n"] for r in P.split_summary(panel).collect()}
    assert counts == {"train": 3, "val": 4, "test": 8}
    p1 = panel.filter("policy_id = 1").orderBy("tenure_qtr").collect()
    assert [r["as_of_date"] for r in p1] == [
        dt.date(2006, 8, 31), dt.date(2006, 11, 30), dt.date(2007, 2, 28), dt.date(2007, 5, 31)
    ]
    assert [r["y_surrender_next"] for r in p1] == [0, 0, 0, 1]
    assert panel.filter("policy_id in (2, 3, 6)").count() == 0
    assert panel.filter("policy_id = 4").collect()[0]["split"] == "test"
    p5 = panel.filter("policy_id = 5").orderBy("tenure_qtr").collect()
    assert [r["split"] for r in p5] == ["train", "val"] and [r["y_death_next"] for r in p5] == [0, 1]
    p7 = panel.filter("policy_id = 7").orderBy("tenure_qtr").collect()
    assert len(p7) == 7 and p7[0]["split"] == "val" and p7[6]["y_other_next"] == 1
    p8 = panel.filter("policy_id = 8").collect()
    assert len(p8) == 1 and p8[0]["as_of_date"] is None and p8[0]["split"] == "test"
    assert p8[0]["y_surrender_next"] == 0 and p8[0]["y_any_next"] == 0


def test_horizon_two(spark, tmp_path):
    policies = P.normalize_policies(read_policy_raw(spark, _csv(str(tmp_path), EDGE[:1])))
    panel = P.build_panel_frame(policies, P.PanelSpec(horizon_qtrs=2, duration_scale=1))
    rows = panel.orderBy("tenure_qtr").collect()
    assert [r["tenure_qtr"] for r in rows] == [1, 2, 3]
    assert [r["y_surrender_next"] for r in rows] == [0, 0, 1]


def test_missing_ids_take_input_position(spark, tmp_path):
    lines = [
        "11,2000-01-01,,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,,0,0,0,0",
        ",2000-01-01,,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,,0,0,0,0",
        "13,2000-01-01,,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,,0,0,0,0",
        ",2000-01-01,,NoRider,Male,Annual,NonSmoker,Middle,Other,0.1,0.0,,0,0,0,0",
    ]
    _csv(str(tmp_path), lines[:2], "a.csv")
    _csv(str(tmp_path), lines[2:], "b.csv")
    policies = P.normalize_policies(read_policy_raw(spark, str(tmp_path), fmt="csv"))
    assert sorted(r[0] for r in policies.select("policy_id").collect()) == [2, 4, 11, 13]


def test_written_panel_partitions_by_split(spark, tmp_path, sf001):
    from lapselens.plans.panel import build_panel

    out = os.path.join(str(tmp_path), "panel.parquet")
    panel = build_panel(spark, sf001, out_path=out)
    back = spark.read.parquet(out)
    assert back.count() == panel.count()
    assert sorted(n for n in os.listdir(out) if n.startswith("split=")) == ["split=test", "split=train", "split=val"]
    manifest = spark.read.json(out + "_manifest").first()
    assert manifest["duration_scale"] in (1, 100) and manifest["horizon_qtrs"] == 1
    assert sum(c["n"] for c in manifest["split_counts"]) == panel.count()
    train = back.filter(F.col("split") == "train")
    assert train.count() == panel.filter(F.col("split") == "train").count()


def test_run_to_exit_labels_every_quarter_within_the_horizon(spark, tmp_path):
    policies = P.normalize_policies(read_policy_raw(spark, _csv(str(tmp_path), EDGE[:1] + EDGE[3:4])))
    spec = P.PanelSpec(horizon_qtrs=2, duration_scale=1, run_to_exit=True)
    rows = P.build_panel_frame(policies, spec).orderBy("policy_id", "tenure_qtr").collect()
    p1 = [(r["tenure_qtr"], r["y_surrender_next"]) for r in rows if r["policy_id"] == 1]
    assert p1 == [(1, 0), (2, 0), (3, 1), (4, 1)]
    assert [r for r in rows if r["policy_id"] == 4] == []
