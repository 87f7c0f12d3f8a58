"""Permutation, capped sampling, coefficient rankings, record validation and quality checks."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lapselens.operators import history, quality


def _rows(spark, n=500):
    data = [(i // 3, i % 3, float(i % 11) if i % 13 else None, 1 if i % 9 == 0 else 0) for i in range(n)]
    data += data[:40]  # repeated rows stay in the output
    return spark.createDataFrame(data, "policy_id long, tenure_qtr long, x double, y int")


def record(drop: tuple[str, ...] = (), **changes) -> str:
    """A made-up scoring record as JSON, with some fields changed or left out."""
    fields = {"living_place": "South", "underwriting_age": "Old", "annual_premium": -1.75, "risk_state": "Smoker",
              "gender": "Female", "tenure_qtr": 31, "acc_death_rider": "Rider", "premium_frequency": "SupraAnnual"}
    return json.dumps({k: v for k, v in (fields | changes).items() if k not in drop})


# Payloads with the fields that fail.
PAYLOADS = [
    (record(), []),
    (record(tenure_qtr="000000000031"), []),
    (record(tenure_qtr=31.0), []),
    (record(tenure_qtr="7", gender="female", living_place="Atlantis", annual_premium="+.25", note=["x"]), []),
    (record(tenure_qtr=31.0000001), ["tenure_qtr"]),
    (record(tenure_qtr=-4, gender=None, risk_state=False, annual_premium="much"), ["annual_premium", "gender", "risk_state", "tenure_qtr"]),
    (record(("underwriting_age", "acc_death_rider")), ["acc_death_rider", "underwriting_age"]),
    (record(tenure_qtr="31.0"), ["tenure_qtr"]),
    (record()[:40], ["malformed"]),
    ("", ["malformed"]),
    (json.dumps([record()]), ["malformed"]),
]


def test_record_validation(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "request_id long, payload string")
    out = {r["request_id"]: r for r in quality.validate_records(df, keep=["request_id"]).collect()}
    assert {i: r["errors"] for i, r in out.items()} == {i: errors for i, (_, errors) in enumerate(PAYLOADS)}
    assert all(r["valid"] == (r["errors"] == []) for r in out.values())
    assert [out[i]["tenure_qtr"] for i in range(6)] == [31, 31, 31, 7, None, None]
    assert (out[3]["annual_premium"], out[3]["gender"], out[5]["living_place"]) == (0.25, "female", "South")


def test_raw_checks_on_made_up_records(spark):
    cols = ("policy_id bigint, issue_date date, duration_raw double, acc_death_rider string, gender string, "
            "premium_frequency string, risk_state string, underwriting_age string, living_place string, "
            "annual_premium double, djia double, termination_cause string, surrender int, death int, other int, "
            "allcause int, _input_position bigint")
    import datetime as dt
    base = [1, dt.date(2000, 1, 1), None, "NoRider", "Male", "Annual", "NonSmoker", "Middle", "Other", 0.1, 0.0, None, 0, 0, 0, 0]
    rows = [
        base + [1],
        base + [2],  # exact repeat
        [2] + base[1:4] + ["male"] + base[5:11] + [" Surrender ", 1, 0, 0, 1] + [3],
        [None] + base[1:11] + ["death", 1, 0, 0, 0] + [4],
        [2] + base[1:11] + [None, 0, 0, 0, 0] + [5],
    ]
    df = spark.createDataFrame([tuple(r) for r in rows], cols)
    counts, quarantined = quality.raw_policy_checks(df)
    got = {r["check"]: r["failing"] for r in counts.collect()}
    assert got["repeated_row"] == 1 and got["null_policy_id"] == 1 and got["repeated_policy_id"] == 2
    assert got["unknown_level"] == 1 and got["flag_conflict"] == 1 and got["cause_mismatch"] == 1
    assert quarantined.filter(F.array_contains("failed_checks", "repeated_row")).count() == 1


def test_upsert_converges(spark, tmp_path):
    import datetime as dt

    t1, t2 = dt.datetime(2008, 1, 1), dt.datetime(2008, 2, 1)
    a = spark.createDataFrame([(1, "PAID", t1), (2, "MISSED", t1)], "payment_id long, status string, loaded_at timestamp")
    b = spark.createDataFrame([(1, "REVERSED", t2), (2, "MISSED", t1)], "payment_id long, status string, loaded_at timestamp")
    path = str(tmp_path / "pay")
    history.upsert_latest(spark, path, b, ["payment_id"], "loaded_at")
    history.upsert_latest(spark, path, a, ["payment_id"], "loaded_at")
    out = history.upsert_latest(spark, path, a, ["payment_id"], "loaded_at")
    assert sorted((r["payment_id"], r["status"]) for r in out.collect()) == [(1, "REVERSED"), (2, "MISSED")]
