"""Request validation against a brute-force reading of the record rules, on generated payloads."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapselens.functions.records import RECORD_FIELDS
from lapselens.operators.quality import validate_records

CATS = RECORD_FIELDS[1:-1]
INT_MAX = 2**31 - 1


def expected_errors(payload: str) -> list[str]:
    try:
        obj = json.loads(payload)
    except ValueError:
        return ["malformed"]
    if not isinstance(obj, dict):
        return ["malformed"]
    bad = []
    t = obj.get("tenure_qtr")
    ok = False
    if isinstance(t, bool) or t is None:
        ok = False
    elif isinstance(t, int):
        ok = 1 <= t <= INT_MAX
    elif isinstance(t, float):
        ok = t.is_integer() and 1 <= t <= INT_MAX
    elif isinstance(t, str):
        ok = bool(re.fullmatch(r"[0-9]+", t)) and 1 <= int(t) <= INT_MAX
    if not ok:
        bad.append("tenure_qtr")
    for c in CATS:
        if not isinstance(obj.get(c), str):
            bad.append(c)
    p = obj.get("annual_premium")
    if isinstance(p, bool) or p is None:
        ok = False
    elif isinstance(p, (int, float)):
        ok = True
    elif isinstance(p, str):
        ok = bool(re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", p))
    else:
        ok = False
    if not ok:
        bad.append("annual_premium")
    return sorted(bad)


# Field values are made up for the test: right and wrong JSON types, missing keys.
value = st.one_of(
    st.integers(min_value=-3, max_value=200),
    st.floats(min_value=-50, max_value=200, allow_nan=False, allow_infinity=False).map(lambda x: round(x, 2)),
    st.sampled_from(["12", "007", "000000000012", "99999999999", 12.0000001, "12.0", "-3", "", "Male", " Annual", "n/a", "1e3", ".5", "+2.25"]),
    st.none(),
    st.booleans(),
    st.just("__missing__"),
)
record = st.fixed_dictionaries({f: value for f in RECORD_FIELDS})


def _payload(rec: dict, extra: bool) -> str:
    obj = {k: v for k, v in rec.items() if v != "__missing__"}
    if extra:
        obj["note"] = "x" * 50
    return json.dumps(obj)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(record, st.booleans()), min_size=20, max_size=40))
def test_validation_matches_brute_force(spark, recs):
    payloads = [_payload(r, e) for r, e in recs] + ['{"tenure_qtr": 3', "[]", "null"]
    df = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    got = {r["request_id"]: r["errors"] for r in validate_records(df, keep=["request_id"]).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == expected_errors(p), (p, got[i])
