"""Shared fixtures: a local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; the ``odd`` tables (nulls, repeats, repeated keys) sit beside it.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("lapselens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lapselens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_query(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view.

    Returns ``(column_names, rows)`` with plain Python values.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if abs(v) >= 1.0:
            # Large magnitudes: ten significant digits absorb summation-order noise.
            r = float(f"{v:.10g}")
        else:
            r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_result, digits: int = 9):
    """Compare a Spark result with a DuckDB result as multisets of rounded rows."""
    names, duck_rows = duck_result
    assert list(names) == list(spark_df.columns), (list(names), spark_df.columns)
    left = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    right = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    left.sort(key=_row_key)
    right.sort(key=_row_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
