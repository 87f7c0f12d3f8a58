"""Training studies: equal panels from CSV and Parquet, saved versions, and feature sets on the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapselens import config
from lapselens.config import TrainingSettings
from lapselens.plans import models
from lapselens.plans.panel import build_panel, load_panel, panel_with_products
from lapselens.runtime import table_path
from lapselens.sources.policy_raw import read_policy_raw, write_policy_csv


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_panel_from_csv_equals_panel_from_parquet(spark, data_root, tmp_path, folder):
    tables = f"{data_root}/{folder}"
    raw = read_policy_raw(spark, table_path(tables, "policy_raw"))
    texts = [c for c, kind in raw.dtypes if kind == "string"]
    raw = raw.select(*[F.when(F.col(f"`{c}`") != "NA", F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in raw.columns])
    write_policy_csv(raw, f"{tmp_path}/export.csv")
    assert spark.read.option("header", True).csv(f"{tmp_path}/export.csv").columns[1:4] == ["issue.date", "duration", "acc.death.rider"]
    a = build_panel(spark, tables)
    if folder == "odd":
        a = a.select(*[F.when(F.col(c) != "NA", F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in a.dtypes])
    b = build_panel(spark, tables, raw_path=f"{tmp_path}/export.csv")
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 < a.count()


def test_a_cached_panel_is_not_cached_again_for_the_network(spark, sf001, monkeypatch):
    panel = load_panel(spark, sf001).select(*models.KEYS, "split", *config.CAT_COLS, "annual_premium", models.TARGET).persist()
    monkeypatch.setattr(models.network, "fit_network", lambda *args, **settings: None)
    monkeypatch.setattr(type(panel), "persist", lambda self: pytest.fail("cached twice"))
    _, inputs, _ = models.fit_panel_network(panel, TrainingSettings())
    monkeypatch.undo()
    assert inputs.count() == panel.count() > 0
    panel.unpersist()


def test_products_join_policies_not_panel_rows(spark, sf001):
    plan = panel_with_products(spark, sf001, "product_family")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate explode") < plan.index("Join LeftOuter")
