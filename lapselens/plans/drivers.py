"""Driver jobs: which features move the lapse score, and by how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens import config
from lapselens.operators import explain
from lapselens.operators.linear import StoredLogit
from lapselens.operators.panel import select_split
from lapselens.plans.panel import load_panel
from lapselens.sources.tables import read_table

PANEL_KEYS = ["policy_id", "tenure_qtr"]


def top_coefficients(spark: SparkSession, data_dir: str, top: int = 25, out_path: str | None = None) -> DataFrame:
    """Stored models' named coefficients ranked by signed value, strongest lapse drivers first.

    With ``out_path`` the table is also written as CSV with a header.
    """
    out = explain.top_coefficients(read_table(spark, data_dir, "model_coefficients"), top)
    if out_path:
        out.coalesce(1).write.mode("errorifexists").option("header", True).csv(out_path)
    return out


def top_drivers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Ten-row driver table per model version, rounded to six places.

    With ``out_path`` the table is written as CSV (``<out_path>/csv``) and as
    JSON lines (``<out_path>/json``) for reports.
    """
    out = explain.top_drivers(read_table(spark, data_dir, "model_coefficients"))
    if out_path:
        out.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out_path}/csv")
        out.coalesce(1).write.mode("errorifexists").json(f"{out_path}/json")
    return out


def _importance_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return select_split(load_panel(spark, data_dir), split).select(
        *PANEL_KEYS, "as_of_date", *config.CAT_COLS, "annual_premium", "y_surrender_next"
    )


def permute_column(spark: SparkSession, data_dir: str, feature: str = "annual_premium", seed: int = 42) -> DataFrame:
    """The test split with one feature shuffled across its rows."""
    rows = _importance_rows(spark, data_dir, "test").select(
        "policy_id", "as_of_date", "tenure_qtr", *config.CAT_COLS, "annual_premium", "y_surrender_next"
    )
    return explain.permute_column(rows, feature, seed, PANEL_KEYS)


def class_capped_sample(spark: SparkSession, data_dir: str, target: str = "y_surrender_next",
                        max_rows: int = 50_000, seed: int = 42) -> DataFrame:
    """The validation split capped to ``max_rows`` with up to half positives."""
    rows = _importance_rows(spark, data_dir, "val").select("policy_id", "tenure_qtr", "as_of_date", target)
    return explain.class_capped_sample(rows, target, max_rows, seed, PANEL_KEYS)


def _model(spark: SparkSession, data_dir: str, model_version: str) -> StoredLogit:
    return StoredLogit.from_table(read_table(spark, data_dir, "model_coefficients"), config.DEFAULT_MODEL_NAME, model_version)


def permutation_importance(spark: SparkSession, data_dir: str, model_version: str = config.DEFAULT_MODEL_VERSION,
                           repeats: int = 3, seed: int = 42) -> DataFrame:
    """AP drop per feature of the stored model on the test split, over seeded repeats."""
    rows = _importance_rows(spark, data_dir, "test")
    return explain.permutation_importance(rows, _model(spark, data_dir, model_version), repeats=repeats, seed=seed)


def sampled_importance(spark: SparkSession, data_dir: str, model_version: str = config.DEFAULT_MODEL_VERSION,
                       repeats: int = 3, seed: int = 42, max_rows: int = 50_000) -> DataFrame:
    """Permutation importance on a class-capped sample of the validation split."""
    rows = _importance_rows(spark, data_dir, "val")
    sample = explain.class_capped_sample(rows, "y_surrender_next", max_rows, seed, PANEL_KEYS)
    return explain.permutation_importance(sample, _model(spark, data_dir, model_version), repeats=repeats, seed=seed)


TOP_COEFFICIENTS_SQL = """
SELECT model_name, model_version, term AS feature, coef, ABS(coef) AS abs_coef, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version ORDER BY coef DESC, term) AS rnk
  FROM model_coefficients WHERE term <> 'intercept'
) WHERE rnk <= 25
"""

TOP_DRIVERS_SQL = """
SELECT model_name, model_version, term AS feature, ROUND_EVEN(coef, 6) AS coef, ROUND_EVEN(ABS(coef), 6) AS abs_coef FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version ORDER BY coef DESC, term) AS rnk
  FROM model_coefficients WHERE term <> 'intercept'
) WHERE rnk <= 10
"""
