"""Evaluation jobs over labelled holdout predictions.

``holdout_predictions`` holds one row per (model, policy-quarter) with the
label and the predicted probability.  All jobs evaluate every model on every
split in one Spark job; ties at top-k cuts are broken by policy and quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.operators import calibration, metrics
from lapselens.sources.tables import read_table

GROUP = ["model_name", "split"]
KEYS = ["policy_id", "tenure_qtr"]


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled predictions, pruned to the columns the metrics use."""
    return read_table(spark, data_dir, "holdout_predictions").select(
        "model_name", "split", "policy_id", "tenure_qtr", "y_true", "y_prob"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (``pr_auc``) with row and positive counts per model and split."""
    return metrics.average_precision(holdout(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC per model and split, tied scores at half credit."""
    return metrics.roc_auc(holdout(spark, data_dir), GROUP)


def challenger_test(spark: SparkSession, data_dir: str, challenger: str = "embed_mlp", baseline: str = "logit_base") -> DataFrame:
    """Whether one model ranks surrenders better than another on the rows that both predicted."""
    rows, key = holdout(spark, data_dir), ["split", *KEYS, "y_true"]
    a, b = (rows.where(F.col("model_name") == m).select(*key, F.col("y_prob").alias(c))
            for m, c in ((challenger, "y_challenger"), (baseline, "y_baseline")))
    return metrics.auc_difference(a.join(b, key).persist(), ["split"], "y_challenger", "y_baseline")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score per model and split."""
    return metrics.brier_score(holdout(spark, data_dir), GROUP)


def precision_at_k(spark: SparkSession, data_dir: str, k_frac: float = 0.1) -> DataFrame:
    """Event rate among the top ``k_frac`` rows by score per model and split."""
    return metrics.precision_at_k(holdout(spark, data_dir), GROUP, KEYS, k_frac)


def lift_at_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rate, top-decile event rate and lift per model and split."""
    return metrics.lift_at_decile(holdout(spark, data_dir), GROUP, KEYS)


def classification_report(
    spark: SparkSession, data_dir: str, k_frac: float = 0.1, out_path: str | None = None
) -> DataFrame:
    """The seven-value report per model and split; optionally written as JSON.

    With ``out_path`` the report is also written as JSON lines, one object per
    model holding its splits.
    """
    report = metrics.classification_report(holdout(spark, data_dir), GROUP, KEYS, k_frac).drop("n")
    if out_path:
        write_report_json(report, out_path)
    return report


def write_report_json(report: DataFrame, out_path: str, model_col: str = "model_name") -> None:
    """Write one JSON object per model: ``{model_name, splits: [{split, metrics...}]}``."""
    metric_cols = [c for c in report.columns if c not in (model_col, "split")]
    nested = report.groupBy(model_col).agg(
        F.array_sort(F.collect_list(F.struct("split", *metric_cols))).alias("splits")
    )
    nested.coalesce(1).write.mode("errorifexists").json(out_path)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP, ROC-AUC and Brier side by side per split, ranked by AP."""
    return metrics.compare_models(holdout(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score per model and split."""
    return metrics.pr_curve(holdout(spark, data_dir), GROUP)


def lift_table(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Event rate, count and lift per score decile per model and split."""
    return metrics.lift_table(holdout(spark, data_dir), GROUP, KEYS, n_bins)


def calibration_table(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Reliability table per score-quantile bin per model and split."""
    return metrics.calibration_table(holdout(spark, data_dir), GROUP, n_bins)


def calibrate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature per model fit on validation rows, with before/after losses."""
    return calibration.temperature_report(holdout(spark, data_dir))


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic (non-decreasing) score-to-rate map per model on validation rows."""
    return calibration.isotonic_fit(holdout(spark, data_dir).filter(F.col("split") == "val"), ["model_name"])


# Per (model, split): distinct scores with running positives, shared by the SQL below.
_SCORE_STEPS_SQL = """
WITH g AS (
  SELECT model_name, split, y_prob,
         CAST(SUM(y_true) AS DOUBLE) AS pos,
         CAST(COUNT(*) - SUM(y_true) AS DOUBLE) AS neg
  FROM holdout_predictions GROUP BY model_name, split, y_prob
), s AS (
  SELECT *,
    SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
    SUM(pos) OVER (PARTITION BY model_name, split) AS p_tot,
    SUM(neg) OVER (PARTITION BY model_name, split) AS n_tot
  FROM g
  WINDOW w AS (PARTITION BY model_name, split ORDER BY y_prob DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

AVERAGE_PRECISION_SQL = _SCORE_STEPS_SQL + """
SELECT model_name, split,
  CAST(MAX(p_tot + n_tot) AS BIGINT) AS n,
  CAST(MAX(p_tot) AS BIGINT) AS positives,
  CASE WHEN MAX(p_tot) > 0 THEN SUM(pos * tp / (tp + fp)) / MAX(p_tot) ELSE 0.0 END AS pr_auc
FROM s GROUP BY model_name, split
"""

ROC_AUC_SQL = _SCORE_STEPS_SQL + """
SELECT model_name, split,
  CASE WHEN MAX(p_tot) > 0 AND MAX(n_tot) > 0
       THEN SUM(neg * (tp - pos / 2.0)) / (MAX(p_tot) * MAX(n_tot))
       ELSE CAST('NaN' AS DOUBLE) END AS roc_auc
FROM s GROUP BY model_name, split
"""

BRIER_SCORE_SQL = """
SELECT model_name, split, AVG(POWER(y_prob - y_true, 2)) AS brier
FROM holdout_predictions GROUP BY model_name, split
"""

# Rows ranked by score, ties by policy and quarter, with the top-k size per group.
_TOP_K_SQL = """
WITH r AS (
  SELECT model_name, split, y_true, y_prob,
    ROW_NUMBER() OVER (PARTITION BY model_name, split
                       ORDER BY y_prob DESC, policy_id, tenure_qtr) AS rnk,
    COUNT(*) OVER (PARTITION BY model_name, split) AS n
  FROM holdout_predictions
), k AS (
  SELECT *, GREATEST(1, CAST(ROUND_EVEN(n * CAST({k_frac} AS DOUBLE), 0) AS BIGINT)) AS k FROM r
)"""

PRECISION_AT_K_SQL = _TOP_K_SQL.format(k_frac=0.1) + """
SELECT model_name, split, MAX(k) AS k,
  SUM(CASE WHEN rnk <= k THEN y_true ELSE 0 END) / CAST(MAX(k) AS DOUBLE) AS precision
FROM k GROUP BY model_name, split
"""

LIFT_AT_DECILE_SQL = _TOP_K_SQL.format(k_frac=0.1) + """
, t AS (
  SELECT model_name, split, AVG(CAST(y_true AS DOUBLE)) AS base_rate,
    SUM(CASE WHEN rnk <= k THEN y_true ELSE 0 END) / CAST(MAX(k) AS DOUBLE) AS top_decile_rate
  FROM k GROUP BY model_name, split
)
SELECT model_name, split, base_rate, top_decile_rate,
  CASE WHEN base_rate > 0 THEN top_decile_rate / base_rate ELSE CAST('Infinity' AS DOUBLE) END AS lift
FROM t
"""

CLASSIFICATION_REPORT_SQL = """
WITH ap AS (""" + AVERAGE_PRECISION_SQL + """), roc AS (""" + ROC_AUC_SQL + """),
br AS (""" + BRIER_SCORE_SQL + """), lift AS (""" + LIFT_AT_DECILE_SQL + """)
SELECT ap.model_name, ap.split, ap.pr_auc, roc.roc_auc, br.brier,
  lift.top_decile_rate AS precision_at_10, lift.base_rate, lift.top_decile_rate,
  lift.lift AS lift_at_decile
FROM ap JOIN roc USING (model_name, split) JOIN br USING (model_name, split)
JOIN lift USING (model_name, split)
"""

COMPARE_MODELS_SQL = """
WITH ap AS (""" + AVERAGE_PRECISION_SQL + """), roc AS (""" + ROC_AUC_SQL + """),
br AS (""" + BRIER_SCORE_SQL + """)
SELECT ap.split, ap.model_name, ap.pr_auc, roc.roc_auc, br.brier,
  CAST(RANK() OVER (PARTITION BY ap.split ORDER BY ap.pr_auc DESC) AS INTEGER) AS pr_auc_rank
FROM ap JOIN roc USING (model_name, split) JOIN br USING (model_name, split)
"""

PR_CURVE_SQL = _SCORE_STEPS_SQL + """
SELECT model_name, split, y_prob AS threshold, tp / (tp + fp) AS precision,
  CASE WHEN p_tot > 0 THEN tp / p_tot END AS recall
FROM s
UNION ALL
SELECT DISTINCT model_name, split, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM holdout_predictions
"""

LIFT_TABLE_SQL = """
WITH r AS (
  SELECT model_name, split, y_true,
    ROW_NUMBER() OVER (PARTITION BY model_name, split
                       ORDER BY y_prob DESC, policy_id, tenure_qtr) AS rnk,
    COUNT(*) OVER (PARTITION BY model_name, split) AS n,
    AVG(CAST(y_true AS DOUBLE)) OVER (PARTITION BY model_name, split) AS base
  FROM holdout_predictions
), b AS (
  SELECT *, CASE WHEN n <= 1 THEN 1
                 ELSE GREATEST(1, ((rnk - 1) * 10 + n - 2) // (n - 1)) END AS bin
  FROM r
)
SELECT model_name, split, 'D' || CAST(bin AS VARCHAR) AS decile, COUNT(*) AS count,
  AVG(CAST(y_true AS DOUBLE)) AS event_rate,
  CASE WHEN MAX(base) > 0 THEN AVG(CAST(y_true AS DOUBLE)) / MAX(base)
       ELSE CAST('Infinity' AS DOUBLE) END AS lift
FROM b GROUP BY model_name, split, bin
"""

CALIBRATION_TABLE_SQL = """
WITH e AS (
  SELECT model_name, split,
    QUANTILE_CONT(y_prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges
  FROM holdout_predictions GROUP BY model_name, split
), b AS (
  SELECT h.*, CAST(LEN(LIST_FILTER(e.inner_edges, lambda x: x < h.y_prob)) AS INTEGER) AS bin
  FROM holdout_predictions h JOIN e USING (model_name, split)
)
SELECT model_name, split, bin, COUNT(*) AS count, AVG(y_prob) AS mean_pred,
  AVG(CAST(y_true AS DOUBLE)) AS frac_pos
FROM b GROUP BY model_name, split, bin
"""

# Every surrender against every other policy of its split, by both models.
CHALLENGER_TEST_SQL = """
WITH p AS (
  SELECT split, y_true, a.y_prob AS a, b.y_prob AS b, ROW_NUMBER() OVER () AS id
  FROM holdout_predictions a JOIN holdout_predictions b USING (policy_id, tenure_qtr, split, y_true)
  WHERE a.model_name = 'embed_mlp' AND b.model_name = 'logit_base'
), duel AS (
  SELECT x.split, x.id AS pos, y.id AS neg, (SIGN(x.a - y.a) - SIGN(x.b - y.b)) / 2.0 AS won
  FROM p x JOIN p y ON x.split = y.split AND x.y_true = 1 AND y.y_true = 0
), d AS (SELECT split, AVG(won) AS part FROM duel GROUP BY split, pos),
e AS (SELECT split, AVG(won) AS part FROM duel GROUP BY split, neg),
ds AS (SELECT split, AVG(part) AS diff, VAR_SAMP(part) / COUNT(*) AS v FROM d GROUP BY split),
es AS (SELECT split, VAR_SAMP(part) / COUNT(*) AS v FROM e GROUP BY split)
SELECT split, COUNT(*) AS n, CAST(SUM(y_true) AS BIGINT) AS positives, ANY_VALUE(diff) AS auc_difference,
  SQRT(ANY_VALUE(ds.v) + ANY_VALUE(es.v)) AS std_error,
  ANY_VALUE(diff) - 1.96 * SQRT(ANY_VALUE(ds.v) + ANY_VALUE(es.v)) AS ci_low,
  ANY_VALUE(diff) + 1.96 * SQRT(ANY_VALUE(ds.v) + ANY_VALUE(es.v)) AS ci_high
FROM p LEFT JOIN ds USING (split) LEFT JOIN es USING (split) GROUP BY split
"""
