"""Panel jobs: build the policy-quarter panel and profile it.

All jobs read the raw policy export ``policy_raw`` and build the panel with
the production defaults (horizon one quarter, censor date 2008-12-31, train
up to 2006-12-31, validation up to 2007-12-31).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens import config
from lapselens.operators import panel as P
from lapselens.operators import portfolio
from lapselens.operators.history import latest_per_key
from lapselens.runtime import small_side, table_path
from lapselens.sources.policy_raw import read_policy_raw
from lapselens.sources.sinks import write_manifest, write_panel
from lapselens.sources.tables import read_table


def load_policies(spark: SparkSession, data_dir: str, fill_ids: bool = True) -> DataFrame:
    """Normalised raw policy records; with ``fill_ids`` missing ids are filled by input position."""
    return P.normalize_policies(read_policy_raw(spark, table_path(data_dir, "policy_raw")), fill_ids)


def load_panel(spark: SparkSession, data_dir: str, spec: P.PanelSpec = P.PanelSpec()) -> DataFrame:
    """The policy-quarter panel of ``policy_raw`` (defaults unless ``spec`` says otherwise)."""
    return P.build_panel_frame(load_policies(spark, data_dir), spec)


def build_panel(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    horizon_qtrs: int = config.HORIZON_QTRS,
    include_djia: bool = False,
    censor_date: str = config.CENSOR_DATE,
    train_end: str = config.TRAIN_END,
    val_end: str = config.VAL_END,
    run_to_exit: bool = False,
    raw_path: str | None = None,
) -> DataFrame:
    """The panel; with ``out_path`` it is also written by split with a manifest.

    ``raw_path`` names another export than the folder's ``policy_raw``, CSV or Parquet.

    The written panel is Parquet partitioned by ``split`` (CSV with a header if
    ``out_path`` does not end in ``.parquet``), and ``<out_path>_manifest``
    records paths, parameters, the duration scale and per-split counts.
    """
    raw_path = raw_path or table_path(data_dir, "policy_raw")
    policies = P.normalize_policies(read_policy_raw(spark, raw_path), True)
    scale, est = P.panel_sizing(policies, censor_date)
    spec = P.PanelSpec(horizon_qtrs, include_djia, censor_date, train_end, val_end, scale, run_to_exit)
    panel = P.build_panel_frame(policies, spec, sizing=(scale, est))
    if out_path:
        write_panel(panel, out_path)
        written = spark.read.parquet(out_path) if out_path.lower().endswith(".parquet") else panel
        write_manifest(
            spark,
            out_path + "_manifest",
            raw_path=raw_path,
            out_path=out_path,
            spec=spec,
            summary=P.split_summary(written),
        )
    return panel


def policy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exposure row per raw record: integer duration, observed quarters, censoring."""
    policies = load_policies(spark, data_dir)
    return P.policy_exposure(policies, P.duration_scale_value(policies))


def detect_duration_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether raw durations are quarters (scale 1) or hundredths of quarters (100)."""
    return P.detect_duration_scale(load_policies(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and surrender rate per panel split, as the build manifest records them."""
    return P.split_summary(load_panel(spark, data_dir))


def target_profile(spark: SparkSession, data_dir: str, target: str = "y_surrender_next") -> DataFrame:
    """Rows, positives and rate of ``target`` per split and overall."""
    return portfolio.target_profile(load_panel(spark, data_dir), target)


def hazard_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical next-quarter exit hazards by tenure quarter (the lapse table)."""
    return portfolio.hazard_by_tenure(load_panel(spark, data_dir))


def segment_rates(spark: SparkSession, data_dir: str, target: str = "y_surrender_next") -> DataFrame:
    """Surrender rate and lift of every category level on the training split."""
    train = P.select_split(load_panel(spark, data_dir), "train")
    return portfolio.segment_rates(train, config.CAT_COLS, target)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio retention curve and cumulative surrender probability by tenure quarter."""
    return portfolio.survival_curve(load_panel(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curves by issue-year cohort: the survival curve of each book of business."""
    panel = load_panel(spark, data_dir).withColumn("issue_year", F.year("issue_date").cast("int"))
    return portfolio.survival_curve(panel, "issue_year")


def panel_with_products(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The panel with ``columns`` of each policy's product in the catalog.

    A policy has the product of its latest register entry.  The columns are
    NULL for records without a policy id, policies without an entry and
    products missing from the catalog.
    """
    # Ids stay as delivered: a filled-in id could be another policy's.
    policies = load_policies(spark, data_dir, fill_ids=False)
    entries = latest_per_key(read_table(spark, data_dir, "policy_products"), ["policy_id"], "recorded_at")
    catalog = read_table(spark, data_dir, "product_catalog").select("product_code", *columns)
    products = entries.join(small_side(catalog), "product_code").select("policy_id", *columns)
    # Joined per policy, before each becomes dozens of panel rows.
    return P.build_panel_frame(policies.join(products, "policy_id", "left"), sizing=P.panel_sizing(policies), carry=columns)


def cohort_retention_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curves by product family (``unknown`` without a known product) and issue year."""
    rows = panel_with_products(spark, data_dir, "product_family").withColumns({
        "product_family": F.coalesce("product_family", F.lit("unknown")),
        "issue_year": F.year("issue_date").cast("int"),
    })
    return portfolio.survival_curve(rows, "product_family", "issue_year").select(
        "product_family", "issue_year", "tenure_qtr", "at_risk", "surrenders", "exits", "retention",
        F.col("cum_surrender").alias("cumulative_surrender"))


def lapse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against expected surrenders of the test period per category level."""
    return portfolio.lapse_experience(load_panel(spark, data_dir), config.CAT_COLS)


# The panel in DuckDB SQL over ``policy_raw``, at the default parameters.  Each
# policy meets the quarters it was seen in force; its exit, if any, is one
# (quarter, cause) that the row before it carries as a label.
PANEL_CTE_SQL = """
WITH sc AS (
  SELECT COUNT(duration) AS n_durations, QUANTILE_CONT(duration, 0.99) AS p99,
    IF(QUANTILE_CONT(duration, 0.99) < 5, 100, 1) AS scale
  FROM policy_raw
), base AS (
  SELECT * EXCLUDE (policy_id, duration), duration AS duration_raw,
    COALESCE(policy_id, ROW_NUMBER() OVER ()) AS policy_id,
    CAST(ROUND(duration * (SELECT scale FROM sc)) AS INTEGER) AS duration_qtr,
    COALESCE(CAST(ROUND(duration * (SELECT scale FROM sc)) AS INTEGER),
             DATE_DIFF('quarter', issue_date, DATE '2008-12-31') + 1) AS duration_obs_qtr
  FROM policy_raw
), lives AS (
  SELECT *, IF(allcause = 1, duration_qtr, NULL) AS exit_qtr,
    UNNEST(RANGE(1, CAST(GREATEST(duration_obs_qtr, 1) AS BIGINT))) AS tenure_qtr
  FROM base WHERE duration_obs_qtr IS NOT NULL
), dated AS (
  SELECT *, CAST(issue_date + TO_MONTHS(CAST(3 * tenure_qtr - 3 AS INTEGER)) AS DATE) AS as_of_date,
    COALESCE(exit_qtr - 1 = tenure_qtr, FALSE) AS leaves
  FROM lives
), panel AS (
  SELECT policy_id, issue_date, tenure_qtr, as_of_date, gender, premium_frequency, risk_state,
    underwriting_age, living_place, acc_death_rider, annual_premium,
    YEAR(as_of_date) AS as_of_year, QUARTER(as_of_date) AS as_of_quarter,
    CASE WHEN as_of_date > DATE '2007-12-31' OR as_of_date IS NULL THEN 'test'
         WHEN as_of_date > DATE '2006-12-31' THEN 'val' ELSE 'train' END AS split,
    CAST(leaves AND COALESCE(surrender = 1, FALSE) AS INTEGER) AS y_surrender_next,
    CAST(leaves AND COALESCE(death = 1, FALSE) AS INTEGER) AS y_death_next,
    CAST(leaves AND COALESCE(other = 1, FALSE) AS INTEGER) AS y_other_next,
    CAST(leaves AS INTEGER) AS y_any_next
  FROM dated
)"""

BUILD_PANEL_SQL = PANEL_CTE_SQL + "\nSELECT * FROM panel\n"

DETECT_DURATION_SCALE_SQL = PANEL_CTE_SQL + """
SELECT CAST(n_durations AS BIGINT) AS n_durations, p99, CAST(scale AS INTEGER) AS duration_scale FROM sc
"""

POLICY_EXPOSURE_SQL = PANEL_CTE_SQL + """
SELECT policy_id, issue_date, duration_qtr, duration_obs_qtr,
  duration_raw IS NULL AS censored, termination_cause
FROM base
"""

SPLIT_SUMMARY_SQL = PANEL_CTE_SQL + """
SELECT split, COUNT(*) AS n, AVG(CAST(y_surrender_next AS DOUBLE)) AS surrender_rate
FROM panel GROUP BY split
"""

TARGET_PROFILE_SQL = PANEL_CTE_SQL + """
SELECT FALSE AS is_total, split, COUNT(*) AS n, CAST(SUM(y_surrender_next) AS BIGINT) AS positives,
  AVG(CAST(y_surrender_next AS DOUBLE)) AS rate
FROM panel GROUP BY split
UNION ALL
SELECT TRUE, NULL, COUNT(*), CAST(SUM(y_surrender_next) AS BIGINT), AVG(CAST(y_surrender_next AS DOUBLE))
FROM panel
"""

HAZARD_BY_TENURE_SQL = PANEL_CTE_SQL + """
SELECT tenure_qtr, COUNT(*) AS at_risk,
  CAST(SUM(y_surrender_next) AS BIGINT) AS surrenders,
  CAST(SUM(y_death_next) AS BIGINT) AS deaths,
  CAST(SUM(y_other_next) AS BIGINT) AS others,
  SUM(y_surrender_next) / CAST(COUNT(*) AS DOUBLE) AS surrender_hazard,
  SUM(y_any_next) / CAST(COUNT(*) AS DOUBLE) AS any_hazard
FROM panel GROUP BY tenure_qtr
"""

SEGMENT_RATES_SQL = PANEL_CTE_SQL + """
, train AS (SELECT * FROM panel WHERE split = 'train'),
levels AS (
  SELECT 'gender' AS feature, gender AS level, y_surrender_next AS y FROM train
  UNION ALL SELECT 'premium_frequency', premium_frequency, y_surrender_next FROM train
  UNION ALL SELECT 'risk_state', risk_state, y_surrender_next FROM train
  UNION ALL SELECT 'underwriting_age', underwriting_age, y_surrender_next FROM train
  UNION ALL SELECT 'living_place', living_place, y_surrender_next FROM train
  UNION ALL SELECT 'acc_death_rider', acc_death_rider, y_surrender_next FROM train
), overall AS (SELECT AVG(CAST(y_surrender_next AS DOUBLE)) AS base FROM train)
SELECT feature, level, COUNT(*) AS n, CAST(SUM(y) AS BIGINT) AS positives,
  SUM(y) / CAST(COUNT(*) AS DOUBLE) AS rate,
  CASE WHEN MAX(overall.base) > 0 THEN SUM(y) / CAST(COUNT(*) AS DOUBLE) / MAX(overall.base) END AS lift
FROM levels CROSS JOIN overall GROUP BY feature, level
"""

SURVIVAL_CURVE_SQL = PANEL_CTE_SQL + """
, h AS (
  SELECT tenure_qtr, COUNT(*) AS at_risk, CAST(SUM(y_any_next) AS BIGINT) AS exits,
    CAST(SUM(y_surrender_next) AS BIGINT) AS surrenders
  FROM panel GROUP BY tenure_qtr
), s AS (
  SELECT *, exits / CAST(at_risk AS DOUBLE) AS exit_hazard,
    PRODUCT(1 - exits / CAST(at_risk AS DOUBLE)) OVER (ORDER BY tenure_qtr
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS retention
  FROM h
), m AS (
  SELECT *, COALESCE(LAG(retention) OVER (ORDER BY tenure_qtr), 1.0) * surrenders / CAST(at_risk AS DOUBLE) AS mass
  FROM s
)
SELECT tenure_qtr, at_risk, exits, surrenders, exit_hazard, retention,
  SUM(mass) OVER (ORDER BY tenure_qtr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_surrender
FROM m
"""

COHORT_RETENTION_SQL = PANEL_CTE_SQL + """
, h AS (
  SELECT CAST(YEAR(issue_date) AS INTEGER) AS issue_year, tenure_qtr, COUNT(*) AS at_risk,
    CAST(SUM(y_any_next) AS BIGINT) AS exits, CAST(SUM(y_surrender_next) AS BIGINT) AS surrenders
  FROM panel GROUP BY 1, 2
), s AS (
  SELECT *, exits / CAST(at_risk AS DOUBLE) AS exit_hazard,
    PRODUCT(1 - exits / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY issue_year ORDER BY tenure_qtr
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS retention
  FROM h
), m AS (
  SELECT *, COALESCE(LAG(retention) OVER (PARTITION BY issue_year ORDER BY tenure_qtr), 1.0)
    * surrenders / CAST(at_risk AS DOUBLE) AS mass
  FROM s
)
SELECT issue_year, tenure_qtr, at_risk, exits, surrenders, exit_hazard, retention,
  SUM(mass) OVER (PARTITION BY issue_year ORDER BY tenure_qtr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cum_surrender
FROM m
"""

# Records without an id get negative ones here, which no product entry has.
COHORT_RETENTION_BY_FAMILY_SQL = """
WITH policy_raw AS (
  SELECT * REPLACE (COALESCE(policy_id, -ROW_NUMBER() OVER ()) AS policy_id) FROM policy_raw
), """ + PANEL_CTE_SQL.strip().removeprefix("WITH") + """
, entry AS (SELECT policy_id, ARG_MAX(product_code, recorded_at) AS product_code FROM policy_products GROUP BY policy_id)
, h AS (
  SELECT COALESCE(product_family, 'unknown') AS product_family, CAST(YEAR(issue_date) AS INTEGER) AS issue_year,
    tenure_qtr, COUNT(*) AS at_risk, CAST(SUM(y_surrender_next) AS BIGINT) AS surrenders,
    CAST(SUM(y_any_next) AS BIGINT) AS exits
  FROM panel LEFT JOIN entry USING (policy_id) LEFT JOIN product_catalog USING (product_code)
  GROUP BY 1, 2, 3
), s AS (
  SELECT *, PRODUCT(1 - exits / CAST(at_risk AS DOUBLE)) OVER curve AS retention FROM h
  WINDOW curve AS (PARTITION BY product_family, issue_year ORDER BY tenure_qtr)
), m AS (
  SELECT *, surrenders / CAST(at_risk AS DOUBLE) * COALESCE(LAG(retention) OVER curve, 1.0) AS mass FROM s
  WINDOW curve AS (PARTITION BY product_family, issue_year ORDER BY tenure_qtr)
)
SELECT * EXCLUDE (mass),
  SUM(mass) OVER (PARTITION BY product_family, issue_year ORDER BY tenure_qtr) AS cumulative_surrender
FROM m
"""

LAPSE_EXPERIENCE_SQL = PANEL_CTE_SQL + """
, basis AS (SELECT tenure_qtr, AVG(y_surrender_next) AS rate FROM panel WHERE split = 'train' GROUP BY tenure_qtr),
test AS (
  SELECT panel.*, COALESCE(rate, (SELECT AVG(y_surrender_next) FROM panel WHERE split = 'train')) AS expected
  FROM panel LEFT JOIN basis ON basis.tenure_qtr = panel.tenure_qtr WHERE split = 'test'
)
SELECT feature, level, COUNT(*) AS n, CAST(SUM(y_surrender_next) AS BIGINT) AS actual, SUM(expected) AS expected,
  CASE WHEN SUM(expected) <> 0 THEN SUM(y_surrender_next) / SUM(expected) END AS ae_ratio
FROM test UNPIVOT INCLUDE NULLS (
  level FOR feature IN (gender, premium_frequency, risk_state, underwriting_age, living_place, acc_death_rider))
GROUP BY feature, level
"""
