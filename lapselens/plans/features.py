"""Feature-encoding jobs over the default panel; encoders fit on its train split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapselens.operators import features as FE
from lapselens.operators.panel import select_split
from lapselens.plans.panel import PANEL_CTE_SQL, load_panel


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_split(load_panel(spark, data_dir), "train")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-id maps of the six categories, fit on the training split."""
    return FE.fit_vocabulary(_train(spark, data_dir))


def fit_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population std of the numeric features."""
    return FE.fit_moments(_train(spark, data_dir))


def category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size per category and the embedding width it implies."""
    return FE.category_cardinalities(FE.fit_vocabulary(_train(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str, target: str = "y_surrender_next") -> DataFrame:
    """Balanced and network class weights for the rare label on the training split."""
    return FE.class_weights(_train(spark, data_dir), target)


def _fitted(spark: SparkSession, data_dir: str):
    panel = load_panel(spark, data_dir)
    return panel, FE.FittedEncoders.fit(select_split(panel, "train"))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six category ids per panel row with the training vocabulary."""
    panel = load_panel(spark, data_dir)
    return FE.encode_categories_join(panel, FE.fit_vocabulary(select_split(panel, "train")).persist())


def impute_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, z-scored numerics per panel row with the training moments."""
    panel = load_panel(spark, data_dir)
    return FE.impute_standardize(panel, FE.FittedEncoders.fit(select_split(panel, "train"), cat_cols=()))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model's design vector and slot names per panel row."""
    panel, enc = _fitted(spark, data_dir)
    return FE.assemble_features(panel, enc)


_TRAIN_LEVELS_SQL = """
, train AS (SELECT * FROM panel WHERE split = 'train'),
levels AS (
  SELECT 'gender' AS feature, gender AS level FROM train
  UNION ALL SELECT 'premium_frequency', premium_frequency FROM train
  UNION ALL SELECT 'risk_state', risk_state FROM train
  UNION ALL SELECT 'underwriting_age', underwriting_age FROM train
  UNION ALL SELECT 'living_place', living_place FROM train
  UNION ALL SELECT 'acc_death_rider', acc_death_rider FROM train
), vocab AS (
  SELECT feature, value, CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY value) AS BIGINT) AS id
  FROM (SELECT DISTINCT feature, COALESCE(level, '__NA__') AS value FROM levels)
  UNION ALL
  SELECT DISTINCT feature, '__UNK__', CAST(0 AS BIGINT) FROM levels
), moments AS (
  SELECT 'tenure_qtr' AS feature, AVG(CAST(tenure_qtr AS DOUBLE)) AS mean,
    CASE WHEN STDDEV_POP(CAST(tenure_qtr AS DOUBLE)) > 0 THEN STDDEV_POP(CAST(tenure_qtr AS DOUBLE)) ELSE 1.0 END AS std
  FROM train
  UNION ALL
  SELECT 'annual_premium', AVG(CASE WHEN ISFINITE(annual_premium) THEN annual_premium END),
    CASE WHEN STDDEV_POP(CASE WHEN ISFINITE(annual_premium) THEN annual_premium END) > 0
         THEN STDDEV_POP(CASE WHEN ISFINITE(annual_premium) THEN annual_premium END) ELSE 1.0 END
  FROM train
)"""

FIT_VOCABULARY_SQL = PANEL_CTE_SQL + _TRAIN_LEVELS_SQL + "\nSELECT feature, value, id FROM vocab\n"

FIT_MOMENTS_SQL = PANEL_CTE_SQL + _TRAIN_LEVELS_SQL + "\nSELECT feature, mean, std FROM moments\n"

CATEGORY_CARDINALITIES_SQL = PANEL_CTE_SQL + _TRAIN_LEVELS_SQL + """
SELECT CAST(CASE feature WHEN 'gender' THEN 1 WHEN 'premium_frequency' THEN 2 WHEN 'risk_state' THEN 3
                 WHEN 'underwriting_age' THEN 4 WHEN 'living_place' THEN 5 ELSE 6 END AS INTEGER) AS position,
  feature, COUNT(*) AS cardinality,
  CAST(LEAST(8, GREATEST(2, (COUNT(*) + 1) // 2)) AS INTEGER) AS emb_dim
FROM vocab GROUP BY feature
"""

CLASS_WEIGHTS_SQL = PANEL_CTE_SQL + """
, t AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE y_surrender_next = 1) AS n_pos,
         COUNT(*) FILTER (WHERE y_surrender_next = 0) AS n_neg
  FROM panel WHERE split = 'train'
)
SELECT 0 AS class, n_neg AS n_class, CASE WHEN n_neg > 0 THEN n / (2.0 * n_neg) END AS balanced_weight,
  1.0 AS network_weight FROM t
UNION ALL
SELECT 1, n_pos, CASE WHEN n_pos > 0 THEN n / (2.0 * n_pos) END, n_neg / CAST(GREATEST(n_pos, 1) AS DOUBLE) FROM t
"""

ENCODE_CATEGORIES_SQL = PANEL_CTE_SQL + _TRAIN_LEVELS_SQL + """
SELECT p.policy_id, p.tenure_qtr, p.split,
  [COALESCE(v1.id, 0), COALESCE(v2.id, 0), COALESCE(v3.id, 0),
   COALESCE(v4.id, 0), COALESCE(v5.id, 0), COALESCE(v6.id, 0)] AS x_cat
FROM panel p
LEFT JOIN vocab v1 ON v1.feature = 'gender' AND v1.value = COALESCE(p.gender, '__NA__')
LEFT JOIN vocab v2 ON v2.feature = 'premium_frequency' AND v2.value = COALESCE(p.premium_frequency, '__NA__')
LEFT JOIN vocab v3 ON v3.feature = 'risk_state' AND v3.value = COALESCE(p.risk_state, '__NA__')
LEFT JOIN vocab v4 ON v4.feature = 'underwriting_age' AND v4.value = COALESCE(p.underwriting_age, '__NA__')
LEFT JOIN vocab v5 ON v5.feature = 'living_place' AND v5.value = COALESCE(p.living_place, '__NA__')
LEFT JOIN vocab v6 ON v6.feature = 'acc_death_rider' AND v6.value = COALESCE(p.acc_death_rider, '__NA__')
"""

IMPUTE_STANDARDIZE_SQL = PANEL_CTE_SQL + _TRAIN_LEVELS_SQL + """
SELECT p.policy_id, p.tenure_qtr, p.split,
  [(CAST(p.tenure_qtr AS DOUBLE) - mt.mean) / mt.std,
   (COALESCE(CASE WHEN ISFINITE(p.annual_premium) THEN p.annual_premium END, ma.mean) - ma.mean) / ma.std] AS x_num
FROM panel p
JOIN moments mt ON mt.feature = 'tenure_qtr'
JOIN moments ma ON ma.feature = 'annual_premium'
"""

ASSEMBLE_FEATURES_SQL = PANEL_CTE_SQL + _TRAIN_LEVELS_SQL + """
, slots AS (
  SELECT feature, LIST(level ORDER BY level) FILTER (WHERE level IS NOT NULL) AS lv,
         BOOL_OR(level IS NULL) AS has_null
  FROM (SELECT DISTINCT feature, level FROM levels) GROUP BY feature
), s AS (
  SELECT
    MAX(CASE WHEN feature = 'gender' THEN lv END) AS g_lv, BOOL_OR(feature = 'gender' AND has_null) AS g_n,
    MAX(CASE WHEN feature = 'premium_frequency' THEN lv END) AS f_lv, BOOL_OR(feature = 'premium_frequency' AND has_null) AS f_n,
    MAX(CASE WHEN feature = 'risk_state' THEN lv END) AS r_lv, BOOL_OR(feature = 'risk_state' AND has_null) AS r_n,
    MAX(CASE WHEN feature = 'underwriting_age' THEN lv END) AS u_lv, BOOL_OR(feature = 'underwriting_age' AND has_null) AS u_n,
    MAX(CASE WHEN feature = 'living_place' THEN lv END) AS l_lv, BOOL_OR(feature = 'living_place' AND has_null) AS l_n,
    MAX(CASE WHEN feature = 'acc_death_rider' THEN lv END) AS a_lv, BOOL_OR(feature = 'acc_death_rider' AND has_null) AS a_n
  FROM slots
)
SELECT p.policy_id, p.tenure_qtr, p.split,
  LIST_CONCAT(
    LIST_TRANSFORM(s.g_lv, lambda x: CASE WHEN x = p.gender THEN 1.0 ELSE 0.0 END),
    CASE WHEN s.g_n THEN [CASE WHEN p.gender IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
    LIST_TRANSFORM(s.f_lv, lambda x: CASE WHEN x = p.premium_frequency THEN 1.0 ELSE 0.0 END),
    CASE WHEN s.f_n THEN [CASE WHEN p.premium_frequency IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
    LIST_TRANSFORM(s.r_lv, lambda x: CASE WHEN x = p.risk_state THEN 1.0 ELSE 0.0 END),
    CASE WHEN s.r_n THEN [CASE WHEN p.risk_state IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
    LIST_TRANSFORM(s.u_lv, lambda x: CASE WHEN x = p.underwriting_age THEN 1.0 ELSE 0.0 END),
    CASE WHEN s.u_n THEN [CASE WHEN p.underwriting_age IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
    LIST_TRANSFORM(s.l_lv, lambda x: CASE WHEN x = p.living_place THEN 1.0 ELSE 0.0 END),
    CASE WHEN s.l_n THEN [CASE WHEN p.living_place IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
    LIST_TRANSFORM(s.a_lv, lambda x: CASE WHEN x = p.acc_death_rider THEN 1.0 ELSE 0.0 END),
    CASE WHEN s.a_n THEN [CASE WHEN p.acc_death_rider IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
    [(CAST(p.tenure_qtr AS DOUBLE) - mt.mean) / mt.std, (p.annual_premium - ma.mean) / ma.std]
  ) AS features,
  LIST_CONCAT(
    LIST_TRANSFORM(s.g_lv, lambda x: 'gender_' || x), CASE WHEN s.g_n THEN ['gender_nan'] ELSE [] END,
    LIST_TRANSFORM(s.f_lv, lambda x: 'premium_frequency_' || x), CASE WHEN s.f_n THEN ['premium_frequency_nan'] ELSE [] END,
    LIST_TRANSFORM(s.r_lv, lambda x: 'risk_state_' || x), CASE WHEN s.r_n THEN ['risk_state_nan'] ELSE [] END,
    LIST_TRANSFORM(s.u_lv, lambda x: 'underwriting_age_' || x), CASE WHEN s.u_n THEN ['underwriting_age_nan'] ELSE [] END,
    LIST_TRANSFORM(s.l_lv, lambda x: 'living_place_' || x), CASE WHEN s.l_n THEN ['living_place_nan'] ELSE [] END,
    LIST_TRANSFORM(s.a_lv, lambda x: 'acc_death_rider_' || x), CASE WHEN s.a_n THEN ['acc_death_rider_nan'] ELSE [] END,
    ['tenure_qtr', 'annual_premium']
  ) AS feature_names
FROM panel p CROSS JOIN s
JOIN moments mt ON mt.feature = 'tenure_qtr'
JOIN moments ma ON ma.feature = 'annual_premium'
"""
