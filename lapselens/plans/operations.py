"""Production jobs over warehouse tables: merges, point-in-time features, scoring,
monitoring, outreach and data quality.

Tables: ``policy_snapshots`` (run-date extracts), ``premium_payments``,
``service_events``, ``policy_scores`` (score history), ``product_catalog``,
``macro_quarters``, ``model_coefficients`` and ``policy_raw``.  Jobs that
merge or quarantine also write their tables when given an output path.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens import config
from lapselens.functions.dates import date_lit
from lapselens.operators import calibration, explain, history, metrics, monitoring, outreach, portfolio, quality
from lapselens.operators import panel as P
from lapselens.operators import point_in_time as pit
from lapselens.operators.linear import StoredLogit
from lapselens.plans.panel import HAZARD_BY_TENURE_SQL, PANEL_CTE_SQL, load_panel, load_policies
from lapselens.runtime import small_side, table_path
from lapselens.sources.policy_raw import read_policy_raw
from lapselens.sources.tables import read_table

SNAPSHOT_KEY = ["policy_id", "as_of_date"]
SCORE_KEY = ["policy_id", "as_of_date", "model_name"]
SCORE_COLUMNS = ["policy_id", "as_of_date", "model_name", "lapse_risk", "model_version", "feature_version", "scored_at"]
# Snapshot columns that the lapse models and the term features read.
MODEL_COLUMNS = ["tenure_qtr", *config.CAT_COLS, "annual_premium"]
TERM_COLUMNS = ["product_code", "renewal_date", "conversion_end_date", "reprice_date"]
OBSERVATION_END = config.CENSOR_DATE
FEATURE_CONTRACT_VERSION = config.DEFAULT_FEATURE_VERSION


# Merges -------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One current snapshot per policy and run date, the latest extract winning."""
    snaps = read_table(spark, data_dir, "policy_snapshots")
    if out_path:
        return history.upsert_latest(spark, out_path, snaps, SNAPSHOT_KEY, "extracted_at", "as_of_date")
    return pit.latest_snapshots(snaps)


def dedupe_payments(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One current row per payment: corrections (later ``loaded_at``) replace what they correct."""
    pays = read_table(spark, data_dir, "premium_payments")
    if out_path:
        return history.upsert_latest(spark, out_path, pays, ["payment_id"], "loaded_at")
    return history.latest_per_key(pays, ["payment_id"], "loaded_at")


def score_history_upsert(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One current score per policy, run date and model, the latest ``scored_at`` winning."""
    scores = read_table(spark, data_dir, "policy_scores").select(*SCORE_COLUMNS)
    if out_path:
        return history.upsert_latest(spark, out_path, scores, SCORE_KEY, "scored_at", "as_of_date").select(*SCORE_COLUMNS)
    return history.latest_per_key(scores, SCORE_KEY, "scored_at")


def _current_snapshots(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current snapshots with their key and ``columns``; the merge carries nothing else."""
    keep = dict.fromkeys([*SNAPSHOT_KEY, *columns, "extracted_at"])
    return pit.latest_snapshots(read_table(spark, data_dir, "policy_snapshots").select(*keep))


def _snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (policy_id, as_of_date) keys of the current snapshots (no merge needed)."""
    return read_table(spark, data_dir, "policy_snapshots").select(*SNAPSHOT_KEY).distinct()


def _current_scores(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current score rows; with ``columns`` only those are carried through the merge.

    The merge keeps the row with the latest ``scored_at`` per key, so pruning
    other columns first does not change which row wins, and the shuffle
    carries only what the job reads.
    """
    scores = read_table(spark, data_dir, "policy_scores")
    if columns:
        keep = list(dict.fromkeys([*SCORE_KEY, *columns, "scored_at"]))
        scores = scores.select(*keep)
    return history.latest_per_key(scores, SCORE_KEY, "scored_at")


# Point-in-time features ---------------------------------------------------

def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment behaviour over the last year known at each current snapshot."""
    keys = _snapshot_keys(spark, data_dir)
    return pit.payment_features(keys, read_table(spark, data_dir, "premium_payments"))


def service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer contacts over the last year known at each current snapshot."""
    keys = _snapshot_keys(spark, data_dir)
    return pit.service_features(keys, read_table(spark, data_dir, "service_events"))


def term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewal, conversion-window and repricing features per current snapshot."""
    return pit.term_features(_current_snapshots(spark, data_dir, TERM_COLUMNS), read_table(spark, data_dir, "product_catalog"))


def feature_view(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The scoring feature view: contract features, payment and contact behaviour per key.

    Every block is keyed by (policy_id, as_of_date), so the left joins cannot
    multiply rows; with ``out_path`` the row count is checked against the
    snapshot keys and the view is written partitioned by run date, stamped
    with the feature contract version.
    """
    keys = _snapshot_keys(spark, data_dir)
    products = small_side(read_table(spark, data_dir, "product_catalog").select("product_code", "product_type"))
    base = _current_snapshots(spark, data_dir, ["product_code", *MODEL_COLUMNS]).join(products, "product_code", "left").select(
        *SNAPSHOT_KEY, *MODEL_COLUMNS, "product_type")
    pay = pit.payment_features(keys, read_table(spark, data_dir, "premium_payments")).select(
        *SNAPSHOT_KEY, "n_due", "n_missed", "n_late_30", "max_days_late"
    )
    svc = pit.service_features(keys, read_table(spark, data_dir, "service_events")).select(
        *SNAPSHOT_KEY, "n_events", "n_complaints", "n_surrender_requests"
    )
    view = base.join(pay, SNAPSHOT_KEY, "left").join(svc, SNAPSHOT_KEY, "left")
    if out_path:
        view = view.persist()
        n_view, n_keys = view.count(), keys.count()
        if n_view != n_keys:
            raise RuntimeError(f"feature view has {n_view} rows for {n_keys} snapshot keys")
        view.withColumn("feature_version", F.lit(FEATURE_CONTRACT_VERSION)).write.mode("errorifexists").partitionBy(
            "as_of_date"
        ).parquet(out_path)
    return view


def macro_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time quarterly macro series on every panel row by its as-of date."""
    panel = load_panel(spark, data_dir).select("policy_id", "tenure_qtr", "as_of_date", "split").persist()
    series = ["equity_index_return", "unemployment_rate", "ten_year_yield"]
    known = pit.macro_as_of(read_table(spark, data_dir, "macro_quarters"), panel, series)
    return panel.join(known, "as_of_date", "left").select("policy_id", "tenure_qtr", "as_of_date", "split", *series)


def _ended_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = load_policies(spark, data_dir, fill_ids=False)
    return pit.policy_end_dates(policies, P.duration_scale_value(policies))


def _closed(df: DataFrame) -> DataFrame:
    """Rows whose one-quarter outcome window has closed by the observation end."""
    return df.filter(F.add_months("as_of_date", 3) <= date_lit(OBSERVATION_END))


def _labelled_snapshots(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current snapshots whose next quarter has closed, with ``columns`` and ``y_surrender_next``."""
    labels = pit.next_quarter_surrender(_closed(_snapshot_keys(spark, data_dir)), _ended_policies(spark, data_dir))
    return _closed(_current_snapshots(spark, data_dir, columns)).join(labels, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, *columns, F.col("y").alias("y_surrender_next"))


def snapshot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production training rows: current snapshots with next-quarter surrender labels."""
    return _labelled_snapshots(spark, data_dir, ["tenure_qtr", "product_code", *config.CAT_COLS, "annual_premium"])


def renewal_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrender rate of term policies by quarters to renewal, with and without a repricing ahead."""
    rows = _labelled_snapshots(spark, data_dir, TERM_COLUMNS)
    term = pit.term_features(rows, read_table(spark, data_dir, "product_catalog"), ["y_surrender_next"])
    return portfolio.renewal_cliff(term.where(F.col("product_type") == "TERM"))


def _scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored policies of past runs with their score ``y_prob`` and known outcome ``y_true``."""
    scores = _closed(_current_scores(spark, data_dir, ["lapse_risk"]).filter(F.col("lapse_risk").isNotNull()))
    labels = pit.next_quarter_surrender(scores.select(*SCORE_KEY), _ended_policies(spark, data_dir))
    return scores.join(labels, SCORE_KEY).select(
        "as_of_date", "model_name", "policy_id", F.col("y").alias("y_true"), F.col("lapse_risk").alias("y_prob"))


def outreach_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection, caught surrenders and score level of past runs by gender and age group."""
    groups = ["gender", "underwriting_age"]
    rows = _scored_outcomes(spark, data_dir).join(_current_snapshots(spark, data_dir, groups), SNAPSHOT_KEY, "left")
    return outreach.group_audit(rows.select("as_of_date", "model_name", "policy_id", "y_true", "y_prob", *groups).persist(), groups)


def cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking and calibration metrics of past runs whose outcome window has closed."""
    rows = _scored_outcomes(spark, data_dir).persist()
    group = ["as_of_date", "model_name"]
    rep = metrics.classification_report(rows, group, ["policy_id"])
    counts = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y_true").cast("long").alias("positives")
    )
    return counts.join(rep.drop("n"), group).select(
        *group, "n", "positives", "pr_auc", "roc_auc", "brier", "lift_at_decile"
    )


def score_backtest(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """How the top-k contact list of each past run would have done once outcomes are known.

    Per (as_of_date, model_name) with a closed outcome window: the top ``k``
    policies by score (ties by policy id), the surrenders among them, and
    precision (surrenders / list size) and recall (their share of all the
    run's surrenders).  The list is the one that was sent: policies without a
    raw record stay on it and count as no surrender.
    """
    scores = _closed(_current_scores(spark, data_dir, ["lapse_risk"]).filter(F.col("lapse_risk").isNotNull()))
    labels = pit.next_quarter_surrender(scores.select(*SCORE_KEY), _ended_policies(spark, data_dir))
    rows = scores.join(labels, SCORE_KEY, "left").select(
        "as_of_date", "model_name", "policy_id",
        F.coalesce("y", F.lit(0)).alias("y_true"), F.col("lapse_risk").alias("y_prob"),
    ).persist()
    group = ["as_of_date", "model_name"]
    top = metrics.top_k_positives(rows, group, None, ["policy_id"], k_rows=k)
    totals = rows.groupBy(*group).agg(F.sum("y_true").cast("long").alias("surrenders"))
    out = top.join(totals, group)
    return out.select(
        *group,
        F.col("n").cast("long").alias("n"),
        F.col("k").cast("long").alias("list_size"),
        F.col("top_positives").cast("long").alias("listed_surrenders"),
        "surrenders",
        (F.col("top_positives") / F.col("k")).alias("precision"),
        F.when(F.col("surrenders") > 0, F.col("top_positives") / F.col("surrenders")).alias("recall"),
    )


def delinquency_lapse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-quarter surrender rate by recent missed-payment count per run date."""
    keys = _closed(_snapshot_keys(spark, data_dir))
    missed = pit.payment_features(keys, read_table(spark, data_dir, "premium_payments")).select(*SNAPSHOT_KEY, "n_missed")
    labels = pit.next_quarter_surrender(keys, _ended_policies(spark, data_dir))
    rows = missed.join(labels, SNAPSHOT_KEY)
    bucket = F.when(F.col("n_missed") >= 3, F.lit("3+")).otherwise(F.col("n_missed").cast("string"))
    agg = rows.groupBy("as_of_date", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("long").alias("surrenders")
    )
    return agg.withColumn("rate", F.col("surrenders") / F.col("n"))


# Scoring ------------------------------------------------------------------

def _stored_model(spark: SparkSession, data_dir: str, model_version: str) -> StoredLogit:
    return StoredLogit.from_table(
        read_table(spark, data_dir, "model_coefficients"), config.DEFAULT_MODEL_NAME, model_version
    )


def score_logistic(spark: SparkSession, data_dir: str, model_version: str = config.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Every panel row scored by a stored logistic model version."""
    model = _stored_model(spark, data_dir, model_version)
    panel = load_panel(spark, data_dir)
    return panel.select(
        "policy_id", "tenure_qtr", "split", "y_surrender_next", model.probability().alias("lapse_prob")
    )


def score_batch(
    spark: SparkSession,
    data_dir: str,
    model_version: str = config.DEFAULT_MODEL_VERSION,
    feature_version: str = config.DEFAULT_FEATURE_VERSION,
    history_path: str | None = None,
    audit_path: str | None = None,
    scored_at: datetime.datetime | None = None,
) -> DataFrame:
    """Score current snapshots with a stored model, stamped with versions and run time.

    With ``audit_path`` the quality-gate counts of the run are written first;
    with ``history_path`` the scores are upserted into the score history.
    """
    snaps = _current_snapshots(spark, data_dir, MODEL_COLUMNS)
    run_time = scored_at or datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)
    if audit_path:
        counts, _ = quality.quality_gates(
            _snapshots_with_row_id(spark, data_dir), read_table(spark, data_dir, "product_catalog"), ["_file", "_row"]
        )
        run = {"model_version": F.lit(model_version), "scored_at": F.lit(run_time)}
        counts.withColumns(run).write.mode("append").parquet(audit_path)
    model = _stored_model(spark, data_dir, model_version)
    scores = snaps.select(
        "policy_id",
        "as_of_date",
        model.probability().alias("lapse_risk"),
        F.lit(config.DEFAULT_MODEL_NAME).alias("model_name"),
        F.lit(model_version).alias("model_version"),
        F.lit(feature_version).alias("feature_version"),
        F.lit(run_time).cast("timestamp").alias("scored_at"),
    )
    if history_path:
        history.upsert_latest(spark, history_path, scores.select(
            "policy_id", "as_of_date", "model_name", "lapse_risk", "model_version", "feature_version", "scored_at"
        ), SCORE_KEY, "scored_at", "as_of_date")
    return scores


def score_reasons(spark: SparkSession, data_dir: str, model_version: str = config.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Why a policy is on the contact list: the three features that raise its score most above its run's average."""
    snaps = _current_snapshots(spark, data_dir, MODEL_COLUMNS)
    premium = F.col("annual_premium")
    snaps = snaps.filter(premium.isNotNull() & ~F.isnan(premium) & (F.abs(premium) != float("inf")))
    return explain.score_reasons(snaps, _stored_model(spark, data_dir, model_version), SNAPSHOT_KEY)


def surrender_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected surrenders of the current book over the next four quarters, per product family."""
    snaps = _current_snapshots(spark, data_dir, ["product_code", "tenure_qtr", "face_amount"])
    latest = snaps.agg(F.max("as_of_date").alias("as_of_date"))
    catalog = small_side(read_table(spark, data_dir, "product_catalog").select("product_code", "product_family"))
    book = snaps.join(F.broadcast(latest), "as_of_date").join(catalog, "product_code", "left")
    book = book.withColumn("product_family", F.coalesce("product_family", F.lit("unknown")))
    return portfolio.surrender_forecast(book, portfolio.hazard_by_tenure(load_panel(spark, data_dir)))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring request checked against the eight-field record contract."""
    return quality.validate_records(read_table(spark, data_dir, "scoring_requests"))


# Monitoring ---------------------------------------------------------------

def score_drift(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score distribution per run date and model."""
    return monitoring.score_drift(_current_scores(spark, data_dir, ["lapse_risk"]), threshold)


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quantiles per run date and model."""
    return monitoring.score_quantiles_approx(_current_scores(spark, data_dir, ["lapse_risk"]))


def distinct_payers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying policies per month of the current payments."""
    pays = history.latest_per_key(read_table(spark, data_dir, "premium_payments"), ["payment_id"], "loaded_at")
    return monitoring.distinct_payers_approx(pays)


def premium_persistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and collected premium per policy and due year over current payment versions."""
    pays = history.latest_per_key(read_table(spark, data_dir, "premium_payments"), ["payment_id"], "loaded_at")
    return monitoring.premium_persistency(pays)


def monitoring_report(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """Delivery, score drift and realised performance of every production run and model.

    With ``audit_path`` the report is appended there, with the model and
    feature versions that each run's scores carry.
    """
    scores = _current_scores(spark, data_dir, ["lapse_risk", "model_version", "feature_version"]).filter(
        F.col("lapse_risk").isNotNull())
    report = monitoring.run_report(scores, _snapshot_keys(spark, data_dir), cohort_performance(spark, data_dir))
    if audit_path:
        run = ["as_of_date", "model_name"]
        versions = scores.groupBy(*run).agg(
            F.sort_array(F.collect_set("model_version")).alias("model_versions"),
            F.sort_array(F.collect_set("feature_version")).alias("feature_versions"))
        report.join(versions, run).write.mode("append").parquet(audit_path)
    return report


def _two_runs(spark: SparkSession, data_dir: str, base_date: str, current_date: str, columns: list[str]):
    snaps = _current_snapshots(spark, data_dir, columns)
    return (
        snaps.filter(F.col("as_of_date") == date_lit(base_date)),
        snaps.filter(F.col("as_of_date") == date_lit(current_date)),
    )


def population_stability(spark: SparkSession, data_dir: str, base_date: str = "2007-12-31", current_date: str = "2008-12-31") -> DataFrame:
    """PSI of numeric snapshot features between two run dates."""
    feats = ["annual_premium", "modal_premium", "face_amount", "tenure_qtr"]
    base, cur = _two_runs(spark, data_dir, base_date, current_date, feats)
    return monitoring.population_stability(base, cur, feats)


def category_mix_shift(spark: SparkSession, data_dir: str, base_date: str = "2007-12-31", current_date: str = "2008-12-31") -> DataFrame:
    """Level shares of product, status, admin system and the six categories on two run dates."""
    feats = ["product_code", "status", "admin_system", *config.CAT_COLS]
    base, cur = _two_runs(spark, data_dir, base_date, current_date, feats)
    return monitoring.category_mix_shift(base, cur, feats)


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected in-force policies against delivered scores per run date and model."""
    return monitoring.run_completeness(
        read_table(spark, data_dir, "policy_snapshots"), _current_scores(spark, data_dir, ["lapse_risk"])
    )


# Outreach -----------------------------------------------------------------

def _one_run(spark: SparkSession, data_dir: str, as_of_date: str, model_name: str) -> DataFrame:
    return _current_scores(spark, data_dir, ["lapse_risk"]).filter(
        (F.col("as_of_date") == date_lit(as_of_date)) & (F.col("model_name") == model_name)
    )


def contact_list(spark: SparkSession, data_dir: str, as_of_date: str = "2008-12-31", model_name: str = "logit_base",
                 k: int = 100, threshold: float | None = None) -> DataFrame:
    """Top-k policies by current lapse score, or all at or above a threshold."""
    return outreach.contact_list(_one_run(spark, data_dir, as_of_date, model_name), k, threshold)


def budgeted_outreach(spark: SparkSession, data_dir: str, as_of_date: str = "2008-12-31", model_name: str = "logit_base",
                      margin_saved: float = 500.0, save_rate: float = 0.2, contact_cost: float = 10.0,
                      budget: float = 1000.0) -> DataFrame:
    """Contacts chosen by expected retention value within a budget."""
    return outreach.budgeted_outreach(
        _one_run(spark, data_dir, as_of_date, model_name), margin_saved, save_rate, contact_cost, budget
    )


def calibrated_outreach(spark: SparkSession, data_dir: str, as_of_date: str = "2008-12-31", model_name: str = "logit_base",
                        margin_saved: float = 5000.0, save_rate: float = 0.2, contact_cost: float = 10.0,
                        budget: float = 1000.0, map_path: str | None = None) -> DataFrame:
    """Policies worth a contact by the surrender probabilities that past runs of the model have shown.

    The map from score to probability is learned from runs whose outcome was
    known at ``as_of_date``; with ``map_path`` it is saved with model and run date.
    """
    known = F.add_months("as_of_date", 3) <= date_lit(as_of_date)
    past = _scored_outcomes(spark, data_dir).filter((F.col("model_name") == model_name) & known)
    learned = calibration.probability_map(past)
    if map_path:
        stamped = learned.select(F.lit(model_name).alias("model_name"), date_lit(as_of_date).alias("as_of_date"), "*")
        stamped.write.mode("errorifexists").parquet(map_path)
        learned = spark.read.parquet(map_path).drop("model_name", "as_of_date")
    run = _one_run(spark, data_dir, as_of_date, model_name)
    return outreach.calibrated_outreach(run, learned, margin_saved, save_rate, contact_cost, budget)


def expected_value_curve(spark: SparkSession, data_dir: str, margin_saved: float = 500.0, save_rate: float = 0.2,
                         contact_cost: float = 10.0) -> DataFrame:
    """Cumulative value and cost of contacting the top n policies per run and model."""
    return outreach.expected_value_curve(_current_scores(spark, data_dir, ["lapse_risk"]), ("as_of_date", "model_name"),
                                         margin_saved, save_rate, contact_cost)


# Data quality -------------------------------------------------------------

def raw_policy_checks(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Failing counts of the eight raw-record checks; quarantine written when asked."""
    raw = P.normalize_policies(read_policy_raw(spark, table_path(data_dir, "policy_raw")), fill_ids=False)
    counts, quarantined = quality.raw_policy_checks(raw)
    if quarantine_path:
        quarantined.write.mode("errorifexists").parquet(quarantine_path)
    return counts


def _snapshots_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot rows with their file and row index, which identify copies."""
    return read_table(spark, data_dir, "policy_snapshots").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def quality_gates(spark: SparkSession, data_dir: str, quarantine_path: str | None = None, audit_path: str | None = None) -> DataFrame:
    """Failing counts per run date for the eight snapshot checks; quarantine and audit when asked."""
    counts, quarantined = quality.quality_gates(
        _snapshots_with_row_id(spark, data_dir), read_table(spark, data_dir, "product_catalog"), ["_file", "_row"]
    )
    if quarantine_path:
        quarantined.write.mode("errorifexists").parquet(quarantine_path)
    if audit_path:
        counts.write.mode("append").parquet(audit_path)
    return counts


# Oracle statements (DuckDB over the same tables) ----------------------------

# Current versions of re-delivered rows, shared by the statements below.
_CURRENT_SQL = """
WITH snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY policy_id, as_of_date ORDER BY extracted_at DESC) AS rn
    FROM policy_snapshots) WHERE rn = 1
), pay AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM premium_payments) WHERE rn = 1
), score AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY policy_id, as_of_date, model_name ORDER BY scored_at DESC) AS rn
    FROM policy_scores) WHERE rn = 1
)"""

LATEST_SNAPSHOT_SQL = _CURRENT_SQL + "\nSELECT * FROM snap\n"

DEDUPE_PAYMENTS_SQL = _CURRENT_SQL + "\nSELECT * FROM pay\n"

SCORE_HISTORY_UPSERT_SQL = _CURRENT_SQL + """
SELECT policy_id, as_of_date, model_name, lapse_risk, model_version, feature_version, scored_at FROM score
"""

_PAYMENT_FEATURES_CTE = """
, known AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.policy_id, s.as_of_date, p.payment_id, p.due_date, p.paid_date, p.paid_amount, p.status,
      ROW_NUMBER() OVER (PARTITION BY s.policy_id, s.as_of_date, p.payment_id ORDER BY p.loaded_at DESC) AS rn
    FROM snap s JOIN premium_payments p ON p.policy_id = s.policy_id
     AND (p.loaded_at AT TIME ZONE 'UTC') < CAST(s.as_of_date + 1 AS TIMESTAMP)) WHERE rn = 1
), pf AS (
  SELECT s.policy_id, s.as_of_date,
    COUNT(k.payment_id) FILTER (WHERE k.due_date > s.as_of_date - 365 AND k.due_date <= s.as_of_date) AS n_due,
    COUNT(k.payment_id) FILTER (WHERE k.due_date > s.as_of_date - 365 AND k.due_date <= s.as_of_date AND k.status = 'MISSED') AS n_missed,
    COUNT(k.payment_id) FILTER (WHERE k.due_date > s.as_of_date - 365 AND k.due_date <= s.as_of_date AND k.status = 'REVERSED') AS n_reversed,
    COUNT(k.payment_id) FILTER (WHERE k.due_date > s.as_of_date - 365 AND k.due_date <= s.as_of_date AND k.status = 'REINSTATED') AS n_reinstated,
    COUNT(k.payment_id) FILTER (WHERE k.due_date > s.as_of_date - 365 AND k.due_date <= s.as_of_date
                                AND k.status IN ('PAID', 'REINSTATED') AND k.paid_date - k.due_date > 30) AS n_late_30,
    CAST(MAX(k.paid_date - k.due_date) FILTER (WHERE k.due_date > s.as_of_date - 365 AND k.due_date <= s.as_of_date
                                AND k.status IN ('PAID', 'REINSTATED')) AS INTEGER) AS max_days_late,
    COALESCE(SUM(COALESCE(k.paid_amount, 0.0)) FILTER (WHERE k.due_date > s.as_of_date - 365 AND k.due_date <= s.as_of_date), 0.0) AS paid_total,
    MAX(k.paid_date) FILTER (WHERE k.status IN ('PAID', 'REINSTATED') AND k.paid_date <= s.as_of_date) AS last_paid_date
  FROM snap s LEFT JOIN known k ON k.policy_id = s.policy_id AND k.as_of_date = s.as_of_date
  GROUP BY s.policy_id, s.as_of_date
)"""

PAYMENT_FEATURES_SQL = _CURRENT_SQL + _PAYMENT_FEATURES_CTE + "\nSELECT * FROM pf\n"

_SERVICE_FEATURES_CTE = """
, ev AS (SELECT DISTINCT ON (event_id) * FROM service_events),
sf AS (
  SELECT s.policy_id, s.as_of_date,
    COUNT(e.event_id) AS n_events,
    COUNT(e.event_id) FILTER (WHERE UPPER(TRIM(e.event_type)) = 'COMPLAINT') AS n_complaints,
    COUNT(e.event_id) FILTER (WHERE UPPER(TRIM(e.event_type)) = 'SURRENDER_REQUEST') AS n_surrender_requests,
    COUNT(e.event_id) FILTER (WHERE UPPER(TRIM(e.event_type)) = 'CASH_VALUE_QUOTE') AS n_cash_value_quotes,
    COUNT(e.event_id) FILTER (WHERE e.channel = 'CALL') AS n_calls,
    CAST(s.as_of_date - CAST(MAX(e.event_ts AT TIME ZONE 'UTC') AS DATE) AS INTEGER) AS days_since_last_event
  FROM snap s LEFT JOIN ev e ON e.policy_id = s.policy_id
    AND (e.event_ts AT TIME ZONE 'UTC') < CAST(s.as_of_date + 1 AS TIMESTAMP)
    AND (e.ingested_at AT TIME ZONE 'UTC') < CAST(s.as_of_date + 1 AS TIMESTAMP)
    AND (e.event_ts AT TIME ZONE 'UTC') >= CAST(s.as_of_date - 365 AS TIMESTAMP)
  GROUP BY s.policy_id, s.as_of_date
)"""

SERVICE_FEATURES_SQL = _CURRENT_SQL + _SERVICE_FEATURES_CTE + "\nSELECT * FROM sf\n"

_TERM_FEATURES_CTE = """
, tf AS (
  SELECT s.policy_id, s.as_of_date, c.product_type,
    CAST(s.renewal_date - s.as_of_date AS INTEGER) AS days_to_renewal,
    CAST((YEAR(s.renewal_date) * 4 + QUARTER(s.renewal_date)) - (YEAR(s.as_of_date) * 4 + QUARTER(s.as_of_date)) AS INTEGER) AS quarters_to_renewal,
    s.conversion_end_date >= s.as_of_date AS conversion_window_open,
    COALESCE(s.reprice_date > s.as_of_date AND s.reprice_date <= CAST(s.as_of_date + INTERVAL 3 MONTH AS DATE), FALSE) AS reprice_next_qtr
  FROM snap s LEFT JOIN product_catalog c ON c.product_code = s.product_code
)"""

TERM_FEATURES_SQL = _CURRENT_SQL + _TERM_FEATURES_CTE + "\nSELECT * FROM tf\n"

FEATURE_VIEW_SQL = _CURRENT_SQL + _PAYMENT_FEATURES_CTE + _SERVICE_FEATURES_CTE + _TERM_FEATURES_CTE + """
SELECT s.policy_id, s.as_of_date, s.tenure_qtr, s.gender, s.premium_frequency, s.risk_state,
  s.underwriting_age, s.living_place, s.acc_death_rider, s.annual_premium, tf.product_type,
  pf.n_due, pf.n_missed, pf.n_late_30, pf.max_days_late,
  sf.n_events, sf.n_complaints, sf.n_surrender_requests
FROM snap s
JOIN tf USING (policy_id, as_of_date) JOIN pf USING (policy_id, as_of_date) JOIN sf USING (policy_id, as_of_date)
"""

# Distinct raw records with their end date; the duration scale as in the panel build.
_ENDS_CTE = """
, rsc AS (
  SELECT CASE WHEN QUANTILE_CONT(duration, 0.99) < 5 THEN 100 ELSE 1 END AS scale FROM policy_raw
), ends AS (
  SELECT DISTINCT r.policy_id, r.issue_date, r.duration, r.surrender, r.allcause,
    CAST(r.issue_date + TO_MONTHS(CAST(3 * CAST(ROUND(r.duration * rsc.scale) AS INTEGER) AS INTEGER)) AS DATE) AS end_date
  FROM policy_raw r CROSS JOIN rsc WHERE r.policy_id IS NOT NULL
)"""


def _labels_sql(keys: str, key_cols: str) -> str:
    return f"""
SELECT {key_cols}, CAST(MAX(CASE WHEN e.surrender = 1 AND e.allcause = 1 AND e.end_date > k.as_of_date
      AND e.end_date <= CAST(k.as_of_date + INTERVAL 3 MONTH AS DATE) THEN 1 ELSE 0 END) AS INTEGER) AS y
FROM {keys} k JOIN ends e ON e.policy_id = k.policy_id
GROUP BY {key_cols}"""


SNAPSHOT_PANEL_SQL = _CURRENT_SQL + _ENDS_CTE + """
, closed AS (SELECT * FROM snap WHERE CAST(as_of_date + INTERVAL 3 MONTH AS DATE) <= DATE '2008-12-31'),
lab AS (""" + _labels_sql("closed", "k.policy_id, k.as_of_date") + """)
SELECT c.policy_id, c.as_of_date, c.tenure_qtr, c.product_code, c.gender, c.premium_frequency, c.risk_state,
  c.underwriting_age, c.living_place, c.acc_death_rider, c.annual_premium, lab.y AS y_surrender_next
FROM closed c JOIN lab ON lab.policy_id = c.policy_id AND lab.as_of_date = c.as_of_date
"""

RENEWAL_CLIFF_SQL = "WITH rows AS (" + SNAPSHOT_PANEL_SQL + "), term AS (" + TERM_FEATURES_SQL + """)
SELECT quarters_to_renewal, COUNT(*) AS n, CAST(SUM(y_surrender_next) AS BIGINT) AS surrenders,
  AVG(y_surrender_next) AS rate, COUNT(*) FILTER (WHERE reprice_next_qtr) AS n_repriced,
  COUNT(*) FILTER (WHERE reprice_next_qtr AND y_surrender_next = 1) AS repriced_surrenders,
  AVG(y_surrender_next) FILTER (WHERE reprice_next_qtr) AS repriced_rate
FROM rows JOIN term USING (policy_id, as_of_date) WHERE product_type = 'TERM' GROUP BY quarters_to_renewal
"""

DELINQUENCY_LAPSE_PROFILE_SQL = _CURRENT_SQL + _ENDS_CTE + _PAYMENT_FEATURES_CTE + """
, closed AS (SELECT * FROM snap WHERE CAST(as_of_date + INTERVAL 3 MONTH AS DATE) <= DATE '2008-12-31'),
lab AS (""" + _labels_sql("closed", "k.policy_id, k.as_of_date") + """)
SELECT lab.as_of_date, CASE WHEN pf.n_missed >= 3 THEN '3+' ELSE CAST(pf.n_missed AS VARCHAR) END AS bucket,
  COUNT(*) AS n, CAST(SUM(lab.y) AS BIGINT) AS surrenders, SUM(lab.y) / CAST(COUNT(*) AS DOUBLE) AS rate
FROM lab JOIN pf ON pf.policy_id = lab.policy_id AND pf.as_of_date = lab.as_of_date
GROUP BY ALL
"""

COHORT_PERFORMANCE_SQL = _CURRENT_SQL + _ENDS_CTE + """
, closed AS (SELECT * FROM score WHERE lapse_risk IS NOT NULL
             AND CAST(as_of_date + INTERVAL 3 MONTH AS DATE) <= DATE '2008-12-31'),
lab AS (""" + _labels_sql("closed", "k.policy_id, k.as_of_date, k.model_name") + """),
rows AS (
  SELECT c.as_of_date, c.model_name, c.policy_id, lab.y AS y_true, c.lapse_risk AS y_prob
  FROM closed c JOIN lab USING (policy_id, as_of_date, model_name)
), g AS (
  SELECT as_of_date, model_name, y_prob, CAST(SUM(y_true) AS DOUBLE) AS pos,
    CAST(COUNT(*) - SUM(y_true) AS DOUBLE) AS neg FROM rows GROUP BY ALL
), s AS (
  SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
    SUM(pos) OVER (PARTITION BY as_of_date, model_name) AS p_tot,
    SUM(neg) OVER (PARTITION BY as_of_date, model_name) AS n_tot
  FROM g WINDOW w AS (PARTITION BY as_of_date, model_name ORDER BY y_prob DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rank_part AS (
  SELECT as_of_date, model_name,
    CASE WHEN MAX(p_tot) > 0 THEN SUM(pos * tp / (tp + fp)) / MAX(p_tot) ELSE 0.0 END AS pr_auc,
    CASE WHEN MAX(p_tot) > 0 AND MAX(n_tot) > 0 THEN SUM(neg * (tp - pos / 2.0)) / (MAX(p_tot) * MAX(n_tot))
         ELSE CAST('NaN' AS DOUBLE) END AS roc_auc
  FROM s GROUP BY as_of_date, model_name
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY as_of_date, model_name ORDER BY y_prob DESC, policy_id) AS rnk,
    COUNT(*) OVER (PARTITION BY as_of_date, model_name) AS n_rows
  FROM rows
), t AS (
  SELECT as_of_date, model_name, COUNT(*) AS n, CAST(SUM(y_true) AS BIGINT) AS positives,
    AVG(POWER(y_prob - y_true, 2)) AS brier, AVG(CAST(y_true AS DOUBLE)) AS base_rate,
    SUM(CASE WHEN rnk <= GREATEST(1, ROUND_EVEN(n_rows * CAST(0.1 AS DOUBLE), 0)) THEN y_true ELSE 0 END)
      / MAX(GREATEST(1, ROUND_EVEN(n_rows * CAST(0.1 AS DOUBLE), 0))) AS top_rate
  FROM r GROUP BY as_of_date, model_name
)
SELECT t.as_of_date, t.model_name, t.n, t.positives, rank_part.pr_auc, rank_part.roc_auc, t.brier,
  CASE WHEN t.base_rate > 0 THEN t.top_rate / t.base_rate ELSE CAST('Infinity' AS DOUBLE) END AS lift_at_decile
FROM t JOIN rank_part USING (as_of_date, model_name)
"""

MONITORING_REPORT_SQL = "WITH perf AS (" + COHORT_PERFORMANCE_SQL + "), history AS (" + SCORE_HISTORY_UPSERT_SQL + """),
s AS (SELECT * FROM history WHERE lapse_risk IS NOT NULL),
lack AS (
  SELECT as_of_date, model_name, COUNT(*) AS missing
  FROM (SELECT DISTINCT as_of_date, model_name FROM s)
  JOIN (SELECT DISTINCT policy_id, as_of_date FROM policy_snapshots) USING (as_of_date)
  ANTI JOIN s USING (policy_id, as_of_date, model_name)
  GROUP BY ALL
), run AS (
  SELECT as_of_date, model_name, COUNT(*) AS delivered, AVG(lapse_risk) AS mean_score,
    QUANTILE_CONT(lapse_risk, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM s GROUP BY ALL
), prev AS (
  SELECT *, LAG(as_of_date) OVER w AS previous_run, mean_score - LAG(mean_score) OVER w AS mean_change,
    LAG(edges) OVER w AS base_edges
  FROM run WINDOW w AS (PARTITION BY model_name ORDER BY as_of_date)
), binned AS (
  SELECT p.as_of_date, p.model_name, LEN(LIST_FILTER(p.base_edges, lambda v: v < s.lapse_risk)) AS bin,
    COUNT(*) FILTER (WHERE s.as_of_date = p.previous_run) AS nb,
    COUNT(*) FILTER (WHERE s.as_of_date = p.as_of_date) AS nc
  FROM prev p JOIN s ON s.model_name = p.model_name AND s.as_of_date IN (p.as_of_date, p.previous_run)
  WHERE p.previous_run IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT as_of_date, model_name, GREATEST(0.0001, nb / SUM(nb) OVER w) AS e, GREATEST(0.0001, nc / SUM(nc) OVER w) AS a
  FROM binned WINDOW w AS (PARTITION BY as_of_date, model_name)
), drift AS (
  SELECT as_of_date, model_name, SUM((a - e) * LN(a / e)) AS score_psi FROM shares GROUP BY ALL
)
SELECT as_of_date, model_name, delivered, COALESCE(missing, 0) AS missing, previous_run, mean_score, mean_change, score_psi,
  perf.positives / perf.n AS surrender_rate, perf.brier, perf.lift_at_decile
FROM prev LEFT JOIN lack USING (as_of_date, model_name) LEFT JOIN drift USING (as_of_date, model_name)
LEFT JOIN perf USING (as_of_date, model_name)
"""

MACRO_ENRICH_SQL = PANEL_CTE_SQL + """
, p AS (SELECT *, ROW_NUMBER() OVER () AS rowid_ FROM panel),
m AS (SELECT * FROM macro_quarters),
pick AS (
  SELECT d.as_of_date, m.series,
    ARG_MAX(m.value, (m.year * 4 + m.quarter) * 100000 + (EPOCH(m.vintage) / 86400)) AS value
  FROM (SELECT DISTINCT as_of_date FROM p WHERE as_of_date IS NOT NULL) d
  JOIN m ON m.vintage <= d.as_of_date
  GROUP BY d.as_of_date, m.series
)
SELECT p.policy_id, p.tenure_qtr, p.as_of_date, p.split,
  MAX(CASE WHEN pick.series = 'equity_index_return' THEN pick.value END) AS equity_index_return,
  MAX(CASE WHEN pick.series = 'unemployment_rate' THEN pick.value END) AS unemployment_rate,
  MAX(CASE WHEN pick.series = 'ten_year_yield' THEN pick.value END) AS ten_year_yield
FROM p LEFT JOIN pick ON pick.as_of_date = p.as_of_date
GROUP BY p.policy_id, p.tenure_qtr, p.as_of_date, p.split, p.rowid_
"""

SCORE_LOGISTIC_SQL = PANEL_CTE_SQL + """
, c AS (SELECT * FROM model_coefficients WHERE model_name = 'logit_base' AND model_version = 'lb-2008.2'),
p AS (SELECT * FROM panel)
SELECT p.policy_id, p.tenure_qtr, p.split, p.y_surrender_next,
  1.0 / (1.0 + EXP(-(
    (SELECT coef FROM c WHERE term = 'intercept')
    + COALESCE((SELECT coef FROM c WHERE term = 'gender_' || p.gender), 0)
    + COALESCE((SELECT coef FROM c WHERE term = 'premium_frequency_' || p.premium_frequency), 0)
    + COALESCE((SELECT coef FROM c WHERE term = 'risk_state_' || p.risk_state), 0)
    + COALESCE((SELECT coef FROM c WHERE term = 'underwriting_age_' || p.underwriting_age), 0)
    + COALESCE((SELECT coef FROM c WHERE term = 'living_place_' || p.living_place), 0)
    + COALESCE((SELECT coef FROM c WHERE term = 'acc_death_rider_' || p.acc_death_rider), 0)
    + (SELECT coef * (p.tenure_qtr - center) / scale FROM c WHERE term = 'tenure_qtr')
    + (SELECT coef * (p.annual_premium - center) / scale FROM c WHERE term = 'annual_premium')
  ))) AS lapse_prob
FROM p
"""

SCORE_DRIFT_SQL = _CURRENT_SQL + """
, s AS (SELECT * FROM score WHERE lapse_risk IS NOT NULL),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY as_of_date, model_name ORDER BY lapse_risk DESC) AS rnk,
    COUNT(*) OVER (PARTITION BY as_of_date, model_name) AS n_rows
  FROM s
)
SELECT as_of_date, model_name, COUNT(*) AS n, AVG(lapse_risk) AS mean_score,
  QUANTILE_CONT(lapse_risk, 0.5) AS median_score,
  AVG(lapse_risk) FILTER (WHERE rnk <= GREATEST(1, ROUND_EVEN(n_rows * CAST(0.1 AS DOUBLE), 0))) AS top_decile_mean,
  AVG(CASE WHEN lapse_risk >= 0.5 THEN 1.0 ELSE 0.0 END) AS share_above
FROM r GROUP BY as_of_date, model_name
"""

POPULATION_STABILITY_SQL = _CURRENT_SQL + """
, long AS (
  SELECT as_of_date, 'annual_premium' AS feature, annual_premium AS x FROM snap
  UNION ALL SELECT as_of_date, 'modal_premium', modal_premium FROM snap
  UNION ALL SELECT as_of_date, 'face_amount', face_amount FROM snap
  UNION ALL SELECT as_of_date, 'tenure_qtr', CAST(tenure_qtr AS DOUBLE) FROM snap
), b AS (SELECT * FROM long WHERE as_of_date = DATE '2007-12-31'),
c AS (SELECT * FROM long WHERE as_of_date = DATE '2008-12-31'),
e AS (SELECT feature, QUANTILE_CONT(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM b GROUP BY feature),
tagged AS (
  SELECT 'b' AS side, feature, x FROM b UNION ALL SELECT 'c', feature, x FROM c
), binned AS (
  SELECT t.side, t.feature, CASE WHEN t.x IS NULL THEN 10
    ELSE COALESCE(LEN(LIST_FILTER(e.edges, lambda v: v < t.x)), 0) END AS bin
  FROM tagged t LEFT JOIN e USING (feature)
), tot AS (
  SELECT feature, COUNT(*) FILTER (WHERE side = 'b') AS n_base, COUNT(*) FILTER (WHERE side = 'c') AS n_current
  FROM tagged GROUP BY feature
), sh AS (
  SELECT b.feature, b.bin,
    GREATEST(0.0001, CASE WHEN tot.n_base > 0 THEN COUNT(*) FILTER (WHERE side = 'b') / CAST(tot.n_base AS DOUBLE) ELSE 0 END) AS ee,
    GREATEST(0.0001, CASE WHEN tot.n_current > 0 THEN COUNT(*) FILTER (WHERE side = 'c') / CAST(tot.n_current AS DOUBLE) ELSE 0 END) AS aa
  FROM binned b JOIN tot USING (feature) GROUP BY b.feature, b.bin, tot.n_base, tot.n_current
)
SELECT sh.feature, MAX(tot.n_base) AS n_base, MAX(tot.n_current) AS n_current, SUM((aa - ee) * LN(aa / ee)) AS psi
FROM sh JOIN tot USING (feature) GROUP BY sh.feature
"""

CATEGORY_MIX_SHIFT_SQL = _CURRENT_SQL + """
, long AS (
  SELECT as_of_date, 'product_code' AS feature, product_code AS level FROM snap
  UNION ALL SELECT as_of_date, 'status', status FROM snap
  UNION ALL SELECT as_of_date, 'admin_system', admin_system FROM snap
  UNION ALL SELECT as_of_date, 'gender', gender FROM snap
  UNION ALL SELECT as_of_date, 'premium_frequency', premium_frequency FROM snap
  UNION ALL SELECT as_of_date, 'risk_state', risk_state FROM snap
  UNION ALL SELECT as_of_date, 'underwriting_age', underwriting_age FROM snap
  UNION ALL SELECT as_of_date, 'living_place', living_place FROM snap
  UNION ALL SELECT as_of_date, 'acc_death_rider', acc_death_rider FROM snap
), n AS (
  SELECT COUNT(*) FILTER (WHERE as_of_date = DATE '2007-12-31') AS nb,
         COUNT(*) FILTER (WHERE as_of_date = DATE '2008-12-31') AS nc FROM snap
), g AS (
  SELECT feature, level,
    COUNT(*) FILTER (WHERE as_of_date = DATE '2007-12-31') AS cb,
    COUNT(*) FILTER (WHERE as_of_date = DATE '2008-12-31') AS cc
  FROM long WHERE as_of_date IN (DATE '2007-12-31', DATE '2008-12-31') GROUP BY feature, level
), s AS (
  SELECT feature, level,
    CASE WHEN n.nb > 0 THEN cb / CAST(n.nb AS DOUBLE) ELSE 0.0 END AS share_base,
    CASE WHEN n.nc > 0 THEN cc / CAST(n.nc AS DOUBLE) ELSE 0.0 END AS share_current
  FROM g CROSS JOIN n
)
SELECT feature, level, share_base, share_current, share_current - share_base AS diff,
  (GREATEST(0.0001, share_current) - GREATEST(0.0001, share_base))
    * LN(GREATEST(0.0001, share_current) / GREATEST(0.0001, share_base)) AS psi_term
FROM s
"""

RUN_COMPLETENESS_SQL = _CURRENT_SQL + """
, expected AS (SELECT DISTINCT policy_id, as_of_date FROM policy_snapshots),
models AS (SELECT DISTINCT model_name FROM policy_scores),
grid AS (SELECT DISTINCT e.as_of_date, m.model_name FROM expected e CROSS JOIN models m),
deliv AS (SELECT * FROM score WHERE lapse_risk IS NOT NULL)
SELECT g.as_of_date, g.model_name,
  (SELECT COUNT(*) FROM expected e WHERE e.as_of_date = g.as_of_date) AS expected,
  (SELECT COUNT(*) FROM deliv d WHERE d.as_of_date = g.as_of_date AND d.model_name = g.model_name) AS delivered,
  (SELECT COUNT(*) FROM expected e WHERE e.as_of_date = g.as_of_date AND NOT EXISTS (
     SELECT 1 FROM deliv d WHERE d.policy_id = e.policy_id AND d.as_of_date = e.as_of_date AND d.model_name = g.model_name)) AS missing,
  (SELECT COUNT(*) FROM deliv d WHERE d.as_of_date = g.as_of_date AND d.model_name = g.model_name AND NOT EXISTS (
     SELECT 1 FROM expected e WHERE e.policy_id = d.policy_id AND e.as_of_date = d.as_of_date)) AS unexpected,
  (SELECT COUNT(*) FROM score s WHERE s.as_of_date = g.as_of_date AND s.model_name = g.model_name
     AND s.lapse_risk IS NULL) AS null_scores
FROM grid g
"""

CONTACT_LIST_SQL = _CURRENT_SQL + """
SELECT policy_id, lapse_risk, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT policy_id, lapse_risk, ROW_NUMBER() OVER (ORDER BY lapse_risk DESC, policy_id) AS rnk
  FROM score WHERE as_of_date = DATE '2008-12-31' AND model_name = 'logit_base' AND lapse_risk IS NOT NULL
) WHERE rnk <= 100
"""

BUDGETED_OUTREACH_SQL = _CURRENT_SQL + """
, ev AS (
  SELECT policy_id, lapse_risk, 500.0 * 0.2 * lapse_risk - 10.0 AS expected_value
  FROM score WHERE as_of_date = DATE '2008-12-31' AND model_name = 'logit_base' AND lapse_risk IS NOT NULL
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY expected_value DESC, policy_id) AS rnk
  FROM ev WHERE expected_value > 0
), c AS (
  SELECT *, rnk * 10.0 AS cumulative_cost,
    SUM(expected_value) OVER (ORDER BY rnk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_value
  FROM r
)
SELECT policy_id, lapse_risk, expected_value, CAST(rnk AS INTEGER) AS rank, cumulative_cost, cumulative_value
FROM c WHERE cumulative_cost <= 1000.0
"""

EXPECTED_VALUE_CURVE_SQL = _CURRENT_SQL + """
, r AS (
  SELECT as_of_date, model_name, lapse_risk, 500.0 * 0.2 * lapse_risk - 10.0 AS ev,
    ROW_NUMBER() OVER (PARTITION BY as_of_date, model_name ORDER BY lapse_risk DESC, policy_id) AS n
  FROM score WHERE lapse_risk IS NOT NULL
)
SELECT as_of_date, model_name, n, lapse_risk AS min_score,
  SUM(ev) OVER (PARTITION BY as_of_date, model_name ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_value,
  n * 10.0 AS cumulative_cost
FROM r
"""

DISTINCT_PAYERS_EXACT_SQL = _CURRENT_SQL + """
SELECT CAST(DATE_TRUNC('month', paid_date) AS DATE) AS paid_month, COUNT(DISTINCT policy_id) AS payers
FROM pay WHERE status IN ('PAID', 'REINSTATED') AND paid_date IS NOT NULL GROUP BY 1
"""

QUALITY_GATES_SQL = """
WITH s AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY policy_id, as_of_date ORDER BY extracted_at) AS rn
  FROM policy_snapshots
), f AS (
  SELECT as_of_date,
    rn > 1 AS repeated_key,
    COALESCE(issue_date > as_of_date, FALSE) AS issue_after_as_of,
    COALESCE(tenure_qtr <> (YEAR(as_of_date) * 4 + QUARTER(as_of_date)) - (YEAR(issue_date) * 4 + QUARTER(issue_date)) + 1, FALSE) AS tenure_mismatch,
    COALESCE(tenure_qtr < 1, FALSE) AS tenure_below_one,
    COALESCE(modal_premium < 0 OR face_amount < 0, FALSE) AS negative_premium,
    (gender IS NULL OR premium_frequency IS NULL OR risk_state IS NULL OR underwriting_age IS NULL
     OR living_place IS NULL OR acc_death_rider IS NULL) AS null_category,
    (gender NOT IN ('Male', 'Female') OR premium_frequency NOT IN ('InfraAnnual', 'Annual', 'SupraAnnual')
     OR risk_state NOT IN ('NonSmoker', 'Smoker') OR underwriting_age NOT IN ('Young', 'Middle', 'Old')
     OR living_place NOT IN ('EastCoast', 'WestCoast', 'Midwest', 'South', 'Other')
     OR acc_death_rider NOT IN ('NoRider', 'Rider')) IS TRUE AS unknown_level,
    product_code NOT IN (SELECT product_code FROM product_catalog) AS unknown_product
  FROM s
)
SELECT as_of_date, c.name AS "check", CAST(COUNT(*) FILTER (WHERE CASE c.name
    WHEN 'repeated_key' THEN repeated_key WHEN 'issue_after_as_of' THEN issue_after_as_of
    WHEN 'tenure_mismatch' THEN tenure_mismatch WHEN 'tenure_below_one' THEN tenure_below_one
    WHEN 'negative_premium' THEN negative_premium WHEN 'null_category' THEN null_category
    WHEN 'unknown_level' THEN unknown_level ELSE unknown_product END) AS BIGINT) AS failing
FROM f CROSS JOIN (VALUES ('repeated_key'), ('issue_after_as_of'), ('tenure_mismatch'), ('tenure_below_one'),
  ('negative_premium'), ('null_category'), ('unknown_level'), ('unknown_product')) AS c(name)
GROUP BY as_of_date, c.name
"""

RAW_POLICY_CHECKS_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER () AS pos FROM policy_raw),
d AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY policy_id, issue_date, duration, acc_death_rider, gender,
    premium_frequency, risk_state, underwriting_age, living_place, annual_premium, djia, termination_cause,
    surrender, death, other, allcause ORDER BY pos) AS copy_no
  FROM r
), multi AS (
  SELECT policy_id FROM (SELECT DISTINCT * EXCLUDE (pos, copy_no) FROM d WHERE policy_id IS NOT NULL)
  GROUP BY policy_id HAVING COUNT(*) > 1
), f AS (
  SELECT
    policy_id IS NULL AS null_policy_id,
    copy_no > 1 AS repeated_row,
    policy_id IN (SELECT policy_id FROM multi) AS repeated_policy_id,
    issue_date IS NULL AS null_issue_date,
    COALESCE(issue_date > DATE '2008-12-31', FALSE) AS issue_after_censor,
    COALESCE(allcause <> GREATEST(surrender, death, other) OR surrender + death + other > 1, FALSE) AS flag_conflict,
    (LOWER(TRIM(termination_cause)) IS DISTINCT FROM
       CASE WHEN surrender + death + other = 1 THEN
         CASE WHEN surrender = 1 THEN 'surrender' WHEN death = 1 THEN 'death' ELSE 'other' END END)
     OR (termination_cause IS NOT NULL AND allcause = 0) AS cause_mismatch,
    (gender NOT IN ('Male', 'Female') OR premium_frequency NOT IN ('InfraAnnual', 'Annual', 'SupraAnnual')
     OR risk_state NOT IN ('NonSmoker', 'Smoker') OR underwriting_age NOT IN ('Young', 'Middle', 'Old')
     OR living_place NOT IN ('EastCoast', 'WestCoast', 'Midwest', 'South', 'Other')
     OR acc_death_rider NOT IN ('NoRider', 'Rider')) IS TRUE AS unknown_level
  FROM d
)
SELECT c.name AS "check", CAST(COUNT(*) FILTER (WHERE CASE c.name
    WHEN 'null_policy_id' THEN null_policy_id WHEN 'repeated_row' THEN repeated_row
    WHEN 'repeated_policy_id' THEN COALESCE(repeated_policy_id, FALSE) WHEN 'null_issue_date' THEN null_issue_date
    WHEN 'issue_after_censor' THEN issue_after_censor WHEN 'flag_conflict' THEN flag_conflict
    WHEN 'cause_mismatch' THEN cause_mismatch ELSE unknown_level END) AS BIGINT) AS failing
FROM f CROSS JOIN (VALUES ('null_policy_id'), ('repeated_row'), ('repeated_policy_id'), ('null_issue_date'),
  ('issue_after_censor'), ('flag_conflict'), ('cause_mismatch'), ('unknown_level')) AS c(name)
GROUP BY c.name
"""

# Requests parsed against the record contract, with JSON types from DuckDB.
VALIDATED_REQUESTS_CTE = """
WITH r AS (
  SELECT request_id, event_time, received_at, payload,
    COALESCE(TRY(JSON_VALID(payload)), FALSE) AND TRY(JSON_TYPE(payload)) = 'OBJECT' AS is_obj
  FROM scoring_requests
), t AS (
  SELECT *,
    CASE WHEN is_obj THEN JSON_TYPE(payload, '$.tenure_qtr') END AS tt,
    CASE WHEN is_obj THEN JSON_EXTRACT_STRING(payload, '$.tenure_qtr') END AS ts,
    CASE WHEN is_obj THEN JSON_TYPE(payload, '$.annual_premium') END AS pt,
    CASE WHEN is_obj THEN JSON_EXTRACT_STRING(payload, '$.annual_premium') END AS ps
  FROM r
), v AS (
  SELECT request_id, event_time, received_at, payload, is_obj,
    CASE
      WHEN tt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(ts AS DOUBLE) = FLOOR(TRY_CAST(ts AS DOUBLE))
           AND TRY_CAST(ts AS DOUBLE) BETWEEN 1 AND 2147483647 THEN CAST(TRY_CAST(ts AS DOUBLE) AS INTEGER)
      WHEN tt = 'VARCHAR' AND REGEXP_MATCHES(ts, '^[0-9]+$') AND LENGTH(ts) <= 10
           AND TRY_CAST(ts AS BIGINT) BETWEEN 1 AND 2147483647 THEN CAST(ts AS INTEGER)
    END AS tenure_qtr,
    CASE WHEN is_obj AND JSON_TYPE(payload, '$.gender') = 'VARCHAR' THEN JSON_EXTRACT_STRING(payload, '$.gender') END AS gender,
    CASE WHEN is_obj AND JSON_TYPE(payload, '$.premium_frequency') = 'VARCHAR' THEN JSON_EXTRACT_STRING(payload, '$.premium_frequency') END AS premium_frequency,
    CASE WHEN is_obj AND JSON_TYPE(payload, '$.risk_state') = 'VARCHAR' THEN JSON_EXTRACT_STRING(payload, '$.risk_state') END AS risk_state,
    CASE WHEN is_obj AND JSON_TYPE(payload, '$.underwriting_age') = 'VARCHAR' THEN JSON_EXTRACT_STRING(payload, '$.underwriting_age') END AS underwriting_age,
    CASE WHEN is_obj AND JSON_TYPE(payload, '$.living_place') = 'VARCHAR' THEN JSON_EXTRACT_STRING(payload, '$.living_place') END AS living_place,
    CASE WHEN is_obj AND JSON_TYPE(payload, '$.acc_death_rider') = 'VARCHAR' THEN JSON_EXTRACT_STRING(payload, '$.acc_death_rider') END AS acc_death_rider,
    CASE
      WHEN pt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(ps AS DOUBLE)
      WHEN pt = 'VARCHAR' AND REGEXP_MATCHES(ps, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(ps AS DOUBLE)
    END AS annual_premium
  FROM t
), e AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN ['malformed'] ELSE LIST_SORT(LIST_FILTER([
      CASE WHEN tenure_qtr IS NULL THEN 'tenure_qtr' END,
      CASE WHEN gender IS NULL THEN 'gender' END,
      CASE WHEN premium_frequency IS NULL THEN 'premium_frequency' END,
      CASE WHEN risk_state IS NULL THEN 'risk_state' END,
      CASE WHEN underwriting_age IS NULL THEN 'underwriting_age' END,
      CASE WHEN living_place IS NULL THEN 'living_place' END,
      CASE WHEN acc_death_rider IS NULL THEN 'acc_death_rider' END,
      CASE WHEN annual_premium IS NULL THEN 'annual_premium' END], lambda x: x IS NOT NULL)) END AS errors
  FROM v
)"""

VALIDATE_RECORDS_SQL = VALIDATED_REQUESTS_CTE + """
SELECT request_id, received_at, LEN(errors) = 0 AS valid, errors, tenure_qtr, gender, premium_frequency,
  risk_state, underwriting_age, living_place, acc_death_rider, annual_premium
FROM e
"""

PREMIUM_PERSISTENCY_SQL = _CURRENT_SQL + """
SELECT policy_id, CAST(YEAR(due_date) AS INTEGER) AS due_year, COUNT(*) AS n_payments,
  SUM(billed_amount) AS billed,
  SUM(CASE WHEN status IN ('PAID', 'REINSTATED') THEN COALESCE(paid_amount, 0.0) ELSE 0.0 END) AS collected,
  CASE WHEN SUM(billed_amount) <> 0 THEN
    SUM(CASE WHEN status IN ('PAID', 'REINSTATED') THEN COALESCE(paid_amount, 0.0) ELSE 0.0 END) / SUM(billed_amount)
  END AS persistency
FROM pay GROUP BY policy_id, YEAR(due_date)
"""

SCORE_BACKTEST_SQL = _CURRENT_SQL + _ENDS_CTE + """
, closed AS (SELECT * FROM score WHERE lapse_risk IS NOT NULL
             AND CAST(as_of_date + INTERVAL 3 MONTH AS DATE) <= DATE '2008-12-31'),
lab AS (""" + _labels_sql("closed", "k.policy_id, k.as_of_date, k.model_name") + """),
r AS (
  SELECT c.as_of_date, c.model_name, COALESCE(lab.y, 0) AS y,
    ROW_NUMBER() OVER (PARTITION BY c.as_of_date, c.model_name ORDER BY c.lapse_risk DESC, c.policy_id) AS rnk,
    COUNT(*) OVER (PARTITION BY c.as_of_date, c.model_name) AS n
  FROM closed c LEFT JOIN lab USING (policy_id, as_of_date, model_name)
)
SELECT as_of_date, model_name, MAX(n) AS n, MAX(LEAST(n, 100)) AS list_size,
  CAST(SUM(CASE WHEN rnk <= 100 THEN y ELSE 0 END) AS BIGINT) AS listed_surrenders,
  CAST(SUM(y) AS BIGINT) AS surrenders,
  SUM(CASE WHEN rnk <= 100 THEN y ELSE 0 END) / CAST(MAX(LEAST(n, 100)) AS DOUBLE) AS precision,
  CASE WHEN SUM(y) > 0 THEN SUM(CASE WHEN rnk <= 100 THEN y ELSE 0 END) / CAST(SUM(y) AS DOUBLE) END AS recall
FROM r GROUP BY as_of_date, model_name
"""

OUTREACH_GROUP_AUDIT_SQL = _CURRENT_SQL + _ENDS_CTE + """
, closed AS (SELECT * FROM score WHERE lapse_risk IS NOT NULL
             AND CAST(as_of_date + INTERVAL 3 MONTH AS DATE) <= DATE '2008-12-31'),
lab AS (""" + _labels_sql("closed", "k.policy_id, k.as_of_date, k.model_name") + """),
r AS (
  SELECT c.as_of_date, c.model_name, c.policy_id, c.lapse_risk, lab.y,
    ROW_NUMBER() OVER (run ORDER BY c.lapse_risk DESC, c.policy_id)
      <= GREATEST(1, ROUND_EVEN(COUNT(*) OVER run * CAST(0.1 AS DOUBLE), 0)) AS chosen
  FROM closed c JOIN lab USING (policy_id, as_of_date, model_name)
  WINDOW run AS (PARTITION BY c.as_of_date, c.model_name)
), levels AS (
  SELECT r.*, 'gender' AS attribute, gender AS level FROM r LEFT JOIN snap USING (policy_id, as_of_date)
  UNION ALL
  SELECT r.*, 'underwriting_age', underwriting_age FROM r LEFT JOIN snap USING (policy_id, as_of_date)
)
SELECT as_of_date, model_name, attribute, level, COUNT(*) AS n, COUNT(*) FILTER (WHERE chosen) AS selected,
  CAST(SUM(y) AS BIGINT) AS surrenders, COUNT(*) FILTER (WHERE chosen AND y = 1) AS caught,
  COUNT(*) FILTER (WHERE chosen) / COUNT(*) AS selection_rate,
  CASE WHEN SUM(y) > 0 THEN COUNT(*) FILTER (WHERE chosen AND y = 1) / SUM(y) END AS recall,
  COALESCE(CASE WHEN COUNT(TRY_CAST(lapse_risk AS DECIMAL(28, 17))) = COUNT(*)
    THEN CAST(SUM(TRY_CAST(lapse_risk AS DECIMAL(28, 17))) AS DOUBLE) / COUNT(*) END, AVG(lapse_risk)) AS mean_score
FROM levels GROUP BY ALL
"""


SCORE_REASONS_SQL = _CURRENT_SQL + """
, c AS (SELECT * FROM model_coefficients WHERE model_name = 'logit_base' AND model_version = 'lb-2008.2')
, rows AS (SELECT * FROM snap WHERE annual_premium IS NOT NULL AND ISFINITE(annual_premium))
, long AS (
  UNPIVOT (SELECT policy_id, as_of_date, COALESCE(gender, '<null>') AS gender, COALESCE(premium_frequency, '<null>') AS premium_frequency,
    COALESCE(risk_state, '<null>') AS risk_state, COALESCE(underwriting_age, '<null>') AS underwriting_age,
    COALESCE(living_place, '<null>') AS living_place, COALESCE(acc_death_rider, '<null>') AS acc_death_rider FROM rows)
  ON gender, premium_frequency, risk_state, underwriting_age, living_place, acc_death_rider INTO NAME feature VALUE level
), parts AS (
  SELECT policy_id, as_of_date, feature, NULLIF(level, '<null>') AS level, COALESCE(coef, 0) AS part
  FROM long LEFT JOIN c ON term = feature || '_' || level
  UNION ALL
  SELECT policy_id, as_of_date, term, NULL, coef * ((CASE term WHEN 'tenure_qtr' THEN tenure_qtr ELSE annual_premium END) - center) / scale
  FROM rows JOIN c ON term IN ('tenure_qtr', 'annual_premium')
), weights AS (
  SELECT *, ROUND(part - AVG(part) OVER (PARTITION BY as_of_date, feature), 6) AS weight FROM parts
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY policy_id, as_of_date ORDER BY weight DESC, feature) AS rnk FROM weights WHERE weight > 0
)
SELECT policy_id, as_of_date, CAST(rnk AS INTEGER) AS rank, feature, level, weight FROM ranked WHERE rnk <= 3
"""

SURRENDER_FORECAST_SQL = "WITH hazard AS (" + HAZARD_BY_TENURE_SQL + "), snaps AS (" + LATEST_SNAPSHOT_SQL + """)
, steps AS (
  SELECT policy_id, COALESCE(product_family, 'unknown') AS product_family, COALESCE(face_amount, 0) AS face, k, tenure_qtr + k - 1 AS t
  FROM snaps LEFT JOIN product_catalog USING (product_code), RANGE(1, 5) q(k) WHERE as_of_date = (SELECT MAX(as_of_date) FROM snaps)
), rates AS (
  SELECT s.*, COALESCE(h.surrender_hazard, low.surrender_hazard) AS hs, COALESCE(h.any_hazard, low.any_hazard) AS ha
  FROM steps s ASOF LEFT JOIN hazard h ON s.t >= h.tenure_qtr, (SELECT * FROM hazard ORDER BY tenure_qtr LIMIT 1) low
), alive AS (
  SELECT *, COALESCE(PRODUCT(1 - ha) OVER (PARTITION BY policy_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS p FROM rates
)
SELECT product_family, CAST(k AS INTEGER) AS quarters_ahead, SUM(p) AS in_force_start, SUM(p * hs) AS surrenders,
  SUM(face * p * hs) AS face_surrendered, SUM(p * (1 - ha)) AS in_force_end
FROM alive GROUP BY 1, 2
"""
