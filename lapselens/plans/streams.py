"""Streaming jobs run to completion over a table folder.

Each job reads its feed table as a stream, processes everything available
(``availableNow``), and returns the resulting table as a batch DataFrame.
Checkpoints and sinks go to a fresh folder under the session's shared
checkpoint root unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapselens import config
from lapselens.operators.linear import StoredLogit
from lapselens.plans import models
from lapselens.plans.operations import VALIDATED_REQUESTS_CTE
from lapselens.runtime import new_work_dir, table_path
from lapselens.sources.tables import read_table
from lapselens.streaming import payments as pay_stream
from lapselens.streaming import scoring
from lapselens.streaming.sinks import stream_source


def score_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 model_version: str = config.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Validated, deduplicated and scored requests of the request feed."""
    work = work_dir or new_work_dir(spark, "score-stream")
    feed = table_path(data_dir, "scoring_requests")
    schema = spark.read.parquet(feed).schema
    model = StoredLogit.from_table(read_table(spark, data_dir, "model_coefficients"), config.DEFAULT_MODEL_NAME, model_version)
    requests = stream_source(spark, feed, schema)
    query = scoring.start_score_stream(
        requests, model, f"{work}/scores", f"{work}/quarantine", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return scoring.read_scores(spark, f"{work}/scores")


def score_stream_network(spark: SparkSession, data_dir: str, model_path: str | None = None, work_dir: str | None = None,
                         state_window: str | None = None) -> DataFrame:
    """Requests of the feed scored by a saved network, each judged by its first delivery.

    A network is trained and saved first if no path is given.  A stopped run
    goes on where it was when called again with its ``work_dir``.
    """
    work = work_dir or new_work_dir(spark, "network-stream")
    enc, spec, params = models.load_network(spark, models.saved_network(spark, data_dir, model_path))

    def score(rows: DataFrame) -> DataFrame:
        return models.score_with_network(rows, enc, spec, params, ["request_id", "event_time", "received_at", "valid"])

    feed = table_path(data_dir, "scoring_requests")
    requests = stream_source(spark, feed, spark.read.parquet(feed).schema)
    scoring.start_first_delivery_stream(
        requests, score, f"{work}/scores", f"{work}/quarantine", f"{work}/checkpoint", state_window).awaitTermination()
    return scoring.read_first_scores(spark, f"{work}/scores")


def stream_payment_features(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly payment behaviour per policy maintained incrementally from the payment feed."""
    work = work_dir or new_work_dir(spark, "payment-stream")
    feed = table_path(data_dir, "premium_payments")
    schema = spark.read.parquet(feed).schema
    payments = stream_source(spark, feed, schema)
    query = pay_stream.start_payment_stream(payments, f"{work}/features", f"{work}/versions", f"{work}/checkpoint")
    query.awaitTermination()
    return pay_stream.read_payment_features(spark, f"{work}/features")


# Final result of the payment stream, stated over the whole table.
STREAM_PAYMENT_FEATURES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn FROM premium_payments
  ) WHERE rn = 1
)
SELECT policy_id, CAST(DATE_TRUNC('month', due_date) AS DATE) AS due_month,
  COUNT(DISTINCT payment_id) AS n_payments,
  COUNT(*) FILTER (WHERE status = 'MISSED') AS n_missed,
  COUNT(*) FILTER (WHERE status = 'REVERSED') AS n_reversed,
  SUM(COALESCE(paid_amount, 0.0)) AS paid_total
FROM cur GROUP BY 1, 2
"""

# Final result of the request stream: first delivery per id, valid payloads, stored-model scores.
SCORE_STREAM_SQL = VALIDATED_REQUESTS_CTE + """
, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM e) WHERE rn = 1
), c AS (SELECT * FROM model_coefficients WHERE model_name = 'logit_base' AND model_version = 'lb-2008.2')
SELECT p.request_id, p.event_time,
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
  ))) AS lapse_prob,
  'lb-2008.2' AS model_version
FROM firsts p WHERE LEN(p.errors) = 0
"""
