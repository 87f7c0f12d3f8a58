"""The in-force book from run to run, and what became of scores served on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens import config
from lapselens.functions.dates import date_lit, utc_date
from lapselens.functions.records import RECORD_FIELDS, validated_record_columns
from lapselens.operators import movement
from lapselens.operators import panel as P
from lapselens.operators import point_in_time as pit
from lapselens.plans import operations
from lapselens.plans.panel import load_policies
from lapselens.runtime import new_work_dir
from lapselens.sources.tables import read_table

COMPARED = (*config.CAT_COLS, "annual_premium")


def inforce_movement(spark: SparkSession, data_dir: str, exceptions_path: str | None = None) -> DataFrame:
    """Reconcile the in-force book from run to run per product.

    Policies that reappear or leave without a recorded exit go to a new table
    at ``exceptions_path`` (by default a new folder in the work storage).
    """
    snaps = operations._current_snapshots(spark, data_dir, ["product_code", "issue_date"])
    policies = load_policies(spark, data_dir, fill_ids=False)
    ends = pit.policy_end_dates(policies, P.duration_scale_value(policies), tuple(movement.EXITS))
    moves = movement.policy_movements(snaps, ends).persist()
    moves.where(F.col("movement").isin("reappeared", "unexplained")).select(
        "as_of_date", "policy_id", F.coalesce("now", "before").alias("product_code"), "movement",
    ).write.mode("errorifexists").parquet(exceptions_path or new_work_dir(spark, "book_exceptions"))
    return movement.movement_table(moves)


def request_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores served on request beside the policy's last snapshot, its batch score and its later outcome.

    A request counts by its first delivery.  Snapshots and outcomes are looked
    up once per policy and day, so a policy with very many requests costs no
    more than one with a request every day.
    """
    model = operations._stored_model(spark, data_dir, config.DEFAULT_MODEL_VERSION)
    requests = read_table(spark, data_dir, "policy_requests").groupBy("request_id").agg(
        F.min_by(F.struct("policy_id", "event_time", "payload"), "received_at").alias("row")).select("request_id", "row.*")
    served = requests.where(F.col("policy_id").isNotNull()).select(
        "request_id", "policy_id", utc_date("event_time").alias("request_date"), *validated_record_columns(F.col("payload")))
    served = served.where("valid").withColumn("lapse_prob", model.probability()).select(
        "request_id", "policy_id", "request_date", "lapse_prob", F.struct(*COMPARED).alias("_sent")).persist()

    days = served.select("policy_id", "request_date").distinct()
    snaps = operations._current_snapshots(spark, data_dir, list(RECORD_FIELDS)).withColumn("batch_prob", model.probability())
    known = pit.snapshot_as_of(days, snaps.select(*operations.SNAPSHOT_KEY, "batch_prob", F.struct(*COMPARED).alias("_held")), "request_date")
    closed = days.where(F.add_months("request_date", 3) <= date_lit(operations.OBSERVATION_END))
    outcome = pit.next_quarter_surrender(closed.withColumnRenamed("request_date", "as_of_date"), operations._ended_policies(spark, data_dir))
    outcome = outcome.select("policy_id", F.col("as_of_date").alias("request_date"), F.col("y").alias("y_surrender"))

    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"_sent.{c}").eqNullSafe(F.col(f"_held.{c}")), F.lit(c)) for c in COMPARED])))
    key = ["policy_id", "request_date"]
    return served.join(known, key, "left").join(outcome, key, "left").select(
        "request_id", *key, "lapse_prob", "as_of_date", "batch_prob",
        F.when(F.col("as_of_date").isNotNull(), changed).alias("changed"), "y_surrender")


# Every policy of either date once, then its side in each product's account.
INFORCE_MOVEMENT_SQL = operations.LATEST_SNAPSHOT_SQL.replace("SELECT * FROM snap", "") + """
, scale AS (SELECT IF(QUANTILE_CONT(duration, 0.99) < 5, 100, 1) AS by FROM policy_raw
), exits AS (
  SELECT policy_id, CAST(issue_date + TO_MONTHS(CAST(3 * ROUND(duration * scale.by) AS INTEGER)) AS DATE) AS ended,
    surrender, death, other
  FROM policy_raw, scale WHERE allcause = 1
), period AS (
  SELECT as_of_date AS upto, LAG(as_of_date) OVER (ORDER BY as_of_date) AS since FROM (SELECT DISTINCT as_of_date FROM snap)
), old AS (SELECT upto, since, policy_id, product_code FROM snap JOIN period ON as_of_date = since),
new AS (SELECT upto, since, policy_id, product_code, issue_date FROM snap JOIN period ON as_of_date = upto WHERE since IS NOT NULL),
fate AS (
  SELECT upto, policy_id, MAX(surrender) AS s, MAX(death) AS d, MAX(other) AS o
  FROM old JOIN exits USING (policy_id) WHERE ended > since AND ended <= upto GROUP BY ALL
), account AS (
  SELECT upto, old.product_code, 'opening' AS entry FROM old
  UNION ALL SELECT upto, product_code, 'closing' FROM new
  UNION ALL SELECT upto, new.product_code, IF(issue_date > new.since, 'new', 'back') FROM new ANTI JOIN old USING (upto, policy_id)
  UNION ALL SELECT upto, UNNEST([old.product_code, new.product_code]), UNNEST(['out', 'in'])
    FROM old JOIN new USING (upto, policy_id) WHERE old.product_code <> new.product_code
  UNION ALL SELECT upto, product_code, CASE WHEN s = 1 THEN 's' WHEN d = 1 THEN 'd' WHEN o = 1 THEN 'o' ELSE 'lost' END
    FROM (SELECT * FROM old ANTI JOIN new USING (upto, policy_id)) LEFT JOIN fate USING (upto, policy_id)
)
SELECT upto AS as_of_date, product_code, COUNT(*) FILTER (WHERE entry = 'opening') AS opening,
  COUNT(*) FILTER (WHERE entry = 'new') AS new_business, COUNT(*) FILTER (WHERE entry = 'back') AS reappeared,
  COUNT(*) FILTER (WHERE entry = 'in') AS switched_in, COUNT(*) FILTER (WHERE entry = 'out') AS switched_out,
  COUNT(*) FILTER (WHERE entry = 's') AS surrenders, COUNT(*) FILTER (WHERE entry = 'd') AS deaths,
  COUNT(*) FILTER (WHERE entry = 'o') AS others, COUNT(*) FILTER (WHERE entry = 'lost') AS unexplained,
  COUNT(*) FILTER (WHERE entry = 'closing') AS closing
FROM account GROUP BY ALL
"""


def _probability_sql(row: str) -> str:
    """The stored model's probability for a row of the given alias."""
    levels = " OR ".join(f"term = '{c}_' || {row}.{c}" for c in config.CAT_COLS)
    numbers = " + ".join(f"(SELECT coef * ({row}.{c} - center) / scale FROM coefs WHERE term = '{c}')" for c in config.NUM_COLS)
    return f"1 / (1 + EXP(-((SELECT SUM(coef) FROM coefs WHERE term = 'intercept' OR {levels}) + {numbers})))"


_CHANGED = ", ".join(f"IF(f.{c} IS DISTINCT FROM h.{c}, '{c}', NULL)" for c in COMPARED)
REQUEST_FOLLOW_UP_SQL = operations._CURRENT_SQL + operations._ENDS_CTE + """
, scoring_requests AS (
  SELECT DISTINCT ON (request_id) * FROM policy_requests ORDER BY request_id, received_at
), """ + operations.VALIDATED_REQUESTS_CTE.strip().removeprefix("WITH") + f"""
, coefs AS (SELECT * FROM model_coefficients WHERE model_name = 'logit_base' AND model_version = 'lb-2008.2'),
f AS (
  SELECT e.*, q.policy_id, CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) AS request_date
  FROM e JOIN scoring_requests q USING (request_id) WHERE LEN(errors) = 0 AND q.policy_id IS NOT NULL
), outcome AS (
  SELECT request_id, MAX(CAST(COALESCE(n.surrender = 1 AND n.allcause = 1 AND n.end_date > request_date
    AND n.end_date <= CAST(request_date + INTERVAL 3 MONTH AS DATE), FALSE) AS INTEGER)) AS y
  FROM f JOIN ends n USING (policy_id) WHERE CAST(request_date + INTERVAL 3 MONTH AS DATE) <= DATE '2008-12-31' GROUP BY request_id
)
SELECT f.request_id, f.policy_id, request_date, {_probability_sql("f")} AS lapse_prob, h.as_of_date,
  IF(h.as_of_date IS NULL, NULL, {_probability_sql("h")}) AS batch_prob,
  IF(h.as_of_date IS NULL, NULL, LIST_SORT(LIST_FILTER([{_CHANGED}], lambda c: c IS NOT NULL))) AS changed, outcome.y AS y_surrender
FROM f ASOF LEFT JOIN snap h ON f.policy_id = h.policy_id AND f.request_date >= h.as_of_date
LEFT JOIN outcome USING (request_id)
"""
