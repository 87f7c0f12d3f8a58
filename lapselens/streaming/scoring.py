"""Score a feed of single-policy requests as they arrive.

``readStream`` over the request feed -> drop redelivered request ids
(streaming deduplication state keyed by ``request_id``) -> validate each
payload with built-in VARIANT expressions -> ``foreachBatch``: invalid
records with their errors to a quarantine sink, valid ones scored with the
stored logistic model to the score sink.  Both sinks are written per batch
folder, so a restart from the checkpoint neither loses nor repeats output.
Late requests (received days after ``event_time``) are scored like any
other; there is no event-time watermark to drop them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.functions.records import RECORD_FIELDS, validated_record_columns
from lapselens.operators.history import latest_per_key
from lapselens.operators.linear import StoredLogit
from lapselens.streaming.sinks import read_appended, write_batch

SCORE_SCHEMA = "request_id bigint, event_time timestamp, lapse_prob double, model_version string"
QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp, payload string, errors array<string>"


def scored_requests(valid: DataFrame, model: StoredLogit) -> DataFrame:
    """Scores of validated requests (parsed fields as columns)."""
    return valid.select(
        "request_id",
        "event_time",
        model.probability({"tenure_qtr": F.col("tenure_qtr"), "annual_premium": F.col("annual_premium")}).alias("lapse_prob"),
        F.lit(model.model_version).alias("model_version"),
    )


def start_score_stream(
    requests: DataFrame,
    model: StoredLogit,
    score_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    dedupe_watermark: str | None = None,
    available_now: bool = True,
):
    """Start the scoring query on a streaming ``requests`` frame; returns the query.

    Without ``dedupe_watermark`` every request id ever seen is remembered
    (exact once-only handling).  With a watermark such as ``"30 days"`` on
    ``received_at`` the state is bounded and redeliveries later than that
    window are no longer recognised.
    """
    if dedupe_watermark:
        first = requests.withWatermark("received_at", dedupe_watermark).dropDuplicatesWithinWatermark(["request_id"])
    else:
        first = requests.dropDuplicates(["request_id"])
    checked = first.select("request_id", "event_time", "received_at", "payload", *validated_record_columns(F.col("payload")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(~F.col("valid")).select("request_id", "received_at", "payload", "errors"), quarantine_path, batch_id)
        valid = batch.filter(F.col("valid")).select("request_id", "event_time", *RECORD_FIELDS)
        write_batch(scored_requests(valid, model), score_path, batch_id)
        batch.unpersist()

    writer = checked.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, score_path: str) -> DataFrame:
    """All scores written by the stream (one row per request id)."""
    return read_appended(spark, score_path, SCORE_SCHEMA).drop("batch_id")


# Judging requests by their first delivery ------------------------------------

JUDGED_SCHEMA = "request_id bigint, event_time timestamp, received_at timestamp, lapse_prob double, valid boolean"


def start_first_delivery_stream(
    requests: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    score_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    state_window: str | None = None,
    available_now: bool = True,
):
    """Score each request by the delivery with the least ``received_at``, whatever arrives first.

    The streaming state holds that delivery's parsed fields per request id; a
    batch that brings an earlier one writes the request anew, and readers keep
    the earliest.  ``score`` adds ``lapse_prob`` to rows with the parsed fields.

    Without ``state_window`` every request id stays in state.  With one such as
    ``"30 days"`` state is kept per window of ``received_at`` and dropped a
    window later.  Results stay the same, unless the feed itself delivers rows
    more than a window out of order: those are lost.
    """
    checked = requests.select("request_id", "event_time", "received_at", "payload", *validated_record_columns(F.col("payload")))
    keys = [F.col("request_id")]
    if state_window:
        checked = checked.withWatermark("received_at", state_window)
        keys.append(F.window("received_at", state_window))
    # Only rejected payloads are kept, as accepted ones are parsed.
    kept = F.struct("event_time", "valid", "errors", *RECORD_FIELDS, F.when(~F.col("valid"), F.col("payload")).alias("payload"))
    first = checked.groupBy(*keys).agg(F.min("received_at").alias("received_at"), F.min_by(kept, "received_at").alias("row"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("request_id", "received_at", "row.*").persist()
        rejected = rows.filter(~F.col("valid"))
        write_batch(rejected.select("request_id", "received_at", "payload", "errors"), quarantine_path, batch_id)
        columns = ["request_id", "event_time", "received_at", "lapse_prob", "valid"]
        unscored = rejected.withColumn("lapse_prob", F.lit(None).cast("double")).select(*columns)
        write_batch(score(rows.filter("valid")).select(*columns).unionByName(unscored), score_path, batch_id)
        rows.unpersist()

    writer = first.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _first_deliveries(rows: DataFrame) -> DataFrame:
    earliest = rows.drop("batch_id").withColumn("_order", -F.unix_micros("received_at"))
    return latest_per_key(earliest, ["request_id"], "_order").drop("_order")


def read_first_scores(spark: SparkSession, score_path: str) -> DataFrame:
    """``request_id``, ``event_time`` and ``lapse_prob`` of requests whose first delivery is valid."""
    return _first_deliveries(read_appended(spark, score_path, JUDGED_SCHEMA)).filter("valid").select(
        "request_id", "event_time", "lapse_prob")


def read_first_rejects(spark: SparkSession, score_path: str, quarantine_path: str) -> DataFrame:
    """Quarantined requests whose first delivery is the rejected one."""
    rejected = _first_deliveries(read_appended(spark, quarantine_path, QUARANTINE_SCHEMA))
    judged = _first_deliveries(read_appended(spark, score_path, JUDGED_SCHEMA)).filter(~F.col("valid"))
    return rejected.join(judged.select("request_id"), "request_id", "left_semi")
