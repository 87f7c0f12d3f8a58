"""Monthly payment behaviour per policy, maintained incrementally from the payment feed.

Each micro-batch (``foreachBatch``):

1. keeps the newest row per payment within the batch;
2. appends those rows to a versions log partitioned by due month, in a new
   folder per batch attempt (a replayed batch adds identical versions);
3. re-reads only the due months the batch touched (partition pruning),
   takes the current version of each payment (greatest ``loaded_at``) and
   recomputes the totals of the (policy, month) keys the batch touched;
4. appends those totals to an upsert log, whose latest row per key is the
   current table.

All steps are built-in DataFrame operations; a batch costs the size of the
months it touches, not of the whole history.  Corrections replace what they
correct, repeated rows change nothing, and rows loaded months late update
their own month.  Offsets live in the checkpoint, versions are merged by
greatest ``loaded_at`` and totals are read from the latest attempt of each
batch, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.operators.history import latest_per_key
from lapselens.streaming.sinks import read_upserted, write_batch

KEY = ["policy_id", "due_month"]
FEATURE_SCHEMA = "policy_id bigint, due_month date, n_payments bigint, n_missed bigint, n_reversed bigint, paid_total double"
VERSION_COLS = ["payment_id", "policy_id", "due_month", "status", "paid_amount", "loaded_at"]


def month_totals(current: DataFrame) -> DataFrame:
    """Totals per (policy, due month) over current payment versions."""
    return current.groupBy(*KEY).agg(
        F.countDistinct("payment_id").alias("n_payments"),
        F.count_if(F.col("status") == "MISSED").alias("n_missed"),
        F.count_if(F.col("status") == "REVERSED").alias("n_reversed"),
        F.sum(F.coalesce(F.col("paid_amount"), F.lit(0.0))).alias("paid_total"),
    )


def merge_batch(batch: DataFrame, batch_id: int, versions_path: str, sink_path: str) -> None:
    """Fold one micro-batch of payment rows into the versions log and the month totals."""
    spark = batch.sparkSession
    rows = batch.select(
        "payment_id", "policy_id", F.trunc("due_date", "month").alias("due_month"), "status", "paid_amount", "loaded_at"
    )
    newest = latest_per_key(rows, ["payment_id"], "loaded_at").persist()
    months = [r[0] for r in newest.select("due_month").distinct().collect()]
    if not months:
        newest.unpersist()
        return
    write_batch(newest, versions_path, batch_id, partition_by=["due_month"])
    try:
        log = spark.read.option("basePath", versions_path).parquet(versions_path)
    except AnalysisException:
        log = newest.withColumn("batch_id", F.lit(int(batch_id))).withColumn("attempt", F.lit(0).cast("long"))
    # Versions are identical across attempts of a batch, so every attempt may be read.
    touched_months = log.filter(F.col("due_month").isin(*months)).select(*VERSION_COLS)
    current = latest_per_key(touched_months, ["payment_id"], "loaded_at")
    keys = newest.select(*KEY).distinct()
    totals = month_totals(current.join(keys, KEY, "left_semi"))
    write_batch(totals, sink_path, batch_id)
    newest.unpersist()


def start_payment_stream(payments: DataFrame, sink_path: str, state_path: str, checkpoint_path: str,
                         available_now: bool = True):
    """Start the incremental monthly-behaviour query on a streaming payments frame."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, state_path, sink_path)

    writer = payments.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_payment_features(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current monthly table: per (policy, month), the latest emitted totals."""
    return read_upserted(spark, sink_path, KEY, FEATURE_SCHEMA)
