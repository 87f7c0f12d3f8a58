"""Streaming jobs: several micro-batches, a restart from the checkpoint, and batch equality."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapselens import config
from lapselens.operators.history import latest_per_key
from lapselens.operators.quality import validate_records
from lapselens.plans import models
from lapselens.plans.streams import STREAM_PAYMENT_FEATURES_SQL, score_stream_network
from lapselens.runtime import table_path
from lapselens.streaming import payments as pay_stream
from lapselens.streaming import scoring
from lapselens.streaming.sinks import stream_source
from tests.conftest import assert_same_rows, duck_query


def _split_feed(spark, src, folder, order_col, parts):
    """Write the feed as ``parts`` files in arrival order; returns their paths."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return df.schema, paths


def _stage(paths, feed_dir, upto):
    os.makedirs(feed_dir, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(feed_dir, os.path.basename(p) + ".parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_payment_stream_restart_equals_batch(spark, tmp_path, odd_dir):
    work = str(tmp_path)
    schema, paths = _split_feed(spark, table_path(odd_dir, "premium_payments"), os.path.join(work, "src"), "loaded_at", 4)
    feed = os.path.join(work, "feed")
    for upto in (2, 4):
        _stage(paths, feed, upto)
        q = pay_stream.start_payment_stream(stream_source(spark, feed, schema, 1), f"{work}/features",
                                            f"{work}/versions", f"{work}/ckpt")
        q.awaitTermination()
    got = pay_stream.read_payment_features(spark, f"{work}/features")
    assert_same_rows(got, duck_query(odd_dir, STREAM_PAYMENT_FEATURES_SQL))


@pytest.mark.parametrize("state_window", [None, "30 days"])
def test_first_delivery_counts_whatever_arrives_first(spark, tmp_path, state_window):
    # Requests and payloads are made up: each id lists its deliveries as (batch, minute received, premium; None is invalid).
    deliveries = {
        1: [(1, 5, 0.5), (2, 1, 0.25)], 2: [(1, 1, 0.5), (2, 5, 0.25)], 3: [(1, 5, 0.5), (2, 1, None)], 4: [(1, 5, None), (2, 1, 0.75)],
        5: [(1, 3, None)], 6: [(2, 2, 1.0), (2, 2, 1.0)], 7: [(3, 9, 2.0), (1, 10, 3.0)],
    }
    fields = {c: levels[0] for c, levels in config.DOCUMENTED_LEVELS.items()} | {"tenure_qtr": 3, "extra": "x"}
    start = datetime.datetime(2008, 1, 1)
    schema = "request_id long, event_time timestamp, received_at timestamp, payload string"
    feed = f"{tmp_path}/feed"

    def run():
        score = lambda rows: rows.withColumn("lapse_prob", F.col("annual_premium") / 10)
        scoring.start_first_delivery_stream(stream_source(spark, feed, schema, 1), score, f"{tmp_path}/scores", f"{tmp_path}/bad",
                                            f"{tmp_path}/ckpt", state_window).awaitTermination()

    for number in (1, 2, 3):  # each run resumes from the checkpoint
        rows = [(i, start, start + datetime.timedelta(minutes=minute), json.dumps(fields | {"annual_premium": premium}))
                for i, seen in deliveries.items() for batch, minute, premium in seen if batch == number]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        run()
    run()
    first = {i: min(seen, key=lambda x: x[1])[2] for i, seen in deliveries.items()}
    found = [(r.request_id, r.lapse_prob) for r in scoring.read_first_scores(spark, f"{tmp_path}/scores").collect()]
    assert sorted(found) == [(i, premium / 10) for i, premium in first.items() if premium is not None]
    rejects = scoring.read_first_rejects(spark, f"{tmp_path}/scores", f"{tmp_path}/bad").collect()
    assert sorted((r.request_id, r.errors) for r in rejects) == [(3, ["annual_premium"]), (5, ["annual_premium"])]


def test_network_stream_equals_a_batch_of_first_deliveries(spark, tmp_path, odd_dir, sf001):
    path = models.saved_network(spark, sf001, settings=config.TrainingSettings(epochs=1, hidden=(4,)))
    found = {r.request_id: r.lapse_prob for r in score_stream_network(spark, odd_dir, path, f"{tmp_path}/work").collect()}
    requests = spark.read.parquet(table_path(odd_dir, "scoring_requests"))
    firsts = latest_per_key(requests.withColumn("_neg", -F.unix_micros("received_at")), ["request_id"], "_neg")
    valid = validate_records(firsts, keep=["request_id"]).filter("valid")
    batch = models.score_with_network(valid, *models.load_network(spark, path), ["request_id"])
    assert found == pytest.approx({r.request_id: r.lapse_prob for r in batch.collect()}, abs=1e-9) and found
