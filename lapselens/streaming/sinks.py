"""Exactly-once sinks for ``foreachBatch``: one folder per micro-batch attempt.

A micro-batch writes its rows to a new folder
``<path>/batch_id=<n>/attempt=<t>``; nothing is ever overwritten or deleted.
A batch replayed after a restart writes a second attempt with the same rows,
and readers keep only the latest committed attempt of each batch (a job
that died before its commit leaves no visible data files).  Keyed tables
keep, per key, the row from the latest batch.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.operators.history import latest_per_key


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch attempt to a fresh folder."""
    attempt = time.time_ns()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={int(batch_id)}/attempt={attempt}")


def latest_attempts(rows: DataFrame) -> DataFrame:
    """Rows of the latest attempt of every batch (one row per batch in the lookup)."""
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(last), ["batch_id", "attempt"]).drop("attempt")


def read_appended(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written so far (``batch_id`` included); empty if nothing was written."""
    try:
        rows = spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema + ", batch_id int")
    return latest_attempts(rows)


def read_upserted(spark: SparkSession, path: str, key: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current keyed table: per key, the row of the latest batch."""
    rows = read_appended(spark, path, schema)
    return latest_per_key(rows, list(key), "batch_id").drop("batch_id")


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    ``path`` is a folder that receives new files; a single local file is
    streamed by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in df.columns if c not in set(names)])
