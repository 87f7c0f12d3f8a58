"""Latest-version merges for re-delivered records (snapshots, payments, scores).

Each source re-delivers rows: an extract repeated with a later timestamp, a
payment corrected by a later row, a score rerun.  The current table keeps,
per key, the row with the greatest version column.  The merge is a grouped
``max_by`` with map-side partial aggregation, so a key
repeated a million times is pre-reduced in every task before the shuffle,
and the result does not depend on arrival order.

``upsert_latest`` keeps a current table on storage: each merge writes the
partitions it touches to a new folder and commits a list of all folders, so
reruns and late batches converge to the same table and no reader sees a
half-written one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``, all columns as stored.

    Rows equal in key and version are expected to be identical copies.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*key).agg(F.max_by(packed, F.col(version_col)).alias("_row"))
    return agg.select(*[F.col(c) for c in key], *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def _log_path(path: str) -> str:
    return f"{path}/_versions"


def _current_folders(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest committed version, and the folder of each of its partitions."""
    try:
        log = spark.read.parquet(_log_path(path))
    except AnalysisException:
        return 0, {}
    last = log.agg(F.max("version")).first()[0]
    return last, {r["partition"]: r["folder"] for r in log.filter(F.col("version") == last).collect()}


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a table kept by ``upsert_latest`` (None if none)."""
    _, folders = _current_folders(spark, path)
    return spark.read.parquet(*(f"{path}/{f}" for f in folders.values())) if folders else None


def upsert_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: Sequence[str],
    version_col: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into the table at ``path``, the greater ``version_col`` winning.

    ``partition_by`` names a date column of ``key`` with few values, such as the
    run date.  Only the partitions that ``updates`` touches are read and written;
    the version log takes over the folders of all others.  Returns the merged
    table as read back.  Older versions stay in place for readers still using them.
    """
    if partition_by is not None and partition_by not in key:
        raise ValueError(f"{partition_by} is not part of the key, so a row could change its partition")
    partition = F.lit("all") if partition_by is None else F.coalesce(F.col(partition_by).cast("string"), F.lit("none"))
    updates = updates.persist()
    touched = [r[0] for r in updates.select(partition).distinct().collect()]
    number, folders = _current_folders(spark, path)
    if not touched and folders:
        return read_current(spark, path)
    merged = updates
    old = [f"{path}/{folders[t]}" for t in touched if t in folders]
    if old:
        current = spark.read.parquet(*old)
        merged = current.unionByName(updates.select(*current.columns))
    merged = latest_per_key(merged, key, version_col)
    version = f"v{number + 1:06d}-{uuid.uuid4().hex[:8]}"
    if touched:
        merged.withColumn("_partition", partition).write.mode("errorifexists").partitionBy("_partition").parquet(f"{path}/{version}")
        folders |= {t: f"{version}/_partition={t}" for t in touched}
    else:
        merged.write.mode("errorifexists").parquet(f"{path}/{version}")
        folders = {"all": version}
    updates.unpersist()
    # The version is committed only once its folders are complete.
    log = [(number + 1, t, folder) for t, folder in folders.items()]
    spark.createDataFrame(log, "version int, partition string, folder string").coalesce(1).write.mode("append").parquet(_log_path(path))
    return read_current(spark, path)
