"""A registry of trained models on storage: numbered versions with what they were trained on.

``<root>/<name>/v<number>-<id>`` holds one model; the log ``<root>/_versions``
names it only once it is complete.  Nothing is overwritten, so every version
can be loaded again.  One writer per name at a time.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = ("name string, version int, cat_cols array<string>, num_cols array<string>, target string, "
                  "trained_from date, trained_to date, registered_at timestamp, folder string")


def model_versions(spark: SparkSession, root: str) -> DataFrame:
    """All registered versions; empty if there is none."""
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/_versions")
    except AnalysisException:
        return spark.createDataFrame([], VERSION_SCHEMA)


def register_model(spark: SparkSession, root: str, name: str, model: SparseLogit, target: str,
                   trained_from: datetime.date | None = None, trained_to: datetime.date | None = None) -> int:
    """Save ``model`` as the next version of ``name`` and return its number."""
    last = model_versions(spark, root).where(F.col("name") == name).agg(F.max("version")).first()[0] or 0
    folder = f"{name}/v{last + 1:06d}-{uuid.uuid4().hex[:8]}"
    model.save(f"{root}/{folder}")
    row = (name, last + 1, model.cat_cols, list(model.numerics), target, trained_from, trained_to,
           datetime.datetime.now(datetime.timezone.utc), folder)
    spark.createDataFrame([row], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_versions")
    return last + 1
