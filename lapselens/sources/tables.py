"""Warehouse tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapselens.runtime import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables.

    Parquet carries its own schema; Catalyst prunes columns and pushes filters
    into the scan, so callers select only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))
