"""Helpers shared by the corpus operators: written intermediates and spread numbering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.runtime import new_work_dir

# Buckets over which one group's rows are numbered.
NUMBERING_BUCKETS = 256
# A key is heavy when it holds more than this share of all rows.
HEAVY_SHARE = 1 / 256
# Bytes of text that a Python worker handles at once.
BATCH_BYTES = 16_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later stages read the files, so they neither repeat the work before them
    nor depend on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(
    df: DataFrame, group: str, order: Sequence[str], name: str, buckets: int = NUMBERING_BUCKETS
) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value of ``group``.

    Rows are dealt to hash buckets of ``order``, numbered inside each bucket
    and shifted by the sizes of the buckets before it, so a group that holds
    most rows is still numbered by many tasks.  The numbers follow no
    particular order across buckets.  ``group`` must not be null.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(group, "_bucket").count()
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        keyed.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_bucket", "_place", "_start")
    )


def heavy_values(df: DataFrame, column: str, share: float = HEAVY_SHARE) -> list:
    """Values of ``column`` that hold more than about ``share`` of the rows.

    One pass with a frequent-items sketch; at most ``2 / share`` values come
    back, however large the table is.  Callers treat these values apart to
    keep tasks even; results must not depend on the list.
    """
    most = int(2 / share)
    row = df.select(
        F.expr(f"approx_top_k(`{column}`, {most}, {16 * most})").alias("top"), F.count(column).alias("n")
    ).first()
    return [x["item"] for x in row["top"] or [] if x["item"] is not None and x["count"] > share * row["n"]]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))


def text_slices(batch: pa.RecordBatch, column: int = 1, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text in ``column``, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end
