"""Exact global ranks and running sums without a single-task window.

A window with no partition key runs in one task, and partitioning by a few
groups (model, split) gives only a handful.  Instead rows are cut into range
buckets along the full sort order, each bucket is ranked by its own task,
and a small table of bucket totals supplies every bucket's offset:

1. count the rows; small inputs (one bucket) take the plain window;
2. range-partition on the full sort tuple (Spark's range partitioner
   samples it) and take each row's partition id as its bucket; the result
   is checkpointed so the buckets stay fixed if a stage is re-run;
3. total each (group, bucket) and take prefix sums: that table has one row
   per (group, bucket) and is joined back by broadcast once counted;
4. rank and sum inside each bucket with a window partitioned by
   (group, bucket), then add the offsets.

The range bounds include the tie-breaking keys, so a score shared by a
third of all rows still spreads over many buckets; with ``spread_ties`` a
seeded random column splits even exact copies.  Bounds affect only
balance; the ranks are exact whatever the sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapselens.runtime import cut_lineage, small_side

# Rows one window task should sort.
ROWS_PER_BUCKET = 500_000

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _order_key(df: DataFrame, name: str, ascending: bool) -> Column:
    """A numeric column that sorts ascending in the requested order."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        c = F.unix_date(c).cast("long")
    elif isinstance(dtype, T.TimestampType):
        c = F.unix_micros(c)
    elif isinstance(dtype, T.BooleanType):
        c = c.cast("int")
    elif not isinstance(dtype, _NUMERIC):
        raise TypeError(f"rank order column {name!r} must be numeric or a date, not {dtype}")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = c.cast("double")
    else:
        c = c.cast("long")
    return c if ascending else -c


def rank_rows(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    running_sums: dict[str, str | Column] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    seed: int = 17,
    n_rows: int | None = None,
    spread_ties: bool = False,
) -> DataFrame:
    """Add a 1-based ``rank_col`` within ``partition_by`` groups, in ``order``.

    ``order`` lists ``(column, ascending)`` pairs over non-NULL numeric or
    date columns; rows equal in every order column are ranked in an
    arbitrary order.  ``running_sums`` maps output names to columns summed
    over all rows up to and including the current one in the same order.
    ``n_rows`` (the row count, if the caller knows it) saves one pass.

    With ``spread_ties`` rows equal in every order column (exact copies)
    get a seeded random tiebreak so that even a group of copies holding a
    third of the input spreads over many buckets; the bucketed input is then
    checkpointed so the tiebreak cannot change if a task is retried.
    """
    running_sums = dict(running_sums or {})
    group = list(partition_by)
    keyed = df
    key_names = []
    for i, (name, asc) in enumerate(order):
        kn = f"_rk{i}"
        keyed = keyed.withColumn(kn, _order_key(df, name, asc))
        key_names.append(kn)
    sum_names = {}
    for j, (out, expr) in enumerate(running_sums.items()):
        sn = f"_rs{j}"
        keyed = keyed.withColumn(sn, F.col(expr) if isinstance(expr, str) else expr)
        sum_names[out] = sn

    n = keyed.count() if n_rows is None else int(n_rows)
    n_buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))
    bucketed = n_buckets > 1
    if bucketed:
        if spread_ties:
            keyed = keyed.withColumn("_tie", F.rand(seed))
            key_names.append("_tie")
        # Spark's range partitioner samples the full sort tuple (groups first,
        # then keys), so partition ids are range buckets in sort order.  The
        # checkpoint fixes them: a re-run stage cannot draw other bounds.
        order_cols = [F.col(c).asc_nulls_first() for c in group] + [F.col(k).asc_nulls_first() for k in key_names]
        keyed = keyed.repartitionByRange(n_buckets, *order_cols).withColumn("_bucket", F.spark_partition_id())
        keyed = cut_lineage(keyed)
    else:
        keyed = keyed.withColumn("_bucket", F.lit(0))

    part = group + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*[F.col(k).asc_nulls_first() for k in key_names])
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_local_rank", F.row_number().over(w))
    for out, sn in sum_names.items():
        local = local.withColumn(f"_local_{sn}", F.sum(sn).over(frame))

    if bucketed:
        totals = keyed.groupBy(*part).agg(
            F.count(F.lit(1)).alias("_cnt"), *[F.sum(sn).alias(f"_tot_{sn}") for sn in sum_names.values()]
        )
        before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *part,
            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
            *[
                F.coalesce(F.sum(f"_tot_{sn}").over(before), F.lit(0)).alias(f"_off_{sn}")
                for sn in sum_names.values()
            ],
        )
        # One row per (group, bucket): counted before it is broadcast.
        local = local.join(small_side(offsets), part, "left")
    else:
        local = local.withColumn("_off", F.lit(0))
        for sn in sum_names.values():
            local = local.withColumn(f"_off_{sn}", F.lit(0))

    out_cols = [F.col(f"`{c}`") for c in df.columns]
    out_cols.append((F.col("_local_rank") + F.col("_off")).cast("long").alias(rank_col))
    for out, sn in sum_names.items():
        out_cols.append((F.col(f"_local_{sn}") + F.col(f"_off_{sn}")).alias(out))
    return local.select(*out_cols)


def rank_rows_plain(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Plain one-window-per-group ranking, for small inputs and for checking ``rank_rows``."""
    cols = [F.col(c).asc() if a else F.col(c).desc() for c, a in order]
    w = Window.partitionBy(*partition_by).orderBy(*cols) if partition_by else Window.orderBy(*cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long"))
