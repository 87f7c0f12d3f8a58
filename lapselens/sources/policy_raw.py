"""Raw policy exports: one record per policy, as the admin system delivers it.

The export uses dotted column names (``issue.date``, ``acc.death.rider`` ...).
CSV exports are read with a declared schema, never an inferred one; Parquet
exports may carry either the dotted or the snake_case spelling.  Each record
keeps its 1-based position in the input (files in name order), which is the
id given to a record whose ``policy_id`` is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapselens.runtime import small_side

# Declared schema of the raw export, dotted names as delivered.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("issue.date", T.DateType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("acc.death.rider", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("premium.frequency", T.StringType()),
        T.StructField("risk.state", T.StringType()),
        T.StructField("underwriting.age", T.StringType()),
        T.StructField("living.place", T.StringType()),
        T.StructField("annual.premium", T.DoubleType()),
        T.StructField("DJIA", T.DoubleType()),
        T.StructField("termination.cause", T.StringType()),
        T.StructField("surrender", T.IntegerType()),
        T.StructField("death", T.IntegerType()),
        T.StructField("other", T.IntegerType()),
        T.StructField("allcause", T.IntegerType()),
    ]
)

# The same declared schema with snake_case names, as some Parquet exports spell them.
RAW_SCHEMA_SNAKE = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("acc_death_rider", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("premium_frequency", T.StringType()),
        T.StructField("risk_state", T.StringType()),
        T.StructField("underwriting_age", T.StringType()),
        T.StructField("living_place", T.StringType()),
        T.StructField("annual_premium", T.DoubleType()),
        T.StructField("djia", T.DoubleType()),
        T.StructField("termination_cause", T.StringType()),
        T.StructField("surrender", T.IntegerType()),
        T.StructField("death", T.IntegerType()),
        T.StructField("other", T.IntegerType()),
        T.StructField("allcause", T.IntegerType()),
    ]
)

# Raw export name -> normalised name, in export order.
RAW_TO_SNAKE = {
    "policy_id": "policy_id",
    "issue.date": "issue_date",
    "duration": "duration_raw",
    "acc.death.rider": "acc_death_rider",
    "gender": "gender",
    "premium.frequency": "premium_frequency",
    "risk.state": "risk_state",
    "underwriting.age": "underwriting_age",
    "living.place": "living_place",
    "annual.premium": "annual_premium",
    "DJIA": "djia",
    "termination.cause": "termination_cause",
    "surrender": "surrender",
    "death": "death",
    "other": "other",
    "allcause": "allcause",
}

POSITION_COL = "_input_position"


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".parquet")


def read_policy_raw(
    spark: SparkSession, path: str, fmt: str | None = None, with_position: bool = True
) -> DataFrame:
    """Read a raw policy export (CSV with header, or Parquet).

    ``fmt`` overrides the suffix rule (``.parquet`` is Parquet, anything else
    CSV).  CSV uses ``RAW_SCHEMA`` with ``NA`` and empty fields as NULL;
    Parquet uses ``RAW_SCHEMA`` or ``RAW_SCHEMA_SNAKE``, whichever spelling
    the files carry.  The
    result keeps the source column names; ``normalize_policies`` renames and
    casts them.  With ``with_position`` a ``_input_position`` column holds each
    record's 1-based position in the input.
    """
    fmt = fmt or ("parquet" if _is_parquet(path) else "csv")
    if fmt == "parquet":
        # Parquet exports carry dotted or snake_case names; pick the declared
        # schema with the spelling the files use (a footer read, no data scan).
        present = set(spark.read.parquet(path).columns)
        dotted = sum(1 for f in RAW_SCHEMA.fieldNames() if f in present)
        snake = sum(1 for f in RAW_SCHEMA_SNAKE.fieldNames() if f in present)
        df = spark.read.schema(RAW_SCHEMA if dotted >= snake else RAW_SCHEMA_SNAKE).parquet(path)
    else:
        df = (
            spark.read.option("header", True)
            .option("nullValue", "NA")
            .option("mode", "FAILFAST")
            .schema(RAW_SCHEMA)
            .csv(path)
        )
    if with_position:
        df = with_input_position(df, fmt)
    return df


def with_input_position(df: DataFrame, fmt: str) -> DataFrame:
    """Add the 1-based position of each row in the input, files in name order.

    Positions come from file metadata, so no task ever sees more than its own
    split: a small per-file (or per-block) row count gives each file's offset,
    and that table, whose size is the number of files or blocks, is joined back
    (by broadcast once its size is counted).
    """
    if fmt == "parquet":
        located = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.lit(0).cast("long").alias("_block"),
            F.col("_metadata.row_index").alias("_row_in_block"),
        )
    else:
        # A CSV block is read by one task in order, so ids are consecutive
        # inside it; the smallest id of the block anchors its rows.
        located = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        block_start = located.groupBy("_file", "_block").agg(F.min("_mono").alias("_mono0"))
        located = located.join(small_side(block_start), ["_file", "_block"]).select(
            *[F.col(f"`{c}`") for c in located.columns if c != "_mono"],
            (F.col("_mono") - F.col("_mono0")).alias("_row_in_block"),
        )
    sizes = located.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_file", "_block", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset")
    )
    out = located.join(small_side(offsets), ["_file", "_block"])
    return out.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_offset") + F.col("_row_in_block") + 1).cast("long").alias(POSITION_COL),
    )


def write_policy_csv(policies: DataFrame, path: str) -> None:
    """Write records of ``read_policy_raw`` as a CSV export, one line each in input order.

    Columns get the dotted names, NULL becomes ``NA``, and texts stay as they
    are, outer blanks included.  A text that reads ``NA`` is NULL when read back.
    """
    dotted = dict(zip(RAW_SCHEMA_SNAKE.fieldNames(), RAW_SCHEMA.fieldNames()))
    columns = [F.col(f"`{c}`").alias(dotted.get(c, c)) for c in policies.columns if c != POSITION_COL]
    ordered = policies.repartitionByRange(POSITION_COL).sortWithinPartitions(POSITION_COL)
    ordered.select(*columns).write.mode("errorifexists").options(
        header=True, nullValue="NA", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
