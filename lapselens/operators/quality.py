"""Data-quality checks: raw policy records, policy snapshots and scoring requests.

Each check is a boolean column, so all checks of a table run in one pass;
counts are grouped aggregates and the failing rows, with the names of the
checks they fail, go to a quarantine table.  Repeated-row and repeated-key
checks use grouped counts (partially aggregated map-side), joined back only
to flag rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens import config
from lapselens.functions.dates import date_lit, quarters_inclusive
from lapselens.functions.records import validated_record_columns
from lapselens.runtime import small_side

RAW_CHECKS = (
    "null_policy_id",
    "repeated_row",
    "repeated_policy_id",
    "null_issue_date",
    "issue_after_censor",
    "flag_conflict",
    "cause_mismatch",
    "unknown_level",
)

SNAPSHOT_CHECKS = (
    "repeated_key",
    "issue_after_as_of",
    "tenure_mismatch",
    "tenure_below_one",
    "negative_premium",
    "null_category",
    "unknown_level",
    "unknown_product",
)


def unknown_level(cat_cols: Sequence[str] = config.CAT_COLS) -> Column:
    """True when a non-NULL category is outside the documented levels (exact match)."""
    cond = F.lit(False)
    for c in cat_cols:
        levels = config.DOCUMENTED_LEVELS[c]
        cond = cond | (F.col(c).isNotNull() & ~F.col(c).isin(*levels))
    return cond


def _flag_extra_copies(df: DataFrame, cols: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``name`` is true on every row beyond the first of its group of ``cols``.

    ``order`` must identify rows (it ends in a row identity).  The first row
    of each group is a grouped ``min`` - partially aggregated map-side - and
    is joined back on the group columns (NULL-safe), so a group holding a
    third of all rows is split by the join instead of sorted by one task.
    """
    first = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.min(F.struct(*[F.col(f"`{c}`") for c in order])).alias("_first")
    )
    renamed = first.select(*[F.col(f"`{c}`").alias(f"_g{i}") for i, c in enumerate(cols)], "_first")
    cond = [df[f"`{c}`"].eqNullSafe(renamed[f"_g{i}"]) for i, c in enumerate(cols)]
    joined = df.join(renamed, cond, "left")
    flag = F.struct(*[df[f"`{c}`"] for c in order]) != F.col("_first")
    return joined.select(*[df[f"`{c}`"] for c in df.columns], flag.alias(name))


def _counts(flagged: DataFrame, checks: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    sums = [F.count_if(F.col(c)).alias(c) for c in checks]
    agg = flagged.groupBy(*group).agg(*sums)
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("failing")) for c in checks])
    return agg.select(*group, F.inline(pairs))


def _failed_names(checks: Sequence[str]) -> Column:
    return F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in checks]), lambda x: x.isNotNull())


def raw_policy_flags(raw: DataFrame, censor_date: str = config.CENSOR_DATE) -> DataFrame:
    """Raw records (normalised names, ids as delivered) with one boolean per check."""
    data_cols = [c for c in raw.columns if not c.startswith("_")]
    flagged = _flag_extra_copies(raw, data_cols, ["_input_position"], "repeated_row")
    variants = raw.filter(F.col("policy_id").isNotNull()).select(*data_cols).distinct()
    multi = variants.groupBy("policy_id").agg(F.count(F.lit(1)).alias("_variants")).filter(F.col("_variants") > 1)
    flagged = flagged.join(multi.select("policy_id", F.lit(True).alias("repeated_policy_id")), "policy_id", "left")
    flags = [F.col("surrender"), F.col("death"), F.col("other")]
    n_set = flags[0] + flags[1] + flags[2]
    single = (
        F.when((n_set == 1) & (F.col("surrender") == 1), F.lit("surrender"))
        .when((n_set == 1) & (F.col("death") == 1), F.lit("death"))
        .when((n_set == 1) & (F.col("other") == 1), F.lit("other"))
    )
    cause = F.lower(F.trim(F.col("termination_cause")))
    return flagged.select(
        *raw.columns,
        F.col("policy_id").isNull().alias("null_policy_id"),
        F.col("repeated_row"),
        F.coalesce(F.col("repeated_policy_id"), F.lit(False)).alias("repeated_policy_id"),
        F.col("issue_date").isNull().alias("null_issue_date"),
        F.coalesce(F.col("issue_date") > date_lit(censor_date), F.lit(False)).alias("issue_after_censor"),
        F.coalesce((F.col("allcause") != F.greatest(*flags)) | (n_set > 1), F.lit(False)).alias("flag_conflict"),
        (~cause.eqNullSafe(single) | (F.col("termination_cause").isNotNull() & (F.col("allcause") == 0))).alias(
            "cause_mismatch"
        ),
        unknown_level().alias("unknown_level"),
    )


def raw_policy_checks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counts per check, quarantined rows with ``failed_checks``)."""
    flagged = raw_policy_flags(raw)
    counts = _counts(flagged, RAW_CHECKS)
    quarantine = flagged.withColumn("failed_checks", _failed_names(RAW_CHECKS)).filter(F.size("failed_checks") > 0)
    return counts, quarantine.select(*raw.columns, "failed_checks")


def snapshot_flags(snapshots: DataFrame, catalog: DataFrame, row_id: Sequence[str] = ()) -> DataFrame:
    """Snapshot rows with one boolean per check.

    ``row_id`` names columns that identify a row (for example file path and
    row index); without them identical copies are told apart by a
    monotonically increasing id.
    """
    if not row_id:
        snapshots = snapshots.withColumn("_row_id", F.monotonically_increasing_id())
        row_id = ["_row_id"]
    row_id = list(row_id)
    codes = small_side(catalog.select("product_code").distinct().withColumn("_known", F.lit(True)))
    s = snapshots.join(codes, "product_code", "left")
    s = _flag_extra_copies(s, ["policy_id", "as_of_date"], ["extracted_at", *row_id], "repeated_key")
    null_cat = F.lit(False)
    for c in config.CAT_COLS:
        null_cat = null_cat | F.col(c).isNull()
    a = F.col("as_of_date")
    return s.select(
        *[c for c in snapshots.columns if c not in ("_row_id",)],
        "repeated_key",
        F.coalesce(F.col("issue_date") > a, F.lit(False)).alias("issue_after_as_of"),
        F.coalesce(F.col("tenure_qtr") != quarters_inclusive("issue_date", a), F.lit(False)).alias("tenure_mismatch"),
        F.coalesce(F.col("tenure_qtr") < 1, F.lit(False)).alias("tenure_below_one"),
        F.coalesce((F.col("modal_premium") < 0) | (F.col("face_amount") < 0), F.lit(False)).alias("negative_premium"),
        null_cat.alias("null_category"),
        unknown_level().alias("unknown_level"),
        F.col("_known").isNull().alias("unknown_product"),
    )


def quality_gates(snapshots: DataFrame, catalog: DataFrame, row_id: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(counts per run date and check, quarantined rows with ``failed_checks``)."""
    flagged = snapshot_flags(snapshots, catalog, row_id)
    snapshots = snapshots.drop(*row_id)
    counts = _counts(flagged, SNAPSHOT_CHECKS, ["as_of_date"])
    quarantine = flagged.withColumn("failed_checks", _failed_names(SNAPSHOT_CHECKS)).filter(F.size("failed_checks") > 0)
    return counts, quarantine.select(*snapshots.columns, "failed_checks")


def validate_records(requests: DataFrame, payload_col: str = "payload", keep: Sequence[str] = ("request_id", "received_at")) -> DataFrame:
    """Per request: ``valid``, sorted ``errors`` and the parsed record fields."""
    return requests.select(*keep, *validated_record_columns(F.col(payload_col)))
