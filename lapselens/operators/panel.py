"""Policy-quarter panel from right-censored policy records.

A policy observed for ``D`` quarters contributes one row per tenure quarter
``q = 1 .. D - h``.  Each row carries the policy's static features, its as-of
calendar date, a time-based split and competing-risk labels that say whether
the policy leaves in quarters ``q+1 .. q+h``.  Censored policies (no duration)
are observed up to the censor date.

On Spark the whole build is one shuffle-free stage:
``Scan -> Project -> Filter -> Generate(explode) -> Project``; the only extra
job is one small aggregate that decides the duration scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens import config
from lapselens.functions.dates import add_quarters, date_lit, quarters_inclusive
from lapselens.sources.policy_raw import POSITION_COL, RAW_TO_SNAKE

# Normalised policy columns and their types, in order.
POLICY_TYPES = (
    ("policy_id", "bigint"),
    ("issue_date", "date"),
    ("duration_raw", "double"),
    ("acc_death_rider", "string"),
    ("gender", "string"),
    ("premium_frequency", "string"),
    ("risk_state", "string"),
    ("underwriting_age", "string"),
    ("living_place", "string"),
    ("annual_premium", "double"),
    ("djia", "double"),
    ("termination_cause", "string"),
    ("surrender", "int"),
    ("death", "int"),
    ("other", "int"),
    ("allcause", "int"),
)

PANEL_COLUMNS = (
    "policy_id",
    "issue_date",
    "tenure_qtr",
    "as_of_date",
    "gender",
    "premium_frequency",
    "risk_state",
    "underwriting_age",
    "living_place",
    "acc_death_rider",
    "annual_premium",
    "as_of_year",
    "as_of_quarter",
    "split",
    "y_surrender_next",
    "y_death_next",
    "y_other_next",
    "y_any_next",
)


@dataclass(frozen=True)
class PanelSpec:
    """Parameters of a panel build; defaults match the production book."""

    horizon_qtrs: int = config.HORIZON_QTRS
    include_djia: bool = False
    censor_date: str = config.CENSOR_DATE
    train_end: str = config.TRAIN_END
    val_end: str = config.VAL_END
    duration_scale: int | None = None
    # With a horizon above one quarter, rows of terminated policies normally stop
    # at D - h, so only the last row can be positive ("exit in exactly h").
    # run_to_exit keeps their rows to D - 1, so every quarter within h of the
    # exit is labelled ("exit within h"); censored policies still stop at D - h.
    run_to_exit: bool = False


def _source_name(df: DataFrame, snake: str) -> str | None:
    """The column of ``df`` that holds normalised column ``snake`` (export or snake spelling)."""
    for raw, norm in RAW_TO_SNAKE.items():
        if norm == snake:
            for candidate in (raw, snake):
                if candidate in df.columns:
                    return candidate
    return None


def _strict_cast(c: Column, typ: str) -> Column:
    """Strict cast; integer flags stored as fractions are rounded first."""
    if typ == "int":
        return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
            F.bround(c.cast("double"), 0).cast("int")
        )
    return c.cast(typ)


def normalize_policies(raw: DataFrame, fill_ids: bool = True) -> DataFrame:
    """Rename raw export columns to snake_case and cast them strictly.

    Extra columns are dropped; a missing column is an error.  With
    ``fill_ids`` a NULL ``policy_id`` takes the record's 1-based input
    position (``assign_ids``); otherwise ids stay as delivered and the
    position is kept in ``_input_position``.
    Casts follow ANSI rules, so malformed values fail the job rather than
    silently becoming NULL.
    """
    cols = []
    for name, typ in POLICY_TYPES:
        src = _source_name(raw, name)
        if src is None:
            raise ValueError(f"raw policy records lack column for {name!r}")
        cols.append(_strict_cast(F.col(f"`{src}`"), typ).alias(name))
    out = raw.select(*cols, *([F.col(POSITION_COL)] if POSITION_COL in raw.columns else []))
    return assign_ids(out) if fill_ids else out


def assign_ids(policies: DataFrame) -> DataFrame:
    """Give records without ``policy_id`` their 1-based input position."""
    if POSITION_COL not in policies.columns:
        return policies
    return policies.withColumn(
        "policy_id", F.coalesce(F.col("policy_id"), F.col(POSITION_COL))
    ).drop(POSITION_COL)


def detect_duration_scale(policies: DataFrame, duration_col: str = "duration_raw") -> DataFrame:
    """One row: ``n_durations``, interpolated ``p99`` and ``duration_scale``.

    Durations stored as hundredths of quarters have a 99th percentile below 5;
    then the scale is 100, otherwise 1.  Spark's exact ``percentile`` keeps a
    count per distinct value, and durations have few distinct values.
    """
    d = F.col(duration_col)
    agg = policies.agg(
        F.count(d).alias("n_durations"),
        F.percentile(d, F.lit(0.99)).alias("p99"),
    )
    return agg.select(
        "n_durations",
        F.col("p99").cast("double").alias("p99"),
        F.when(F.col("p99").isNotNull() & (F.col("p99") < 5), F.lit(100))
        .otherwise(F.lit(1))
        .cast("int")
        .alias("duration_scale"),
    )


def duration_scale_value(policies: DataFrame) -> int:
    """The duration scale as a Python int (a one-row aggregate)."""
    return int(detect_duration_scale(policies).first()["duration_scale"])


# Panel rows one task should produce.
PANEL_ROWS_PER_PARTITION = 1_000_000


def panel_sizing(policies: DataFrame, censor_date: str = config.CENSOR_DATE) -> tuple[int, int]:
    """(duration scale, estimated panel rows) from one aggregate over the records."""
    d = F.col("duration_raw")
    censored_q = F.when(d.isNull(), F.greatest(quarters_inclusive(F.col("issue_date"), date_lit(censor_date)), F.lit(0)))
    row = policies.agg(
        F.percentile(d, F.lit(0.99)).alias("p99"),
        F.sum(d).alias("d_sum"),
        F.sum(censored_q).alias("c_sum"),
    ).first()
    scale = 100 if row["p99"] is not None and row["p99"] < 5 else 1
    est = int((row["d_sum"] or 0.0) * scale + (row["c_sum"] or 0))
    return scale, est


def spread_policies(policies: DataFrame, est_panel_rows: int) -> DataFrame:
    """Hash-partition the (small) policy records so the explode runs on many tasks.

    Each record becomes dozens of panel rows; spreading the records first
    keeps panel partitions near ``PANEL_ROWS_PER_PARTITION`` rows.
    """
    spark = policies.sparkSession
    n = max(spark.sparkContext.defaultParallelism, -(-est_panel_rows // PANEL_ROWS_PER_PARTITION))
    return policies.repartition(int(n), "policy_id")


def duration_quarters(duration: Column, scale: int) -> Column:
    """Integer quarters: ``duration * scale`` rounded half away from zero."""
    return F.round(duration * F.lit(scale), 0).cast("int")


def observed_exposure(duration_qtr: Column, issue_date: Column, censor_date: str) -> Column:
    """Observed quarters: the duration if known, else issue to censor date inclusive."""
    return F.coalesce(duration_qtr, quarters_inclusive(issue_date, date_lit(censor_date)))


def exposure_table(policies: DataFrame, scale: int, censor_date: str = config.CENSOR_DATE) -> DataFrame:
    """Policies plus ``duration_qtr`` and ``duration_obs_qtr``."""
    dq = duration_quarters(F.col("duration_raw"), scale)
    return policies.withColumn("duration_qtr", dq).withColumn(
        "duration_obs_qtr", observed_exposure(F.col("duration_qtr"), F.col("issue_date"), censor_date)
    )


def policy_exposure(policies: DataFrame, scale: int, censor_date: str = config.CENSOR_DATE) -> DataFrame:
    """One exposure row per record: integer and observed duration, censoring flag."""
    ex = exposure_table(policies, scale, censor_date)
    return ex.select(
        "policy_id",
        "issue_date",
        "duration_qtr",
        "duration_obs_qtr",
        F.col("duration_raw").isNull().alias("censored"),
        "termination_cause",
    )


def horizon_label(flag: Column | None, duration_qtr: Column, q: Column, h: int) -> Column:
    """1 iff the policy left (``allcause``, and ``flag`` if given) in ``[q+1, q+h]``."""
    cond = (F.col("allcause") == 1) & duration_qtr.between(q + 1, q + h)
    if flag is not None:
        cond = cond & (flag == 1)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def temporal_split(as_of: Column, train_end: str, val_end: str) -> Column:
    """``train`` up to ``train_end``, ``val`` up to ``val_end``, else ``test``."""
    return (
        F.when(as_of <= date_lit(train_end), F.lit("train"))
        .when(as_of <= date_lit(val_end), F.lit("val"))
        .otherwise(F.lit("test"))
    )


def expand_periods(exposure: DataFrame, horizon_qtrs: int, run_to_exit: bool = False) -> DataFrame:
    """One row per tenure quarter ``1 .. duration_obs_qtr - h`` (none if empty).

    With ``run_to_exit`` terminated policies (known duration) run to
    ``duration_qtr - 1`` instead.  A guarded ``sequence`` + ``explode`` plans
    as a ``Generate`` in the scan stage: no join, no shuffle.
    """
    last = F.col("duration_obs_qtr") - F.lit(horizon_qtrs)
    if run_to_exit:
        last = F.when(F.col("duration_qtr").isNotNull(), F.col("duration_qtr") - 1).otherwise(last)
    return exposure.filter(last >= 1).withColumn(
        "tenure_qtr", F.explode(F.sequence(F.lit(1).cast("long"), last.cast("long")))
    )


def build_panel_frame(policies: DataFrame, spec: PanelSpec = PanelSpec(),
                      sizing: tuple[int, int] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """The policy-quarter panel from normalised policies.

    Every row also gets its policy's columns named in ``carry``, last.

    The duration scale is detected unless ``spec.duration_scale`` is given;
    ``sizing`` passes a ``panel_sizing`` result already computed.
    """
    scale, est = sizing if sizing is not None else panel_sizing(policies, spec.censor_date)
    if spec.duration_scale is not None:
        scale = spec.duration_scale
    h = spec.horizon_qtrs
    rows = expand_periods(exposure_table(spread_policies(policies, est), scale, spec.censor_date), h, spec.run_to_exit)
    q = F.col("tenure_qtr")
    dq = F.col("duration_qtr")
    as_of = add_quarters(F.col("issue_date"), q - 1)
    rows = rows.withColumn("as_of_date", as_of)
    a = F.col("as_of_date")
    cols = [
        "policy_id",
        "issue_date",
        "tenure_qtr",
        "as_of_date",
        "gender",
        "premium_frequency",
        "risk_state",
        "underwriting_age",
        "living_place",
        "acc_death_rider",
        "annual_premium",
    ]
    if spec.include_djia:
        cols.append("djia")
    return rows.select(
        *cols,
        F.year(a).cast("long").alias("as_of_year"),
        F.quarter(a).cast("long").alias("as_of_quarter"),
        temporal_split(a, spec.train_end, spec.val_end).alias("split"),
        horizon_label(F.col("surrender"), dq, q, h).alias("y_surrender_next"),
        horizon_label(F.col("death"), dq, q, h).alias("y_death_next"),
        horizon_label(F.col("other"), dq, q, h).alias("y_other_next"),
        horizon_label(None, dq, q, h).alias("y_any_next"),
        *carry,
    )


def split_summary(panel: DataFrame, target: str = "y_surrender_next") -> DataFrame:
    """Row count and surrender rate per split (partial aggregation map-side)."""
    return panel.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double")).alias("surrender_rate")
    )


def select_split(panel: DataFrame, name: str) -> DataFrame:
    """Rows of one split; with a split-partitioned panel this prunes partitions."""
    return panel.filter(F.col("split") == F.lit(name))


def select_features(panel: DataFrame, include_djia: bool = False) -> DataFrame:
    """Keys, contract features and labels (``djia`` only when asked for)."""
    cols = ["policy_id", "tenure_qtr", "as_of_date", "split", *config.CAT_COLS, "annual_premium"]
    if include_djia:
        cols.append(config.DJIA_COL)
    return panel.select(*cols, *config.LABEL_COLS)
