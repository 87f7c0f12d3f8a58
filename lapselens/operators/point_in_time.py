"""Point-in-time features per policy snapshot, and outcome labels for run dates.

A run date (``as_of_date``) may only see rows that had reached the warehouse
by the end of that day.  Facts (payments, service contacts) are therefore
paired with the run dates they were visible to, by a join on the months of
their visibility window, and everything after that is grouped aggregation
keyed by (policy, run date).  No task ever holds
all of one policy's facts, so a list-billed group policy holding a tenth of
all payments is pre-aggregated map-side like any other.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.functions.dates import quarter_index, utc_date, utc_midnight
from lapselens.operators.history import latest_per_key
from lapselens.runtime import small_side

def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def run_calendar(keys: DataFrame) -> DataFrame:
    """The distinct run dates of snapshot keys, each with the number of its month."""
    dates = keys.select("as_of_date").where(F.col("as_of_date").isNotNull()).distinct()
    return small_side(dates.withColumn("_month", _month_number("as_of_date")))


def seen_by_runs(facts: DataFrame, calendar: DataFrame, first: Column, last: Column) -> DataFrame:
    """Each fact once per run date from ``first`` to ``last``, as ``as_of_date``.

    Facts meet run dates on the calendar month, so the join has a key and
    takes any number of run dates.
    """
    months = F.sequence(_month_number("_first"), _month_number("_last"))
    return (
        facts.withColumns({"_first": first, "_last": last}).where(F.col("_first") <= F.col("_last"))
        .withColumn("_month", F.explode(months)).join(calendar, "_month")
        .where(F.col("as_of_date").between(F.col("_first"), F.col("_last")))
        .drop("_month", "_first", "_last")
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (policy_id, as_of_date): the latest extract."""
    return latest_per_key(snapshots, ["policy_id", "as_of_date"], "extracted_at")


def payment_versions(payments: DataFrame) -> DataFrame:
    """Payment rows as versions: each with the day its successor became known.

    ``next_known`` is the UTC day the next version of the same payment was
    loaded (NULL for the last version); a version is the current known one
    for run dates in ``[known_from, next_known)``.  Rows equal in payment and
    load time are copies and collapse to one.
    """
    v = payments.select(
        "payment_id", "policy_id", "due_date", "paid_date", "paid_amount", "status", "loaded_at"
    ).dropDuplicates(["payment_id", "loaded_at"])
    w = Window.partitionBy("payment_id").orderBy("loaded_at")
    return v.withColumn("known_from", utc_date("loaded_at")).withColumn(
        "next_known", utc_date(F.lead("loaded_at").over(w))
    )


def payment_features(keys: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment behaviour known at each snapshot key, over the year before it.

    Known: ``loaded_at`` before the day after the run date; per payment the
    latest known row counts.  Window: due in ``(as_of - 365 days, as_of]``.

    Each version is paired only with the run dates where it is the current
    known version and its due date is inside the window - at most the run
    dates of one year.  ``last_paid_date`` looks at all history: versions
    that are never corrected feed a running maximum per policy over
    day-level aggregates, and only corrected versions are paired with the
    (short) run-date span they were current for.
    """
    calendar = run_calendar(keys)
    versions = payment_versions(payments)
    paid_like = F.col("status").isin("PAID", "REINSTATED")
    current_until = F.coalesce(F.date_sub("next_known", 1), F.lit(datetime.date(9999, 12, 31)))

    # Window counts: run dates d with due_date <= d <= due_date + 364 while the version is current.
    first = F.greatest("known_from", "due_date")
    last = F.least(F.date_add("due_date", 364), current_until)
    windowed = seen_by_runs(versions, calendar, first, last)
    days_late = F.datediff("paid_date", "due_date")
    counts = windowed.groupBy("policy_id", "as_of_date").agg(
        F.count(F.lit(1)).alias("n_due"),
        F.count_if(F.col("status") == "MISSED").alias("n_missed"),
        F.count_if(F.col("status") == "REVERSED").alias("n_reversed"),
        F.count_if(F.col("status") == "REINSTATED").alias("n_reinstated"),
        F.count_if(paid_like & (days_late > 30)).alias("n_late_30"),
        F.max(F.when(paid_like, days_late)).alias("max_days_late"),
        F.sum(F.coalesce(F.col("paid_amount"), F.lit(0.0))).alias("paid_total"),
    )

    # last_paid_date: a paid version counts from max(known_from, paid_date) while current.
    paid = versions.filter(paid_like & F.col("paid_date").isNotNull()).withColumn(
        "active_from", F.greatest("known_from", "paid_date")
    )
    temporary = seen_by_runs(
        paid.filter(F.col("next_known").isNotNull()), calendar, F.col("active_from"), current_until
    ).groupBy("policy_id", "as_of_date").agg(F.max("paid_date").alias("_tmp_last"))
    permanent = paid.filter(F.col("next_known").isNull()).groupBy("policy_id", "active_from").agg(
        F.max("paid_date").alias("_q")
    )
    events = permanent.select(
        "policy_id", F.col("active_from").alias("_day"), F.lit(0).alias("_kind"), "_q"
    ).unionByName(
        keys.select("policy_id", F.col("as_of_date").alias("_day"), F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_q"))
    )
    upto = Window.partitionBy("policy_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    perm_last = events.withColumn("_perm_last", F.max("_q").over(upto)).filter(F.col("_kind") == 1).select(
        "policy_id", F.col("_day").alias("as_of_date"), "_perm_last"
    ).dropDuplicates(["policy_id", "as_of_date"])

    out = (
        keys.select("policy_id", "as_of_date")
        .join(counts, ["policy_id", "as_of_date"], "left")
        .join(temporary, ["policy_id", "as_of_date"], "left")
        .join(perm_last, ["policy_id", "as_of_date"], "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "policy_id",
        "as_of_date",
        F.coalesce("n_due", zero).alias("n_due"),
        F.coalesce("n_missed", zero).alias("n_missed"),
        F.coalesce("n_reversed", zero).alias("n_reversed"),
        F.coalesce("n_reinstated", zero).alias("n_reinstated"),
        F.coalesce("n_late_30", zero).alias("n_late_30"),
        F.col("max_days_late").cast("int"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
        F.greatest("_tmp_last", "_perm_last").alias("last_paid_date"),
    )


def service_features(keys: DataFrame, events: DataFrame) -> DataFrame:
    """Customer contacts known at each snapshot key over the year before it."""
    e = events.dropDuplicates(["event_id"]).select("policy_id", "event_ts", "ingested_at", "channel", "event_type")
    known_from = utc_date(F.greatest("event_ts", "ingested_at"))
    # event_ts >= as_of - 365 days  <=>  as_of <= day(event_ts) + 365 (as_of at UTC midnight).
    last = F.date_add(utc_date("event_ts"), 365)
    visible = seen_by_runs(e, run_calendar(keys), known_from, last)
    start = utc_midnight(F.date_sub("as_of_date", 365))
    visible = visible.filter(F.col("event_ts") >= start)
    et = F.upper(F.trim(F.col("event_type")))
    agg = visible.groupBy("policy_id", "as_of_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(et == "COMPLAINT").alias("n_complaints"),
        F.count_if(et == "SURRENDER_REQUEST").alias("n_surrender_requests"),
        F.count_if(et == "CASH_VALUE_QUOTE").alias("n_cash_value_quotes"),
        F.count_if(F.col("channel") == "CALL").alias("n_calls"),
        F.max("event_ts").alias("_last"),
    )
    out = keys.select("policy_id", "as_of_date").join(agg, ["policy_id", "as_of_date"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "policy_id",
        "as_of_date",
        *[F.coalesce(c, zero).alias(c) for c in ("n_events", "n_complaints", "n_surrender_requests", "n_cash_value_quotes", "n_calls")],
        F.datediff("as_of_date", utc_date("_last")).cast("int").alias("days_since_last_event"),
    )


def term_features(snapshots: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Renewal, conversion and repricing features of term products per snapshot, and the columns ``keep``."""
    cat = small_side(catalog.select("product_code", "product_type"))
    s = snapshots.join(cat, "product_code", "left")
    a = F.col("as_of_date")
    return s.select(
        "policy_id",
        "as_of_date",
        "product_type",
        F.datediff("renewal_date", a).cast("int").alias("days_to_renewal"),
        (quarter_index("renewal_date") - quarter_index(a)).cast("int").alias("quarters_to_renewal"),
        (F.col("conversion_end_date") >= a).alias("conversion_window_open"),
        F.coalesce(
            (F.col("reprice_date") > a) & (F.col("reprice_date") <= F.add_months(a, 3)), F.lit(False)
        ).alias("reprice_next_qtr"),
        *keep,
    )


def snapshot_as_of(keys: DataFrame, snapshots: DataFrame, date_col: str) -> DataFrame:
    """The columns of each policy's latest snapshot on or before ``date_col``, for keys that have one.

    ``keys`` are distinct pairs of ``policy_id`` and ``date_col``, so a policy
    has at most one row a day to sort.
    """
    held = F.struct(*[c for c in snapshots.columns if c != "policy_id"])
    events = snapshots.select("policy_id", F.col("as_of_date").alias("_day"), F.lit(0).alias("_kind"), held.alias("_held")).unionByName(
        keys.select("policy_id", F.col(date_col).alias("_day"), F.lit(1).alias("_kind")), allowMissingColumns=True)
    upto = Window.partitionBy("policy_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_last", F.last("_held", ignorenulls=True).over(upto))
    return found.where((F.col("_kind") == 1) & F.col("_last").isNotNull()).select("policy_id", F.col("_day").alias(date_col), "_last.*")


def policy_end_dates(policies: DataFrame, scale: int, causes: Sequence[str] = ("surrender",)) -> DataFrame:
    """Distinct raw records with their exit flags ``causes`` and end date ``issue + 3 * duration_qtr`` months."""
    dq = F.round(F.col("duration_raw") * F.lit(scale), 0).cast("int")
    return (
        policies.filter(F.col("policy_id").isNotNull())
        .select("policy_id", "issue_date", "duration_raw", *causes, "allcause")
        .distinct()
        .withColumn("end_date", F.add_months("issue_date", dq * 3))
    )


def next_quarter_surrender(keys: DataFrame, ends: DataFrame, horizon_months: int = 3) -> DataFrame:
    """``y`` per key: 1 iff a raw record surrenders in ``(as_of, as_of + 3 months]``.

    Keys without a raw record are dropped.  If a policy has several distinct
    records, the key is positive when any of them says so.
    """
    joined = keys.join(ends, "policy_id")
    hit = (
        (F.col("surrender") == 1)
        & (F.col("allcause") == 1)
        & (F.col("end_date") > F.col("as_of_date"))
        & (F.col("end_date") <= F.add_months("as_of_date", horizon_months))
    )
    key_cols = [c for c in keys.columns]
    return joined.groupBy(*key_cols).agg(F.max(F.when(hit, 1).otherwise(0)).cast("int").alias("y"))


def macro_as_of(macro: DataFrame, dates: DataFrame, series: list[str]) -> DataFrame:
    """Per distinct date, each series' value known at that date.

    The known value is that of the latest calendar quarter with a vintage on
    or before the date, at its latest such vintage.  Walking vintages in
    order per series, the best row so far is a running max of
    ``(quarter index, vintage, value)``; each state is valid from its vintage
    to the next, and dates look their state up by an equi-join on a small
    calendar (the span of the macro table, not of the data).
    """
    m = macro.filter(F.col("series").isin(*series)).select(
        "series", "vintage", F.struct((F.col("year") * 4 + F.col("quarter")).alias("qi"), "vintage", "value").alias("s")
    )
    w = Window.partitionBy("series").orderBy("vintage").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = m.select("series", "vintage", F.max("s").over(w).alias("best")).distinct()
    nxt = Window.partitionBy("series").orderBy("vintage")
    states = states.withColumn("_next", F.lead("vintage").over(nxt))
    wanted = dates.select(F.col("as_of_date")).filter(F.col("as_of_date").isNotNull()).distinct()
    bounds = wanted.agg(F.max("as_of_date").alias("_max")).first()["_max"]
    if bounds is None:
        return wanted.select("as_of_date", *[F.lit(None).cast("double").alias(s) for s in series])
    days = states.select(
        "series",
        "best",
        F.explode(
            F.sequence(
                F.col("vintage"),
                F.coalesce(F.date_sub("_next", 1), F.greatest(F.lit(bounds), F.col("vintage"))),
            )
        ).alias("as_of_date"),
    )
    pivot = days.groupBy("as_of_date").pivot("series", series).agg(F.first(F.col("best.value")))
    return wanted.join(small_side(pivot), "as_of_date", "left").select("as_of_date", *series)
