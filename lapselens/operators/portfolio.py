"""Portfolio profiles over the panel: label rates, hazards, segment lifts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.runtime import small_side


def target_profile(panel: DataFrame, target: str = "y_surrender_next") -> DataFrame:
    """Rows, positives and rate per split plus one total row (``is_total``).

    A single ``rollup`` pass; ``grouping`` tells the total row apart from a
    split that happens to be NULL.
    """
    y = F.col(target).cast("long")
    agg = panel.rollup("split").agg(
        F.grouping("split").alias("_g"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("positives"),
    )
    return agg.select(
        (F.col("_g") == 1).alias("is_total"),
        "split",
        "n",
        "positives",
        (F.col("positives") / F.col("n")).alias("rate"),
    )


def hazard_by_tenure(panel: DataFrame) -> DataFrame:
    """At-risk rows, exits by cause and hazards per tenure quarter."""
    agg = panel.groupBy("tenure_qtr").agg(
        F.count(F.lit(1)).alias("at_risk"),
        F.sum("y_surrender_next").cast("long").alias("surrenders"),
        F.sum("y_death_next").cast("long").alias("deaths"),
        F.sum("y_other_next").cast("long").alias("others"),
        F.sum("y_any_next").cast("long").alias("_any"),
    )
    return agg.select(
        "tenure_qtr",
        "at_risk",
        "surrenders",
        "deaths",
        "others",
        (F.col("surrenders") / F.col("at_risk")).alias("surrender_hazard"),
        (F.col("_any") / F.col("at_risk")).alias("any_hazard"),
    )


def unpivot_levels(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and feature: ``feature`` name and exact string ``level``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])
    return df.select(*keep, F.inline(pairs))


def segment_rates(train: DataFrame, features: Sequence[str], target: str = "y_surrender_next") -> DataFrame:
    """Rows, positives, rate and lift per (feature, level); NULL is a level."""
    long = unpivot_levels(train, features, [target])
    agg = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(target).cast("long")).alias("positives")
    )
    per_feature = Window.partitionBy("feature")
    base = F.sum("positives").over(per_feature) / F.sum("n").over(per_feature)
    rate = F.col("positives") / F.col("n")
    return agg.select(
        "feature",
        "level",
        "n",
        "positives",
        rate.alias("rate"),
        F.when(base > 0, rate / base).alias("lift"),
    )


def survival_curve(panel: DataFrame, *segments: str) -> DataFrame:
    """Retention curve by tenure: ``S(t) = prod_{q <= t} (1 - any-exit hazard(q))``.

    Also the cumulative surrender probability ``F(t) = sum_q S(q-1) * h_s(q)``.
    There is one curve per value of the columns ``segments``.  The hazard
    table has one row per segment and tenure quarter, so the running product
    runs over a table bounded by the longest tenure.
    """
    keys = list(segments)
    agg = panel.groupBy(*keys, "tenure_qtr").agg(
        F.count(F.lit(1)).alias("at_risk"),
        F.sum("y_any_next").cast("long").alias("exits"),
        F.sum("y_surrender_next").cast("long").alias("surrenders"),
    )
    h_any = F.col("exits") / F.col("at_risk")
    h_sur = F.col("surrenders") / F.col("at_risk")
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("tenure_qtr")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_keep = F.when(F.col("exits") < F.col("at_risk"), F.log(F.lit(1.0) - h_any))
    dead = F.sum(F.when(F.col("exits") >= F.col("at_risk"), 1).otherwise(0)).over(upto)
    surv = F.when(dead > 0, F.lit(0.0)).otherwise(F.exp(F.sum(log_keep).over(upto)))
    out = agg.withColumn("retention", surv)
    prev = F.coalesce(F.lag("retention").over(w), F.lit(1.0))
    out = out.withColumn("_sur_mass", prev * h_sur)
    out = out.withColumn("cum_surrender", F.sum("_sur_mass").over(upto))
    return out.select(*keys, "tenure_qtr", "at_risk", "exits", "surrenders",
                      h_any.alias("exit_hazard"), "retention", "cum_surrender")


def lapse_experience(panel: DataFrame, features: Sequence[str], target: str = "y_surrender_next") -> DataFrame:
    """Actual against expected surrenders of the test split per category level.

    Expected are the training split's rates by tenure quarter; a tenure that
    it never saw takes its overall rate.
    """
    basis = small_side(panel.where(F.col("split") == "train").groupBy("tenure_qtr").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(target).alias("_events")))
    overall = basis.agg(F.sum("_events") / F.sum("_rows")).first()[0]
    cells = unpivot_levels(panel.where(F.col("split") == "test"), features, ["tenure_qtr", target]).groupBy(
        "feature", "level", "tenure_qtr").agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("actual"))
    rate = F.coalesce(F.col("_events") / F.col("_rows"), F.lit(overall).cast("double"))
    return cells.join(basis, "tenure_qtr", "left").groupBy("feature", "level").agg(
        F.sum("n").alias("n"), F.sum("actual").cast("long").alias("actual"), F.sum(F.col("n") * rate).alias("expected"),
    ).withColumn("ae_ratio", F.when(F.col("expected") != 0, F.col("actual") / F.col("expected")))


def renewal_cliff(rows: DataFrame, target: str = "y_surrender_next") -> DataFrame:
    """Surrender rate by quarters to renewal, over all rows and over those with a repricing ahead."""
    repriced = F.col("reprice_next_qtr")
    return rows.groupBy("quarters_to_renewal").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(target).cast("long").alias("surrenders"),
        F.avg(target).alias("rate"),
        F.count_if(repriced).alias("n_repriced"),
        F.count_if(repriced & (F.col(target) == 1)).alias("repriced_surrenders"),
        F.avg(F.when(repriced, F.col(target))).alias("repriced_rate"),
    )


def surrender_forecast(book: DataFrame, hazards: DataFrame, quarters: int = 4, group: str = "product_family") -> DataFrame:
    """Expected surrenders, insured sum lost and policies left in each of the next quarters.

    ``book`` has ``tenure_qtr`` and ``face_amount`` per policy, ``hazards`` is
    the lapse table of ``hazard_by_tenure``.  A tenure it lacks takes the rates
    of the nearest lower one, or of the lowest.  Policies of equal tenure have
    equal prospects, so the book is added up per tenure first.
    """
    cells = book.groupBy(group, F.col("tenure_qtr").cast("long").alias("tenure_qtr")).agg(
        F.count(F.lit(1)).alias("policies"), F.sum(F.coalesce("face_amount", F.lit(0.0))).alias("face"))
    # One row per tenure from here on: some hundreds.
    known = hazards.select("tenure_qtr", F.struct("surrender_hazard", "any_hazard").alias("rates"))
    ahead = F.explode(F.sequence(F.col("tenure_qtr"), F.col("tenure_qtr") + quarters - 1))
    needed = cells.select(ahead.alias("tenure_qtr")).distinct()
    before = Window.orderBy("tenure_qtr")
    everywhere = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = needed.join(known, "tenure_qtr", "full").select("tenure_qtr", F.coalesce(
        F.last("rates", ignorenulls=True).over(before), F.first("rates", ignorenulls=True).over(everywhere)).alias("rates"))
    paths = cells.select("*", F.posexplode(F.sequence(F.col("tenure_qtr"), F.col("tenure_qtr") + quarters - 1)).alias("k", "_at"))
    paths = paths.join(small_side(filled.withColumnRenamed("tenure_qtr", "_at")), "_at").groupBy(
        group, "tenure_qtr", "policies", "face").agg(F.array_sort(F.collect_list(F.struct("k", "rates"))).alias("path"))
    left, steps = F.lit(1.0), []
    for k in range(quarters):
        rates = F.col("path")[k]["rates"]
        after = left * (1 - rates["any_hazard"])
        steps.append(F.struct(F.lit(k + 1).alias("quarters_ahead"), left.alias("start"), (left * rates["surrender_hazard"]).alias("lost"),
                              after.alias("end")))
        left = after
    return paths.select(group, "policies", "face", F.inline(F.array(*steps))).groupBy(group, "quarters_ahead").agg(
        F.sum(F.col("policies") * F.col("start")).alias("in_force_start"), F.sum(F.col("policies") * F.col("lost")).alias("surrenders"),
        F.sum(F.col("face") * F.col("lost")).alias("face_surrendered"), F.sum(F.col("policies") * F.col("end")).alias("in_force_end"))
