"""Outreach selection from current lapse scores: contact lists and expected value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.operators import calibration
from lapselens.operators.portfolio import unpivot_levels
from lapselens.operators.ranking import rank_rows
from lapselens.runtime import small_side


def contact_list(scores: DataFrame, k: int = 100, threshold: float | None = None, score: str = "lapse_risk") -> DataFrame:
    """Top ``k`` policies by score (ties by policy id), or all at or above ``threshold``.

    The top-k form is a distributed ``TakeOrderedAndProject`` (each task keeps
    its best k); the threshold form ranks the selected rows exactly.
    """
    s = scores.filter(F.col(score).isNotNull()).select("policy_id", score)
    if threshold is None:
        top = s.orderBy(F.col(score).desc(), F.col("policy_id").asc()).limit(int(k))
        w = Window.orderBy(F.col(score).desc(), F.col("policy_id").asc())
        return top.select("policy_id", score, F.row_number().over(w).cast("int").alias("rank"))
    chosen = s.filter(F.col(score) >= F.lit(float(threshold)))
    ranked = rank_rows(chosen, [(score, False), ("policy_id", True)])
    return ranked.select("policy_id", score, F.col("rank").cast("int"))


def expected_value(score: str, margin_saved: float, save_rate: float, contact_cost: float):
    return F.lit(margin_saved * save_rate) * F.col(score) - F.lit(contact_cost)


def budgeted_outreach(
    scores: DataFrame,
    margin_saved: float = 500.0,
    save_rate: float = 0.2,
    contact_cost: float = 10.0,
    budget: float = 1000.0,
    score: str = "lapse_risk",
) -> DataFrame:
    """Positive expected-value contacts, best first, while cumulative cost stays within budget.

    With a fixed cost per contact the budget allows at most
    ``floor(budget / cost)`` rows, so only that many leading rows are taken
    (a distributed top-k) before the running totals.
    """
    ev = expected_value(score, margin_saved, save_rate, contact_cost)
    s = scores.filter(F.col(score).isNotNull()).select("policy_id", score).withColumn("expected_value", ev)
    s = s.filter(F.col("expected_value") > 0)
    order = [F.col("expected_value").desc(), F.col("policy_id").asc()]
    if contact_cost > 0:
        cap = int(math.floor(budget / contact_cost + 1e-9))
        if cap <= 0:
            return s.select(
                "policy_id", score, "expected_value", F.lit(0).alias("rank"),
                F.lit(0.0).alias("cumulative_cost"), F.lit(0.0).alias("cumulative_value"),
            ).limit(0)
        s = s.orderBy(*order).limit(cap)
    w = Window.orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = s.select(
        "policy_id",
        score,
        "expected_value",
        F.row_number().over(w).cast("int").alias("rank"),
        (F.row_number().over(w) * F.lit(float(contact_cost))).cast("double").alias("cumulative_cost"),
        F.sum("expected_value").over(frame).alias("cumulative_value"),
    )
    return out.filter(F.col("cumulative_cost") <= F.lit(float(budget)))


def calibrated_outreach(
    scores: DataFrame, learned: DataFrame, margin_saved: float, save_rate: float, contact_cost: float, budget: float,
    score: str = "lapse_risk",
) -> DataFrame:
    """Contacts with a positive expected value, highest scores first, as many as the budget pays.

    ``learned`` is a ``calibration.probability_map``.  Its probabilities never
    fall as scores rise, so the contacts are among the first
    ``budget / contact_cost`` scores and only those are looked up.  Without a
    cost every policy of positive value is contacted.
    """
    chosen = scores.filter(F.col(score).isNotNull()).select("policy_id", score)
    if contact_cost > 0:
        chosen = chosen.orderBy(F.desc(score), "policy_id").limit(max(0, math.floor(budget / contact_cost + 1e-9)))
    valued = calibration.look_up_probability(chosen, learned, score, "surrender_probability").withColumn(
        "expected_value", F.lit(margin_saved * save_rate) * F.col("surrender_probability") - F.lit(contact_cost))
    ranked = rank_rows(valued.filter(F.col("expected_value") > 0), [(score, False), ("policy_id", True)])
    return ranked.select("policy_id", score, "surrender_probability", "expected_value", F.col("rank").cast("int"))


def expected_value_curve(
    scores: DataFrame,
    group: Sequence[str] = ("as_of_date", "model_name"),
    margin_saved: float = 500.0,
    save_rate: float = 0.2,
    contact_cost: float = 10.0,
    score: str = "lapse_risk",
) -> DataFrame:
    """Cumulative value and cost of contacting the top n policies, for every n."""
    group = list(group)
    s = scores.filter(F.col(score).isNotNull()).select(*group, "policy_id", score).withColumn(
        "_ev", expected_value(score, margin_saved, save_rate, contact_cost)
    )
    ranked = rank_rows(s, [(score, False), ("policy_id", True)], group, rank_col="n", running_sums={"cumulative_value": "_ev"})
    return ranked.select(
        *group,
        "n",
        F.col(score).alias("min_score"),
        "cumulative_value",
        (F.col("n") * F.lit(float(contact_cost))).cast("double").alias("cumulative_cost"),
    )


def group_audit(
    scored: DataFrame, attributes: Sequence[str], run: Sequence[str] = ("as_of_date", "model_name"),
    share: float = 0.1, score: str = "y_prob", label: str = "y_true",
) -> DataFrame:
    """How selection and caught surrenders differ between the levels of ``attributes``, per run.

    Selected is the first ``share`` of a run's policies by score (one at
    least; ties by policy id).  NULL is a level of its own.
    """
    sizes = small_side(scored.groupBy(*run).agg(F.count(F.lit(1)).alias("_size")))
    ranked = rank_rows(scored, [(score, False), ("policy_id", True)], run, "_rank").join(sizes, list(run))
    size = F.greatest(F.lit(1), F.bround(F.col("_size") * F.lit(share), 0).cast("long"))
    chosen = ranked.withColumn("_chosen", (F.col("_rank") <= size).cast("long"))
    levels = unpivot_levels(chosen, attributes, [*run, "_chosen", label, score])
    # Added up as decimals, so that the mean does not depend on the order of the rows; a sum with a non-finite score stays as it is.
    exact = F.col(score).try_cast("decimal(28,17)")
    total = F.when(F.count(exact) == F.count(score), F.sum(exact).cast("double")).otherwise(F.sum(score))
    counts = levels.groupBy(*run, F.col("feature").alias("attribute"), "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_chosen").alias("selected"),
        F.sum(label).cast("long").alias("surrenders"), F.sum(F.col("_chosen") * F.col(label)).cast("long").alias("caught"),
        F.try_divide(total, F.count(score)).alias("mean_score"))
    return counts.select(
        *run, "attribute", "level", "n", "selected", "surrenders", "caught",
        (F.col("selected") / F.col("n")).alias("selection_rate"),
        F.when(F.col("surrenders") > 0, F.col("caught") / F.col("surrenders")).alias("recall"), "mean_score")
