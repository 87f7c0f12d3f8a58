"""Production monitoring: score drift, population stability, mix shift, run completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.operators.metrics import interpolated_quantiles
from lapselens.operators.portfolio import unpivot_levels
from lapselens.operators.ranking import rank_rows
from lapselens.runtime import small_side

SHARE_FLOOR = 0.0001


def top_fraction_mean(df: DataFrame, group: Sequence[str], score: str, k_frac: float = 0.1) -> DataFrame:
    """Per group, the mean of the ``max(1, round_half_even(k_frac * n))`` highest scores.

    Scores are collapsed to distinct values with counts; running counts and
    running score sums over distinct values (highest first) locate the cut,
    and the cut value contributes only the rows still needed.
    """
    group = list(group)
    distinct = df.groupBy(*group, score).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_s", F.col("_c") * F.col(score)
    )
    steps = rank_rows(distinct, [(score, False)], group, rank_col="_r", running_sums={"_cum": "_c", "_cum_s": "_s"})
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "k", F.greatest(F.lit(1), F.bround(F.col("n") * F.lit(float(k_frac)), 0).cast("long"))
    )
    cut = steps.join(small_side(sizes), group).filter(
        (F.col("_cum") - F.col("_c") < F.col("k")) & (F.col("k") <= F.col("_cum"))
    )
    total = (F.col("_cum_s") - F.col("_s")) + (F.col("k") - (F.col("_cum") - F.col("_c"))) * F.col(score)
    return cut.select(*group, (total / F.col("k")).alias("top_mean"))


def score_drift(scores: DataFrame, threshold: float = 0.5, score: str = "lapse_risk",
                group: Sequence[str] = ("as_of_date", "model_name")) -> DataFrame:
    """Per run and model: n, mean, median, top-decile mean, share at or above ``threshold``."""
    group = list(group)
    # Read by the moments, the median and the top-decile mean: computed once.
    s = scores.filter(F.col(score).isNotNull()).select(*group, score).persist()
    base = s.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg(F.when(F.col(score) >= F.lit(threshold), 1.0).otherwise(0.0)).alias("share_above"),
    )
    med = interpolated_quantiles(s, group, score, [0.5]).select(*group, F.col("edges")[0].alias("median_score"))
    top = top_fraction_mean(s, group, score).withColumnRenamed("top_mean", "top_decile_mean")
    return base.join(med, group).join(top, group).select(
        *group, "n", "mean_score", "median_score", "top_decile_mean", "share_above"
    )


def score_quantiles_approx(scores: DataFrame, qs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           score: str = "lapse_risk", group: Sequence[str] = ("as_of_date", "model_name"),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna sketch, rank error ``1/accuracy``)."""
    group = list(group)
    s = scores.filter(F.col(score).isNotNull())
    agg = s.groupBy(*group).agg(
        F.percentile_approx(score, [float(q) for q in qs], accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*group, F.inline(pairs)).select(*group, F.col("q").cast("double"), F.col("value").cast("double"))


def distinct_payers_approx(current_payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying policies per month of ``paid_date`` (HyperLogLog++)."""
    paid = current_payments.filter(F.col("status").isin("PAID", "REINSTATED") & F.col("paid_date").isNotNull())
    return paid.groupBy(F.trunc("paid_date", "month").alias("paid_month")).agg(
        F.approx_count_distinct("policy_id", rsd).cast("long").alias("payers")
    )


def stability_index(binned: DataFrame, group: Sequence[str]) -> DataFrame:
    """PSI per group of rows with a ``bin`` and a ``_side``, base or current."""
    counts = binned.groupBy(*group, "bin").agg(
        F.count_if(F.col("_side") == "base").alias("_nb"), F.count_if(F.col("_side") == "current").alias("_nc")
    )
    all_bins = Window.partitionBy(*group)
    totals = counts.withColumns({"n_base": F.sum("_nb").over(all_bins), "n_current": F.sum("_nc").over(all_bins)})
    e = F.greatest(F.lit(SHARE_FLOOR), F.when(F.col("n_base") > 0, F.col("_nb") / F.col("n_base")).otherwise(0.0))
    a = F.greatest(F.lit(SHARE_FLOOR), F.when(F.col("n_current") > 0, F.col("_nc") / F.col("n_current")).otherwise(0.0))
    return totals.withColumns({"e": e, "a": a}).groupBy(*group).agg(
        F.first("n_base").alias("n_base"),
        F.first("n_current").alias("n_current"),
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"),
    )


def population_stability(base: DataFrame, current: DataFrame, features: Sequence[str], n_bins: int = 10) -> DataFrame:
    """PSI per numeric feature with baseline decile edges and a NULL bin."""
    tagged = base.select(F.lit("base").alias("_side"), *features).unionByName(
        current.select(F.lit("current").alias("_side"), *features)
    )
    long = tagged.select(
        "_side",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])),
    )
    qs = [i / n_bins for i in range(1, n_bins)]
    edges = interpolated_quantiles(long.filter(F.col("_side") == "base"), ["feature"], "x", qs)
    binned = long.join(small_side(edges.select("feature", "edges")), "feature", "left").withColumn(
        "bin",
        F.when(F.col("x").isNull(), F.lit(n_bins)).otherwise(
            F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("x"))), F.lit(0))
        ),
    )
    return stability_index(binned, ["feature"])


def run_report(scores: DataFrame, snapshot_keys: DataFrame, performance: DataFrame, n_bins: int = 10) -> DataFrame:
    """Delivery, drift against the model's previous run, and realised performance per run and model.

    ``scores`` has one row per policy, run date and model, none without a
    score; ``snapshot_keys`` the distinct policies due on each run date;
    ``performance`` the realised metrics of the runs whose outcome is known.
    """
    run = ["as_of_date", "model_name"]
    scores = scores.select("policy_id", *run, "lapse_risk").persist()
    due = snapshot_keys.groupBy("as_of_date").agg(F.count(F.lit(1)).alias("_due"))
    runs = (
        scores.join(snapshot_keys.withColumn("_hit", F.lit(1)), ["policy_id", "as_of_date"], "left")
        .groupBy(*run).agg(F.count(F.lit(1)).alias("delivered"), F.count("_hit").alias("_met"), F.avg("lapse_risk").alias("mean_score"))
        .join(due, "as_of_date", "left")
        .withColumn("missing", F.coalesce(F.col("_due") - F.col("_met"), F.lit(0)))
    )
    edges = interpolated_quantiles(scores, run, "lapse_risk", [i / n_bins for i in range(1, n_bins)])
    # One row per run and model from here on.
    by_date = Window.partitionBy("model_name").orderBy("as_of_date")
    runs = runs.join(edges.select(*run, "edges"), run).withColumns({
        "previous_run": F.lag("as_of_date").over(by_date),
        "mean_change": F.col("mean_score") - F.lag("mean_score").over(by_date),
        "_edges": F.lag("edges").over(by_date),
    }).persist()
    # Every run is compared twice: with the one before it, and as the base of the next.
    compared = runs.where(F.col("previous_run").isNotNull())
    sides = compared.select("model_name", F.col("as_of_date").alias("_run"), "_edges", F.inline(F.array(
        F.struct(F.lit("base").alias("_side"), F.col("previous_run").alias("as_of_date")),
        F.struct(F.lit("current").alias("_side"), F.col("as_of_date")))))
    binned = scores.join(small_side(sides), run).select(
        F.col("_run").alias("as_of_date"), "model_name", "_side",
        F.size(F.filter("_edges", lambda edge: edge < F.col("lapse_risk"))).alias("bin"))
    drift = stability_index(binned, run).select(*run, F.col("psi").alias("score_psi"))
    realised = performance.select(
        *run, (F.col("positives") / F.col("n")).alias("surrender_rate"), "brier", "lift_at_decile")
    return runs.join(drift, run, "left").join(realised, run, "left").select(
        *run, "delivered", "missing", "previous_run", "mean_score", "mean_change", "score_psi",
        "surrender_rate", "brier", "lift_at_decile")


def category_mix_shift(base: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Share of every level on both dates, their difference and PSI term (NULL is a level)."""
    lb = unpivot_levels(base, features).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("_nb"))
    lc = unpivot_levels(current, features).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("_nc"))
    both = lb.join(lc, [lb.feature == lc.feature, lb.level.eqNullSafe(lc.level)], "full_outer").select(
        F.coalesce(lb.feature, lc.feature).alias("feature"),
        F.when(lb.feature.isNotNull(), lb.level).otherwise(lc.level).alias("level"),
        F.coalesce("_nb", F.lit(0)).alias("_nb"),
        F.coalesce("_nc", F.lit(0)).alias("_nc"),
    )
    # Every feature's levels cover all rows of a date, so the per-feature sum is the date's row count.
    per_feature = Window.partitionBy("feature")
    nb = F.sum("_nb").over(per_feature)
    nc = F.sum("_nc").over(per_feature)
    sb = F.when(nb > 0, F.col("_nb") / nb).otherwise(F.lit(0.0))
    sc = F.when(nc > 0, F.col("_nc") / nc).otherwise(F.lit(0.0))
    out = both.select("feature", "level", sb.cast("double").alias("share_base"), sc.cast("double").alias("share_current"))
    e = F.greatest(F.lit(SHARE_FLOOR), F.col("share_base"))
    a = F.greatest(F.lit(SHARE_FLOOR), F.col("share_current"))
    return out.select(
        "feature",
        "level",
        "share_base",
        "share_current",
        (F.col("share_current") - F.col("share_base")).alias("diff"),
        ((a - e) * F.log(a / e)).alias("psi_term"),
    )


def run_completeness(snapshots: DataFrame, current_scores: DataFrame) -> DataFrame:
    """Expected in-force keys against delivered scores per run date and model."""
    expected = snapshots.select("policy_id", "as_of_date").distinct()
    models = sorted(r[0] for r in current_scores.select("model_name").distinct().collect())
    delivered = current_scores.filter(F.col("lapse_risk").isNotNull()).select("policy_id", "as_of_date", "model_name")
    exp_by_model = expected.withColumn("model_name", F.explode(F.array(*[F.lit(m) for m in models])))
    flagged = exp_by_model.join(
        delivered.withColumn("_hit", F.lit(1)), ["policy_id", "as_of_date", "model_name"], "left"
    )
    exp_counts = flagged.groupBy("as_of_date", "model_name").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(F.col("_hit").isNull()).alias("missing")
    )
    dates = expected.select("as_of_date").distinct()
    grid = dates.withColumn("model_name", F.explode(F.array(*[F.lit(m) for m in models])))
    deliv = current_scores.groupBy("as_of_date", "model_name").agg(
        F.count_if(F.col("lapse_risk").isNotNull()).alias("delivered"),
        F.count_if(F.col("lapse_risk").isNull()).alias("null_scores"),
    )
    unexpected = delivered.join(expected, ["policy_id", "as_of_date"], "left_anti").groupBy(
        "as_of_date", "model_name"
    ).agg(F.count(F.lit(1)).alias("unexpected"))
    out = (
        grid.join(exp_counts, ["as_of_date", "model_name"], "left")
        .join(deliv, ["as_of_date", "model_name"], "left")
        .join(unexpected, ["as_of_date", "model_name"], "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "as_of_date",
        "model_name",
        F.coalesce("expected", zero).alias("expected"),
        F.coalesce("delivered", zero).alias("delivered"),
        F.coalesce("missing", zero).alias("missing"),
        F.coalesce("unexpected", zero).alias("unexpected"),
        F.coalesce("null_scores", zero).alias("null_scores"),
    )


def premium_persistency(current_payments: DataFrame) -> DataFrame:
    """Billed and collected premium per policy and calendar year of the due date.

    Over current payment versions: ``billed`` sums billed amounts, ``collected``
    sums paid amounts of PAID or REINSTATED versions, and ``persistency`` is
    collected over billed (NULL when nothing was billed).  A grouped
    aggregate, pre-reduced map-side, so a group policy is no hot spot.
    """
    paid_like = F.col("status").isin("PAID", "REINSTATED")
    agg = current_payments.groupBy("policy_id", F.year("due_date").alias("due_year")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("billed_amount").alias("billed"),
        F.sum(F.when(paid_like, F.coalesce(F.col("paid_amount"), F.lit(0.0))).otherwise(F.lit(0.0))).alias("collected"),
    )
    return agg.select(
        "policy_id",
        F.col("due_year").cast("int").alias("due_year"),
        "n_payments",
        "billed",
        "collected",
        F.when(F.col("billed") != 0, F.col("collected") / F.col("billed")).alias("persistency"),
    )
