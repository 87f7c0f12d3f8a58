"""Rare-event metrics over scored rows, for many groups in one job.

Every metric takes the group columns (for example model and split) so that
all models and splits are evaluated together.  Ranking metrics first collapse
rows to one row per distinct score (a partial aggregation, so the shuffle
carries at most one row per score per task), then run exact running sums
over the distinct scores with ``rank_rows``.  Top-k metrics locate the cut
score from those running counts and only rank the rows tied at the cut.

Average precision and ROC area only change at scores with an event.  Where no
more is asked, the other scores are counted in place and never ranked.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.functions.numeric import ratio_or_inf
from lapselens.operators.ranking import ROWS_PER_BUCKET, rank_rows
from lapselens.runtime import ship_library, small_side

Y = "y_true"
P = "y_prob"


def _pos(label: str) -> Column:
    return F.when(F.col(label) == 1, F.lit(1)).otherwise(F.lit(0)).cast("long")


def _event_scores(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Rows by score, without most scores that have no event.

    ``_passed`` counts the rows at scores left out above this one.  A score may
    come several times, each with its own part of the rows.
    """
    group = list(group)
    rows = df.select(*group, F.col(score).cast("double").alias(score), _pos(label).alias("pos"),
                     (F.monotonically_increasing_id() % 1024).alias("_tie"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [part for part in batches if len(part)]
        for _, own in pd.concat(parts).groupby(group, dropna=False) if parts else ():
            order = np.argsort(-own[score].to_numpy(), kind="stable")
            scores, tp = own[score].to_numpy()[order], np.cumsum(own["pos"].to_numpy()[order])
            ends = np.flatnonzero(np.append(scores[1:] != scores[:-1], True))
            pos = np.diff(tp[ends], prepend=0)
            neg = np.diff(ends + 1, prepend=0) - pos
            # The outermost scores may go on in the neighbouring range, with events there.
            kept = np.flatnonzero((pos > 0) | np.isin(np.arange(len(ends)), (0, len(ends) - 1)))
            passed = np.diff(np.cumsum(neg)[kept], prepend=0) - neg[kept]
            found = own[group].iloc[np.zeros(len(kept), int)].reset_index(drop=True)
            yield found.assign(**{score: scores[ends[kept]], "pos": pos[kept], "neg": neg[kept], "_passed": passed})

    ship_library(df.sparkSession)
    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in group)
    # The tie-break spreads a score that very many rows share.
    ranges = rows.repartitionByRange(rows.count() // ROWS_PER_BUCKET + 1, *group, score, "_tie").drop("_tie")
    return ranges.mapInPandas(run, f"{kinds}, `{score}` double, pos long, neg long, _passed long")


def score_steps(df: DataFrame, group: Sequence[str], score: str = P, label: str = Y, events_only: bool = False) -> DataFrame:
    """One row per (group, distinct score), highest score first.

    Columns: ``pos``/``neg`` rows at the score, ``tp``/``fp`` running sums
    including the score, ``cnt`` = pos + neg, ``cum`` = tp + fp, and the group
    totals ``p_tot`` and ``n_tot``.  The collapsed table is cached: it is
    read by the ranking and by the group totals.

    ``events_only`` leaves out most scores without an event, which
    ``ranking_summary`` does not need; the running sums still count their rows.
    Scores and whole-number group columns must not be NULL then, and ``df``
    should be written already: it is read twice, and its order breaks ties.
    """
    group = list(group)
    if not group:
        raise ValueError("score_steps needs at least one group column")
    if events_only:
        collapsed = _event_scores(df, group, score, label).groupBy(*group, score).agg(
            F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(F.col("neg") + F.col("_passed")).alias("_fp"))
    else:
        collapsed = df.groupBy(*group, score).agg(F.sum(_pos(label)).alias("pos"), F.sum(1 - _pos(label)).alias("neg"))
        collapsed = collapsed.withColumn("_fp", F.col("neg"))
    collapsed = collapsed.persist()
    n_distinct = collapsed.count()
    steps = rank_rows(
        collapsed, [(score, False)], group, rank_col="_step", running_sums={"tp": "pos", "fp": "_fp"},
        n_rows=n_distinct,
    )
    totals = collapsed.groupBy(*group).agg(F.sum("pos").alias("p_tot"), F.sum("_fp").alias("n_tot"))
    # One row per group, however many scores there are: joining the steps by group would give each group one task.
    steps = steps.drop("_fp").join(small_side(totals), group)
    return steps.withColumn("cnt", F.col("pos") + F.col("neg")).withColumn(
        "cum", F.col("tp") + F.col("fp")
    )


def _ap_terms(steps: DataFrame) -> Column:
    return F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))


def _roc_terms(steps: DataFrame) -> Column:
    return F.col("pos") * (F.col("n_tot") - F.col("fp") + F.col("neg") / 2.0)


def ranking_summary(steps: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: ``n``, ``positives``, ``pr_auc`` and ``roc_auc`` from score steps."""
    agg = steps.groupBy(*group).agg(
        F.first("p_tot").alias("p_tot"),
        F.first("n_tot").alias("n_tot"),
        F.sum(_ap_terms(steps)).alias("_ap"),
        F.sum(_roc_terms(steps)).alias("_roc"),
    )
    return agg.select(
        *group,
        (F.col("p_tot") + F.col("n_tot")).alias("n"),
        F.col("p_tot").alias("positives"),
        F.when(F.col("p_tot") > 0, F.col("_ap") / F.col("p_tot")).otherwise(F.lit(0.0)).alias("pr_auc"),
        F.when(
            (F.col("p_tot") > 0) & (F.col("n_tot") > 0), F.col("_roc") / (F.col("p_tot") * F.col("n_tot"))
        ).otherwise(F.lit(float("nan"))).alias("roc_auc"),
    )


def average_precision(df: DataFrame, group: Sequence[str], score: str = P, label: str = Y) -> DataFrame:
    """Step-wise average precision (``pr_auc``); tied scores share one threshold."""
    s = ranking_summary(score_steps(df, group, score, label), group)
    return s.select(*group, F.col("n").cast("long"), F.col("positives").cast("long"), "pr_auc")


def roc_auc(df: DataFrame, group: Sequence[str], score: str = P, label: str = Y) -> DataFrame:
    """ROC area with ties at half credit; NaN unless both classes occur."""
    s = ranking_summary(score_steps(df, group, score, label), group)
    return s.select(*group, "roc_auc")


def brier_score(df: DataFrame, group: Sequence[str], score: str = P, label: str = Y) -> DataFrame:
    """Mean squared error of the probability."""
    return df.groupBy(*group).agg(
        F.avg(F.pow(F.col(score) - F.col(label).cast("double"), 2)).alias("brier")
    )


def top_k_positives(
    df: DataFrame,
    group: Sequence[str],
    k_frac: float | None,
    keys: Sequence[str],
    score: str = P,
    label: str = Y,
    steps: DataFrame | None = None,
    k_rows: int | None = None,
) -> DataFrame:
    """Per group ``n``, ``k`` and ``top_positives``: positives among the first k rows.

    ``k`` is ``max(1, n * k_frac rounded half to even)``, or ``min(n, k_rows)``
    when ``k_rows`` is given.
    Rows are ordered by score descending, ties by ``keys`` ascending.  The cut
    score comes from the distinct-score running counts; only rows tied at the
    cut are ranked by key, so no task sorts the whole group.
    """
    group = list(group)
    steps = steps if steps is not None else score_steps(df, group, score, label)
    n = F.col("p_tot") + F.col("n_tot")
    if k_rows is not None:
        # A fixed list size: the first k_rows rows, or all rows of a smaller group.
        k = F.least(n, F.lit(int(k_rows))).cast("long")
    else:
        k = F.greatest(F.lit(1), F.bround(n * F.lit(float(k_frac)), 0).cast("long"))
    cut = (
        steps.withColumn("n", n.cast("long")).withColumn("k", k)
        .filter((F.col("cum") - F.col("cnt") < F.col("k")) & (F.col("k") <= F.col("cum")))
        .select(
            *group,
            F.col(score).alias("_cut_score"),
            (F.col("k") - (F.col("cum") - F.col("cnt"))).alias("_m"),
            (F.col("tp") - F.col("pos")).alias("_pos_before"),
            "n",
            "k",
        )
    )
    cut = small_side(cut)
    ties = df.join(cut, group).filter(F.col(score) == F.col("_cut_score"))
    ties = ties.select(*group, *keys, label, "_m")
    ranked = rank_rows(ties, [(k, True) for k in keys], group, rank_col="_tie_rank", spread_ties=True)
    tie_pos = ranked.groupBy(*group).agg(
        F.sum(F.when(F.col("_tie_rank") <= F.col("_m"), _pos(label)).otherwise(0)).alias("_tie_pos")
    )
    return cut.join(tie_pos, group, "left").select(
        *group,
        "n",
        "k",
        (F.col("_pos_before") + F.coalesce(F.col("_tie_pos"), F.lit(0))).alias("top_positives"),
    )


def precision_at_k(
    df: DataFrame, group: Sequence[str], keys: Sequence[str], k_frac: float = 0.1, score: str = P, label: str = Y
) -> DataFrame:
    """Event rate among the first ``k`` rows by score (ties by ``keys``)."""
    t = top_k_positives(df, group, k_frac, keys, score, label)
    return t.select(*group, "k", (F.col("top_positives") / F.col("k")).alias("precision"))


def lift_at_decile(
    df: DataFrame, group: Sequence[str], keys: Sequence[str], score: str = P, label: str = Y
) -> DataFrame:
    """Base rate, top-decile rate and their ratio (infinite at zero base rate)."""
    t = top_k_positives(df, group, 0.1, keys, score, label)
    base = df.groupBy(*group).agg(F.avg(F.col(label).cast("double")).alias("base_rate"))
    out = t.join(base, list(group)).select(
        *group, "base_rate", (F.col("top_positives") / F.col("k")).alias("top_decile_rate")
    )
    return out.withColumn("lift", ratio_or_inf(F.col("top_decile_rate"), F.col("base_rate")))


def classification_report(
    df: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    k_frac: float = 0.1,
    score: str = P,
    label: str = Y,
) -> DataFrame:
    """The seven-value rare-event report per group, sharing one score pass.

    Columns: ``n``, ``pr_auc``, ``roc_auc``, ``brier``, ``precision_at_10``
    (precision at ``k_frac``), ``base_rate``, ``top_decile_rate``, ``lift_at_decile``.
    """
    group = list(group)
    steps = score_steps(df, group, score, label).persist()
    summary = ranking_summary(steps, group)
    base = df.groupBy(*group).agg(
        F.avg(F.col(label).cast("double")).alias("base_rate"),
        F.avg(F.pow(F.col(score) - F.col(label).cast("double"), 2)).alias("brier"),
    )
    top = top_k_positives(df, group, 0.1, keys, score, label, steps=steps)
    out = summary.join(base, group).join(
        top.select(*group, (F.col("top_positives") / F.col("k")).alias("top_decile_rate")), group
    )
    if abs(k_frac - 0.1) > 1e-12:
        pk = top_k_positives(df, group, k_frac, keys, score, label, steps=steps)
        out = out.join(pk.select(*group, (F.col("top_positives") / F.col("k")).alias("precision_at_10")), group)
    else:
        out = out.withColumn("precision_at_10", F.col("top_decile_rate"))
    return out.select(
        *group,
        F.col("n").cast("long").alias("n"),
        "pr_auc",
        "roc_auc",
        "brier",
        "precision_at_10",
        "base_rate",
        "top_decile_rate",
        ratio_or_inf(F.col("top_decile_rate"), F.col("base_rate")).alias("lift_at_decile"),
    )


def compare_models(df: DataFrame, split_col: str = "split", model_col: str = "model_name", score: str = P, label: str = Y) -> DataFrame:
    """AP, ROC-AUC and Brier per (split, model) with a rank by AP within the split."""
    group = [split_col, model_col]
    summary = ranking_summary(score_steps(df, group, score, label), group)
    brier = brier_score(df, group, score, label)
    out = summary.join(brier, group)
    w = Window.partitionBy(split_col).orderBy(F.col("pr_auc").desc())
    return out.select(
        split_col, model_col, "pr_auc", "roc_auc", "brier", F.rank().over(w).cast("int").alias("pr_auc_rank")
    )


def auc_difference(pairs: DataFrame, group: Sequence[str], challenger: str, baseline: str, label: str = Y) -> DataFrame:
    """Difference in ROC area of two scores of the same rows, with its standard error and 95 % interval.

    Each row's part is the share of the other class that it is ranked rightly
    against, and its variance over both classes gives the error of the paired
    difference (DeLong's method).  Rows with equal scores have equal parts, so
    they are counted before anything is looked up.
    """
    group = list(group)
    cells = pairs.groupBy(*group, label, challenger, baseline).agg(F.count(F.lit(1)).alias("_n"))
    for i, score in enumerate((challenger, baseline)):
        below = F.try_divide(F.col("n_tot") - F.col("fp") + F.col("neg") / 2, "n_tot")
        above = F.try_divide(F.col("tp") - F.col("pos") / 2, "p_tot")
        shares = score_steps(pairs, group, score, label).select(*group, score, below.alias(f"_below{i}"), above.alias(f"_above{i}"))
        cells = cells.join(small_side(shares), [*group, score])
    positive = F.col(label) == 1
    part = F.when(positive, F.col("_below0") - F.col("_below1")).otherwise(F.col("_above0") - F.col("_above1"))
    cells = cells.select(*group, positive.alias("_positive"), "_n", part.alias("_part")).persist()
    # Two rows per group from here on.
    means = cells.groupBy(*group, "_positive").agg(F.sum("_n").alias("_rows"), (F.sum(F.col("_n") * F.col("_part")) / F.sum("_n")).alias("_mean"))
    spread = F.sum(F.col("_n") * F.pow(F.col("_part") - F.col("_mean"), 2))
    classes = cells.join(small_side(means), [*group, "_positive"]).groupBy(*group, "_positive", "_rows", "_mean").agg(spread.alias("_spread"))
    error = F.try_divide(F.col("_spread"), (F.col("_rows") - 1) * F.col("_rows"))
    out = classes.withColumn("_error", error).groupBy(*group).agg(
        F.sum("_rows").alias("n"), F.coalesce(F.sum(F.when(F.col("_positive"), F.col("_rows"))), F.lit(0)).cast("long").alias("positives"),
        F.max(F.when(F.col("_positive"), F.col("_mean"))).alias("auc_difference"),
        F.when(F.count("_error") == 2, F.sqrt(F.sum("_error"))).alias("std_error"))
    half = 1.96 * F.col("std_error")
    return out.select(*group, "n", "positives", "auc_difference", "std_error",
                      (F.col("auc_difference") - half).alias("ci_low"), (F.col("auc_difference") + half).alias("ci_high"))


def pr_curve(df: DataFrame, group: Sequence[str], score: str = P, label: str = Y) -> DataFrame:
    """Precision and recall at every distinct score, plus the (recall 0, precision 1) end point."""
    group = list(group)
    steps = score_steps(df, group, score, label)
    points = steps.select(
        *group,
        F.col(score).cast("double").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("p_tot") > 0, F.col("tp") / F.col("p_tot")).alias("recall"),
    )
    ends = steps.select(*group).distinct().select(
        *group,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def lift_table(
    df: DataFrame, group: Sequence[str], keys: Sequence[str], n_bins: int = 10, score: str = P, label: str = Y
) -> DataFrame:
    """Event rate, count and lift per rank bin ``D1..Dn`` (D1 highest scores).

    For rank ``r`` of ``n`` rows, ``bin = max(1, ceil((r-1)*B/(n-1)))`` in
    integer arithmetic (1 when ``n`` is 1).
    """
    group = list(group)
    ranked = rank_rows(
        df.select(*group, *keys, score, label), [(score, False)] + [(k, True) for k in keys], group, spread_ties=True
    )
    counts = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col(label).cast("double")).alias("_base")
    )
    bin_expr = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.expr("cast(((rank - 1) * {b} + _n - 2) div (_n - 1) as int)".format(b=int(n_bins))))
    )
    binned = ranked.join(small_side(counts), group).withColumn("_bin", bin_expr)
    agg = binned.groupBy(*group, "_bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col(label).cast("double")).alias("event_rate"),
        F.first("_base").alias("_base"),
    )
    return agg.select(
        *group,
        F.concat(F.lit("D"), F.col("_bin").cast("string")).alias("decile"),
        "count",
        "event_rate",
        ratio_or_inf(F.col("event_rate"), F.col("_base")).alias("lift"),
    )


def interpolated_quantiles(
    df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float], name: str = "edges"
) -> DataFrame:
    """Per group, an array of linearly interpolated quantiles of ``value``.

    Position ``q*(n-1)`` in ascending order, interpolating between the two
    neighbouring values; ``q`` is taken as a fraction, so a position that is a
    whole number is exactly that value.  Values are first collapsed to distinct values with
    counts, and only the few order statistics needed are looked up, so no
    task buffers a whole group.
    """
    group = list(group)
    base = df.filter(F.col(value).isNotNull())
    distinct = base.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = rank_rows(distinct, [(value, True)], group, rank_col="_r", running_sums={"_cum": "_c"})
    sizes = base.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [Fraction(q).limit_denominator(1_000_000) for q in qs]
    q_arr = F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(q.numerator).cast("long").alias("_up"),
                               F.lit(q.denominator).cast("long").alias("_down")) for i, q in enumerate(fractions)])
    wanted = sizes.select(*group, "_n", F.inline(q_arr)).withColumn("_at", F.col("_up") * (F.col("_n") - 1))
    wanted = wanted.withColumn("_lo", F.expr("_at div _down")).withColumn("_part", F.col("_at") % F.col("_down") / F.col("_down"))
    wanted = wanted.withColumn("_hi", F.col("_lo") + F.when(F.col("_part") > 0, 1).otherwise(0))
    needed = wanted.select(*group, F.explode(F.array("_lo", "_hi")).alias("_idx")).distinct()
    located = ranked.select(*group, value, "_c", "_cum").join(small_side(needed), group).filter(
        (F.col("_cum") - F.col("_c") <= F.col("_idx")) & (F.col("_idx") < F.col("_cum"))
    )
    vals = located.select(*group, "_idx", F.col(value).cast("double").alias("_v"))
    lo = vals.select(*group, F.col("_idx").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = vals.select(*group, F.col("_idx").alias("_hi"), F.col("_v").alias("_vhi"))
    edges = wanted.join(lo, group + ["_lo"]).join(hi, group + ["_hi"])
    edges = edges.withColumn(
        "_e", F.col("_vlo") + F.col("_part") * (F.col("_vhi") - F.col("_vlo"))
    )
    return edges.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_qi", "_e"))), lambda s: s["_e"]).alias(name),
        F.first("_n").alias("n"),
    )


def calibration_table(df: DataFrame, group: Sequence[str], n_bins: int = 10, score: str = P, label: str = Y) -> DataFrame:
    """Mean score and event rate per score-quantile bin (equal scores share a bin)."""
    group = list(group)
    qs = [i / n_bins for i in range(n_bins + 1)]
    edges = interpolated_quantiles(df, group, score, qs)
    inner = edges.select(*group, F.slice("edges", 2, n_bins - 1).alias("_inner"))
    binned = df.join(small_side(inner), group).withColumn(
        "bin", F.size(F.filter("_inner", lambda e: e < F.col(score))).cast("int")
    )
    return binned.groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col(score)).alias("mean_pred"),
        F.avg(F.col(label).cast("double")).alias("frac_pos"),
    )
