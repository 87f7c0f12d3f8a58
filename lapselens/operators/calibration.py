"""Probability calibration: temperature scaling and isotonic regression.

Class weighting inflates scores, so calibrated probabilities are fit on the
validation split.  Both fits first collapse rows to distinct (score, label)
counts, which is a partial aggregation; the optimisation then runs as a few
small distributed aggregates (temperature) or Spark ML's parallel
pool-adjacent-violators (isotonic).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.functions.numeric import sigmoid

EPS = 1e-6


def _clipped_logit(p: Column) -> Column:
    c = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return F.log(c / (F.lit(1.0) - c))


def _log_loss(prob: Column, y: Column) -> Column:
    c = F.least(F.greatest(prob, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.log(c) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - c))


def fit_temperature(
    df: DataFrame, group: Sequence[str], score: str = "y_prob", label: str = "y_true", iters: int = 200
) -> DataFrame:
    """Per group, the temperature ``T`` minimising mean log loss of ``sigmoid(logit/T)``.

    The loss is convex in ``a = 1/T``; Newton steps on ``a`` are computed with
    one grouped aggregate each over the collapsed (score, label) counts.
    """
    group = list(group)
    counts = (
        df.groupBy(*group, score, label)
        .agg(F.count(F.lit(1)).alias("_w"))
        .withColumn("_l", _clipped_logit(F.col(score)))
        .withColumn("_y", F.col(label).cast("double"))
        .persist()
    )
    keys = [tuple(r) for r in counts.select(*group).distinct().collect()]
    a = {k: 1.0 for k in keys}

    def key_text(values) -> str:
        return "\u0001".join("" if v is None else str(v) for v in values)

    row_key = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in group])
    for _ in range(iters):
        if not a:
            break
        a_map = F.create_map(*[x for k, v in a.items() for x in (F.lit(key_text(k)), F.lit(v))])
        cur = a_map[row_key]
        p = sigmoid(cur * F.col("_l"))
        stats = counts.groupBy(*group).agg(
            F.sum(F.col("_w") * (p - F.col("_y")) * F.col("_l")).alias("g"),
            F.sum(F.col("_w") * p * (F.lit(1.0) - p) * F.col("_l") * F.col("_l")).alias("h"),
        ).collect()
        moved = 0.0
        for r in stats:
            k = tuple(r[c] for c in group)
            if r["h"] and r["h"] > 0:
                new = a[k] - r["g"] / r["h"]
                new = max(new, a[k] / 10.0, 1e-6)
                moved = max(moved, abs(new - a[k]) / max(abs(a[k]), 1e-12))
                a[k] = new
        if moved < 1e-9:
            break
    else:
        raise RuntimeError(f"no temperature found in {iters} steps; the outcomes may be told apart by the scores alone")
    counts.unpersist()
    rows = [(*k, 1.0 / v) for k, v in a.items()]
    return df.sparkSession.createDataFrame(rows, [*group, "temperature"]) if rows else df.sparkSession.createDataFrame(
        [], ", ".join(f"{c} string" for c in group) + ", temperature double"
    )


def temperature_report(df: DataFrame, model_col: str = "model_name", split_col: str = "split") -> DataFrame:
    """Temperature per model (fit on val) with val log loss and test Brier before and after."""
    val = df.filter(F.col(split_col) == "val")
    temps = fit_temperature(val, [model_col])
    models = df.select(model_col).distinct()
    scored = df.join(temps, model_col, "left").withColumn(
        "_cal", sigmoid(_clipped_logit(F.col("y_prob")) / F.col("temperature"))
    )
    y = F.col("y_true").cast("double")
    is_val = F.col(split_col) == "val"
    is_test = F.col(split_col) == "test"
    clipped = F.least(F.greatest(F.col("y_prob"), F.lit(EPS)), F.lit(1 - EPS))
    agg = scored.groupBy(model_col).agg(
        F.first("temperature", ignorenulls=True).alias("temperature"),
        F.avg(F.when(is_val, _log_loss(clipped, y))).alias("val_log_loss_before"),
        F.avg(F.when(is_val, _log_loss(F.col("_cal"), y))).alias("val_log_loss_after"),
        F.avg(F.when(is_test, F.pow(F.col("y_prob") - y, 2))).alias("test_brier_before"),
        F.avg(F.when(is_test, F.pow(F.col("_cal") - y, 2))).alias("test_brier_after"),
    )
    return models.join(agg, model_col, "left")


def isotonic_fit(df: DataFrame, group: Sequence[str], score: str = "y_prob", label: str = "y_true") -> DataFrame:
    """Non-decreasing least-squares map from score to event rate, per group.

    One row per group and distinct score: ``n``, ``positives`` and the fitted
    ``calibrated`` value.  Rows are collapsed to distinct scores (weight = row
    count, target = event rate), then Spark ML's isotonic regression runs per
    group; groups are few (models), each fit is distributed.
    """
    group = list(group)
    collapsed = (
        df.groupBy(*group, score)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positives"))
        .withColumn("_rate", F.col("positives") / F.col("n"))
        .withColumn("_w", F.col("n").cast("double"))
        .persist()
    )
    assembler = VectorAssembler(inputCols=[score], outputCol="_x")
    pieces = []
    for key in collapsed.select(*group).distinct().collect():
        cond = F.lit(True)
        for c in group:
            cond = cond & (F.col(c) == F.lit(key[c]))
        part = assembler.transform(collapsed.filter(cond))
        model = IsotonicRegression(
            featuresCol="_x", labelCol="_rate", weightCol="_w", predictionCol="calibrated", isotonic=True
        ).fit(part)
        pieces.append(model.transform(part).select(*group, F.col(score).cast("double"), "n", "positives", "calibrated"))
    if not pieces:
        return collapsed.select(*group, score, "n", "positives", F.col("_rate").alias("calibrated")).limit(0)
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


# Parts of the score range by which scores meet the segments of a map.
SCORE_CELLS = 1024


def _cell(score: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(SCORE_CELLS - 1.0), score * SCORE_CELLS)).cast("int")


def probability_map(df: DataFrame, score: str = "y_prob", label: str = "y_true") -> DataFrame:
    """The non-decreasing least-squares map from score to event rate, as straight segments.

    One row per segment: ``start`` and ``end`` of its scores (the end not
    included; the outermost are open) and the probability at both.  Between
    neighbouring learned scores the map is linear, beyond them it stays level.
    Empty for no rows.
    """
    fitted = isotonic_fit(df.withColumn("_all", F.lit(1)), ["_all"], score, label)
    # A block of equal values is told by its first and last score.
    blocks = fitted.groupBy("calibrated").agg(F.min(score).alias("low"), F.max(score).alias("high"))
    ends = blocks.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("start"), F.col("calibrated").alias("from"))
    # As many rows as the map has corners.
    order = Window.orderBy("start")
    corners = ends.select("start", "from", F.lead("start").over(order).alias("end"), F.lead("from").over(order).alias("to"),
                          F.row_number().over(order).alias("place"))
    inf = F.lit(float("inf"))
    inner = corners.select("start", F.coalesce("end", inf).alias("end"), "from", F.coalesce("to", "from").alias("to"))
    return inner.union(corners.filter("place = 1").select(-inf, "start", "from", "from"))


def look_up_probability(rows: DataFrame, learned: DataFrame, score: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the value of a ``probability_map`` at each row's score; rows without one are left out."""
    cells = learned.withColumn("_cell", F.explode(F.sequence(_cell(F.col("start")), _cell(F.col("end")))))
    x = F.col(score)
    share = F.when(F.col("from") == F.col("to"), 0.0).otherwise((x - F.col("start")) / (F.col("end") - F.col("start")))
    found = rows.withColumn("_cell", _cell(x)).join(cells, "_cell").filter((x >= F.col("start")) & (x < F.col("end")))
    return found.select(*rows.columns, (F.col("from") + share * (F.col("to") - F.col("from"))).alias(out_col))
