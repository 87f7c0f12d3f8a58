"""Train-only feature encoders: vocabularies, moments, encodings, design vectors.

Encoder state is fitted on the training split only and is model-sized (a few
entries per category level), so it is collected once and applied to every row
as literal maps and arrays that stay inside whole-stage codegen.  Category ids
alone can also be looked up by joins, which suits vocabularies of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapselens import config
from lapselens.operators.portfolio import unpivot_levels
from lapselens.runtime import small_side


def fit_vocabulary(train: DataFrame, cat_cols: Sequence[str] = config.CAT_COLS) -> DataFrame:
    """Category-to-id maps: NULL becomes ``__NA__``; sorted values get ids 1, 2, ...

    Strings sort by code point (Spark compares UTF-8 bytes), so ``__NA__``
    falls after capitals and before lower case.  Each feature also gets
    ``__UNK__`` with id 0.  One row per (feature, value).
    """
    long = unpivot_levels(train, cat_cols).select(
        "feature", F.coalesce(F.col("level"), F.lit(config.NULL_TOKEN)).alias("value")
    )
    levels = long.filter(F.col("value") != F.lit(config.UNKNOWN_TOKEN)).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    known = levels.select("feature", "value", F.row_number().over(w).cast("long").alias("id"))
    spark = train.sparkSession
    unk = spark.createDataFrame([(c, config.UNKNOWN_TOKEN, 0) for c in cat_cols], "feature string, value string, id bigint")
    return unk.unionByName(known)


def fit_moments(train: DataFrame, num_cols: Sequence[str] = config.NUM_COLS) -> DataFrame:
    """Mean and population std of non-NULL finite values per numeric feature.

    ``std`` is 1 when it is 0, not finite, or there is no value; ``mean`` is
    NULL when there is no value.  One aggregate pass for all features.
    """
    aggs = []
    for c in num_cols:
        x = F.col(c).cast("double")
        ok = F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
        aggs += [F.avg(ok).alias(f"{c}__mean"), F.stddev_pop(ok).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(
                    F.col(f"{c}__std").isNull()
                    | F.isnan(F.col(f"{c}__std"))
                    | (F.col(f"{c}__std") == 0)
                    | (F.abs(F.col(f"{c}__std")) == F.lit(float("inf"))),
                    F.lit(1.0),
                ).otherwise(F.col(f"{c}__std")).alias("std"),
            )
            for c in num_cols
        ]
    )
    return wide.select(F.inline(rows))


def category_cardinalities(vocab: DataFrame, cat_cols: Sequence[str] = config.CAT_COLS, emb_dim: int = config.EMB_DIM) -> DataFrame:
    """Vocabulary size per feature (``__UNK__`` included) and implied embedding width."""
    pos = F.create_map(*[x for i, c in enumerate(cat_cols) for x in (F.lit(c), F.lit(i + 1))])
    card = vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("cardinality"))
    return card.select(
        pos[F.col("feature")].cast("int").alias("position"),
        "feature",
        "cardinality",
        F.least(F.lit(emb_dim), F.greatest(F.lit(2), F.floor((F.col("cardinality") + 1) / 2))).cast("int").alias("emb_dim"),
    )


def class_weights(train: DataFrame, target: str = "y_surrender_next") -> DataFrame:
    """Balanced weights ``n / (2 n_class)`` and network weights (positives ``neg/max(pos,1)``)."""
    y = F.col(target)
    agg = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("n_pos"),
        F.count_if(y == 0).alias("n_neg"),
    )
    rows = F.array(
        F.struct(F.lit(0).alias("class"), F.col("n_neg").alias("n_class"), F.lit(1.0).alias("network_weight")),
        F.struct(
            F.lit(1).alias("class"),
            F.col("n_pos").alias("n_class"),
            (F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1))).alias("network_weight"),
        ),
    )
    out = agg.select("n", F.inline(rows))
    return out.select(
        F.col("class").cast("int"),
        F.col("n_class").cast("long"),
        F.when(F.col("n_class") > 0, F.col("n") / (2.0 * F.col("n_class"))).alias("balanced_weight"),
        F.col("network_weight").cast("double"),
    )


@dataclass
class FittedEncoders:
    """Collected encoder state: vocabularies, moments and one-hot levels."""

    cat_cols: list[str]
    num_cols: list[str]
    vocab: dict[str, dict[str, int]]
    mean: dict[str, float | None]
    std: dict[str, float]
    onehot_levels: dict[str, list[str]] = field(default_factory=dict)
    onehot_has_null: dict[str, bool] = field(default_factory=dict)

    @staticmethod
    def fit(train: DataFrame, cat_cols: Sequence[str] = config.CAT_COLS, num_cols: Sequence[str] = config.NUM_COLS) -> FittedEncoders:
        """Fit on training rows; collects only model-sized state.

        Ids and one-hot slots follow from one list of the levels that occur.  Without ``cat_cols`` only the moments are fitted.
        """
        cat_cols, num_cols = list(cat_cols), list(num_cols)
        levels: dict[str, list[str | None]] = {c: [] for c in cat_cols}
        if cat_cols:
            for r in unpivot_levels(train, cat_cols).select("feature", "level").distinct().collect():
                levels[r["feature"]].append(r["level"])
        # Texts sort by code point here as in ``fit_vocabulary``, whose ids these are.
        vocab = {}
        for c, found in levels.items():
            found.sort(key=lambda x: (x is not None, x))
            values = {config.NULL_TOKEN if x is None else x for x in found} - {config.UNKNOWN_TOKEN}
            vocab[c] = {config.UNKNOWN_TOKEN: 0} | {x: i for i, x in enumerate(sorted(values), 1)}
        onehot = {c: [x for x in found if x is not None] for c, found in levels.items()}
        has_null = {c: None in found for c, found in levels.items()}
        moments = {r["feature"]: (r["mean"], r["std"]) for r in fit_moments(train, num_cols).collect()}
        return FittedEncoders(
            cat_cols,
            num_cols,
            vocab,
            {k: v[0] for k, v in moments.items()},
            {k: v[1] for k, v in moments.items()},
            onehot,
            has_null,
        )

    def to_rows(self) -> dict[str, list[tuple]]:
        """Encoder state as plain rows, for saving as tables."""
        return {
            "vocabulary": [(f, v, i) for f, m in self.vocab.items() for v, i in m.items()],
            "moments": [(c, self.mean[c], self.std[c]) for c in self.num_cols],
            "onehot": [(c, lvl, j) for c in self.cat_cols for j, lvl in enumerate(self.onehot_levels[c])]
            + [(c, None, -1) for c in self.cat_cols if self.onehot_has_null[c]],
            "columns": [("cat", c, j) for j, c in enumerate(self.cat_cols)]
            + [("num", c, j) for j, c in enumerate(self.num_cols)],
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder state as small Parquet tables under ``path``."""
        rows = self.to_rows()
        spark.createDataFrame(rows["vocabulary"], "feature string, value string, id bigint").coalesce(1).write.mode("errorifexists").parquet(f"{path}/vocabulary")
        spark.createDataFrame(rows["moments"], "feature string, mean double, std double").coalesce(1).write.mode("errorifexists").parquet(f"{path}/moments")
        spark.createDataFrame(rows["onehot"], "feature string, level string, slot int").coalesce(1).write.mode("errorifexists").parquet(f"{path}/onehot")
        spark.createDataFrame(rows["columns"], "kind string, name string, position int").coalesce(1).write.mode("errorifexists").parquet(f"{path}/columns")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FittedEncoders:
        """Read encoder state written by ``save``."""
        cols = sorted(spark.read.parquet(f"{path}/columns").collect(), key=lambda r: (r["kind"], r["position"]))
        cat_cols = [r["name"] for r in cols if r["kind"] == "cat"]
        num_cols = [r["name"] for r in cols if r["kind"] == "num"]
        vocab: dict[str, dict[str, int]] = {c: {} for c in cat_cols}
        for r in spark.read.parquet(f"{path}/vocabulary").collect():
            vocab[r["feature"]][r["value"]] = int(r["id"])
        mean, std = {}, {}
        for r in spark.read.parquet(f"{path}/moments").collect():
            mean[r["feature"]], std[r["feature"]] = r["mean"], r["std"]
        onehot = {c: [] for c in cat_cols}
        has_null = {c: False for c in cat_cols}
        for r in sorted(spark.read.parquet(f"{path}/onehot").collect(), key=lambda r: r["slot"]):
            if r["level"] is None:
                has_null[r["feature"]] = True
            else:
                onehot[r["feature"]].append(r["level"])
        return FittedEncoders(cat_cols, num_cols, vocab, mean, std, onehot, has_null)

    # Column expressions -------------------------------------------------

    def cat_ids(self) -> list[Column]:
        """One id expression per category: exact match, NULL as ``__NA__``, unseen 0."""
        out = []
        for c in self.cat_cols:
            m = F.create_map(*[x for v, i in sorted(self.vocab[c].items()) for x in (F.lit(v), F.lit(i).cast("long"))])
            key = F.coalesce(F.col(c).cast("string"), F.lit(config.NULL_TOKEN))
            out.append(F.coalesce(F.try_element_at(m, key), F.lit(0).cast("long")))
        return out

    def num_values(self, impute: bool = True) -> list[Column]:
        """Standardised numerics; with ``impute`` NULL or non-finite values take the mean."""
        out = []
        for c in self.num_cols:
            mu, sd = self.mean[c], self.std[c]
            x = F.col(c).cast("double")
            mu_lit = F.lit(mu).cast("double")
            if impute:
                x = F.coalesce(F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x), mu_lit)
            out.append((x - mu_lit) / F.lit(float(sd)))
        return out

    def onehot_names(self) -> list[str]:
        """Design-vector slot names: ``<column>_<level>``, ``<column>_nan``, then numerics."""
        names = []
        for c in self.cat_cols:
            names += [f"{c}_{lvl}" for lvl in self.onehot_levels[c]]
            if self.onehot_has_null[c]:
                names.append(f"{c}_nan")
        return names + list(self.num_cols)

    def design_values(self) -> list[Column]:
        """One-hot training levels (unseen: all zeros), then scaled numerics (NULL stays NULL)."""
        out = []
        for c in self.cat_cols:
            col = F.col(c).cast("string")
            out += [F.when(col == F.lit(lvl), F.lit(1.0)).otherwise(F.lit(0.0)) for lvl in self.onehot_levels[c]]
            if self.onehot_has_null[c]:
                out.append(F.when(col.isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out + self.num_values(impute=False)


def encode_categories(rows: DataFrame, enc: FittedEncoders, keep: Sequence[str] = ("policy_id", "tenure_qtr", "split")) -> DataFrame:
    """``x_cat``: the six category ids per row."""
    return rows.select(*keep, F.array(*enc.cat_ids()).alias("x_cat"))


def encode_categories_join(
    rows: DataFrame, vocab: DataFrame, cat_cols: Sequence[str] = config.CAT_COLS,
    keep: Sequence[str] = ("policy_id", "tenure_qtr", "split"),
) -> DataFrame:
    """``x_cat`` by one left join with the vocabulary table per category.

    Suits vocabularies of any size and keeps repeated rows.
    """
    out = rows.select(*keep, *[F.coalesce(F.col(c).cast("string"), F.lit(config.NULL_TOKEN)).alias(f"_v{i}")
                               for i, c in enumerate(cat_cols)])
    for i, c in enumerate(cat_cols):
        ids = vocab.filter(F.col("feature") == c).select(F.col("value").alias(f"_v{i}"), F.col("id").alias(f"_i{i}"))
        out = out.join(small_side(ids), f"_v{i}", "left")
    found = [F.coalesce(F.col(f"_i{i}"), F.lit(0).cast("long")) for i in range(len(cat_cols))]
    return out.select(*keep, F.array(*found).alias("x_cat"))


def impute_standardize(rows: DataFrame, enc: FittedEncoders, keep: Sequence[str] = ("policy_id", "tenure_qtr", "split")) -> DataFrame:
    """``x_num``: imputed, z-scored numerics per row."""
    return rows.select(*keep, F.array(*enc.num_values(impute=True)).alias("x_num"))


def assemble_features(rows: DataFrame, enc: FittedEncoders, keep: Sequence[str] = ("policy_id", "tenure_qtr", "split")) -> DataFrame:
    """Design vector ``features`` and its ``feature_names`` per row."""
    names = F.array(*[F.lit(n) for n in enc.onehot_names()])
    return rows.select(*keep, F.array(*enc.design_values()).alias("features"), names.alias("feature_names"))
