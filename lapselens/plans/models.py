"""Model jobs: fit, score, report and save the lapse models.

Both model families train on the training split of the default panel with
encoders fit on that split only, then score every split in one pass and
report the rare-event metrics per split.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens import config
from lapselens.config import TrainingSettings
from lapselens.operators import explain, linear, metrics, network
from lapselens.operators import features as FE
from lapselens.operators import panel as P
from lapselens.operators import point_in_time as pit
from lapselens.operators.linear import FittedLogit
from lapselens.operators.sparse_linear import SparseDesign, SparseLogit
from lapselens.plans.panel import load_panel
from lapselens.runtime import new_work_dir, small_side
from lapselens.sources.tables import read_table

KEYS = ["policy_id", "tenure_qtr"]
TARGET = "y_surrender_next"
REPORT_COLUMNS = ["split", "n", "pr_auc", "roc_auc", "brier", "precision_at_10", "base_rate", "top_decile_rate", "lift_at_decile"]


def _complete(df: DataFrame) -> DataFrame:
    """Rows whose numeric features are present (the linear model cannot take NULLs)."""
    cond = F.lit(True)
    for c in config.NUM_COLS:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _linear_fit(panel: DataFrame, target: str = TARGET) -> SparseLogit:
    """Fit on the complete rows of the train split, with levels and moments of all its rows."""
    train = P.select_split(panel, "train").select(*config.CAT_COLS, *config.NUM_COLS, target).persist()
    model = SparseLogit.fit(SparseDesign.fit(train), _complete(train), target)
    train.unpersist()
    return model


def fit_logistic(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Balanced L2 logistic regression on the training split: named coefficients."""
    coefs = _linear_fit(load_panel(spark, data_dir), target).coefficients()
    return coefs.withColumn("abs_coef", F.abs("coef"))


def split_report(scored: DataFrame, k_frac: float = 0.1) -> DataFrame:
    """The seven-value report per split of scored rows (``y_true``, ``y_prob``)."""
    return metrics.classification_report(scored, ["split"], KEYS, k_frac).select(*REPORT_COLUMNS)


def train_logistic(spark: SparkSession, data_dir: str, out_path: str | None = None, target: str = TARGET) -> DataFrame:
    """Fit on train, score all splits, report per split; save model, report and test predictions.

    With ``out_path``: ``model/`` (encoders and coefficients, reloadable with
    ``SparseLogit.load``), ``metrics/`` (report with target and settings as
    JSON) and ``test_predictions/`` (keyed by policy_id and tenure_qtr).
    """
    panel = load_panel(spark, data_dir)
    model = _linear_fit(panel, target)
    scored = model.score(_complete(panel), [*KEYS, "split", target]).withColumnRenamed(target, "y_true").persist()
    report = split_report(scored)
    if out_path:
        model.save(f"{out_path}/model")
        report.select(
            F.lit(target).alias("target"), F.lit("logistic_balanced_l2").alias("model"),
            F.lit(json.dumps({"regularisation": "0.5*||beta||^2", "class_weight": "balanced", "max_iter": 200})).alias("settings"),
            *REPORT_COLUMNS,
        ).coalesce(1).write.mode("errorifexists").json(f"{out_path}/metrics")
        scored.filter(F.col("split") == "test").select(*KEYS, "y_true", "y_prob").write.mode("errorifexists").parquet(
            f"{out_path}/test_predictions"
        )
    return report


# Embedding network --------------------------------------------------------

def _net_inputs(panel: DataFrame, enc: FE.FittedEncoders, target: str = TARGET) -> DataFrame:
    return panel.select(
        *KEYS, "split", F.array(*enc.cat_ids()).alias("x_cat"), F.array(*enc.num_values(True)).alias("x_num"),
        F.col(target).alias("y"),
    )


def model_columns(panel: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Keys, split, features and target of a panel: all that the models read."""
    return panel.select(*KEYS, "split", *config.CAT_COLS, *(c for c in settings.num_cols if c not in KEYS), settings.target)


def fit_panel_network(panel: DataFrame, settings: TrainingSettings) -> tuple[FE.FittedEncoders, DataFrame, network.TrainedNet]:
    """Train the network on a panel's train split; returns encoders, encoded panel rows and the network.

    The panel's columns are cached unless the panel already is.
    """
    panel = panel if panel.is_cached else model_columns(panel, settings).persist()
    enc = FE.FittedEncoders.fit(P.select_split(panel, "train"), num_cols=settings.num_cols)
    spec = network.NetSpec(
        tuple(len(enc.vocab[c]) for c in enc.cat_cols), len(enc.num_cols), settings.emb_dim, tuple(settings.hidden),
        settings.dropout, settings.learning_rate, settings.batch_size)
    inputs = _net_inputs(panel, enc, settings.target)
    trained = network.fit_network(
        inputs.filter(F.col("split") == "train"), inputs.filter(F.col("split") == "val"), spec,
        epochs=settings.epochs, seed=settings.seed)
    return enc, inputs, trained


def _panel_for(spark: SparkSession, data_dir: str, settings: TrainingSettings) -> DataFrame:
    return load_panel(spark, data_dir, P.PanelSpec(include_djia=config.DJIA_COL in settings.num_cols))


def fit_embedding_mlp(spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Train the embedding network; returns its parameter tensors (name, shape, values)."""
    _, _, trained = fit_panel_network(_panel_for(spark, data_dir, settings), settings)
    return network.weights_frame(spark, trained.spec, trained.params)


def early_stopping(spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Per-epoch training loss and validation AP with the best and last epochs marked."""
    _, _, trained = fit_panel_network(_panel_for(spark, data_dir, settings), settings)
    return network.history_frame(spark, trained)


def train_embedding_mlp(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Train with early stopping, report per split; save weights, encoders and test predictions."""
    enc, inputs, trained = fit_panel_network(_panel_for(spark, data_dir, settings), settings)
    scored = network.score_frame(inputs, trained.spec, trained.params, [*KEYS, "split", "y"]).withColumnRenamed("y", "y_true").persist()
    report = split_report(scored)
    if out_path:
        save_network(spark, out_path, enc, trained)
        scored.filter(F.col("split") == "test").select(*KEYS, "y_true", "y_prob").write.mode("errorifexists").parquet(
            f"{out_path}/test_predictions"
        )
        report.coalesce(1).write.mode("errorifexists").json(f"{out_path}/metrics")
    return report


def save_network(spark: SparkSession, path: str, enc: FE.FittedEncoders, trained: network.TrainedNet) -> None:
    """Weights, architecture, history and encoders under ``path``."""
    enc.save(spark, f"{path}/encoders")
    network.weights_frame(spark, trained.spec, trained.params).coalesce(1).write.mode("errorifexists").parquet(f"{path}/weights")
    spark.createDataFrame([(trained.spec.to_json(), trained.best_epoch)], "architecture string, best_epoch int").coalesce(
        1
    ).write.mode("errorifexists").parquet(f"{path}/architecture")
    network.history_frame(spark, trained).coalesce(1).write.mode("errorifexists").parquet(f"{path}/history")


def load_network(spark: SparkSession, path: str):
    """(encoders, spec, params) saved by ``save_network``."""
    enc = FE.FittedEncoders.load(spark, f"{path}/encoders")
    arch = spark.read.parquet(f"{path}/architecture").first()
    spec = network.NetSpec.from_json(arch["architecture"])
    params = network.params_from_frame(spec, spark.read.parquet(f"{path}/weights"))
    return enc, spec, params


def score_with_network(rows: DataFrame, enc: FE.FittedEncoders, spec: network.NetSpec, params: np.ndarray,
                       keep: list[str], out_col: str = "lapse_prob") -> DataFrame:
    """Score rows holding the eight contract fields with a saved network."""
    inputs = rows.select(*keep, F.array(*enc.cat_ids()).alias("x_cat"), F.array(*enc.num_values(True)).alias("x_num"))
    return network.score_frame(inputs, spec, params, keep, out_col)


def saved_network(spark: SparkSession, data_dir: str, model_path: str | None = None,
                  settings: TrainingSettings = TrainingSettings()) -> str:
    """``model_path``, or the path of a network trained on the panel and saved now."""
    if model_path is None:
        model_path = new_work_dir(spark, "network")
        enc, _, trained = fit_panel_network(_panel_for(spark, data_dir, settings), settings)
        save_network(spark, model_path, enc, trained)
    return model_path


def score_embedding_mlp(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Every panel row scored by a saved network (one is trained and saved first if no path is given)."""
    enc, spec, params = load_network(spark, saved_network(spark, data_dir, model_path, settings))
    return score_with_network(load_panel(spark, data_dir, P.PanelSpec(include_djia=config.DJIA_COL in enc.num_cols)),
                              enc, spec, params, [*KEYS, "split", TARGET])


def network_importance(spark: SparkSession, data_dir: str, model_path: str | None = None, repeats: int = 3, seed: int = 42,
                       target: str = TARGET, out_path: str | None = None) -> DataFrame:
    """Drop in average precision on the test split when one feature of a saved network is shuffled.

    A network is trained and saved first if no path is given.  With
    ``out_path`` the ten leading features are written there as CSV.
    """
    enc, spec, params = load_network(spark, saved_network(spark, data_dir, model_path))
    panel = load_panel(spark, data_dir, P.PanelSpec(include_djia=config.DJIA_COL in enc.num_cols))
    rows = _net_inputs(P.select_split(panel, "test"), enc, target)
    out = explain.network_importance(rows, spec, params, [*enc.cat_cols, *enc.num_cols], repeats, seed, KEYS)
    if out_path:
        out = out.persist()
        out.orderBy(F.desc("pr_auc_drop_mean"), "feature").limit(10).coalesce(1).write.mode("errorifexists").option(
            "header", True).csv(out_path)
    return out


# Competing risks and segment models ---------------------------------------

CAUSES = ("stay", "surrender", "death", "other")


def competing_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint next-quarter probabilities of staying, surrendering, dying and other exits.

    One multinomial logistic regression (Spark ML, distributed L-BFGS) on the
    training split's design vectors; every panel row with complete numerics
    gets four probabilities that sum to one.
    """
    panel = load_panel(spark, data_dir)
    enc = FE.FittedEncoders.fit(P.select_split(panel, "train"))
    outcome = (
        F.when(F.col("y_surrender_next") == 1, 1).when(F.col("y_death_next") == 1, 2)
        .when(F.col("y_other_next") == 1, 3).otherwise(0).cast("double")
    )
    design = _complete(panel).select(
        *KEYS, "split", F.array(*enc.design_values()).alias("features"), outcome.alias("_cause")
    )
    data = design.withColumn("_x", array_to_vector("features"))
    lr = LogisticRegression(featuresCol="_x", labelCol="_cause", family="multinomial", maxIter=100, regParam=1e-4)
    model = lr.fit(data.filter(F.col("split") == "train"))
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(data)
    n_classes = model.numClasses
    cols = [(probs[i] if i < n_classes else F.lit(0.0)).alias(f"p_{c}") for i, c in enumerate(CAUSES)]
    return scored.select(*KEYS, "split", *cols)


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One balanced logistic model per product family, each snapshot scored by its family's model.

    Training rows: the snapshot panel (current snapshots whose next quarter
    has closed, labelled from the policy records).  Snapshots of unknown
    products are scored by a model fit on all families.
    """
    from lapselens.plans.operations import snapshot_panel

    catalog = small_side(read_table(spark, data_dir, "product_catalog").select("product_code", "product_family"))
    train = snapshot_panel(spark, data_dir).join(catalog, "product_code", "left")
    train = train.withColumn("tenure_qtr", F.col("tenure_qtr").cast("long")).persist()
    snapshots = read_table(spark, data_dir, "policy_snapshots").select(
        "policy_id", "as_of_date", "extracted_at", "product_code", "tenure_qtr", *config.CAT_COLS, "annual_premium")
    current = pit.latest_snapshots(snapshots).join(catalog, "product_code", "left")
    families = sorted(r[0] for r in train.select("product_family").distinct().collect() if r[0] is not None)
    pieces = []
    fitted = {}
    for fam in families + [None]:
        rows = train if fam is None else train.filter(F.col("product_family") == fam)
        enc = FE.FittedEncoders.fit(rows)
        design = FE.assemble_features(_complete(rows), enc, keep=[TARGET])
        coefs, _ = linear.fit_logistic(design, enc.onehot_names(), label=TARGET)
        fitted[fam] = FittedLogit(enc, coefs)
    for fam in families:
        part = current.filter(F.col("product_family") == fam)
        pieces.append(part.select("policy_id", "as_of_date", "product_family", F.lit(fam).alias("model_segment"),
                                  fitted[fam].probability().alias("lapse_prob")))
    rest = current.filter(F.col("product_family").isNull() | ~F.col("product_family").isin(*families)) if families else current
    pieces.append(rest.select("policy_id", "as_of_date", "product_family", F.lit("all").alias("model_segment"),
                              fitted[None].probability().alias("lapse_prob")))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out
