"""Feature contract and default parameters of the lapse early-warning jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Category features of the policy contract, in model order.
CAT_COLS = (
    "gender",
    "premium_frequency",
    "risk_state",
    "underwriting_age",
    "living_place",
    "acc_death_rider",
)

# Numeric features of the policy contract, in model order.
NUM_COLS = ("tenure_qtr", "annual_premium")

# Optional index feature; off by default because it can leak the outcome.
DJIA_COL = "djia"

# Observation end of the policy book and the default time splits.
CENSOR_DATE = "2008-12-31"
TRAIN_END = "2006-12-31"
VAL_END = "2007-12-31"
HORIZON_QTRS = 1

# Label columns of the panel, one per exit cause plus any exit.
LABEL_COLS = ("y_surrender_next", "y_death_next", "y_other_next", "y_any_next")

# Documented levels of the six categories (exact spelling).
DOCUMENTED_LEVELS = {
    "gender": ("Male", "Female"),
    "premium_frequency": ("InfraAnnual", "Annual", "SupraAnnual"),
    "risk_state": ("NonSmoker", "Smoker"),
    "underwriting_age": ("Young", "Middle", "Old"),
    "living_place": ("EastCoast", "WestCoast", "Midwest", "South", "Other"),
    "acc_death_rider": ("NoRider", "Rider"),
}

# Reserved vocabulary entries: the unknown id and the NULL sentinel.
UNKNOWN_TOKEN = "__UNK__"
NULL_TOKEN = "__NA__"

# Embedding network defaults.
EMB_DIM = 8
HIDDEN = (128, 64)
DROPOUT = 0.2



@dataclass(frozen=True)
class TrainingSettings:
    """What the training jobs may vary; the linear model uses only ``target`` and ``num_cols``.

    Add ``DJIA_COL`` to ``num_cols`` to train with the index feature.
    """

    target: str = LABEL_COLS[0]
    seed: int = 42
    epochs: int = 10
    batch_size: int = 256
    learning_rate: float = 0.002
    emb_dim: int = EMB_DIM
    dropout: float = DROPOUT
    hidden: tuple[int, ...] = HIDDEN
    num_cols: tuple[str, ...] = NUM_COLS


# Stored production model used by the scoring jobs.
DEFAULT_MODEL_NAME = "logit_base"
DEFAULT_MODEL_VERSION = "lb-2008.2"
DEFAULT_FEATURE_VERSION = "fv3"
