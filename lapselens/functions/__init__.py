"""Reusable column expressions; all are Spark built-ins, so they stay in codegen."""

from lapselens.functions.dates import add_quarters, quarter_index, quarters_inclusive
from lapselens.functions.numeric import safe_ratio, sigmoid

__all__ = ["add_quarters", "quarter_index", "quarters_inclusive", "safe_ratio", "sigmoid"]
