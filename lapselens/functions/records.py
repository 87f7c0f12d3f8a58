"""Validation of JSON scoring records against the eight-field record contract.

Payloads are parsed once into Spark's VARIANT type, which keeps each field's
JSON type, so ``12`` and ``"12"`` and ``12.5`` can be told apart without a
Python parser: every check is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapselens import config

# Field names of a scoring record, in contract order.
RECORD_FIELDS = ("tenure_qtr", *config.CAT_COLS, "annual_premium")

_INT_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def parsed_tenure(v: Column) -> Column:
    """Accepted ``tenure_qtr`` as int, or NULL.

    An integer at least 1: a JSON number without fractional part (12, 12.0)
    or a string of decimal digits.
    """
    x = _field(v, "tenure_qtr")
    kind = _kind(x)
    as_dec = F.try_variant_get(x, "$", "decimal(38,28)")
    as_str = F.try_variant_get(x, "$", "string")
    from_number = F.when(
        _is_number(kind) & (as_dec == F.floor(as_dec)) & (as_dec >= 1) & (as_dec <= 2147483647),
        as_dec.cast("int"),
    )
    digits = F.regexp_replace(as_str, "^0+", "")
    from_string = F.when((kind == "STRING") & as_str.rlike(_INT_DIGITS), digits.try_cast("long"))
    from_string = F.when((from_string >= 1) & (from_string <= 2147483647), from_string.cast("int"))
    return F.coalesce(from_number, from_string)


def parsed_string(v: Column, name: str) -> Column:
    """A field that must be a JSON string; the value as given, or NULL."""
    x = _field(v, name)
    return F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def parsed_premium(v: Column) -> Column:
    """``annual_premium``: a JSON number, or a string holding a decimal number."""
    x = _field(v, "annual_premium")
    kind = _kind(x)
    as_str = F.try_variant_get(x, "$", "string")
    from_number = F.when(_is_number(kind), F.try_variant_get(x, "$", "double"))
    from_string = F.when((kind == "STRING") & as_str.rlike(_DECIMAL), as_str.try_cast("double"))
    return F.coalesce(from_number, from_string)


def validated_record_columns(payload: Column) -> list[Column]:
    """``valid``, ``errors`` and the eight parsed fields of a JSON payload."""
    v = F.try_parse_json(payload)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    parsed = {"tenure_qtr": parsed_tenure(v), "annual_premium": parsed_premium(v)}
    for c in config.CAT_COLS:
        parsed[c] = parsed_string(v, c)
    failed = F.array(*[F.when(parsed[f].isNull(), F.lit(f)) for f in RECORD_FIELDS])
    errors = F.when(is_object, F.array_sort(F.filter(failed, lambda e: e.isNotNull()))).otherwise(
        F.array(F.lit("malformed"))
    )
    cols = [(F.size(errors) == 0).alias("valid"), errors.alias("errors")]
    for f in RECORD_FIELDS:
        cols.append(F.when(is_object, parsed[f]).alias(f))
    return cols
