"""Calendar-quarter arithmetic on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_index(d: Column | str) -> Column:
    """Running quarter number ``4*year + quarter``; differences count quarters."""
    d = _col(d)
    return F.year(d) * 4 + F.quarter(d)


def quarters_inclusive(start: Column | str, end: Column | str) -> Column:
    """Calendar quarters from ``start`` to ``end``, both quarters counted.

    31 March to 1 April is two quarters; the same quarter is one; ``end``
    before ``start`` gives zero or a negative count.
    """
    return quarter_index(end) - quarter_index(start) + 1


def add_quarters(d: Column | str, n: Column | int) -> Column:
    """``d`` plus ``n`` quarters, clamped to month end (31 Aug + 1 = 30 Nov).

    One offset from the start date, so month ends never drift.
    """
    n = F.lit(n) if isinstance(n, int) else n
    return F.add_months(_col(d), (n * 3).cast("int"))


def date_lit(value: str) -> Column:
    """A date literal from ``YYYY-MM-DD``."""
    return F.to_date(F.lit(value))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The instant a UTC calendar day starts, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86400)
