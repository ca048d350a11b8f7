"""Number formatting for report text. NULL inputs print as ``n/a``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.scalar import _col, round_half_even

NA = "n/a"


def or_na(text: Column, value) -> Column:
    return F.when(_col(value).isNull(), F.lit(NA)).otherwise(text)


def format_count(x) -> Column:
    """Integer with comma thousands separators: 1234567 gives ``1,234,567``."""
    c = _col(x)
    return or_na(F.format_string("%,d", c.cast("long")), c)


def format_percent(x, signed: bool = False, digits: int = 2) -> Column:
    """A ratio as a percentage, rounded half to even: 0.03125 gives ``3.12%`` (``+3.12%`` signed)."""
    c = _col(x)
    pct = round_half_even(c * F.lit(100.0), digits)
    pattern = ("%+," if signed else "%,") + f".{digits}f%%"
    return or_na(F.format_string(pattern, pct), c)


def format_decimal(x, digits: int = 2) -> Column:
    """A double with ``digits`` decimals, rounded half to even: 12.3 gives ``12.30``."""
    c = _col(x)
    return or_na(F.format_string(f"%.{digits}f", round_half_even(c, digits)), c)
