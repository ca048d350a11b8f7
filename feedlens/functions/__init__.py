"""Scalar column functions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation. Time
functions do integer arithmetic on epoch microseconds, so dates and buckets are UTC whatever
the session time zone is.
"""

from feedlens.functions.scalar import (bucket_start, day_start_ts, event_date, hm_label, instant, round_half_even,
                                       safe_ratio, utc_minute_label)
from feedlens.functions.text import format_count, format_decimal, format_percent, or_na

__all__ = [
    "bucket_start", "day_start_ts", "event_date", "hm_label", "instant", "round_half_even", "safe_ratio",
    "utc_minute_label", "format_count", "format_decimal", "format_percent", "or_na",
]
