"""Date, bucket, ratio and rounding expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.settings import utc

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: str | datetime | None) -> Column:
    """A timestamp literal for a UTC instant; for None, the time the query or micro-batch starts."""
    return F.current_timestamp() if value is None else F.lit(utc(value))


def event_date(ts="time") -> Column:
    """UTC calendar day of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def bucket_start(ts="time", minutes: int = 15) -> Column:
    """Start of the ``minutes``-wide UTC bucket holding ``ts``; buckets align to the hour.

    A time exactly on a boundary belongs to the bucket that starts there.
    """
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def day_start_ts(d="event_date") -> Column:
    """Midnight UTC opening a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def hm_label(ts) -> Column:
    """``HH:mm`` of a timestamp in UTC."""
    minute_of_day = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_MINUTE)), F.lit(1440))
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), (minute_of_day % 60).cast("int"))


def utc_minute_label(ts) -> Column:
    """``yyyy-MM-dd HH:mm`` of a timestamp in UTC."""
    return F.concat_ws(" ", event_date(ts).cast("string"), hm_label(ts))


def safe_ratio(numerator, denominator) -> Column:
    """Floating division; NULL when the denominator is 0 or NULL, never inf or NaN."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_even(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals, half to even on the scaled double.

    ``rint(x * 10^k) / 10^k``: 0.125 gives 0.12 and 1.015 gives 1.01 (1.015 is stored just
    below 1.015), the way float rounding in pandas and DuckDB's ``round_even`` behave.
    """
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def date_literal(d: date | str) -> Column:
    return F.lit(d if isinstance(d, date) else date.fromisoformat(d))
