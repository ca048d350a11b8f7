"""Time filters written as half-open ranges on ``time``, so they reach the Parquet scan.

A filter on a computed date could not be pushed down; a range on the raw timestamp is a
pair of pushed predicates and lets the reader skip row groups.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import instant
from feedlens.settings import bucket_floor, day_start, report_day, utc


def filter_time_range(df: DataFrame, start: datetime | None, end: datetime | None, col: str = "time") -> DataFrame:
    """Rows with ``start <= time < end``; either bound may be open."""
    cond = None
    if start is not None:
        cond = F.col(col) >= instant(start)
    if end is not None:
        upper = F.col(col) < instant(end)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def filter_days(df: DataFrame, first: date | None, last: date, col: str = "time") -> DataFrame:
    """Rows whose UTC date lies in ``first..last`` (inclusive); ``first=None`` means no lower bound."""
    start = day_start(first) if first is not None else None
    return filter_time_range(df, start, day_start(last + timedelta(days=1)), col)


def filter_day(df: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of the report day ``D``."""
    d = report_day(as_of)
    return filter_days(df, d, d)


def filter_trailing_days(df: DataFrame, as_of: datetime, n: int) -> DataFrame:
    """Rows of the ``n`` days ending on ``D``."""
    d = report_day(as_of)
    return filter_days(df, d - timedelta(days=n - 1), d)


def filter_history(df: DataFrame, as_of: datetime) -> DataFrame:
    """Rows dated up to and including ``D``."""
    return filter_days(df, None, report_day(as_of))


def closed_bucket_range(as_of: datetime, days: int = 1, minutes: int = 15) -> tuple[datetime, datetime]:
    """From 00:00 of the day ``days`` before ``as_of`` to the start of the bucket holding ``as_of``."""
    as_of = utc(as_of)
    start = day_start(as_of.date() - timedelta(days=days))
    return start, bucket_floor(as_of, minutes)


def filter_closed_buckets(df: DataFrame, as_of: datetime, days: int = 1, minutes: int = 15) -> DataFrame:
    """Rows of the closed buckets of an alert run; the bucket still open at ``as_of`` is left out."""
    start, end = closed_bucket_range(as_of, days, minutes)
    return filter_time_range(df, start, end)


def day_runs(days) -> list[tuple[date, date]]:
    """Consecutive days grouped into (first, last) runs."""
    runs: list[list[date]] = []
    for d in sorted(set(days)):
        if runs and (d - runs[-1][1]).days == 1:
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return [(a, b) for a, b in runs]


def filter_day_set(df: DataFrame, days, col: str = "time") -> DataFrame:
    """Rows dated on any of ``days``: one pushed time range per run of consecutive days."""
    cond = None
    for first, last in day_runs(days):
        rng = (F.col(col) >= instant(day_start(first))) & (F.col(col) < instant(day_start(last + timedelta(days=1))))
        cond = rng if cond is None else cond | rng
    return df.where(cond if cond is not None else F.lit(False))
