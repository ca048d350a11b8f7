"""Day-over-day, week-over-week and month-over-month changes of daily tables.

The value ``k`` days earlier is read with a range frame ``[-k, -k]`` over the day number:
the frame holds exactly the row dated ``k`` calendar days before, or nothing when that date
has no row. A row offset (``lag``) would be wrong wherever a date is missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import safe_ratio

OFFSETS = (1, 7, 30)


def value_days_before(metric: str, k: int, by: Sequence[str] = ()) -> F.Column:
    """The metric on the date exactly ``k`` days earlier, within the same segment."""
    w = Window.partitionBy(*by).orderBy(F.unix_date("event_date")).rangeBetween(-k, -k)
    return F.max(metric).over(w)


def period_over_period(daily: DataFrame, metrics: Sequence[str], offsets: Sequence[int] = OFFSETS,
                       by: Sequence[str] = ()) -> DataFrame:
    """Add ``<metric>_change_<k>d = (x - p) / p`` for each metric and offset.

    ``p`` is the value ``k`` calendar days earlier; the change is NULL when that date has
    no row or ``p`` is 0. Windows run on the daily table, one row per date and segment;
    each past value is one window expression, reused by its change.
    """
    past = {(m, k): f"_past_{m}_{k}" for m in metrics for k in offsets}
    with_past = daily.select(*daily.columns, *[value_days_before(m, k, by).alias(name)
                                               for (m, k), name in past.items()])
    changes = [safe_ratio(F.col(m) - F.col(name), F.col(name)).alias(f"{m}_change_{k}d")
               for (m, k), name in past.items()]
    return with_past.select(*daily.columns, *changes)


def cut_to_days(df: DataFrame, last: date, n: int) -> DataFrame:
    """Rows dated in the ``n`` days ending on ``last``."""
    return df.where(F.col("event_date").between(F.lit(last - timedelta(days=n - 1)), F.lit(last)))


def changes_report(daily: DataFrame, metrics: Sequence[str], last: date, days: int = 31,
                   offsets: Sequence[int] = OFFSETS) -> DataFrame:
    """Changes computed over the whole daily table, then cut to ``days`` dates ending on ``last``."""
    return cut_to_days(period_over_period(daily, metrics, offsets), last, days)
