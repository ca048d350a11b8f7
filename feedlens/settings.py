"""Run settings: the clock a scheduled run uses and the bounds of the log span.

Every job takes its anchors from a ``RunSettings``. By default a run is for now; to rerun a past day,
set Spark conf keys (``feedlens.reportAsOf``, ``feedlens.alertAsOf``, ``feedlens.logStart``,
``feedlens.ingestEnd``) or environment variables (``FEEDLENS_REPORT_AS_OF`` and so on), written as
``yyyy-MM-dd HH:mm[:ss]`` UTC. Conf keys win.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

UTC = timezone.utc


def utc(text: str | datetime) -> datetime:
    """Parse ``yyyy-MM-dd[ HH:mm[:ss]]`` as a UTC instant; datetimes are taken as UTC if naive."""
    if isinstance(text, datetime):
        return text.astimezone(UTC) if text.tzinfo else text.replace(tzinfo=UTC)
    text = text.strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=UTC)
        except ValueError:
            continue
    raise ValueError(f"not a UTC time: {text!r}")


def now() -> datetime:
    return datetime.now(UTC)


def report_day(as_of: datetime) -> date:
    """The day a daily report describes: the UTC day before the run."""
    return (utc(as_of) - timedelta(days=1)).date()


def day_start(d: date) -> datetime:
    """Midnight UTC opening the day ``d``."""
    return datetime(d.year, d.month, d.day, tzinfo=UTC)


def bucket_floor(ts: datetime, minutes: int = 15) -> datetime:
    """Start of the ``minutes``-wide UTC bucket holding ``ts`` (buckets align to the epoch)."""
    ts = utc(ts)
    width = minutes * 60
    seconds = int(ts.timestamp())
    return datetime.fromtimestamp(seconds - seconds % width, tz=UTC)


@dataclass(frozen=True)
class RunSettings:
    """Anchors of one run.

    ``report_as_of``: start time of the daily report run; the report day is the day before.
    ``alert_as_of``: start time of the fifteen-minute alert run.
    ``log_start`` and ``ingest_end``: the span a valid event time must fall in; ingest marks
    rows outside it ``bad_time`` and streams reject them. Without an ``ingest_end`` it is the time
    each query, or each micro-batch of a stream, starts.
    ``lateness``: how long a stream waits for late rows before a bucket closes.
    """

    report_as_of: datetime = field(default_factory=now)
    alert_as_of: datetime = field(default_factory=now)
    log_start: datetime = utc("1970-01-01")
    ingest_end: datetime | None = None
    lateness: str = "2 hours"

    @property
    def report_day(self) -> date:
        return report_day(self.report_as_of)

    def with_overrides(self, **kwargs) -> "RunSettings":
        return replace(self, **{k: (utc(v) if k != "lateness" else v) for k, v in kwargs.items()})

    @classmethod
    def from_spark(cls, spark) -> "RunSettings":
        """Defaults, overridden by environment variables and those by ``feedlens.*`` keys set on the session."""
        keys = {
            "report_as_of": "feedlens.reportAsOf",
            "alert_as_of": "feedlens.alertAsOf",
            "log_start": "feedlens.logStart",
            "ingest_end": "feedlens.ingestEnd",
            "lateness": "feedlens.lateness",
        }
        found = {}
        for name, key in keys.items():
            value = spark.conf.get(key, None) or os.environ.get(f"FEEDLENS_{name.upper()}")
            if value:
                found[name] = value
        return cls().with_overrides(**found)
