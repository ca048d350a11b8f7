"""Daily report jobs: the feed report, the change tables and the app report.

Change tables only need the 30 days before their 31 output dates, so their scans start at
``D - 60`` and Parquet skips older row groups; only first-seen dates need all history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import day_start_ts, event_date
from feedlens.operators import compare, daily, text
from feedlens.operators.filters import filter_day_set, filter_days, filter_trailing_days
from feedlens.operators.order import sort_rows
from feedlens.plans import daily as _daily_sql
from feedlens.plans.common import REPORT_DAY_SQL as _D
from feedlens.plans.common import VALID_FEED_SQL as _F
from feedlens.plans.common import feed_history, settings, valid_feed, valid_messages
from feedlens.session import fresh_dir, tables_dir
from feedlens.sources import tables

DAU_METRICS = ["dau", "dau_ios", "dau_android"]
NEW_USER_METRICS = ["new_users", "new_users_ads", "new_users_organic"]
FEED_METRICS = ["feed_users", "views", "likes", "events_feed", "ctr", "lpu", "posts"]
MESSAGE_METRICS = ["senders", "messages", "mpu"]
REPORT_DAYS = 31


def days_needed(last: date, days: int, offsets=compare.OFFSETS) -> list[date]:
    """Dates whose rows a change report over ``days`` dates ending on ``last`` reads.

    Each output date needs itself and the dates ``k`` days before it, so a one-day report
    reads four dates and a 31-day report the 61 days ending on ``last``.
    """
    return sorted({last - timedelta(days=i + k) for i in range(days) for k in (0, *offsets)})


def _inputs(spark: SparkSession, source_dir: str, day_set: list[date]):
    return (filter_day_set(valid_feed(spark, source_dir), day_set),
            filter_day_set(valid_messages(spark, source_dir), day_set))


def dau_changes(spark: SparkSession, source_dir: str, last: date, days: int = REPORT_DAYS) -> DataFrame:
    feed, messages = _inputs(spark, source_dir, days_needed(last, days))
    return compare.changes_report(daily.daily_active_users(feed, messages), DAU_METRICS, last, days)


def feed_changes(spark: SparkSession, source_dir: str, last: date, days: int = REPORT_DAYS) -> DataFrame:
    feed, _ = _inputs(spark, source_dir, days_needed(last, days))
    return compare.changes_report(daily.daily_feed_metrics(feed), FEED_METRICS, last, days)


def message_changes(spark: SparkSession, source_dir: str, last: date, days: int = REPORT_DAYS) -> DataFrame:
    _, messages = _inputs(spark, source_dir, days_needed(last, days))
    return compare.changes_report(daily.daily_message_metrics(messages), MESSAGE_METRICS, last, days)


def new_users_until(spark: SparkSession, source_dir: str, last: date) -> DataFrame:
    """Daily new users from first-seen dates over all history up to ``last``."""
    feed = filter_days(valid_feed(spark, source_dir), None, last)
    messages = filter_days(valid_messages(spark, source_dir), None, last)
    return daily.daily_new_users(daily.first_seen(feed, messages))


def new_user_changes(spark: SparkSession, source_dir: str, last: date, days: int = REPORT_DAYS,
                     new_users_on: Callable[[list[date]], DataFrame] | None = None) -> DataFrame:
    """New users with their changes; ``new_users_on`` gives the daily table for a list of days, without it all logs are read."""
    needed = days_needed(last, days)
    new = new_users_on(needed) if new_users_on else new_users_until(spark, source_dir, last).where(F.col("event_date").isin(needed))
    return compare.changes_report(new, NEW_USER_METRICS, last, days)


def run_dau_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """31 days of active users with their 1, 7 and 30 day changes."""
    return sort_rows(dau_changes(spark, source_dir, settings(spark).report_day), ["event_date"])


def run_feed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """31 days of the seven feed metrics with their changes."""
    return sort_rows(feed_changes(spark, source_dir, settings(spark).report_day), ["event_date"])


def run_message_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """31 days of the messenger metrics with their changes."""
    return sort_rows(message_changes(spark, source_dir, settings(spark).report_day), ["event_date"])


def run_new_user_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """31 days of new users with their changes."""
    return sort_rows(new_user_changes(spark, source_dir, settings(spark).report_day), ["event_date"])


def feed_daily_report(feed: DataFrame, as_of) -> DataFrame:
    """Day ``D``: feed_users, views, likes, ctr and the report text."""
    day = daily.daily_feed_metrics(filter_trailing_days(feed, as_of, 1))
    return text.feed_report_text(day.select("event_date", "feed_users", "views", "likes", "ctr"))


def publish_report(spark: SparkSession, report: DataFrame, kind: str, table: str, outbox: str) -> DataFrame:
    """Write a report's rows to ``table`` (replacing those of its date) and its text to the outbox.

    The outbox row of each report date is ``(kind, midnight of the date, NULL, text)``;
    rerunning rewrites the same outbox partition. Returns the written report.
    """
    staged = fresh_dir(spark, f"{kind}-report")
    report.write.parquet(staged)
    written = spark.read.schema(report.schema).parquet(staged)
    tables.overwrite_partitions(written, table, ["event_date"])
    rows = written.select(F.lit(kind).alias("kind"), day_start_ts("event_date").alias("period"),
                          F.lit(None).cast("string").alias("metric"), F.col("report_text").alias("text"))
    tables.write_outbox(rows, outbox)
    return written


def publish_feed_report(spark: SparkSession, source_dir: str, table: str, outbox: str, as_of) -> DataFrame:
    """The daily feed report for ``as_of``, stored and published."""
    return publish_report(spark, feed_daily_report(valid_feed(spark, source_dir), as_of), "feed", table, outbox)


def run_feed_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report day's feed report with text, stored and published to an outbox."""
    out = tables_dir(spark, "feed_daily_report")
    return publish_feed_report(spark, source_dir, f"{out}/feed_report", f"{out}/outbox", settings(spark).report_as_of)


def run_feed_report_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed report text of every day up to the report day."""
    day = daily.daily_feed_metrics(feed_history(spark, source_dir))
    return text.feed_report_text(day.select("event_date", "feed_users", "views", "likes", "ctr"))


def trend_series(report: DataFrame, metrics: list[str]) -> DataFrame:
    """Daily report rows in long form: ``(event_date, metric, value double)``."""
    wide = report.select("event_date", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["event_date"], metrics, "metric", "value")


def run_feed_weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed report's seven-day trend in long form."""
    run = settings(spark)
    week = daily.daily_feed_metrics(filter_trailing_days(valid_feed(spark, source_dir), run.report_as_of, 7))
    return sort_rows(trend_series(week, ["feed_users", "views", "likes", "ctr"]), ["event_date", "metric"])


def latest_feed_day(spark: SparkSession, source_dir: str, last: date) -> date | None:
    """The latest date up to ``last`` with valid feed rows.

    Looks at ``last`` alone first, then the month before it, and only then at all history,
    so the usual case reads one day of the log (a pushed time range) for this scalar.
    """
    feed = valid_feed(spark, source_dir)
    for days in (1, 31, None):
        first = None if days is None else last - timedelta(days=days - 1)
        found = filter_days(feed, first, last).select(F.max(event_date("time"))).first()[0]
        if found is not None:
            return found
    return None


def app_report(spark: SparkSession, source_dir: str, day: date, days: int = REPORT_DAYS,
               how: str = "left", new_users_on: Callable[[list[date]], DataFrame] | None = None) -> DataFrame:
    """The app report table: feed, active-user, new-user and messenger metrics with their changes.

    The logs are read once, for only the dates the output and its comparisons need, and
    reduced to one combined daily table (``daily_app_metrics``); new users come from
    first-seen dates over all history. ``how='left'`` keeps every feed date of the range
    and leaves a table's columns NULL where it has no row that day; ``how='inner'`` keeps
    dates present in all four tables.
    """
    feed, messages = _inputs(spark, source_dir, days_needed(day, days))
    combined = compare.changes_report(daily.daily_app_metrics(feed, messages),
                                      FEED_METRICS + DAU_METRICS + MESSAGE_METRICS, day, days)
    present = F.col("feed_users").isNotNull()
    if how == "inner":
        present = present & F.col("senders").isNotNull()
    joined = combined.where(present).join(new_user_changes(spark, source_dir, day, days, new_users_on), "event_date", how)
    order = ["event_date"]
    for metrics in (FEED_METRICS, DAU_METRICS, NEW_USER_METRICS, MESSAGE_METRICS):
        order += metrics + [f"{m}_change_{k}d" for m in metrics for k in compare.OFFSETS]
    return joined.select(*order, (F.col("events_feed") + F.col("messages")).alias("events_app"))


def run_app_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The app report table for the 31 days ending on the report day, dates present in all four tables."""
    return sort_rows(app_report(spark, source_dir, settings(spark).report_day, how="inner"), ["event_date"])


def app_report_text(spark: SparkSession, source_dir: str, last: date,
                    new_users_on: Callable[[list[date]], DataFrame] | None = None) -> DataFrame:
    """The app report text for the latest feed day up to ``last``."""
    day = latest_feed_day(spark, source_dir, last)
    if day is None:
        return spark.createDataFrame([], "event_date date, report_text string")
    return text.app_report_text(app_report(spark, source_dir, day, days=1, new_users_on=new_users_on))


def publish_app_report(spark: SparkSession, source_dir: str, table: str, outbox: str, last: date) -> DataFrame:
    """The app report text, stored and published."""
    return publish_report(spark, app_report_text(spark, source_dir, last), "app", table, outbox)


def run_app_report_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The app report text of the latest feed day, stored and published to an outbox."""
    out = tables_dir(spark, "app_report_text")
    return publish_app_report(spark, source_dir, f"{out}/app_report", f"{out}/outbox", settings(spark).report_day)


def run_app_trend_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The app report's daily values over the 8 dates ending on the latest feed day, long form.

    Only dates present in all four daily tables are kept; no changes are needed, so the
    logs are read for those 8 dates only (first-seen dates still need all history).
    """
    day = latest_feed_day(spark, source_dir, settings(spark).report_day)
    if day is None:
        return spark.createDataFrame([], "event_date date, metric string, value double")
    week = [day - timedelta(days=i) for i in range(8)]
    feed, messages = _inputs(spark, source_dir, week)
    joined = (daily.daily_app_metrics(feed, messages)
              .where(F.col("feed_users").isNotNull() & F.col("senders").isNotNull())
              .join(new_users_until(spark, source_dir, day).where(F.col("event_date").isin(week)),
                    "event_date", "inner")
              .withColumn("events_app", F.col("events_feed") + F.col("messages")))
    return sort_rows(trend_series(joined, text.APP_METRICS + ["events_app"]), ["event_date", "metric"])


# Check SQL (DuckDB dialect) of the report jobs, for tests. Changes are written as left
# self-joins on the date k days earlier, a different form from the jobs' range windows.
def _changes_sql(table_sql: str, metrics: list[str], first: str, last: str) -> str:
    joins, cols = [], []
    for k in compare.OFFSETS:
        joins.append(f"LEFT JOIN t p{k} ON p{k}.event_date = t.event_date - {k}")
    for m in metrics:
        for k in compare.OFFSETS:
            cols.append(f"(CAST(t.{m} AS DOUBLE) - p{k}.{m}) / NULLIF(p{k}.{m}, 0) AS {m}_change_{k}d")
    return (f"WITH t AS ({table_sql}) SELECT t.*, {', '.join(cols)} FROM t {' '.join(joins)} "
            f"WHERE t.event_date BETWEEN {first} AND {last}")


_D30 = f"{_D} - 30"
DAU_CHANGES_SQL = _changes_sql(_daily_sql.DAILY_ACTIVE_USERS_SQL, DAU_METRICS, _D30, _D)
NEW_USER_CHANGES_SQL = _changes_sql(_daily_sql.DAILY_NEW_USERS_SQL, NEW_USER_METRICS, _D30, _D)
FEED_CHANGES_SQL = _changes_sql(_daily_sql.DAILY_FEED_METRICS_SQL, FEED_METRICS, _D30, _D)
MESSAGE_CHANGES_SQL = _changes_sql(_daily_sql.DAILY_MESSAGE_METRICS_SQL, MESSAGE_METRICS, _D30, _D)


def _count_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE printf('%,d', {x}) END"


def _percent_sql(x: str, signed: bool = False) -> str:
    fmt = "%+,.2f%%" if signed else "%,.2f%%"
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE printf('{fmt}', round_even({x} * 100.0 * 100.0, 0) / 100.0) END"


def _decimal_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE printf('%.2f', round_even({x} * 100.0, 0) / 100.0) END"


def _feed_text_sql(where: str) -> str:
    return f"""
SELECT event_date, feed_users, views, likes, ctr,
       'Feed report for ' || strftime(event_date, '%Y-%m-%d') || ': active users ' || {_count_sql('feed_users')}
       || ', views ' || {_count_sql('views')} || ', likes ' || {_count_sql('likes')}
       || ', CTR ' || {_percent_sql('ctr')} AS report_text
FROM ({_daily_sql.DAILY_FEED_METRICS_SQL}) {where}"""


FEED_DAILY_REPORT_SQL = _feed_text_sql(f"WHERE event_date = {_D}")
FEED_REPORT_TEXT_SQL = _feed_text_sql("")

FEED_WEEKLY_TREND_SQL = " UNION ALL ".join(
    f"SELECT event_date, '{m}' AS metric, CAST({m} AS DOUBLE) AS value "
    f"FROM ({_daily_sql.DAILY_FEED_METRICS_SQL}) WHERE event_date BETWEEN {_D} - 6 AND {_D}"
    for m in ["feed_users", "views", "likes", "ctr"])

_LATEST_FEED_DAY_SQL = f"(SELECT MAX(d) FROM ({_F}) WHERE d <= {_D})"


def _app_table_sql(first: str, last: str, how: str) -> str:
    f = _changes_sql(_daily_sql.DAILY_FEED_METRICS_SQL, FEED_METRICS, first, last)
    a = _changes_sql(_daily_sql.DAILY_ACTIVE_USERS_SQL, DAU_METRICS, first, last)
    n = _changes_sql(_daily_sql.DAILY_NEW_USERS_SQL, NEW_USER_METRICS, first, last)
    m = _changes_sql(_daily_sql.DAILY_MESSAGE_METRICS_SQL, MESSAGE_METRICS, first, last)
    return (f"SELECT *, f.events_feed + m.messages AS events_app FROM ({f}) f "
            f"{how} JOIN ({a}) a USING (event_date) {how} JOIN ({n}) n USING (event_date) "
            f"{how} JOIN ({m}) m USING (event_date)")


def _app_text_sql() -> str:
    parts = ["'App report for ' || strftime(event_date, '%Y-%m-%d')"]
    for section, items in text.APP_SECTIONS:
        parts.append(f"'{section}:'")
        for col, label, kind in items:
            value = {text.COUNT: _count_sql, text.PERCENT: _percent_sql, text.DECIMAL: _decimal_sql}[kind](col)
            change = " || ".join([
                "' (day '", _percent_sql(f"{col}_change_1d", True), "', week '",
                _percent_sql(f"{col}_change_7d", True), "', month '", _percent_sql(f"{col}_change_30d", True), "')'"])
            parts.append(f"'  {label}: ' || {value} || {change}")
    body = " || chr(10) || ".join(f"({p})" for p in parts)
    table = _app_table_sql(_LATEST_FEED_DAY_SQL, _LATEST_FEED_DAY_SQL, "LEFT")
    return f"SELECT event_date, {body} AS report_text FROM ({table})"


APP_REPORT_TEXT_SQL = _app_text_sql()

APP_DAILY_REPORT_SQL = _app_table_sql(_D30, _D, "INNER")

APP_TREND_SERIES_SQL = " UNION ALL ".join(
    f"SELECT event_date, '{m}' AS metric, CAST({m} AS DOUBLE) AS value "
    f"FROM ({_app_table_sql(_LATEST_FEED_DAY_SQL + ' - 7', _LATEST_FEED_DAY_SQL, 'INNER')})"
    for m in text.APP_METRICS + ["events_app"])
