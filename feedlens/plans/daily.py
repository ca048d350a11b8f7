"""Daily metric jobs over the whole history up to the report day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import daily
from feedlens.plans.common import REPORT_DAY_SQL as _D
from feedlens.plans.common import VALID_FEED_SQL as _F
from feedlens.plans.common import VALID_MESSAGES_SQL as _M
from feedlens.plans.common import feed_history, message_history
from feedlens.operators.filters import filter_days
from feedlens.sources import tables
from feedlens.sources.logs import read_feed, read_messages, valid_rows


def run_scan_feed_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed row under the declared schema."""
    return read_feed(spark, source_dir)


def run_scan_message_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message row under the declared schema, receiver column renamed."""
    return read_messages(spark, source_dir)


def run_daily_feed_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily feed users, views, likes, events, CTR, likes per user and posts up to the report day."""
    return daily.daily_feed_metrics(feed_history(spark, source_dir))


def run_daily_feed_metrics_by_os(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily feed metrics per os value as given."""
    return daily.daily_feed_metrics(feed_history(spark, source_dir), by=["os"])


def run_daily_message_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily senders, messages and messages per sender up to the report day."""
    return daily.daily_message_metrics(message_history(spark, source_dir))


def run_daily_message_metrics_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily messenger metrics per acquisition source."""
    return daily.daily_message_metrics(message_history(spark, source_dir), by=["source"])


def run_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily active users over both logs, in total and on iOS and Android."""
    return daily.daily_active_users(feed_history(spark, source_dir), message_history(spark, source_dir))


def run_daily_active_users_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily active users per gender, in total and on iOS and Android."""
    return daily.daily_active_users(feed_history(spark, source_dir), message_history(spark, source_dir),
                                    by=["gender"])


def run_approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimates of the daily active users, for cheap backfills."""
    return daily.approx_daily_active_users(feed_history(spark, source_dir), message_history(spark, source_dir))


def run_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First active date of every (user, source) pair in the logs."""
    return daily.first_seen(feed_history(spark, source_dir), message_history(spark, source_dir))


def run_daily_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily new users, in total and by source, from first-seen dates in the logs."""
    return daily.daily_new_users(run_first_seen(spark, source_dir))


def run_daily_app_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed, active-user and messenger metrics per day in one table, from one pass over each log."""
    return daily.daily_app_metrics(feed_history(spark, source_dir), message_history(spark, source_dir))


def publish_daily_app_metrics(spark: SparkSession, source_dir: str, table: str, first, last) -> DataFrame:
    """Write the combined daily metrics of ``first..last`` as day partitions of ``table``.

    Each day's row depends only on that day's rows, so a daily run computes one day and
    replaces one partition, and the change reports can read this table instead of
    re-scanning weeks of logs. Returns the table.
    """
    feed = filter_days(valid_rows(read_feed(spark, source_dir)), first, last)
    messages = filter_days(valid_rows(read_messages(spark, source_dir)), first, last)
    rows = daily.daily_app_metrics(feed, messages).repartition("event_date")
    tables.overwrite_partitions(rows, table, ["event_date"])
    return spark.read.parquet(table)


def run_daily_event_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily feed events, messages and their sum on days with both."""
    return daily.daily_event_totals(feed_history(spark, source_dir), message_history(spark, source_dir))


# Check SQL (DuckDB dialect) of the daily metric jobs, for tests.

SCAN_FEED_ACTIONS_SQL = "SELECT user_id, post_id, action, time, gender, age, os, source FROM feed_actions"

SCAN_MESSAGE_ACTIONS_SQL = ("SELECT user_id, reciever_id AS receiver_id, time, gender, age, os, source "
                            "FROM message_actions")


def _feed_metrics_sql(by: str) -> str:
    keys = "d" + (f", {by}" if by else "")
    sel = "d AS event_date" + (f", {by}" if by else "")
    return f"""
WITH f AS ({_F})
SELECT {sel}, COUNT(DISTINCT user_id) AS feed_users,
       CAST(COUNT_IF(action = 'view') AS BIGINT) AS views,
       CAST(COUNT_IF(action = 'like') AS BIGINT) AS likes,
       CAST(COUNT_IF(action = 'view') + COUNT_IF(action = 'like') AS BIGINT) AS events_feed,
       CAST(COUNT_IF(action = 'like') AS DOUBLE) / NULLIF(COUNT_IF(action = 'view'), 0) AS ctr,
       CAST(COUNT_IF(action = 'like') AS DOUBLE) / NULLIF(COUNT(DISTINCT user_id), 0) AS lpu,
       COUNT(DISTINCT post_id) AS posts
FROM f WHERE d <= {_D} GROUP BY {keys}"""


def _message_metrics_sql(by: str) -> str:
    keys = "d" + (f", {by}" if by else "")
    sel = "d AS event_date" + (f", {by}" if by else "")
    return f"""
WITH m AS ({_M})
SELECT {sel}, COUNT(DISTINCT user_id) AS senders, COUNT(*) AS messages,
       CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT user_id), 0) AS mpu
FROM m WHERE d <= {_D} GROUP BY {keys}"""


def _active_users_sql(by: str) -> str:
    keys = "d" + (f", {by}" if by else "")
    sel = "d AS event_date" + (f", {by}" if by else "")
    extra = f", {by}" if by else ""
    return f"""
WITH a AS (SELECT d, user_id, os{extra} FROM ({_F}) UNION ALL SELECT d, user_id, os{extra} FROM ({_M}))
SELECT {sel}, COUNT(DISTINCT user_id) AS dau,
       COUNT(DISTINCT CASE WHEN os = 'iOS' THEN user_id END) AS dau_ios,
       COUNT(DISTINCT CASE WHEN os = 'Android' THEN user_id END) AS dau_android
FROM a WHERE d <= {_D} GROUP BY {keys}"""


DAILY_FEED_METRICS_SQL = _feed_metrics_sql("")
DAILY_FEED_METRICS_BY_OS_SQL = _feed_metrics_sql("os")
DAILY_MESSAGE_METRICS_SQL = _message_metrics_sql("")
DAILY_MESSAGE_METRICS_BY_SOURCE_SQL = _message_metrics_sql("source")
DAILY_ACTIVE_USERS_SQL = _active_users_sql("")
DAILY_ACTIVE_USERS_BY_GENDER_SQL = _active_users_sql("gender")

FIRST_SEEN_SQL = f"""
SELECT user_id, source, MIN(d) AS first_date
FROM (SELECT user_id, source, d FROM ({_F}) UNION ALL SELECT user_id, source, d FROM ({_M}))
WHERE d <= {_D} GROUP BY user_id, source"""

DAILY_NEW_USERS_SQL = f"""
WITH fs AS ({FIRST_SEEN_SQL})
SELECT first_date AS event_date, COUNT(DISTINCT user_id) AS new_users,
       COUNT(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS new_users_ads,
       COUNT(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS new_users_organic
FROM fs GROUP BY first_date"""

DAILY_EVENT_TOTALS_SQL = f"""
WITH fd AS (SELECT d, CAST(COUNT_IF(action IN ('view', 'like')) AS BIGINT) AS events_feed
            FROM ({_F}) WHERE d <= {_D} GROUP BY d),
     md AS (SELECT d, COUNT(*) AS messages FROM ({_M}) WHERE d <= {_D} GROUP BY d)
SELECT fd.d AS event_date, events_feed, messages, events_feed + messages AS events_app
FROM fd JOIN md ON fd.d = md.d"""

DAILY_APP_METRICS_SQL = f"""
SELECT a.event_date, f.feed_users, f.views, f.likes, f.events_feed, f.ctr, f.lpu, f.posts,
       a.dau, a.dau_ios, a.dau_android, m.senders, m.messages, m.mpu
FROM ({DAILY_ACTIVE_USERS_SQL}) a
LEFT JOIN ({DAILY_FEED_METRICS_SQL}) f ON f.event_date = a.event_date
LEFT JOIN ({DAILY_MESSAGE_METRICS_SQL}) m ON m.event_date = a.event_date"""
