"""Fifteen-minute metric jobs and the anomaly alert run.

An alert run reads only the closed buckets from 00:00 of the previous day up to the bucket
holding ``as_of``: the time range reaches the Parquet scan, so the run's cost does not grow
with the history kept in the logs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions import instant
from feedlens.operators import anomaly, intraday, text
from feedlens.operators.filters import closed_bucket_range, filter_closed_buckets
from feedlens.plans.common import VALID_FEED_SQL as _F
from feedlens.plans.common import VALID_MESSAGES_SQL as _M
from feedlens.plans.common import settings, valid_feed, valid_messages
from feedlens.session import fresh_dir, tables_dir
from feedlens.sources import tables
from feedlens.sources.logs import read_registry


def run_feed_metrics_15m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen-minute feed metrics over the whole log."""
    return intraday.feed_metrics_15m(valid_feed(spark, source_dir))


def run_message_metrics_15m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen-minute messenger metrics over the whole log."""
    return intraday.message_metrics_15m(valid_messages(spark, source_dir))


def run_feed_metrics_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly feed metrics over the whole log."""
    return intraday.feed_metrics_15m(valid_feed(spark, source_dir), minutes=60)


def run_approx_feed_users_15m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen-minute buckets with sketch-estimated users and exact views and likes."""
    return intraday.approx_feed_users_15m(valid_feed(spark, source_dir))


def run_log_time_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last event time and valid row count of each log."""
    return (intraday.series_extent(valid_feed(spark, source_dir), "feed")
            .unionByName(intraday.series_extent(valid_messages(spark, source_dir), "mssg")))


def alert_series(spark: SparkSession, source_dir: str, as_of: datetime, days: int = 1,
                 by: Sequence[str] = ()) -> DataFrame:
    """Registered metric series over the closed buckets of an alert run."""
    feed = filter_closed_buckets(valid_feed(spark, source_dir), as_of, days)
    messages = filter_closed_buckets(valid_messages(spark, source_dir), as_of, days)
    return anomaly.registered_series(intraday.feed_metrics_15m(feed, by=by),
                                     intraday.message_metrics_15m(messages, by=by),
                                     read_registry(spark, source_dir), by)


def run_metric_series_15m(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registered metrics of the alert run in long form."""
    series = alert_series(spark, source_dir, settings(spark).alert_as_of)
    return series.select("metric", "log", "display_name", "bucket", "value")


def run_rolling_iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling quartiles and raw fences of each registered metric."""
    series = alert_series(spark, source_dir, settings(spark).alert_as_of)
    fenced = anomaly.iqr_fences(anomaly.rolling_quartiles(series.select("metric", "bucket", "value")))
    return fenced.select("metric", "bucket", "value", "q25", "q75", "iqr", "raw_lower", "raw_upper")


def run_bucket_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each registered metric from its previous bucket."""
    series = alert_series(spark, source_dir, settings(spark).alert_as_of)
    return anomaly.bucket_deviation(series.select("metric", "bucket", "value"))


def run_latest_bucket_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest bucket of each registered metric and the one before it."""
    series = alert_series(spark, source_dir, settings(spark).alert_as_of)
    return anomaly.latest_bucket_values(series.select("metric", "bucket", "value"))


def anomaly_bands(spark: SparkSession, source_dir: str, as_of: datetime, days: int = 1,
                  causal: bool = False, by: Sequence[str] = ()) -> DataFrame:
    series = alert_series(spark, source_dir, as_of, days, by)
    return anomaly.anomaly_bands(series.select("metric", *by, "bucket", "value"), causal=causal, by=by)


def run_anomaly_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values, centred bands and verdicts of the alert run's buckets."""
    return anomaly_bands(spark, source_dir, settings(spark).alert_as_of)


def run_anomaly_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Causal verdicts for the last seven days of buckets."""
    return anomaly_bands(spark, source_dir, settings(spark).alert_as_of, days=7, causal=True)


def run_segment_anomaly_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bands and verdicts computed per os value."""
    return anomaly_bands(spark, source_dir, settings(spark).alert_as_of, by=["os"])


def with_alert_text(spark: SparkSession, source_dir: str, bands: DataFrame) -> DataFrame:
    """Judged buckets with the metric's display name and alert text."""
    named = bands.join(read_registry(spark, source_dir).select("metric", "display_name"), "metric", "inner")
    return text.alert_text(named).select("metric", "display_name", "bucket", "value", "lower", "upper",
                                         "deviation", "alert_text", "is_anomaly")


def judged_buckets(spark: SparkSession, source_dir: str, as_of: datetime) -> DataFrame:
    """The latest closed bucket of each metric with its centred band, verdict and alert text."""
    return with_alert_text(spark, source_dir, anomaly.latest_rows(anomaly_bands(spark, source_dir, as_of)))


def anomaly_alerts(spark: SparkSession, source_dir: str, as_of: datetime) -> DataFrame:
    """Metrics whose latest closed bucket is outside its centred band, with alert text."""
    return judged_buckets(spark, source_dir, as_of).where(F.col("is_anomaly")).drop("is_anomaly")


def alerts_to_outbox(alerts: DataFrame) -> DataFrame:
    return alerts.select(F.lit("alert").alias("kind"), F.col("bucket").alias("period"), "metric",
                         F.col("alert_text").alias("text"))


ALERTS_SCHEMA = ("metric string, display_name string, bucket timestamp, value double, lower double, "
                 "upper double, deviation double, alert_text string")


def publish_alerts(spark: SparkSession, source_dir: str, outbox: str, as_of: datetime) -> DataFrame:
    """Run the alert check and publish one outbox row per flagged metric; none when nothing is flagged.

    An alert that an earlier run published for the latest bucket or a later one, and that is not flagged now, is withdrawn.
    """
    return publish_verdicts(spark, judged_buckets(spark, source_dir, as_of), outbox, closed_bucket_range(as_of)[1])


def publish_verdicts(spark: SparkSession, judged: DataFrame, outbox: str, end: datetime, start: datetime | None = None) -> DataFrame:
    """Store judged buckets, so the check runs once, publish the flagged ones and withdraw earlier alerts not flagged now.

    Alerts before ``end`` are withdrawn from ``start`` on, or without it from each metric's first judged bucket, also those
    of buckets that have no rows any more.
    """
    table = fresh_dir(spark, "verdicts")
    judged.write.parquet(table)
    judged = spark.read.schema(ALERTS_SCHEMA + ", is_anomaly boolean").parquet(table)
    written = judged.where(F.col("is_anomaly")).drop("is_anomaly")
    published = tables.read_outbox(spark, outbox).where((F.col("kind") == "alert") & (F.col("period") < instant(end)))
    if start is not None:
        published = published.where(F.col("period") >= instant(start))
    else:
        since = judged.groupBy("metric").agg(F.min("bucket").alias("since"))
        published = published.join(since, "metric").where(F.col("period") >= F.col("since"))
    gone = published.join(written.select("metric", F.col("bucket").alias("period")), ["metric", "period"], "left_anti")
    withdrawn = gone.select("kind", "period", "metric", F.lit(None).cast("string").alias("text"))
    withdrawn = spark.createDataFrame(withdrawn.collect(), schemas.OUTBOX)  # only alerts that changed their verdict
    tables.write_outbox(alerts_to_outbox(written).unionByName(withdrawn), outbox)
    return written


def run_alert_backfill_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outbox after the causal verdicts of seven days were published, and published again twice."""
    out, as_of = fresh_dir(spark, "alert_backfill_outbox"), settings(spark).alert_as_of
    start, end = closed_bucket_range(as_of, days=7)
    for _ in range(3):
        bands = anomaly_bands(spark, source_dir, as_of, days=7, causal=True)
        publish_verdicts(spark, with_alert_text(spark, source_dir, bands), f"{out}/outbox", end, start)
    return tables.read_outbox(spark, f"{out}/outbox")


def run_anomaly_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alert run's flagged metrics with text, stored and published to an outbox."""
    out = tables_dir(spark, "anomaly_alerts")
    return publish_alerts(spark, source_dir, f"{out}/outbox", settings(spark).alert_as_of)


# Check SQL (DuckDB dialect) of the intraday and alert jobs, for tests. Buckets come from
# epoch seconds, and bands from DuckDB's own window quantiles.
def bucket_sql(seconds: int) -> str:
    return f"to_timestamp(floor(epoch(time) / {seconds}) * {seconds})"


def _labels_sql() -> str:
    return ("CAST(timezone('UTC', bucket) AS DATE) AS event_date, "
            "strftime(timezone('UTC', bucket), '%H:%M') AS hm")


def _rounded_sql(num: str, den: str, digits: int) -> str:
    scale = float(10 ** digits)
    return f"round_even(CAST({num} AS DOUBLE) / NULLIF({den}, 0) * {scale}, 0) / {scale}"


def feed_buckets_sql(seconds: int, where: str = "", by: str = "") -> str:
    extra = f", {by}" if by else ""
    return f"""
WITH c AS (SELECT {bucket_sql(seconds)} AS bucket{extra}, COUNT(DISTINCT user_id) AS feed_users,
                  CAST(COUNT_IF(action = 'view') AS BIGINT) AS views, CAST(COUNT_IF(action = 'like') AS BIGINT) AS likes
           FROM ({_F}) {where} GROUP BY ALL)
SELECT bucket{extra}, {_labels_sql()}, feed_users, views, likes, {_rounded_sql('likes', 'views', 4)} AS ctr,
       {_rounded_sql('likes', 'feed_users', 2)} AS lpu, {_rounded_sql('views', 'feed_users', 2)} AS vpu FROM c"""


def message_buckets_sql(seconds: int, where: str = "", by: str = "") -> str:
    extra = f", {by}" if by else ""
    return f"""
WITH c AS (SELECT {bucket_sql(seconds)} AS bucket{extra}, COUNT(DISTINCT user_id) AS senders, COUNT(*) AS messages
           FROM ({_M}) {where} GROUP BY ALL)
SELECT bucket{extra}, {_labels_sql()}, senders, messages, {_rounded_sql('messages', 'senders', 2)} AS mpu FROM c"""


FEED_METRICS_15M_SQL = feed_buckets_sql(900)
MESSAGE_METRICS_15M_SQL = message_buckets_sql(900)
FEED_METRICS_HOURLY_SQL = feed_buckets_sql(3600)

LOG_TIME_EXTENT_SQL = f"""
SELECT 'feed' AS log, MIN(time) AS first_time, MAX(time) AS last_time, COUNT(*) AS rows FROM ({_F})
UNION ALL
SELECT 'mssg' AS log, MIN(time) AS first_time, MAX(time) AS last_time, COUNT(*) AS rows FROM ({_M})"""


def _alert_range_sql(start: str) -> str:
    return f"WHERE time >= TIMESTAMPTZ '{start} 00:00:00+00' AND time < TIMESTAMPTZ '2026-11-07 10:30:00+00'"


def _series_sql(start: str, by: str = "", where: str | None = None) -> str:
    extra = f", {by}" if by else ""
    where = where or _alert_range_sql(start)
    feed = feed_buckets_sql(900, where, by)
    msg = message_buckets_sql(900, where, by)
    parts = []
    for metric, (log, col) in anomaly.METRIC_COLUMNS.items():
        src = feed if log == "feed" else msg
        parts.append(f"SELECT '{metric}' AS metric{extra}, bucket, CAST({col} AS DOUBLE) AS value FROM ({src})")
    return (f"SELECT s.metric{', s.' + by if by else ''}, r.log, r.display_name, s.bucket, s.value "
            f"FROM ({' UNION ALL '.join(parts)}) s JOIN metric_registry r ON r.metric = s.metric")


def bands_sql(start: str, causal: bool, by: str = "", where: str | None = None, width: float = 5.0, window: int = 5) -> str:
    part = "metric" + (f", {by}" if by else "")
    frame = f"ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW" if causal else "ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING"
    return f"""
WITH s AS ({_series_sql(start, by, where)}),
q AS (SELECT {part}, bucket, value, LAG(value) OVER w AS prev,
             CASE WHEN COUNT(value) OVER w5 = {window} THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
             CASE WHEN COUNT(value) OVER w5 = {window} THEN quantile_cont(value, 0.75) OVER w5 END AS q75
      FROM s WINDOW w AS (PARTITION BY {part} ORDER BY bucket),
                    w5 AS (PARTITION BY {part} ORDER BY bucket ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, q25 - {width} * (q75 - q25) AS raw_lower, q75 + {width} * (q75 - q25) AS raw_upper FROM q),
b AS (SELECT *, round_even(AVG(raw_lower) OVER c * 1000000.0, 0) / 1000000.0 AS lower,
                round_even(AVG(raw_upper) OVER c * 1000000.0, 0) / 1000000.0 AS upper
      FROM r WINDOW c AS (PARTITION BY {part} ORDER BY bucket {frame}))
SELECT {part}, bucket, value, q25, q75, lower, upper,
       COALESCE(value < lower OR value > upper, false) AS is_anomaly,
       abs(1.0 - value / NULLIF(prev, 0)) AS deviation
FROM b"""


METRIC_SERIES_15M_SQL = _series_sql("2026-11-06")

ROLLING_IQR_FENCES_SQL = f"""
WITH q AS (SELECT metric, bucket, value,
                  CASE WHEN COUNT(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
                  CASE WHEN COUNT(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75
           FROM ({_series_sql("2026-11-06")})
           WINDOW w5 AS (PARTITION BY metric ORDER BY bucket ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT metric, bucket, value, q25, q75, q75 - q25 AS iqr, q25 - 5.0 * (q75 - q25) AS raw_lower,
       q75 + 5.0 * (q75 - q25) AS raw_upper FROM q"""

BUCKET_DEVIATION_SQL = f"""
SELECT metric, bucket, value, LAG(value) OVER w AS previous_value,
       abs(1.0 - value / NULLIF(LAG(value) OVER w, 0)) AS deviation
FROM ({_series_sql("2026-11-06")}) WINDOW w AS (PARTITION BY metric ORDER BY bucket)"""

LATEST_BUCKET_VALUES_SQL = f"""
WITH s AS (SELECT metric, bucket, value, LAG(bucket) OVER w AS previous_bucket, LAG(value) OVER w AS previous_value,
                  ROW_NUMBER() OVER (PARTITION BY metric ORDER BY bucket DESC) AS rn
           FROM ({_series_sql("2026-11-06")}) WINDOW w AS (PARTITION BY metric ORDER BY bucket))
SELECT metric, bucket, value, previous_bucket, previous_value FROM s WHERE rn = 1"""

ANOMALY_BANDS_SQL = bands_sql("2026-11-06", causal=False)
ANOMALY_BACKFILL_SQL = bands_sql("2026-10-31", causal=True)
SEGMENT_ANOMALY_BANDS_SQL = bands_sql("2026-11-06", causal=False, by="os")


def _alert_rows_sql() -> str:
    pct = ("CASE WHEN deviation IS NULL THEN 'n/a' ELSE "
           "printf('%,.2f%%', round_even(deviation * 100.0 * 100.0, 0) / 100.0) END")
    value = "CASE WHEN value IS NULL THEN 'n/a' ELSE printf('%.4f', value) END"
    return f"""
WITH b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY metric ORDER BY bucket DESC) AS rn FROM ({ANOMALY_BANDS_SQL}))
SELECT b.metric, r.display_name, b.bucket, b.value, b.lower, b.upper, b.deviation,
       'Anomaly in ' || r.display_name || ' (' || b.metric || ') at '
       || strftime(timezone('UTC', b.bucket), '%Y-%m-%d %H:%M') || ': value ' || {value}
       || ', deviation from previous bucket ' || {pct} AS alert_text
FROM b JOIN metric_registry r ON r.metric = b.metric WHERE b.rn = 1 AND b.is_anomaly"""


ANOMALY_ALERTS_SQL = _alert_rows_sql()

ALERT_BACKFILL_OUTBOX_SQL = f"""
SELECT 'alert' AS kind, bucket AS period, metric FROM ({ANOMALY_BACKFILL_SQL}) WHERE is_anomaly"""
