"""Streaming jobs run over the whole log with an available-now trigger, then read back.

Each run gets fresh tables and checkpoints under the shared folder; a scheduler that keeps
the same folders instead resumes every stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.anomaly import METRIC_COLUMNS
from feedlens.plans import alerts as batch_alerts
from feedlens.plans import ingest as batch_ingest
from feedlens.plans.common import VALID_FEED_SQL, VALID_MESSAGES_SQL
from feedlens.plans.common import settings
from feedlens.session import fresh_dir
from feedlens.sources import tables
from feedlens.sources.logs import read_registry, table_path
from feedlens.streaming import alerts, ingest, metrics


def _metrics(spark: SparkSession, source_dir: str, log: str, name: str, table_name: str) -> DataFrame:
    root = fresh_dir(spark, name)
    table = f"{root}/buckets"
    query = metrics.stream_metrics_15m(spark, table_path(source_dir, table_name), log, table,
                                       f"{root}/checkpoint", settings(spark))
    query.awaitTermination()
    if not tables.path_exists(spark, table):
        return spark.createDataFrame([], metrics.SCHEMAS[log])
    return metrics.read_batches(spark, table, metrics.SCHEMAS[log])


def run_stream_feed_metrics_15m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen-minute feed metrics from a stream over the log, each closed bucket once."""
    return _metrics(spark, source_dir, "feed", "stream_feed_metrics_15m", "feed_actions")


def run_stream_message_metrics_15m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen-minute messenger metrics from a stream over the log, each closed bucket once."""
    return _metrics(spark, source_dir, "mssg", "stream_message_metrics_15m", "message_actions")


def _ingest(spark: SparkSession, source_dir: str, log: str, name: str, table_name: str) -> DataFrame:
    root = fresh_dir(spark, name)
    query = ingest.start_ingest_stream(spark, table_path(source_dir, table_name), log, f"{root}/rows",
                                       f"{root}/checkpoint", settings(spark))
    query.awaitTermination()
    return ingest.read_stream_ingest(spark, f"{root}/rows", log)


def run_stream_ingest_feed_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed log ingested by a stream into clean and quarantined rows."""
    return _ingest(spark, source_dir, "feed", "stream_ingest_feed_actions", "feed_actions")


def run_stream_ingest_message_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message log ingested by a stream into clean and quarantined rows."""
    return _ingest(spark, source_dir, "mssg", "stream_ingest_message_actions", "message_actions")


def run_stream_anomaly_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts from streams over both logs, every closed bucket judged once."""
    root = fresh_dir(spark, "stream_anomaly_alerts")
    registry = read_registry(spark, source_dir)
    run = settings(spark)
    for log, name in (("feed", "feed_actions"), ("mssg", "message_actions")):
        query = alerts.start_alert_stream(spark, table_path(source_dir, name), log, registry, root,
                                          f"{root}/outbox", run)
        query.awaitTermination()
    return alerts.read_alerts(spark, root)


# Check SQL (DuckDB dialect) of what the streams must hold once the whole log has been
# read: the batch results over accepted rows, for buckets closed by the watermark.
_SPAN = ("time >= TIMESTAMPTZ '2026-08-24 00:00:00+00' AND time <= TIMESTAMPTZ '2026-11-07 10:40:00+00'")


def _closed_sql(log_sql: str) -> str:
    return (f"{_SPAN} AND {batch_alerts.bucket_sql(900)} + INTERVAL 15 MINUTE <= "
            f"(SELECT MAX(time) FROM ({log_sql}) WHERE {_SPAN}) - INTERVAL 2 HOUR")


STREAM_FEED_METRICS_15M_SQL = batch_alerts.feed_buckets_sql(900, "WHERE " + _closed_sql(VALID_FEED_SQL))
STREAM_MESSAGE_METRICS_15M_SQL = batch_alerts.message_buckets_sql(900, "WHERE " + _closed_sql(VALID_MESSAGES_SQL))

STREAM_INGEST_FEED_ACTIONS_SQL = batch_ingest.INGEST_FEED_ACTIONS_SQL
STREAM_INGEST_MESSAGE_ACTIONS_SQL = batch_ingest.INGEST_MESSAGE_ACTIONS_SQL


def _stream_alerts_sql() -> str:
    parts = []
    for log, log_sql in (("feed", VALID_FEED_SQL), ("mssg", VALID_MESSAGES_SQL)):
        metrics_of_log = [m for m, (lg, _) in METRIC_COLUMNS.items() if lg == log]
        names = ", ".join(f"'{m}'" for m in metrics_of_log)
        bands = batch_alerts.bands_sql("", causal=True, where="WHERE " + _closed_sql(log_sql))
        parts.append(f"SELECT metric, bucket, value, lower, upper, deviation FROM ({bands}) "
                     f"WHERE is_anomaly AND metric IN ({names})")
    return " UNION ALL ".join(parts)


STREAM_ANOMALY_ALERTS_SQL = _stream_alerts_sql()
