"""The outbox: report and alert text rows that a delivery service picks up.

Each job publishes its own rows; rerunning any of them rewrites its (kind, period, metric)
partitions, so the outbox holds one copy of each report and alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import alerts, reports
from feedlens.plans.common import settings
from feedlens.session import fresh_dir
from feedlens.sources import tables


def morning_run(spark: SparkSession, source_dir: str, root: str) -> None:
    """The feed report, the app report and the alert check of one morning.

    Reports are stored under ``<root>/reports`` and every text goes to ``<root>/outbox``.
    """
    run = settings(spark)
    outbox = f"{root}/outbox"
    reports.publish_feed_report(spark, source_dir, f"{root}/reports/feed", outbox, run.report_as_of)
    reports.publish_app_report(spark, source_dir, f"{root}/reports/app", outbox, run.report_day)
    alerts.publish_alerts(spark, source_dir, outbox, run.alert_as_of)


def run_report_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outbox after the morning jobs ran twice; the second run must not add rows."""
    root = fresh_dir(spark, "report_outbox")
    morning_run(spark, source_dir, root)
    morning_run(spark, source_dir, root)
    return tables.read_outbox(spark, f"{root}/outbox")


# Check SQL (DuckDB dialect) of the outbox after the morning run, for tests.
REPORT_OUTBOX_SQL = f"""
SELECT 'feed' AS kind, CAST(event_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS period, CAST(NULL AS VARCHAR) AS metric,
       report_text AS text FROM ({reports.FEED_DAILY_REPORT_SQL})
UNION ALL
SELECT 'app' AS kind, CAST(event_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS period, CAST(NULL AS VARCHAR) AS metric,
       report_text AS text FROM ({reports.APP_REPORT_TEXT_SQL})
UNION ALL
SELECT 'alert' AS kind, bucket AS period, metric, alert_text AS text FROM ({alerts.ANOMALY_ALERTS_SQL})"""
