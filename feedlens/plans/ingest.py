"""Batch ingest of the logs: typed rows split into a clean table and a quarantine.

``<root>/status=clean`` and ``<root>/status=quarantine`` are the two tables, so both can be read
at once from ``<root>``. Each write replaces its table, so a rerun never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens import schemas
from feedlens.functions import event_date
from feedlens.plans.common import settings
from feedlens.session import fresh_dir
from feedlens.settings import RunSettings
from feedlens.sources.logs import read_feed, read_messages, tag_rows, write_split

LOG_SCHEMAS = {"feed": schemas.FEED_ACTIONS, "mssg": schemas.MESSAGE_ACTIONS}


def clean_path(root: str) -> str:
    return f"{root}/status=clean"


def quarantine_path(root: str) -> str:
    return f"{root}/status=quarantine"


def ingest(df: DataFrame, root: str, run: RunSettings) -> None:
    """Write the clean rows and the quarantined rows (with their reason) of one log."""
    write_split(df, root, run)


def read_ingested(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Clean and quarantined rows together, with ``reason`` NULL for clean rows."""
    schema = StructType(LOG_SCHEMAS[log].fields + [StructField("reason", StringType()),
                                                   StructField("status", StringType())])
    return spark.read.schema(schema).parquet(root).drop("status")


def run_ingest_feed_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed log split into clean and quarantined rows, written to fresh tables."""
    root = fresh_dir(spark, "ingest_feed_actions") + "/feed_actions"
    ingest(read_feed(spark, source_dir), root, settings(spark))
    return read_ingested(spark, root, "feed")


def run_ingest_message_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message log split into clean and quarantined rows, written to fresh tables."""
    root = fresh_dir(spark, "ingest_message_actions") + "/message_actions"
    ingest(read_messages(spark, source_dir), root, settings(spark))
    return read_ingested(spark, root, "mssg")


def quarantine_summary(feed: DataFrame, messages: DataFrame, run: RunSettings) -> DataFrame:
    """Quarantined rows per log, reason and UTC day of ``time`` (NULL day when time is NULL)."""
    parts = []
    for log, df in (("feed", feed), ("mssg", messages)):
        parts.append(tag_rows(df, run).where(F.col("reason").isNotNull())
                     .select(F.lit(log).alias("log"), "reason", event_date("time").alias("event_date")))
    return (parts[0].unionByName(parts[1]).groupBy("log", "reason", "event_date")
            .agg(F.count(F.lit(1)).alias("rows")))


def run_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per log, reason and day."""
    return quarantine_summary(read_feed(spark, source_dir), read_messages(spark, source_dir), settings(spark))


# Check SQL (DuckDB dialect) of the ingest jobs, for tests.
def _reason_sql(columns: list[str]) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in columns)
    return (f"CASE WHEN {nulls} THEN 'null_column' "
            "WHEN time < TIMESTAMPTZ '2026-08-24 00:00:00+00' OR time > TIMESTAMPTZ '2026-11-07 10:40:00+00' "
            "THEN 'bad_time' END")


_FEED_COLS = ["user_id", "post_id", "action", "time", "gender", "age", "os", "source"]
_MSG_COLS = ["user_id", "reciever_id", "time", "gender", "age", "os", "source"]

INGEST_FEED_ACTIONS_SQL = f"SELECT {', '.join(_FEED_COLS)}, {_reason_sql(_FEED_COLS)} AS reason FROM feed_actions"

INGEST_MESSAGE_ACTIONS_SQL = (
    "SELECT user_id, reciever_id AS receiver_id, time, gender, age, os, source, "
    f"{_reason_sql(_MSG_COLS)} AS reason FROM message_actions")

QUARANTINE_SUMMARY_SQL = f"""
WITH q AS (SELECT 'feed' AS log, reason, time FROM ({INGEST_FEED_ACTIONS_SQL})
           UNION ALL SELECT 'mssg' AS log, reason, time FROM ({INGEST_MESSAGE_ACTIONS_SQL}))
SELECT log, reason, CAST(timezone('UTC', time) AS DATE) AS event_date, COUNT(*) AS rows
FROM q WHERE reason IS NOT NULL GROUP BY ALL"""
