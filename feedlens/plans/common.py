"""Inputs shared by the jobs: valid log rows up to the report day, and run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.filters import filter_history
from feedlens.settings import RunSettings
from feedlens.sources.logs import read_feed, read_messages, valid_rows


def settings(spark: SparkSession) -> RunSettings:
    return RunSettings.from_spark(spark)


def valid_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_rows(read_feed(spark, source_dir))


def valid_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_rows(read_messages(spark, source_dir))


def feed_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed rows dated up to the report day."""
    return filter_history(valid_feed(spark, source_dir), settings(spark).report_as_of)


def message_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid message rows dated up to the report day."""
    return filter_history(valid_messages(spark, source_dir), settings(spark).report_as_of)


# Check SQL (DuckDB dialect) for the valid rows of each log, with their UTC date ``d``.
# The job modules build their checking queries from these.
VALID_FEED_SQL = """
SELECT user_id, post_id, action, time, gender, age, os, source,
       CAST(timezone('UTC', time) AS DATE) AS d
FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND action IS NOT NULL AND time IS NOT NULL
  AND gender IS NOT NULL AND age IS NOT NULL AND os IS NOT NULL AND source IS NOT NULL
"""

VALID_MESSAGES_SQL = """
SELECT user_id, reciever_id AS receiver_id, time, gender, age, os, source,
       CAST(timezone('UTC', time) AS DATE) AS d
FROM message_actions
WHERE user_id IS NOT NULL AND reciever_id IS NOT NULL AND time IS NOT NULL
  AND gender IS NOT NULL AND age IS NOT NULL AND os IS NOT NULL AND source IS NOT NULL
"""

REPORT_DAY_SQL = "DATE '2026-11-06'"
