"""Fifteen-minute (or any width) bucket metrics of the feed and the messenger.

Buckets are computed with integer arithmetic on the event time and only buckets with rows
exist. Intraday ratios are rounded half to even before anomaly detection uses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import bucket_start, event_date, hm_label, round_half_even, safe_ratio
from feedlens.operators.daily import LIKE, VIEW, approx_distinct


def _labels(df: DataFrame, by: Sequence[str]) -> list:
    return ["bucket", *by, event_date("bucket").alias("event_date"), hm_label("bucket").alias("hm")]


def feed_counts_by_bucket(feed: DataFrame, minutes: int = 15, by: Sequence[str] = ()) -> DataFrame:
    return (feed.withColumn("bucket", bucket_start("time", minutes))
            .groupBy("bucket", *by).agg(
                F.countDistinct("user_id").alias("feed_users"),
                F.count_if(F.col("action") == VIEW).alias("views"),
                F.count_if(F.col("action") == LIKE).alias("likes")))


def feed_ratios(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label columns and rounded ratios over per-bucket feed counts."""
    return counts.select(
        *_labels(counts, by), "feed_users", "views", "likes",
        round_half_even(safe_ratio("likes", "views"), 4).alias("ctr"),
        round_half_even(safe_ratio("likes", "feed_users"), 2).alias("lpu"),
        round_half_even(safe_ratio("views", "feed_users"), 2).alias("vpu"))


def feed_metrics_15m(feed: DataFrame, minutes: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """Per bucket: feed_users, views, likes, ctr (4 decimals), lpu and vpu (2 decimals)."""
    return feed_ratios(feed_counts_by_bucket(feed, minutes, by), by)


def message_counts_by_bucket(messages: DataFrame, minutes: int = 15, by: Sequence[str] = ()) -> DataFrame:
    return (messages.withColumn("bucket", bucket_start("time", minutes))
            .groupBy("bucket", *by).agg(
                F.countDistinct("user_id").alias("senders"),
                F.count(F.lit(1)).alias("messages")))


def message_ratios(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return counts.select(*_labels(counts, by), "senders", "messages",
                         round_half_even(safe_ratio("messages", "senders"), 2).alias("mpu"))


def message_metrics_15m(messages: DataFrame, minutes: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """Per bucket: senders, messages and mpu (2 decimals)."""
    return message_ratios(message_counts_by_bucket(messages, minutes, by), by)


def approx_feed_users_15m(feed: DataFrame, minutes: int = 15, lg_k: int = 14) -> DataFrame:
    """Per bucket: sketch-estimated distinct users (about 0.8% standard error), exact views and likes."""
    return (feed.withColumn("bucket", bucket_start("time", minutes))
            .groupBy("bucket").agg(
                approx_distinct(F.col("user_id"), lg_k).alias("feed_users"),
                F.count_if(F.col("action") == VIEW).alias("views"),
                F.count_if(F.col("action") == LIKE).alias("likes")))


def series_extent(df: DataFrame, log: str) -> DataFrame:
    """Earliest and latest event time and row count of a log."""
    return df.agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                  F.count(F.lit(1)).alias("rows")).select(F.lit(log).alias("log"), "*")
