"""Report and alert text, built as a string column per row with ``concat_ws``.

Counts print with comma thousands separators, ratios as percentages with 2 decimals,
per-user ratios with 2 decimals, changes as signed percentages; NULL prints ``n/a``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import format_count, format_decimal, format_percent, utc_minute_label

COUNT, PERCENT, DECIMAL = "count", "percent", "decimal"

# (column, label, format) of each value in the app report, by section.
APP_SECTIONS = [
    ("App", [("dau", "active users", COUNT), ("dau_ios", "active on iOS", COUNT),
             ("dau_android", "active on Android", COUNT), ("new_users", "new users", COUNT),
             ("new_users_ads", "new from ads", COUNT), ("new_users_organic", "new organic", COUNT)]),
    ("Feed", [("feed_users", "active users", COUNT), ("ctr", "CTR", PERCENT),
              ("lpu", "likes per user", DECIMAL), ("likes", "likes", COUNT), ("views", "views", COUNT),
              ("events_feed", "events", COUNT), ("posts", "posts", COUNT)]),
    ("Messenger", [("senders", "senders", COUNT), ("messages", "messages", COUNT),
                   ("mpu", "messages per sender", DECIMAL)]),
]

APP_METRICS = [col for _, items in APP_SECTIONS for col, _, _ in items]


def format_value(col: str, kind: str) -> Column:
    if kind == PERCENT:
        return format_percent(col)
    if kind == DECIMAL:
        return format_decimal(col)
    return format_count(col)


def feed_report_text(report: DataFrame) -> DataFrame:
    """Add ``report_text``: date, active users, views, likes and CTR of each row."""
    text = F.concat_ws(
        "", F.lit("Feed report for "), F.col("event_date").cast("string"),
        F.lit(": active users "), format_count("feed_users"),
        F.lit(", views "), format_count("views"),
        F.lit(", likes "), format_count("likes"),
        F.lit(", CTR "), format_percent("ctr"))
    return report.withColumn("report_text", text)


def change_text(metric: str) -> Column:
    return F.concat_ws(
        "", F.lit(" (day "), format_percent(f"{metric}_change_1d", signed=True),
        F.lit(", week "), format_percent(f"{metric}_change_7d", signed=True),
        F.lit(", month "), format_percent(f"{metric}_change_30d", signed=True), F.lit(")"))


def app_report_text(report: DataFrame) -> DataFrame:
    """``(event_date, report_text)``: the three sections, each value with its 1, 7 and 30 day change."""
    lines = [F.concat_ws("", F.lit("App report for "), F.col("event_date").cast("string"))]
    for section, items in APP_SECTIONS:
        lines.append(F.lit(f"{section}:"))
        for col, label, kind in items:
            lines.append(F.concat_ws("", F.lit(f"  {label}: "), format_value(col, kind), change_text(col)))
    return report.select("event_date", F.concat_ws("\n", *lines).alias("report_text"))


def alert_text(alerts: DataFrame) -> DataFrame:
    """Add ``alert_text``: metric name, bucket, current value and deviation from the previous bucket."""
    value = F.when(F.col("value").isNull(), F.lit("n/a")).otherwise(
        F.format_string("%.4f", F.col("value")))
    text = F.concat_ws(
        "", F.lit("Anomaly in "), F.col("display_name"), F.lit(" ("), F.col("metric"), F.lit(") at "),
        utc_minute_label("bucket"),
        F.lit(": value "), value, F.lit(", deviation from previous bucket "), format_percent("deviation"))
    return alerts.withColumn("alert_text", text)
