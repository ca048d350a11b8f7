"""Looking back at alerts: which users moved a metric, and how many alerts other settings would have raised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import bucket_start, round_half_even
from feedlens.operators import anomaly, intraday
from feedlens.operators.filters import closed_bucket_range, filter_closed_buckets, filter_time_range
from feedlens.operators.slices import DIMENSIONS
from feedlens.plans.alerts import alert_series, bands_sql, feed_buckets_sql, message_buckets_sql
from feedlens.plans.common import settings, valid_feed, valid_messages
from feedlens.session import fresh_dir
from feedlens.sources.logs import read_registry

#: Metrics that are numbers of users or events: 0, not unknown, where a segment has no rows.
COUNTS = ["feed_dau", "feed_views", "feed_likes", "mssg_dau", "mssg_messages"]
SEGMENT = ["dimension", "dimension_value"]


def by_dimension(rows: DataFrame) -> DataFrame:
    """Each log row once per dimension, with the dimension's name and its value as text."""
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in DIMENSIONS]
    return rows.select("*", F.inline(F.array(*values)))


def flagged_buckets(series: DataFrame) -> DataFrame:
    """Buckets with an anomaly by causal bands, and the metric's bucket before: metric, log, bucket, previous_bucket."""
    bands = anomaly.anomaly_bands(series.select("metric", "log", "bucket", "value"), causal=True, by=["log"])
    before = F.lag("bucket").over(Window.partitionBy("metric", "log").orderBy("bucket"))
    return bands.withColumn("previous_bucket", before).where("is_anomaly").select("metric", "log", "bucket", "previous_bucket")


def alert_breakdown(alerts: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """For each alert and value of gender, age and os: the metric among its users in the bucket and the one before, and the change.

    A value that has rows in only one of the buckets counts 0 in the other; its ratios are null there. Only log rows of the
    alerts' buckets are grouped.
    """
    both = alerts.select("metric", "log", "bucket", "previous_bucket", F.explode(F.array("bucket", "previous_bucket")).alias("at"))

    def metrics(rows: DataFrame, log: str, grouped) -> DataFrame:
        wanted = both.where(F.col("log") == log).select("at").distinct()
        used = rows.withColumn("at", bucket_start("time", 15)).join(wanted, "at", "left_semi").drop("at")
        return anomaly.melt_metrics(grouped(by_dimension(used), by=SEGMENT), log, SEGMENT)
    values = metrics(feed, "feed", intraday.feed_metrics_15m).unionByName(metrics(messages, "mssg", intraday.message_metrics_15m))
    found = both.join(values.withColumnRenamed("bucket", "at"), ["metric", "at"]).groupBy("metric", "bucket", *SEGMENT, "previous_bucket").agg(
        F.max(F.when(F.col("at") == F.col("bucket"), F.col("value"))).alias("value"),
        F.max(F.when(F.col("at") == F.col("previous_bucket"), F.col("value"))).alias("previous_value"))
    known = lambda name: F.when(F.col("metric").isin(COUNTS), F.coalesce(name, F.lit(0.0))).otherwise(F.col(name)).alias(name)
    return found.select("metric", "bucket", *SEGMENT, "previous_bucket", known("value"), known("previous_value")) \
        .withColumn("change", F.col("value") - F.col("previous_value"))


def run_alert_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who moved the metric of each alert of the last seven days."""
    as_of = settings(spark).alert_as_of
    # stored, since both logs look up the alerts' buckets
    path = fresh_dir(spark, "flagged-buckets")
    flagged_buckets(alert_series(spark, source_dir, as_of, days=7)).write.parquet(path)
    alerts = spark.read.schema("metric string, log string, bucket timestamp, previous_bucket timestamp").parquet(path)
    return alert_breakdown(alerts, *(filter_closed_buckets(rows(spark, source_dir), as_of, 7) for rows in (valid_feed, valid_messages)))


WIDTHS, WINDOWS = (1.5, 3.0, 5.0, 10.0), (5, 10, 20)


def alert_sensitivity(series: DataFrame, widths: Sequence[float] = WIDTHS, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """For each metric, band width and window length: rows that causal bands could judge, and those they would have flagged.

    ``series`` has (metric, value, bucket). All settings share one sort of each series, and quartiles are taken once per window.
    """
    order = Window.partitionBy("metric").orderBy("bucket")
    quartiles = {n: F.when(F.count("value").over(order.rowsBetween(-n, -1)) == n,
                           F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(order.rowsBetween(-n, -1))) for n in windows}
    rows = series.select("metric", "bucket", "value", *[q.alias(f"q{n}") for n, q in quartiles.items()])
    every = [(a, n) for a in widths for n in windows]
    outside = []
    for i, (a, n) in enumerate(every):
        low, high = F.col(f"q{n}")[0], F.col(f"q{n}")[1]
        mean = lambda bound: round_half_even(F.avg(bound).over(order.rowsBetween(1 - n, 0)), anomaly.BAND_DIGITS)
        lower, upper = mean(low - a * (high - low)), mean(high + a * (high - low))
        outside.append(((F.col("value") < lower) | (F.col("value") > upper)).alias(f"outside_{i}"))
    judged = rows.select("metric", *outside)
    # a comparison with a null bound or value is null, and not counted
    counts = judged.groupBy("metric").agg(F.array(*[
        F.struct(F.lit(float(a)).alias("width"), F.lit(n).alias("window"), F.count(f"outside_{i}").alias("judged"), F.count_if(f"outside_{i}").alias("flagged"))
        for i, (a, n) in enumerate(every)]).alias("settings"))
    return counts.select("metric", F.inline("settings"))


def run_alert_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts that each of twelve settings would have raised per registered metric over the whole log."""
    run = settings(spark)
    end = closed_bucket_range(run.alert_as_of)[1]
    feed, messages = (filter_time_range(rows(spark, source_dir), run.log_start, end) for rows in (valid_feed, valid_messages))
    registry = read_registry(spark, source_dir)
    series = anomaly.registered_series(intraday.feed_metrics_15m(feed), intraday.message_metrics_15m(messages), registry)
    # a metric without any bucket is judged 0 times
    silent = registry.select("metric", F.lit(None).cast("timestamp").alias("bucket"), F.lit(None).cast("double").alias("value"))
    return alert_sensitivity(series.select("metric", "bucket", "value").unionByName(silent))


# Check SQL (DuckDB dialect) of the alert reviews, for tests.
_RANGE = "time >= TIMESTAMPTZ '{} 00:00:00+00' AND time < TIMESTAMPTZ '2026-11-07 10:30:00+00'"


def _segments_sql(log: str) -> str:
    """Bucket metrics per value of each dimension, in long form."""
    parts = []
    for dimension in DIMENSIONS:
        buckets = (feed_buckets_sql if log == "feed" else message_buckets_sql)(900, f"WHERE {_RANGE.format('2026-10-31')}", dimension)
        parts += [f"SELECT '{metric}' AS metric, bucket, '{dimension}' AS dimension, CAST({dimension} AS VARCHAR) AS dimension_value, "
                  f"CAST({column} AS DOUBLE) AS value FROM ({buckets})"
                  for metric, (of, column) in anomaly.METRIC_COLUMNS.items() if of == log]
    return " UNION ALL ".join(parts)


_COUNTED = ", ".join(f"'{metric}'" for metric in COUNTS)

ALERT_BREAKDOWN_SQL = f"""
WITH b AS (SELECT metric, bucket, is_anomaly, LAG(bucket) OVER (PARTITION BY metric ORDER BY bucket) AS previous_bucket
           FROM ({bands_sql("2026-10-31", causal=True)})),
     v AS ({_segments_sql("feed")} UNION ALL {_segments_sql("mssg")}),
     k AS (SELECT DISTINCT b.metric, b.bucket, v.dimension, v.dimension_value, b.previous_bucket
           FROM b JOIN v ON v.metric = b.metric AND v.bucket IN (b.bucket, b.previous_bucket) WHERE b.is_anomaly),
     r AS (SELECT k.*, CASE WHEN k.metric IN ({_COUNTED}) THEN COALESCE(x.value, 0) ELSE x.value END AS value,
                  CASE WHEN k.metric IN ({_COUNTED}) THEN COALESCE(y.value, 0) ELSE y.value END AS previous_value
           FROM k LEFT JOIN v x ON (x.metric, x.bucket, x.dimension, x.dimension_value) = (k.metric, k.bucket, k.dimension, k.dimension_value)
                  LEFT JOIN v y ON (y.metric, y.bucket, y.dimension, y.dimension_value) = (k.metric, k.previous_bucket, k.dimension, k.dimension_value))
SELECT *, value - previous_value AS change FROM r"""


def _sensitivity_sql(a: float, n: int) -> str:
    bands = bands_sql("2026-08-24", causal=True, width=a, window=n)
    return f"""
SELECT r.metric, CAST({a} AS DOUBLE) AS width, {n} AS "window", COUNT_IF(value IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL) AS judged,
       COUNT_IF(COALESCE(is_anomaly, false)) AS flagged FROM metric_registry r LEFT JOIN ({bands}) b ON b.metric = r.metric GROUP BY r.metric"""


ALERT_SENSITIVITY_SQL = " UNION ALL ".join(_sensitivity_sql(a, n) for a in WIDTHS for n in WINDOWS)
