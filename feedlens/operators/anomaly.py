"""Rolling interquartile-range anomaly detection on fifteen-minute metric series.

A series is one registered metric (optionally per segment) in bucket order. For each row,
the 25th and 75th percentiles of the ``n`` previous rows give fences ``q25 - a·iqr`` and
``q75 + a·iqr``; the fences are smoothed over neighbouring rows and a value strictly outside
the smoothed band is an anomaly. Everything runs as window functions over the aggregated
series (about 96 rows per metric and day), partitioned by metric and segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import round_half_even, safe_ratio

# Registered metric name -> (log it is computed from, column of the bucket metrics table).
METRIC_COLUMNS = {
    "feed_dau": ("feed", "feed_users"),
    "feed_views": ("feed", "views"),
    "feed_likes": ("feed", "likes"),
    "feed_ctr": ("feed", "ctr"),
    "feed_lpu": ("feed", "lpu"),
    "feed_vpu": ("feed", "vpu"),
    "mssg_dau": ("mssg", "senders"),
    "mssg_messages": ("mssg", "messages"),
    "mssg_mpu": ("mssg", "mpu"),
}

BAND_DIGITS = 6


def melt_metrics(buckets: DataFrame, log: str, by: Sequence[str] = ()) -> DataFrame:
    """Bucket metrics of one log in long form: ``(metric, *by, bucket, value double)``.

    NULL values (a CTR without views) are kept as rows.
    """
    wanted = [(m, c) for m, (lg, c) in METRIC_COLUMNS.items() if lg == log]
    wide = buckets.select("bucket", *by, *[F.col(c).cast("double").alias(m) for m, c in wanted])
    long = wide.unpivot(["bucket", *by], [m for m, _ in wanted], "metric", "value")
    return long.select("metric", *by, "bucket", "value")


def registered_series(feed_buckets: DataFrame, message_buckets: DataFrame, registry: DataFrame,
                      by: Sequence[str] = ()) -> DataFrame:
    """Series of the registry's metrics, with its ``log`` and ``display_name``.

    The registry is a small configuration table; the join keeps only registered metrics.
    """
    long = melt_metrics(feed_buckets, "feed", by).unionByName(melt_metrics(message_buckets, "mssg", by))
    return long.join(registry.select("metric", "log", "display_name"), "metric", "inner")


def _series_window(by: Sequence[str]) -> Window:
    return Window.partitionBy("metric", *by).orderBy("bucket")


def rolling_quartiles(series: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Add ``q25``, ``q75``: linearly interpolated percentiles of the ``n`` previous values.

    NULL unless all ``n`` previous rows exist and are non-NULL.
    """
    frame = _series_window(by).rowsBetween(-n, -1)
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(frame)
    full = F.count("value").over(frame) == n
    return (series.withColumn("_q", F.when(full, quartiles))
            .withColumn("q25", F.col("_q")[0]).withColumn("q75", F.col("_q")[1]).drop("_q"))


def iqr_fences(quartiles: DataFrame, a: float = 5.0) -> DataFrame:
    """Add ``iqr``, ``raw_lower = q25 - a·iqr`` and ``raw_upper = q75 + a·iqr`` (not clamped at 0)."""
    iqr = F.col("q75") - F.col("q25")
    return (quartiles.withColumn("iqr", iqr)
            .withColumn("raw_lower", F.col("q25") - F.lit(a) * F.col("iqr"))
            .withColumn("raw_upper", F.col("q75") + F.lit(a) * F.col("iqr")))


def smooth_fences(fences: DataFrame, n: int = 5, causal: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Add ``lower``, ``upper``: means of the non-NULL raw fences over a frame of ``n`` rows.

    Centred (rows ``i-n//2 .. i+(n-1)//2``) for display, causal (rows ``i-n+1 .. i``) for
    verdicts that must not look ahead. Rounded to 6 decimals so float noise does not decide
    a comparison at the boundary.
    """
    w = _series_window(by)
    frame = w.rowsBetween(-(n - 1), 0) if causal else w.rowsBetween(-(n // 2), (n - 1) // 2)
    return (fences.withColumn("lower", round_half_even(F.avg("raw_lower").over(frame), BAND_DIGITS))
            .withColumn("upper", round_half_even(F.avg("raw_upper").over(frame), BAND_DIGITS)))


def previous_value(by: Sequence[str] = ()) -> Column:
    return F.lag("value").over(_series_window(by))


def deviation(value: Column, previous: Column) -> Column:
    """``|1 - value / previous|``; NULL when either is NULL or ``previous`` is 0."""
    return F.abs(F.lit(1.0) - safe_ratio(value, previous))


def flag_anomalies(bands: DataFrame) -> DataFrame:
    """Add ``is_anomaly``: the value is strictly outside ``[lower, upper]``; false on NULL."""
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    return bands.withColumn("is_anomaly", F.coalesce(outside, F.lit(False)))


def anomaly_bands(series: DataFrame, a: float = 5.0, n: int = 5, causal: bool = False,
                  by: Sequence[str] = ()) -> DataFrame:
    """Value, quartiles, smoothed band, verdict and deviation for every row of every series."""
    fenced = iqr_fences(rolling_quartiles(series, n, by), a)
    banded = flag_anomalies(smooth_fences(fenced, n, causal, by))
    return banded.withColumn("deviation", deviation(F.col("value"), previous_value(by))).select(
        "metric", *by, "bucket", "value", "q25", "q75", "lower", "upper", "is_anomaly", "deviation")


def latest_rows(series: DataFrame, k: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """The newest ``k`` rows of each series."""
    w = Window.partitionBy("metric", *by).orderBy(F.col("bucket").desc())
    return series.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def latest_bucket_values(series: DataFrame) -> DataFrame:
    """Last row of each series with the row before it (NULL when there is none)."""
    w = _series_window(())
    with_prev = (series.withColumn("previous_bucket", F.lag("bucket").over(w))
                 .withColumn("previous_value", F.lag("value").over(w)))
    return latest_rows(with_prev).select("metric", "bucket", "value", "previous_bucket", "previous_value")


def bucket_deviation(series: DataFrame) -> DataFrame:
    """Each row with the previous row's value and the unsigned relative change from it."""
    prev = previous_value()
    return series.select("metric", "bucket", "value", prev.alias("previous_value"),
                         deviation(F.col("value"), prev).alias("deviation"))
