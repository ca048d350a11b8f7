"""Streaming fifteen-minute metrics, each bucket emitted once after it closes.

The stateful part is one event-time aggregation keyed by (bucket, user_id) with a
watermark of ``lateness``: its state is spread over users, so no task holds a whole
bucket's users, and a hot user is one state row per bucket. In append mode a bucket's
rows are all emitted in the micro-batch in which the watermark passes the bucket's end;
``foreachBatch`` then reduces them to one metrics row per bucket, exact distinct users
included, and writes them under the batch's id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import intraday
from feedlens.operators.daily import LIKE, VIEW
from feedlens.settings import RunSettings
from feedlens.streaming.sources import accepted_rows, log_stream


def user_buckets(rows: DataFrame, log: str, lateness: str, minutes: int = 15) -> DataFrame:
    """Per (bucket, user_id): the user's counts in the bucket, emitted once the bucket closes."""
    keyed = rows.withWatermark("time", lateness).groupBy(
        F.window("time", f"{minutes} minutes").alias("window"), "user_id")
    if log == "feed":
        agg = keyed.agg(F.count_if(F.col("action") == VIEW).alias("views"),
                        F.count_if(F.col("action") == LIKE).alias("likes"))
    else:
        agg = keyed.agg(F.count(F.lit(1)).alias("messages"))
    return agg.select(F.col("window.start").alias("bucket"), *[c for c in agg.columns if c != "window"])


def bucket_metrics(users: DataFrame, log: str) -> DataFrame:
    """Metrics rows from the per-user rows of closed buckets (a batch DataFrame)."""
    if log == "feed":
        counts = users.groupBy("bucket").agg(F.count(F.lit(1)).alias("feed_users"),
                                             F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        return intraday.feed_ratios(counts)
    counts = users.groupBy("bucket").agg(F.count(F.lit(1)).alias("senders"),
                                         F.sum("messages").alias("messages"))
    return intraday.message_ratios(counts)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id``; a replay overwrites them.

    The rows are per-bucket aggregates (a few per metric and batch), so one file is written. They are gathered after
    their aggregation: with ``coalesce`` one task would aggregate all partitions and hold the memory of each until it ends.
    """
    df.repartition(1).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", batch_id long").parquet(table).drop("batch_id")


FEED_SCHEMA = ("bucket timestamp, event_date date, hm string, feed_users bigint, views bigint, likes bigint, "
               "ctr double, lpu double, vpu double")
MESSAGE_SCHEMA = "bucket timestamp, event_date date, hm string, senders bigint, messages bigint, mpu double"
SCHEMAS = {"feed": FEED_SCHEMA, "mssg": MESSAGE_SCHEMA}


def start_metrics_stream(spark: SparkSession, path: str, log: str, checkpoint: str, run: RunSettings,
                         on_batch: Callable[[DataFrame, int], None], available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream of closed-bucket per-user rows of one log, handled by ``on_batch``."""
    rows = accepted_rows(log_stream(spark, path, log, max_files_per_trigger), run)
    writer = (user_buckets(rows, log, run.lateness).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def metrics_sink(table: str, log: str) -> Callable[[DataFrame, int], None]:
    def handle(users: DataFrame, batch_id: int) -> None:
        write_batch(bucket_metrics(users, log), table, batch_id)
    return handle


def stream_metrics_15m(spark: SparkSession, path: str, log: str, table: str, checkpoint: str,
                       run: RunSettings, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each closed bucket's metrics row of one log to ``table``, once."""
    return start_metrics_stream(spark, path, log, checkpoint, run, metrics_sink(table, log), available_now,
                                max_files_per_trigger)
