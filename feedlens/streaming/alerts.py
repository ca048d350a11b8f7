"""Streaming anomaly alerts: each newly closed bucket of each metric judged once.

Per micro-batch of one log: the closed buckets' metrics are melted into the registered
series and appended to a history table under the batch id. The new rows are judged with
causal bands (no later row counts), using only the rows before them that the bands need
(``2n - 1`` per series), kept as a small tail table per batch. Flagged rows go to the alert
table and the outbox. Every write is keyed by batch id or by outbox period, so a replayed
batch adds nothing, and the checkpoint resumes the stream after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import anomaly, text
from feedlens.plans.alerts import alerts_to_outbox
from feedlens.settings import RunSettings
from feedlens.sources import tables
from feedlens.streaming.metrics import bucket_metrics, start_metrics_stream, write_batch

HISTORY_SCHEMA = "metric string, bucket timestamp, value double"
ALERT_SCHEMA = ("metric string, bucket timestamp, value double, lower double, upper double, deviation double, "
                "display_name string, alert_text string")


def assess_new_rows(tail: DataFrame, new: DataFrame, a: float = 5.0, n: int = 5) -> tuple[DataFrame, DataFrame]:
    """Causal bands and verdicts for the rows of ``new``, and the tail to keep for the next batch.

    A causal band at row i averages the raw fences of rows i-n+1..i, each of which needs the
    n values before it, so the last 2n - 1 earlier rows of each series (``tail``) are enough.
    """
    need = 2 * n - 1
    context = tail.select("metric", "bucket", "value").unionByName(new.select("metric", "bucket", "value"))
    bands = anomaly.anomaly_bands(context, a=a, n=n, causal=True)
    assessed = bands.join(new.select("metric", "bucket"), ["metric", "bucket"], "left_semi")
    next_tail = (context.withColumn("_r", F.row_number().over(
        Window.partitionBy("metric").orderBy(F.col("bucket").desc()))).where(F.col("_r") <= need).drop("_r"))
    return assessed, next_tail


def alert_handler(spark: SparkSession, log: str, registry: DataFrame, history_root: str, alerts_root: str,
                  outbox: str):
    """The micro-batch function of one log's alert stream.

    History keeps every assessed row under its batch id; ``tail`` keeps, per batch, only the
    rows the next batch's bands need, so each batch reads a bounded amount of state however
    long the stream has run.
    """
    history_table = f"{history_root}/log={log}"
    tail_table = f"{history_root}/tail/log={log}"
    alerts_table = f"{alerts_root}/log={log}"

    def handle(users: DataFrame, batch_id: int) -> None:
        series = anomaly.melt_metrics(bucket_metrics(users, log), log).join(
            registry.select("metric"), "metric", "left_semi")
        write_batch(series, history_table, batch_id)
        new = spark.read.schema(HISTORY_SCHEMA).parquet(f"{history_table}/batch_id={batch_id}")
        earlier = [int(b) for b in tables.partition_values(spark, tail_table, "batch_id") if int(b) < batch_id]
        if earlier:
            tail = spark.read.schema(HISTORY_SCHEMA).parquet(f"{tail_table}/batch_id={max(earlier)}")
        else:
            tail = spark.createDataFrame([], HISTORY_SCHEMA)
        assessed, next_tail = assess_new_rows(tail, new)
        write_batch(next_tail, tail_table, batch_id)
        flagged = assessed.where(F.col("is_anomaly")).join(registry.select("metric", "display_name"), "metric")
        alerts = text.alert_text(flagged).select("metric", "bucket", "value", "lower", "upper", "deviation",
                                                 "display_name", "alert_text")
        write_batch(alerts, alerts_table, batch_id)
        written = spark.read.schema(ALERT_SCHEMA).parquet(f"{alerts_table}/batch_id={batch_id}")
        tables.write_outbox(alerts_to_outbox(written), outbox)

    return handle


def start_alert_stream(spark: SparkSession, path: str, log: str, registry: DataFrame, root: str,
                       outbox: str, run: RunSettings, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Judge every closed bucket of one log's registered metrics as the stream runs."""
    handler = alert_handler(spark, log, registry, f"{root}/history", f"{root}/alerts", outbox)
    return start_metrics_stream(spark, path, log, f"{root}/checkpoints/{log}", run, handler, available_now,
                                max_files_per_trigger)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/alerts"
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA).select("metric", "bucket", "value", "lower", "upper",
                                                              "deviation")
    return (spark.read.schema(ALERT_SCHEMA + ", log string, batch_id long").parquet(path)
            .select("metric", "bucket", "value", "lower", "upper", "deviation"))
