"""Streaming ingest: the batch ingest's rules applied to each micro-batch.

A micro-batch is written under its own ``batch_id``: ``status=clean`` rows form the clean table
and ``status=quarantine`` rows (with their reason) the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedlens.settings import RunSettings
from feedlens.sources.logs import write_split
from feedlens.streaming.sources import LOGS, log_stream


def start_ingest_stream(spark: SparkSession, path: str, log: str, root: str, checkpoint: str,
                        run: RunSettings, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_split(batch, f"{root}/batch_id={batch_id}", run)

    writer = (log_stream(spark, path, log, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_ingest(spark: SparkSession, root: str, log: str, status: str | None = None) -> DataFrame:
    """Rows written by the ingest stream; ``status`` picks the clean table or the quarantine."""
    schema = StructType(LOGS[log][0].fields + [StructField("reason", StringType()),
                                               StructField("batch_id", LongType()),
                                               StructField("status", StringType())])
    rows = spark.read.schema(schema).parquet(root)
    if status is not None:
        rows = rows.where(F.col("status") == status)
    return rows.drop("batch_id", "status")
