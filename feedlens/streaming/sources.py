"""Typed, validated streaming reads of the two logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions import instant
from feedlens.settings import RunSettings
from feedlens.sources.logs import all_present, conform, stored_schema
from feedlens.sources.tables import path_exists

LOGS = {
    "feed": (schemas.FEED_ACTIONS, {}),
    "mssg": (schemas.MESSAGE_ACTIONS, {"receiver_id": "reciever_id"}),
}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def log_stream(spark: SparkSession, path: str, log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log read as a stream, in file order, under its declared schema.

    ``path`` is a folder of Parquet files or a single file. The stored schema is taken from
    the files and conformed like a batch scan, so a missing column or a bad type fails.
    A micro-batch takes all new files unless ``max_files_per_trigger`` is given.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    stored = stored_schema(spark, path)
    reader = spark.readStream.schema(stored).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        stream = reader.parquet(path)
    else:
        parent, name = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).option("recursiveFileLookup", "false").parquet(parent)
    schema, renames = LOGS[log]
    return conform(stream, schema, renames)


def accepted_rows(stream: DataFrame, run: RunSettings) -> DataFrame:
    """Rows a metrics stream accepts: no NULL column and a time inside the log span."""
    in_span = (F.col("time") >= instant(run.log_start)) & (F.col("time") <= instant(run.ingest_end))
    return stream.where(all_present(stream) & in_span)
