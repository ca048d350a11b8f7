"""Typed reads of the two event logs, validity rules and ingest with quarantine.

A log is read under its declared schema: a missing column or a type that cannot be cast
fails the read instead of turning silently into NULLs. Values are never trimmed or recased,
so odd spellings stay visible to every report as their own values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.functions import instant
from feedlens.settings import RunSettings


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or holds one of an incompatible type."""


def table_path(source_dir: str, name: str) -> str:
    """Location of a named table in a store laid out as ``<dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Names match exactly, else ignoring case (as Spark resolves them by default).
    ``renames`` maps a declared name to the stored name it may have. Casting happens in
    ANSI mode, so a value that does not fit fails the job rather than becoming NULL.
    """
    renames = renames or {}
    present = {f.name: f for f in df.schema.fields}
    folded = {name.lower(): name for name in present}
    columns = []
    for field in schema.fields:
        stored = field.name if field.name in present else renames.get(field.name)
        if stored not in present:
            stored = folded.get(field.name.lower()) or folded.get((renames.get(field.name) or "").lower())
        if stored not in present:
            raise SchemaMismatch(f"column {field.name!r} is missing; found {sorted(present)}")
        source_type = present[stored].dataType
        if not _castable(source_type, field.dataType):
            raise SchemaMismatch(f"column {stored!r} has type {source_type.simpleString()}, "
                                 f"which does not cast to {field.dataType.simpleString()}")
        c = F.col(f"`{stored}`")
        if source_type != field.dataType:
            c = c.cast(field.dataType)
        columns.append(c.alias(field.name))
    return df.select(*columns)


def _castable(source, target) -> bool:
    from pyspark.sql import types as T
    if source == target:
        return True
    atomic = (T.NumericType, T.StringType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType)
    if not isinstance(source, atomic) or not isinstance(target, atomic):
        return False
    if isinstance(target, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return isinstance(source, (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType))
    if isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return isinstance(target, T.StringType)
    return True


_STORED_SCHEMAS: dict[tuple, StructType] = {}


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The schema the files at ``path`` hold, inferred once per version of the path.

    Inference reads Parquet footers with a Spark job; the result is kept for as long as the
    path's length and modification time stay the same, so jobs that read a table several
    times infer it once.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath)
    key = (spark.sparkContext.applicationId, path, status.getLen(), status.getModificationTime())
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.parquet(path).schema
    return _STORED_SCHEMAS[key]


def read_typed(spark: SparkSession, path: str, schema: StructType,
               renames: dict[str, str] | None = None) -> DataFrame:
    """Read ``path`` under its stored schema and conform it to the declared one."""
    return conform(spark.read.schema(stored_schema(spark, path)).parquet(path), schema, renames)


def scan_feed_actions(spark: SparkSession, path: str) -> DataFrame:
    """The feed log under its declared schema; every row kept, nulls and odd values included."""
    return read_typed(spark, path, schemas.FEED_ACTIONS)


def scan_message_actions(spark: SparkSession, path: str) -> DataFrame:
    """The message log under its declared schema, with ``reciever_id`` renamed ``receiver_id``."""
    return read_typed(spark, path, schemas.MESSAGE_ACTIONS, {"receiver_id": "reciever_id"})


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_feed_actions(spark, table_path(source_dir, "feed_actions"))


def read_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_message_actions(spark, table_path(source_dir, "message_actions"))


def read_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_typed(spark, table_path(source_dir, "metric_registry"), schemas.METRIC_REGISTRY)


def read_first_seen_store(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.USER_FIRST_SEEN)


def read_slice_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_typed(spark, table_path(source_dir, "slice_archive"), schemas.SLICES)


def all_present(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of the columns is NULL."""
    names = columns or df.columns
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL column: the rows every metric counts."""
    return df.where(all_present(df))


def quarantine_reason(df: DataFrame, settings: RunSettings) -> Column:
    """``null_column`` if any column is NULL, else ``bad_time`` outside the log span, else NULL."""
    bad_time = (F.col("time") < instant(settings.log_start)) | (F.col("time") > instant(settings.ingest_end))
    return (F.when(~all_present(df), F.lit("null_column"))
            .when(bad_time, F.lit("bad_time")))


def tag_rows(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Every row once, with its quarantine reason (NULL for a clean row)."""
    return df.withColumn("reason", quarantine_reason(df, settings))


def write_split(df: DataFrame, root: str, settings: RunSettings) -> None:
    """Write the clean rows to ``<root>/status=clean`` and the others, with their reason, to ``<root>/status=quarantine``.

    Each table is written by itself, replacing what it held: one write partitioned by ``status`` would first sort
    all rows of a task, in memory that grows with the task's input.
    """
    tagged = tag_rows(df, settings)
    tagged.where(F.col("reason").isNull()).write.mode("overwrite").parquet(f"{root}/status=clean")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/status=quarantine")
