"""Path-based Parquet tables: existence checks, partition overwrite, the slice table and outbox.

Writes replace whole partitions (dynamic partition overwrite), so a rerun of a day or a
period rewrites it instead of appending a second copy, and other partitions stay untouched.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens import schemas
from feedlens.functions import utc_minute_label


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, on whatever file system the path names."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Create an empty partitioned Parquet table at ``path`` unless one is there."""
    if path_exists(spark, path):
        return
    (spark.createDataFrame([], schema).write.mode("overwrite")
     .partitionBy(*partition_by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None) -> None:
    """Replace exactly the partitions present in ``df``; leave every other partition as it is."""
    out = df.sortWithinPartitions(*(partition_by + (sort_by or []))) if sort_by else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this package, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ensure_slice_table(spark: SparkSession, path: str) -> None:
    """The slice table: nine columns, partitioned by ``event_date``."""
    ensure_table(spark, path, schemas.SLICES, ["event_date"])


def write_slices(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write slice rows: by default replace the days present; ``mode='append'`` adds rows."""
    # A day's slices are a few hundred rows: one task per day writes one file per partition.
    rows = df.select(*schemas.SLICES.fieldNames()).repartition("event_date")
    if mode == "append":
        rows.write.mode("append").partitionBy("event_date").parquet(path)
    elif mode == "overwrite":
        overwrite_partitions(rows, path, ["event_date"], ["dimension", "dimension_value"])
    else:
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")


def replace_slice_days(df: DataFrame, path: str, days: list[date]) -> None:
    """Replace every one of ``days``, also those without a row in ``df``.

    A partition can only be overwritten by rows, so a day that had slices and has none now keeps its old files at
    first; it is then left with one row of nulls, which ``read_slices`` and the catalog's view hide.
    """
    spark = df.sparkSession
    before = partition_files(spark, path, "event_date", {str(d) for d in days})
    write_slices(df, path)
    after = partition_files(spark, path, "event_date", set(before))
    stale = sorted(day for day, files in before.items() if files and after.get(day) == files)
    if stale:
        empty = [tuple(date.fromisoformat(day) if name == "event_date" else None for name in schemas.SLICES.fieldNames()) for day in stale]
        nullable = StructType([StructField(f.name, f.dataType, True) for f in schemas.SLICES.fields])
        write_slices(spark.createDataFrame(empty, nullable), path)


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a slice table, without the marks of emptied days."""
    return read_table(spark, path, schemas.SLICES).where(F.col("dimension").isNotNull())


OUTBOX_KEY = "period_utc"


def write_outbox(df: DataFrame, path: str) -> None:
    """Publish report and alert text rows ``(kind, period, metric, text)``.

    The outbox is partitioned by kind, the period's UTC label and metric, and a write
    replaces only the partitions it holds: a rerun of a report or an alert run rewrites its
    own rows and writers of different metrics never replace each other's rows. A row whose
    text is null withdraws what was published before; ``read_outbox`` hides it.
    """
    rows = df.select(*schemas.OUTBOX.fieldNames()).withColumn(
        OUTBOX_KEY, F.regexp_replace(utc_minute_label("period"), "[: ]", "-"))
    overwrite_partitions(rows.repartition(OUTBOX_KEY), path, ["kind", OUTBOX_KEY, "metric"])


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.OUTBOX)
    schema = StructType(schemas.OUTBOX.fields + [StructField(OUTBOX_KEY, StringType())])
    return spark.read.schema(schema).parquet(path).select(*schemas.OUTBOX.fieldNames()).where(F.col("text").isNotNull())


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column`` in the ``column=value`` folders directly under ``root`` (one listing)."""
    if not path_exists(spark, root):
        return []
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return sorted(values)


def partition_files(spark: SparkSession, root: str, column: str, values: set[str]) -> dict[str, set[str]]:
    """Names of the files in each ``column=value`` folder that exists."""
    found = values & set(partition_values(spark, root, column))
    path = lambda value: spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{column}={value}")
    fs = path("").getFileSystem(spark._jsc.hadoopConfiguration())
    return {value: {status.getPath().getName() for status in fs.listStatus(path(value))} for value in found}


def register_table(spark: SparkSession, name: str, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Name a Parquet table folder in the session catalog (the metastore on a cluster).

    Creates the catalog entry once, pointing at ``path``, and refreshes its partition list,
    so SQL users can query ``name`` while the jobs keep writing by path.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def register_slice_table(spark: SparkSession, name: str, path: str) -> None:
    """The slice table under a catalog name: a view of its days, without the marks of emptied ones."""
    register_table(spark, f"{name}_days", path, schemas.SLICES, ["event_date"])
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_days WHERE dimension IS NOT NULL")
