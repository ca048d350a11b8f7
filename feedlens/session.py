"""Session construction and the shared working folder jobs write to.

Jobs write tables, stream checkpoints and lineage cuts under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage such as HDFS or an object store), never under a
machine-local temporary folder. Only a local-mode session without that setting gets a
fresh local folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str | None = "local[*]", app: str = "feedlens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``master=None`` keeps the launcher's.

    UTC session time, ANSI casts, adaptive execution with partition coalescing and skew-join
    splitting, and the RocksDB state store for streams, whose state (one row per user and
    open bucket) then lives off the JVM heap with changelog checkpoints.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only in local mode."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running feedlens jobs")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_DIRS:
        _LOCAL_DIRS[app_id] = tempfile.mkdtemp(prefix="feedlens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[app_id] + "/rdd-checkpoints")
    return _LOCAL_DIRS[app_id]


def tables_dir(spark: SparkSession, name: str) -> str:
    """The folder ``feedlens.tables`` names, where runs keep adding to the same tables; without it, a new one."""
    kept = spark.conf.get("feedlens.tables", None)
    return kept.rstrip("/") if kept else fresh_dir(spark, name)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run's tables and checkpoints."""
    return f"{shared_dir(spark)}/feedlens-runs/{name}-{uuid.uuid4().hex[:12]}"
