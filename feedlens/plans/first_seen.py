"""The stored first-seen table: upsert from the logs, and the day-by-day incremental load.

The store keeps first active dates per (user_id, source) so that a daily job only needs
the new day's rows instead of all history. An upsert writes versions side by side
(``<root>/version=N``), and a version counts only once its write has committed, so a failed
run never leaves a half-written table in use. The incremental load keeps the stored table
as it is and persists, per merged day, the pairs that day inserted or lowered.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import daily
from feedlens.operators.filters import filter_days
from feedlens.plans.common import REPORT_DAY_SQL as _D
from feedlens.plans.common import VALID_FEED_SQL as _F
from feedlens.plans.common import VALID_MESSAGES_SQL as _M
from feedlens.plans.common import settings, valid_feed, valid_messages
from feedlens.session import fresh_dir
from feedlens.sources import tables
from feedlens.sources.logs import read_first_seen_store, table_path


def stored_pairs(stored: DataFrame) -> DataFrame:
    """Stored rows that name a source; repeated rows are harmless to a ``min``."""
    return stored.where(F.col("source").isNotNull()).select("user_id", "source", "first_date")


def merge_first_seen(stored: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Earliest of the stored date and the log dates per pair; stale stored dates are lowered."""
    logged = daily.first_seen(feed, messages)
    return (stored_pairs(stored).unionByName(logged)
            .groupBy("user_id", "source").agg(F.min("first_date").alias("first_date")))


def committed(spark: SparkSession, path: str) -> bool:
    return tables.path_exists(spark, f"{path}/_SUCCESS")


def current_version(spark: SparkSession, root: str) -> int | None:
    done = [int(v) for v in tables.partition_values(spark, root, "version") if committed(spark, f"{root}/version={v}")]
    return max(done) if done else None


def version_path(root: str, version: int) -> str:
    return f"{root}/version={version:06d}"


def upsert_first_seen(spark: SparkSession, root: str, feed: DataFrame, messages: DataFrame,
                      seed: DataFrame | None = None) -> DataFrame:
    """Merge the logs into the store at ``root`` and make the result its current version.

    An empty store starts from ``seed``. Rerunning on the same input writes a version with
    the same content. Returns the new version.
    """
    version = current_version(spark, root)
    if version is None:
        stored = seed if seed is not None else spark.createDataFrame([], schemas.USER_FIRST_SEEN)
        target = 0
    else:
        stored = tables.read_table(spark, version_path(root, version), schemas.USER_FIRST_SEEN)
        target = version + 1
    merged = merge_first_seen(stored, feed, messages)
    merged.write.mode("overwrite").parquet(version_path(root, target))
    return tables.read_table(spark, version_path(root, target), schemas.USER_FIRST_SEEN)


def _history(spark: SparkSession, source_dir: str):
    last = settings(spark).report_day
    return (filter_days(valid_feed(spark, source_dir), None, last),
            filter_days(valid_messages(spark, source_dir), None, last))


def _seed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_first_seen_store(spark, table_path(source_dir, "user_first_seen"))


def run_first_seen_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored first-seen table merged with the logs, as a new store version."""
    feed, messages = _history(spark, source_dir)
    root = fresh_dir(spark, "first_seen_merge") + "/first_seen"
    return upsert_first_seen(spark, root, feed, messages, seed=_seed(spark, source_dir))


def run_new_users_from_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily new users counted from the merged first-seen store."""
    return daily.daily_new_users(run_first_seen_merge(spark, source_dir))


CHANGE_SCHEMA = "user_id bigint, source string, first_date date, change string"
PROGRESS_SCHEMA = "event_date date, inserted bigint, lowered bigint"
def stage_day_pairs(feed: DataFrame, messages: DataFrame, path: str) -> None:
    """Distinct (event_date, user_id, source) of the logs, partitioned by day."""
    pairs = daily.active_user_rows(feed, messages, ["source"]).distinct()
    pairs.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def state_before(stored: DataFrame, changes: DataFrame, day: date) -> DataFrame:
    """The store as it stood before ``day``: stored pairs lowered or extended by earlier changes."""
    earlier = changes.where(F.col("event_date") < F.lit(day)).select("user_id", "source", "first_date")
    return (stored_pairs(stored).unionByName(earlier)
            .groupBy("user_id", "source").agg(F.min("first_date").alias("first_date")))


def merge_days(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Changes made by merging log pairs of consecutive days into ``state``, in date order.

    Only a pair's first day in the run can change it: that day inserts the pair when the
    state lacks it and lowers it when the state holds a later date; later days of the run
    find it already at or before them.
    """
    first = pairs.groupBy("user_id", "source").agg(F.min("event_date").alias("day"))
    joined = first.join(state, ["user_id", "source"], "left")
    change = F.when(F.col("first_date").isNull(), F.lit("inserted")).otherwise(F.lit("lowered"))
    return (joined.where(F.col("first_date").isNull() | (F.col("first_date") > F.col("day")))
            .select("user_id", "source", F.col("day").alias("first_date"), change.alias("change"),
                    F.col("day").alias("event_date")))


def incremental_first_seen(spark: SparkSession, root: str, stored: DataFrame, feed: DataFrame,
                           messages: DataFrame, stop_after: int | None = None, chunk_days: int = 1) -> DataFrame:
    """Merge the log days into the store in date order, persisting the state after each day.

    The state after a day is the stored table plus the changes (inserted and lowered pairs)
    of every merged day up to it; changes are written partitioned by day under
    ``<root>/changes`` and each merged day's counts under ``<root>/progress``, which also
    marks it done. Each job merges and commits ``chunk_days`` consecutive days, one by default, and
    a restart resumes after the last day in progress. ``stop_after`` merges at most that many days in this call (to stage a
    stop). Returns one row per merged day: pairs inserted, pairs lowered, state size after it.
    """
    staged, changes_root, progress_root = f"{root}/day_pairs", f"{root}/changes", f"{root}/progress"
    if not committed(spark, staged):
        stage_day_pairs(feed, messages, staged)
    days = [date.fromisoformat(d) for d in tables.partition_values(spark, staged, "event_date")]
    done = {date.fromisoformat(d) for d in tables.partition_values(spark, progress_root, "event_date")}
    last_done = max(done) if done else None
    todo = [d for d in days if last_done is None or d > last_done]
    if stop_after is not None:
        todo = todo[:stop_after]
    pairs = spark.read.schema("user_id bigint, source string, event_date date").parquet(staged)
    for i in range(0, len(todo), chunk_days):
        run = todo[i:i + chunk_days]
        changes = spark.read.schema(CHANGE_SCHEMA + ", event_date date").parquet(changes_root) \
            if tables.path_exists(spark, changes_root) else spark.createDataFrame([], CHANGE_SCHEMA + ", event_date date")
        new = merge_days(state_before(stored, changes, run[0]),
                         pairs.where(F.col("event_date").isin(run)).select("event_date", "user_id", "source"))
        tables.overwrite_partitions(new, changes_root, ["event_date"])
        written = (spark.read.schema(CHANGE_SCHEMA + ", event_date date").parquet(changes_root)
                   .where(F.col("event_date").isin(run)))
        counts = written.groupBy("event_date").agg(F.count_if(F.col("change") == "inserted").alias("inserted"),
                                                   F.count_if(F.col("change") == "lowered").alias("lowered"))
        run_days = spark.createDataFrame([(d,) for d in run], "event_date date")
        progress = run_days.join(counts, "event_date", "left").select(
            "event_date", F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
            F.coalesce("lowered", F.lit(0)).cast("long").alias("lowered"))
        tables.overwrite_partitions(progress, progress_root, ["event_date"])
    if not tables.path_exists(spark, progress_root):
        return spark.createDataFrame([], PROGRESS_SCHEMA + ", pairs bigint")
    start = stored_pairs(stored).select("user_id", "source").distinct().count()
    merged = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_root)
    running = F.sum("inserted").over(Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0))
    return merged.select("event_date", "inserted", "lowered", (F.lit(start) + running).alias("pairs"))


def final_state(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """The store after the last merged day of an incremental load."""
    changes = spark.read.schema(CHANGE_SCHEMA + ", event_date date").parquet(f"{root}/changes")
    return (stored_pairs(stored).unionByName(changes.select("user_id", "source", "first_date"))
            .groupBy("user_id", "source").agg(F.min("first_date").alias("first_date")))


def run_first_seen_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-seen store loaded day by day, with per-day inserted and lowered pairs."""
    feed, messages = _history(spark, source_dir)
    root = fresh_dir(spark, "first_seen_incremental")
    return incremental_first_seen(spark, root, _seed(spark, source_dir), feed, messages)


# Check SQL (DuckDB dialect) of the first-seen store jobs, for tests. The incremental
# load is stated without a loop: a pair is inserted or lowered only on its first log date.
_LOG_PAIRS_SQL = (f"SELECT user_id, source, d FROM ({_F}) WHERE d <= {_D} "
                  f"UNION ALL SELECT user_id, source, d FROM ({_M}) WHERE d <= {_D}")

FIRST_SEEN_MERGE_SQL = f"""
SELECT user_id, source, MIN(first_date) AS first_date
FROM (SELECT user_id, source, first_date FROM user_first_seen WHERE source IS NOT NULL
      UNION ALL SELECT user_id, source, d AS first_date FROM ({_LOG_PAIRS_SQL}))
GROUP BY user_id, source"""

NEW_USERS_FROM_STORE_SQL = f"""
SELECT first_date AS event_date, COUNT(DISTINCT user_id) AS new_users,
       COUNT(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS new_users_ads,
       COUNT(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS new_users_organic
FROM ({FIRST_SEEN_MERGE_SQL}) GROUP BY first_date"""

FIRST_SEEN_INCREMENTAL_SQL = f"""
WITH st AS (SELECT user_id, source, MIN(first_date) AS sf FROM user_first_seen WHERE source IS NOT NULL GROUP BY 1, 2),
     lg AS (SELECT user_id, source, MIN(d) AS lf FROM ({_LOG_PAIRS_SQL}) GROUP BY 1, 2),
     p AS (SELECT lg.lf, st.sf FROM lg LEFT JOIN st ON st.user_id = lg.user_id AND st.source = lg.source),
     days AS (SELECT DISTINCT d FROM ({_LOG_PAIRS_SQL})),
     ins AS (SELECT lf AS d, COUNT(*) AS n FROM p WHERE sf IS NULL GROUP BY lf),
     low AS (SELECT lf AS d, COUNT(*) AS n FROM p WHERE sf > lf GROUP BY lf)
SELECT days.d AS event_date, COALESCE(ins.n, 0) AS inserted, COALESCE(low.n, 0) AS lowered,
       CAST((SELECT COUNT(*) FROM st) + SUM(COALESCE(ins.n, 0)) OVER (ORDER BY days.d) AS BIGINT) AS pairs
FROM days LEFT JOIN ins ON ins.d = days.d LEFT JOIN low ON low.d = days.d"""
