"""Per-user activity jobs, the daily slice report, its backfill and the slice table load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions import event_date, instant
from feedlens.operators import activity, slices
from feedlens.operators.filters import filter_days
from feedlens.plans.common import REPORT_DAY_SQL as _D
from feedlens.plans.common import VALID_FEED_SQL as _F
from feedlens.plans.common import VALID_MESSAGES_SQL as _M
from feedlens.plans.common import settings, valid_feed, valid_messages
from feedlens.session import fresh_dir, tables_dir
from feedlens.settings import report_day
from feedlens.sources import tables
from feedlens.sources.logs import read_feed, read_messages, read_slice_archive, tag_rows, valid_rows


def run_user_feed_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views and likes per user profile and day."""
    return activity.user_feed_activity(valid_feed(spark, source_dir))


def run_contact_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sender-to-receiver edges with their message counts."""
    return activity.contact_edges(valid_messages(spark, source_dir))


def run_message_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages received and sent per user and day."""
    return activity.message_counts(valid_messages(spark, source_dir))


def run_contact_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct contacts in and out per user and day."""
    return activity.contact_degrees(valid_messages(spark, source_dir))


def run_user_message_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender profiles of each day with the user's four message measures."""
    return activity.user_message_activity(valid_messages(spark, source_dir))


def run_merged_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed and sender profiles merged, six measures, zero where a log has nothing."""
    return activity.merged_user_activity(valid_feed(spark, source_dir), valid_messages(spark, source_dir))


def run_multi_profile_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with more than one (gender, age, os) profile on a day."""
    return activity.multi_profile_users(valid_feed(spark, source_dir), valid_messages(spark, source_dir))


def run_dropped_receiver_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per day to receivers who sent nothing that day."""
    return activity.dropped_receiver_messages(valid_messages(spark, source_dir))


def run_slices_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slice measures by acquisition source for every day."""
    merged = activity.merged_user_activity(valid_feed(spark, source_dir), valid_messages(spark, source_dir),
                                           profile=["source"])
    return slices.dimension_slices(merged, dims=["source"])


def run_slice_archive_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slice keys the archived table holds more than once, and whether the copies differ."""
    return slices.slice_archive_repeats(read_slice_archive(spark, source_dir))


def reconcile_slices(archive: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Archived slices against recomputed ones, slice by slice: status, number of alike archive rows, and differences.

    Alike archive rows become one; loads of a slice that disagree are compared each by itself. A slice is ``same``,
    ``different``, ``missing`` from the archive, or ``extra`` in it.
    """
    key, measures = ["event_date", "dimension", "dimension_value"], schemas.SLICE_MEASURES
    old = archive.groupBy(*key, *measures).agg(F.count("*").alias("archive_rows"))
    new = recomputed.select(*key, *[F.col(m).alias(f"new_{m}") for m in measures])
    both = old.join(new, key, "full")
    differences = [(F.col(f"new_{m}") - F.col(m)).cast("long").alias(f"{m}_diff") for m in measures]
    equal = reduce(Column.__and__, [F.col(f"new_{m}") == F.col(m) for m in measures])
    status = (F.when(F.col("archive_rows").isNull(), "missing").when(F.col("new_views").isNull(), "extra")
              .when(equal, "same").otherwise("different"))
    return both.select(*key, status.alias("status"), F.coalesce("archive_rows", F.lit(0)).alias("archive_rows"), *differences)


def run_slice_archive_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The archived slice table against slices recomputed from the logs, on the dates that both can have."""
    run = settings(spark)
    archive = read_slice_archive(spark, source_dir).where(F.col("event_date").between(F.lit(run.log_start.date()), F.lit(run.report_day)))
    first, last = archive.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None:
        first = last = run.report_day  # no archived date: every recomputed slice is left out below
    slices_now = slice_report(read_feed(spark, source_dir), read_messages(spark, source_dir), first, last)
    return reconcile_slices(archive, slices_now.join(archive.select("event_date").distinct(), "event_date", "left_semi"))


def slice_report(feed: DataFrame, messages: DataFrame, first: date, last: date,
                 dims: Sequence[str] = slices.DIMENSIONS) -> DataFrame:
    """Slices of the days ``first..last`` from valid rows; each day uses only its own rows."""
    f = filter_days(valid_rows(feed), first, last)
    m = filter_days(valid_rows(messages), first, last)
    return slices.dimension_slices(activity.merged_user_activity(f, m), dims)


def publish_daily_slices(spark: SparkSession, source_dir: str, table: str, quarantine: str, as_of) -> DataFrame:
    """The daily slice job: slices of day ``D`` written as that day's partition of ``table``.

    Rows of ``D`` with a NULL column go to ``quarantine`` (partitioned by log and day)
    instead of being counted. The slice table is created if absent, and only the partition
    of ``D`` is replaced, so a rerun leaves the same table. Returns the written partition.
    """
    d = report_day(as_of)
    feed, messages = read_feed(spark, source_dir), read_messages(spark, source_dir)
    tables.ensure_slice_table(spark, table)
    tables.replace_slice_days(slice_report(feed, messages, d, d), table, [d])
    run = settings(spark)
    bad = [tag_rows(filter_days(df, d, d), run).where(F.col("reason") == "null_column")
           .select(F.to_json(F.struct(*df.columns)).alias("row"), "reason", F.lit(log).alias("log"),
                   F.lit(d).alias("event_date"))
           for log, df in (("feed", feed), ("mssg", messages))]
    tables.overwrite_partitions(bad[0].unionByName(bad[1]), quarantine, ["log", "event_date"])
    return tables.read_slices(spark, table).where(F.col("event_date") == F.lit(d))


def run_daily_slice_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slice table partition of the report day, replaced in the kept table or written to a new one."""
    out = tables_dir(spark, "daily_slice_report")
    return publish_daily_slices(spark, source_dir, f"{out}/slices", f"{out}/quarantine",
                                settings(spark).report_as_of)


def run_slice_table_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slice table after the daily job ran for the report day, the day before, and the report day again."""
    out, as_of = fresh_dir(spark, "slice_table_rerun"), settings(spark).report_as_of
    for run in (as_of, as_of - timedelta(days=1), as_of):
        publish_daily_slices(spark, source_dir, f"{out}/slices", f"{out}/quarantine", run)
    return tables.read_slices(spark, f"{out}/slices")


def existing_days(spark: SparkSession, table: str) -> set[date]:
    """Days that already have a partition in a slice table (read from the file listing)."""
    return {date.fromisoformat(v) for v in tables.partition_values(spark, table, "event_date")}


def backfill_slices(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str,
                    first: date, last: date, chunk_days: int | None = None, redo: bool = True) -> list[date]:
    """Write the slices of ``first..last`` into ``table``, in one job unless ``chunk_days`` asks for smaller ones.

    Each job replaces exactly its days' partitions, so a stopped backfill is finished by
    running it again: with ``redo=False`` days already present are skipped, and with the
    default every requested day is rewritten, also one that has no log rows any more. Each job
    covers consecutive days. Returns the days that were computed.
    """
    tables.ensure_slice_table(spark, table)
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    if not redo:
        done = existing_days(spark, table)
        days = [d for d in days if d not in done]
    if not days:
        return days
    runs: list[list[date]] = []
    for d in days:
        if runs and (chunk_days is None or (d - runs[-1][0]).days < chunk_days) and (d - runs[-1][-1]).days == 1:
            runs[-1].append(d)
        else:
            runs.append([d])
    for run in runs:
        tables.replace_slice_days(slice_report(feed, messages, run[0], run[-1]), table, run)
    return days


def run_slice_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slice table from the first logged day of the log span to the report day."""
    run = settings(spark)
    table = tables_dir(spark, "slice_backfill") + "/slices"
    feed, messages, last = read_feed(spark, source_dir), read_messages(spark, source_dir), run.report_day
    times = feed.select("time").unionByName(messages.select("time")).where(F.col("time") >= instant(run.log_start))
    first = times.agg(F.min(event_date("time"))).first()[0] or last
    backfill_slices(spark, feed, messages, table, first, last)
    return tables.read_slices(spark, table).where(F.col("event_date").between(F.lit(first), F.lit(last)))


def adopt_archive(spark: SparkSession, archive: DataFrame, table: str) -> None:
    """Move an archived append-only slice table into the partitioned layout, once.

    Rows are kept exactly, repeats included, with measures widened to 64 bits. Nothing
    happens when ``table`` already exists.
    """
    if tables.path_exists(spark, table):
        return
    tables.write_slices(archive.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SLICES.fields]),
                        table, mode="append")


def load_slice_days(spark: SparkSession, source_dir: str, table: str, first: date, last: date) -> DataFrame:
    """Load the slices of ``first..last`` into an existing slice table, replacing those days only."""
    adopt_archive(spark, read_slice_archive(spark, source_dir), table)
    backfill_slices(spark, read_feed(spark, source_dir), read_messages(spark, source_dir), table, first, last)
    return tables.read_slices(spark, table)


def run_slice_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The archived slice table after the log span's days are loaded into it."""
    run = settings(spark)
    table = fresh_dir(spark, "slice_table_load") + "/slices"
    return load_slice_days(spark, source_dir, table, run.log_start.date(), run.report_day)


# Check SQL (DuckDB dialect) of the activity and slice jobs, for tests. Written as joins
# of separate aggregates, a different form from the jobs' edge and union plans.
USER_FEED_ACTIVITY_SQL = f"""
SELECT d AS event_date, user_id, gender, age, os,
       CAST(COUNT_IF(action = 'view') AS BIGINT) AS views, CAST(COUNT_IF(action = 'like') AS BIGINT) AS likes
FROM ({_F}) GROUP BY d, user_id, gender, age, os"""

CONTACT_EDGES_SQL = f"""
SELECT d AS event_date, user_id, receiver_id, COUNT(*) AS messages FROM ({_M}) GROUP BY d, user_id, receiver_id"""

_ENDPOINTS_SQL = f"""
WITH m AS ({_M}),
     r AS (SELECT d, receiver_id AS user_id, COUNT(*) AS n, COUNT(DISTINCT user_id) AS k FROM m GROUP BY 1, 2),
     s AS (SELECT d, user_id, COUNT(*) AS n, COUNT(DISTINCT receiver_id) AS k FROM m GROUP BY 1, 2)
SELECT COALESCE(r.d, s.d) AS event_date, COALESCE(r.user_id, s.user_id) AS user_id,
       COALESCE(r.n, 0) AS messages_received, COALESCE(s.n, 0) AS messages_sent,
       COALESCE(r.k, 0) AS users_received, COALESCE(s.k, 0) AS users_sent
FROM r FULL JOIN s ON r.d = s.d AND r.user_id = s.user_id"""

MESSAGE_COUNTS_SQL = f"SELECT event_date, user_id, messages_received, messages_sent FROM ({_ENDPOINTS_SQL})"

CONTACT_DEGREES_SQL = f"SELECT event_date, user_id, users_received, users_sent FROM ({_ENDPOINTS_SQL})"


def _user_message_activity_sql(profile: str) -> str:
    return f"""
WITH p AS (SELECT DISTINCT d, user_id, {profile} FROM ({_M})), e AS ({_ENDPOINTS_SQL})
SELECT p.d AS event_date, p.user_id, {', '.join('p.' + c.strip() for c in profile.split(','))},
       COALESCE(e.messages_received, 0) AS messages_received, COALESCE(e.messages_sent, 0) AS messages_sent,
       COALESCE(e.users_received, 0) AS users_received, COALESCE(e.users_sent, 0) AS users_sent
FROM p LEFT JOIN e ON p.d = e.event_date AND p.user_id = e.user_id"""


USER_MESSAGE_ACTIVITY_SQL = _user_message_activity_sql("gender, age, os")


def _merged_sql(profile: str, where: str = "") -> str:
    cols = [c.strip() for c in profile.split(",")]
    on = " AND ".join(f"f.{c} = u.{c}" for c in ["event_date", "user_id", *cols])
    keys = ", ".join(f"COALESCE(f.{c}, u.{c}) AS {c}" for c in ["event_date", "user_id", *cols])
    return f"""
WITH f AS (SELECT d AS event_date, user_id, {profile},
                  CAST(COUNT_IF(action = 'view') AS BIGINT) AS views, CAST(COUNT_IF(action = 'like') AS BIGINT) AS likes
           FROM ({_F}) {where} GROUP BY ALL),
     u AS (SELECT * FROM ({_user_message_activity_sql(profile)}) {where.replace('d ', 'event_date ')})
SELECT {keys}, COALESCE(f.views, 0) AS views, COALESCE(f.likes, 0) AS likes,
       COALESCE(u.messages_received, 0) AS messages_received, COALESCE(u.messages_sent, 0) AS messages_sent,
       COALESCE(u.users_received, 0) AS users_received, COALESCE(u.users_sent, 0) AS users_sent
FROM f FULL JOIN u ON {on}"""


MERGED_USER_ACTIVITY_SQL = _merged_sql("gender, age, os")

MULTI_PROFILE_USERS_SQL = f"""
WITH p AS (SELECT d, user_id, gender, age, os FROM ({_F}) UNION SELECT d, user_id, gender, age, os FROM ({_M}))
SELECT d AS event_date, user_id, COUNT(*) AS profiles, COUNT(DISTINCT os) AS os_values
FROM p GROUP BY d, user_id HAVING COUNT(*) >= 2"""

DROPPED_RECEIVER_MESSAGES_SQL = f"""
WITH m AS ({_M}), s AS (SELECT DISTINCT d, user_id FROM m)
SELECT m.d AS event_date, COUNT(*) AS messages, COUNT(DISTINCT m.receiver_id) AS receivers
FROM m WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.d = m.d AND s.user_id = m.receiver_id)
GROUP BY m.d"""

_SUMS = ", ".join(f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in schemas.SLICE_MEASURES)


def _slices_sql(merged: str, dims: list[str]) -> str:
    parts = [f"SELECT event_date, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, {_SUMS} "
             f"FROM ({merged}) GROUP BY event_date, {d}" for d in dims]
    return " UNION ALL ".join(parts)


SLICES_BY_SOURCE_SQL = _slices_sql(_merged_sql("source"), ["source"])

DAILY_SLICE_REPORT_SQL = _slices_sql(_merged_sql("gender, age, os", f"WHERE d = {_D}"), ["gender", "age", "os"])

SLICE_BACKFILL_SQL = _slices_sql(
    _merged_sql("gender, age, os", f"WHERE d BETWEEN DATE '2026-08-24' AND {_D}"), ["gender", "age", "os"])

SLICE_TABLE_LOAD_SQL = f"""
SELECT event_date, dimension, dimension_value, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CAST(messages_received AS BIGINT) AS messages_received, CAST(messages_sent AS BIGINT) AS messages_sent,
       CAST(users_received AS BIGINT) AS users_received, CAST(users_sent AS BIGINT) AS users_sent
FROM slice_archive WHERE event_date NOT BETWEEN DATE '2026-08-24' AND {_D}
UNION ALL {SLICE_BACKFILL_SQL}"""

SLICE_ARCHIVE_REPEATS_SQL = """
SELECT event_date, dimension, dimension_value, COUNT(*) AS rows,
       COUNT(DISTINCT (views, likes, messages_received, messages_sent, users_received, users_sent)) AS versions
FROM slice_archive GROUP BY event_date, dimension, dimension_value HAVING COUNT(*) > 1"""

SLICE_TABLE_RERUN_SQL = f"""
SELECT * FROM ({SLICE_BACKFILL_SQL}) WHERE event_date BETWEEN {_D} - 1 AND {_D}"""


SLICE_ARCHIVE_RECONCILIATION_SQL = f"""
WITH a AS (SELECT *, COUNT(*) AS archive_rows FROM slice_archive WHERE event_date BETWEEN DATE '2026-08-24' AND {_D} GROUP BY ALL),
     n AS (SELECT * FROM ({SLICE_BACKFILL_SQL}) WHERE event_date IN (SELECT event_date FROM a))
SELECT a.event_date, a.dimension, a.dimension_value,
       CASE WHEN n.views IS NULL THEN 'extra'
            WHEN (n.views, n.likes, n.messages_received, n.messages_sent, n.users_received, n.users_sent)
               = (a.views, a.likes, a.messages_received, a.messages_sent, a.users_received, a.users_sent) THEN 'same' ELSE 'different' END AS status,
       a.archive_rows, {', '.join(f'n.{m} - a.{m} AS {m}_diff' for m in schemas.SLICE_MEASURES)}
FROM a LEFT JOIN n USING (event_date, dimension, dimension_value)
UNION ALL
SELECT event_date, dimension, dimension_value, 'missing', 0, NULL, NULL, NULL, NULL, NULL, NULL
FROM n ANTI JOIN a USING (event_date, dimension, dimension_value)"""
