"""The scheduled daily run: slices, report texts and first-seen dates in lasting tables that change together.

A run writes to new folders only. Its last step adds a record that names, for every part of every table, the folder that
holds it; readers follow the latest record. So a run that stops half-way has changed nothing, and one
that is repeated replaces its own parts. One run at a time may add a record; a second one fails.

First-seen dates are kept in layers: the first run's layer holds everything known up to its day, each later one only the pairs
that its days added or lowered.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions import day_start_ts, event_date
from feedlens.operators import daily
from feedlens.operators.filters import filter_days
from feedlens.plans import reports
from feedlens.plans.common import REPORT_DAY_SQL as _D
from feedlens.plans.common import VALID_FEED_SQL as _F
from feedlens.plans.common import settings, valid_feed, valid_messages
from feedlens.plans.first_seen import FIRST_SEEN_MERGE_SQL, current_version, merge_first_seen, stored_pairs, version_path
from feedlens.plans.slices import SLICE_BACKFILL_SQL, slice_report
from feedlens.session import fresh_dir, tables_dir
from feedlens.settings import report_day
from feedlens.sources.logs import read_feed, read_first_seen_store, read_messages, table_path

TABLES = {"slices": schemas.SLICES, "outbox": schemas.OUTBOX, "first_seen": schemas.USER_FIRST_SEEN}
RECORD = "table_name string, part string, folder string"
#: Days before the report day whose rows are looked at again for first-seen dates, as some arrive late.
LATE_DAYS = 7


def latest_record(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """Folder of each (table, part) after the last finished run."""
    number = current_version(spark, f"{root}/record")
    if number is None:
        return {}
    rows = spark.read.schema(RECORD).parquet(version_path(f"{root}/record", number)).collect()
    return {(r.table_name, r.part): r.folder for r in rows}


def _read(spark: SparkSession, root: str, folders: list[str], name: str) -> DataFrame:
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(*[f"{root}/{f}" for f in folders]) if folders else spark.createDataFrame([], schema)


def read_kept(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of ``slices``, ``outbox`` and ``first_seen`` as the last finished run left it."""
    folders = [folder for (table, _), folder in sorted(latest_record(spark, root).items()) if table == name]
    rows = _read(spark, root, folders, name)
    return rows.groupBy("user_id", "source").agg(F.min("first_date").alias("first_date")) if name == "first_seen" else rows


def changed_pairs(layers: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Pairs of the log rows that no layer has, or only with a later date. Of the layers, only these pairs are shuffled."""
    seen, pair = daily.first_seen(feed, messages), ["user_id", "source"]
    known = (layers.join(seen.select(*pair), pair, "left_semi").groupBy(*pair).agg(F.min("first_date").alias("known")))
    return seen.join(known, pair, "left").where(F.col("known").isNull() | (F.col("known") > F.col("first_date"))).drop("known")


def new_users_on(layers: DataFrame, days: list[date]) -> DataFrame:
    """Daily new users of a few days, from the pairs that some layer dates on one of them."""
    pair, wanted = ["user_id", "source"], F.col("first_date").isin(days)
    first = (layers.join(layers.where(wanted).select(*pair).distinct(), pair, "left_semi")
             .groupBy(*pair).agg(F.min("first_date").alias("first_date")).where(wanted))
    return daily.daily_new_users(first)


def run_day(spark: SparkSession, source_dir: str, root: str, as_of: datetime) -> None:
    """Slices, feed report, app report and first-seen dates of the day before ``as_of``, kept under ``root``.

    Only the days the reports compare and the last week for first-seen dates are read; the first run on an empty
    ``root`` starts from the stored table ``user_first_seen`` and reads all history. New users in the app report are those the
    first-seen table has, so users known from before the logs begin are not new.
    """
    day, kept = report_day(as_of), latest_record(spark, root)
    own = f"data/{day}-{uuid.uuid4().hex[:12]}"
    parts = {}

    def keep(rows: DataFrame, name: str, part: str) -> None:
        parts[name, part] = f"{own}/{name}-{part}"
        rows.select(*TABLES[name].fieldNames()).write.parquet(f"{root}/{parts[name, part]}")

    keep(slice_report(read_feed(spark, source_dir), read_messages(spark, source_dir), day, day).coalesce(1), "slices", str(day))

    layers = {part: folder for (name, part), folder in kept.items() if name == "first_seen" and part != str(day)}
    earlier = [date.fromisoformat(part) for part in layers if part < str(day)]
    first = min(day - timedelta(days=LATE_DAYS), max(earlier) + timedelta(days=1)) if earlier else None
    feed, messages = (filter_days(rows(spark, source_dir), first, day) for rows in (valid_feed, valid_messages))
    if earlier:
        keep(changed_pairs(_read(spark, root, list(layers.values()), "first_seen"), feed, messages), "first_seen", str(day))
    else:
        stored = read_first_seen_store(spark, table_path(source_dir, "user_first_seen"))
        keep(merge_first_seen(stored, feed, messages), "first_seen", str(day))

    known = stored_pairs(_read(spark, root, [*layers.values(), parts["first_seen", str(day)]], "first_seen"))
    texts = {"feed": reports.feed_daily_report(valid_feed(spark, source_dir), as_of),
             "app": reports.app_report_text(spark, source_dir, day, lambda days: new_users_on(known, days))}
    for kind, text in texts.items():
        keep(text.select(F.lit(kind).alias("kind"), day_start_ts("event_date").alias("period"),
                         F.lit(None).cast("string").alias("metric"), F.col("report_text").alias("text")).coalesce(1), "outbox", f"{kind}-{day}")

    number = current_version(spark, f"{root}/record")
    rows = [(name, part, folder) for (name, part), folder in {**kept, **parts}.items()]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(version_path(f"{root}/record", 0 if number is None else number + 1))


def kept_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each kept table by date: the slice's, the reported or the first-seen day."""
    dated = [("slices", F.col("event_date")), ("outbox", event_date("period")), ("first_seen", F.col("first_date"))]
    dates = [read_kept(spark, root, name).select(F.lit(name).alias("table_name"), day.alias("event_date")) for name, day in dated]
    return dates[0].unionByName(dates[1]).unionByName(dates[2]).groupBy("table_name", "event_date").agg(F.count("*").alias("rows"))


def run_scheduled_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The morning's run on the tables that earlier runs left; returns how many rows they hold by date."""
    root = tables_dir(spark, "scheduled") + "/scheduled"
    run_day(spark, source_dir, root, settings(spark).report_as_of)
    return kept_rows(spark, root)


def run_scheduled_week_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the kept tables after a week of daily runs, the last one run twice."""
    root, as_of = fresh_dir(spark, "scheduled_week_tables"), settings(spark).report_as_of
    for days_ago in [*range(6, -1, -1), 0]:
        run_day(spark, source_dir, root, as_of - timedelta(days=days_ago))
    return kept_rows(spark, root)


# Check SQL (DuckDB dialect) of the tables after the week, for tests.
SCHEDULED_WEEK_TABLES_SQL = f"""
WITH days AS (SELECT DISTINCT d FROM ({_F}) WHERE d <= {_D}),
     runs AS (SELECT {_D} - CAST(i AS INTEGER) AS run FROM range(7) t(i))
SELECT 'slices' AS table_name, event_date, COUNT(*) AS rows FROM ({SLICE_BACKFILL_SQL}) WHERE event_date >= {_D} - 6 GROUP BY 2
UNION ALL
SELECT 'outbox', d, COUNT(*) FROM (SELECT run AS d FROM runs JOIN days ON d = run
                                   UNION ALL SELECT MAX(d) FROM runs JOIN days ON d <= run GROUP BY run) GROUP BY 2
UNION ALL
SELECT 'first_seen', first_date, COUNT(*) FROM ({FIRST_SEEN_MERGE_SQL}) GROUP BY 2"""
