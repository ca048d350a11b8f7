"""Users active over the last 7 and 30 days, from a lasting table with one mergeable sketch of users per day.

A distinct count over 30 days cannot be added up from daily counts, but sketches of users can be merged. So the
logs of a day are read once, when its sketch is stored, and any longer span is a union of stored sketches.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import daily
from feedlens.operators.filters import filter_days
from feedlens.plans.common import settings, valid_feed, valid_messages
from feedlens.session import tables_dir
from feedlens.sources import tables

SKETCHES = "event_date date, users binary"
#: 2 ** 16 registers: a standard error of 0.4%. Small counts are exact.
REGISTERS = 16
SPANS = (1, 7, 30)


def store_daily_users(spark: SparkSession, source_dir: str, table: str, first: date, last: date) -> None:
    """Store the sketches of the days ``first..last``, replacing those there are, from these days' log rows alone."""
    logs = (filter_days(rows(spark, source_dir), first, last) for rows in (valid_feed, valid_messages))
    sketches = daily.active_user_rows(*logs, []).groupBy("event_date").agg(F.hll_sketch_agg("user_id", REGISTERS).alias("users"))
    tables.overwrite_partitions(sketches, table, ["event_date"])


def rolling_active_users(sketches: DataFrame, start: date, first: date, last: date) -> DataFrame:
    """Estimated users active within 1, 7 and 30 days ending on each date ``first..last``.

    ``start`` is the first day that can have a sketch; spans that begin before it are null. Days without activity count 0.
    """
    ages = F.sequence(F.lit(0), F.lit(max(SPANS) - 1))
    spread = (sketches.where(F.col("event_date").between(F.lit(first - timedelta(days=max(SPANS) - 1)), F.lit(last)))
              .select("users", "event_date", F.explode(ages).alias("age")).select(F.date_add("event_date", F.col("age")).alias("event_date"), "age", "users"))
    merged = [F.hll_union_agg(F.when(F.col("age") < n, F.col("users"))).alias(f"s{n}") for n in SPANS]
    found = spread.where(F.col("event_date").between(F.lit(first), F.lit(last))).groupBy("event_date").agg(*merged)
    every_day = sketches.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("event_date"))

    def estimate(n: int):
        users = F.coalesce(F.hll_sketch_estimate(f"s{n}").cast("double"), F.lit(0.0))
        return F.when(F.col("event_date") >= F.lit(start + timedelta(days=n - 1)), users).alias(f"active_{n}d")
    return every_day.join(found, "event_date", "left").select("event_date", *[estimate(n) for n in SPANS])


def run_rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of every day of the log span.

    Only days after the last stored one and the report day itself are read from the logs.
    """
    run = settings(spark)
    table, start = tables_dir(spark, "rolling_users") + "/daily_users", run.log_start.date()
    stored = [date.fromisoformat(day) for day in tables.partition_values(spark, table, "event_date") if day < str(run.report_day)]
    store_daily_users(spark, source_dir, table, max(stored) + timedelta(days=1) if stored else start, run.report_day)
    return rolling_active_users(spark.read.schema(SKETCHES).parquet(table), start, start, run.report_day)
