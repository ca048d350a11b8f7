"""How the audience changes: whether new users come back, and who joins, stays, returns and leaves each week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import daily
from feedlens.operators.filters import filter_days
from feedlens.plans.common import REPORT_DAY_SQL as _D
from feedlens.plans.common import VALID_FEED_SQL as _F
from feedlens.plans.common import VALID_MESSAGES_SQL as _M
from feedlens.plans.common import settings, valid_feed, valid_messages
from feedlens.plans.first_seen import FIRST_SEEN_MERGE_SQL, stored_pairs
from feedlens.sources.logs import read_first_seen_store, table_path


def _active_rows(spark: SparkSession, source_dir: str, first: date | None, last: date) -> DataFrame:
    """``(event_date, user_id, source)`` of feed actors and message senders."""
    logs = (filter_days(rows(spark, source_dir), first, last) for rows in (valid_feed, valid_messages))
    return daily.active_user_rows(*logs, ["source"])


def retention(active: DataFrame, stored: DataFrame, first: date, last: date) -> DataFrame:
    """For the new users of each day in ``first..last`` and source, how many are active on each later day up to ``last``.

    ``active`` has (event_date, user_id, source), ``stored`` first dates of earlier users. A user is new under each of their
    sources, and counts as active whatever the source. Days on which nobody of a cohort returned are rows with 0.
    Each user's first dates and active days meet in one row, so activity is never joined with itself.
    """
    dates = active.select("user_id", "source", F.col("event_date").alias("first_date"), F.col("event_date").alias("active_day")).unionByName(
        stored_pairs(stored).withColumn("active_day", F.lit(None).cast("date")))
    pairs = dates.groupBy("user_id", "source").agg(F.min("first_date").alias("first_date"), F.collect_set("active_day").alias("days"))
    users = pairs.groupBy("user_id").agg(F.collect_list(F.struct("source", F.col("first_date").alias("cohort_date"))).alias("cohorts"),
                                         F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"))
    new = (users.withColumn("cohort", F.explode("cohorts")).select("cohort.*", "days")
           .where(F.col("cohort_date").between(F.lit(first), F.lit(last))))
    # -1 stands for the user itself, so that one aggregation gives the sizes too
    day_numbers = F.filter(F.transform("days", lambda day: F.datediff(day, F.col("cohort_date"))), lambda n: n >= 0)
    counts = (new.select("cohort_date", "source", F.explode(F.concat(F.array(F.lit(-1)), day_numbers)).alias("day_number"))
              .groupBy("cohort_date", "source", "day_number").agg(F.count("*").alias("users")))
    cohort = ["cohort_date", "source"]
    table = counts.groupBy(*cohort).agg(F.max(F.when(F.col("day_number") < 0, F.col("users"))).alias("new_users"),
                                        F.map_from_entries(F.collect_list(F.struct("day_number", "users"))).alias("returned"))
    every_day = F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), "cohort_date"))).alias("day_number")
    return (table.select(*cohort, every_day, "new_users", "returned")
            .withColumn("returned", F.coalesce(F.try_element_at("returned", "day_number"), F.lit(0)))
            .withColumn("retention", F.col("returned") / F.col("new_users")))


def run_new_user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of the users new since the log span began, by first day and source."""
    run = settings(spark)
    stored = read_first_seen_store(spark, table_path(source_dir, "user_first_seen"))
    return retention(_active_rows(spark, source_dir, None, run.report_day), stored, run.log_start.date(), run.report_day)


def weekly_changes(active: DataFrame, known: DataFrame, first: date, last: date) -> DataFrame:
    """Active users of each week from Monday ``first`` to Monday ``last``: new, retained and returned ones, and those lost.

    ``active`` has (event_date, user_id) from the week before ``first`` on; ``known`` first dates of users (user_id,
    first_date) from elsewhere. Retained users were active the week before too. New ones were active in no earlier week
    and are not known from before the week. Lost users were active the week before and are not now. Weeks
    without users are rows of zeros. Each user's weeks are looked at in order; a week also says whether the next one is missing.
    """
    week = F.date_sub("event_date", F.weekday("event_date"))
    weeks = active.select("user_id", week.alias("week_start"), F.lit(None).cast("date").alias("first_date"))
    users = (weeks.unionByName(known.select("user_id", F.lit(None).cast("date").alias("week_start"), "first_date"))
             .groupBy("user_id", "week_start").agg(F.min("first_date").alias("first_date")))
    own = Window.partitionBy("user_id").orderBy("week_start")  # the row without a week comes first and holds the known date
    before, after = F.lag("week_start").over(own), F.lead("week_start").over(own)
    stepped = users.select("week_start", before.alias("before"), after.alias("after"), F.min("first_date").over(Window.partitionBy("user_id")).alias("known")) \
        .where(F.col("week_start").isNotNull())
    retained = F.coalesce(F.col("before") == F.date_sub("week_start", 7), F.lit(False))
    is_new = F.col("before").isNull() & ~F.coalesce(F.col("known") < F.col("week_start"), F.lit(False))
    state = F.when(retained, "retained_users").when(is_new, "new_users").otherwise("returned_users")
    left = F.coalesce(F.col("after") > F.date_add("week_start", 7), F.lit(True))
    one = lambda day, name: F.struct(day.alias("week_start"), name.alias("state"))
    states = stepped.select(F.inline(F.filter(F.array(one(F.col("week_start"), state), one(F.date_add("week_start", 7), F.when(left, "lost_users"))),
                                              lambda s: s["state"].isNotNull())))
    every_week = active.sparkSession.createDataFrame(
        [(first + timedelta(days=7 * i), None) for i in range((last - first).days // 7 + 1)], "week_start date, state string")
    count = lambda name: F.count_if(F.col("state") == name).alias(name)
    return (states.where(F.col("week_start").between(F.lit(first), F.lit(last))).unionByName(every_week).groupBy("week_start")
            .agg(F.count_if(F.col("state") != "lost_users").alias("active"),
                 *[count(name) for name in ("new_users", "retained_users", "returned_users", "lost_users")]))


def run_weekly_audience_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly growth of the audience, from the second week of the log span to the last full week before the report day's end."""
    run = settings(spark)
    start = run.log_start.date()
    monday = start - timedelta(days=start.weekday())
    last = run.report_day - timedelta(days=run.report_day.weekday() + (0 if run.report_day.weekday() == 6 else 7))
    known = read_first_seen_store(spark, table_path(source_dir, "user_first_seen")).select("user_id", "first_date")
    return weekly_changes(_active_rows(spark, source_dir, start, last + timedelta(days=6)), known, monday + timedelta(days=7), last)


# Check SQL (DuckDB dialect) of the audience jobs, for tests, written as joins of users with their later days and weeks.
_ACTIVE_SQL = f"SELECT DISTINCT user_id, d FROM (SELECT user_id, d FROM ({_F}) UNION ALL SELECT user_id, d FROM ({_M}))"

NEW_USER_RETENTION_SQL = f"""
WITH act AS ({_ACTIVE_SQL}),
     p AS (SELECT user_id, source, first_date AS c FROM ({FIRST_SEEN_MERGE_SQL}) WHERE first_date BETWEEN DATE '2026-08-24' AND {_D}),
     grid AS (SELECT c, source, n, unnest(range(0, {_D} - c + 1)) AS k FROM (SELECT c, source, COUNT(*) AS n FROM p GROUP BY ALL)),
     back AS (SELECT c, source, d - c AS k, COUNT(*) AS r FROM p JOIN act USING (user_id) GROUP BY ALL)
SELECT c AS cohort_date, source, CAST(k AS INTEGER) AS day_number, n AS new_users, COALESCE(r, 0) AS returned,
       COALESCE(r, 0) / CAST(n AS DOUBLE) AS retention
FROM grid LEFT JOIN back USING (c, source, k)"""

WEEKLY_AUDIENCE_CHANGES_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', d) AS DATE) AS w FROM ({_ACTIVE_SQL}) WHERE d >= DATE '2026-08-24'),
     s AS (SELECT user_id, MIN(first_date) AS f FROM user_first_seen GROUP BY 1),
     x AS (SELECT w.*, EXISTS (SELECT 1 FROM w p WHERE p.user_id = w.user_id AND p.w = w.w - 7) AS kept,
                  EXISTS (SELECT 1 FROM w p WHERE p.user_id = w.user_id AND p.w < w.w) OR COALESCE(s.f < w.w, false) AS old,
                  EXISTS (SELECT 1 FROM w p WHERE p.user_id = w.user_id AND p.w = w.w + 7) AS stays
           FROM w LEFT JOIN s USING (user_id)),
     weeks AS (SELECT DATE '2026-08-31' + CAST(7 * i AS INTEGER) AS week_start FROM range(9) t(i))
SELECT week_start, COUNT_IF(w = week_start) AS active, COUNT_IF(w = week_start AND NOT kept AND NOT old) AS new_users,
       COUNT_IF(w = week_start AND kept) AS retained_users, COUNT_IF(w = week_start AND NOT kept AND old) AS returned_users,
       COUNT_IF(w = week_start - 7 AND NOT stays) AS lost_users
FROM weeks LEFT JOIN x ON w IN (week_start, week_start - 7) GROUP BY week_start"""
