"""Daily metrics of the feed, the messenger and the whole app.

Every aggregation takes an optional ``by`` list of segment columns, so one pass covers any
breakdown (os, source, gender) and the unsegmented report is ``by=()``. Distinct counts that
need several conditions are reduced to user grain first, so each user-day is one row before
the final count and hot users collapse in the map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import event_date, safe_ratio

VIEW, LIKE = "view", "like"
IOS, ANDROID = "iOS", "Android"
ADS, ORGANIC = "ads", "organic"


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", event_date("time"))


def daily_feed_metrics(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day (and segment): feed_users, views, likes, events_feed, ctr, lpu, posts.

    Only ``action == 'view'`` is a view and ``'like'`` a like; any other action still makes
    the user active and the post counted. Ratios are unrounded and NULL on a zero denominator.
    """
    keys = ["event_date", *by]
    agg = (with_event_date(feed).groupBy(*keys).agg(
        F.countDistinct("user_id").alias("feed_users"),
        F.count_if(F.col("action") == VIEW).alias("views"),
        F.count_if(F.col("action") == LIKE).alias("likes"),
        F.countDistinct("post_id").alias("posts"),
    ))
    return agg.select(
        *keys, "feed_users", "views", "likes",
        (F.col("views") + F.col("likes")).alias("events_feed"),
        safe_ratio("likes", "views").alias("ctr"),
        safe_ratio("likes", "feed_users").alias("lpu"),
        "posts",
    )


def daily_message_metrics(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day (and segment): distinct senders, messages sent, messages per sender."""
    keys = ["event_date", *by]
    agg = with_event_date(messages).groupBy(*keys).agg(
        F.countDistinct("user_id").alias("senders"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select(*keys, "senders", "messages", safe_ratio("messages", "senders").alias("mpu"))


def active_user_rows(feed: DataFrame, messages: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Feed actors and message senders as one stream of ``(event_date, user_id, *cols)``.

    Receiving a message is not activity, so receivers do not appear.
    """
    wanted = ["event_date", "user_id", *cols]
    return with_event_date(feed).select(*wanted).unionByName(with_event_date(messages).select(*wanted))


def daily_active_users(feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day (and segment): dau over both logs, and users with an ``iOS`` or ``Android`` row.

    A user on both systems counts in each but once in ``dau``; other os spellings count
    only in ``dau``.
    """
    keys = ["event_date", *by]
    users = (active_user_rows(feed, messages, [*by, "os"])
             .groupBy(*keys, "user_id")
             .agg(F.max((F.col("os") == IOS).cast("int")).alias("ios"),
                  F.max((F.col("os") == ANDROID).cast("int")).alias("android")))
    return users.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("dau"),
        F.sum("ios").cast("long").alias("dau_ios"),
        F.sum("android").cast("long").alias("dau_android"),
    )


def approx_distinct(col, lg_k: int) -> F.Column:
    """Estimated distinct count of non-NULL values from a HyperLogLog sketch with 2^lg_k registers.

    Sketches are built per task and merged, so only fixed-size sketches cross the shuffle.
    Small counts are held as exact coupons, and the relative standard error in the
    register mode is about 1.04 / sqrt(2^lg_k): 0.4% for ``lg_k=16``.
    """
    sketch = F.hll_sketch_agg(col, lg_k)
    # a sketch that never met another one estimates by arrival order; a union estimates by content alone
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("double")


def approx_daily_active_users(feed: DataFrame, messages: DataFrame, lg_k: int = 16) -> DataFrame:
    """As ``daily_active_users`` with sketch estimates instead of exact distinct counts.

    No shuffle carries user ids; a day's state is one sketch per measure whatever the
    number of users, so a backfill over years stays cheap.
    """
    rows = active_user_rows(feed, messages, ["os"])
    return rows.groupBy("event_date").agg(
        approx_distinct(F.col("user_id"), lg_k).alias("dau"),
        approx_distinct(F.when(F.col("os") == IOS, F.col("user_id")), lg_k).alias("dau_ios"),
        approx_distinct(F.when(F.col("os") == ANDROID, F.col("user_id")), lg_k).alias("dau_android"),
    )


def first_seen(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Earliest active date per (user_id, source), over feed actors and message senders."""
    return (active_user_rows(feed, messages, ["source"])
            .groupBy("user_id", "source").agg(F.min("event_date").alias("first_date")))


def daily_new_users(first: DataFrame) -> DataFrame:
    """Per first-seen date: new users in total and those whose ``ads`` / ``organic`` pair starts then.

    A user new under two sources on different dates is new on both.
    """
    users = (first.groupBy(F.col("first_date").alias("event_date"), "user_id")
             .agg(F.max((F.col("source") == ADS).cast("int")).alias("ads"),
                  F.max((F.col("source") == ORGANIC).cast("int")).alias("organic")))
    return users.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.sum("ads").cast("long").alias("new_users_ads"),
        F.sum("organic").cast("long").alias("new_users_organic"),
    )


def daily_event_totals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day with both feed and message rows: events_feed (views + likes), messages, events_app."""
    feed_days = with_event_date(feed).groupBy("event_date").agg(
        F.count_if(F.col("action").isin(VIEW, LIKE)).alias("events_feed"))
    msg_days = with_event_date(messages).groupBy("event_date").agg(F.count(F.lit(1)).alias("messages"))
    joined = feed_days.join(msg_days, "event_date", "inner")
    return joined.select("event_date", "events_feed", "messages",
                         (F.col("events_feed") + F.col("messages")).alias("events_app"))


def daily_app_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed, messenger and whole-app daily metrics from one pass over each log.

    Rows are first reduced to one row per (day, user) and per (day, post), which is where
    every distinct count lives, and then summed per day: two shuffles for all three daily
    tables instead of separate scans and aggregations for each. Feed metrics are NULL on a
    day without feed rows and messenger metrics on a day without messages, exactly as if
    the separate tables were left-joined by date.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    f, m = with_event_date(feed), with_event_date(messages)
    is_ios = (F.col("os") == IOS).cast("long")
    is_android = (F.col("os") == ANDROID).cast("long")
    cols = ["event_date", "kind", "id", "feed", "sent", "ios", "android", "views", "likes", "messages", "feed_rows"]
    users_f = f.select("event_date", F.lit("u").alias("kind"), F.col("user_id").alias("id"), one, zero, is_ios,
                       is_android, (F.col("action") == VIEW).cast("long"), (F.col("action") == LIKE).cast("long"),
                       zero, one).toDF(*cols)
    posts = f.select("event_date", F.lit("p").alias("kind"), F.col("post_id").alias("id"),
                     zero, zero, zero, zero, zero, zero, zero, zero).toDF(*cols)
    users_m = m.select("event_date", F.lit("u").alias("kind"), F.col("user_id").alias("id"), zero, one, is_ios,
                       is_android, zero, zero, one, zero).toDF(*cols)
    grain = (users_f.unionByName(posts).unionByName(users_m)
             .groupBy("event_date", "kind", "id")
             .agg(*[F.max(c).alias(c) for c in ["feed", "sent", "ios", "android"]],
                  *[F.sum(c).alias(c) for c in ["views", "likes", "messages", "feed_rows"]]))
    user = F.col("kind") == "u"
    day = grain.groupBy("event_date").agg(
        F.sum(F.when(user, F.col("feed"))).alias("feed_users"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if(F.col("kind") == "p").alias("posts"),
        F.count_if(user).alias("dau"),
        F.sum(F.when(user, F.col("ios"))).alias("dau_ios"),
        F.sum(F.when(user, F.col("android"))).alias("dau_android"),
        F.sum(F.when(user, F.col("sent"))).alias("senders"),
        F.sum("messages").alias("messages"),
        F.sum("feed_rows").alias("feed_rows"))
    has_feed, has_msgs = F.col("feed_rows") > 0, F.col("messages") > 0

    def feed_only(c, name):
        return F.when(has_feed, c).alias(name)

    def msgs_only(c, name):
        return F.when(has_msgs, c).alias(name)

    return day.select(
        "event_date",
        feed_only(F.col("feed_users"), "feed_users"), feed_only(F.col("views"), "views"),
        feed_only(F.col("likes"), "likes"), feed_only(F.col("views") + F.col("likes"), "events_feed"),
        feed_only(safe_ratio("likes", "views"), "ctr"), feed_only(safe_ratio("likes", "feed_users"), "lpu"),
        feed_only(F.col("posts"), "posts"),
        "dau", "dau_ios", "dau_android",
        msgs_only(F.col("senders"), "senders"), msgs_only(F.col("messages"), "messages"),
        msgs_only(safe_ratio("messages", "senders"), "mpu"))
