"""Sketch estimates stay within their stated error and do not depend on partitioning."""


from feedlens.operators import daily, intraday
from feedlens.plans.common import feed_history, message_history, valid_feed
from oracle_support import data_dir


def test_approx_daily_active_users_within_two_percent(spark, test_data):
    src = data_dir("sf0.01")
    feed, msgs = feed_history(spark, src), message_history(spark, src)
    exact = {r.event_date: r for r in daily.daily_active_users(feed, msgs).collect()}
    approx = daily.approx_daily_active_users(feed, msgs).collect()
    assert {r.event_date for r in approx} == set(exact)
    for r in approx:
        e = exact[r.event_date]
        for col in ("dau", "dau_ios", "dau_android"):
            assert abs(r[col] - e[col]) <= 0.02 * e[col]
            assert (r[col] == 0) == (e[col] == 0)
    shuffled = daily.approx_daily_active_users(feed.repartition(13), msgs.repartition(3)).collect()
    assert sorted(shuffled) == sorted(approx)


def test_approx_feed_users_15m_within_five_percent(spark, test_data):
    feed = valid_feed(spark, data_dir("sf0.01"))
    exact = {r.bucket: r for r in intraday.feed_counts_by_bucket(feed).collect()}
    approx = intraday.approx_feed_users_15m(feed).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.bucket]
        assert abs(r.feed_users - e.feed_users) <= 0.05 * e.feed_users
        assert (r.views, r.likes) == (e.views, e.likes)
    assert sorted(intraday.approx_feed_users_15m(feed.repartition(11)).collect()) == sorted(approx)


def test_estimates_of_a_large_day_do_not_depend_on_row_order(spark):
    from pyspark.sql import functions as F

    from feedlens.operators.daily import approx_distinct
    users = spark.range(150_000).select((F.col("id") * 7919).alias("user_id"))
    orders = [users.coalesce(1), users.repartition(7), users.orderBy(F.desc("user_id")).coalesce(1)]
    estimates = {u.agg(approx_distinct(F.col("user_id"), 16)).first()[0] for u in orders}
    assert len(estimates) == 1 and abs(estimates.pop() - 150_000) < 3_000
