from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from feedlens.operators import compare, daily, intraday
from feedlens.operators.filters import filter_closed_buckets, filter_history
from feedlens.plans.slices import slice_report
from handworked import AS_OF, feed_frame, message_frame

D = date(2024, 3, 10)


def test_slices_of_the_report_day(spark):
    got = {(r.dimension, r.dimension_value): tuple(r)[3:]
           for r in slice_report(feed_frame(spark), message_frame(spark), D, D).collect()}
    assert got == {
        ("gender", "0"): (2, 0, 0, 0, 0, 0),
        ("gender", "1"): (2, 1, 3, 8, 3, 6),
        ("age", "25"): (3, 1, 2, 6, 2, 4),
        ("age", "30"): (1, 0, 0, 0, 0, 0),
        ("age", "41"): (0, 0, 1, 2, 1, 2),
        ("os", "Android"): (2, 0, 1, 3, 1, 2),
        ("os", "iOS"): (2, 1, 2, 5, 2, 4),
    }


def test_every_dimension_sums_to_the_same_totals(spark):
    s = slice_report(feed_frame(spark), message_frame(spark), D, D)
    totals = s.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ["views", "likes", "messages_sent"]])
    assert len({tuple(r)[1:] for r in totals.collect()}) == 1


def test_daily_feed_metrics_and_new_users(spark):
    feed, msgs = filter_history(feed_frame(spark), AS_OF), filter_history(message_frame(spark), AS_OF)
    fm = {r.event_date: (r.feed_users, r.views, r.likes, r.posts) for r in daily.daily_feed_metrics(feed).collect()}
    assert fm == {date(2024, 2, 9): (1, 1, 0, 1), date(2024, 3, 3): (1, 0, 1, 1),
                  date(2024, 3, 9): (1, 1, 0, 1), D: (3, 4, 1, 3)}
    new = {r.event_date: tuple(r)[1:] for r in daily.daily_new_users(daily.first_seen(feed, msgs)).collect()}
    assert new == {date(2024, 2, 9): (1, 0, 1), date(2024, 3, 3): (1, 0, 1), D: (3, 1, 2)}


def test_active_users_count_each_os_but_the_user_once(spark):
    feed, msgs = filter_history(feed_frame(spark), AS_OF), filter_history(message_frame(spark), AS_OF)
    dau = {r.event_date: tuple(r)[1:] for r in daily.daily_active_users(feed, msgs).collect()}
    assert dau[D] == (4, 3, 2)


def test_changes_compare_with_calendar_days_not_rows(spark):
    feed = filter_history(feed_frame(spark), AS_OF)
    ch = compare.period_over_period(daily.daily_feed_metrics(feed), ["feed_users", "views", "likes"])
    rows = {r.event_date: r for r in ch.collect()}
    d = rows[D]
    assert (d.feed_users_change_1d, d.feed_users_change_7d, d.feed_users_change_30d) == (2.0, 2.0, 2.0)
    assert (d.views_change_1d, d.views_change_7d, d.views_change_30d) == (3.0, None, 3.0)
    assert (d.likes_change_1d, d.likes_change_7d, d.likes_change_30d) == (None, 0.0, None)
    prev = rows[date(2024, 3, 9)]
    assert all(prev[f"{m}_change_{k}d"] is None for m in ["feed_users", "views", "likes"] for k in (1, 7, 30))


def test_closed_buckets_leave_out_the_open_one(spark):
    as_of = datetime(2024, 3, 11, 0, 10, tzinfo=timezone.utc)
    got = {r.hm: (r.feed_users, r.views, r.likes)
           for r in intraday.feed_metrics_15m(filter_closed_buckets(feed_frame(spark), as_of)).collect()}
    assert got == {"00:00": (1, 1, 1), "00:15": (1, 1, 0), "12:00": (1, 1, 0), "23:45": (1, 1, 0)}


def test_results_do_not_depend_on_partitioning(spark):
    feed, msgs = feed_frame(spark), message_frame(spark)
    one = sorted(slice_report(feed.coalesce(1), msgs.coalesce(1), D, D).collect())
    many = sorted(slice_report(feed.repartition(7), msgs.repartition(5), D, D).collect())
    assert one == many
