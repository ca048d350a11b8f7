"""Rolling distinct users from stored sketches, against exact counts."""

from datetime import date, timedelta

from feedlens.plans import rolling_users
from oracle_support import data_dir, duck
from feedlens.plans.common import VALID_FEED_SQL, VALID_MESSAGES_SQL

LOG_START, LAST = date(2026, 8, 24), date(2026, 11, 6)


def test_estimates_are_close_and_new_days_need_only_their_own_rows(spark, test_data, tmp_path):
    for scale in ("odd", "sf0.001"):
        source, table = data_dir(scale), str(tmp_path / scale)
        rolling_users.store_daily_users(spark, source, table, LOG_START, LAST - timedelta(days=1))
        rolling_users.store_daily_users(spark, source, table, LAST, LAST)
        stored = spark.read.schema(rolling_users.SKETCHES).parquet(table)
        rows = rolling_users.rolling_active_users(stored, LOG_START, LOG_START, LAST).collect()
        active = duck(source).sql(f"SELECT DISTINCT d, user_id FROM (SELECT d, user_id FROM ({VALID_FEED_SQL}) UNION ALL SELECT d, user_id FROM "
                                  f"({VALID_MESSAGES_SQL})) WHERE d BETWEEN DATE '{LOG_START}' AND DATE '{LAST}'").fetchall()
        assert sorted(r.event_date for r in rows) == [LOG_START + timedelta(days=i) for i in range(75)]
        for row in rows:
            for days, found in zip((1, 7, 30), tuple(row)[1:]):
                first = row.event_date - timedelta(days=days - 1)
                exact = len({user for d, user in active if first <= d <= row.event_date})
                assert found is None if first < LOG_START else abs(found - exact) <= 0.02 * exact
        assert sorted(map(str, rolling_users.run_rolling_active_users(spark, source).collect())) == sorted(map(str, rows))
