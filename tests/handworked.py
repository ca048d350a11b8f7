"""Small hand-worked event logs, made up for the tests, with known answers (report day 2024-03-10).

User 1 switches os and source within the day; users 2 and 4 only receive messages on the
report day; user 5's row falls after the report day.
"""

from datetime import datetime, timezone

from feedlens import schemas

FEED = [
    (1, 9, "view", "2024-02-09 08:00:00", 1, 25, "iOS", "organic"),
    (2, 10, "like", "2024-03-03 08:00:00", 0, 30, "Android", "organic"),
    (2, 10, "view", "2024-03-09 08:00:00", 0, 30, "Android", "organic"),
    (1, 10, "view", "2024-03-10 00:00:00", 1, 25, "iOS", "ads"),
    (1, 10, "like", "2024-03-10 00:14:59", 1, 25, "iOS", "ads"),
    (1, 11, "view", "2024-03-10 00:15:00", 1, 25, "Android", "ads"),
    (2, 10, "view", "2024-03-10 12:00:00", 0, 30, "Android", "organic"),
    (4, 12, "view", "2024-03-10 23:59:59", 0, 25, "iOS", "organic"),
    (5, 12, "view", "2024-03-11 00:00:00", 0, 30, "iOS", "ads"),
]

MESSAGES = [
    (1, 2, "2024-03-10 09:00:00", 1, 25, "iOS", "ads"),
    (1, 2, "2024-03-10 09:01:00", 1, 25, "iOS", "ads"),
    (1, 3, "2024-03-10 09:02:00", 1, 25, "Android", "ads"),
    (3, 1, "2024-03-10 10:00:00", 1, 41, "iOS", "organic"),
    (3, 4, "2024-03-10 10:05:00", 1, 41, "iOS", "organic"),
]

AS_OF = datetime(2024, 3, 11, 11, 0, tzinfo=timezone.utc)


def _ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def feed_frame(spark, rows=FEED):
    return spark.createDataFrame([(u, p, a, _ts(t), g, age, os, s) for u, p, a, t, g, age, os, s in rows],
                                 schemas.FEED_ACTIONS)


def message_frame(spark, rows=MESSAGES):
    return spark.createDataFrame([(u, r, _ts(t), g, age, os, s) for u, r, t, g, age, os, s in rows],
                                 schemas.MESSAGE_ACTIONS)
