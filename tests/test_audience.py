"""Retention and weekly changes against plain set arithmetic."""

from collections import defaultdict
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings, strategies as st

from feedlens import schemas
from feedlens.plans import audience

ACTIVE = "event_date date, user_id long, source string"
MONDAY = date(2024, 3, 4)
FEW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@FEW
@given(days=st.sets(st.tuples(st.integers(0, 8), st.integers(0, 34)), max_size=60), known=st.dictionaries(st.integers(0, 8), st.integers(-20, 40), max_size=5))
def test_weekly_changes_add_up(spark, days, known):
    day = lambda n: MONDAY + timedelta(days=n)
    active = spark.createDataFrame([(day(n), user, "ads") for user, n in days], ACTIVE)
    stored = spark.createDataFrame([(user, day(n)) for user, n in known.items()], "user_id long, first_date date")
    rows = {r.week_start: r for r in audience.weekly_changes(active, stored, day(7), day(28)).collect()}
    weeks = defaultdict(set)
    for user, n in days:
        weeks[n // 7].add(user)
    assert sorted(rows) == [day(7 * w) for w in range(1, 5)]
    for w in range(1, 5):
        row, now, before = rows[day(7 * w)], weeks[w], weeks[w - 1]
        earlier = set().union(*[weeks[k] for k in range(w)]) | {user for user, n in known.items() if n < 7 * w}
        assert tuple(row)[1:] == (len(now), len(now - earlier), len(now & before), len((now & earlier) - before), len(before - now))
        assert row.active == row.new_users + row.retained_users + row.returned_users
        assert len(before) == row.retained_users + row.lost_users


def test_a_cohort_nobody_returns_from_has_rows_of_zero(spark):
    first, last = date(2024, 3, 1), date(2024, 3, 4)
    active = [(date(2024, 3, 1), 1, "ads"), (date(2024, 3, 3), 1, "organic"), (date(2024, 3, 1), 1, "ads"), (date(2024, 3, 2), 2, "ads"),
              (date(2024, 3, 3), 3, "ads")]
    stored = spark.createDataFrame([(3, "ads", date(2024, 1, 1)), (4, "ads", date(2024, 3, 2)), (5, None, date(2024, 3, 2))], schemas.USER_FIRST_SEEN)
    rows = audience.retention(spark.createDataFrame(active, ACTIVE), stored, first, last).collect()
    found = {(r.cohort_date.day, r.source, r.day_number): (r.new_users, r.returned, r.retention) for r in rows}
    assert found == {
        (1, "ads", 0): (1, 1, 1.0), (1, "ads", 1): (1, 0, 0.0), (1, "ads", 2): (1, 1, 1.0), (1, "ads", 3): (1, 0, 0.0),
        (2, "ads", 0): (2, 1, 0.5), (2, "ads", 1): (2, 0, 0.0), (2, "ads", 2): (2, 0, 0.0),
        (3, "organic", 0): (1, 1, 1.0), (3, "organic", 1): (1, 0, 0.0)}
