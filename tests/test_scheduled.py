"""Lasting tables of scheduled runs, and the archive's reconciliation."""

import os
import subprocess
import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.plans import first_seen, scheduled, slices
from feedlens.sources import tables
from handworked import AS_OF
from test_tables import store


def contents(spark, root):
    return {name: sorted(map(str, scheduled.read_kept(spark, root, name).collect())) for name in scheduled.TABLES}


def test_runs_change_all_tables_or_none(spark, store, tmp_path, monkeypatch):
    root = str(tmp_path / "kept")
    scheduled.run_day(spark, store, root, AS_OF - timedelta(days=1))
    before = contents(spark, root)
    with monkeypatch.context() as broken:
        broken.setattr(scheduled.reports, "app_report_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            scheduled.run_day(spark, store, root, AS_OF)
    assert contents(spark, root) == before
    scheduled.run_day(spark, store, root, AS_OF)
    after = contents(spark, root)
    assert all(len(after[name]) > len(before[name]) for name in ("slices", "outbox"))
    for days_ago in (0, 1):
        scheduled.run_day(spark, store, root, AS_OF - timedelta(days=days_ago))
        assert contents(spark, root) == after
    feed, messages = (F.broadcast(rows(spark, store)).where(F.col("time") < datetime(2024, 3, 11, tzinfo=timezone.utc))
                      for rows in (first_seen.valid_feed, first_seen.valid_messages))
    merged = first_seen.merge_first_seen(first_seen._seed(spark, store), feed, messages)
    assert after["first_seen"] == sorted(map(str, merged.collect()))


def test_later_runs_read_no_old_log_rows(spark, store, tmp_path, monkeypatch):
    root, ranges = str(tmp_path / "kept"), []
    scheduled.run_day(spark, store, root, AS_OF - timedelta(days=1))
    cut = scheduled.filter_days
    monkeypatch.setattr(scheduled, "filter_days", lambda df, first, last: ranges.append(first) or cut(df, first, last))
    monkeypatch.setattr(scheduled.reports, "new_users_until", None)  # the job over all history is not called
    scheduled.run_day(spark, store, root, AS_OF)
    assert ranges == [date(2024, 3, 3)] * 2


def test_separate_processes_keep_the_same_tables(spark, store, tmp_path):
    kept, repo = str(tmp_path / "kept"), os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for as_of in ("2024-03-10 11:00", "2024-03-11 11:00"):
        run = subprocess.run([sys.executable, "-m", "feedlens", "scheduled_day", store, "--tables", kept, "--master", "local[2]", "--report-as-of", as_of],
                             cwd=repo, capture_output=True, text=True, timeout=300)
        assert run.returncode == 0 and kept in run.stderr
    found = {r.event_date for r in scheduled.read_kept(spark, f"{kept}/scheduled", "slices").collect()}
    assert found == {date(2024, 3, 9), date(2024, 3, 10)}


def test_archived_slices_get_their_status(spark):
    row = lambda day, value, views: (date(2024, 3, day), "os", value, views, 1, 1, 1, 1, 1)
    archive = [row(1, "a", 1), row(1, "a", 1), row(1, "b", 1), row(1, "b", 5), row(1, "c", 1)]
    recomputed = [row(1, "a", 1), row(1, "b", 5), row(1, "d", 2)]
    found = slices.reconcile_slices(*(spark.createDataFrame(rows, schemas.SLICES) for rows in (archive, recomputed))).collect()
    assert sorted((r.dimension_value, r.status, r.archive_rows, r.views_diff) for r in found if r.views_diff is not None) == [
        ("a", "same", 2, 0), ("b", "different", 1, 4), ("b", "same", 1, 0)]
    assert sorted((r.dimension_value, r.status, r.archive_rows) for r in found if r.views_diff is None) == [("c", "extra", 1), ("d", "missing", 0)]


def test_an_emptied_day_has_no_row_for_sql_users(spark, tmp_path):
    table = str(tmp_path / "slices")
    tables.write_slices(spark.createDataFrame([(date(2024, 3, d), "os", "iOS", 1, 1, 1, 1, 1, 1) for d in (9, 10)], schemas.SLICES), table)
    tables.replace_slice_days(spark.createDataFrame([], schemas.SLICES), table, [date(2024, 3, 10)])
    tables.register_slice_table(spark, "slices_with_an_emptied_day", table)
    assert [r.event_date for r in spark.table("slices_with_an_emptied_day").collect()] == [date(2024, 3, 9)]


def test_the_alert_of_an_emptied_bucket_is_withdrawn(spark, tmp_path):
    from feedlens.plans import alerts
    outbox, at = str(tmp_path / "outbox"), lambda minute: datetime(2024, 3, 10, 10, minute, tzinfo=timezone.utc)

    def publish(minutes):
        rows = [("feed_dau", "Users", at(m), 1.0, 0.0, 0.5, 0.1, "off", True) for m in minutes]
        judged = spark.createDataFrame(rows, alerts.ALERTS_SCHEMA + ", is_anomaly boolean")
        alerts.publish_verdicts(spark, judged, outbox, at(45), at(0))
        return sorted(r.period.minute for r in tables.read_outbox(spark, outbox).collect())
    assert publish([0, 15, 30]) == [0, 15, 30]
    assert publish([15]) == [15]
