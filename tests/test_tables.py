"""Sinks and stores: reruns add nothing, partitions are replaced alone, restarts finish the work."""

import os
import uuid
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.plans import first_seen, ingest, slices
from feedlens.settings import RunSettings
from feedlens.sources import tables
from feedlens.sources.logs import SchemaMismatch, conform, read_feed
from handworked import AS_OF, feed_frame, message_frame


@pytest.fixture()
def store(spark, tmp_path):
    """A store folder holding the hand-worked logs and a small first-seen table, all made up for the tests."""
    root = str(tmp_path / "store")
    feed_frame(spark).write.parquet(f"{root}/feed_actions.parquet")
    message_frame(spark).write.parquet(f"{root}/message_actions.parquet")
    spark.createDataFrame(
        [(1, "organic", date(2024, 1, 5)), (1, "organic", date(2024, 1, 5)), (2, "organic", date(2024, 3, 5)),
         (9, None, date(2024, 1, 1)), (2, "Ads", date(2024, 2, 1))], schemas.USER_FIRST_SEEN,
    ).write.parquet(f"{root}/user_first_seen.parquet")
    return root


def test_daily_slices_rerun_and_other_days(spark, store, tmp_path):
    table, quarantine = str(tmp_path / "slices"), str(tmp_path / "quarantine")
    first = slices.publish_daily_slices(spark, store, table, quarantine, AS_OF).collect()
    again = slices.publish_daily_slices(spark, store, table, quarantine, AS_OF).collect()
    assert sorted(first) == sorted(again)
    slices.publish_daily_slices(spark, store, table, quarantine, datetime(2024, 3, 10, 11, tzinfo=timezone.utc))
    all_rows = tables.read_slices(spark, table)
    assert {r.event_date for r in all_rows.select("event_date").distinct().collect()} == {
        date(2024, 3, 9), date(2024, 3, 10)}
    assert all_rows.where(F.col("event_date") == date(2024, 3, 10)).count() == len(first)


def test_backfill_restart_equals_clean_run(spark, store, tmp_path):
    feed, msgs = read_feed(spark, store), spark.read.parquet(f"{store}/message_actions.parquet")
    msgs = conform(msgs, schemas.MESSAGE_ACTIONS)
    clean, resumed = str(tmp_path / "clean"), str(tmp_path / "resumed")
    first, last = date(2024, 3, 1), date(2024, 3, 10)
    slices.backfill_slices(spark, feed, msgs, clean, first, last)
    slices.backfill_slices(spark, feed, msgs, resumed, first, date(2024, 3, 5), chunk_days=1)
    redone = slices.backfill_slices(spark, feed, msgs, resumed, first, last, chunk_days=1, redo=False)
    assert date(2024, 3, 3) not in redone and date(2024, 3, 9) in redone
    assert sorted(tables.read_slices(spark, clean).collect()) == sorted(tables.read_slices(spark, resumed).collect())


def test_archive_rows_outside_the_loaded_days_stay(spark, tmp_path):
    archive = spark.createDataFrame(
        [(date(2024, 1, 1), "os", "iOS", 1, 2, 3, 4, 5, 6)] * 2 + [(date(2024, 3, 10), "os", "iOS", 9, 9, 9, 9, 9, 9)],
        schemas.SLICE_ARCHIVE)
    table = str(tmp_path / "slices")
    slices.adopt_archive(spark, archive, table)
    slices.adopt_archive(spark, archive, table)
    new = spark.createDataFrame([(date(2024, 3, 10), "os", "iOS", 1, 1, 1, 1, 1, 1)], schemas.SLICES)
    tables.write_slices(new, table)
    tables.write_slices(new, table)
    got = sorted((r.event_date, r.views) for r in tables.read_slices(spark, table).collect())
    assert got == [(date(2024, 1, 1), 1), (date(2024, 1, 1), 1), (date(2024, 3, 10), 1)]


def test_outbox_rerun_writes_one_copy(spark, tmp_path):
    path = str(tmp_path / "outbox")
    t = datetime(2024, 3, 10, tzinfo=timezone.utc)
    rows = spark.createDataFrame([("feed", t, None, "a"), ("alert", t, "m1", "b")], schemas.OUTBOX)
    tables.write_outbox(rows, path)
    tables.write_outbox(rows, path)
    tables.write_outbox(spark.createDataFrame([("alert", t, "m2", "c")], schemas.OUTBOX), path)
    tables.write_outbox(spark.createDataFrame([], schemas.OUTBOX), path)
    got = sorted((r.kind, r.metric or "", r.text) for r in tables.read_outbox(spark, path).collect())
    assert got == [("alert", "m1", "b"), ("alert", "m2", "c"), ("feed", "", "a")]


def test_a_day_without_rows_any_more_is_emptied(spark, tmp_path):
    table = str(tmp_path / "slices")
    row = lambda day, views: (day, "os", "iOS", views, 1, 1, 1, 1, 1)
    old = [row(date(2024, 3, 9), 1), row(date(2024, 3, 10), 2), row(date(2024, 3, 11), 3)]
    tables.write_slices(spark.createDataFrame(old, schemas.SLICES), table)
    for _ in range(2):
        new = spark.createDataFrame([row(date(2024, 3, 9), 7)], schemas.SLICES)
        tables.replace_slice_days(new, table, [date(2024, 3, 9), date(2024, 3, 10)])
        got = sorted((r.event_date, r.views) for r in tables.read_slices(spark, table).collect())
        assert got == [(date(2024, 3, 9), 7), (date(2024, 3, 11), 3)]


def test_an_alert_no_longer_flagged_is_withdrawn(spark, monkeypatch, tmp_path):
    from feedlens.plans import alerts
    bucket, as_of = datetime(2024, 3, 10, 10, 15, tzinfo=timezone.utc), datetime(2024, 3, 10, 10, 40, tzinfo=timezone.utc)
    outbox = str(tmp_path / "outbox")

    def publish(verdicts):
        rows = [(m, m, bucket, 1.0, 0.0, 0.5, 0.1, f"{m} is off", flag) for m, flag in verdicts.items()]
        judged = spark.createDataFrame(rows, alerts.ALERTS_SCHEMA + ", is_anomaly boolean")
        monkeypatch.setattr(alerts, "judged_buckets", lambda *_: judged)
        alerts.publish_alerts(spark, "", outbox, as_of)
        return sorted(r.metric for r in tables.read_outbox(spark, outbox).collect())

    assert publish({"feed_dau": True, "mssg_dau": True}) == ["feed_dau", "mssg_dau"]
    assert publish({"feed_dau": False, "mssg_dau": True}) == ["mssg_dau"]
    assert publish({"feed_dau": False, "mssg_dau": False}) == []


def test_ingest_rerun_replaces(spark, store, tmp_path):
    root = str(tmp_path / "ingest")
    run = RunSettings().with_overrides(log_start="2024-03-01", ingest_end="2024-03-10 23:00")
    ingest.ingest(read_feed(spark, store), root, run)
    ingest.ingest(read_feed(spark, store), root, run)
    rows = ingest.read_ingested(spark, root, "feed").collect()
    assert len(rows) == 9
    assert sorted(r.reason or "" for r in rows).count("bad_time") == 3
    clean = spark.read.parquet(ingest.clean_path(root))
    assert clean.count() == 6


def test_first_seen_upsert_is_stable_on_rerun(spark, store, tmp_path):
    root = str(tmp_path / "fs")
    seed = spark.read.parquet(f"{store}/user_first_seen.parquet")
    feed, msgs = read_feed(spark, store), conform(spark.read.parquet(f"{store}/message_actions.parquet"),
                                                  schemas.MESSAGE_ACTIONS)
    a = sorted(first_seen.upsert_first_seen(spark, root, feed, msgs, seed).collect())
    b = sorted(first_seen.upsert_first_seen(spark, root, feed, msgs, seed).collect())
    assert a == b
    got = {(r.user_id, r.source): r.first_date for r in a}
    assert got[(1, "organic")] == date(2024, 1, 5)
    assert got[(2, "organic")] == date(2024, 3, 3)
    assert got[(2, "Ads")] == date(2024, 2, 1)
    assert (9, None) not in got


def test_incremental_first_seen_restart_and_final_state(spark, store, tmp_path):
    seed = spark.read.parquet(f"{store}/user_first_seen.parquet")
    feed, msgs = read_feed(spark, store), conform(spark.read.parquet(f"{store}/message_actions.parquet"),
                                                  schemas.MESSAGE_ACTIONS)
    clean_root, stop_root = str(tmp_path / "clean"), str(tmp_path / "stopped")
    clean = sorted(first_seen.incremental_first_seen(spark, clean_root, seed, feed, msgs).collect())
    partial = first_seen.incremental_first_seen(spark, stop_root, seed, feed, msgs, stop_after=2).collect()
    assert len(partial) == 2
    resumed = sorted(first_seen.incremental_first_seen(spark, stop_root, seed, feed, msgs, chunk_days=1).collect())
    assert clean == resumed
    merged = sorted(first_seen.merge_first_seen(seed, feed, msgs).collect())
    assert sorted(first_seen.final_state(spark, clean_root, seed).collect()) == merged
    by_day = {r.event_date: (r.inserted, r.lowered) for r in clean}
    assert by_day[date(2024, 3, 3)] == (0, 1)


def test_schema_checks(spark):
    good = feed_frame(spark)
    with pytest.raises(SchemaMismatch):
        conform(good.drop("os"), schemas.FEED_ACTIONS)
    with pytest.raises(SchemaMismatch):
        conform(good.withColumn("age", F.struct("age")), schemas.FEED_ACTIONS)
    text_age = conform(good.withColumn("age", F.col("age").cast("string")), schemas.FEED_ACTIONS)
    assert text_age.schema == schemas.FEED_ACTIONS
    bad = conform(good.withColumn("age", F.lit("twenty")), schemas.FEED_ACTIONS)
    with pytest.raises(Exception):
        bad.collect()


def test_local_scratch_is_not_used_when_a_shared_folder_is_set(spark):
    from feedlens.session import fresh_dir
    assert fresh_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert os.path.isdir(spark.conf.get("spark.checkpoint.dir"))


def test_slice_table_by_catalog_name(spark, store, tmp_path):
    table, quarantine = str(tmp_path / "slices"), str(tmp_path / "quarantine")
    slices.publish_daily_slices(spark, store, table, quarantine, AS_OF)
    tables.register_slice_table(spark, "slices_under_test", table)
    assert spark.table("slices_under_test").where(F.col("event_date") == date(2024, 3, 10)).count() == 7
    slices.publish_daily_slices(spark, store, table, quarantine, datetime(2024, 3, 10, 11, tzinfo=timezone.utc))
    tables.register_slice_table(spark, "slices_under_test", table)
    assert spark.sql("SELECT COUNT(DISTINCT event_date) FROM slices_under_test").first()[0] == 2


def test_reports_publish_one_outbox_row_each_on_rerun(spark, store, tmp_path):
    from feedlens.plans import reports
    outbox = str(tmp_path / "outbox")
    for _ in range(2):
        reports.publish_feed_report(spark, store, str(tmp_path / "feed"), outbox, AS_OF)
        reports.publish_app_report(spark, store, str(tmp_path / "app"), outbox, date(2024, 3, 10))
    rows = tables.read_outbox(spark, outbox).collect()
    assert sorted(r.kind for r in rows) == ["app", "feed"]
    assert all(r.period == datetime(2024, 3, 10) and r.metric is None for r in rows)
    feed_text = [r.text for r in rows if r.kind == "feed"][0]
    assert feed_text == "Feed report for 2024-03-10: active users 3, views 4, likes 1, CTR 25.00%"


def test_daily_table_maintained_day_by_day_equals_full_run(spark, store, tmp_path):
    from feedlens.operators import daily as daily_ops
    from feedlens.plans import daily
    table = str(tmp_path / "daily")
    for d in (date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 10)):
        daily.publish_daily_app_metrics(spark, store, table, d, d)
    daily.publish_daily_app_metrics(spark, store, table, date(2024, 2, 1), date(2024, 3, 8))
    got = sorted(tuple(r) for r in spark.read.parquet(table).select(
        "event_date", "feed_users", "dau", "messages").collect())
    feed = read_feed(spark, store).where(F.col("time") < datetime(2024, 3, 11, tzinfo=timezone.utc))
    msgs = conform(spark.read.parquet(f"{store}/message_actions.parquet"), schemas.MESSAGE_ACTIONS)
    full = sorted(tuple(r) for r in daily_ops.daily_app_metrics(feed, msgs).select(
        "event_date", "feed_users", "dau", "messages").collect())
    assert got == full


def test_daily_slice_job_quarantines_rows_with_nulls(spark, store, tmp_path):
    bad = feed_frame(spark, [(7, None, "view", "2024-03-10 05:00:00", 1, 25, "iOS", "ads")])
    bad.write.mode("append").parquet(f"{store}/feed_actions.parquet")
    table, quarantine = str(tmp_path / "slices"), str(tmp_path / "quarantine")
    got = slices.publish_daily_slices(spark, store, table, quarantine, AS_OF)
    assert got.where(F.col("dimension") == "gender").agg(F.sum("views")).first()[0] == 4
    rows = spark.read.parquet(quarantine).collect()
    assert [(r.log, r.reason, r.event_date) for r in rows] == [("feed", "null_column", date(2024, 3, 10))]


def test_command_line_lists_and_runs_jobs(spark, store, capsys, tmp_path):
    from feedlens.__main__ import jobs, main
    assert {"daily_slice_report", "feed_daily_report", "anomaly_alerts"} <= set(jobs())
    assert main(["--list"]) == 0
    out = str(tmp_path / "result")
    try:
        assert main(["daily_feed_metrics", store, "--report-as-of", "2024-03-11 11:00", "--output", out]) == 0
    finally:
        spark.conf.unset("feedlens.reportAsOf")
    assert spark.read.parquet(out).count() == 4


def test_runs_for_two_days_keep_both_in_one_slice_table(spark, store, tmp_path):
    from feedlens.__main__ import main
    kept = str(tmp_path / "kept")
    try:
        for as_of in ("2024-03-11 11:00", "2024-03-12 11:00", "2024-03-12 11:00"):
            assert main(["daily_slice_report", store, "--report-as-of", as_of, "--tables", kept]) == 0
    finally:
        spark.conf.unset("feedlens.reportAsOf")
        spark.conf.unset("feedlens.tables")
    rows = tables.read_slices(spark, f"{kept}/slices").collect()
    assert {r.event_date for r in rows} == {date(2024, 3, 10), date(2024, 3, 11)}
    assert len({(r.event_date, r.dimension, r.dimension_value) for r in rows}) == len(rows)


def test_latest_feed_day_looks_back_as_far_as_needed(spark, store):
    from feedlens.plans.reports import latest_feed_day
    assert latest_feed_day(spark, store, date(2024, 3, 10)) == date(2024, 3, 10)
    assert latest_feed_day(spark, store, date(2024, 3, 8)) == date(2024, 3, 3)
    assert latest_feed_day(spark, store, date(2024, 5, 1)) == date(2024, 3, 11)
    assert latest_feed_day(spark, store, date(2024, 1, 1)) is None
