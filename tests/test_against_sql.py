"""Each batch job against its check SQL, run by DuckDB over the same Parquet tables."""

import pytest

from feedlens.plans import alert_review, alerts, audience, daily, first_seen, ingest, outbox, reports, scheduled, slices, streams
from oracle_support import data_dir, diff, duck

CASES = {
    "scan_feed_actions": (daily.run_scan_feed_actions, daily.SCAN_FEED_ACTIONS_SQL),
    "scan_message_actions": (daily.run_scan_message_actions, daily.SCAN_MESSAGE_ACTIONS_SQL),
    "daily_feed_metrics": (daily.run_daily_feed_metrics, daily.DAILY_FEED_METRICS_SQL),
    "daily_feed_metrics_by_os": (daily.run_daily_feed_metrics_by_os, daily.DAILY_FEED_METRICS_BY_OS_SQL),
    "daily_message_metrics": (daily.run_daily_message_metrics, daily.DAILY_MESSAGE_METRICS_SQL),
    "daily_message_metrics_by_source": (daily.run_daily_message_metrics_by_source,
                                        daily.DAILY_MESSAGE_METRICS_BY_SOURCE_SQL),
    "daily_active_users": (daily.run_daily_active_users, daily.DAILY_ACTIVE_USERS_SQL),
    "daily_active_users_by_gender": (daily.run_daily_active_users_by_gender, daily.DAILY_ACTIVE_USERS_BY_GENDER_SQL),
    "first_seen": (daily.run_first_seen, daily.FIRST_SEEN_SQL),
    "daily_new_users": (daily.run_daily_new_users, daily.DAILY_NEW_USERS_SQL),
    "daily_event_totals": (daily.run_daily_event_totals, daily.DAILY_EVENT_TOTALS_SQL),
    "daily_app_metrics": (daily.run_daily_app_metrics, daily.DAILY_APP_METRICS_SQL),
    "user_feed_activity": (slices.run_user_feed_activity, slices.USER_FEED_ACTIVITY_SQL),
    "contact_edges": (slices.run_contact_edges, slices.CONTACT_EDGES_SQL),
    "message_counts": (slices.run_message_counts, slices.MESSAGE_COUNTS_SQL),
    "contact_degrees": (slices.run_contact_degrees, slices.CONTACT_DEGREES_SQL),
    "user_message_activity": (slices.run_user_message_activity, slices.USER_MESSAGE_ACTIVITY_SQL),
    "merged_user_activity": (slices.run_merged_user_activity, slices.MERGED_USER_ACTIVITY_SQL),
    "multi_profile_users": (slices.run_multi_profile_users, slices.MULTI_PROFILE_USERS_SQL),
    "dropped_receiver_messages": (slices.run_dropped_receiver_messages, slices.DROPPED_RECEIVER_MESSAGES_SQL),
    "slices_by_source": (slices.run_slices_by_source, slices.SLICES_BY_SOURCE_SQL),
    "daily_slice_report": (slices.run_daily_slice_report, slices.DAILY_SLICE_REPORT_SQL),
    "slice_backfill": (slices.run_slice_backfill, slices.SLICE_BACKFILL_SQL),
    "slice_table_rerun": (slices.run_slice_table_rerun, slices.SLICE_TABLE_RERUN_SQL),
    "slice_table_load": (slices.run_slice_table_load, slices.SLICE_TABLE_LOAD_SQL),
    "slice_archive_repeats": (slices.run_slice_archive_repeats, slices.SLICE_ARCHIVE_REPEATS_SQL),
    "slice_archive_reconciliation": (slices.run_slice_archive_reconciliation, slices.SLICE_ARCHIVE_RECONCILIATION_SQL),
    "scheduled_week_tables": (scheduled.run_scheduled_week_tables, scheduled.SCHEDULED_WEEK_TABLES_SQL),
    "new_user_retention": (audience.run_new_user_retention, audience.NEW_USER_RETENTION_SQL),
    "weekly_audience_changes": (audience.run_weekly_audience_changes, audience.WEEKLY_AUDIENCE_CHANGES_SQL),
    "alert_breakdown": (alert_review.run_alert_breakdown, alert_review.ALERT_BREAKDOWN_SQL),
    "alert_sensitivity": (alert_review.run_alert_sensitivity, alert_review.ALERT_SENSITIVITY_SQL),
    "dau_changes": (reports.run_dau_changes, reports.DAU_CHANGES_SQL),
    "new_user_changes": (reports.run_new_user_changes, reports.NEW_USER_CHANGES_SQL),
    "feed_changes": (reports.run_feed_changes, reports.FEED_CHANGES_SQL),
    "message_changes": (reports.run_message_changes, reports.MESSAGE_CHANGES_SQL),
    "feed_daily_report": (reports.run_feed_daily_report, reports.FEED_DAILY_REPORT_SQL),
    "feed_report_text": (reports.run_feed_report_text, reports.FEED_REPORT_TEXT_SQL),
    "feed_weekly_trend": (reports.run_feed_weekly_trend, reports.FEED_WEEKLY_TREND_SQL),
    "app_report_text": (reports.run_app_report_text, reports.APP_REPORT_TEXT_SQL),
    "app_trend_series": (reports.run_app_trend_series, reports.APP_TREND_SERIES_SQL),
    "app_daily_report": (reports.run_app_daily_report, reports.APP_DAILY_REPORT_SQL),
    "ingest_feed_actions": (ingest.run_ingest_feed_actions, ingest.INGEST_FEED_ACTIONS_SQL),
    "ingest_message_actions": (ingest.run_ingest_message_actions, ingest.INGEST_MESSAGE_ACTIONS_SQL),
    "quarantine_summary": (ingest.run_quarantine_summary, ingest.QUARANTINE_SUMMARY_SQL),
    "log_time_extent": (alerts.run_log_time_extent, alerts.LOG_TIME_EXTENT_SQL),
    "first_seen_merge": (first_seen.run_first_seen_merge, first_seen.FIRST_SEEN_MERGE_SQL),
    "new_users_from_store": (first_seen.run_new_users_from_store, first_seen.NEW_USERS_FROM_STORE_SQL),
    "first_seen_incremental": (first_seen.run_first_seen_incremental, first_seen.FIRST_SEEN_INCREMENTAL_SQL),
    "feed_metrics_15m": (alerts.run_feed_metrics_15m, alerts.FEED_METRICS_15M_SQL),
    "message_metrics_15m": (alerts.run_message_metrics_15m, alerts.MESSAGE_METRICS_15M_SQL),
    "feed_metrics_hourly": (alerts.run_feed_metrics_hourly, alerts.FEED_METRICS_HOURLY_SQL),
    "metric_series_15m": (alerts.run_metric_series_15m, alerts.METRIC_SERIES_15M_SQL),
    "rolling_iqr_fences": (alerts.run_rolling_iqr_fences, alerts.ROLLING_IQR_FENCES_SQL),
    "bucket_deviation": (alerts.run_bucket_deviation, alerts.BUCKET_DEVIATION_SQL),
    "latest_bucket_values": (alerts.run_latest_bucket_values, alerts.LATEST_BUCKET_VALUES_SQL),
    "anomaly_bands": (alerts.run_anomaly_bands, alerts.ANOMALY_BANDS_SQL),
    "anomaly_backfill": (alerts.run_anomaly_backfill, alerts.ANOMALY_BACKFILL_SQL),
    "segment_anomaly_bands": (alerts.run_segment_anomaly_bands, alerts.SEGMENT_ANOMALY_BANDS_SQL),
    "anomaly_alerts": (alerts.run_anomaly_alerts, alerts.ANOMALY_ALERTS_SQL),
    "report_outbox": (outbox.run_report_outbox, outbox.REPORT_OUTBOX_SQL),
    "stream_feed_metrics_15m": (streams.run_stream_feed_metrics_15m, streams.STREAM_FEED_METRICS_15M_SQL),
    "stream_message_metrics_15m": (streams.run_stream_message_metrics_15m, streams.STREAM_MESSAGE_METRICS_15M_SQL),
    "stream_ingest_feed_actions": (streams.run_stream_ingest_feed_actions, streams.STREAM_INGEST_FEED_ACTIONS_SQL),
    "stream_ingest_message_actions": (streams.run_stream_ingest_message_actions,
                                      streams.STREAM_INGEST_MESSAGE_ACTIONS_SQL),
    "stream_anomaly_alerts": (streams.run_stream_anomaly_alerts, streams.STREAM_ANOMALY_ALERTS_SQL),
}


@pytest.fixture(scope="module")
def odd_tables(test_data):
    src = data_dir("odd")
    return src, duck(src)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_tables(spark, odd_tables, name):
    src, con = odd_tables
    job, sql = CASES[name]
    assert diff(job(spark, src), con, sql) is None


@pytest.mark.parametrize("name", ["daily_slice_report", "anomaly_bands", "app_report_text", "dau_changes", "new_user_retention",
                                  "weekly_audience_changes", "alert_breakdown", "alert_sensitivity"])
def test_job_matches_sql_on_smallest_store(spark, test_data, name):
    src = data_dir("sf0.001")
    job, sql = CASES[name]
    assert diff(job(spark, src), duck(src), sql) is None
