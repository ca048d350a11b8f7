from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedlens.functions import (bucket_start, event_date, format_count, format_decimal, format_percent,
                                hm_label, round_half_even, safe_ratio)


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (1.015,), (1.225,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.57, 1.01, 1.23]


def test_formats(spark):
    row = one(spark, format_count(F.lit(1234567)), format_percent(F.lit(0.03125), signed=True),
              format_percent(F.lit(None).cast("double"), signed=True), format_decimal(F.lit(12.3)),
              format_percent(F.lit(0.03125)), format_count(F.lit(None).cast("long")))
    assert tuple(row) == ("1,234,567", "+3.12%", "n/a", "12.30", "3.12%", "n/a")


def test_safe_ratio_is_null_on_zero(spark):
    row = one(spark, safe_ratio(F.lit(1), F.lit(0)), safe_ratio(F.lit(3), F.lit(4)),
              safe_ratio(F.lit(None).cast("long"), F.lit(2)))
    assert tuple(row) == (None, 0.75, None)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_dates_and_buckets_are_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = datetime(2024, 3, 10, 23, 59, 59, tzinfo=timezone.utc)
        edge = datetime(2024, 3, 10, 0, 15, 0, tzinfo=timezone.utc)
        row = one(spark, event_date(F.lit(ts)).cast("string"), hm_label(bucket_start(F.lit(ts))),
                  hm_label(bucket_start(F.lit(edge))), hm_label(bucket_start(F.lit(edge), 60)),
                  (F.unix_micros(bucket_start(F.lit(edge))) == F.unix_micros(F.lit(edge))))
        assert tuple(row) == ("2024-03-10", "23:45", "00:15", "00:00", True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_run_settings_anchor_on_utc_days():
    from datetime import timedelta

    from feedlens.settings import RunSettings, bucket_floor, utc
    tokyo = timezone(timedelta(hours=9))
    run = RunSettings().with_overrides(report_as_of=datetime(2026, 11, 7, 8, 0, tzinfo=tokyo))
    assert str(run.report_day) == "2026-11-05"
    assert bucket_floor(utc("2026-11-07 10:40")) == utc("2026-11-07 10:30")
    assert bucket_floor(utc("2026-11-07 10:45")) == utc("2026-11-07 10:45")
