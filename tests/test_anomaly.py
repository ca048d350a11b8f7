from datetime import datetime, timedelta, timezone

import pytest

from feedlens.operators import anomaly

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
SERIES = [10, 12, 11, 15, 13, 20, 14, 27]


def series(spark, values):
    rows = [("m", START + timedelta(minutes=15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, bucket timestamp, value double")


def bands(spark, values, causal=False):
    return [r for r in anomaly.anomaly_bands(series(spark, values), causal=causal).orderBy("bucket").collect()]


def test_quartiles_and_raw_fences(spark):
    rows = anomaly.iqr_fences(anomaly.rolling_quartiles(series(spark, SERIES))).orderBy("bucket").collect()
    assert [r.q25 for r in rows] == [None] * 5 + [11.0, 12.0, 13.0]
    assert [r.q75 for r in rows] == [None] * 5 + [13.0, 15.0, 15.0]
    assert [(r.raw_lower, r.raw_upper) for r in rows[5:]] == [(1.0, 23.0), (-3.0, 30.0), (3.0, 25.0)]


def test_centred_and_causal_bands(spark):
    centred = bands(spark, SERIES)
    assert [(r.lower, r.upper) for r in centred] == [(None, None)] * 3 + [
        (1.0, 23.0), (-1.0, 26.5), (0.333333, 26.0), (0.333333, 26.0), (0.333333, 26.0)]
    causal = bands(spark, SERIES, causal=True)
    assert [(r.lower, r.upper) for r in causal] == [(None, None)] * 5 + [
        (1.0, 23.0), (-1.0, 26.5), (0.333333, 26.0)]


def test_causal_and_centred_agree_on_the_last_row_when_frames_end_there(spark):
    assert bands(spark, SERIES)[-1].upper == bands(spark, SERIES, causal=True)[-1].upper


@pytest.mark.parametrize("last, flagged", [(27, True), (26, False), (0, True), (None, False)])
def test_verdict_on_the_last_row(spark, last, flagged):
    assert bands(spark, SERIES[:-1] + [last])[-1].is_anomaly is flagged


def test_deviation_from_previous_bucket(spark):
    assert bands(spark, SERIES)[-1].deviation == pytest.approx(13 / 14)
    zero = bands(spark, [0, 0, 0, 0, 0, 1])[-1]
    assert zero.is_anomaly and zero.deviation is None


def test_no_band_before_five_rows_and_zero_iqr_alerts(spark):
    assert not any(r.is_anomaly for r in bands(spark, SERIES[:5]))
    assert bands(spark, [7, 7, 7, 7, 7, 8])[-1].is_anomaly


def test_empty_series_gives_empty_bands(spark):
    assert bands(spark, []) == []


def test_latest_rows_and_previous_values(spark):
    got = anomaly.latest_bucket_values(series(spark, [1, 2, 3])).collect()
    assert [(r.value, r.previous_value) for r in got] == [(3.0, 2.0)]
