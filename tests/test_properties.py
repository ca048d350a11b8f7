"""Property checks against brute-force Python versions, on small random inputs."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.operators import anomaly, compare

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_bands(values, a=5.0, n=5, causal=False):
    raw = []
    for i in range(len(values)):
        prev = values[max(0, i - n):i]
        if i >= n and all(v is not None for v in prev):
            q25, q75 = np.percentile(prev, [25, 75])
            raw.append((q25 - a * (q75 - q25), q75 + a * (q75 - q25)))
        else:
            raw.append((None, None))
    out = []
    for i, v in enumerate(values):
        lo, hi = (i - n + 1, i) if causal else (i - n // 2, i + (n - 1) // 2)
        frame = [raw[j] for j in range(max(0, lo), min(len(values) - 1, hi) + 1) if raw[j][0] is not None]
        if frame:
            lower = round(sum(f[0] for f in frame) / len(frame), 6)
            upper = round(sum(f[1] for f in frame) / len(frame), 6)
        else:
            lower = upper = None
        flag = v is not None and lower is not None and (v < lower or v > upper)
        out.append((lower, upper, flag))
    return out


values_strategy = st.lists(st.one_of(st.none(), st.integers(0, 40).map(float)), min_size=0, max_size=30)


@FAST
@given(values=values_strategy, causal=st.booleans())
def test_bands_match_brute_force(spark, values, causal):
    rows = [("m", START + timedelta(minutes=15 * i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "metric string, bucket timestamp, value double")
    got = [(r.lower, r.upper, r.is_anomaly)
           for r in anomaly.anomaly_bands(df, causal=causal).orderBy("bucket").collect()]
    want = brute_bands(values, causal=causal)
    assert len(got) == len(want)
    for (gl, gu, gf), (wl, wu, wf) in zip(got, want):
        assert (gl is None) == (wl is None) and (gu is None) == (wu is None)
        if gl is not None:
            assert abs(gl - wl) < 1e-6 and abs(gu - wu) < 1e-6
            if min(abs(v - b) for v in [x for x in values if x is not None] for b in (wl, wu)) > 1e-6:
                assert gf == wf


@FAST
@given(series=st.dictionaries(st.integers(0, 60), st.integers(0, 9), min_size=1, max_size=40))
def test_changes_match_brute_force(spark, series):
    day0 = date(2024, 1, 1)
    rows = [(day0 + timedelta(days=k), v) for k, v in series.items()]
    df = spark.createDataFrame(rows, "event_date date, x bigint")
    got = {r.event_date: (r.x_change_1d, r.x_change_7d, r.x_change_30d)
           for r in compare.period_over_period(df, ["x"]).collect()}
    for k, v in series.items():
        want = []
        for off in (1, 7, 30):
            p = series.get(k - off)
            want.append(None if not p else (v - p) / p)
        assert got[day0 + timedelta(days=k)] == tuple(want)
