"""Streams over small multi-file logs: stream equals batch, restarts and replays add nothing."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import intraday
from feedlens.plans import ingest as batch_ingest
from feedlens.settings import RunSettings
from feedlens.sources import tables
from feedlens.streaming import alerts, ingest, metrics
from feedlens.streaming.sources import log_stream

T0 = datetime(2024, 3, 10, tzinfo=timezone.utc)
RUN = RunSettings().with_overrides(log_start="2024-03-01", ingest_end="2024-03-31")
ARROW_FEED = pa.schema([("user_id", pa.int64()), ("post_id", pa.int64()), ("action", pa.string()),
                        ("time", pa.timestamp("us", tz="UTC")), ("gender", pa.int32()), ("age", pa.int32()),
                        ("os", pa.string()), ("source", pa.string())])


def row(user, minutes, action="view", os_name="iOS"):
    return (user, 7, action, T0 + timedelta(minutes=minutes), 1, 30, os_name, "ads")


def write_files(folder, chunks, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks, start=first):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist([dict(zip(ARROW_FEED.names, r)) for r in rows], ARROW_FEED), path)
        stamp = 1_700_000_000 + 10 * i
        os.utime(path, (stamp, stamp))


# Made-up feed rows: three arrivals, the second holding a row 30 minutes late.
CHUNKS = [
    [row(1, 0), row(2, 5, "like"), row(1, 20), row(3, 40), row(3, 59, "share")],
    [row(1, 61), row(4, 70), row(2, 31, "like"), row(5, 119), (None, 7, "view", T0, 1, 30, "iOS", "ads")],
    [row(6, 300), row(1, 301, "like")],
]


def expected(spark, chunks):
    rows = [r for c in chunks for r in c if r[0] is not None]
    batch = intraday.feed_metrics_15m(spark.createDataFrame(rows, schemas.FEED_ACTIONS))
    cutoff = max(r[3] for r in rows) - timedelta(hours=2)
    return sorted(batch.where(F.col("bucket") + F.expr("INTERVAL 15 MINUTES") <= F.lit(cutoff)).collect())


def run_metrics(spark, folder, root):
    q = metrics.stream_metrics_15m(spark, folder, "feed", f"{root}/buckets", f"{root}/checkpoint", RUN)
    q.awaitTermination()
    return sorted(metrics.read_batches(spark, f"{root}/buckets", metrics.FEED_SCHEMA).collect())


def test_stream_equals_batch_on_closed_buckets(spark, tmp_path):
    folder = str(tmp_path / "feed")
    write_files(folder, CHUNKS)
    got = run_metrics(spark, folder, str(tmp_path / "out"))
    assert got == expected(spark, CHUNKS)
    assert [r.hm for r in got][:3] == ["00:00", "00:15", "00:30"]
    assert {r.hm: r.likes for r in got}["00:30"] == 1


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, tmp_path):
    folder, root = str(tmp_path / "feed"), str(tmp_path / "out")
    write_files(folder, CHUNKS[:2])
    run_metrics(spark, folder, root)
    write_files(folder, CHUNKS[2:], first=2)
    resumed = run_metrics(spark, folder, root)
    assert resumed == expected(spark, CHUNKS)
    assert run_metrics(spark, folder, root) == resumed


def test_stream_ingest_keeps_every_row_once(spark, tmp_path):
    folder, root = str(tmp_path / "feed"), str(tmp_path / "ingest")
    write_files(folder, CHUNKS)
    q = ingest.start_ingest_stream(spark, folder, "feed", f"{root}/rows", f"{root}/ck", RUN)
    q.awaitTermination()
    rows = ingest.read_stream_ingest(spark, f"{root}/rows", "feed").collect()
    assert len(rows) == sum(len(c) for c in CHUNKS)
    assert [r.reason for r in rows].count("null_column") == 1
    assert ingest.read_stream_ingest(spark, f"{root}/rows", "feed", "quarantine").count() == 1


def test_stream_schema_is_checked(spark, tmp_path):
    folder = str(tmp_path / "feed")
    write_files(folder, CHUNKS[:1])
    assert log_stream(spark, folder, "feed").schema == schemas.FEED_ACTIONS


SERIES = [10, 12, 11, 15, 13, 20, 14, 27]


def test_stream_alerts_judge_each_bucket_once(spark, tmp_path):
    folder, root = str(tmp_path / "feed"), str(tmp_path / "alerts")
    # One file per bucket and a short lateness, so each micro-batch closes one bucket and the
    # bands of later buckets need the history kept from earlier batches.
    run = RUN.with_overrides(lateness="1 minute")
    buckets = [[row(1000 * i + j, 15 * i + 1) for j in range(v)] for i, v in enumerate(SERIES)]
    write_files(folder, buckets + [[row(1, 15 * 8 + 5)]])
    registry = spark.createDataFrame([("feed_views", "Feed: views", "feed"), ("feed_likes", "Feed: likes", "feed")],
                                     schemas.METRIC_REGISTRY)
    outbox = f"{root}/outbox"
    for _ in range(2):
        alerts.start_alert_stream(spark, folder, "feed", registry, root, outbox, run,
                                  max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(f"{root}/history/log=feed").select("batch_id").distinct().count() >= 8
    got = [(r.metric, r.bucket, r.value, r.upper) for r in alerts.read_alerts(spark, root).collect()]
    assert got == [("feed_views", T0.replace(tzinfo=None) + timedelta(minutes=105), 27.0, 26.0)]
    assert [r.metric for r in tables.read_outbox(spark, outbox).collect()] == ["feed_views"]


def test_replayed_alert_batch_adds_nothing(spark, tmp_path):
    root = str(tmp_path / "alerts")
    registry = spark.createDataFrame([("feed_views", "Feed: views", "feed")], schemas.METRIC_REGISTRY)
    handler = alerts.alert_handler(spark, "feed", registry, f"{root}/history", f"{root}/alerts", f"{root}/outbox")
    users = spark.createDataFrame(
        [(T0 + timedelta(minutes=15 * i), 1000 * i + j, 1, 0) for i, v in enumerate(SERIES) for j in range(v)],
        "bucket timestamp, user_id bigint, views bigint, likes bigint")
    handler(users, 0)
    handler(users, 0)
    assert alerts.read_alerts(spark, root).count() == 1
    assert spark.read.parquet(f"{root}/history/log=feed").count() == len(SERIES)


def test_stream_ingest_restart_loses_and_repeats_nothing(spark, tmp_path):
    folder, root = str(tmp_path / "feed"), str(tmp_path / "ingest")
    write_files(folder, CHUNKS[:1])
    ingest.start_ingest_stream(spark, folder, "feed", f"{root}/rows", f"{root}/ck", RUN).awaitTermination()
    write_files(folder, CHUNKS[1:], first=1)
    ingest.start_ingest_stream(spark, folder, "feed", f"{root}/rows", f"{root}/ck", RUN).awaitTermination()
    rows = [tuple(r) for r in ingest.read_stream_ingest(spark, f"{root}/rows", "feed").collect()]
    assert len(rows) == sum(len(c) for c in CHUNKS) == len(set(rows))


def test_stream_alerts_resume_after_a_stop(spark, tmp_path):
    run = RUN.with_overrides(lateness="1 minute")
    registry = spark.createDataFrame([("feed_views", "Feed: views", "feed")], schemas.METRIC_REGISTRY)
    buckets = [[row(1000 * i + j, 15 * i + 1) for j in range(v)] for i, v in enumerate(SERIES)]
    files = buckets + [[row(1, 15 * 8 + 5)]]
    results = []
    for split in (len(files), 5):
        folder, root = str(tmp_path / f"feed{split}"), str(tmp_path / f"alerts{split}")
        write_files(folder, files[:split])
        alerts.start_alert_stream(spark, folder, "feed", registry, root, f"{root}/outbox", run).awaitTermination()
        if split < len(files):
            write_files(folder, files[split:], first=split)
            alerts.start_alert_stream(spark, folder, "feed", registry, root, f"{root}/outbox", run).awaitTermination()
        results.append(sorted(tuple(r) for r in alerts.read_alerts(spark, root).collect()))
    assert results[0] == results[1] and len(results[0]) == 1


def test_live_stream_accepts_rows_later_than_its_start(spark):
    from feedlens.streaming.sources import accepted_rows
    run = RunSettings()
    start = F.lit(run.report_as_of)
    rows = spark.range(3).select("id", (start + F.expr("make_interval(0, 0, 0, 0, 0, 0, 0.001)")).alias("time")) \
        .where("id = 0").unionByName(spark.range(1).select("id", (F.current_timestamp() + F.expr("INTERVAL 1 DAY")).alias("time")))
    assert accepted_rows(rows, run).count() == 1


def test_ingest_sorts_no_rows(spark, tmp_path, task_memory):
    folder, root = str(tmp_path / "feed"), str(tmp_path / "ingest")
    write_files(folder, CHUNKS)
    feed = spark.read.schema(schemas.FEED_ACTIONS).parquet(folder)
    assert task_memory(lambda: batch_ingest.ingest(feed, f"{root}/batch", RUN)) == 0
    assert task_memory(lambda: ingest.start_ingest_stream(spark, folder, "feed", f"{root}/rows", f"{root}/ck", RUN).awaitTermination()) == 0
    assert batch_ingest.read_ingested(spark, f"{root}/batch", "feed").count() == sum(len(c) for c in CHUNKS)


def start_memory_case(spark, case, feed, messages, root):
    registry = spark.createDataFrame([("feed_views", "Feed: views", "feed")], schemas.METRIC_REGISTRY)
    if case == "alerts":
        return alerts.start_alert_stream(spark, feed, "feed", registry, root, f"{root}/outbox", RUN)
    path, log = (feed, "feed") if case == "feed" else (messages, "mssg")
    return metrics.stream_metrics_15m(spark, path, log, f"{root}/buckets", f"{root}/checkpoint", RUN)


@pytest.mark.parametrize("case", ["alerts", "feed", "messages"])
def test_memory_of_a_stream_task_does_not_grow_with_partitions(spark, tmp_path, task_memory, case):
    feed, messages, peaks = str(tmp_path / "feed"), str(tmp_path / "messages"), []
    write_files(feed, CHUNKS)
    write_files(messages, CHUNKS)
    for path in (tmp_path / "messages").iterdir():
        rows = pq.read_table(path)
        pq.write_table(rows.rename_columns(["reciever_id" if c == "post_id" else c for c in rows.column_names]), path)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (2, 16):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            peaks.append(task_memory(lambda: start_memory_case(
                spark, case, feed, messages, str(tmp_path / f"out{partitions}")).awaitTermination()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert 0 < peaks[1] <= 1.5 * peaks[0]
