import glob
import json
import os
import tempfile
import time
import uuid

import pytest

from feedlens.session import build_session

# The run whose results the tests state, and the span of the logs.
os.environ |= {"FEEDLENS_REPORT_AS_OF": "2026-11-07 11:00", "FEEDLENS_ALERT_AS_OF": "2026-11-07 10:40",
               "FEEDLENS_LOG_START": "2026-08-24", "FEEDLENS_INGEST_END": "2026-11-07 10:40"}


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="feedlens-tests-")
    session = build_session("local[4]", app="feedlens-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints, "spark.eventLog.enabled": "true",
                                   "spark.eventLog.dir": f"file://{tempfile.mkdtemp(prefix='feedlens-events-')}",
                                   "spark.eventLog.compress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def task_memory(spark):
    """A function that calls ``run`` and returns the most memory, in MB, that any one task took for sorts and aggregations."""
    def lines():
        folder = spark.sparkContext.getConf().get("spark.eventLog.dir").removeprefix("file://")
        for path in sorted(glob.glob(f"{folder}/**/events_*", recursive=True)):
            with open(path) as log:
                yield from (line for line in log if line.endswith("\n"))

    def mark():
        """Run a named job and wait until the event log, which is written in order, has its end."""
        name = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(name, name)
        spark.sparkContext.parallelize([1], 1).count()
        spark.sparkContext.setJobGroup("", "")
        until = time.time() + 30
        while not any(name in line for line in lines()):
            assert time.time() < until, "the event log lacks a job"
            time.sleep(0.1)
        return name

    def measure(run):
        first = mark()
        run()
        last, inside, peak = mark(), False, 0
        for line in lines():
            if last in line:
                break
            inside |= first in line
            if inside and '"SparkListenerTaskEnd"' in line:
                peak = max(peak, json.loads(line)["Task Metrics"]["Peak Execution Memory"])
        return peak / 1e6

    return measure


@pytest.fixture(scope="session")
def test_data():
    return os.environ["TEST_DATA_DIR"]
