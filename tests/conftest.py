"""Fixtures shared by all tests."""

import json
import os
import time
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.session import build_session
from tallyhouse.warehouse.manifest import ManifestFolder
from tallyhouse.warehouse.store import Warehouse
from tests.awkward import write_edge_case_export
from tests.builders import FakeLandingFolder, FakeTopic
from tests.compare import CLUSTER_PLAN_SETTINGS

# Collected timestamps are converted to the Python process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_export(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample exports")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_export():
    return _sample_export("sf0.01")


@pytest.fixture(scope="session")
def large_export():
    return _sample_export("sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def cluster_plans(settings):
    settings(CLUSTER_PLAN_SETTINGS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def files(spark, tmp_path):
    return FakeLandingFolder(spark, tmp_path / "landing area")


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that crashes a job just before, or just ``after``, its commit."""
    original_publish = ManifestFolder.publish

    @contextmanager
    def crash_on_commit(job, after=False):
        def failing_publish(folder, manifest):
            if not manifest.was_made_by(job):
                return original_publish(folder, manifest)
            if after:
                original_publish(folder, manifest)
            raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(ManifestFolder, "publish", failing_publish)
            yield

    return crash_on_commit


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Return a function that runs an action and reads its task metrics from an event log."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def collect_metrics(action):
        log_dir = tmp_path_factory.mktemp("events")
        conf = spark_context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_metrics


@pytest.fixture
def rows_read(task_metrics):
    """Return a function that runs an action and counts the rows its scans read."""

    def count_rows_read(action):
        return sum(
            task["Input Metrics"]["Records Read"] for task in task_metrics(action)
        )

    return count_rows_read


@pytest.fixture
def forgetful_cluster(spark, monkeypatch):
    """Simulate executor loss by evicting all cached blocks before each Parquet write."""
    original_write = DataFrameWriter.parquet

    def unpersist_and_write(writer, *args, **kwargs):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", unpersist_and_write)
