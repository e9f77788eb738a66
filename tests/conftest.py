"""Shared fixtures for the Spark session and input tables."""

import os
import threading

import pytest

from rainlane.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, configured

FAILURE_INTERVAL_SECONDS = 0.5


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test tables are too small to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Realistic tables, large enough to train meaningful models."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Small tables of edge-case values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    """Empty input tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans by disabling broadcast joins and partition coalescing."""
    with configured(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def run_with_losses(spark):
    """Return a job runner that simulates executor loss by repeatedly unregistering all shuffle output.

    The interval between failures grows so that the job can still finish on a slow machine.
    """
    spark_env = spark.sparkContext._jsc.sc().env()

    def run(job, tables_dir):
        finished = threading.Event()

        def drop_shuffle_output():
            interval = FAILURE_INTERVAL_SECONDS
            while not finished.wait(interval):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                interval *= 1.1

        fault_injector = threading.Thread(target=drop_shuffle_output)
        fault_injector.start()
        try:
            return job(spark, tables_dir).toArrow()
        finally:
            finished.set()
            fault_injector.join()

    return run
