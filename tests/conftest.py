import os

import pytest

from billwright.session import MIN_SLICE_ROWS, TASK_ROW_LIMIT, build_session
from tests.awkward_data import write_awkward_tables
from tests.event_log import EventLog
from tests.support import Dataset, JobRun, settings

# Exercise the billion-row code paths with a few hundred rows, in a time zone far from UTC.
LARGE_SCALE_SETTINGS = {
    TASK_ROW_LIMIT: 60,
    MIN_SLICE_ROWS: 5,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--seed", default=0, type=int, help="the seed of the awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "billwright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=400m",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.shuffle.minNumPartitionsToHighlyCompress": "10",
            "spark.stage.maxConsecutiveAttempts": "200",
            **EventLog.settings(tmp_path_factory.mktemp("events")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop(request):
    """Return the realistic dataset selected by `--scale`."""
    return Dataset(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale"))
    )


@pytest.fixture(scope="session")
def awkward(request, tmp_path_factory):
    """Generate a small edge-case dataset with invalid records and hot keys."""
    seed = request.config.getoption("--seed")
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"), seed)


@pytest.fixture(params=["shop", "awkward"])
def data(request, spark):
    """Parametrize over both datasets, applying large-scale settings to the edge-case one."""
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_runs():
    return {}


@pytest.fixture
def run(spark, data, finished_runs, tmp_path_factory):
    """Run a job on `data` with its default parameters, caching the result across tests."""

    def run_once(job):
        if (job, data) not in finished_runs:
            finished_runs[job, data] = JobRun(
                spark, job, data, tmp_path_factory.mktemp("out")
            )
        return finished_runs[job, data]

    return run_once


@pytest.fixture
def small_tasks(spark):
    """Set per-task row limits well below the size of the test data."""
    with settings(spark, {TASK_ROW_LIMIT: 50, MIN_SLICE_ROWS: 10}):
        yield


@pytest.fixture
def events(spark):
    """Capture Spark events from this point on."""
    return EventLog(spark)


@pytest.fixture
def out(tmp_path):
    """Return an output directory path that does not exist yet."""
    return str(tmp_path / "out")
