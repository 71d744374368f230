import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from stayrisk.runtime import materialize
from stayrisk.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"check the jobs on this folder of TEST_DATA_DIR, or on the '{EDGE_CASE_DATASET}' tables",
    )


def pytest_generate_tests(metafunc):
    """Parametrize `data_dir` with the datasets in `--tables`, or else the module's `TABLES`."""
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or metafunc.module.TABLES
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="module")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Havana",
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        # An inherited SPARK_LOCAL_DIRS would override spark.local.dir.
        monkeypatch.setenv("SPARK_LOCAL_DIRS", spark_conf["spark.local.dir"])
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp(EDGE_CASE_DATASET), make_edge_case_tables()
    )


@pytest.fixture(scope="module")
def data_dir(request):
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def started_jobs(request, spark, data_dir):
    """Submit the jobs for the module's selected tests and yield their futures, keyed by job.

    Jobs run concurrently because they spend most of their time waiting on small inputs.
    """
    jobs = dict.fromkeys(
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )

    def run_job(job):
        return materialize(job(spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job, started_jobs):
    """Wait for the test's `job` to finish on `data_dir` and return its output."""
    return started_jobs[job].result()
