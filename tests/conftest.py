from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from orderloom.operators.skew import HOT_GROUP_ROWS
from orderloom.plans.catalog import discover_jobs
from orderloom.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with a low skew threshold, auto-broadcast disabled and a DST time zone."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS, 4)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def running_jobs(request, spark, strained, tables, awkward_tables):
    """Run jobs for the module's selected tests concurrently, as one job leaves most cores idle."""
    session = strained if tables == awkward_tables else spark
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = dict.fromkeys(
        t.callspec.params["job"] for t in tests if "result" in t.fixturenames
    )

    def run_job(name: str):
        df = discover_jobs()[name](session, tables)
        return spark.createDataFrame(df.toArrow(), df.schema)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_jobs, job):
    """Return ``job`` output for the sample tables, or the edge-case tables under ``strained``."""
    return running_jobs[job].result()


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def drop(tmp_path) -> Path:
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    return drop_dir
