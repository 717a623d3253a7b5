"""Shared fixtures: a local Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from farehouse import jobs
from farehouse.session import build_session
from tests.made_up import make_edge_case_tables, write_tables

# The tests run thousands of tiny jobs, whose runtime is dominated by JIT compilation and small-file I/O.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST transitions to expose results that depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
        **FAST_STARTUP_CONF,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def city_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that runs a named job on only the given ``ready_trips`` rows and other tables."""

    def run(job_name: str, *ready_trips: dict, **tables: list[dict]):
        return getattr(jobs, job_name)(
            spark, write_tables(tmp_path / job_name, ready_trips=ready_trips, **tables)
        )

    return run


@pytest.fixture(params=["city", "awkward", "empty"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
