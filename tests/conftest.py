"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pressgauge.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The tests run many short stages, which benefit from fast JIT compilation and a small, reused heap.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(medium_dir, tmp_path_factory) -> Path:
    """Write the medium dataset plus edge-case rows that cover every boundary condition in the jobs."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"),
        medium_dir,
        keep=True,
        **made_up.make_edge_case_tables()
    )


@pytest.fixture
def make_tables(small_dir, tmp_path_factory):
    """Return a factory that writes a data directory with the given rows. Other tables, except models, are empty."""
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path_factory.mktemp("tables"), small_dir, keep=False, **rows_by_table
    )
