"""Shared fixtures: a Spark session, a per-test warehouse, and input data directories."""

from functools import partial
from uuid import uuid4

import pytest

from skyledger.session import build_session
from skyledger.sources.inputs import small_table
from skyledger.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory containing the smallest sample dataset with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_rows(), with_sample=True
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
