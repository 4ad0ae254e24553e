"""Fixtures shared by all tests."""

import os

import pytest

from martlet.session import build_session
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving, to expose any time zone dependence."""
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("martlet-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_source():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_source():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def unnumbered_source(tmp_path_factory):
    """Write messy source tables in which every third order row has a null id."""
    tables = generate_messy_tables(seed=3)
    tables["orders"] = [
        row if index % 3 else (None, *row[1:])
        for index, row in enumerate(tables["orders"])
    ]
    return write_tables(tmp_path_factory.mktemp("unnumbered"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
