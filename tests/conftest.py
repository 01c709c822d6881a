"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from candleworks.session import build_session
from tests.made_up_market import to_arrow_table, write_landing_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session far from UTC, to catch results that depend on the time zone."""
    session = build_session(4, {"spark.sql.session.timeZone": "Pacific/Chatham"})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(to_arrow_table(schema, rows))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium-sized sample dataset (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case dataset with ties, duplicates, malformed records and unusual names."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_landing_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)
