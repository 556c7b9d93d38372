import os
from pathlib import Path

import pytest

from roompulse.operators.spans import SPAN_ROWS_SETTING
from roompulse.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in an unusual time zone, which must not affect results.

    The span row threshold is low so that even hours with few rows trigger skew handling.
    """
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
        SPAN_ROWS_SETTING: "150",
    }
    session = build_session("local[4]", settings)
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest shared sample dataset."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset large enough to measure a trained model's accuracy."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)
