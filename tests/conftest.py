import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from kerbflow.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.golden import build_golden_tables

settings.register_profile(
    "spark", deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # This time zone has a DST gap from 02:00 to 03:00 on 2024-03-10, which the test data covers.
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny queries, so prefer fast JIT compilation to peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def golden_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("golden"), **build_golden_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
