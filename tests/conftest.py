import os
from pathlib import Path

import pytest

from bronzeyard import BronzeArea
from bronzeyard.session import build_session
from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Use all cores and allow two attempts per task.
        "*,2",
        {
            "spark.driver.memory": "4g",
            # Test runs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Each stream clones the session and would otherwise recompile its generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest input tables plus edge-case rows and hot keys."""
    return odd_tables.write(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture
def area(spark, tmp_path) -> BronzeArea:
    return BronzeArea(spark, str(tmp_path / "area"))


@pytest.fixture
def as_if_large():
    with support.small_counts_as_large():
        yield
