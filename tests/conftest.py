"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duecall import build_session
from duecall.session import BROADCAST_BYTES_SETTING
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with task retries and a non-UTC zone to expose time zone bugs."""
    session = build_session(
        "local[4,2]",
        {
            # Test queries are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark runtime settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tight_broadcasts(configure: Callable[[dict], None]) -> None:
    """Disable AQE and auto-broadcast joins, and set a broadcast limit too small for 100 keys."""
    configure(
        {
            BROADCAST_BYTES_SETTING: 1500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_source() -> str:
    """Return the path to the smallest sample dataset."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    """Return the path to a sample dataset large enough to evaluate models and estimates."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    """Generate small edge-case tables with nulls, duplicates, ties and hot keys."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_source(odd: dict, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables to a source directory and return its path."""
    return write_source(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Return a source directory factory that takes rows by table name; other tables are empty."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def out(tmp_path: Path) -> Path:
    """An output folder that does not exist yet."""
    return tmp_path / "output folder"
