from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwatch.session import BLOCK_ROWS_KEY, get_session
from tests import plant


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _session_with_block_size(spark: SparkSession, block_rows: int) -> SparkSession:
    """Create a session that splits even short series into blocks, in a time zone with a DST gap in the test data."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, block_rows)
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture(scope="session")
def tiny_blocks(spark: SparkSession) -> SparkSession:
    return _session_with_block_size(spark, 40)


@pytest.fixture(scope="session")
def small_blocks(spark: SparkSession) -> SparkSession:
    return _session_with_block_size(spark, 250)


@pytest.fixture(params=["spark", "tiny_blocks"])
def either_way(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with unsplit series and once with series split into blocks."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return plant.write(tmp_path_factory.mktemp("odd"), **plant.build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return plant.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shuffle_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that sums the sizes of the shuffle files created by the test and still on disk."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    return lambda: sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )
