from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import TIME_ZONE
from tidemark.session import SHARED_FOLDER_SETTING, session_builder
from tidemark.sources.database import Database, embedded_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession whose JVM and SQL time zone observes DST, to expose time-zone-dependent behaviour."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Duser.timezone={TIME_ZONE}")
        .config("spark.sql.session.timeZone", TIME_ZONE)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture
def database(spark: SparkSession) -> Iterator[Database]:
    with embedded_database(spark) as db:
        yield db
