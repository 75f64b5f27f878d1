import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickledger.session import build_session, scratch_space
from tests import odd_shop
from tests.samples import write_data_folder

# Tests run many small queries, so the JVM's optimizing compiler costs more than it saves.
JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_space(session):
        yield session


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Path to ten weeks of synthetic shop data, about 24,000 events."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 1
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small shop dataset covering boundary values and dirty data."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), odd_shop.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a shop dataset that is empty except for the brand list."""
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), {"listed_brands": odd_shop.LISTED_BRANDS}
    )
