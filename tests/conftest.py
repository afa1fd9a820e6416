"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory of sample datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.records import write_landing_folder, generate_dirty_records
from tillwatch.session import start_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Start a SparkSession in a time zone with daylight saving, to expose time zone bugs."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Small jobs finish before the optimizing JIT pays off, and need no checksum files.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config values until the end of the test."""
    originals = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            originals.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample landing folder, which contains 60,000 sales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Create a small landing folder with many ties, duplicates, blanks and malformed values."""
    return write_landing_folder(
        tmp_path_factory.mktemp("messy"), **generate_dirty_records(seed=7)
    )


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and messy landing folders."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a landing folder with empty tables."""
    return write_landing_folder(tmp_path_factory.mktemp("empty"))
