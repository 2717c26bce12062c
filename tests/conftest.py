"""Shared fixtures for the Spark session and test extracts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from musterbook.session import build_session
from musterbook.sources import TODAY_VARIABLE
from tests.extracts import EXTRACT_DATE, generate_messy_tables, write_extract

pytest.register_assert_rewrite("tests.support")

# The tests run many short queries, so the optimizing JIT compiler isn't worth its overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_VARIABLE, EXTRACT_DATE)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_extract(data_folder: str) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def messy_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})
