"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from salesloom import Warehouse, build_session
from salesloom.sources.table import Table
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_DATA_CONF, override_spark_conf


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", config)


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with override_spark_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test against both the small-data and large-data code paths."""
    with override_spark_conf(
        spark, LARGE_DATA_CONF if request.param == "large" else {}
    ):
        yield


@pytest.fixture
def crash_after_writing(monkeypatch) -> Callable:
    """Return a helper that runs a stream and fails it after it appends rows with a given column."""
    original_append = Table.append

    def run_until_crash(
        column: str,
        start_query: Callable,
        expected_error: type = StreamingQueryException,
    ) -> None:
        def append_and_crash(table, df, batch_id):
            result = original_append(table, df, batch_id)
            if column in df.columns:
                raise ConnectionError("made-up crash")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            expected_error, match="crash"
        ):
            patch.setattr(Table, "append", append_and_crash)
            start_query().awaitTermination()

    return run_until_crash
