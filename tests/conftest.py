"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables for each scale factor."""

from __future__ import annotations

import os
from collections.abc import Iterator
from types import FunctionType
from unittest.mock import patch

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from linkloom.operators.skew import HOT_KEY_ROWS
from linkloom.runtime.session import local_session, sql_settings
from tests.helpers import connect


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="subfolder of TEST_DATA_DIR for the tests on sample tables",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores="*", memory="4g")
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def self_contained_tasks() -> Iterator[None]:
    """Fail if a pickled task would need to import the package on executors, which local runs would otherwise mask."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_with_import_check(pickler: cloudpickle.Pickler, obj: object):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and isinstance(obj, type | FunctionType):
            assert not str(obj.__module__).startswith(
                "linkloom"
            ), f"a task would have to import {obj}"
        return reduced

    with patch.object(
        cloudpickle.Pickler, "reducer_override", reduce_with_import_check
    ):
        yield


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    return connect(data_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small data: split hot keys, disable partition coalescing and auto-broadcast."""
    settings = {
        HOT_KEY_ROWS: 6,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    with sql_settings(spark, settings):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
