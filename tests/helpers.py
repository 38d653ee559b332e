"""Helpers for building small test inputs and comparing results with expected rows."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.operators.propagation import PinnedGraph
from linkloom.sinks.tables import VersionedTable
from linkloom.sources.tables import SCHEMAS


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = "src long, dst long"
) -> DataFrame:
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same rows in any order, comparing floats with a relative ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = (
            (
                math.isclose(a, b, rel_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(
            matches
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(expected_rows)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    result: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    tolerance: float = 1e-9,
) -> int:
    """Assert that a result matches the columns, types and rows of a SQL query, and return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    assert (
        result.dtypes
        == result.sparkSession.createDataFrame(expected.schema.empty_table()).dtypes
    )
    assert_rows(result, expected, tolerance)
    return expected.num_rows


def random_graph(
    seed: int, vertices: int = 40, arcs: int = 90
) -> list[tuple[int, int]]:
    """Generate arcs with duplicates, self-loops, dangling vertices, ids over 32 bits, and in- and out-degree hubs."""
    rng = random.Random(seed)
    ids = [rng.randrange(-(2**40), 2**40) for _ in range(vertices)]
    random_arcs = [
        (rng.choice(ids[: -vertices // 5]), rng.choice(ids)) for _ in range(arcs)
    ]
    hub_arcs = [(ids[0], dst) for dst in ids[::3]] + [
        (src, ids[1]) for src in ids[: vertices // 2]
    ]
    return random_arcs + hub_arcs + random_arcs[:7] + [(ids[2], ids[2])]


@contextmanager
def stop_before_publishing(table_name: str) -> Iterator[None]:
    """Inject a failure after a table is written but before it is published, and expect the block to raise."""
    original_publish = VersionedTable.publish

    def publish_or_fail(table: VersionedTable, *args, **kwargs) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError("planned stop")
        original_publish(table, *args, **kwargs)

    with patch.object(VersionedTable, "publish", publish_or_fail), pytest.raises(
        Exception, match="planned stop"
    ):
        yield


@contextmanager
def recorded_jobs() -> Iterator[list[PinnedGraph]]:
    """Record the graph of each ``PinnedGraph.run`` call made inside the block."""
    original_run, graphs = PinnedGraph.run, []

    def record_and_run(graph: PinnedGraph, *args, **kwargs):
        graphs.append(graph)
        return original_run(graph, *args, **kwargs)

    with patch.object(PinnedGraph, "run", record_and_run):
        yield graphs
