"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage in a way that survives executor loss, and gives the planner accurate
sizes for choosing join strategies. Each application creates its own subdirectory under
``spark.checkpoint.dir``, which is deleted when the application exits.
"""

from __future__ import annotations

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.runtime import files

# Dictionary encoding nearly doubles write time for high-cardinality vertex keys, and _SUCCESS markers are never read.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_app_scratch_dirs: dict[str, str] = {}
_pending_cleanup: ContextVar[list[Snapshot]] = ContextVar(
    "scratch tables of the innermost cleaned_up block"
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # In local mode all tasks share this machine's temp directory. The session config is left unchanged.
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        scratch_dir = files.qualify_path(
            spark, f"{checkpoint_dir}/linkloom-{uuid.uuid4().hex}"
        )
        fs, path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _app_scratch_dirs[checkpoint_dir] = scratch_dir
    return f"{_app_scratch_dirs[checkpoint_dir]}/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Snapshot:
    """A scratch table with the row count and metrics collected during its write."""

    df: DataFrame
    rows: int
    metrics: dict[str, Any]
    _path: str

    def renamed(self, *columns: str) -> Snapshot:
        """Return a snapshot backed by the same files, with renamed columns."""
        return replace(self, df=self.df.toDF(*columns))

    def drop(self) -> None:
        """Delete the table's files; ``df`` must not be read afterwards."""
        fs, path = files.resolve_hadoop_path(self.df.sparkSession, self._path)
        fs.delete(path, True)


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Write ``df`` as a scratch table, computing the ``metrics`` aggregates in the same pass."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, F.count("*").alias("rows"), *metric_exprs).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)
    metric_values = dict(observation.get)
    table = Snapshot(
        spark.read.schema(df.schema).parquet(path),
        metric_values.pop("rows"),
        metric_values,
        path,
    )
    _pending_cleanup.get([]).append(table)
    return table


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so downstream steps can reuse it without recomputation."""
    return snapshot(df).df


def read_snapshots(
    spark: SparkSession, tables: Sequence[Snapshot], schema: str
) -> DataFrame:
    """Read the columns in ``schema`` from any number of scratch tables in a single scan."""
    return spark.read.schema(schema).parquet(*(table._path for table in tables))


@contextmanager
def cleaned_up() -> Iterator[list[Snapshot]]:
    """Drop the scratch tables created in a ``with`` block or decorated function when it exits."""
    tables: list[Snapshot] = []
    token = _pending_cleanup.set(tables)
    try:
        yield tables
    finally:
        _pending_cleanup.reset(token)
        for table in tables:
            table.drop()


def tidy[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to drop the scratch tables it creates, except those its result depends on."""

    @functools.wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_tables = _pending_cleanup.get([])
        with cleaned_up() as tables:
            result = operator(*args, **kwargs)
            input_dirs = {file.split("/")[-2] for file in result.inputFiles()}
            outer_tables.extend(
                table
                for table in tables
                if posixpath.basename(table._path) in input_dirs
            )
            tables[:] = [
                table
                for table in tables
                if posixpath.basename(table._path) not in input_dirs
            ]
        return result

    return wrapper
