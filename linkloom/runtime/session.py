"""Spark session creation and temporary SQL config overrides."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.linkloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def get_session(
    app_name: str = "linkloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int | str = 8, memory: str = "6g", app_name: str = "linkloom"
) -> SparkSession:
    """Start a local-mode session sized for development runs."""
    spark = get_session(
        app_name,
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def sql_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply ``settings`` to the session for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of tasks needed to group or sort ``row_count`` narrow rows in memory."""
    return math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    )


def scaled_parallelism(
    spark: SparkSession, row_count: float
) -> AbstractContextManager[None]:
    """Temporarily scale shuffle and scan parallelism for ``row_count`` rows, including rows from join fan-out."""
    task_count = estimate_task_count(spark, row_count)
    settings = {
        "spark.sql.shuffle.partitions": max(task_count, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    return sql_settings(
        spark, settings if task_count > spark.sparkContext.defaultParallelism else {}
    )
