"""File stream sources and helpers for writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.runtime.scratch import cleaned_up, materialize
from linkloom.runtime.session import sql_settings
from linkloom.sinks.tables import KeyedTable, VersionedTable

# Without a watermark, state outgrows the heap, so use RocksDB unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark rejects an aggregation after a custom stateful operator because a watermark could drop that
# operator's output. These streams have no watermark, so the check is safe to disable.
_CHAINED_STATEFUL_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
# By default, Spark ignores files more than a week older than the newest file.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class FileStreamSource:
    """An input directory into which fully written files are moved.

    With a trigger ``interval`` such as ``"1 minute"``, the directory is polled until the query is stopped.
    Otherwise the query ends after processing all available files. ``files_per_batch`` limits the batch size.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(
        self, spark: SparkSession, schema: str, format: str = "parquet"
    ) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given schema."""
        reader = spark.readStream.format(format).schema(schema)
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, **_FILE_SOURCE_OPTIONS
        ).load(self.folder)


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to ``table``. Spark may replay the last batch on restart."""
    return batch_id > table.progress.get("batch", -1)


def start_foreach_batch(
    stream: DataFrame,
    feed: FileStreamSource,
    output: str,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new and updated rows and its id."""
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once, regardless of what ``write_batch`` reads.
        with cleaned_up():
            materialized = materialize(batch)
            with sql_settings(
                materialized.sparkSession, {"spark.sql.adaptive.enabled": True}
            ):
                write_batch(materialized, batch_id)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    state_store_conf = {
        key: spark.conf.get(key, value) for key, value in STATE_STORE_DEFAULTS.items()
    }
    with sql_settings(spark, state_store_conf | _CHAINED_STATEFUL_CONF):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def start_upsert_query(
    stream: DataFrame,
    feed: FileStreamSource,
    output: str,
    open_table: Callable[[SparkSession, str], KeyedTable],
    delete_where: Column | bool = False,
) -> StreamingQuery:
    """Start a query that upserts updated aggregate rows into a table, deleting those that match ``delete_where``."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table = open_table(updates.sparkSession, output)
        if is_batch_pending(table, batch_id):
            table.merge(updates, delete_where, batch=batch_id)

    return start_foreach_batch(stream, feed, output, upsert_batch)
