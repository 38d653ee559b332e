"""Apply vectorized functions to a DataFrame's text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.ragged import RaggedArray, split_by_size
from linkloom.runtime.session import get_shuffle_partitions

Columns = Sequence[pa.Array | np.ndarray | Sequence]

SLICE_BYTES = 1 << 19
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_COUNTERS_PER_ROW = 1 << 14
_MAX_PARTIAL_AGG_KEYS = 1 << 19


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MiB to 6 MiB, unless the session already sets it."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "6m")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns, casting them to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch([*cols], schema=arrow_schema) for cols in func(batches)
        ),
        schema,
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield ``(rows, texts)`` slices with about ``slice_bytes`` of ``text`` each. A text is never split."""
    for batch in batches:
        for row_slice in split_by_size(
            RaggedArray.of_bytes(batch["text"]).lengths, slice_bytes
        ):
            yield batch[row_slice], RaggedArray.of_bytes(batch["text"][row_slice])


def map_texts(
    docs: DataFrame,
    func: Callable[[RaggedArray], Columns],
    result_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document: ``passthrough_cols``, then the columns ``func`` computes from the texts.

    ``result_ddl`` is the schema of the computed columns. Null texts are passed as empty, and a computed
    column replaces a passthrough column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    retained_cols = [
        name
        for name in dict.fromkeys(passthrough_cols)
        if name.lower() not in result_schema.names
    ]

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, texts in iter_text_slices(batches, slice_bytes):
            yield [*rows.select(retained_cols).columns, *func(texts)]

    schema = StructType(
        [*(docs.schema[name] for name in retained_cols), *result_schema]
    )
    return map_batches(
        docs.select(*dict.fromkeys([*retained_cols, "text"])), map_partition, schema
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[RaggedArray], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, keeping all columns. Does not shuffle."""

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            yield rows.filter(predicate(texts))

    return docs.mapInArrow(filter_partition, docs.schema)


def count_buckets(
    docs: DataFrame, bucket_func: Callable[[RaggedArray], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_func`` returns each index in ``range(n_buckets)`` across all texts.

    Each task emits its partial counts once, in blocks. Blocks are summed incrementally, in two stages on
    large clusters, so only ``n_buckets`` counters are ever held in memory or collected.
    """
    n_blocks = -(-n_buckets // _COUNTERS_PER_ROW)
    schema = "block int, dtype string, data binary"

    def serialize_blocks(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[Columns]:
        for block_id, block in blocks:
            if block.any():
                downcast = block.astype(np.min_scalar_type(block.max()))
                yield [block_id], [downcast.dtype.str], [downcast.tobytes()]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros((n_blocks, _COUNTERS_PER_ROW), np.int64)
        for _, texts in iter_text_slices(batches):
            np.add.at(counters.ravel(), bucket_func(texts), 1)
        return serialize_blocks(enumerate(counters))

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, dtype, data in zip(*batch.to_pydict().values()):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    data, dtype
                ).astype(np.int64)
        return serialize_blocks(sums.items())

    blocks, partitions = map_batches(
        docs.select("text"), count_partition, schema
    ), get_shuffle_partitions(docs.sparkSession)
    if (tasks_per_block := partitions // n_blocks) >= 4:
        blocks = map_batches(
            blocks.repartition("block", F.spark_partition_id() % tasks_per_block),
            sum_blocks,
            schema,
        )
    summed = map_batches(
        blocks.repartitionById(min(n_blocks, partitions), "block"), sum_blocks, schema
    )
    totals = np.zeros((n_blocks, _COUNTERS_PER_ROW), np.int64)
    for block_id, dtype, data in summed.collect():
        totals[block_id] = np.frombuffer(data, dtype)
    return totals.ravel()[:n_buckets]


def count_keys(
    docs: DataFrame,
    count_func: Callable[[pa.RecordBatch, RaggedArray], Columns],
    schema: str,
    slice_bytes: int = 4 * SLICE_BYTES,
) -> DataFrame:
    """Return exact totals per key. ``count_func`` maps a slice to a key column and one or more count columns.

    Each task pre-aggregates its slices and flushes the partial counts when it holds too many keys.
    """
    key, *count_cols = column_names = StructType.fromDDL(schema).names

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(key, use_threads=False)
        return grouped.aggregate([(name, "sum") for name in count_cols]).rename_columns(
            column_names
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        partials: list[pa.Table] = []
        for rows, texts in iter_text_slices(batches, slice_bytes):
            partials.append(pa.table([*count_func(rows, texts)], column_names))
            if sum(map(len, partials)) > 2 * _MAX_PARTIAL_AGG_KEYS:
                partials = [sum_by_key(partials)]
                if len(partials[0]) > _MAX_PARTIAL_AGG_KEYS:
                    yield from (batch.columns for batch in partials.pop().to_batches())
        if partials:
            yield from (batch.columns for batch in sum_by_key(partials).to_batches())

    return (
        map_batches(docs, count_partition, schema)
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
