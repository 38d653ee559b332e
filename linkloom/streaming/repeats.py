"""Streaming deduplication without a watermark, so arbitrarily late duplicates are dropped.

``dropDuplicates`` alone shuffles all duplicates of a row to one task, which causes skew on hot keys
such as a link that appears on every page or a record that is redelivered many times.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Using an aggregation combines duplicates map-side. The timestamp identifies the micro-batch, so a
    row whose minimum and maximum timestamps are equal has not appeared in an earlier one.
    """
    timestamped_df = stream.withColumn("_batch", F.current_timestamp())
    is_new = F.min("_batch") == F.max("_batch")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def first_deliveries(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``. Unlike :func:`new_rows`, this stores only keys in state and can feed an aggregation.

    Each task first deduplicates within its own Arrow batches, which needs neither state nor a shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
