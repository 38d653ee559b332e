"""Track the latest row per key, such as a page's most recent fetch, in the state store.

A streaming aggregation can emit a key's latest row but not the row it replaced, which downstream counts
need to retract. Emitting both lets a micro-batch access state only for the keys it contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_LOWEST, _DIGITS = -(2**63), 16


def _to_sortable_string(number: Column) -> Column:
    """Encode an integer as a fixed-width, order-preserving hex string, with nulls first."""
    return F.lpad(
        F.hex(F.coalesce(number.cast("long"), F.lit(_LOWEST)).bitwiseXOR(_LOWEST)),
        _DIGITS,
        "0",
    )


def latest_row_changelog(
    stream: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return a ``(*value_cols, change)`` changelog: 1 for a key's new latest row and -1 for the row it replaces.

    Rows are compared by the integer columns in ``order`` (nulls lowest), with ties broken by their values. The
    result is meant to feed a sum of ``change``, which is then independent of batching, arrival order and duplicates.
    Each task first reduces its own Arrow batches to one row per key to avoid hot keys.
    """

    def keep_latest_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([("row", "descending")])
            yield sorted_batch.take(
                pc.index_in(sorted_batch["key"].unique(), sorted_batch["key"])
            )

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(max(pdf["row"]) for pdf in pdfs)
        previous = state.getOption or ()
        if (latest,) > previous:
            state.update((latest,))
            yield pd.DataFrame(
                {"row": [latest, *previous], "change": [1, -1] if previous else [1]}
            )

    # Each column adds conversion overhead per key, so serialize the row into one order-preserving string.
    serialized_row = F.concat(
        *map(_to_sortable_string, order), F.to_json(F.struct(*value_cols))
    )
    serialized_df = stream.select(
        F.to_json(F.struct(*key_cols)).alias("key"), serialized_row.alias("row")
    )
    grouped = serialized_df.mapInArrow(
        keep_latest_per_key, serialized_df.schema
    ).groupBy("key")
    changes_df = grouped.applyInPandasWithState(
        update_state,
        "row string, change long",
        "row string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    deserialized_row = F.from_json(
        F.substr("row", F.lit(_DIGITS * len(order) + 1)),
        stream.select(*value_cols).schema,
    )
    return changes_df.withColumn("row", deserialized_row).select("row.*", "change")
