"""Sum, for each document, what a table of any size says about the document's keys.

The most frequent keys, up to a fixed number, are looked up where the text lies. The others are
joined, and since each of them is rarer than all of the former, none of them is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import SLICE_BYTES, Columns, map_texts
from linkloom.llm.ragged import RaggedArray, row_sums
from linkloom.llm.tables import collect_most_frequent, snapshot_with_row_ids

# From texts to all their keys in order, and the offsets at which each text's keys begin.
KeyExtractor = Callable[[RaggedArray], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class Lookup:
    """``table`` has every ``key`` that ``keys_of`` finds in the documents, its number of ``uses``, and values."""

    keys_of: KeyExtractor
    table: DataFrame

    @property
    def values(self) -> list[str]:
        """The columns to be summed."""
        return [name for name in self.table.columns if name not in ("key", "uses")]


@dataclass
class _BroadcastLookup:
    keys_of: KeyExtractor
    rows: Broadcast

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.rows.value["key"].to_numpy())

    @cached_property
    def _values(self) -> list[np.ndarray]:
        """Each column with a zero at its end, where a key that is not found points."""
        return [
            np.append(column, 0.0)
            for column in self.rows.value.drop_columns("key").columns
        ]

    def sum_up(self, texts: RaggedArray) -> Columns:
        """Per text, the list of its rare keys and the sums over its frequent ones."""
        keys, per_text = self.keys_of(texts)
        coded = keys.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.intp)
        found = self._index.get_indexer(coded.dictionary.to_numpy(zero_copy_only=False))
        rare = np.flatnonzero((found < 0)[codes])
        rare_keys = pa.LargeListArray.from_arrays(
            np.searchsorted(rare, per_text), keys.take(rare)
        )
        return [
            rare_keys,
            *(
                row_sums(values[found][codes], per_text, np.float64)
                for values in self._values
            ),
        ]


def sum_lookups(
    docs: DataFrame,
    lookups: Sequence[Lookup],
    carry: Sequence[str],
    broadcast_keys: int,
) -> DataFrame:
    """``carry`` and, as doubles, the sum of each value column over all key occurrences of each row's text."""
    context = docs.sparkSession.sparkContext
    parts = []
    results = []
    for number, lookup in enumerate(lookups):
        frequent = collect_most_frequent(
            lookup.table, "uses", broadcast_keys
        ).drop_columns("uses")
        parts.append(_BroadcastLookup(lookup.keys_of, context.broadcast(frequent)))
        results.append(f"rare_{number} array<{dict(lookup.table.dtypes)['key']}>")
        results.extend(f"{name} double" for name in lookup.values)

    def work(texts: RaggedArray) -> Columns:
        return [column for part in parts for column in part.sum_up(texts)]

    rows = snapshot_with_row_ids(
        map_texts(docs, work, ", ".join(results), carry, 2 * SLICE_BYTES)
    ).df
    for part in parts:
        part.rows.destroy()

    totals, sums = rows, []
    for number, lookup in enumerate(lookups):
        rare = rows.select("serial", F.explode(f"rare_{number}").alias("key")).join(
            lookup.table, "key"
        )
        rest = rare.groupBy("serial").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in lookup.values)
        )
        totals = totals.join(rest, "serial", "left")
        sums.extend(
            (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))).alias(name)
            for name in lookup.values
        )
    return totals.select(*carry, *sums)
