"""A Bloom filter for dropping most non-matching rows before they are shuffled for a join or comparison."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 16 MiB. The false positive rate rises above ten million keys.
_MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 3


def build_bloom_filter(
    df: DataFrame, key: Column, expected_count: int
) -> Callable[[Column], Column]:
    """Return a membership predicate for ``key`` in ``df``, with few false positives. Inputs must match its type."""
    words = np.zeros(min(expected_count // _KEYS_PER_WORD + 1, _MAX_WORDS), np.int64)

    def get_index_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        one = F.lit(1).cast("long")
        # Only the lowest six bits of the shift amount are used.
        bits = (
            F.call_function("shiftleft", one, F.shiftright(hashed, offset).cast("int"))
            for offset in (46, 52, 58)
        )
        return F.pmod(hashed, F.lit(len(words))).cast("int"), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = get_index_and_mask(key)
    word_masks = (
        df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("mask")).toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    bitset_df = df.sparkSession.createDataFrame(pa.table({"words": [words]}))

    def might_contain(value: Column) -> Column:
        word_index, mask = get_index_and_mask(value)
        return (
            F.bitwise_not(F.get(bitset_df.scalar(), word_index)).bitwiseAND(mask) == 0
        )

    return might_contain
