"""Candidate generation for the Jaccard join: find the pairs of families that may contain a match.

Shingles are ordered rarest first using hashed frequency counters. Each document keeps only a prefix long enough
to overlap with any match, and a family id that its near-duplicates are likely to share. The ordering and family
assignment affect only performance, never the resulting links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, count_buckets, map_batches, map_texts
from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges, row_sums
from linkloom.llm.set_skipping import (
    MATCH_WEIGHT_THRESHOLD,
    prefix_lengths,
    probe_posting_lists,
)
from linkloom.llm.shingles import SimilarityConfig, build_shingle_sets, sort_rows
from linkloom.llm.tables import snapshot_with_row_ids, row_key
from linkloom.llm.words import mix64
from linkloom.operators.skew import lookup_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot
from linkloom.runtime.session import get_shuffle_partitions

# Shingle sort key: the log-scaled count in the top 16 bits, followed by the hash.
_LEVELS_PER_DOUBLING = 1400
_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64(2**48 - 1)
_ENTRY_COLUMNS = ["list", "size", "family", "position"]
_LEAST_ENTRIES_PER_TASK = 50_000
_MOST_ENTRIES_PER_TASK = 500_000


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return (_LEVELS_PER_DOUBLING * np.log2(1 + counts, dtype=np.float32)).astype(
        np.uint16
    )


def _compute_family_ids(
    sorted_sets: RaggedArray, prefix_sizes: np.ndarray
) -> np.ndarray:
    """Derive each set's family id from the min and max hashes of shingles about as frequent as its last indexed one.

    This excludes a near-duplicate's own edits, which are rarer, and boilerplate, which is more frequent.
    """
    family_ids = np.zeros(len(sorted_sets), np.uint64)
    non_empty = prefix_sizes > 0
    starts = sorted_sets.offsets[:-1][non_empty]
    levels = (sorted_sets.values >> _HASH_BITS).astype(np.int32)
    last_indexed_levels = np.repeat(
        levels[starts + prefix_sizes[non_empty] - 1], sorted_sets.lengths[non_empty]
    )
    in_range = np.abs(levels - last_indexed_levels) <= _LEVELS_PER_DOUBLING
    hashes = sorted_sets.values & _HASH_MASK
    family_ids[non_empty] = mix64(
        np.maximum.reduceat(hashes * in_range, starts)
    ) ^ np.maximum.reduceat(~hashes * in_range, starts)
    return family_ids.view(np.int64)


def build_set_signatures(docs: DataFrame, similarity: SimilarityConfig) -> Snapshot:
    """Compute the ``size``, ``digest``, ``family`` and ``prefix`` of each row's shingle set.

    The first ``n_rare`` shingles have short posting lists.
    """
    unused_bits = np.uint64(64 - similarity.counter_bits)

    def get_buckets(sets: RaggedArray) -> np.ndarray:
        return (sets.values >> unused_bits).view(np.int64)

    counters = count_buckets(
        docs,
        lambda texts: get_buckets(build_shingle_sets(texts, similarity.width)),
        2**similarity.counter_bits,
    )
    hot_level = _quantize_counts(np.median(counters) + similarity.list_entries)
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        _quantize_counts(counters)
    )

    def compute_signatures(texts: RaggedArray) -> Columns:
        sets = build_shingle_sets(texts, similarity.width)
        shingle_levels = broadcast_levels.value[get_buckets(sets)]
        sorted_sets = sort_rows(
            RaggedArray(
                shingle_levels.astype(np.uint64) << _HASH_BITS
                | sets.values & _HASH_MASK,
                sets.offsets,
            )
        )
        prefix_sizes = prefix_lengths(similarity.exact_threshold, sets.lengths)
        return (
            sets.lengths,
            [xxhash.xxh3_128_digest(row) for row in sets],
            _compute_family_ids(sorted_sets, prefix_sizes),
            row_sums(shingle_levels <= hot_level, sets.offsets),
            RaggedArray(
                sorted_sets.values[concat_ranges(sets.offsets[:-1], prefix_sizes)].view(
                    np.int64
                ),
                lengths_to_offsets(prefix_sizes),
            ).to_list(),
        )

    result_schema = (
        "size int, digest binary, family long, n_rare int, prefix array<long>"
    )
    signatures_df = map_texts(
        docs.select(row_key(), "text"), compute_signatures, result_schema, ["row_key"]
    )
    signatures = snapshot_with_row_ids(
        signatures_df,
        entries=F.sum(F.size("prefix")),
        hot=F.count_if(F.size("prefix") > F.col("n_rare")),
    )
    broadcast_levels.destroy()
    return signatures


def _split_skewed_posting_lists(
    entries: DataFrame, entries_per_shard: int
) -> tuple[DataFrame, int]:
    """Return shorter posting lists that yield the same family pairs, and their total entry count.

    Each list is deduplicated by family and size. Lists that are still long are sharded, with one list per shard pair.
    """
    deduplicated = materialize(
        entries.groupBy("list", "size", "family").agg(
            F.min("position").alias("position")
        )
    )
    n_shards = F.ceil(F.col("count") / entries_per_shard)
    lengths = snapshot(
        deduplicated.groupBy("list").count(), entries=F.sum(F.col("count") * n_shards)
    )
    with_lengths = lookup_join(deduplicated, lengths.df, lengths.rows, ["list"])
    replicated = with_lengths.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    shard_pair = F.sort_array(
        F.array(F.pmod(F.xxhash64("family"), n_shards), "partner")
    )
    return (
        replicated.withColumn("list", F.xxhash64("list", shard_pair)).select(
            _ENTRY_COLUMNS
        ),
        lengths.metrics["entries"],
    )


def find_candidate_family_pairs(
    signatures: Snapshot, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(one, other)`` for every linked pair of distinct families, possibly with false positives."""
    entries = signatures.df.select(
        "size", "family", "n_rare", F.posexplode("prefix").alias("position", "list")
    )
    index = entries.filter("position < n_rare").select(_ENTRY_COLUMNS)
    n_entries = signatures.metrics["entries"] or 0
    if signatures.metrics["hot"]:
        sharded, n_added = _split_skewed_posting_lists(
            entries.filter("position >= n_rare"), similarity.list_entries
        )
        index = index.union(sharded)
        n_entries = n_entries + n_added

    def probe_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        if arrays := [np.array(batch.columns, np.int64) for batch in batches]:
            yield from probe_posting_lists(
                similarity.exact_threshold, np.hstack(arrays)
            )

    parallelism = min(
        get_shuffle_partitions(signatures.df.sparkSession),
        n_entries // _LEAST_ENTRIES_PER_TASK,
    )
    n_partitions = max(n_entries // _MOST_ENTRIES_PER_TASK + 1, parallelism)
    matches = map_batches(
        index.repartition(n_partitions, "list"),
        probe_partition,
        "one long, other long, weight int",
    )
    weights = matches.groupBy("one", "other").agg(F.sum("weight").alias("weight"))
    return weights.filter(F.col("weight") >= MATCH_WEIGHT_THRESHOLD).drop("weight")
