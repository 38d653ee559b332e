"""Pack tokenized documents into nearly full sequences with balanced training cost.

With attention masked to each piece, a piece of ``n`` tokens costs ``n + attention_weight * n**2``. Pieces
are hash-partitioned into pools of bounded size. Each pool allocates the minimum number of sequences and
greedily assigns pieces, longest first, to the lowest-cost sequence with enough free space, so the total
padding per pool is less than one sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.batches import Columns, map_batches, iter_text_slices
from linkloom.llm.bpe import ENCODING_SLICE_BYTES, encode_texts
from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges, row_sums
from linkloom.llm.vocabulary import Vocabulary

# Cost of causal attention relative to the dense layers at transformer width 1024: 2 * width / (24 * width**2).
ATTENTION_WEIGHT = 1 / (12 * 1024)
# Per-row overhead added to the text size when sizing pools.
_ROW_BYTES = 64


def assign_pieces(
    lengths: list[int], capacity: int, attention_weight: float
) -> list[tuple[int, int, int, int, int]]:
    """Assign pieces to sequences and return sorted ``(sequence, offset, piece, piece_start, length)`` tuples.

    A piece is split only if it fits in no sequence. It then fills the sequence with the most free space and
    the remainder is requeued. ``piece_start`` is the token offset of the assigned part within its piece.
    """
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    cost_heap = [
        (0.0, sequence, capacity) for sequence in range(-(-sum(lengths) // capacity))
    ]
    # Sequences too full for the current piece. They move back to cost_heap as the pieces get shorter.
    space_heap: list[tuple[int, float, int]] = []
    assignments = []
    while pending:
        neg_size, piece, piece_start = heapq.heappop(pending)
        length = -neg_size
        while space_heap and -space_heap[0][0] >= length:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_size))
        while cost_heap and cost_heap[0][2] < length:
            cost, sequence, free_space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space, cost, sequence))
        if cost_heap:
            cost, sequence, free_space = heapq.heappop(cost_heap)
        else:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            free_space = -neg_size
            heapq.heappush(
                pending, (free_space - length, piece, piece_start + free_space)
            )
            length = free_space
        assignments.append(
            (sequence, capacity - free_space, piece, piece_start, length)
        )
        heapq.heappush(
            cost_heap,
            (
                cost + length + attention_weight * length**2,
                sequence,
                free_space - length,
            ),
        )
    return sorted(assignments)


def _split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` tokens, with a ``draw`` key for pool assignment."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches, ENCODING_SLICE_BYTES):
            encoded = encode_texts(texts, vocabulary)
            ids = np.insert(
                encoded.values.astype(id_dtype), encoded.offsets[1:], end_id
            )
            doc_tokens = encoded.lengths + 1
            counts = -(-doc_tokens // capacity)
            row_idx = np.repeat(np.arange(len(texts)), counts)
            start = capacity * concat_ranges(np.zeros_like(counts), counts)
            pieces = RaggedArray(
                ids,
                lengths_to_offsets(np.minimum(doc_tokens[row_idx] - start, capacity)),
            )
            # Rows with the same doc_id would hash to one pool, so use their input position to avoid skew.
            pool_keys = np.where(
                batch["draw"].to_pandas().duplicated(keep=False),
                batch["place"],
                batch["draw"],
            )
            yield batch["doc_id"].take(row_idx), start, doc_tokens[
                row_idx
            ], pieces.to_binary(), pool_keys[row_idx]

    key_columns = {
        "draw": F.xxhash64("doc_id"),
        "place": F.monotonically_increasing_id(),
    }
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, start long, doc_tokens long, ids binary, draw long"
    return map_batches(
        docs.select("doc_id", "text").withColumns(key_columns), split_batches, schema
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents into ``(sequence_id, n_tokens, cost, ids, pieces)`` rows.

    Each document is terminated with ``end_id``, and every token is packed exactly once. ``ids`` holds unpadded
    little-endian uint32 token ids, and ``pieces`` lists ``(doc_id, start, length, doc_tokens, offset)`` in
    order. Sequence ids are unique but not consecutive. Each pool covers about ``pool_bytes`` of text.

    Null or empty text encodes to just ``end_id``, and long documents span multiple sequences. Duplicate rows
    and null ids are packed like any other row. Ties in piece length are broken by ``doc_id``. Empty input
    returns no sequences.
    """
    total_bytes = (
        docs.select(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    id_dtype = np.min_scalar_type(max(len(vocabulary.tokens), end_id))
    piece_fields = f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, doc_tokens long, offset long"
    sequence_fields = "sequence_id long, n_tokens long, cost double"
    schema = StructType.fromDDL(
        f"{sequence_fields}, ids binary, pieces array<struct<{piece_fields}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids")]
        ).combine_chunks()
        id_bytes = RaggedArray.of_bytes(pool["ids"].chunk(0))
        ids = RaggedArray(
            id_bytes.values.view(id_dtype), id_bytes.offsets // id_dtype.itemsize
        )
        assignments = assign_pieces(ids.lengths.tolist(), capacity, attention_weight)
        sequence, offset, row_idx, piece_start, length = np.array(assignments).T
        id_slices = [
            ids.values[start : start + count]
            for start, count in zip(ids.offsets[row_idx] + piece_start, length)
        ]
        source = (
            pool.select(["doc_id", "start", "doc_tokens"]).take(row_idx).to_batches()[0]
        )
        piece_columns = [
            source["doc_id"],
            source["start"].to_numpy() + piece_start,
            length,
            source["doc_tokens"],
            offset,
        ]
        bounds = lengths_to_offsets(np.bincount(sequence))
        columns = [
            (pool["pool"][0].as_py() << 32) + np.arange(len(bounds) - 1),
            row_sums(length, bounds),
            row_sums(length + attention_weight * length**2, bounds, np.float64),
            RaggedArray(
                np.concatenate(id_slices, dtype="<u4"),
                lengths_to_offsets(length)[bounds],
            ).to_binary(),
            pa.ListArray.from_arrays(
                bounds,
                pa.StructArray.from_arrays(
                    piece_columns, type=arrow_schema[-1].type.value_type
                ),
            ),
        ]
        return pa.table(columns, schema=arrow_schema)

    pool_id = F.pmod(F.xxhash64("draw", "start"), F.lit(-(-total_bytes // pool_bytes)))
    pieces = (
        _split_documents(docs, vocabulary, end_id, capacity, id_dtype)
        .withColumn("pool", pool_id)
        .drop("draw")
    )
    return pieces.groupBy("pool").applyInArrow(pack_pool, schema)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` rows."""
    pieces_with_crc = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "ids_crc32",
            F.crc32(F.substring("ids", 4 * piece.offset + 1, 4 * piece.length)),
        ),
    )
    pieces = sequences.select("sequence_id", F.inline(pieces_with_crc))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
