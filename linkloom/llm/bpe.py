"""Byte-pair encoding (BPE) and decoding, with a precompiled lexicon of the corpus's frequent words.

The lexicon is only a cache: words missing from it fall back to exact BPE merges, so it never affects token ids.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from linkloom.llm.batches import Columns, count_keys, map_batches, map_texts
from linkloom.llm.ragged import RaggedArray, lengths_to_offsets, split_by_size
from linkloom.llm.tables import collect_most_frequent
from linkloom.llm.transducer import Transducer
from linkloom.llm.vocabulary import Vocabulary
from linkloom.llm.words import split_words
from linkloom.runtime import files, scratch

# Each distinct word is processed once per slice, so larger slices reduce the cost per word.
ENCODING_SLICE_BYTES = 3 << 20
_DECODING_SLICE_IDS = 1 << 18


def _extract_distinct_words(
    texts: RaggedArray, vocabulary: Vocabulary
) -> tuple[pa.Array, RaggedArray, RaggedArray]:
    """Return the distinct words, word indices per distinct non-whitespace span, and span indices per text."""
    spans, text_offsets = split_words(texts)
    spans = spans.to_binary().dictionary_encode()
    words, span_offsets = vocabulary.split(spans.dictionary)
    words = words.dictionary_encode()
    return (
        words.dictionary,
        RaggedArray(words.indices.to_numpy(), span_offsets),
        RaggedArray(spans.indices.to_numpy(), text_offsets),
    )


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, lexicon: Transducer | None
) -> RaggedArray:
    if lexicon is None:
        return vocabulary.merge(words)
    in_lexicon, cached = lexicon.look_up(RaggedArray.of_bytes(words))
    merged = vocabulary.merge(words.filter(~in_lexicon))
    all_ids = RaggedArray(
        np.append(cached.values, merged.values),
        lengths_to_offsets(np.append(cached.lengths, merged.lengths)),
    )
    return all_ids.take(
        np.where(
            in_lexicon, np.arange(len(words)), len(words) - 1 + np.cumsum(~in_lexicon)
        )
    )


def encode_texts(
    texts: RaggedArray, vocabulary: Vocabulary, lexicon: Transducer | None = None
) -> RaggedArray:
    """Return the token ids for each text in a slice."""
    words, span_words, text_spans = _extract_distinct_words(texts, vocabulary)
    span_token_ids = (
        _encode_words(words, vocabulary, lexicon)
        .take(span_words.values)
        .joined(span_words.offsets)
    )
    return span_token_ids.take(text_spans.values).joined(text_spans.offsets)


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(word, count)`` across all texts, using the tokenizer's pre-tokenization to split words."""

    def count_slice(_: pa.RecordBatch, texts: RaggedArray) -> Columns:
        words, span_words, text_spans = _extract_distinct_words(texts, vocabulary)
        occurrences = np.repeat(np.bincount(text_spans.values), span_words.lengths)
        return words, np.bincount(span_words.values, occurrences).astype(np.int64)

    return count_keys(
        docs.select("text"),
        count_slice,
        "word binary, count long",
        ENCODING_SLICE_BYTES,
    )


@scratch.cleaned_up()
def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, path: str, max_words: int = 100_000
) -> None:
    """Compile up to ``max_words`` of the most frequent words into a new transducer file on shared storage.

    Words longer than 64 bytes are excluded to bound the file size, and fall back to BPE merges.
    """
    counts = scratch.materialize(
        count_words(docs, vocabulary).filter("length(word) <= 64")
    )
    words = collect_most_frequent(counts, "count", max_words)["word"].combine_chunks()
    ids = map(tuple, vocabulary.merge(words).to_list().to_pylist())
    files.write_bytes(
        docs.sparkSession,
        path,
        Transducer.compile(zip(words.to_pylist(), ids)).to_bytes(),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_path: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and each full text's token ``ids``, matching ``tokenizers`` with no tokens added.

    Spark distributes the lexicon to executors by file name, so lexicon file names must be unique.
    A special token that appears literally in a text is encoded as that token. Null, empty and blank texts
    produce no ids, duplicate rows are each encoded, and an empty input gives an empty result.
    """
    spark = docs.sparkSession
    file_name = posixpath.basename(lexicon_path)
    spark.sparkContext.addFile(files.qualify_path(spark, lexicon_path))

    def encode_slice(texts: RaggedArray) -> Columns:
        return [
            encode_texts(
                texts, vocabulary, Transducer.memory_map(SparkFiles.get(file_name))
            ).to_list()
        ]

    return map_texts(
        docs, encode_slice, "ids array<int>", passthrough_cols, ENCODING_SLICE_BYTES
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column: the tokens for ``ids`` joined by spaces, keeping end-of-word markers.

    This matches ``tokenizers`` for a tokenizer file with no decoder. Null ``ids`` decode to null; an
    out-of-vocabulary id fails the job.
    """
    df = encoded.drop("decoded")
    tokens = vocabulary.tokens

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in split_by_size(
                np.diff(batch["ids"].offsets), _DECODING_SLICE_IDS
            ):
                ids = batch["ids"][row_slice]
                offsets = pc.subtract(ids.offsets, ids.offsets[0])
                token_lists = pa.ListArray.from_arrays(
                    offsets, tokens.take(ids.flatten()), mask=ids.is_null()
                )
                yield [*batch[row_slice].columns, pc.binary_join(token_lists, " ")]

    return map_batches(
        df,
        decode_partition,
        StructType([*df.schema, StructField("decoded", StringType())]),
    )
