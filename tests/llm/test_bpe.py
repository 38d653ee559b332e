"""Tests for the transducer, and for BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import bpe, queries
from linkloom.llm.transducer import Transducer
from linkloom.llm.vocabulary import Vocabulary
from linkloom.runtime.scratch import new_scratch_path
from tests.helpers import assert_rows, frame
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df_with_conflicting_columns,
    prose,
    make_ragged_texts,
)

FRAGMENTS = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]
FRAGMENTS += ["'s", "'LL", "'", "</w>", "ΟΔΟΣ", "é", "İ", "ing", " "]
PARTS = (
    st.sampled_from(FRAGMENTS) | st.text(max_size=4) | st.text("aAé1!. \n", max_size=6)
)
TEXTS = st.lists(PARTS, max_size=12).map("".join)


def test_words_with_common_suffix_share_states():
    entries = [
        (b"walked", (1, 8)),
        (b"walking", (1, 9)),
        (b"talked", (2, 8)),
        (b"talking", (2, 9)),
    ]
    # Expected states: initial; after the first letter, a, l and k; after e, i and n; after either suffix; final.
    assert Transducer.compile(entries).n_states == 10


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.lists(st.text("abé", max_size=6)),
)
@settings(deadline=None)
def test_transducer_accepts_exactly_the_compiled_words(entries, extra_words):
    lexicon = Transducer.compile(
        (word.encode(), tuple(ids)) for word, ids in entries.items()
    )
    lookup_words = [*entries, *extra_words]
    is_known, ids = lexicon.look_up(make_ragged_texts(*lookup_words))
    assert is_known.tolist() == [word in entries for word in lookup_words]
    assert ids.to_list().to_pylist() == [entries.get(word, []) for word in lookup_words]


def test_lexicon_file_is_memory_mapped_without_copying(tmp_path):
    (tmp_path / "lexicon").write_bytes(
        Transducer.compile((b"%d" % n, (n, 7)) for n in range(5000)).to_bytes()
    )
    allocated_before = pa.total_allocated_bytes()
    lexicon = Transducer.memory_map(str(tmp_path / "lexicon"))
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not lexicon.targets.flags.owndata
    )
    assert lexicon.look_up(make_ragged_texts("4321"))[1].values.tolist() == [4321, 7]


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=200)
def test_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        bpe.encode_texts(make_ragged_texts(*texts), vocabulary).to_list().to_pylist()
        == expected
    )


def test_low_unicode_code_points_match_reference_tokenizer(vocabulary, tokenizer):
    text = " ".join(
        f"a{chr(code_point)}b!{chr(code_point)}{chr(code_point)}1"
        for code_point in range(0x2100)
    )
    assert (
        bpe.encode_texts(make_ragged_texts(text), vocabulary).values.tolist()
        == tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("max_words", [0, 200])
def test_ids_and_decoded_texts_do_not_depend_on_lexicon(
    spark, vocabulary, tokenizer, max_words
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "It's<|endoftext|>" * 500),
        (2, prose(5, 400).replace(" ", "")),
    ]
    docs_df = make_df_with_conflicting_columns(spark, rows)
    lexicon_path = new_scratch_path(spark)
    bpe.compile_lexicon(docs_df, vocabulary, lexicon_path, max_words)
    is_known, _ = Transducer.memory_map(lexicon_path.removeprefix("file:")).look_up(
        make_ragged_texts("the", "one")
    )
    assert is_known.tolist() == [max_words > 0, False]
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_rows(
        bpe.decode(bpe.encode(docs_df, vocabulary, lexicon_path), vocabulary), expected
    )


def test_handles_empty_input_and_null_ids(spark, vocabulary):
    lexicon_path = new_scratch_path(spark)
    bpe.compile_lexicon(
        make_df_with_conflicting_columns(spark, []), vocabulary, lexicon_path
    )
    assert bpe.decode(
        bpe.encode(
            make_df_with_conflicting_columns(spark, []), vocabulary, lexicon_path
        ),
        vocabulary,
    ).isEmpty()
    encoded_df = frame(
        spark, [(None, "old"), ([0], "old")], "ids array<int>, decoded string"
    )
    assert_rows(bpe.decode(encoded_df, vocabulary), [(None, None), ([0], "!")])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir, corpus, tokenizer):
    expected = []
    for doc_id, text in corpus.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)
