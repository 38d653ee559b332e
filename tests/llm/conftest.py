"""Fixtures for the corpus operators."""

from __future__ import annotations

import os
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from linkloom.llm import queries
from linkloom.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "labels", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return queries.load_word_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
