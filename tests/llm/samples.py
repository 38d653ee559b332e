"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.ragged import RaggedArray
from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = "ba ke li mo nu ra se ti vo an en or th ing er st é ü".split()
_COMMON_WORDS = "the of and a to in is it".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "score kept label serial row_key row key size count ids family component host pool stratum held_out".split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words from a seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, num_words - offset)))
        for offset in range(0, num_words, 12)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    ).strip()


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, prose(1)),
    (9004, prose(1)),
    (9004, prose(1)),
    (9004, prose(2)),
    (-(2**40), "One"),
    (9005, "ÀB c\x1cd\x00 日本語 🙂 é İ"),
    (9006, prose(3, 60_000)),
    (9007, "a" * 200_000),
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall("[^ \t-\r]+", text.encode().lower().decode() if lower else text)


def make_ragged_texts(*texts: str | None) -> RaggedArray:
    """Convert texts to the ragged byte array that tasks operate on."""
    return RaggedArray.of_bytes(pa.array(texts, pa.string()))


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        frame(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})
    )


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of document labels."""
    return frame(spark, rows, "doc_id long, label int")


def make_low_quality_text(seed: int) -> str:
    """Generate text degraded in one of three ways: extra symbols, all caps or repeated words."""
    words = prose(seed).split()
    variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        sorted(words[:8] * 15),
    )
    return " ".join(variants[seed % 3])
