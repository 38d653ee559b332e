"""Run each operator with production settings on a directory's ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import (
    bpe,
    exact_dedup,
    html_templates,
    jaccard,
    packing,
    ppm,
    quality_rules,
    warc,
)
from linkloom.llm.batches import configure_arrow_batch_size
from linkloom.llm.quality_network import (
    QualityNetwork,
    fit_quality_network,
    score_quality,
)
from linkloom.llm.shingles import SimilarityConfig
from linkloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from linkloom.llm.vocabulary import Vocabulary
from linkloom.runtime.scratch import new_scratch_path

DECISION_THRESHOLD = 0.7
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
# (number of folds, held-out fold) for each model.
_TOXICITY_FOLD = (3, 1)
_QUALITY_FOLD = (4, 2)
_LANGUAGE_FOLD = (7, 2)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    """Flag documents in the held-out fold. Null ids are also held out, since their training eligibility is unknown."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == held_out_fold, F.lit(True)
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        _read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 49,408-token vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, holding out the labels of one third of the documents."""
    labels = _read_training_labels(
        spark, data_dir, "toxic", _is_held_out(*_TOXICITY_FOLD)
    )
    return fit_toxicity(_read_table(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityNetwork:
    """Train the quality network, holding out the labels of one quarter of the documents."""
    labels = _read_training_labels(
        spark, data_dir, "quality", _is_held_out(*_QUALITY_FOLD)
    )
    return fit_quality_network(_read_table(spark, data_dir, "documents"), labels)


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and return the location of each piece."""
    return packing.list_pieces(
        packing.pack_documents(
            docs, load_word_vocabulary(), END_OF_DOCUMENT, SEQUENCE_TOKENS
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and verdict under rules calibrated to at most 5% false rejections per language."""
    labels = _read_training_labels(spark, data_dir, "quality", F.lit(False))
    return quality_rules.screen_documents(
        _read_table(spark, data_dir, "documents"), labels
    ).verdicts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability after normalizing obfuscated spelling."""
    scored = score_toxicity(
        _read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _is_held_out(*_TOXICITY_FOLD))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and read back each record's metadata."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(_read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_payloads(warc.scan_archives(spark, archive_dir).records)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 4,096-token sequences and return the location of each piece."""
    return pack_into_pieces(_read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(_read_table(spark, data_dir, "documents"))


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    return ppm.score_documents(
        _read_table(spark, data_dir, "documents"), _is_held_out(*_LANGUAGE_FOLD)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = _read_table(spark, data_dir, "documents")
    vocabulary = load_word_vocabulary()
    lexicon_path = new_scratch_path(spark)
    bpe.compile_lexicon(docs, vocabulary, lexicon_path)
    return bpe.decode(bpe.encode(docs, vocabulary, lexicon_path), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the template inferred for its host."""
    pages = _read_table(spark, data_dir, "pages")
    return html_templates.extract_main_text(
        pages, html_templates.deduce_templates(pages)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality with the byte-level classifier."""
    scored = score_quality(
        _read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, _is_held_out(*_QUALITY_FOLD))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    docs = _read_table(spark, data_dir, "documents")
    return jaccard.link_near_copies(
        docs, SimilarityConfig(width=3, threshold=0.9), count_links=False
    )
