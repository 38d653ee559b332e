"""Build packed training sequences from raw documents: filter, deduplicate, pack.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Both classifiers
are trained on the labelled documents in ``data_dir``. Every stage except the last returns only the document
columns. Each stage's operator defines how null, empty, long and duplicate texts are handled. Nulls in other
columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm import exact_dedup, jaccard, quality_network, queries, toxicity
from linkloom.llm.shingles import SimilarityConfig
from linkloom.runtime import scratch
from linkloom.runtime.session import get_session
from linkloom.sinks.tables import VersionedTable

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, including those with obfuscated spelling."""
    return toxicity.drop_toxic(
        _select_document_columns(docs),
        queries.train_toxicity_model(spark, data_dir),
        queries.DECISION_THRESHOLD,
    )


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    model = queries.train_quality_model(spark, data_dir)
    return quality_network.drop_low_quality(
        _select_document_columns(docs), model, queries.DECISION_THRESHOLD
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first of each group."""
    return exact_dedup.drop_exact_duplicates(_select_document_columns(docs))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return jaccard.drop_near_copies(
        _select_document_columns(docs), SimilarityConfig(width=5, threshold=0.8)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    return queries.pack_into_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each stage is checkpointed to Parquet. If ``output`` is set, the tables are kept there under their stage
    names, and an interrupted run resumes after the last completed stage.
    """
    output_dir = output or scratch.new_scratch_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        if not table.exists:
            with scratch.cleaned_up():
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def main() -> None:
    """Run the pipeline from the command line or from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
