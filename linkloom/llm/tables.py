"""Join and filter helpers shared by the operators. None collects a whole group, and every broadcast is size-bounded."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.skew import lookup_join, salted_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot


def row_key(
    id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> Column:
    """Build a join key from the id and a content hash, which identifies a row even if its id is null or not unique."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    ).alias("row_key")


def snapshot_with_row_ids(df: DataFrame, **metrics: Column) -> Snapshot:
    """Snapshot ``df`` with a unique ``serial`` column that distinguishes duplicate rows."""
    return snapshot(df.withColumn("serial", F.monotonically_increasing_id()), **metrics)


def mark_first_per_group(source: Snapshot, group_column: str) -> DataFrame:
    """Add ``group_size``, ``first_key`` (the key of the group's first row) and ``kept`` (true only for that row).

    ``source`` must have ``row_key`` and ``serial`` columns. Rows are ordered by ascending id, nulls last.
    """
    sort_key = F.struct(
        F.col("row_key.id").isNull().alias("unnamed"), "row_key", "serial"
    )
    groups = source.df.groupBy(group_column).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    joined = salted_join(
        source,
        materialize(groups.filter(F.col("group_size") > 1)),
        [group_column],
        "left",
    )
    return joined.select(
        *source.df.columns,
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("first.row_key", "row_key").alias("first_key"),
        F.coalesce(F.col("first.serial") == F.col("serial"), F.lit(True)).alias("kept"),
    )


def filter_by_verdicts(df: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """Filter ``df`` by ``verdicts``, one ``(row_key, kept)`` per row, keeping the lexicographically first row per ``key``."""
    per_key = verdicts.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_keys = snapshot(
        per_key.filter(~F.col("kept") | (F.col("copies") > 1)), tied=F.count_if("kept")
    )
    keyed = df.select(key, F.struct("*").alias("row"))
    result = lookup_join(
        keyed,
        affected_keys.df.select("row_key"),
        affected_keys.rows,
        ["row_key"],
        "anti",
    )
    if affected_keys.metrics["tied"]:
        duplicates = lookup_join(
            keyed,
            affected_keys.df.filter("kept"),
            affected_keys.metrics["tied"],
            ["row_key"],
            "semi",
        )
        min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        result = result.unionByName(duplicates.groupBy("row_key").agg(min_row))
    return result.select("row.*")


def collect_most_frequent(counts: DataFrame, count_column: str, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest ``count_column``, using a histogram cutoff to avoid a sort."""
    bucket = F.floor(8 * F.log2(count_column))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    top_buckets = [
        value for (value, _), total in zip(histogram, running_totals) if total <= limit
    ]
    return counts.filter(
        bucket >= top_buckets[-1] if top_buckets else F.lit(False)
    ).toArrow()


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, dropping nulls and documents with conflicting labels."""
    non_null = labels.select("doc_id", F.col("label").cast("boolean")).dropna()
    label_ranges = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``limit`` labelled documents, sampled by id hash."""
    sampled_labels = clean_labels(labels).orderBy(F.xxhash64("doc_id")).limit(limit)
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
