"""Exact set similarity join to find vertices with nearly identical target sets.

Sets are stored as flat ``(id, item)`` rows, so a set of any size can be distributed across tasks.
Vertices with identical sets are compared only once, through a representative.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import simple_edges
from linkloom.operators.ordering import number_rows
from linkloom.operators.skew import attach_ends, salted_join, two_sided_salted_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot, tidy


def group_identical_sets(members: DataFrame) -> Snapshot:
    """Return ``(id, size, representative)``, using the minimum id per 128-bit set fingerprint as representative."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("low", "high")
    ]
    sets = snapshot(members.groupBy("id").agg(F.count("*").alias("size"), *hash_halves))
    fingerprint_cols = ["size", "low", "high"]
    representatives = sets.df.groupBy(*fingerprint_cols).agg(
        F.min("id").alias("representative")
    )
    return snapshot(
        salted_join(sets, representatives, fingerprint_cols).select(
            "id", "size", "representative"
        )
    )


def count_shared_items(
    pairs: DataFrame, members: Snapshot, sets: Snapshot
) -> DataFrame:
    """Return intersection and union sizes as ``(src, dst, shared, either)`` for distinct overlapping pairs.

    The items of each pair's smaller set are looked up in the larger one.
    """
    src = F.col("src")
    dst = F.col("dst")
    src_is_smaller = F.col("src_size") <= F.col("dst_size")
    probes = attach_ends(
        snapshot(pairs.select("src", "dst").distinct()), sets.df.select("id", "size")
    ).select(
        "src",
        "dst",
        (F.col("src_size") + F.col("dst_size")).alias("sizes"),
        F.when(src_is_smaller, src).otherwise(dst).alias("id"),
    )
    larger_id = F.when(F.col("id") == src, dst).otherwise(src).alias("id")
    lookups = snapshot(
        two_sided_salted_join(snapshot(probes), members, ["id"]).select(
            "src", "dst", "sizes", larger_id, "item"
        )
    )
    matches = salted_join(
        lookups, members.df.select("id", "item"), ["id", "item"], "left_semi"
    )
    return matches.groupBy("src", "dst").agg(
        F.count("*").alias("shared"), (F.max("sizes") - F.count("*")).alias("either")
    )


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


@tidy
def mirror_pairs(
    edges: DataFrame, threshold: Fraction = Fraction(4, 5), least_targets: int = 5
) -> DataFrame:
    """Return all pairs ``src < dst`` whose target sets have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering: with each set sorted by ascending target frequency, the prefixes of two
    similar sets must overlap, which avoids generating candidate pairs from frequent targets.
    """
    links = snapshot(simple_edges(edges).toDF("id", "item"))
    sets = group_identical_sets(links.df)
    representatives = sets.df.filter(F.col("id") == F.col("representative"))
    eligible_sets = representatives.filter(F.col("size") >= least_targets).select(
        "id", "size"
    )
    members = snapshot(salted_join(links, eligible_sets, ["id"]))
    popularity = members.df.groupBy("item").agg(F.count("*").alias("popularity"))
    with_popularity = materialize(salted_join(members, popularity, ["item"]))
    ordered = number_rows(with_popularity, ["popularity", "item"], "pos", by=["id"])

    def build_prefixes(side: str, min_overlap: Fraction) -> Snapshot:
        remaining = F.col("size") - F.col("pos")
        rows = ordered.filter(
            _meets_threshold(remaining, F.col("size"), min_overlap)
            & (F.col("popularity") > 1)
        )
        return snapshot(
            rows.select("item", "id", "size", remaining).toDF(
                "item", side, f"{side}_size", f"{side}_rest"
            )
        )

    candidates = two_sided_salted_join(
        build_prefixes("src", 2 * threshold / (1 + threshold)),
        build_prefixes("dst", threshold),
        ["item"],
    )
    src_size = F.col("src_size")
    dst_size = F.col("dst_size")
    smaller_first = (src_size < dst_size) | (
        (src_size == dst_size) & (F.col("src") < F.col("dst"))
    )
    can_qualify = _meets_threshold(
        F.least("src_rest", "dst_rest"),
        src_size + dst_size,
        threshold / (1 + threshold),
    )
    overlaps = count_shared_items(
        candidates.filter(smaller_first & can_qualify), links, sets
    )
    similar = overlaps.filter(
        _meets_threshold(F.col("shared"), F.col("either"), threshold)
    )

    group_pairs = snapshot(
        similar.union(eligible_sets.select("id", "id", "size", "size"))
    )
    group_members = snapshot(sets.df.select("representative", "id"))
    src_expanded = snapshot(
        two_sided_salted_join(group_pairs, group_members.renamed("src", "one"), ["src"])
    )
    pairs = two_sided_salted_join(
        src_expanded, group_members.renamed("dst", "other"), ["dst"]
    )
    return pairs.filter(
        (F.col("src") != F.col("dst")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("src"),
        F.greatest("one", "other").alias("dst"),
        "shared",
        (F.col("shared") / F.col("either")).alias("jaccard"),
    )
