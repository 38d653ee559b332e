"""Near-duplicate detection with an exact Jaccard self-join on word shingles.

An index of each document's rarest shingles is probed with block skipping to generate candidate family pairs
(:mod:`linkloom.llm.jaccard_index`). Only those families' texts are fetched, and their shingle sets are compared
as deltas from pivot sets (:mod:`linkloom.llm.jaccard_tiles`). Identical sets are deduplicated before comparison.
Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.jaccard_index import find_candidate_family_pairs, build_set_signatures
from linkloom.llm.jaccard_tiles import all_links, connecting_links, with_components
from linkloom.llm.shingles import SimilarityConfig
from linkloom.llm.tables import filter_by_verdicts, mark_first_per_group, row_key
from linkloom.operators.skew import lookup_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot, tidy


def _distinct_sets(signatures: Snapshot) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a row key for fetching its text."""
    min_exprs = (F.min(name).alias(name) for name in ("row_key", "family", "size"))
    by_digest = signatures.df.filter("size > 0").groupBy("digest")
    return by_digest.agg(
        F.min("serial").alias("set_id"), F.count("*").alias("copies"), *min_exprs
    )


def _fetch_members(
    docs: DataFrame, sets: DataFrame, family_pairs: Snapshot
) -> DataFrame:
    families = family_pairs.df.select(
        F.explode(F.array("one", "other")).alias("family")
    ).distinct()
    candidate_sets = snapshot(
        lookup_join(
            sets.drop("digest"), families, 2 * family_pairs.rows, ["family"], "semi"
        )
    )
    return lookup_join(
        docs.select(row_key(), "text"),
        candidate_sets.df,
        candidate_sets.rows,
        ["row_key"],
    ).distinct()


def _similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, find_links: Callable[..., DataFrame]
) -> DataFrame:
    """Compute each row's ``size`` and ``n_links``, and mark the first row of each connected component."""
    signatures = build_set_signatures(docs, similarity)
    sets = materialize(_distinct_sets(signatures))
    self_pairs = (
        sets.groupBy("family").count().filter("count > 1").select("family", "family")
    )
    family_pairs = snapshot(
        find_candidate_family_pairs(signatures, similarity).union(self_pairs)
    )
    members = snapshot(_fetch_members(docs, sets, family_pairs))
    links = find_links(members.df, family_pairs.df, similarity)
    members.drop()

    linked_sets = with_components(
        links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")), links
    )
    duplicates = snapshot(
        sets.join(linked_sets, "set_id", "left")
        .filter("copies > 1 or component is not null")
        .selectExpr(
            "digest",
            "nvl(component, set_id) AS component",
            "copies - 1 + nvl(n_links, 0) AS n_links",
        )
    )
    labelled = lookup_join(
        signatures.df.drop("prefix"), duplicates.df, duplicates.rows, ["digest"], "left"
    ).selectExpr(
        "row_key",
        "serial",
        "size",
        "nvl(component, serial) AS component",
        "nvl(n_links, 0) AS n_links",
    )
    return mark_first_per_group(snapshot(labelled), "component")


@tidy
def link_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, n_shingles, component_id, n_links)`` for each row.

    ``component_id`` is the smallest id in the row's connected component; ``n_links`` counts its direct matches.

    Full texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width is a single shingle. A null or blank text has no shingles and matches nothing. The similarity
    threshold is inclusive, and duplicate rows match each other. ``component_id`` is null only if every id in
    the component is null. Empty input returns no rows.

    Counting links compares every pair of tiles in a group of distinct near-duplicates. If ``count_links`` is
    false, ``n_links`` is omitted and sets are compared only until they are connected.
    """
    joined = _similarity_join(
        docs, similarity, all_links if count_links else connecting_links
    ).selectExpr(
        "row_key.id AS doc_id",
        "bigint(size) AS n_shingles",
        "first_key.id AS component_id",
        "n_links",
    )
    return joined if count_links else joined.drop("n_links")


@tidy
def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`link_near_copies` component, preserving all columns."""
    return filter_by_verdicts(
        docs, row_key(), _similarity_join(docs, similarity, connecting_links)
    )
