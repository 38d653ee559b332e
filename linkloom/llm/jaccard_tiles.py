"""Candidate verification for the Jaccard join: compute the exact links within pairs of families.

Each family is split into tiles of bounded size, and each set's overlaps are derived from those of its tile's pivot.
Comparing two tiles emits a spanning forest and link counts instead of the full edge list.

Throughout, ``members`` has columns ``(set_id, copies, size, family, text)`` and ``families`` has ``(one, other)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, map_batches
from linkloom.llm.ragged import RaggedArray, lengths_to_offsets
from linkloom.llm.set_skipping import Tile
from linkloom.llm.shingles import SimilarityConfig, build_shingle_sets
from linkloom.operators.components import component_labels
from linkloom.operators.skew import HOT_KEY_ROWS, HotKeys, lookup_join
from linkloom.operators.stars import find_component_roots
from linkloom.runtime.scratch import Snapshot, materialize, snapshot
from linkloom.runtime.session import sql_settings

_TILE_SHINGLES = 1 << 19
_TILE_PAIRS_PER_TASK = 1_000
_TILE_SCHEMA = "family long, tile_no long, spread double, content struct<sets binary, pivot binary, changes binary>"


def _find_large_families(members: DataFrame, similarity: SimilarityConfig) -> Snapshot:
    """Return ``(family, tiles)`` for the families that need more than one tile."""
    n_tiles = F.ceil(
        F.greatest(F.count("*") / similarity.tile_sets, F.sum("size") / _TILE_SHINGLES)
    )
    return snapshot(
        members.groupBy("family").agg(n_tiles.alias("tiles")).filter("tiles > 1")
    )


def _with_tile_count(df: DataFrame, large_families: Snapshot, family: str) -> DataFrame:
    tile_counts = large_families.df.toDF(family, f"{family}_tiles")
    return lookup_join(df, tile_counts, large_families.rows, [family], "left").fillna(
        1, f"{family}_tiles"
    )


def _build_tiles(members: DataFrame, large_families: Snapshot, width: int) -> DataFrame:
    """Build tiles with their ``spread``: the mean number of shingles by which their sets differ from the pivot."""

    def encode(tile_members: pa.StructArray) -> tuple[float, tuple]:
        tile = Tile.of(
            build_shingle_sets(RaggedArray.of_bytes(tile_members.field("text")), width)
        )
        sets = np.array(
            [
                tile_members.field("set_id"),
                tile_members.field("copies"),
                tile.changes.lengths,
            ],
            "<i8",
        )
        return tile.changes.lengths.mean(), (
            sets.tobytes(),
            tile.pivot.tobytes(),
            tile.changes.values.tobytes(),
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["family"], batch["tile_no"], *zip(
                *(encode(tile_members.values) for tile_members in batch["sets"])
            )

    tile_no = F.pmod(F.xxhash64("set_id"), F.col("family_tiles")).alias("tile_no")
    by_tile = _with_tile_count(members, large_families, "family").groupBy(
        "family", tile_no
    )
    return map_batches(
        by_tile.agg(F.collect_list(F.struct("set_id", "copies", "text")).alias("sets")),
        process_batches,
        _TILE_SCHEMA,
    )


def compare_tiles(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each pair of tile contents and return ``(set_id, joins, n_links)`` for every linked set.

    ``joins`` is the set's component root within that pair. If the second tile is null, the first is compared with itself.
    """

    def decode(content: dict) -> tuple[np.ndarray, np.ndarray, Tile]:
        ids, copies, lengths = np.frombuffer(content["sets"], "<i8").reshape(3, -1)
        pivot, changes = (
            np.frombuffer(content[name], np.uint64) for name in ("pivot", "changes")
        )
        return (
            ids,
            copies,
            Tile(pivot, RaggedArray(changes, lengths_to_offsets(lengths))),
        )

    def compare(left: dict, right: dict | None) -> np.ndarray:
        ids, copies, tile = decode(left)
        right_ids, right_copies, right_tile = (
            decode(right) if right else (ids, copies, tile)
        )
        adjacency = tile.links(right_tile, threshold)
        rows, columns = np.nonzero(adjacency)
        n_links = adjacency @ right_copies
        if right:
            ids, n_links, columns = (
                np.append(ids, right_ids),
                np.append(n_links, copies @ adjacency),
                columns + len(ids),
            )
        return np.array(
            [ids, ids[find_component_roots(len(ids), rows, columns)], n_links]
        )[:, n_links > 0]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield np.hstack(
                [
                    compare(left.as_py(), right.as_py())
                    for left, right in zip(*batch.columns)
                ]
            )

    return map_batches(pairs, process_batches, "set_id long, joins long, n_links long")


def _all_tile_pairs(families: DataFrame) -> DataFrame:
    left_tiles = families.withColumn(
        "one_no", F.expr("explode(sequence(0, one_tiles - 1))")
    )
    right_tile_no = F.expr(
        "explode(sequence(if(one = other, one_no, 0), other_tiles - 1))"
    )
    return left_tiles.repartition("one", "one_no", "other").withColumn(
        "other_no", right_tile_no
    )


def _central_tile_pairs(
    families: DataFrame, tiles: DataFrame, large_families: Snapshot
) -> DataFrame:
    """Pair each tile of the larger family with the other's lowest-spread tile (all pairs if it has only one)."""
    large_family_tiles = lookup_join(
        tiles.drop("content"),
        large_families.df,
        large_families.rows,
        ["family"],
        "semi",
    )
    centers = large_family_tiles.groupBy("family").agg(
        F.min_by("tile_no", F.struct("spread", "tile_no"))
    )
    left_tiles = families.selectExpr(
        "if(one_tiles < other_tiles, other, one) AS one",
        "if(one_tiles < other_tiles, one, other) AS other",
        "explode(sequence(0, greatest(one_tiles, other_tiles) - 1)) AS one_no",
    )
    return lookup_join(
        left_tiles,
        centers.toDF("other", "other_no"),
        large_families.rows,
        ["other"],
        "left",
    ).fillna(0, "other_no")


def _links(
    members: DataFrame,
    families: DataFrame,
    similarity: SimilarityConfig,
    large_families: Snapshot,
    all_pairs: bool,
) -> DataFrame:
    tiles = snapshot(_build_tiles(members, large_families, similarity.width))
    with_counts = _with_tile_count(
        _with_tile_count(families, large_families, "one"), large_families, "other"
    )
    candidates = (
        _all_tile_pairs(with_counts)
        if all_pairs
        else _central_tile_pairs(with_counts, tiles.df, large_families)
    )
    pairs = materialize(
        candidates.filter("one != other or one_no != other_no").select(
            "one", "one_no", "other", "other_no"
        )
    )
    with sql_settings(members.sparkSession, {HOT_KEY_ROWS: _TILE_PAIRS_PER_TASK}):
        hot_keys_by_side = {
            side: HotKeys.find(pairs, [side, f"{side}_no"]) for side in ("one", "other")
        }
    for side, hot_keys in hot_keys_by_side.items():
        pairs = hot_keys.join(
            pairs, tiles.df.drop("spread").toDF(*hot_keys.keys, f"{side}_content")
        )
    contents = pairs.select("one_content", "other_content").union(
        tiles.df.select("content", F.lit(None))
    )
    links = materialize(compare_tiles(contents, similarity.exact_threshold))
    tiles.drop()
    return links


def with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``set_id`` with its connected ``component``, identified by the id of one of its sets."""
    labels = component_labels(
        links.filter("set_id != joins").select("set_id", "joins").toDF("src", "dst")
    )
    labelled = sets.join(labels.toDF("set_id", "component"), "set_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "set_id"))


def all_links(
    members: DataFrame, families: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run :func:`compare_tiles` on all candidate tile pairs, counting every link once."""
    return _links(
        members,
        families,
        similarity,
        _find_large_families(members, similarity),
        all_pairs=True,
    )


def connecting_links(
    members: DataFrame, families: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run :func:`compare_tiles` on enough tile pairs to determine the connected components.

    In a large family, each tile is first compared only with the most central tile, which contains the original
    document, if any. Sets connected in this pass are not compared again, so a group of duplicates takes linear time.
    """
    large_families = _find_large_families(members, similarity)
    links = _links(members, families, similarity, large_families, all_pairs=False)
    if not large_families.rows:
        return links
    unresolved = snapshot(
        with_components(
            lookup_join(
                members, large_families.df, large_families.rows, ["family"], "semi"
            ),
            links,
        )
    )
    large_components = snapshot(
        unresolved.df.groupBy("component")
        .count()
        .filter(F.col("count") > similarity.tile_sets)
    )

    # Split each family into one subfamily per large component, plus one for the remaining sets.
    component = F.when(F.col("count").isNotNull(), F.col("component"))
    new_columns = {
        "origin": F.col("family"),
        "family": F.xxhash64("family", component),
        "component": component,
    }
    regrouped = lookup_join(
        unresolved.df, large_components.df, large_components.rows, ["component"], "left"
    ).withColumns(new_columns)
    subfamilies = regrouped.select("origin", F.struct("family", "component")).distinct()
    subfamily_pairs = families.join(subfamilies.toDF("one", "a"), "one").join(
        subfamilies.toDF("other", "b"), "other"
    )
    unconnected = subfamily_pairs.filter(
        "a.component is null or not a.component <=> b.component"
    )
    canonical_pairs = unconnected.selectExpr(
        "least(a.family, b.family) AS one", "greatest(a.family, b.family) AS other"
    )
    pairs = snapshot(canonical_pairs.distinct())
    return (
        links.union(all_links(regrouped, pairs.df, similarity)) if pairs.rows else links
    )
