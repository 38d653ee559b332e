"""Exact co-citation: for each vertex, find the vertices that share the most sources with it.

High-fanout sources, such as directories, must be counted without generating all pairs of their targets. They are
ranked, each target stores the ranks of its high-fanout sources, and shared counts come from intersecting those
lists. With ``m`` edges, up to ``sqrt(m)`` sources are treated as high-fanout. This bounds the list size and limits
every other source to ``sqrt(m)`` or a few hundred targets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import (
    to_bidirectional_edges,
    drop_self_links,
    simple_edges,
)
from linkloom.operators.ordering import number_rows, top_per_group
from linkloom.operators.skew import attach_ends, salted_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot, tidy
from linkloom.runtime.session import get_shuffle_partitions


def _generate_member_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Generate each group's unordered ``(one, other)`` pairs, including self-pairs, from ``(group, size, member)``.

    Groups are split into blocks of about ``block_size`` members, and each pair of blocks is processed independently.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    block_id = F.pmod(F.xxhash64("member"), num_blocks)
    blocks = members.groupBy(
        "group", num_blocks.alias("blocks"), block_id.alias("block")
    )
    # Sort so that a block has the same member order on both sides of the self-join.
    blocks = blocks.agg(F.sort_array(F.collect_list("member")).alias("members"))
    upper_triangle_expr = "explode(sequence(block, blocks - 1)) AS column"
    rows = blocks.selectExpr(
        "group", "block AS row", upper_triangle_expr, "members AS ones"
    )
    columns = blocks.selectExpr(
        "group",
        "explode(sequence(0, block)) AS row",
        "block AS column",
        "members AS others",
    )

    # These rows are few but expensive to process, so their partitions must not be coalesced by size.
    join_keys = ["group", "row", "column"]
    num_partitions = get_shuffle_partitions(members.sparkSession)
    tiles = rows.repartition(num_partitions, *join_keys).join(
        columns.repartition(num_partitions, *join_keys), join_keys
    )
    exploded = tiles.selectExpr(
        "posexplode(ones) AS (pos, one)", "others", "row = column AS is_diagonal"
    )
    return exploded.selectExpr(
        "one", "explode(if(is_diagonal, slice(others, 1, pos + 1), others)) AS other"
    )


def _intersection_size(left_col: str, right_col: str) -> Column:
    return F.array_size(F.array_intersect(left_col, right_col)).cast("long")


def _cocitations_via_low_fanout(citations: DataFrame, block_size: int) -> DataFrame:
    """Return ``(src, dst, shared)`` in both directions for pairs that share a low-fanout source."""
    members = citations.select("src", "fanout", F.struct("dst", "broad")).toDF(
        "group", "size", "member"
    )
    pairs = _generate_member_pairs(members, block_size).filter(
        F.col("one.dst") != F.col("other.dst")
    )
    counts = pairs.groupBy(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    ).count()
    shared = counts.select(
        "one.dst",
        "other.dst",
        F.col("count") + _intersection_size("one.broad", "other.broad"),
    )
    return to_bidirectional_edges(
        shared.toDF("src", "dst", "shared").filter(F.col("shared") > 1)
    ).drop("forward")


def _cocitations_via_high_fanout(
    citations: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return each vertex's top ``(src, dst, shared)`` pairs via high-fanout sources; ``shared`` is a lower bound.

    A pair is fully counted at its lowest-fanout common source, where only higher-fanout sources
    matter. Each source therefore groups its targets into equivalence classes by those sources, and only classes
    are paired: the top source has one class, the next at most two, and duplicate sources add no classes.
    """
    rank_prefix = F.slice(
        "broad", 1, F.array_position("broad", F.col("number")).cast("int")
    )
    targets = snapshot(
        citations.select("number", rank_prefix.alias("broad"), "dst").filter(
            F.array_size("broad") > 1
        )
    )

    # Keep k + 1 rows throughout, because a vertex may appear among its own top matches.
    top_targets = top_per_group(targets.df, ["number", "broad"], ["dst"], k + 1)
    classes = snapshot(
        top_targets.groupBy("number", "broad").agg(
            F.collect_list("dst").alias("firsts")
        )
    )
    with_counts = salted_join(classes, classes.df.groupBy("number").count(), ["number"])
    members = with_counts.select("number", "count", F.struct("broad", "firsts")).toDF(
        "group", "size", "member"
    )
    class_pairs = _generate_member_pairs(members, block_size).toDF("src", "dst")
    candidates = (
        to_bidirectional_edges(
            class_pairs.withColumn(
                "shared", _intersection_size("src.broad", "dst.broad")
            )
        )
        .filter(F.col("forward") | (F.col("src") != F.col("dst")))
        .select("src.broad", "shared", "dst.firsts")
        .filter(F.col("shared") > 1)
        .select("broad", "shared", F.explode("firsts").alias("partner"))
    )
    top_candidates = top_per_group(
        candidates, ["broad"], [F.desc("shared"), "partner"], k + 1
    )
    pairs = salted_join(targets, top_candidates, ["broad"]).select(
        "dst", "partner", "shared"
    )
    return drop_self_links(pairs.toDF("src", "dst", "shared"))


def _with_source_fanout(links: Snapshot, narrow_limit: int) -> Snapshot:
    """Add each link's source ``fanout`` and, for high-fanout sources, the rank ``number`` by descending fanout."""
    fanouts = materialize(links.df.groupBy("src").agg(F.count("*").alias("fanout")))
    ranked = number_rows(
        fanouts.filter(F.col("fanout") > narrow_limit),
        [F.desc("fanout"), "src"],
        "number",
    )
    high_fanout = ranked.filter(F.col("number") < math.isqrt(links.rows)).select(
        "src", F.col("number").cast("int")
    )
    return snapshot(
        salted_join(links, fanouts.join(high_fanout, "src", "left"), ["src"]),
        broad=F.count("number"),
    )


@tidy
def cocited(
    edges: DataFrame, k: int = 5, narrow_limit: int = 256, block_size: int = 1_000
) -> DataFrame:
    """Return ``(id, place, related, shared, jaccard)`` for each vertex's top ``k`` matches by shared source count.

    Matches must share at least two sources. Sources with up to ``narrow_limit`` targets are never treated as
    high-fanout. Neither that threshold nor ``block_size`` affects the result.
    """
    links = _with_source_fanout(snapshot(simple_edges(edges)), narrow_limit)
    high_fanout_ranks = F.sort_array(F.collect_list("number"))
    targets = links.df.groupBy("dst").agg(
        F.count("*").alias("sources"), high_fanout_ranks.alias("broad")
    )
    targets = materialize(targets.filter(F.col("sources") > 1))
    citations = salted_join(links, targets.drop("sources"), ["dst"])

    is_low_fanout = F.col("number").isNull()
    pairs = _cocitations_via_low_fanout(citations.filter(is_low_fanout), block_size)
    if links.metrics["broad"]:
        pairs = pairs.unionByName(
            _cocitations_via_high_fanout(
                citations.filter(~is_low_fanout), k, block_size
            )
        )
        pairs = pairs.groupBy("src", "dst").agg(F.max("shared").alias("shared"))

    top_pairs = snapshot(top_per_group(pairs, ["src"], [F.desc("shared"), "dst"], k))
    joined = attach_ends(top_pairs, targets.select(F.col("dst").alias("id"), "sources"))
    jaccard = F.col("shared") / (
        F.col("src_sources") + F.col("dst_sources") - F.col("shared")
    )
    return joined.select("src", "place", "dst", "shared", jaccard).toDF(
        "id", "place", "related", "shared", "jaccard"
    )
