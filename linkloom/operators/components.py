"""Weakly and strongly connected components, and the bow-tie decomposition of a web graph."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import stars
from linkloom.operators.floods import lowest_labels, lowest_packed_labels
from linkloom.operators.graph import (
    to_bidirectional_edges,
    distinct_edges,
    drop_self_links,
    to_undirected_edges,
    vertices,
)
from linkloom.operators.packed import PackedGraph, should_pack, packed_graph, store_arcs
from linkloom.operators.skew import attach_ends, hot_key_rows, salted_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot, tidy

_MIN_LONG = -(2**63)

# Pickle by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(stars)


def _assign_component_ids(labels: DataFrame) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, component, component_size)``, identifying components by their minimum id."""
    labels_snapshot = snapshot(labels)
    components = labels_snapshot.df.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels_snapshot, components, ["label"]).select(
        "id", "component", "component_size"
    )


def _fill_missing_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )


def _contract_to_stars(
    edges: DataFrame, seed: int, chunk_bytes: float = 64 << 20
) -> Snapshot:
    """Contract each partition's edges to star graphs, preserving connectivity without a shuffle."""
    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    pairs = edges.select("src", "dst")
    contract_partition = partial(stars.star_batches, chunk_bytes=chunk_bytes)
    return snapshot(
        pairs.withColumns(priorities).mapInArrow(contract_partition, pairs.schema)
    )


@tidy
def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(id, label)``, labeling each weak component with a representative vertex, which may itself have no row.

    Each partition first contracts its edges to stars. Every vertex then merges into the neighbor, or
    itself, with the lowest hash, and the process repeats on the contracted graph with a new seed. Each
    iteration removes a constant fraction of the vertices, so the iteration count is logarithmic even for
    long chains. Once the edge count is within the hot key threshold, a single task processes the rest.
    """
    contracted = _contract_to_stars(edges, seed=0)
    merge_maps = []
    while contracted.rows > hot_key_rows(edges.sparkSession):
        candidates = (
            to_bidirectional_edges(contracted.df)
            .select("src", F.explode(F.array("src", "dst")))
            .toDF("id", "label")
        )
        min_hash_label = F.min_by("label", F.xxhash64(F.lit(len(merge_maps)), "label"))
        merge_maps.append(
            snapshot(candidates.groupBy("id").agg(min_hash_label.alias("label")))
        )
        merged = (
            attach_ends(contracted, merge_maps[-1].df)
            .select("src_label", "dst_label")
            .toDF("src", "dst")
        )
        previous = contracted
        contracted = _contract_to_stars(
            to_undirected_edges(merged), seed=len(merge_maps)
        )
        previous.drop()

    labels = _contract_to_stars(
        contracted.df.coalesce(1), len(merge_maps), math.inf
    ).df.toDF("id", "label")
    for merge_map in reversed(merge_maps):
        resolved = salted_join(
            merge_map, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = resolved.select("id", F.coalesce("final", "label").alias("label"))
    return labels


@tidy
def weak_components(edges: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return weakly connected components as ``(id, component, component_size)``, for ``members`` or all endpoints."""
    return _assign_component_ids(
        _fill_missing_labels(
            vertices(edges) if members is None else members, component_labels(edges)
        )
    )


def _compute_degree_products(edges: DataFrame) -> DataFrame:
    """Return ``(id, ways)``, where ``ways`` is the vertex's in-degree times its out-degree."""
    degree_product = F.count_if("forward").cast("double") * F.count_if(
        ~F.col("forward")
    )
    return (
        to_bidirectional_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(degree_product.alias("ways"))
    )


def _select_pivot(degree_products: DataFrame) -> int:
    """Return the vertex with the highest degree product, which is very likely in the largest SCC."""
    return degree_products.orderBy(F.desc("ways"), "id").first().id


@dataclass(frozen=True)
class _DataFrameTraversal:
    """Traversal operations on a graph stored as a DataFrame of distinct ``edges``."""

    edges: Snapshot

    def vertices(self) -> DataFrame:
        return vertices(self.edges.df)

    def ways_through(self) -> DataFrame:
        return _compute_degree_products(drop_self_links(self.edges.df))

    def attach_ends(self, labels: DataFrame) -> DataFrame:
        return attach_ends(self.edges, labels)

    def flood(self, seed_labels: DataFrame) -> DataFrame:
        bidirectional_seeds = seed_labels.select(
            F.explode(F.lit([True, False])).alias("forward"), "id", "label"
        )
        return lowest_labels(
            to_bidirectional_edges(self.edges.df), bidirectional_seeds, by=["forward"]
        )


@dataclass(frozen=True)
class _PackedTraversal:
    """Traversal operations on a large graph that is packed once per direction and never reshuffled."""

    forward: PackedGraph
    backward: PackedGraph

    def vertices(self) -> DataFrame:
        return self.forward.vertices()

    def ways_through(self) -> DataFrame:
        degrees = self.forward.out_degrees().union(self.backward.out_degrees())
        return degrees.groupBy("id").agg(F.product("degree").alias("ways"))

    def attach_ends(self, labels: DataFrame) -> DataFrame:
        return self.forward.attach_ends(labels)

    def flood(self, seed_labels: DataFrame) -> DataFrame:
        forward_labels, backward_labels = (
            lowest_packed_labels(graph, seed_labels)
            for graph in (self.forward, self.backward)
        )
        return forward_labels.withColumn("forward", F.lit(True)).union(
            backward_labels.withColumn("forward", F.lit(False))
        )


_Traversal = _DataFrameTraversal | _PackedTraversal


@contextmanager
def _open_traversal(arcs: Snapshot, are_distinct: bool = True) -> Iterator[_Traversal]:
    """Yield a bidirectional traversal over arcs returned by :func:`store_arcs`."""
    if not should_pack(arcs):
        yield _DataFrameTraversal(
            arcs if are_distinct else snapshot(distinct_edges(arcs.df))
        )
        return
    reversed_arcs = arcs.renamed("dst", "src")
    with packed_graph(arcs, repeats=False) as forward, packed_graph(
        reversed_arcs, repeats=False
    ) as backward:
        yield _PackedTraversal(forward, backward)


def _propagate_min_labels(graph: _Traversal, seed_labels: DataFrame) -> DataFrame:
    """Return ``(id, up, down)``: the minimum seed label upstream and downstream of each vertex, including its own."""
    min_upstream, min_downstream = (
        F.min(F.when(F.col("forward") == is_forward, F.col("label")))
        for is_forward in (True, False)
    )
    return (
        graph.flood(seed_labels)
        .groupBy("id")
        .agg(min_upstream.alias("up"), min_downstream.alias("down"))
    )


def _run_scc_pass(graph: _Traversal, is_first: bool) -> tuple[DataFrame, Snapshot]:
    """Run one pass of :func:`_compute_scc_labels`; return the resolved labels and the edges that may be in other SCCs."""
    degree_products = snapshot(graph.ways_through())
    if not degree_products.rows:
        empty_labels = degree_products.df.select("id", F.col("id").alias("label"))
        return empty_labels, store_arcs(empty_labels.toDF("src", "dst"))
    pivot = F.lit(_select_pivot(degree_products.df)).cast("long")
    # Hashing one 64-bit value is a bijection, so priorities are unique. The pivot gets the lowest.
    priority = (
        F.xxhash64(pivot, "id")
        .bitwiseXOR(F.xxhash64(pivot, pivot))
        .bitwiseXOR(_MIN_LONG)
    )
    seed_vertices = (
        degree_products.df.filter(F.col("id") == pivot)
        if is_first
        else degree_products.df
    )
    propagated = _propagate_min_labels(
        graph, seed_vertices.withColumn("label", priority)
    )
    vertex_state = snapshot(degree_products.df.join(propagated, "id", "left"))
    is_resolved = F.coalesce(F.col("up") == F.col("down"), F.lit(False))
    roots = vertex_state.df.filter(is_resolved & (F.col("up") == priority)).select(
        "up", F.col("id").alias("label")
    )
    resolved_labels = (
        salted_join(vertex_state, roots, ["up"])
        .filter(is_resolved)
        .select("id", "label")
    )
    # 0 is a safe sentinel: labels are null only in the first pass, whose single priority is nonzero.
    unresolved_vertices = (
        vertex_state.df.filter(~is_resolved & (F.col("ways") > 0))
        .select("id", "up", "down")
        .fillna(0, ["up", "down"])
    )
    candidate_edges = graph.attach_ends(unresolved_vertices).filter(
        "src_up = dst_up AND src_down = dst_down"
    )
    return resolved_labels, _trim_sources_and_sinks(drop_self_links(candidate_edges))


def _compute_scc_labels(graph: _Traversal) -> DataFrame:
    """Return ``(id, label)`` for at least the vertices on cycles; the label is a vertex id in the same SCC.

    The minimum priority is propagated forward and backward. A vertex that gets the same priority from
    both directions is in the same SCC as that priority's vertex. Edges whose endpoints get different labels
    cannot be on a cycle and are dropped, splitting the rest into smaller subgraphs processed in parallel.
    The first pass only removes the giant component, which needs just one seed vertex.
    """
    scc_labels, remaining = _run_scc_pass(graph, is_first=True)
    while remaining.rows:
        with _open_traversal(remaining) as subgraph:
            pass_labels, remaining = _run_scc_pass(subgraph, is_first=False)
        scc_labels = scc_labels.union(pass_labels)
    return scc_labels


def _trim_sources_and_sinks(edges: DataFrame) -> Snapshot:
    """Drop edges incident to source or sink vertices until an iteration removes less than 20% of the edges.

    Graphs large enough to pack are not trimmed: another pass over packed blocks is cheaper than row-level joins.
    """
    remaining = store_arcs(edges)
    while remaining.rows and not should_pack(remaining):
        internal_vertices = (
            _compute_degree_products(remaining.df)
            .filter(F.col("ways") > 0)
            .select("id")
        )
        previous = remaining
        remaining = store_arcs(attach_ends(remaining, internal_vertices))
        previous.drop()
        if remaining.rows > 0.8 * previous.rows:
            break
    return remaining


@tidy
def strong_components(arcs: DataFrame) -> DataFrame:
    """Return strongly connected components (SCCs) as ``(id, component, component_size, is_trap)``.

    Requires 64-bit ids. A spider trap is a component with at least one internal arc and no outgoing arcs.
    """
    with _open_traversal(store_arcs(arcs), are_distinct=False) as graph:
        components = snapshot(
            _assign_component_ids(
                _fill_missing_labels(graph.vertices(), _compute_scc_labels(graph))
            )
        )
        trap_flags = materialize(
            graph.attach_ends(components.df.select("id", "component"))
            .groupBy(F.col("src_component").alias("component"))
            .agg(
                F.bool_and(F.col("src_component") == F.col("dst_component")).alias(
                    "is_trap"
                )
            )
        )
    flagged = salted_join(components, trap_flags, ["component"], "left").fillna(
        False, "is_trap"
    )
    return flagged.select("id", "component", "component_size", "is_trap")


def _classify_bow_tie_regions(
    graph: _Traversal, components: DataFrame, pivot: int
) -> DataFrame:
    """Assign bow-tie regions with the SCC of ``pivot`` as the core; ``components`` holds the weak components."""
    pivot_df = components.filter(F.col("id") == pivot)
    reachability = _propagate_min_labels(
        graph, pivot_df.select("id", F.lit(0).alias("label"))
    )
    reachable_from_pivot = F.col("up").isNotNull()
    reaches_pivot = F.col("down").isNotNull()
    region = (
        F.when(reachable_from_pivot & reaches_pivot, "core")
        .when(reaches_pivot, "in")
        .when(reachable_from_pivot, "out")
        .when(F.col("component") == pivot_df.first().component, "attached")
        .otherwise("disconnected")
    )
    return materialize(
        components.join(reachability, "id", "left").select("id", region.alias("region"))
    )


@tidy
def bow_tie_regions(arcs: DataFrame) -> DataFrame:
    """Return the bow-tie regions ``(id, region)`` around the largest SCC of a graph with 64-bit ids.

    Every other SCC lies within a single region, so the pivot's SCC must be the largest if it has more
    vertices than each other region. All SCCs are computed only when that check fails.
    """
    edges = store_arcs(distinct_edges(arcs))
    if not edges.rows:
        return vertices(edges.df).withColumn("region", F.lit("core"))
    components = materialize(weak_components(arcs))
    with _open_traversal(edges) as graph:
        regions = _classify_bow_tie_regions(
            graph, components, _select_pivot(_compute_degree_products(edges.df))
        )
        region_sizes = dict(regions.groupBy("region").count().collect())
        core_size = region_sizes.pop("core")
        if all(size < core_size for size in region_sizes.values()):
            return regions
        largest_scc = (
            strong_components(edges.df)
            .orderBy(F.desc("component_size"), "component")
            .first()
        )
        return _classify_bow_tie_regions(graph, components, largest_scc.component)
