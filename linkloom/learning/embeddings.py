"""Vertex embeddings using fast random projection (FastRP).

Each vertex is initialized with a hash-derived vector of +1/-1 values. A few lazy random walk steps then
smooth the vectors over the graph, so vertices with similar neighborhoods get similar directions. The
vectors stay distributed throughout; there is no driver-side model that grows with the vertex count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.columns import compute_once
from linkloom.operators.graph import to_bidirectional_edges, distinct_edges
from linkloom.operators.propagation import PLAIN_STATE_BYTES, pinned_graph

_HASH_BITS = 64


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays. For unit-length embeddings, this is their cosine similarity."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def embed_vertices(
    edges: DataFrame, dimensions: int = 32, steps: int = 4, self_weight: float = 0.25
) -> DataFrame:
    """Return ``(id, embedding)`` with a unit vector per vertex, ignoring edge direction and duplicate edges.

    ``self_weight`` is the weight given to a vertex's own vector at each step.
    """
    vector_cols = [f"x{axis}" for axis in range(dimensions)]
    signs = {
        name: F.getbit(
            F.xxhash64(F.lit(axis // _HASH_BITS), "id"), F.lit(axis % _HASH_BITS)
        )
        * 2.0
        - 1.0
        for axis, name in enumerate(vector_cols)
    }
    weight = F.coalesce("share", F.lit(self_weight))
    sums = [F.sum(F.col(name) * weight).alias(name) for name in vector_cols]
    undirected_edges = distinct_edges(
        to_bidirectional_edges(edges.select("src", "dst"))
    )
    with pinned_graph(
        undirected_edges, memory=True, state_bytes=PLAIN_STATE_BYTES + 8 * dimensions
    ) as graph:
        initial_state = graph.vertices().withColumns(signs)
        smoothed = graph.iterate(
            initial_state,
            lambda state: graph.receive(graph.send(state)).agg(*sums),
            steps,
        )
    vectors = smoothed.select("id", F.array(*vector_cols).alias("vector"))
    with_norm = compute_once(vectors, length=F.sqrt(dot("vector", "vector")))
    unit_vector = F.transform(
        "vector",
        lambda value: F.coalesce(F.try_divide(value, "length"), value).cast("float"),
    )
    return with_norm.select("id", unit_vector.alias("embedding"))
