"""Single-machine reference implementations of the graph algorithms, written for clarity rather than speed."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Edges = Iterable[tuple]


def vertex_set(edges: Edges) -> set:
    return {vertex for edge in edges for vertex in edge}


def directed_adjacency(edges: Edges) -> dict:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    return adjacency


def undirected_adjacency(edges: Edges) -> dict:
    symmetric_edges = {
        edge for src, dst in edges if src != dst for edge in ((src, dst), (dst, src))
    }
    return {
        vertex: set(neighbors)
        for vertex, neighbors in directed_adjacency(symmetric_edges).items()
    }


def _distribute_contributions(adjacency: dict, ranks: dict) -> dict:
    contributions = defaultdict(float)
    for src, rank in ranks.items():
        for dst in adjacency.get(src, ()):
            contributions[dst] += rank / len(adjacency[src])
    return contributions


def fixed_iteration_pagerank(
    edges: Edges, iterations: int = 5, reset: float = 0.15
) -> dict:
    adjacency = directed_adjacency(set(edges))
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        ranks = {
            vertex: reset + (1 - reset) * total
            for vertex, total in _distribute_contributions(adjacency, ranks).items()
        }
    return ranks


def converged_pagerank(
    arcs: Edges, tolerance: float = 1e-4, reset: float = 0.15
) -> dict:
    adjacency = directed_adjacency(arcs)
    ranks = Counter()
    deltas = dict.fromkeys(vertex_set(arcs), reset)
    while deltas:
        ranks.update(deltas)
        damped_deltas = {
            vertex: (1 - reset) * delta
            for vertex, delta in deltas.items()
            if delta > tolerance
        }
        deltas = _distribute_contributions(adjacency, damped_deltas)
    return dict(ranks)


def transition_matrix(edges: Edges) -> tuple[list, np.ndarray]:
    """Return the sorted vertices and their random-walk transition matrix."""
    vertices = sorted(vertex_set(edges))
    vertex_index = {vertex: i for i, vertex in enumerate(vertices)}
    matrix = np.zeros((len(vertices), len(vertices)))
    for src, dst in edges:
        matrix[vertex_index[src], vertex_index[dst]] = 1
    return vertices, matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def expected_visits(steps: np.ndarray, damping: float = 0.85) -> np.ndarray:
    """Return the expected visit counts over the first 256 steps of a damped random walk from each vertex."""
    visits = np.eye(len(steps))
    power = damping * steps
    for _ in range(8):
        visits = visits + visits @ power
        power = power @ power
    return visits


def distances(adjacency: dict, source) -> dict:
    distance, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in adjacency.get(vertex, ()):
            if neighbor not in distance:
                distance[neighbor] = distance[vertex] + 1
                queue.append(neighbor)
    return distance


def betweenness(edges: Edges) -> dict:
    """Compute betweenness centrality from all-pairs shortest path lengths and counts."""
    vertices, transitions = transition_matrix(
        {(src, dst) for src, dst in edges if src != dst}
    )
    path_counts = frontier = np.eye(len(vertices))
    distance = np.where(path_counts > 0, 0, np.nan)
    hops = 0
    while (frontier := (frontier @ (transitions > 0)) * (path_counts == 0)).any():
        path_counts, hops = path_counts + frontier, hops + 1
        distance[frontier > 0] = hops
    np.fill_diagonal(distance, np.nan)

    def sum_pair_dependencies(via: int) -> float:
        sources, targets = np.nonzero(
            distance[:, via, None] + distance[via] == distance
        )
        return float(
            np.sum(
                path_counts[sources, via]
                * path_counts[via, targets]
                / path_counts[sources, targets]
            )
        )

    return {
        vertex: sum_pair_dependencies(i) / (len(vertices) * (len(vertices) - 1))
        for i, vertex in enumerate(vertices)
    }


def ball_sizes(edges: Edges) -> list[dict]:
    """Count the vertices that can reach each vertex within 0, 1, 2, ... hops, until convergence."""
    balls = {vertex: 1 << i for i, vertex in enumerate(vertex_set(edges))}
    sizes = []
    while True:
        sizes.append({vertex: ball.bit_count() for vertex, ball in balls.items()})
        next_balls = dict(balls)
        for src, dst in edges:
            next_balls[dst] |= balls[src]
        if next_balls == balls:
            return sizes
        balls = next_balls


def weakly_connected_components(edges: Edges) -> list[set]:
    adjacency = undirected_adjacency(edges)
    unvisited = vertex_set(edges)
    components = []
    while unvisited:
        components.append(set(distances(adjacency, unvisited.pop())))
        unvisited -= components[-1]
    return components


def strongly_connected_components(edges: Edges) -> list[set]:
    """Find strongly connected components with Kosaraju's two-pass algorithm."""
    successors = directed_adjacency(edges)
    predecessors = directed_adjacency((dst, src) for src, dst in edges)
    finish_order, seen = [], set()
    stack = [(vertex, False) for vertex in vertex_set(edges)]
    while stack:
        vertex, is_done = stack.pop()
        if is_done:
            finish_order.append(vertex)
        elif vertex not in seen:
            seen.add(vertex)
            stack += [
                (vertex, True),
                *((neighbor, False) for neighbor in successors.get(vertex, ())),
            ]
    components = []
    for root in reversed(finish_order):
        component, queue = set(), [root]
        for vertex in queue:
            if vertex in seen:
                seen.remove(vertex)
                component.add(vertex)
                queue += predecessors.get(vertex, ())
        if component:
            components.append(component)
    return components


def bow_tie(edges: Edges) -> dict:
    core = min(
        strongly_connected_components(edges),
        key=lambda component: (-len(component), min(component)),
    )
    regions = dict.fromkeys(vertex_set(edges), "disconnected")
    for region, adjacency in [
        ("attached", undirected_adjacency(edges)),
        ("out", directed_adjacency(edges)),
        ("in", directed_adjacency((dst, src) for src, dst in edges)),
    ]:
        regions |= dict.fromkeys(distances(adjacency, min(core)), region)
    return regions | dict.fromkeys(core, "core")


def core_numbers(edges: Edges) -> dict:
    remaining, cores, k = undirected_adjacency(edges), {}, 1
    while remaining:
        low_degree_vertices = [
            vertex for vertex, neighbors in remaining.items() if len(neighbors) <= k
        ]
        for vertex in low_degree_vertices:
            cores[vertex] = k
            for neighbor in remaining.pop(vertex):
                remaining[neighbor].discard(vertex)
        k += not low_degree_vertices
    return cores


def propagated_labels(edges: Edges, steps: int = 5) -> dict:
    adjacency = undirected_adjacency(edges)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(steps):
        votes = {
            vertex: Counter(labels[voter] for voter in [vertex, *neighbors])
            for vertex, neighbors in adjacency.items()
        }
        labels = {
            vertex: min((-count, label) for label, count in counts.items())[1]
            for vertex, counts in votes.items()
        }
    return labels


def modularity(edges: Edges, labels: dict) -> float:
    adjacency = undirected_adjacency(edges)
    volumes = Counter()
    for vertex, neighbors in adjacency.items():
        volumes[labels[vertex]] += len(neighbors)
    internal_degree = sum(
        labels[vertex] == labels[neighbor]
        for vertex, neighbors in adjacency.items()
        for neighbor in neighbors
    )
    total_degree = volumes.total()
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def area_under_roc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    differences = np.subtract.outer(
        np.fromiter(positives, float), np.fromiter(negatives, float)
    )
    return float(np.mean((np.sign(differences) + 1) / 2))
