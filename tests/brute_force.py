"""Single-machine reference implementations of the algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict

import numpy as np

Weights = dict[tuple, float]


def neighbours(edges: Weights) -> dict:
    adjacency = defaultdict(Counter)
    for (source, target), weight in edges.items():
        adjacency[source][target] += weight
        adjacency[target][source] += weight
    return dict(adjacency)


def connected_components(edges: Weights) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency, components = neighbours(edges), {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += adjacency[node]
    return components


def pagerank(edges: set[tuple], iterations: int = 20, damping: float = 0.85) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = {
            node: (1 - damping + damping * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            next_scores[target] += damping * scores[source] / out_degree[source]
        scores = next_scores
    return scores


def personalized_pagerank(
    edges: Weights, seed_node: str, iterations: int = 20, damping: float = 0.85
) -> dict:
    adjacency = neighbours(edges)
    if seed_node not in adjacency:
        return {}
    scores = dict.fromkeys(adjacency, 0.0) | {seed_node: 1.0}
    for _ in range(iterations):
        next_scores = dict.fromkeys(adjacency, 0.0) | {seed_node: 1 - damping}
        for node, edge_weights in adjacency.items():
            strength = edge_weights.total()
            for neighbour, weight in edge_weights.items():
                next_scores[neighbour] += damping * scores[node] * weight / strength
        scores = next_scores
    return scores


def modularity(edges: Weights, community: dict) -> float:
    total_weight = sum(edges.values())
    internal_weight = 0
    volume = Counter()
    for (source, target), weight in edges.items():
        volume[community[source]] += weight
        volume[community[target]] += weight
        internal_weight += weight * (community[source] == community[target])
    return internal_weight / total_weight - sum(
        (weight / 2 / total_weight) ** 2 for weight in volume.values()
    )


def louvain(edges: Weights) -> dict:
    """Move nodes between communities until modularity stops improving, then recurse on the aggregated graph."""
    adjacency = neighbours(edges)
    strength = {node: edge_weights.total() for node, edge_weights in adjacency.items()}
    total_strength = sum(strength.values())
    volume = dict(strength)
    community = {node: node for node in adjacency}
    changed = True
    while changed:
        changed = False
        for node in sorted(adjacency):
            weights = Counter({community[node]: 0})
            for neighbour, weight in adjacency[node].items():
                weights[community[neighbour]] += weight * (neighbour != node)
            volume[community[node]] -= strength[node]
            best_label = max(
                weights,
                key=lambda label: weights[label] * total_strength
                - volume[label] * strength[node],
            )
            volume[best_label] += strength[node]
            changed |= best_label != community[node]
            community[node] = best_label
    if len(set(community.values())) == len(community):
        return community
    aggregated_edges = Counter()
    for (source, target), weight in edges.items():
        aggregated_edges[community[source], community[target]] += weight
    parent_community = louvain(aggregated_edges)
    return {node: parent_community[label] for node, label in community.items()}


def within_cluster_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def best_k_means_cost(
    points: np.ndarray, num_clusters: int, num_runs: int = 10
) -> float:
    """Run k-means++ to convergence ``num_runs`` times and return the lowest cost."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            min_sq_dists = ((points[:, None] - centroids) ** 2).sum(2).min(1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        labels, prev_labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(
            1
        ), None
        while not np.array_equal(labels, prev_labels):
            centroids = np.array(
                [points[labels == label].mean(0) for label in np.unique(labels)]
            )
            labels, prev_labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(
                1
            ), labels
        costs.append(within_cluster_cost(points, labels))
    return min(costs)
