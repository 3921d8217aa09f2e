"""Reference modularity and sequential Louvain implementations for an edge list without self-loops."""

from collections import Counter, defaultdict


def modularity(edges, community):
    volumes = Counter(community[vertex] for edge in edges for vertex in edge)
    internal_edges = sum(community[a] == community[b] for a, b in edges)
    return internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def louvain(edges):
    """Return the community of every non-isolated vertex."""
    community = {vertex: vertex for edge in edges for vertex in edge}
    while True:
        weights = defaultdict(Counter)
        for a, b in edges:
            weights[community[a]][community[b]] += 1
            weights[community[b]][community[a]] += 1
        merged = _run_local_moves(weights, 2 * len(edges))
        if len(set(merged.values())) == len(merged):
            return community
        community = {vertex: merged[label] for vertex, label in community.items()}


def _run_local_moves(weights, total_degree):
    community = {vertex: vertex for vertex in weights}
    volumes = {vertex: edge_weights.total() for vertex, edge_weights in weights.items()}
    previous = None
    while community != previous:
        previous = dict(community)
        for vertex, edge_weights in weights.items():
            degree = edge_weights.total()
            volumes[community[vertex]] -= degree
            candidate_weights = Counter({community[vertex]: 0})
            for neighbour in edge_weights.keys() - {vertex}:
                candidate_weights[community[neighbour]] += edge_weights[neighbour]
            gains = (
                (
                    total_degree * weight - degree * volumes[target],
                    target == community[vertex],
                    target,
                )
                for target, weight in candidate_weights.items()
            )
            community[vertex] = max(gains)[-1]
            volumes[community[vertex]] += degree
    return community
