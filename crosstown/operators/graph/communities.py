"""Modularity-based community detection with a parallel Louvain method (Blondel et al., 2008).

Each sweep finds the best neighbouring community for every vertex. Only a seeded sample of the vertices
moves, which keeps neighbours from swapping communities indefinitely. Once the gains level off, each community
is contracted to one vertex and the process repeats on the coarser graph. A sweep uses only joins and partial
aggregations, so neither a high-degree vertex nor a large community is collected into a single task.
"""

from pyspark.sql import DataFrame

from crosstown.operators.frames import aggregate
from crosstown.operators.graph.components import connected_components
from crosstown.operators.graph.structure import Graph
from crosstown.operators.skew import lookup_join
from crosstown.scratch import (
    SizedCheckpoint,
    Checkpoint,
    store,
    checkpoint_lookup,
    checkpoint_state,
)

MOVE_SAMPLE_PERCENT = 65
# A level ends when the estimated remaining gain drops below this fraction of the gain so far, or at the sweep limit.
MIN_GAIN = 0.1
SWEEPS_PER_LEVEL = 12


def louvain_communities(
    graph: Graph, tolerance: float = 0.02, seed: int = 0
) -> DataFrame:
    """Return the vertices with `cid`, the smallest vertex id in their community.

    Edges are unweighted and self-loops are ignored. Every community is internally connected, so an isolated
    vertex forms a singleton. The search stops when the total estimated modularity gain of the remaining moves
    is below `tolerance`. The result is deterministic for a given graph and `seed`.
    """
    edges = graph.edges.select("src", "dst").filter("src != dst")
    arcs = _with_degrees(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (id, target)", "1L AS weight")
    )
    assignments = checkpoint_lookup(
        arcs.frame.filter("id = target").selectExpr("id", "id AS cid")
    )
    while level_assignments := _move_vertices(arcs, tolerance, seed):
        assignments = checkpoint_lookup(
            _relabel(assignments.frame, level_assignments, "cid")
        )
        contracted = aggregate(
            _relabel(arcs.frame, level_assignments, "id", "target"),
            ["id", "target"],
            weight="sum(weight)",
        )
        arcs = _with_degrees(checkpoint_state(contracted).frame)

    # Moving a cut vertex can disconnect its old community. Splitting that into components only increases modularity.
    internal_edges = _with_communities(edges, assignments).filter("src_cid = dst_cid")
    return connected_components(Graph(graph.vertices, internal_edges))


def modularity(edges: DataFrame, assignments: SizedCheckpoint) -> float | None:
    """Return the modularity of the community `assignments` (`id`, `cid`), or None if there are no edges.

    Modularity is the fraction of edges within communities minus the fraction expected by chance.
    """
    endpoints = _with_communities(edges.filter("src != dst"), assignments).selectExpr(
        "explode(array(src_cid, dst_cid)) AS cid", "src_cid = dst_cid AS is_inside"
    )
    communities = aggregate(
        endpoints, ["cid"], inside="count_if(is_inside)", volume="double(count(1))"
    )
    return communities.selectExpr(
        "sum(inside) / sum(volume) - sum(volume * volume) / pow(sum(volume), 2)"
    ).first()[0]


def _with_communities(edges: DataFrame, assignments: SizedCheckpoint) -> DataFrame:
    return _relabel(
        edges.selectExpr("src", "dst", "src AS src_cid", "dst AS dst_cid"),
        assignments,
        "src_cid",
        "dst_cid",
    )


def _relabel(
    frame: DataFrame, assignments: SizedCheckpoint, *columns: str
) -> DataFrame:
    """Replace the vertex ids in `columns` with their community ids."""
    for column in columns:
        labels = SizedCheckpoint(
            assignments.frame.selectExpr(f"id AS {column}", "cid AS label"),
            assignments.measures,
        )
        frame = (
            lookup_join(frame, labels, [column])
            .drop(column)
            .withColumnRenamed("label", column)
        )
    return frame


def _with_degrees(arcs: DataFrame) -> Checkpoint:
    """Add the weighted `degree` of each `id`, and give every vertex a self-loop holding its internal edge weight."""
    degrees = checkpoint_lookup(
        aggregate(
            arcs, ["id"], degree="sum(weight)", inner="sum(if(id = target, weight, 0))"
        )
    )
    self_loops = degrees.frame.selectExpr(
        "id", "id AS target", "inner AS weight", "degree"
    )
    external_arcs = lookup_join(arcs.filter("id != target"), degrees, ["id"]).drop(
        "inner"
    )
    return store(
        external_arcs.unionByName(self_loops), ends="sum(if(id = target, degree, 0))"
    )


def _move_vertices(
    arcs: Checkpoint, tolerance: float, seed: int
) -> SizedCheckpoint | None:
    """Run the local moving phase, starting from singleton communities.

    Return the best assignments (`id`, `cid`) found, or None if no sweep improves modularity.
    """
    if not arcs.rows:
        return None
    state = checkpoint_lookup(
        arcs.frame.filter("id = target").selectExpr("id", "degree", "id AS next_cid")
    )
    best_state, best_gain = None, 0.0
    for sweep in range(1, SWEEPS_PER_LEVEL + 1):
        next_state = _sweep(
            arcs,
            state,
            f"pmod(xxhash64({seed:d}, {sweep}, id), 100) < {MOVE_SAMPLE_PERCENT}",
        )
        state = checkpoint_state(
            next_state, sweep, gained="sum(fit)", promised="2 * sum(rise)"
        )
        # Simultaneous moves can cancel out each other's gains, so the last state is not necessarily the best.
        if (gain := round(state.measures["gained"], 12)) > best_gain:
            best_state, best_gain = state, gain
        if state.measures["promised"] < max(tolerance, MIN_GAIN * gain):
            break
    return best_state


def _sweep(arcs: Checkpoint, state: SizedCheckpoint, move_condition: str) -> DataFrame:
    """Compute each vertex's `cid`, `next_cid`, current score (`fit`) and best available score increase (`rise`).

    `fit` sums to the modularity gain over singleton communities. A single move adds twice its `rise` to modularity.
    """
    total_degree = f"{arcs.measures['ends']}D"
    assignments = state.frame.selectExpr("id AS target", "next_cid AS cid", "degree")
    # Reuse the state's known size as an upper bound for both lookup tables.
    volumes = SizedCheckpoint(
        aggregate(assignments, ["cid"], volume="sum(degree)"), state.measures
    )
    targets = SizedCheckpoint(
        lookup_join(assignments.drop("degree"), volumes, ["cid"]), state.measures
    )
    candidates = aggregate(
        lookup_join(arcs.frame, targets, ["target"]),
        ["id", "degree", "cid", "volume"],
        weight="sum(if(id = target, 0, weight))",
        is_own="any(id = target)",
    ).selectExpr(
        "*",
        f"(weight - degree / {total_degree} * (volume - if(is_own, degree, 0))) / {total_degree} AS fit",
    )
    best_moves = aggregate(
        candidates,
        ["id", "degree"],
        cid="max(cid) FILTER (WHERE is_own)",
        fit="max(fit) FILTER (WHERE is_own)",
        best="max(struct(fit, is_own, cid))",
    )
    return best_moves.selectExpr(
        "id",
        "degree",
        "cid",
        "fit",
        "best.fit - fit AS rise",
        f"if({move_condition}, best.cid, cid) AS next_cid",
    )
