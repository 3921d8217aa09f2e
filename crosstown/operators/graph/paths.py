"""Shortest paths using multi-source breadth-first search (BFS).

Each source is one bit in a 64-bit `word`, so one row advances 64 searches along an edge and rows are
combined with a bitwise OR before they are shuffled (Then et al., "The more the merrier", 2014).
"""

import math
from functools import cached_property

from pyspark.sql import DataFrame

from crosstown.functions.hashing import in_sample
from crosstown.operators.frames import aggregate, union_all
from crosstown.operators.graph.structure import Graph
from crosstown.scratch import (
    SizedCheckpoint,
    prepare_iterative_join,
    store,
    checkpoint_lookup,
)

LANDMARK_FRACTION = 0.02
LANDMARK_SEED = 1729

HOPS_PER_CHECKPOINT = 4
# Minimum words per core for partitioning by word to balance the load.
WORDS_PER_CORE = 4
REACH_SKETCH_BITS = 11


def sample_landmarks(
    vertices: DataFrame,
    fraction: float = LANDMARK_FRACTION,
    seed: int = LANDMARK_SEED,
    name: str = "topic",
) -> DataFrame:
    """Return a deterministic sample of the vertices, based on a hash of the column `name`."""
    return vertices.filter(in_sample(name, fraction, seed))


class LandmarkPaths:
    """Unweighted shortest-path distances from each of the `landmarks` (vertex ids) to every reachable vertex."""

    def __init__(self, graph: Graph, landmarks: DataFrame):
        self._graph = graph
        # Generated ids are consecutive within a partition, so after rebalancing nearly every word is full.
        rebalanced = landmarks.select("id").hint("rebalance")
        self._slots = checkpoint_lookup(
            rebalanced.selectExpr("id", "monotonically_increasing_id() AS slot")
        )

    @property
    def landmark_count(self) -> int:
        return self._slots.rows

    def distances(self) -> DataFrame:
        """Return `landmark`, `id` and `dist`. A landmark's distance to itself is 0; unreachable pairs are omitted."""
        return self._unpack(self._arrivals).select("landmark", "id", "dist")

    def distinct_paths(self) -> DataFrame:
        """Return each path's endpoints `a <= b` and `dist`, deduplicating paths between two landmarks."""
        paths = self._unpack(self._flagged_arrivals()).filter(
            "NOT at_landmark OR landmark <= id"
        )
        return paths.selectExpr(
            "least(landmark, id) AS a", "greatest(landmark, id) AS b", "dist"
        )

    def length_histogram(self) -> DataFrame:
        """Return the distinct path count `cnt` per `dist`, including one zero-length path per landmark.

        Counts set bits without unpacking the bitmasks.
        """
        doubled_count = "bit_count(sources) * if(at_landmark AND dist > 0, 1, 2)"
        return aggregate(
            self._flagged_arrivals(), ["dist"], cnt=f"sum({doubled_count}) div 2"
        )

    def length_stats(self) -> DataFrame:
        """Return `n`, `mean`, population `stddev`, `min` and `max` of the nonzero path lengths."""
        mean = "sum(double(cnt) * dist) / sum(cnt)"
        return aggregate(
            self.length_histogram().filter("dist > 0"),
            [],
            n="coalesce(sum(cnt), 0)",
            mean=mean,
            stddev=f"sqrt(abs(sum(double(cnt) * dist * dist) / sum(cnt) - power({mean}, 2)))",
            min="min(dist)",
            max="max(dist)",
        )

    @cached_property
    def _arrivals(self) -> DataFrame:
        seeds = self._slots.frame.selectExpr(
            "id", "slot div 64 AS word", "shiftleft(1L, int(slot % 64)) AS sources"
        )
        return _multi_source_bfs(
            self._graph, seeds, math.ceil(self.landmark_count / 64)
        )

    def _flagged_arrivals(self) -> DataFrame:
        landmarks = self._slots.join_side.selectExpr("id", "true AS at_landmark")
        return self._arrivals.join(landmarks, "id", "left").fillna(
            {"at_landmark": False}
        )

    def _unpack(self, arrivals: DataFrame) -> DataFrame:
        bits = arrivals.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
            "getbit(sources, bit) = 1"
        )
        return bits.selectExpr("*", "word * 64 + bit AS slot").join(
            self._slots.join_side.withColumnRenamed("id", "landmark"), "slot"
        )


def nearest_landmark(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return `id` and `dist` to the nearest landmark for each vertex that can reach one."""
    return _multi_source_bfs(
        graph, landmarks.selectExpr("id", "0L AS word", "1L AS sources"), 1
    ).select("id", "dist")


def approx_reach(graph: Graph, max_hops: int = 8) -> DataFrame:
    """Estimate the number of ordered vertex `pairs` within each distance `hops`, from 1 to `max_hops`.

    Every vertex holds a HyperLogLog sketch of its reachable set, itself included, and merges its
    neighbours' sketches at each hop (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    arcs = prepare_iterative_join(_build_arcs(graph), "id", "moves")
    sketches = aggregate(
        graph.vertices,
        ["id"],
        ball=f"hll_sketch_agg(id, {REACH_SKETCH_BITS})",
        grew="true",
    )
    estimates = []
    for hop in range(1, max_hops + 1):
        messages = sketches.selectExpr("*", _active_arc_types("grew")).join(
            arcs, ["id", "moves"]
        )
        merged = aggregate(
            messages,
            ["target"],
            ball="hll_union_agg(ball)",
            before="max(ball) FILTER (WHERE NOT moves)",
        )
        sketches = store(
            merged.selectExpr("target AS id", "ball", "ball != before AS grew")
        ).frame
        estimates.append(
            sketches.selectExpr(
                f"{hop} AS hop", "coalesce(sum(hll_sketch_estimate(ball)), 0) AS pairs"
            )
        )
    # Take a running maximum over hops so that the curve is non-decreasing despite estimation error.
    carried_forward = union_all(estimates).selectExpr(
        f"explode(sequence(hop, {max_hops})) AS hops", "pairs"
    )
    return aggregate(carried_forward, ["hops"], pairs="max(pairs)")


def _build_arcs(graph: Graph) -> SizedCheckpoint:
    """Build arcs from `id` to `target`: both directions of each edge (`moves` is true) and a self-loop per vertex."""
    edge_arcs = graph.edges.filter("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (id, target)", "true AS moves"
    )
    return checkpoint_lookup(
        edge_arcs.unionByName(
            graph.vertices.selectExpr("id", "id AS target", "false AS moves")
        )
    )


def _active_arc_types(active_condition: str) -> str:
    """Return SQL for the `moves` join key: always the self-loop, plus outgoing arcs if `active_condition` holds."""
    return f"explode(if({active_condition}, array(false, true), array(false))) AS moves"


def _multi_source_bfs(graph: Graph, seeds: DataFrame, words: int) -> DataFrame:
    """Propagate the seed bitmasks until convergence. Return the `sources` that first reach `id` at `dist`."""
    cores = seeds.sparkSession.sparkContext.defaultParallelism
    lookup = _build_arcs(graph)
    arcs = prepare_iterative_join(lookup, "id", "moves")
    # When the arcs are broadcast, partitioning by word avoids a shuffle between hops.
    partition_by_word = lookup.is_small and words >= WORDS_PER_CORE * cores
    state = seeds.selectExpr("id", "word", "sources AS seen", "sources AS new_0")
    last_frontier = f"new_{HOPS_PER_CHECKPOINT}"
    history = []
    while True:
        if partition_by_word:
            state = state.repartition(cores, "word")
        for hop in range(HOPS_PER_CHECKPOINT):
            state = _expand_frontier(state, arcs, hop)
        checkpoint = store(
            state if partition_by_word else state.repartition(cores, "id", "word"),
            moving=f"count_if({last_frontier} != 0)",
        )
        history.append(
            checkpoint.frame.selectExpr(
                "*", f"{len(history) * HOPS_PER_CHECKPOINT} AS depth"
            )
        )
        if not checkpoint.measures["moving"]:
            break
        # An undirected BFS can only revisit its last two frontiers, so drop older ones from the visited set.
        recently_seen = f"{last_frontier} | new_{HOPS_PER_CHECKPOINT - 1} AS seen"
        state = checkpoint.frame.selectExpr(
            "id", "word", recently_seen, f"{last_frontier} AS new_0"
        ).filter("seen != 0")

    stack_args = ", ".join(
        f"depth + {hop}, new_{hop}" for hop in range(HOPS_PER_CHECKPOINT)
    )
    arrivals = union_all(history).selectExpr(
        "id", "word", f"stack({HOPS_PER_CHECKPOINT}, {stack_args}) AS (dist, sources)"
    )
    return arrivals.filter("sources != 0")


def _expand_frontier(state: DataFrame, arcs: DataFrame, hop: int) -> DataFrame:
    """Propagate the bits in `new_<hop>` to the neighbours, and add the unseen ones as the next frontier column.

    Each vertex's existing state is carried over its self-loop, so the state is read only once
    and several hops can be chained without the query plan doubling at each hop.
    """
    frontier = f"new_{hop}"
    state_cols = [name for name in state.columns if name not in ("id", "word")]
    messages = state.selectExpr("*", _active_arc_types(f"{frontier} != 0"))
    merged = aggregate(
        messages.join(arcs, ["id", "moves"]),
        ["target", "word"],
        offered=f"bit_or({frontier})",
        **{name: f"bit_or(if(moves, 0L, {name}))" for name in state_cols},
    )
    return merged.selectExpr(
        "target AS id",
        "word",
        "seen | offered AS seen",
        *(f"new_{prev_hop}" for prev_hop in range(hop + 1)),
        f"offered & ~seen AS new_{hop + 1}",
    )
