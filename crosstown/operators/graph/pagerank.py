"""PageRank of an undirected graph with weighted edges."""

import math

from pyspark.sql import DataFrame

from crosstown.operators.frames import aggregate
from crosstown.operators.graph.structure import Graph
from crosstown.scratch import (
    prepare_iterative_join,
    store,
    checkpoint_lookup,
    checkpoint_state,
)


def pagerank(
    graph: Graph,
    weight_col: str = "cnt",
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return the vertices with their `strength` (sum of edge weights) and PageRank `score`.

    Self-loops are ignored, and isolated vertices distribute their score uniformly. Scores are proportional to the
    solution of mass = 1 + damping * inflow. Iteration stops once no residual exceeds `tolerance`, which also bounds
    each score's relative error. The edges are undirected, so momentum (Golub and Varga, 1961) greatly reduces the
    number of iterations.
    """
    arcs_sql = f"stack(2, src, dst, {weight_col}, dst, src, {weight_col}) AS (id, target, weight)"
    lookup = checkpoint_lookup(
        graph.edges.filter(f"src != dst AND {weight_col} > 0").selectExpr(arcs_sql)
    )
    arcs = prepare_iterative_join(lookup, "id")
    state = store(
        aggregate(lookup.frame, ["id"], strength="sum(weight)", mass="1D", better="1D"),
        miss="1D",
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    iteration = 0
    while state.rows and state.measures["miss"] > tolerance:
        iteration += 1
        current = state.frame.selectExpr(
            "id", "strength", "mass AS before", "better AS mass"
        )
        mass_update_sql = f"1 + {damping!r}D * sum(mass * weight / strength)"
        inflow = aggregate(current.join(arcs, "id"), ["target"], due=mass_update_sql)
        joined = current.join(inflow.withColumnRenamed("target", "id"), "id")
        momentum_update_sql = f"before + {momentum!r}D * (due - before) AS better"
        updated = joined.selectExpr(
            "id", "strength", "mass", "due", momentum_update_sql
        )
        state = checkpoint_state(updated, iteration, miss="max(abs(due - mass))")

    total_mass = state.rows / (1 - damping) + graph.vertices.count() - state.rows
    return graph.vertices.join(state.frame, "id", "left").selectExpr(
        *graph.vertices.columns,
        "coalesce(strength, 0) AS strength",
        f"coalesce(mass, 1) / {total_mass!r}D AS score",
    )
