"""Connected components by iterative graph contraction.

Each iteration shuffles the edges by vertex, runs union-find within each partition, and keeps only
the edges between local components that share a vertex. The graph shrinks quickly: a chain of n
vertices needs about log n iterations regardless of how it is partitioned (Lulli et al., "Fast
connected components computation in large graphs by vertex pruning", 2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.operators.frames import aggregate
from crosstown.operators.graph.structure import Graph
from crosstown.operators.skew import salted_join
from crosstown.scratch import Checkpoint, store

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_MERGE = 2_000_000


def connected_components(graph: Graph) -> DataFrame:
    """Return the vertices with `cid`, the smallest vertex id in their component."""
    labelled = graph.vertices.join(component_labels(graph.edges), "id", "left")
    return labelled.withColumn("cid", F.coalesce("cid", "id"))


def components_by_layer(graph: Graph, conditions: list[str]) -> DataFrame:
    """Compute `connected_components` for several subgraphs at once.

    `layer` k (0-based) contains all vertices and the edges that satisfy the k-th SQL condition.
    """
    edges = graph.edges.selectExpr(
        "src", "dst", f"posexplode(array({', '.join(conditions)})) AS (layer, kept)"
    )
    vertices = graph.vertices.selectExpr(
        "*", f"explode(sequence(0, {len(conditions) - 1})) AS layer"
    )
    labelled = vertices.join(
        _layered_labels(edges.filter("kept")), ["layer", "id"], "left"
    )
    return labelled.withColumn("cid", F.coalesce("cid", "id"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Return `id` and `cid` for every vertex that has an edge to another vertex."""
    return _layered_labels(edges.selectExpr("0 AS layer", "src", "dst")).drop("layer")


def component_sizes(components: DataFrame, *group_cols: str) -> DataFrame:
    """Return the `size` of each component."""
    return aggregate(components, [*group_cols, "cid"], size="count(1)")


def component_count(components: DataFrame, *group_cols: str) -> DataFrame:
    """Return the number of components as `n`. Each has exactly one vertex whose `id` equals its `cid`."""
    return aggregate(components, group_cols, n="count_if(id = cid)")


def component_members(components: DataFrame, cid: int) -> DataFrame:
    """Return the vertices of the component with the given id."""
    return components.filter(F.col("cid") == cid)


def nth_largest_component(components: DataFrame, n: int) -> DataFrame:
    """Return the vertices of the n-th largest component (1-based), breaking ties by smallest id."""
    nth_component = (
        component_sizes(components)
        .orderBy(F.desc("size"), "cid")
        .offset(n - 1)
        .limit(1)
    )
    return components.join(F.broadcast(nth_component), "cid", "left_semi")


def _layered_labels(edges: DataFrame) -> DataFrame:
    checkpoints = []
    while True:
        arcs = edges.filter("src != dst").selectExpr(
            "layer", "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        # Rebalancing co-locates a vertex's edges unless there are too many for one task.
        local_roots = arcs.hint("rebalance", "layer", "src").mapInArrow(
            _label_partition, "layer int, id long, root long"
        )
        merged = store(
            aggregate(
                local_roots, ["layer", "id"], roots="sort_array(collect_set(root))"
            ),
            shared="count_if(size(roots) > 1)",
        )
        checkpoints.append(
            Checkpoint(
                merged.frame.selectExpr("layer", "id", "roots[0] AS cid"),
                merged.measures,
            )
        )
        if not merged.measures["shared"]:
            break
        edges = merged.frame.selectExpr(
            "layer", "roots[0] AS src", "explode(roots) AS dst"
        ).distinct()

    labels = checkpoints.pop().frame
    for checkpoint in reversed(checkpoints):
        final_labels = labels.selectExpr("layer", "id AS cid", "cid AS final")
        # A giant component is a hot key, so salt the join unless all vertices fit in one task.
        join = (
            salted_join
            if checkpoint.rows > EDGES_PER_MERGE
            else lambda df, *args: df.join(*args)
        )
        labels = join(checkpoint.frame, final_labels, ["layer", "cid"], "left")
        labels = labels.selectExpr("layer", "id", "coalesce(final, cid) AS cid")
    return labels


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each vertex with the smallest id reachable from it within the partition."""
    for chunk in _chunk_batches(batches):
        layers, src, dst = (column.to_numpy() for column in chunk.columns)
        for layer in np.unique(layers):
            layer_mask = layers == layer
            ids, roots = _union_find(
                src[layer_mask].astype(np.int64), dst[layer_mask].astype(np.int64)
            )
            yield pa.record_batch(
                {"layer": np.full(len(ids), layer), "id": ids, "root": roots}
            )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= EDGES_PER_MERGE:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized union-find: link larger roots to smaller ones and compress paths until no edge spans two sets."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[parent]
