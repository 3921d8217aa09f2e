"""Topic co-occurrence network and its statistically significant edges."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.functions.significance import corrected_chi_square
from crosstown.operators import topics
from crosstown.operators.frames import (
    aggregate,
    union_with_label,
    summarize,
    top_ranked,
)
from crosstown.operators.graph.communities import louvain_communities, modularity
from crosstown.operators.graph.components import (
    component_count,
    component_sizes,
    components_by_layer,
    connected_components,
)
from crosstown.operators.graph.paths import nearest_landmark
from crosstown.operators.graph.structure import Graph, degrees, triangle_counts
from crosstown.operators.skew import count_groups, join_groups
from crosstown.scratch import SizedCheckpoint, store, checkpoint_lookup

# Chi-square critical value: about 1 in 100,000 pairs of independent topics exceeds it.
SIGNIFICANCE_THRESHOLD = 19.5


class TopicNetwork:
    """A graph of topics (`id`, `topic`, `cnt`) with an edge for each pair that co-occurs in a record.

    The full graph has all edges. The significant graph has the same vertices, but only the edges whose
    chi-square statistic exceeds `threshold`. Each table is computed on first access and then reused.
    """

    def __init__(
        self,
        basket_counts: topics.BasketCounts,
        threshold: float = SIGNIFICANCE_THRESHOLD,
    ):
        self.records, self._counts, self.pairs = basket_counts
        self._is_significant = _significance_predicate(threshold)

    @cached_property
    def _vertices(self) -> SizedCheckpoint:
        return checkpoint_lookup(
            topics.with_hash_id(self._counts, "topic").select("id", "topic", "cnt")
        )

    @property
    def vertices(self) -> DataFrame:
        return self._vertices.frame

    @cached_property
    def scored_pairs(self) -> DataFrame:
        """Topic pairs with their vertex ids `src <= dst`, topic counts `src_cnt` and `dst_cnt`, and `chi_sq`."""
        triplets = self.pairs
        for endpoint in "ab":
            vertices = self._vertices.join_side.toDF(
                f"id_{endpoint}", f"topic_{endpoint}", f"cnt_{endpoint}"
            )
            triplets = triplets.join(vertices, f"topic_{endpoint}")
        return triplets.selectExpr(
            "topic_a",
            "topic_b",
            "least(id_a, id_b) AS src",
            "greatest(id_a, id_b) AS dst",
            "cnt",
            "if(id_a <= id_b, cnt_a, cnt_b) AS src_cnt",
            "if(id_a <= id_b, cnt_b, cnt_a) AS dst_cnt",
            f"{corrected_chi_square('cnt', 'cnt_a', 'cnt_b', str(self.records))} AS chi_sq",
        )

    @cached_property
    def full(self) -> Graph:
        return Graph(
            self.vertices,
            store(self.scored_pairs.select("src", "dst", "cnt", "chi_sq")).frame,
        )

    @property
    def significant(self) -> Graph:
        return Graph(self.vertices, self.full.edges.filter(self._is_significant))

    def significant_pairs(self) -> DataFrame:
        """Return the significant edges with topic names: `topic_a`, `topic_b`, `cnt` and `chi_sq`."""
        return self.scored_pairs.filter(self._is_significant).select(
            "topic_a", "topic_b", "cnt", "chi_sq"
        )

    def named_edges(self) -> DataFrame:
        """Return the same rows as `pairs`, read from the checkpointed edges instead of the source records."""
        edges = self.full.edges
        for end in ("src", "dst"):
            edges = edges.join(
                self._vertices.join_side.select("id", "topic").toDF(
                    end, f"{end}_topic"
                ),
                end,
            )
        topics_sql = "src_topic, dst_topic"
        return edges.selectExpr(
            f"least({topics_sql}) AS topic_a",
            f"greatest({topics_sql}) AS topic_b",
            "cnt",
        )

    def totals(self) -> DataFrame:
        """Return one row with `n_records`, `n_pairs` and `n_kept` (the number of significant edges)."""
        return self.scored_pairs.selectExpr(
            f"{self.records}L AS n_records",
            "count(1) AS n_pairs",
            f"count_if({self._is_significant}) AS n_kept",
        )

    def in_both_graphs(self, metric_fn: Callable[[Graph], DataFrame]) -> DataFrame:
        """Apply `metric_fn` to both graphs and union the results, with `graph` set to "full" or "significant"."""
        return union_with_label(
            "graph",
            {"full": metric_fn(self.full), "significant": metric_fn(self.significant)},
        )

    def topic_degrees(self) -> DataFrame:
        """Return the `degree` of every non-isolated topic in each graph."""
        return self.in_both_graphs(_topic_degrees)

    def degree_stats(self) -> DataFrame:
        """Return summary statistics for the degrees of non-isolated topics in each graph."""
        return self.in_both_graphs(lambda graph: summarize(degrees(graph), "degree"))

    def top_degree_topics(self, k: int = 10) -> DataFrame:
        """Return the `k` highest-degree topics in each graph, breaking ties by name."""
        return self.in_both_graphs(
            lambda graph: top_ranked(
                _topic_degrees(graph), k, F.desc("degree"), "topic"
            )
        )

    @cached_property
    def components(self) -> DataFrame:
        """The vertices of each `graph` with `cid`, the smallest vertex id in their component."""
        layers = components_by_layer(self.full, ["true", self._is_significant])
        return layers.selectExpr(
            "if(layer = 0, 'full', 'significant') AS graph", "id", "topic", "cnt", "cid"
        )

    def component_sizes(self) -> DataFrame:
        """Return the `size` of every component in each graph, along with that graph's `n_components`."""
        component_counts = component_count(self.components, "graph").withColumnRenamed(
            "n", "n_components"
        )
        return component_sizes(self.components, "graph").join(
            F.broadcast(component_counts), "graph"
        )

    def threshold_sweep(self, thresholds: Sequence[float]) -> DataFrame:
        """Summarize the graph formed by the edges above each threshold.

        Returns the 1-based `level`, the numbers of `edges` and `components`, and the `largest` component size.
        """
        conditions = [_significance_predicate(threshold) for threshold in thresholds]
        sizes = component_sizes(components_by_layer(self.full, conditions), "layer")
        stats = aggregate(sizes, ["layer"], components="count(1)", largest="max(size)")
        structs_sql = ", ".join(
            f"named_struct('layer', {layer}, 'threshold', {float(threshold)!r}D, 'edges', count_if({condition}))"
            for layer, (threshold, condition) in enumerate(zip(thresholds, conditions))
        )
        levels = (
            self.full.edges.selectExpr(f"inline(array({structs_sql}))")
            .join(stats, "layer", "left")
            .fillna(0)
        )
        return levels.selectExpr(
            "layer + 1 AS level", "threshold", "edges", "components", "largest"
        )

    def related_topics(self, k: int = 5) -> DataFrame:
        """For each topic, return up to `k` topics that co-occur with it significantly more often than expected.

        Results are ranked by descending co-occurrence count, with ties going to the less frequent topic.
        Each task keeps only its local top `k` per topic, so a hub's neighbours are never all shuffled to one task.
        """
        above_expected_sql = f"CAST(cnt AS decimal(19)) * {self.records} > CAST(src_cnt AS decimal(19)) * dst_cnt"
        edges = self.scored_pairs.filter(
            f"src != dst AND {self._is_significant} AND {above_expected_sql}"
        )
        related = edges.selectExpr(
            "stack(2, topic_a, topic_b, topic_b, topic_a) AS (topic, partner)",
            "cnt",
            "chi_sq",
        ).join(
            self._vertices.join_side.selectExpr(
                "topic AS partner", "cnt AS partner_cnt"
            ),
            "partner",
        )
        rank_sql = "row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, partner_cnt, partner)"
        return related.selectExpr(
            "topic", f"{rank_sql} AS rank", "partner", "cnt", "chi_sq"
        ).filter(f"rank <= {k:d}")

    def communities(self) -> DataFrame:
        """Return each topic's `community` in the significant graph, the community `size` and the overall `modularity`.

        A community is named after its most frequent topic, breaking ties by name. Modularity is null without edges.
        """
        members = checkpoint_lookup(louvain_communities(self.significant))
        community_stats = count_groups(
            members.frame, ["cid"], community="min(struct(-cnt, topic)).topic"
        )
        score = F.lit(modularity(self.significant.edges, members)).cast("double")
        return join_groups(members.frame, community_stats, ["cid"]).select(
            "topic",
            "cnt",
            "community",
            F.col("count").alias("size"),
            score.alias("modularity"),
        )

    def profile(self, landmarks: DataFrame) -> DataFrame:
        """Return each topic's frequency, its `full_degree` and its metrics in the significant graph."""
        graph = self.significant
        components = connected_components(graph).select("id", "cid")
        return (
            triangle_counts(graph)
            .join(degrees(self.full).toDF("id", "full_degree"), "id", "left")
            .join(nearest_landmark(graph, landmarks), "id", "left")
            .join(components, "id")
            .join(checkpoint_lookup(component_sizes(components)).join_side, "cid")
            .selectExpr(
                "topic",
                "cnt",
                "coalesce(full_degree, 0) AS full_degree",
                "degree",
                "triangles",
                "size AS component_size",
                "dist AS landmark_dist",
            )
        )


def _topic_degrees(graph: Graph) -> DataFrame:
    return degrees(graph).join(graph.vertices, "id").select("topic", "degree")


def _significance_predicate(threshold: float) -> str:
    return f"chi_sq > {float(threshold)!r}D"
