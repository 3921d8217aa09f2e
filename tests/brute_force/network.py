"""Reference implementation of the topic co-occurrence network, using dictionaries and sets."""

import hashlib
import re
import statistics
from collections import Counter
from functools import cached_property
from itertools import combinations
from xml.dom import minidom
from xml.parsers.expat import ExpatError


def split_records(text):
    return re.findall("<MedlineCitation .*?</MedlineCitation>", text, re.DOTALL)


def read_record(text):
    """Parse an XML record and return its root element, or None if it is malformed."""
    try:
        return minidom.parseString(text or "").documentElement
    except ExpatError:
        return None


def text_of(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(text_of, node.childNodes))


def extract_major_topics(root):
    return [
        text_of(e)
        for e in root.getElementsByTagName("DescriptorName")
        if e.getAttribute("MajorTopicYN") == "Y"
    ]


def read_baskets(texts):
    return [extract_major_topics(root) for root in map(read_record, texts) if root]


def topic_id(topic):
    return int.from_bytes(
        hashlib.md5(topic.encode()).digest()[:8], "little", signed=True
    )


def is_landmark(topic, fraction=0.02, seed=1729):
    return (
        int(hashlib.md5(f"{seed}:{topic}".encode()).hexdigest()[:8], 16)
        < fraction * 2**32
    )


def summary_stats(values):
    values = list(values)
    if not values:
        return 0, None, None, None, None
    return (
        len(values),
        statistics.fmean(values),
        statistics.pstdev(values),
        min(values),
        max(values),
    )


class Graph:
    def __init__(self, vertices, edges):
        self.edges = list(edges)
        self.degree = Counter(vertex for edge in self.edges for vertex in edge)
        self.neighbours = {vertex: set() for vertex in vertices}
        for a, b in self.edges:
            if a != b:
                self.neighbours[a].add(b)
                self.neighbours[b].add(a)

    def distances(self, *sources):
        hops_by_vertex, frontier, hops = {}, set(sources), 0
        while frontier:
            hops_by_vertex.update(dict.fromkeys(frontier, hops))
            frontier = (
                set().union(*(self.neighbours[vertex] for vertex in frontier))
                - hops_by_vertex.keys()
            )
            hops += 1
        return hops_by_vertex

    @cached_property
    def component(self):
        """Map each vertex to the set of vertices in its connected component."""
        component_by_vertex = {}
        for vertex in self.neighbours:
            if vertex not in component_by_vertex:
                members = frozenset(self.distances(vertex))
                component_by_vertex.update(dict.fromkeys(members, members))
        return component_by_vertex

    def component_sizes(self):
        return [len(members) for members in set(self.component.values())]

    def triangles(self, vertex):
        return sum(
            b in self.neighbours[a] for a, b in combinations(self.neighbours[vertex], 2)
        )

    def coefficient(self, vertex):
        degree = self.degree[vertex]
        return (
            self.triangles(vertex) / (degree * (degree - 1) / 2) if degree > 1 else 0.0
        )

    def average_clustering(self):
        total = sum(map(self.coefficient, self.neighbours))
        return tuple(
            total / len(vertices) if vertices else None
            for vertices in (self.degree, self.neighbours)
        )

    def paths(self, landmarks):
        return {
            tuple(sorted((landmark, vertex))): hops
            for landmark in landmarks
            for vertex, hops in self.distances(landmark).items()
        }


class Network:
    def __init__(self, baskets):
        self.records = len(baskets)
        self.counts = Counter(topic for basket in baskets for topic in basket)
        self.pairs = Counter(
            pair for basket in baskets for pair in set(combinations(sorted(basket), 2))
        )
        self.scores = {pair: self._score(*pair) for pair in self.pairs}
        self.landmarks = [topic for topic in self.counts if is_landmark(topic)]
        self.full = Graph(self.counts, self.pairs)
        self.significant = self.above(19.5)
        self.graphs = {"full": self.full, "significant": self.significant}

    def above(self, threshold):
        return Graph(
            self.counts,
            (
                pair
                for pair, score in self.scores.items()
                if score and score > threshold
            ),
        )

    def significant_pairs(self):
        return [
            (*pair, self.pairs[pair], self.scores[pair])
            for pair in self.significant.edges
        ]

    def metrics(self, malformed):
        path_lengths = self.significant.paths(self.landmarks).values()
        metric_values = {
            "records": self.records,
            "malformed_records": malformed,
            "topics": len(self.counts),
            "max_topic_count": max(self.counts.values(), default=None),
            "max_pair_count": max(self.pairs.values(), default=None),
            "chi_sq_mean": summary_stats(
                score for score in self.scores.values() if score is not None
            )[1],
            "landmarks": len(self.landmarks),
            **dict(
                zip(("avg_connected", "avg_all"), self.significant.average_clustering())
            ),
            **dict(
                zip(
                    ("path_mean", "path_stddev"),
                    summary_stats(hops for hops in path_lengths if hops)[1:],
                )
            ),
            **{f"paths_{hops}": count for hops, count in Counter(path_lengths).items()},
        }
        for name, graph in self.graphs.items():
            _, mean, stddev, _, max_degree = summary_stats(graph.degree.values())
            metric_values |= {
                f"{name}_edges": len(graph.edges),
                f"{name}_components": len(graph.component_sizes()),
                f"{name}_largest_component": max(graph.component_sizes(), default=None),
                f"{name}_degree_mean": mean,
                f"{name}_degree_stddev": stddev,
                f"{name}_degree_max": max_degree,
            }
        return [
            (name, None if value is None else float(value))
            for name, value in metric_values.items()
        ]

    def _score(self, topic_a, topic_b):
        n = self.pairs[topic_a, topic_b]
        a = self.counts[topic_a]
        b = self.counts[topic_b]
        total = self.records
        denominator = 4 * a * (total - a) * b * (total - b)
        return (
            total * (2 * abs(n * total - a * b) - total) ** 2 / denominator
            if denominator
            else None
        )
