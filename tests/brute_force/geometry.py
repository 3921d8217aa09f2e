"""Reference geometry in exact rational arithmetic: split outlines at intersections and locate a point of each piece."""

import json
import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np

EPSILON = Fraction(1, 2**200)


class Shape:
    """A GeoJSON geometry. Raises ValueError if the geometry is invalid."""

    def __init__(self, geometry):
        dim_by_type = {"Point": 0, "LineString": 1, "Polygon": 2}
        _require(isinstance(geometry, dict) and isinstance(geometry.get("type"), str))
        self.type = geometry["type"]
        _require(self.type.removeprefix("Multi") in dim_by_type)
        self.dim = dim_by_type[self.type.removeprefix("Multi")]
        is_multi = self.type.startswith("Multi")
        self.coordinates = _parse_positions(
            geometry.get("coordinates"), self.dim + is_multi
        )
        self.members = self.coordinates if is_multi else [self.coordinates]
        if self.dim == 2:
            self.paths = [ring for polygon in self.members for ring in polygon]
            _require(all(len(ring) >= 4 and ring[0] == ring[-1] for ring in self.paths))
        else:
            self.paths = (
                self.members if self.dim else [[point] for point in self.members]
            )
            _require(all(len(path) > self.dim for path in self.paths))
        self.points = [tuple(point) for path in self.paths for point in path]
        xs, ys = zip(*self.points)
        self.box = (min(xs), min(ys), max(xs), max(ys))
        self.segments = [
            (tuple(p), tuple(q))
            for path in self.paths
            for p, q in pairwise(path if self.dim else path * 2)
        ]
        endpoint_counts = Counter(
            tuple(path[index]) for path in self.paths for index in (0, -1)
        )
        self.ends = {point for point, count in endpoint_counts.items() if count % 2}

    def area(self):
        def ring_area(ring):
            return abs(sum(_orientation((0, 0), p, q) for p, q in pairwise(ring))) / 2

        polygons = self.members if self.dim == 2 else []
        return float(
            sum(
                ring_area(shell) - sum(map(ring_area, holes))
                for shell, *holes in polygons
            )
        )

    def locate(self, point, segments=None):
        """Classify a point as interior ("in"), boundary ("edge") or exterior ("out")."""
        x, y = point
        inside = False
        for p, q in self.segments if segments is None else segments:
            if min(p[1], q[1]) <= y <= max(p[1], q[1]) and x <= max(p[0], q[0]):
                orientation = _orientation(p, q, point)
                if orientation == 0 and min(p[0], q[0]) <= x:
                    return "edge" if self.dim == 2 or point in self.ends else "in"
                inside ^= (p[1] > y) != (q[1] > y) and (orientation > 0) == (
                    q[1] > p[1]
                )
        return "in" if inside and self.dim == 2 else "out"


def read_geometry(value):
    try:
        return Shape(value)
    except ValueError:
        return None


def read_json(text):
    try:
        return json.loads(text or "", parse_constant=lambda _: _require(False))
    except ValueError:
        return None


def feature_status(feature):
    if not isinstance(feature, dict):
        return "bad_json"
    if not isinstance(feature.get("properties"), dict):
        return "bad_properties"
    return "ok" if read_geometry(feature.get("geometry")) else "bad_geometry"


def valid_features(table, key):
    features = {row[key]: read_json(row["feature_json"]) for row in table}
    return {
        feature_id: feature
        for feature_id, feature in features.items()
        if feature_status(feature) == "ok"
    }


def valid_shapes(table, key):
    return {
        feature_id: Shape(feature["geometry"])
        for feature_id, feature in valid_features(table, key).items()
    }


def relate(a, b):
    """Return (interior intersection dimension, a extends outside b, b extends outside a), or None if disjoint."""
    min_x, min_y, max_x, max_y = *map(max, a.box[:2], b.box[:2]), *map(
        min, a.box[2:], b.box[2:]
    )
    band_segments = [
        [s for s in shape.segments if _overlaps_range(s, 1, min_y, max_y)]
        for shape in (a, b)
    ]
    candidates = [
        s
        for segments in band_segments
        for s in segments
        if _overlaps_range(s, 0, min_x, max_x)
    ]
    intersection_matrix = {}
    for segment in candidates:
        for dim, point in _sample_points(segment, candidates):
            if min_y <= point[1] <= max_y:
                locations = a.locate(point, band_segments[0]), b.locate(
                    point, band_segments[1]
                )
                intersection_matrix[locations] = max(
                    dim, intersection_matrix.get(locations, -1)
                )
    if all("out" in locations for locations in intersection_matrix):
        return None
    overlap_box = (min_x, min_y, max_x, max_y)
    return (
        intersection_matrix.get(("in", "in"), -1),
        a.box != overlap_box
        or ("in", "out") in intersection_matrix
        or ("edge", "out") in intersection_matrix,
        b.box != overlap_box
        or ("out", "in") in intersection_matrix
        or ("out", "edge") in intersection_matrix,
    )


def candidate_pairs(left, right=None, max_distance=0.0):
    """Yield ID pairs with bounding boxes within `max_distance`. Without `right`, yield unordered pairs from `left`."""
    right_shapes = left if right is None else right
    ids = np.array(list(right_shapes))
    boxes = np.array([shape.box for shape in right_shapes.values()]).reshape(-1, 4)
    for left_id, shape in left.items():
        in_range = (boxes[:, :2] - max_distance <= shape.box[2:]).all(axis=1) & (
            boxes[:, 2:] + max_distance >= shape.box[:2]
        ).all(axis=1)
        yield from (
            (left_id, right_id)
            for right_id in ids[in_range].tolist()
            if right is not None or left_id < right_id
        )


def relations(left, right=None):
    right_shapes = left if right is None else right
    relation_by_pair = {
        (i, j): relate(left[i], right_shapes[j])
        for i, j in candidate_pairs(left, right)
    }
    return {pair: relation for pair, relation in relation_by_pair.items() if relation}


def outline_distance(points, shape):
    """Return the distance from each point to the nearest segment of the shape."""
    points = np.array(points, float)[:, None]
    segments = np.array(shape.segments, float)
    direction = segments[:, 1] - segments[:, 0]
    offset = points - segments[:, 0]
    projection = (
        (offset * direction).sum(-1)
        / np.maximum((direction * direction).sum(-1), 1e-300)
    ).clip(0, 1)
    return np.linalg.norm(offset - projection[..., None] * direction, axis=-1).min(
        axis=1
    )


def distances(left, right, intersecting_pairs, max_distance):
    right_shapes = left if right is None else right
    for i, j in candidate_pairs(left, right, max_distance * 1.01):
        a, b = left[i], right_shapes[j]
        distance = (
            0.0
            if (i, j) in intersecting_pairs
            else float(
                min(*outline_distance(a.points, b), *outline_distance(b.points, a))
            )
        )
        if distance <= max_distance:
            yield i, j, distance


def count_crossing_routes(routes, shape):
    """Count the segments in the `routes` array that have points both inside and outside a polygon."""
    edges = np.array(shape.segments)
    edge_min = edges.min(axis=1)
    edge_max = edges.max(axis=1)
    is_candidate = (routes.min(axis=1) <= shape.box[2:]).all(axis=1) & (
        routes.max(axis=1) >= shape.box[:2]
    ).all(axis=1)
    count = 0
    for route in routes[is_candidate]:
        direction = route[1] - route[0]
        offsets = edges - route[0]
        orientations = direction[0] * offsets[..., 1] - direction[1] * offsets[..., 0]
        overlap = (edge_min <= route.max(axis=0)) & (edge_max >= route.min(axis=0))
        may_intersect = (
            overlap.all(axis=1)
            & (orientations.min(axis=1) < 1e-9)
            & (orientations.max(axis=1) > -1e-9)
        )
        if may_intersect.any():
            midpoints = [
                point
                for dim, point in _sample_points(
                    route.tolist(), edges[may_intersect].tolist()
                )
                if dim == 1
            ]
            scanline_edges = [
                edges[
                    (edge_min[:, 1] <= float(y)) & (edge_max[:, 1] >= float(y))
                ].tolist()
                for _, y in midpoints
            ]
            count += {"in", "out"} <= set(map(shape.locate, midpoints, scanline_edges))
    return count


def _sample_points(segment, splitters):
    """Yield (dimension, point) for a segment's split points, the midpoints between them and both sides of each midpoint."""
    (x, y), (end_x, end_y) = ((Fraction(p[0]), Fraction(p[1])) for p in segment)
    dx, dy = end_x - x, end_y - y
    ranges = [sorted(p[axis] for p in segment) for axis in (0, 1)]
    splits = {Fraction(0), Fraction(1)} if dx or dy else {Fraction(0)}
    for other in splitters if dx or dy else []:
        if _overlaps_range(other, 0, *ranges[0]) and _overlaps_range(
            other, 1, *ranges[1]
        ):
            start_orientation, end_orientation = (
                _orientation(*other, endpoint) for endpoint in segment
            )
            if start_orientation != end_orientation:
                if (
                    _orientation(*segment, other[0]) * _orientation(*segment, other[1])
                    <= 0
                ):
                    splits.add(
                        start_orientation / (start_orientation - end_orientation)
                    )
            else:
                splits.update(
                    (Fraction(p[0]) - x) / dx if dx else (Fraction(p[1]) - y) / dy
                    for p in other
                )
    splits = sorted(t for t in splits if 0 <= t <= 1)
    for t in splits:
        yield 0, (x + t * dx, y + t * dy)
    for start, end in pairwise(splits):
        t_mid = (start + end) / 2
        for side in (0, 1, -1):
            yield 1 + abs(side), (
                x + t_mid * dx - side * EPSILON * dy,
                y + t_mid * dy + side * EPSILON * dx,
            )


def _orientation(p, q, r):
    px, py, qx, qy, rx, ry = map(Fraction, (*p, *q, *r))
    return (qx - px) * (ry - py) - (qy - py) * (rx - px)


def _overlaps_range(segment, axis, low, high):
    p, q = segment
    return (p[axis] <= high or q[axis] <= high) and (p[axis] >= low or q[axis] >= low)


def _parse_positions(value, depth):
    _require(isinstance(value, list) and value)
    if depth:
        return [_parse_positions(item, depth - 1) for item in value]
    _require(
        len(value) >= 2
        and all(
            type(coord) in (int, float) and math.isfinite(coord) for coord in value[:2]
        )
    )
    return [float(coord) for coord in value[:2]]


def _require(condition):
    if not condition:
        raise ValueError("not a readable geometry")
