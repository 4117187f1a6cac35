"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations

Point = tuple[float, float]


def group_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def distance_km(a: Point, b: Point) -> float:
    """Compute great-circle distance from chord length, to avoid reusing the library's formula."""

    def to_unit_vector(point: Point) -> tuple[float, float, float]:
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371.0
        * math.asin(min(1.0, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def cluster_by_distance(
    points: Mapping[Hashable, Point], radius_km: float
) -> set[frozenset]:
    valid_nodes = [
        node
        for node, (lat, lon) in points.items()
        if abs(lat) <= 90 and abs(lon) <= 180
    ]
    pairs = combinations(valid_nodes, 2)
    edges = [(a, b) for a, b in pairs if distance_km(points[a], points[b]) <= radius_km]
    return components(points, edges)
