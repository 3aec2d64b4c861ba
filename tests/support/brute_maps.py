"""Brute-force reference implementations of the geospatial jobs, using all-pairs comparisons."""

import json
import math
import re
from collections import defaultdict
from functools import cache, partial

import numpy as np

from tests.support.data import load_rows_by_id, load

_DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
_ROUTE_ENDPOINTS = (
    ("origin", "subject_kind", ("student", "teacher")),
    ("target", "target_kind", ("place", "course")),
)


def is_valid(geom: dict | None) -> bool:
    """Return whether both coordinates of a point are non-null and in range."""
    if geom is None or None in (geom["lon"], geom["lat"]):
        return False
    return abs(geom["lon"]) <= 180 and abs(geom["lat"]) <= 90


def geodesic_distance(a: dict, b: dict) -> float | None:
    """Return the WGS84 distance in metres by Vincenty's method, or None if it fails to converge (near antipodes)."""
    semi_major = 6378137.0
    flattening = 1 / 298.257223563
    semi_minor = semi_major * (1 - flattening)
    u1, u2 = (
        math.atan((1 - flattening) * math.tan(math.radians(p["lat"]))) for p in (a, b)
    )
    sin1 = math.sin(u1)
    cos1 = math.cos(u1)
    sin2 = math.sin(u2)
    cos2 = math.cos(u2)
    delta_lon = lam = math.radians((b["lon"] - a["lon"] + 180) % 360 - 180)
    for _ in range(200):
        sin_sigma = math.hypot(
            cos2 * math.sin(lam), cos1 * sin2 - sin1 * cos2 * math.cos(lam)
        )
        cos_sigma = sin1 * sin2 + cos1 * cos2 * math.cos(lam)
        if sin_sigma == 0:
            return 0.0
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cos1 * cos2 * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * sin1 * sin2 / cos_sq_alpha if cos_sq_alpha > 1e-15 else 0.0
        )
        c = flattening / 16 * cos_sq_alpha * (4 + flattening * (4 - 3 * cos_sq_alpha))
        correction = sigma + c * sin_sigma * (
            cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1)
        )
        prev_lam = lam
        lam = delta_lon + (1 - c) * flattening * sin_alpha * correction
        if abs(lam - prev_lam) < 1e-13:
            u_sq = cos_sq_alpha * (semi_major**2 - semi_minor**2) / semi_minor**2
            coeff_a = 1 + u_sq / 256 * (64 + u_sq * (-12 + 5 * u_sq))
            coeff_b = u_sq / 512 * (128 + u_sq * (-64 + 37 * u_sq))
            return (
                semi_minor
                * coeff_a
                * (
                    sigma
                    - coeff_b
                    * sin_sigma
                    * (
                        cos_2sigma_m
                        + coeff_b / 4 * cos_sigma * (2 * cos_2sigma_m**2 - 1)
                    )
                )
            )
    return None


def find_pairs_within_radius(
    probes: list[tuple], sites: list[tuple]
) -> dict[tuple, float]:
    """Return in-radius distances by (probe id, site id). Probes are (id, point, radius); sites are (id, point)."""
    distances = {}
    sites = [(site_id, site) for site_id, site in sites if is_valid(site)]
    for probe_id, probe, radius in probes:
        for site_id, site in sites if is_valid(probe) else ():
            # A degree of latitude is at least 110 km, so this prefilter skips most of the slow geodesic calculations.
            if abs(probe["lat"] - site["lat"]) * 110_000 <= radius:
                distance = geodesic_distance(probe, site)
                distance = 2e7 if distance is None else distance
                if distance <= radius:
                    distances[probe_id, site_id] = distance
    return distances


def wkt_points(wkt: str | None) -> list[list[float]] | None:
    """Parse the coordinates of a WKT POINT or LINESTRING, returning None if it is invalid."""
    geometry_type, open_paren, body = (wkt or "").strip().upper().partition("(")
    if not open_paren or not body.endswith(")"):
        return None
    pairs = [pair.split() for pair in body[:-1].split(",")]
    if geometry_type.strip() != ("POINT" if len(pairs) == 1 else "LINESTRING"):
        return None
    if not all(
        len(pair) == 2 and all(map(_DECIMAL_PATTERN.fullmatch, pair)) for pair in pairs
    ):
        return None
    points = [[float(lon), float(lat)] for lon, lat in pairs]
    return (
        points
        if all(abs(lon) <= 180 and abs(lat) <= 90 for lon, lat in points)
        else None
    )


def parse_geojson_coordinates(geojson: str | None, geometry_type: str) -> list | None:
    """Return the coordinates of a GeoJSON string, asserting that it has the given geometry type."""
    if geojson is None:
        return None
    geometry = json.loads(geojson)
    assert geometry["type"] == geometry_type
    return geometry["coordinates"]


class ReferenceRoadNetwork:
    """In-memory road network built from the ways table of a data directory."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.ways = load_rows_by_id(data_dir, "ways")
        lines = {
            way_id: wkt_points(way["wkt"]) or []
            for way_id, way in sorted(self.ways.items())
        }
        self.lines = {
            way_id: points for way_id, points in lines.items() if len(points) > 1
        }
        endpoints = np.array(
            [points[index] for points in self.lines.values() for index in (0, -1)]
        )
        vertex_ids = np.zeros(len(endpoints), int)
        self.vertices = []
        for start_index in range(len(endpoints)):
            if not vertex_ids[start_index]:
                self.vertices.append(endpoints[start_index].tolist())
                stack = [start_index]
                while stack:
                    neighbours = np.flatnonzero(
                        (
                            _euclidean_distances(endpoints, endpoints[stack.pop()])
                            <= 0.0001
                        )
                        & (vertex_ids == 0)
                    )
                    vertex_ids[neighbours] = len(self.vertices)
                    stack.extend(neighbours)
        self.links = dict(zip(self.lines, vertex_ids.reshape(-1, 2).tolist()))
        self._positions = np.array(self.vertices)

    def topology(self) -> list[tuple]:
        """Return each way with the ids and coordinates of its two vertices."""
        return [
            (way_id, a, b, *self.vertices[a - 1], *self.vertices[b - 1])
            for way_id, (a, b) in self.links.items()
        ]

    def snap(self, geom: dict) -> tuple:
        """Return the id, coordinates and distance of the nearest vertex."""
        distances = _euclidean_distances(
            self._positions, np.array([geom["lon"], geom["lat"]])
        )
        index = int(distances.argmin())
        return index + 1, *self.vertices[index], float(distances[index])

    def edges(self) -> list[tuple]:
        """Return each traversable way with its two vertices and its lowest valid cost."""
        edges = []
        for way_id, (a, b) in self.links.items():
            costs = [
                self.ways[way_id][name] for name in ("forward_cost", "reverse_cost")
            ]
            if valid_costs := [
                cost for cost in costs if cost is not None and 0 <= cost < math.inf
            ]:
                edges.append((way_id, a, b, min(valid_costs)))
        return edges

    def routes(self) -> dict[int, str | list[tuple]]:
        """Map each route call id to its rejection reason or its steps as (vertex, way, cost, prior cumulative cost)."""
        get_paths = cache(partial(best_paths, self.edges()))
        records = {
            kind: load_rows_by_id(self.data_dir, f"{kind}s")
            for kind in ("student", "teacher", "place", "course")
        }

        def resolve_route(call: dict) -> str | list[tuple]:
            points = []
            for endpoint, column, allowed_kinds in _ROUTE_ENDPOINTS:
                kind = allowed_kinds[0] if call[column] is None else call[column]
                if kind not in allowed_kinds:
                    return f"bad_{endpoint}_kind"
                if call[f"{kind}_id"] not in records[kind]:
                    return f"unknown_{endpoint}"
                points.append(records[kind][call[f"{kind}_id"]]["geom"])
            if not all(map(is_valid, points)):
                return "no_location"
            return (
                self.vertices
                and get_paths(self.snap(points[0])[0]).get(self.snap(points[1])[0])
            ) or "no_route"

        return {
            call["call_id"]: resolve_route(call)
            for call in load(self.data_dir, "service_calls", service="route")
        }


def _euclidean_distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.sqrt((points[:, 0] - origin[0]) ** 2 + (points[:, 1] - origin[1]) ** 2)


def best_paths(edges: list[tuple], origin: int) -> dict[int, list[tuple]]:
    """Return the shortest path to every reachable vertex, relaxing edges until no path improves."""
    adjacency = defaultdict(list)
    for edge, a, b, cost in edges:
        adjacency[a].append((edge, b, cost))
        adjacency[b].append((edge, a, cost))
    best = {origin: (0.0, 0, (), [])}
    improved = {origin}
    while improved:
        frontier, improved = improved, set()
        for vertex in frontier:
            total_cost, hops, reversed_edges, steps = best[vertex]
            for edge, neighbour, cost in adjacency[vertex]:
                candidate = (
                    total_cost + cost,
                    hops + 1,
                    (edge, *reversed_edges),
                    [*steps, (vertex, edge, cost, total_cost)],
                )
                if neighbour not in best or candidate < best[neighbour]:
                    best[neighbour] = candidate
                    improved.add(neighbour)
    return {vertex: label[3] for vertex, label in best.items()}
