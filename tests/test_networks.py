"""Tests for connected components, shortest paths and spatial operators against brute-force references."""

import math
import random

import pytest
from pyspark.sql import functions as F

from campusworks.functions import geometry
from campusworks.operators.clustering import cluster_points
from campusworks.operators.components import connected_components
from campusworks.operators.nearest import join_nearest_site
from campusworks.operators.paths import shortest_path_costs, shortest_paths
from campusworks.operators.proximity import join_within_radius
from tests.support.brute_maps import best_paths, find_pairs_within_radius
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df, make_point

POINT = "struct<lon:double,lat:double>"


def _group_by_label(member_labels):
    """Group (member, label) pairs into sets of members that share a label."""
    return {
        frozenset(
            member for member, other_label in member_labels if other_label == label
        )
        for _, label in member_labels
    }


def _reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return set(components.values())


@pytest.mark.parametrize("limit", [4, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_rows, limit):
    task_rows(limit)
    rng = random.Random(2)
    chain = [(node, node + 1) for node in range(150)]
    star = [(-1, node) for node in range(-80, -1)]
    edges = chain + star + [tuple(rng.sample(range(200, 400), 2)) for _ in range(120)]
    node_labels = rows(
        connected_components(make_df(spark, "a long, b long", edges + [(999, 999)]))
    )
    assert _group_by_label(node_labels) == _reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(node_labels) == len(dict(node_labels))


@pytest.mark.parametrize(
    "limit", [25, 100_000], ids=["cut into regions", "whole pieces"]
)
def test_shortest_path_tie_breaking_is_independent_of_partitioning(
    spark, task_rows, limit
):
    task_rows(limit)
    rng = random.Random(4)
    grid = [(cell, cell + 1) for cell in range(49) if cell % 7 < 6] + [
        (cell, cell + 7) for cell in range(42)
    ]
    links = grid + rng.sample(grid, 10) + [(3, 3), (100, 101), (101, 102)]
    edge_ids = rng.sample(range(999), len(links))
    edges = [
        (edge_id, *link, rng.choice([0.0, 1.0, 1.0, 1.0, 2.0]))
        for edge_id, link in zip(edge_ids, links)
    ]
    od_pairs = [(rng.randrange(49), rng.randrange(49)) for _ in range(150)] + [
        (100, 102),
        (0, 100),
        (0, 555),
    ]

    edges_df = make_df(spark, "edge long, source long, target long, cost double", edges)
    edges_df = edges_df.withColumn("locality", F.col("source"))
    actual = rows(
        shortest_paths(
            edges_df, make_df(spark, "origin long, destination long", od_pairs)
        )
    )
    expected = {
        (a, b): steps for a, b in od_pairs if (steps := best_paths(edges, a).get(b))
    }
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for origin, destination, total_cost, steps in actual:
        actual_path = [
            (step["vertex"], step["edge"], step["step_cost"], step["cost_before"])
            for step in steps
        ]
        assert actual_path == expected[origin, destination]
        assert total_cost == sum(step["step_cost"] for step in steps)


def test_radius_join_across_the_antimeridian_and_the_pole(spark, task_rows):
    task_rows(5)
    rng = random.Random(6)

    def make_random_point():
        at_antimeridian = make_point(
            (rng.gauss(180, 0.02) + 180) % 360 - 180, rng.gauss(0, 0.02)
        )
        at_pole = make_point(rng.uniform(-180, 180), 90 - rng.random() / 50)
        return rng.choice([at_antimeridian, at_pole])

    probes = [
        (probe_id, make_random_point(), rng.choice([0.0, 30.0, 700.0, 4000.0, 3e7]))
        for probe_id in range(120)
    ]
    sites = [(site_id, make_random_point()) for site_id in range(120)] + [
        (999, probes[0][1])
    ]
    probes_df = make_df(spark, f"probe long, geom {POINT}, r double", probes)
    sites_df = make_df(spark, f"site long, geom {POINT}", sites)
    result_df = join_within_radius(probes_df, sites_df, "probe", "site", F.col("r"))
    assert_rows(
        result_df.select("probe", "site"), find_pairs_within_radius(probes, sites)
    )


def test_close_points_cluster_transitively(spark):
    rng = random.Random(7)
    points = [(rng.gauss(0, 0.0008), rng.gauss(0, 0.0008)) for _ in range(500)]
    edges = [
        (a, b)
        for a in range(500)
        for b in range(a)
        if math.dist(points[a], points[b]) <= 0.0001
    ]
    df = make_df(
        spark,
        f"id long, geom {POINT}",
        [(point_id, make_point(*point)) for point_id, point in enumerate(points)],
    )
    assert _group_by_label(
        rows(cluster_points(df, 0.0001).select("id", "cluster"))
    ) == _reference_components(range(500), edges)


@pytest.mark.parametrize("gap, clusters", [(0.0000999, 1), (0.0001001, 2)])
def test_dense_parallel_lines_merge_only_within_tolerance(spark, gap, clusters):
    position = F.col("id") / 200_000 * 0.00006
    offset = F.col("id") % 2 * (gap / math.sqrt(2))
    points_df = spark.range(200_000).select(
        geometry.point(position + offset, position - offset).alias("geom")
    )
    assert (
        cluster_points(points_df, 0.0001).select("cluster").distinct().count()
        == clusters
    )


def test_nearest_site_join_matches_at_any_distance_and_breaks_ties_by_lowest_id(spark):
    rng = random.Random(8)
    centers = [(0, 40), (0.3, 40.1), (179.9, -10), (-179.9, -10), (77, 89.9)]
    sites = [(rng.gauss(lon, 0.01), rng.gauss(lat, 0.01)) for lon, lat in centers * 60]
    sites += [(-51, 0), (-49, 0), (180, 90)]
    probes = [
        (rng.gauss(lon, 0.02), rng.gauss(lat, 0.02)) for lon, lat in centers * 40
    ] + [(-50, 0), (-180, -90)]
    probes += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(200)]

    def make_points_df(id_col, points):
        return make_df(
            spark,
            f"{id_col} long, geom {POINT}",
            enumerate(make_point(*point) for point in points),
        )

    result_df = join_nearest_site(
        make_points_df("probe", probes), make_points_df("site", sites), "site"
    ).select("probe", "site")
    nearest_ids = [
        min(range(len(sites)), key=lambda site_id: math.dist(probe, sites[site_id]))
        for probe in probes
    ]
    assert_rows(result_df, enumerate(nearest_ids))


@pytest.mark.parametrize(
    "limit", [150, 100_000], ids=["cut into regions", "whole pieces"]
)
def test_shortest_path_costs_match_reference_on_graph_with_hubs(
    spark, task_rows, limit
):
    task_rows(limit)
    rng = random.Random(5)
    links = [(vertex, vertex + 1, 1.0) for vertex in range(150) if vertex % 40]
    links += [
        (hub, vertex, rng.randint(2, 9) / 2)
        for hub in (500, 501)
        for vertex in rng.sample(range(150), 70)
    ]
    edges = [(edge_id, *link) for edge_id, link in enumerate(links)]
    od_pairs = [(a, a + rng.choice([1, 3, 60])) for a in range(0, 120, 2)]
    od_pairs += [(500, 501), (7, 500), (501, 7), (500, 500)]

    edges_df = make_df(spark, "edge long, source long, target long, cost double", edges)
    edges_df = edges_df.withColumn("locality", F.col("target"))
    result_df = shortest_path_costs(
        edges_df, make_df(spark, "origin long, destination long", od_pairs)
    )
    assert_rows(
        result_df,
        [
            (a, b, sum(steps[-1][2:]))
            for a, b in od_pairs
            if (steps := best_paths(edges, a).get(b))
        ],
    )


def test_nearest_site_join_handles_dense_sites_and_duplicate_probe_locations(spark):
    rng = random.Random(9)
    sites = [(rng.uniform(0, 0.008), rng.uniform(0, 0.008)) for _ in range(1500)]
    probes = [
        (rng.uniform(-0.005, 0.013), rng.uniform(0, 0.008)) for _ in range(300)
    ] + [(-0.0, 0.004)] * 150

    def make_points_df(id_col, points):
        return make_df(
            spark,
            f"{id_col} long, geom {POINT}",
            enumerate(make_point(*point) for point in points),
        )

    result_df = join_nearest_site(
        make_points_df("probe", probes), make_points_df("site", sites), "site"
    ).select("probe", "site")
    nearest_ids = [
        min(range(len(sites)), key=lambda site_id: math.dist(probe, sites[site_id]))
        for probe in probes
    ]
    assert_rows(result_df, enumerate(nearest_ids))
