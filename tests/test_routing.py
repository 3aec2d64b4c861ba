"""Routing over regions, through hubs and from a stored overlay, against brute force."""

import random
from functools import cache, partial

import pytest
from pyspark.sql import functions as F

from campusworks.operators import district_search, overlay, pointers
from campusworks.operators.paths import shortest_path_costs, shortest_path_steps
from campusworks.operators.regions import RoutingNetwork, prepare_network
from campusworks.sources.store import Store
from tests.support.brute_maps import best_paths
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df
from tests.support.spies import spy_on


def make_grid_links(width, height):
    cells = range(width * height)
    return [(n, n + 1) for n in cells if (n + 1) % width] + [
        (n, n + width) for n in cells[:-width]
    ]


def assign_edge_ids(chance, links):
    return [
        (edge, *link)
        for edge, link in zip(chance.sample(range(-999, 9999), len(links)), links)
    ]


def make_network_df(spark, edges):
    network = make_df(spark, "edge long, source long, target long, cost double", edges)
    return network.withColumn("locality", F.col("source"))


def make_trips_df(spark, trips):
    return make_df(spark, "origin long, destination long", trips)


def reference_route_steps(edges, trips):
    paths = cache(partial(best_paths, edges))
    return [
        (a, b, number, *step)
        for a, b in set(trips)
        for number, step in enumerate(paths(a).get(b, []), 1)
    ]


def reference_route_costs(edges, trips):
    totals = {
        (a, b): cost + before
        for a, b, *_, cost, before in reference_route_steps(edges, trips)
    }
    return [(*trip, total) for trip, total in totals.items()]


@pytest.fixture(autouse=True)
def small_districts(monkeypatch):
    monkeypatch.setattr(overlay, "_REGIONS_PER_DISTRICT", 2)


def test_a_chain_is_unrolled_in_logarithmically_many_passes(spark, monkeypatch):
    stored = spy_on(monkeypatch, pointers, "materialize")
    links = [("long", n, n - 1, 2) for n in range(1, 1000)] + [
        ("forked", n, n // 2, n) for n in range(1, 16)
    ]
    walkers = [("long", "a", 999), ("forked", "b", 5), ("forked", "c", 0)]
    starts = make_df(spark, "tree string, who string, node long", walkers)
    found = pointers.expand_ancestors(
        make_df(spark, "tree string, node long, previous long, length long", links),
        starts,
        ["tree"],
    )
    expected = [("a", n, 2 * (999 - n)) for n in range(1000)]
    expected += [("b", 5, 0), ("b", 2, 5), ("b", 1, 7), ("b", 0, 8), ("c", 0, 0)]
    assert_rows(found.select("who", "node", "distance"), expected)
    assert len(stored) == 1 + 10


def test_a_grid_on_which_every_path_ties_has_the_same_steps_when_cut(spark):
    chance = random.Random(1)
    edges = assign_edge_ids(chance, [(*link, 1.0) for link in make_grid_links(9, 9)])
    trips = [(a, b) for a in range(81) for b in range(81)]
    network = prepare_network(make_network_df(spark, edges), region_edges=40)
    assert_rows(
        shortest_path_steps(network, make_trips_df(spark, trips)),
        reference_route_steps(edges, trips),
    )


@pytest.mark.parametrize(
    "region_edges", [None, 110], ids=["whole pieces", "cut into regions"]
)
def test_steps_through_between_and_around_hubs(spark, region_edges):
    chance = random.Random(2)
    links = [
        (*link, chance.choice([0.0, 1.0, 1.0, 2.0])) for link in make_grid_links(10, 10)
    ]
    links += [(n, n + 1, 1.0) for n in range(200, 290) if n % 7]
    for hub, near in ((500, range(40)), (501, range(60, 100)), (502, [])):
        ends = [*near, *chance.sample(range(200, 290), 70 - len(near))]
        links += [(hub, end, float(chance.randint(1, 3))) for end in ends]
    edges, ends = assign_edge_ids(chance, [*links, (500, 502, 2.0)]), [
        *range(0, 100, 3),
        *range(200, 290, 9),
        500,
        501,
        502,
    ]
    trips = [(a, b) for a in ends for b in ends]
    network = prepare_network(make_network_df(spark, edges), region_edges)
    assert sorted(network.hubs) == [500, 501, 502] and (network.overlay is None) == (
        region_edges is None
    )
    assert_rows(
        shortest_path_steps(network, make_trips_df(spark, trips)),
        reference_route_steps(edges, trips),
    )


def test_a_stored_overlay_serves_a_batch_by_searching_only_its_end_regions(
    spark, output_dir, monkeypatch
):
    chance = random.Random(3)
    edges = assign_edge_ids(
        chance, [(*link, chance.uniform(1, 2)) for link in make_grid_links(4, 45)]
    )
    with Store(spark, output_dir).release() as release:
        prepare_network(make_network_df(spark, edges), region_edges=63).save(release)

    searched, crossed = (
        spy_on(monkeypatch, overlay, name)
        for name in ("measure_legs", "work_by_region")
    )
    trips = [(1, 90), (2, 5), (89, 3)]
    found = shortest_path_costs(
        RoutingNetwork.load(Store(spark, output_dir)), make_trips_df(spark, trips)
    )
    assert_rows(found, reference_route_costs(edges, trips))

    def regions(calls):
        return {
            region
            for _, orders, *_ in calls
            for (region,) in rows(orders.select("region"))
        }

    assert regions(searched) == {1, 3}
    assert regions(crossed) == {1, 2}, "the landmarks rule out the third district"


def test_the_searches_that_cross_a_district_share_their_steps(spark, monkeypatch):
    label = "cost: double, hops: long, last_edge: long, rank: long"
    chain = make_df(
        spark,
        f"gate long, own_region long, landmarks array<double>, shortcuts array<struct<previous: long, {label}>>",
        [
            (a, n, [2.0 * a], [(b, 2.0, 3, n, 1)])
            for n in range(1, 5)
            for a, b in ((n - 1, n), (n, n - 1))
        ],
    )
    orders = make_df(
        spark,
        f"origin long, aim long, limit double, landmarks array<double>, entries array<struct<gate: long, {label}>>",
        [(a, 4, 100.0, [8.0] * (a % 2), [(0, float(a), 0, 0, 0)]) for a in range(100)],
    )
    steps = spy_on(monkeypatch, district_search._ShortcutMatrices, "improve")
    found = district_search.cross_district(chain.toArrow(), orders.toArrow())
    labels = [
        row
        for some in found
        for row in zip(some["origin"], some["gate"], some["cost"], some["hops"])
    ]
    reached = [
        (a, n)
        for a in range(100)
        for n in range(1, 5)
        if a + (8 if a % 2 else 2 * n) <= 100
    ]
    assert sorted(labels) == [(a, n, a + 2 * n, 3 * n) for a, n in reached]
    assert len(steps) <= 8
