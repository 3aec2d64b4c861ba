"""Tests for map job outputs and the SQL proximity search."""

import pytest

from campusworks.plans.maps.distances import register_places_near
from campusworks.plans.maps.locations import (
    append_with_locations,
    export_map_layers,
    update_locations,
)
from campusworks.plans.maps.roads import build_road_topology, load_way_geometry
from campusworks.plans.maps.routes import plan_routes
from campusworks.sources.store import Store, publish_tables
from tests.support.brute_maps import find_pairs_within_radius
from tests.support.compare import assert_rows, rows
from tests.support.data import (
    make_arrow_table,
    at_minute,
    append_table_files,
    make_df,
    make_point,
)

TRIANGLE_WAYS = [
    {"wkt": "LINESTRING(0 0, 0.001 0)", "forward_cost": 50.0},
    {
        "wkt": "LINESTRING(0.001 0.001, 0.00105 0)",
        "forward_cost": -1.0,
        "reverse_cost": 40.0,
    },
    {"wkt": "LINESTRING(0 0, 0.001 0.001)", "forward_cost": 100.0},
    {"wkt": "POINT(0 0)"},
    {"wkt": "LINESTRING EMPTY"},
]


def test_unusable_geometry_is_quarantined(spark, data_dir, output_dir):
    append_table_files(data_dir, ways=TRIANGLE_WAYS)
    load_way_geometry(spark, data_dir, output_dir=output_dir)
    build_road_topology(spark, data_dir, output_dir=output_dir)
    store = Store(spark, output_dir)
    assert_rows(store.read("invalid_ways").select("way_id"), [(5,)])
    assert_rows(store.read("unusable_ways").select("way_id"), [(4,), (5,)])
    assert_rows(
        store.read("road_vertices"),
        [
            (1, make_point(0, 0)),
            (2, make_point(0.001, 0)),
            (3, make_point(0.001, 0.001)),
        ],
    )


def test_routing_uses_published_network_only_when_network_dir_is_set(spark, data_dir):
    students = [{"geom": make_point(-3, -3)}]
    places = [{"geom": make_point(0.001, 0.0012)}]
    append_table_files(
        data_dir,
        ways=TRIANGLE_WAYS,
        students=students,
        places=places,
        teachers=[],
        courses=[],
    )
    build_road_topology(spark, data_dir, output_dir=data_dir)
    append_table_files(
        data_dir, ways=[TRIANGLE_WAYS[2] | {"way_id": 9, "forward_cost": 1.0}]
    )
    calls_df = spark.createDataFrame(
        make_arrow_table("service_calls", [{"student_id": 1, "place_id": 1}])
    )
    assert_rows(
        plan_routes(spark, data_dir, calls=calls_df, network_dir=data_dir),
        [(1, "ok", 90.0, 2)],
    )
    assert_rows(plan_routes(spark, data_dir, calls=calls_df), [(1, "ok", 1.0, 1)])


def test_update_locations_is_idempotent(spark, data_dir):
    calls = [
        {
            "service": "locate",
            "student_id": 1,
            "called_at": at_minute(-step),
            **make_point(step, 0),
        }
        for step in range(3)
    ]
    append_table_files(
        data_dir,
        students=[{}, {"geom": make_point(5, 5)}],
        teachers=[{}],
        courses=[],
        service_calls=calls,
    )
    for _ in range(2):
        update_locations(spark, data_dir, output_dir=data_dir)
        store = Store(spark, data_dir)
        assert_rows(
            store.read("students").select("student_id", "geom"),
            [(1, make_point(0, 0)), (2, make_point(5, 5))],
        )
        assert_rows(store.read("teachers").select("geom"), [(None,)])


def test_append_adds_location_column_only_once(spark, output_dir):
    store = publish_tables(spark, output_dir, {"people": spark.range(1)})
    for key in (1, 2):
        locations_df = make_df(
            spark,
            "id long, geom struct<lon:double,lat:double>",
            [(key, make_point(key, 0))],
        )
        people_df = append_with_locations(store, "people", locations_df)
    assert_rows(people_df, [(0, None), (1, make_point(1, 0)), (2, make_point(2, 0))])


@pytest.mark.parametrize(
    "arguments, radius", [("0, 180", 1000), ("0, 180, 0", 0), ("0, 180, 2000", 2000)]
)
def test_places_near_sql_function_returns_places_within_radius(
    spark, data_dir, arguments, radius
):
    points = [
        make_point(-180, 0),
        make_point(179.995, 0.001),
        make_point(-179.99, 0),
        make_point(0, 0),
        make_point(181, 0),
        None,
    ]
    append_table_files(data_dir, places=[{"geom": point} for point in points])
    register_places_near(spark, data_dir)
    actual = dict(
        rows(spark.sql(f"SELECT place_id, distance_m FROM places_near({arguments})"))
    )
    expected = find_pairs_within_radius(
        [(0, make_point(180, 0), radius)], list(enumerate(points, 1))
    )
    assert actual == pytest.approx(
        {place_id: distance for (_, place_id), distance in expected.items()}
    )


@pytest.mark.parametrize(
    "lon, lat", [(-179.99, 70), (179.99, -70), (30, 89.99), (0, -90), (100, 89.95)]
)
def test_bounding_box_filter_keeps_matches_at_edges(spark, data_dir, lon, lat):
    lon_offsets = (0, 0.03, -0.03, 0.07, 25, -30, 90, 180)
    lat_offsets = (0, 0.004, -0.02)
    points = [
        make_point((lon + dlon + 180) % 360 - 180, lat + dlat)
        for dlon in lon_offsets
        for dlat in lat_offsets
    ]
    register_places_near(
        spark,
        append_table_files(data_dir, places=[{"geom": point} for point in points]),
    )
    expected = find_pairs_within_radius(
        [(0, make_point(lon, lat), 3000)], list(enumerate(points, 1))
    )
    assert_rows(
        spark.sql(f"SELECT 0, place_id FROM places_near({lat}, {lon}, 3000)"), expected
    )


def test_places_layer_includes_address_and_description(spark, data_dir, output_dir):
    append_table_files(
        data_dir,
        places=[{"address": "Calle 9", "description": "Open late"}],
        students=[],
        teachers=[],
        courses=[],
    )
    export_map_layers(spark, data_dir, output_dir=output_dir)
    layer_df = spark.read.json(f"{output_dir}/layer_places")
    assert_rows(layer_df.select("address", "description"), [("Calle 9", "Open late")])
