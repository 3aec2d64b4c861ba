"""Walking routes from a student's or a teacher's home to a place or a classroom.

By default, jobs build the network from the current ways. Pass ``network_dir`` to reuse a published road network,
or ``overlay_dir`` to reuse a published routing overlay so that only the per-trip searches need to run.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.geometry import (
    is_valid_point,
    line_to_geojson,
    parse_wkt,
    z_order,
)
from campusworks.functions.labels import first_matching_label
from campusworks.operators.joins import lookup_join, semi_join_batch
from campusworks.operators.nearest import join_nearest_site
from campusworks.operators.paths import shortest_path_costs, shortest_path_steps
from campusworks.operators.regions import RoutingNetwork, prepare_network
from campusworks.plans.maps.locations import record_id_for_kind, read_locations
from campusworks.plans.maps.roads import RoadNetwork, read_network
from campusworks.session import run_concurrently
from campusworks.sources.scratch import checkpoint, materialize, new_scratch_path
from campusworks.sources.store import Store, publish_tables
from campusworks.sources.tables import read_service_calls, read_table

# Walking speed: 5 km/h in metres per minute.
METRES_PER_MINUTE = 83.33
# Record kinds allowed as route endpoints. The first of each is the default when a call specifies none.
ORIGIN_KINDS = ("student", "teacher")
TARGET_KINDS = ("place", "course")
# Walking trips are short, so stored overlays use small regions to limit each search to a few streets.
WAYS_PER_REGION = 1000

_ENDPOINT_COLUMNS = ["origin", "destination"]


def resolve_route_endpoints(
    spark: SparkSession, data_dir: str, calls: DataFrame | None = None
) -> DataFrame:
    """Look up each call's ``origin`` and ``target`` points, with the rejection reason in ``refusal`` on failure."""
    if calls is None:
        calls = read_service_calls(spark, data_dir, "route")
    rejection_rules: dict[str, Column] = {}
    for endpoint, kind_column, kinds in (
        ("origin", "subject_kind", ORIGIN_KINDS),
        ("target", "target_kind", TARGET_KINDS),
    ):
        keys = [f"{endpoint}_is", f"{endpoint}_id"]
        kind = F.coalesce(kind_column, F.lit(kinds[0]))
        keyed_calls = calls.withColumns(
            dict(zip(keys, (kind, record_id_for_kind(kind, kinds))))
        )
        calls = lookup_join(
            keyed_calls,
            read_locations(spark, data_dir, kinds).toDF(*keys, endpoint),
            keys,
            f"known_{endpoint}",
        )
        rejection_rules |= {
            f"bad_{endpoint}_kind": ~kind.isin(*kinds),
            f"unknown_{endpoint}": ~F.col(f"known_{endpoint}"),
        }
    rejection_rules["no_location"] = ~is_valid_point(F.col("origin")) | ~is_valid_point(
        F.col("target")
    )
    return calls.select(
        "call_id",
        "origin",
        "target",
        first_matching_label(rejection_rules).alias("refusal"),
    )


def _prepare_network_and_trips(
    spark: SparkSession,
    data_dir: str,
    located: DataFrame,
    network_dir: str | None,
    overlay_dir: str | None,
) -> tuple[RoutingNetwork, DataFrame]:
    """Return the routing network and each valid call's snapped ``origin`` and ``destination`` vertices."""
    if overlay_dir is None:
        roads = read_network(spark, data_dir, network_dir)
        network = prepare_network(_get_routable_edges(roads))
        vertices = roads.vertices
    else:
        store = Store(spark, overlay_dir)
        network = RoutingNetwork.load(store)
        vertices = store.read("overlay_vertices")
    return network, _snap_to_vertices(located, vertices)


def _snap_to_vertices(located: DataFrame, vertices: DataFrame) -> DataFrame:
    endpoints = F.posexplode(F.array("origin", "target")).alias("end_no", "geom")
    query_points = located.filter(F.col("refusal").isNull()).select(
        "call_id", endpoints
    )
    snapped = join_nearest_site(query_points, vertices, "vertex").groupBy("call_id")
    origin, destination = (
        F.max(F.when(F.col("end_no") == end_no, F.col("vertex"))) for end_no in (0, 1)
    )
    return materialize(
        snapped.agg(origin.alias("origin"), destination.alias("destination"))
    )


def _get_routable_edges(network: RoadNetwork) -> DataFrame:
    max_vertex_geom = F.greatest("source", "target")["geom"]
    return network.links.filter(F.col("cost").isNotNull()).select(
        F.col("way_id").alias("edge"),
        F.col("source.vertex").alias("source"),
        F.col("target.vertex").alias("target"),
        "cost",
        z_order(max_vertex_geom).alias("locality"),
    )


def build_route_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    network_dir: str | None = None,
    region_ways: int = WAYS_PER_REGION,
    roads: RoadNetwork | None = None,
) -> DataFrame:
    """Partition the road network into regions and publish the costs between boundary vertices (gates) for reuse.

    Returns the shortcut edges: the minimum cost and way count for each pair of gates connected within a region.
    Rebuild the overlay when the ways change. Pass ``roads`` to reuse an already loaded network.
    """
    roads = roads or read_network(spark, data_dir, network_dir)
    network = prepare_network(_get_routable_edges(roads), region_ways)
    store = Store(spark, output_dir)
    with store.release() as release:
        release.replace("overlay_vertices", roads.vertices)
        network.save(release)
    shortcuts = (
        store.read("gate_overlay")
        .select("region", "gate", F.inline("shortcuts"))
        .filter("previous < gate")
    )
    shortcuts = shortcuts.select("region", "previous", "gate", "cost", "hops")
    return shortcuts.toDF("region", "low_gate", "high_gate", "cost", "way_count")


def plan_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    calls: DataFrame | None = None,
    network_dir: str | None = None,
    overlay_dir: str | None = None,
) -> DataFrame:
    """Compute each route call's shortest-path cost and walking time, or the reason it cannot be routed.

    ``calls`` must match the ``service_calls`` schema and defaults to the route calls in that table.
    All results are published, including rejected calls.
    """
    located = checkpoint(resolve_route_endpoints(spark, data_dir, calls))
    network, trips = _prepare_network_and_trips(
        spark, data_dir, located, network_dir, overlay_dir
    )
    routes = trips.join(
        materialize(shortest_path_costs(network, trips)), _ENDPOINT_COLUMNS
    )
    cost = F.col("total_cost")
    results = located.join(routes.select("call_id", cost), "call_id", "left").select(
        "call_id",
        F.coalesce("refusal", F.when(cost.isNull(), "no_route").otherwise("ok")).alias(
            "verdict"
        ),
        cost,
        F.ceil(cost / METRES_PER_MINUTE).alias("walking_minutes"),
    )
    return publish_tables(spark, output_dir, {"route_answers": results}).read(
        "route_answers"
    )


def route_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: DataFrame | None = None,
    network_dir: str | None = None,
    overlay_dir: str | None = None,
) -> DataFrame:
    """Return the steps of each routable call's shortest path, with the GeoJSON geometry of each way."""
    located = checkpoint(resolve_route_endpoints(spark, data_dir, calls))
    network, trips = _prepare_network_and_trips(
        spark, data_dir, located, network_dir, overlay_dir
    )
    steps = materialize(
        shortest_path_steps(network, trips).withColumnRenamed("edge", "way_id")
    )
    geojson = line_to_geojson(parse_wkt(F.col("wkt"))).alias("geojson")
    geometry = materialize(
        semi_join_batch(read_table(spark, data_dir, "ways"), steps, ["way_id"]).select(
            "way_id", geojson
        )
    )
    output_columns = [
        "call_id",
        "step_no",
        "vertex",
        "way_id",
        "step_cost",
        "cost_before",
        "geojson",
    ]
    return (
        trips.join(steps, _ENDPOINT_COLUMNS)
        .join(geometry, "way_id", "left")
        .select(output_columns)
    )


def way_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: DataFrame | None = None,
    overlay_dir: str | None = None,
) -> DataFrame:
    """Count the route calls and distinct origin-destination pairs for each traversed way.

    Without ``overlay_dir``, first builds an overlay while concurrently snapping the calls to the road network.
    """
    located = resolve_route_endpoints(spark, data_dir, calls)
    if overlay_dir is None:
        overlay_dir = new_scratch_path(spark, "overlay")
        roads, located = run_concurrently(
            spark,
            partial(read_network, spark, data_dir, None),
            partial(checkpoint, located),
        )
        build_overlay = partial(
            build_route_overlay, spark, data_dir, output_dir=overlay_dir, roads=roads
        )
        _, trips = run_concurrently(
            spark, build_overlay, partial(_snap_to_vertices, located, roads.vertices)
        )
        network = RoutingNetwork.load(Store(spark, overlay_dir))
    else:
        network, trips = _prepare_network_and_trips(
            spark, data_dir, checkpoint(located), None, overlay_dir
        )
    steps = shortest_path_steps(network, trips).join(
        trips.groupBy(_ENDPOINT_COLUMNS).count(), _ENDPOINT_COLUMNS
    )
    return steps.groupBy(F.col("edge").alias("way_id")).agg(
        F.sum("count").alias("calls"), F.count("*").alias("trips")
    )
