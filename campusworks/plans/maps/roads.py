"""Build a routable road network from raw road segments."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.geometry import (
    is_valid_point,
    is_wkt,
    line_ends,
    line_to_geojson,
    parse_wkt,
    point_to_geojson,
)
from campusworks.functions.labels import first_matching_label
from campusworks.functions.numbers import is_finite
from campusworks.operators.clustering import cluster_points
from campusworks.operators.nearest import join_nearest_site
from campusworks.operators.ordering import first_per_group, number_rows
from campusworks.sources.scratch import materialize
from campusworks.sources.store import Store, publish_tables
from campusworks.sources.tables import read_table

# Endpoints within this distance, in degrees, are merged into one vertex.
MERGE_TOLERANCE = 0.0001


class RoadNetwork(NamedTuple):
    """The vertices and edges of a road network.

    ``vertices`` holds each ``vertex`` and its ``geom``. ``links`` has one row per way with a valid line
    geometry: its ``way_id``, its ``source`` and ``target`` vertices, and its ``cost`` (null if the way is closed).
    """

    vertices: DataFrame
    links: DataFrame


def _valid_cost_or_null(column: str) -> Column:
    return F.when(is_finite(F.col(column)) & (F.col(column) >= 0), F.col(column))


def build_road_network(
    ways: DataFrame, tolerance: float = MERGE_TOLERANCE
) -> RoadNetwork:
    """Build a network by transitively clustering endpoints within ``tolerance`` into vertices.

    Each vertex takes the position of its cluster's first endpoint, ordered by way id and then start before end.
    Vertices are numbered from 1 in that order, so the result is independent of input order. Edges are
    undirected and use the lower of the way's valid forward and reverse costs.
    """
    cost = F.least(
        _valid_cost_or_null("forward_cost"), _valid_cost_or_null("reverse_cost")
    ).alias("cost")
    endpoints = ways.select(
        "way_id", cost, F.posexplode(line_ends(F.col("wkt"))).alias("end_no", "geom")
    )
    endpoints = cluster_points(materialize(endpoints), tolerance)

    sort_columns = ["way_id", "end_no"]
    vertices = number_rows(
        first_per_group(endpoints.drop("cost"), ["cluster"], sort_columns),
        sort_columns,
        "vertex",
    )
    snapped = endpoints.join(
        vertices.select("cluster", F.struct("vertex", "geom").alias("at")), "cluster"
    )
    source, target = (
        F.max(F.when(F.col("end_no") == end_no, F.col("at"))) for end_no in (0, 1)
    )
    links = snapped.groupBy("way_id", "cost").agg(
        source.alias("source"), target.alias("target")
    )
    return RoadNetwork(vertices.select("vertex", "geom"), links)


def read_network(
    spark: SparkSession, data_dir: str, network_dir: str | None
) -> RoadNetwork:
    """Read the ``build_road_topology`` output from ``network_dir`` if given, or build the network from the current ways."""
    if network_dir is None:
        return build_road_network(read_table(spark, data_dir, "ways"))
    store = Store(spark, network_dir)
    return RoadNetwork(store.read("road_vertices"), store.read("road_ways"))


def load_way_geometry(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the ways' WKT into a typed geometry table and return a summary of each way with its GeoJSON.

    Rows that are not a valid point or line are written to ``invalid_ways`` and reported with shape ``invalid``.
    """
    ways = read_table(spark, data_dir, "ways")
    wkt = F.col("wkt")
    tables = {
        "way_geometry": ways.withColumn("points", parse_wkt(wkt)).drop("wkt"),
        "invalid_ways": ways.filter(~is_wkt(wkt)),
    }
    geometry = publish_tables(spark, output_dir, tables).read("way_geometry")

    points = F.col("points")
    point_count = F.array_size("points")
    start = F.element_at(points, 1)
    end = F.element_at(points, -1)
    return geometry.select(
        "way_id",
        first_matching_label(
            {"Point": point_count == 1, "LineString": point_count > 1},
            otherwise="invalid",
        ).alias("shape"),
        point_count.alias("point_count"),
        start["lon"].alias("start_lon"),
        start["lat"].alias("start_lat"),
        end["lon"].alias("end_lon"),
        end["lat"].alias("end_lat"),
        F.when(point_count == 1, point_to_geojson(start))
        .otherwise(line_to_geojson(points))
        .alias("geojson"),
    )


def build_road_topology(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tolerance: float = MERGE_TOLERANCE,
) -> DataFrame:
    """Publish the road network's vertices, its ways, and the ways without a valid line geometry.

    Returns each way in the network with the ids and coordinates of its source and target vertices. Pass the
    output directory as ``network_dir`` to snapping and routing jobs to avoid rebuilding the network.
    """
    ways = read_table(spark, data_dir, "ways")
    network = build_road_network(ways, tolerance)
    store = Store(spark, output_dir)
    with store.release() as release:
        release.replace("road_vertices", network.vertices)
        release.replace("road_ways", ways.join(network.links, "way_id"))
        release.replace(
            "unusable_ways", ways.join(release.read("road_ways"), "way_id", "left_anti")
        )
    endpoints = ("source", "target")
    return store.read("road_ways").select(
        "way_id",
        *[
            F.col(f"{endpoint}.vertex").alias(f"{endpoint}_vertex")
            for endpoint in endpoints
        ],
        *[
            F.col(f"{endpoint}.geom.{axis}").alias(f"{endpoint}_{axis}")
            for endpoint in endpoints
            for axis in ("lon", "lat")
        ],
    )


def snap_students_to_network(
    spark: SparkSession, data_dir: str, *, network_dir: str | None = None
) -> DataFrame:
    """Find the nearest road vertex to each student's home by planar distance in degrees, with no distance limit."""
    homes = (
        read_table(spark, data_dir, "students")
        .select("student_id", "geom")
        .filter(is_valid_point(F.col("geom")))
    )
    return join_nearest_site(
        homes, read_network(spark, data_dir, network_dir).vertices, "vertex"
    ).select(
        "student_id",
        "vertex",
        F.col("site_geom.lon").alias("vertex_lon"),
        F.col("site_geom.lat").alias("vertex_lat"),
        F.col("distance").alias("distance_degrees"),
    )
