"""Proximity searches and distance calculations. Distances are in metres on the WGS84 spheroid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.geometry import (
    EQUATORIAL_RADIUS,
    POLAR_RADIUS,
    point_to_geojson,
    to_ecef,
    surface_distance,
)
from campusworks.operators.ordering import number_rows, number_rows_per_group
from campusworks.operators.proximity import join_within_radius
from campusworks.sources.scratch import materialize
from campusworks.sources.tables import read_service_calls, read_table, read_tables

DEFAULT_RADIUS_M = 1000.0
# Lower bound on the length of one degree of latitude.
_MIN_METRES_PER_DEGREE = 110_000
PUBLIC_SERVICES = ("clinica", "farmacia", "correos")

_PLACE_COLUMNS = ("place_id", "place_name", "place_kind")


def nearby_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places within each proximity call's radius, ranked nearest first.

    Also registers the search as a SQL table function in the session; see :func:`register_places_near`.
    """
    register_places_near(spark, data_dir)
    calls = read_service_calls(spark, data_dir, "nearby").select(
        "call_id", F.struct("lon", "lat").alias("geom"), "radius_m"
    )
    places = read_table(spark, data_dir, "places").select(*_PLACE_COLUMNS, "geom")
    matches = join_within_radius(
        calls,
        places,
        "call_id",
        "place_id",
        F.coalesce("radius_m", F.lit(DEFAULT_RADIUS_M)),
    )
    return number_rows_per_group(
        materialize(matches.drop("radius_m")), ["call_id"], ["distance_m", "place_id"]
    )


def services_near_students(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = PUBLIC_SERVICES,
    radius_m: float = 3000.0,
) -> DataFrame:
    """Return the public services within ``radius_m`` of each student's home, with their GeoJSON geometry."""
    students, places = read_tables(spark, data_dir, "students", "places")
    services = places.filter(F.col("place_kind").isin(*kinds))
    services = services.select(
        *_PLACE_COLUMNS, "geom", point_to_geojson(F.col("geom")).alias("geojson")
    )
    matches = join_within_radius(
        students.select("student_id", "geom"),
        services,
        "student_id",
        "place_id",
        F.lit(radius_m),
    )
    return matches.select("student_id", *_PLACE_COLUMNS, "distance_m", "geojson")


def commute_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home-to-classroom distance for each enrollment; null if either location is unknown."""
    enrollments, students, courses = read_tables(
        spark, data_dir, "enrollments", "students", "courses"
    )
    homes = students.select("student_id", to_ecef(F.col("geom")).alias("home"))
    classrooms = courses.select("course_id", to_ecef(F.col("geom")).alias("classroom"))
    distance = surface_distance(F.col("home"), F.col("classroom")).alias("distance_m")
    commutes = enrollments.join(homes, "student_id", "left").join(
        classrooms, "course_id", "left"
    )
    return commutes.select("enrollment_id", "student_id", "course_id", distance)


def register_places_near(spark: SparkSession, data_dir: str) -> None:
    """Register the SQL table function ``places_near(lat, lon, radius DEFAULT 1000)``.

    It returns ``place_id``, ``place_name``, ``place_kind`` and ``distance_m``. Each search prefilters on a
    bounding box, which wraps at the antimeridian and covers all longitudes if it touches a pole.
    Distances use the same formula as :func:`campusworks.functions.geometry.surface_distance`.
    """
    lat_delta = f"radius / {_MIN_METRES_PER_DEGREE}"
    # No path within the radius leaves the box, and a degree of longitude is shortest at the box's poleward edge.
    lon_delta = f"CASE WHEN abs(lat) + {lat_delta} < 90 THEN {lat_delta} / cos(radians(abs(lat) + {lat_delta})) ELSE 360 END"
    geom = F.col("geom")
    places = read_table(spark, data_dir, "places")
    places = places.select(*_PLACE_COLUMNS, "geom.lat", "geom.lon", to_ecef(geom)).toDF(
        *_PLACE_COLUMNS, "north", "east", "spot"
    )
    places.filter(F.col("spot").isNotNull()).createOrReplaceTempView("place_positions")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION places_near(
            lat DOUBLE, lon DOUBLE, radius DOUBLE DEFAULT {DEFAULT_RADIUS_M}
        )
        RETURNS TABLE (place_id BIGINT, place_name STRING, place_kind STRING, distance_m DOUBLE)
        RETURN SELECT place_id, place_name, place_kind, distance_m
        FROM (
            SELECT
                *,
                {EQUATORIAL_RADIUS}D AS a,
                {POLAR_RADIUS}D AS b,
                atan(tan(radians(lat)) * (b / a)) AS reduced_lat,
                radians(CASE WHEN abs(lat) = 90 THEN 0 WHEN lon = 180 THEN -180 ELSE lon END) AS meridian,
                spot.x - cos(reduced_lat) * a * cos(meridian) AS dx,
                spot.y - cos(reduced_lat) * a * sin(meridian) AS dy,
                spot.z - sin(reduced_lat) * b AS dz,
                least(hypot(hypot(dx, dy) / a, dz / b) / 2, 1) AS half_chord,
                hypot(hypot(dx, dy), dz) * coalesce(try_divide(asin(half_chord), half_chord), 1) AS distance_m
            FROM place_positions
            WHERE north >= lat - {lat_delta} AND north <= lat + {lat_delta}
              AND (east >= lon - {lon_delta} AND east <= lon + {lon_delta}
                   OR east >= lon - {lon_delta} + 360 OR east <= lon + {lon_delta} - 360)
        )
        WHERE distance_m <= radius AND NOT isnan(radius) AND abs(lat) <= 90 AND abs(lon) <= 180
    """)


def places_near_point(
    spark: SparkSession,
    data_dir: str,
    *,
    lat: float,
    lon: float,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Return the places within ``radius_m`` of a point, ranked nearest first, using the SQL table function."""
    register_places_near(spark, data_dir)
    matches = spark.sql("SELECT * FROM places_near(?, ?, ?)", args=[lat, lon, radius_m])
    return number_rows(matches, ["distance_m", "place_id"])
