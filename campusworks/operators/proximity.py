"""Spatial distance join between points, implemented as an equi-join on grid cells.

The cells are cubes in Earth-centred (ECEF) coordinates. Each probe uses cubes at least as wide as its search
diameter, so it checks at most eight regardless of radius. Sites are replicated once per grid level in use,
of which there are at most twenty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.functions.geometry import (
    EQUATORIAL_RADIUS,
    is_valid_point,
    to_ecef,
    squared_chord_length,
    surface_distance,
)
from campusworks.operators.joins import salted_join

# Cubes are 2**level metres wide. Finer levels would only increase site replication.
_FINEST_LEVEL = 6
# Added to every radius during candidate selection so that rounding cannot exclude a site on the boundary.
_TOLERANCE_METRES = 0.001


def join_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    probe_id_col: str,
    site_id_col: str,
    radius: Column,
) -> DataFrame:
    """Join each probe to the sites at most ``radius`` metres away and add ``distance_m``.

    Both inputs must have a point column ``geom``, which is dropped, and no other column in common. ``radius`` is
    evaluated against ``probes``. Invalid points and negative or NaN radii produce no matches.
    """
    is_valid = is_valid_point(F.col("geom"))
    ecef_position = to_ecef(F.col("geom"))
    search_radius = (
        F.least(F.col("_radius"), F.lit(2 * EQUATORIAL_RADIUS)) + _TOLERANCE_METRES
    )
    probes = (
        probes.filter(is_valid & (radius >= 0) & ~F.isnan(radius))
        .withColumns({"_radius": radius.cast("double"), "_probe": ecef_position})
        .withColumn(
            "_level",
            F.greatest(F.ceil(F.log2(2 * search_radius)), F.lit(_FINEST_LEVEL)),
        )
        .drop("geom")
    )
    sites = sites.filter(is_valid).withColumn("_site", ecef_position).drop("geom")
    levels = [row[0] for row in probes.select("_level").distinct().collect()]

    is_candidate = (
        squared_chord_length(F.col("_probe"), F.col("_site"))
        <= search_radius * search_radius
    )
    return (
        salted_join(
            _explode_probe_cubes(probes, search_radius),
            _assign_site_cubes(sites, levels),
            "_cube",
            probe_id_col,
            site_id_col,
            is_candidate,
        )
        .withColumn("distance_m", surface_distance(F.col("_probe"), F.col("_site")))
        .filter(F.col("distance_m") <= F.col("_radius"))
        .drop("_cube", "_probe", "_site", "_radius")
    )


def _explode_probe_cubes(probes: DataFrame, search_radius: Column) -> DataFrame:
    for axis in "xyz":
        centre = F.col("_probe")[axis]
        cube_indices = F.sequence(
            _cube_index(centre - search_radius), _cube_index(centre + search_radius)
        )
        probes = probes.withColumn(f"_{axis}", F.explode(cube_indices))
    return probes.withColumn(
        "_cube", _cube_id(F.col("_x"), F.col("_y"), F.col("_z"))
    ).drop("_level", "_x", "_y", "_z")


def _assign_site_cubes(sites: DataFrame, levels: list[int]) -> DataFrame:
    cube_id = _cube_id(*[_cube_index(F.col("_site")[axis]) for axis in "xyz"])
    replicated_sites = sites.withColumn(
        "_level", F.explode(F.lit(levels).cast("array<long>"))
    )
    return replicated_sites.withColumn("_cube", cube_id).drop("_level")


def _cube_index(metres: Column) -> Column:
    return F.floor(metres / F.pow(F.lit(2), "_level"))


def _cube_id(x: Column, y: Column, z: Column) -> Column:
    """Pack the level and cube indices into one integer join key. Each index has a magnitude below 2**18."""
    radix = 2**19
    return ((F.col("_level") * radix + x) * radix + y) * radix + z
