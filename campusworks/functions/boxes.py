"""Bounding boxes and distance bounds, in degrees, on the lon/lat plane.

A box is a struct of ``west``, ``east``, ``south`` and ``north``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusworks.functions.geometry import planar_length

_BOUNDS_BY_AXIS = {"lon": ("west", "east"), "lat": ("south", "north")}


def bounding_box(geom: Column) -> Column:
    """Aggregate a group's points into their minimum bounding box."""
    lon, lat = geom["lon"], geom["lat"]
    return F.struct(
        F.min(lon).alias("west"),
        F.max(lon).alias("east"),
        F.min(lat).alias("south"),
        F.max(lat).alias("north"),
    )


def min_distance_to_box(box: Column, geom: Column) -> Column:
    """Return a lower bound on the distance from ``geom`` to any point in the box (MINDIST)."""
    axis_distances = [
        F.greatest(box[low] - geom[axis], geom[axis] - box[high], F.lit(0.0))
        for axis, (low, high) in _BOUNDS_BY_AXIS.items()
    ]
    return planar_length(*axis_distances)


def min_max_distance_to_box(box: Column, geom: Column) -> Column:
    """Return an upper bound on the distance from ``geom`` to its nearest neighbour in the box (MINMAXDIST).

    The bound holds because a minimum bounding box has a point on each of its sides.
    """
    lon_dists, lat_dists = (
        [F.abs(box[side] - geom[axis]) for side in sides]
        for axis, sides in _BOUNDS_BY_AXIS.items()
    )
    return F.least(
        planar_length(F.least(*lon_dists), F.greatest(*lat_dists)),
        planar_length(F.greatest(*lon_dists), F.least(*lat_dists)),
    )


def min_distance_between_boxes(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between any point in box ``a`` and any point in box ``b``."""
    return planar_length(
        *[
            F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0))
            for low, high in _BOUNDS_BY_AXIS.values()
        ]
    )


def max_distance_between_boxes(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between any point in box ``a`` and any point in box ``b``."""
    return planar_length(
        *[
            F.greatest(a[high] - b[low], b[high] - a[low])
            for low, high in _BOUNDS_BY_AXIS.values()
        ]
    )
