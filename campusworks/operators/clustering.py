"""Single-linkage clustering of nearby points, using planar lon/lat distance.

Grid cells are small enough that all points in a cell belong to the same cluster. Cells are then linked
regardless of how many points they hold, which avoids pairwise point comparisons. Bounding boxes usually
determine whether two cells are connected. Otherwise both cells are repeatedly subdivided until the
bounding boxes of the subcells are conclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.functions.boxes import (
    bounding_box,
    min_distance_between_boxes,
    max_distance_between_boxes,
)
from campusworks.operators.components import connected_components
from campusworks.operators.joins import semi_join_batch, union_all
from campusworks.sources.scratch import materialize

# Just under 1/sqrt(2), so that any two points in a cell are within the tolerance.
_CELL_WIDTH_FACTOR = 0.7
# Cells are joined on tiles this many cells wide, which avoids enumerating every neighbouring cell.
_CELLS_PER_TILE = 8
_SUBCELLS_PER_AXIS = 8
# Below this, a cell's two grid indices would not fit in one 64-bit id.
_MIN_TOLERANCE = 1e-6
_CELL_PAIR_COLUMNS = ["cell_a", "cell_b"]


def cluster_points(points: DataFrame, tolerance: float) -> DataFrame:
    """Add a ``cluster`` id shared by valid ``geom`` points at most ``tolerance`` degrees apart."""
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"The tolerance must be at least {_MIN_TOLERANCE} degrees.")
    x, y = (F.floor(coordinate) for coordinate in _to_grid_coordinates(tolerance))
    points = points.withColumn("_cell", x * 2**32 + y)
    clusters = connected_components(_find_connected_cell_pairs(points, tolerance)).toDF(
        "_cell", "cluster"
    )
    return (
        points.join(clusters, "_cell", "left")
        .withColumn("cluster", F.coalesce("cluster", "_cell"))
        .drop("_cell")
    )


def _to_grid_coordinates(tolerance: float) -> list[Column]:
    return [
        F.col("geom")[axis] / (tolerance * _CELL_WIDTH_FACTOR)
        for axis in ("lon", "lat")
    ]


def _find_connected_cell_pairs(points: DataFrame, tolerance: float) -> DataFrame:
    """Return the cell pairs in which a point of one cell is within the tolerance of a point of the other."""
    cells = points.groupBy("_cell").agg(bounding_box(F.col("geom")))
    nearby_pairs = _filter_pairs_by_tolerance(
        _candidate_cell_pairs(cells, tolerance), tolerance
    )
    connected = [nearby_pairs.filter("certain")]
    unresolved = nearby_pairs.filter(~F.col("certain"))

    # A subcell id is its cell id followed by its index at each level of subdivision.
    subcell_id, scale = F.array("_cell"), 1.0
    while not unresolved.isEmpty():
        parent_id, scale = subcell_id, scale * _SUBCELLS_PER_AXIS
        x, y = (
            F.floor(F.pmod(coordinate * scale, F.lit(_SUBCELLS_PER_AXIS)))
            for coordinate in _to_grid_coordinates(tolerance)
        )
        subcell_id = F.array_append(parent_id, x * _SUBCELLS_PER_AXIS + y)
        subcell_points = points.select(
            parent_id.alias("parent"), subcell_id.alias("part"), "geom"
        )
        nearby_pairs = _filter_pairs_by_tolerance(
            _subdivide_pairs(unresolved, subcell_points), tolerance
        )
        connected.append(
            nearby_pairs.filter("certain").dropDuplicates(_CELL_PAIR_COLUMNS)
        )
        unresolved = nearby_pairs.join(connected[-1], _CELL_PAIR_COLUMNS, "left_anti")
    return union_all(connected).select(_CELL_PAIR_COLUMNS)


def _filter_pairs_by_tolerance(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Keep pairs whose minimum box distance is within the tolerance, flagged ``certain`` if the maximum is too."""
    box_a, box_b = F.col("box_a"), F.col("box_b")
    is_certain = (max_distance_between_boxes(box_a, box_b) <= tolerance).alias(
        "certain"
    )
    return materialize(
        pairs.filter(min_distance_between_boxes(box_a, box_b) <= tolerance).select(
            *_CELL_PAIR_COLUMNS, "part_a", "part_b", is_certain
        )
    )


def _candidate_cell_pairs(cells: DataFrame, tolerance: float) -> DataFrame:
    """Return distinct candidate cell pairs, a superset of those whose bounding boxes are within the tolerance."""
    tile_width = tolerance * _CELL_WIDTH_FACTOR * _CELLS_PER_TILE
    # Corresponding corners of two such boxes are at most one cell width plus the tolerance apart.
    margin = tolerance * (1 + _CELL_WIDTH_FACTOR) * 1.01
    left = cells.toDF("cell_a", "box_a")
    right = cells.toDF("cell_b", "box_b")
    for tile_col, side in (("tile_x", "west"), ("tile_y", "south")):
        corner = F.col("box_a")[side]
        nearby_tiles = F.sequence(
            F.floor((corner - margin) / tile_width),
            F.floor((corner + margin) / tile_width),
        )
        left = left.withColumn(tile_col, F.explode(nearby_tiles))
        right = right.withColumn(tile_col, F.floor(F.col("box_b")[side] / tile_width))
    return (
        left.join(right, ["tile_x", "tile_y"])
        .filter(F.col("cell_a") < F.col("cell_b"))
        .withColumns({"part_a": F.array("cell_a"), "part_b": F.array("cell_b")})
    )


def _subdivide_pairs(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Expand both sides of each pair into their non-empty subcells, each with its bounding box."""
    parents = pairs.select(F.explode(F.array("part_a", "part_b")).alias("parent"))
    points_by_subcell = semi_join_batch(points, parents, ["parent"]).groupBy(
        "parent", "part"
    )
    subcells = materialize(
        points_by_subcell.agg(bounding_box(F.col("geom")).alias("box"))
    )
    for side in "ab":
        parent_col = f"parent_{side}"
        subcell_col = f"part_{side}"
        pairs = pairs.withColumnRenamed(subcell_col, parent_col).join(
            subcells.toDF(parent_col, subcell_col, f"box_{side}"), parent_col
        )
    return pairs
