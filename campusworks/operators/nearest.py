"""Nearest-neighbour join from query points to sites by planar lon/lat distance, with no distance limit.

Each distinct point is searched once. Most have a nearby site, which a single grid join finds. The rest are
either far from any site or in a cell too dense to search exhaustively, and use a top-down search of a grid
pyramid. Each level prunes the cells whose bounding box cannot contain the nearest site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusworks.functions.boxes import (
    bounding_box,
    min_distance_to_box,
    min_max_distance_to_box,
)
from campusworks.functions.geometry import planar_distance
from campusworks.operators.ordering import first_per_group
from campusworks.session import get_shuffle_partitions
from campusworks.sources.scratch import materialize

# Each cell has 16 x 16 children. Cells are about 600 m wide four levels below the root, and 2 m wide at six.
_BITS_PER_LEVEL = 4
_LEVELS, _LEVELS_FOR_CROWDS = 4, 6
# Search radius in degrees, and maximum candidate sites per point, for the initial grid join.
_NEARBY_DISTANCE = 0.004
_SITES_PER_GRID_CELL = 1000


def join_nearest_site(queries: DataFrame, sites: DataFrame, site_id: str) -> DataFrame:
    """Replace each query point's ``geom`` with the id, ``site_geom`` and ``distance`` of its nearest site.

    Points must be valid, and sites at least a few metres apart. Ties are broken by lowest id.
    Returns no rows if ``sites`` is empty.
    """
    sites = sites.select(site_id, F.col("geom").alias("site_geom"))
    distance = planar_distance(F.col("geom"), F.col("site_geom"))

    def select_nearest(pairs: DataFrame) -> DataFrame:
        with_distance = pairs.select("geom", *sites.columns, distance.alias("distance"))
        return first_per_group(with_distance, ["geom"], ["distance", site_id])

    grid_index = _index_sites_by_grid(sites)
    cell_key = ["lon_listed", "lat_listed"]
    dense_cells = (
        grid_index.groupBy(cell_key)
        .count()
        .filter(F.col("count") > _SITES_PER_GRID_CELL)
    )
    same_cell = [
        F.floor(F.col("geom")[axis] / (2 * _NEARBY_DISTANCE)) == F.col(f"{axis}_listed")
        for axis in ("lon", "lat")
    ]
    points = queries.select("geom").distinct()
    sparse_cells = grid_index.join(dense_cells, cell_key, "left_anti")
    nearby = materialize(
        select_nearest(
            points.join(
                sparse_cells, [*same_cell, distance < _NEARBY_DISTANCE * 0.999], "left"
            )
        )
    )

    matched = nearby.filter(F.col(site_id).isNotNull())
    unmatched = nearby.filter(F.col(site_id).isNull())
    if not unmatched.isEmpty():
        levels = _LEVELS if dense_cells.isEmpty() else _LEVELS_FOR_CROWDS
        site_cells = sites.withColumn(
            "cell", _finest_cell_id(F.col("site_geom"), levels)
        )
        candidates = _find_candidate_cells(
            unmatched.select("geom"), _build_grid_pyramid(site_cells, levels), levels
        ).join(site_cells, "cell")
        matched = matched.unionByName(
            select_nearest(candidates.filter(distance <= F.col("bound")))
        )
    return queries.join(matched, "geom").drop("geom")


def _index_sites_by_grid(sites: DataFrame) -> DataFrame:
    """Replicate each site into its four nearest grid cells."""
    for axis in ("lon", "lat"):
        lower = F.floor(F.col("site_geom")[axis] / (2 * _NEARBY_DISTANCE) - 0.5)
        sites = sites.withColumn(f"{axis}_listed", F.explode(F.array(lower, lower + 1)))
    return sites


def _finest_cell_id(geom: Column, levels: int) -> Column:
    """Return the id of the level-0 cell containing a point, with its x and y indices packed into one integer."""
    grid_size = 2 ** (_BITS_PER_LEVEL * levels)
    x = F.least(F.floor((geom["lon"] + 180) / (360 / grid_size)), F.lit(grid_size - 1))
    return x * grid_size + F.floor((geom["lat"] + 90) / (360 / grid_size))


def _build_grid_pyramid(sites: DataFrame, levels: int) -> DataFrame:
    """List the non-empty ``children`` and their bounding boxes for each non-empty ``cell``, from ``level`` 1 up."""
    grid_size = 2 ** (_BITS_PER_LEVEL * levels)
    # Bitmasks that map a level-0 cell id to its ancestor at each level.
    masks = F.lit(
        [
            (grid_size - 2 ** (level * _BITS_PER_LEVEL)) * (grid_size + 1)
            for level in range(levels + 1)
        ]
    )
    parent, child = (
        F.col("cell").bitwiseAND(masks[F.col("level") - offset]) for offset in (0, 1)
    )
    return materialize(
        sites.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(levels))))
        .groupBy("level", parent.alias("parent"), child.alias("cell"))
        .agg(bounding_box(F.col("site_geom")).alias("box"))
        .groupBy("level", "parent")
        .agg(F.collect_list(F.struct("cell", "box")))
        .toDF("level", "cell", "children")
    )


def _find_candidate_cells(
    queries: DataFrame, pyramid: DataFrame, levels: int
) -> DataFrame:
    """Return a row per query point and level-0 ``cell`` that may contain its nearest site, at most ``bound`` away."""
    geom, box = F.col("geom"), F.col("box")
    distance_bounds = {
        "gap": min_distance_to_box(box, geom),
        "reach": min_max_distance_to_box(box, geom),
    }
    in_range = F.col("gap") <= F.col("bound")
    upper_bound = F.min("reach").over(Window.partitionBy("geom"))
    queries = queries.repartition(get_shuffle_partitions(queries.sparkSession), "geom")
    for level in range(levels, 0, -1):
        cells = pyramid.filter(F.col("level") == level)
        if level == levels:
            queries = queries.withColumns(
                {
                    "children": cells.select("children").scalar(),
                    "bound": F.lit(float("inf")),
                }
            )
        else:
            queries = queries.join(cells, "cell")
        children = (
            queries.select("geom", "bound", F.inline("children"))
            .withColumns(distance_bounds)
            .filter(in_range)
        )
        queries = children.withColumn("bound", upper_bound).filter(in_range)
    return queries
