"""Shortest-path routing across the regions of a network component (``piece``) that is too large for one task.

Regions meet at boundary vertices called *gates*. The overlay graph stores a *shortcut* for the shortest leg between
each pair of gates in a region, so a trip searches only its endpoints' regions and uses shortcuts elsewhere. The overlay
also stores each gate's distance from a few landmarks, which gives a lower bound on its distance to any destination
(Goldberg and Harrelson, 2005). Searches are pruned with this bound to avoid exploring the whole graph.

Each task processes the shortcuts of a *district* of neighbouring regions, so a search needs one iteration per district
it crosses. The state passed between iterations is a *label* per search and gate: its cost and the ``previous`` gate.
Paths are reconstructed from these predecessor pointers afterwards, and only on demand.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from campusworks.operators.district_search import cross_district
from campusworks.operators.joins import semi_join_batch, union_all
from campusworks.operators.ordering import first_per_group
from campusworks.operators.pointers import expand_ancestors
from campusworks.operators.region_search import (
    LEG_KEY,
    REGION_KEY,
    measure_legs,
    work_by_region,
)
from campusworks.sources.schemas import DOUBLE, ID, build_struct
from campusworks.sources.scratch import materialize

TRIP_KEY = ["piece", "origin", "destination"]
_SHORTCUT_SCHEMA = build_struct(
    previous=ID, cost=DOUBLE, hops=ID, last_edge=ID, rank=ID
)
OVERLAY_SCHEMA = build_struct(
    piece=ID,
    gate=ID,
    region=ID,
    shortcuts=ArrayType(_SHORTCUT_SCHEMA),
    landmarks=ArrayType(DOUBLE),
)

_LANDMARKS = 7
_REGIONS_PER_DISTRICT = 16
_CROSSINGS_PER_TASK = 256
# The first attempt visits only gates that could lie on a path costing up to this multiple of the trip's lower bound.
_INITIAL_DETOUR_FACTOR = 1.3
# Widen bounds by more than the floating-point error accumulated when summing doubles.
_ROUNDING_FACTOR = 1 + 1e-9
# A search is keyed by its origin and target (``aim``): the destination, or the origin itself for a one-to-all search.
_SEARCH_KEY = ["piece", "origin", "aim"]
_LABEL_ORDER = ["cost", "hops", "last_edge", "rank"]
_LABEL_ID_COLUMNS = [
    *_SEARCH_KEY,
    "gate",
    "region",
    "previous",
    "length",
    *_LABEL_ORDER[1:],
]
_LABEL_SCHEMA = build_struct(**dict.fromkeys(_LABEL_ID_COLUMNS, ID), cost=DOUBLE)


class RoutingResult(NamedTuple):
    """Trip ``costs``, including ``hops`` and ``last_edge``, and a callable that computes the trips' ``legs``.

    Each leg has a ``region``, ``leg_origin``, ``leg_destination`` and the number of remaining steps (``steps_after``).
    All legs lie on shortest paths. On ties, a trip may have legs from several paths, including the preferred one.
    """

    costs: DataFrame
    legs: Callable[[], DataFrame]


def build_overlay(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the incoming ``shortcuts`` and distances from the ``landmarks`` for each ``gate`` of each region.

    ``members`` has one row per region and ``vertex``, with an ``is_gate`` flag and a ``position`` between 0 and 1
    in the ordering used to partition the component. Landmarks are gates spaced evenly along that ordering.
    """
    gates = members.filter("is_gate").withColumnRenamed("vertex", "gate")
    legs = measure_legs(
        edges, _legs_from_all_gates(gates, "gate"), ranked=True
    ).withColumnRenamed("destination", "gate")
    shortcuts = F.collect_list(
        F.struct(F.col("origin").alias("previous"), *_LABEL_ORDER)
    ).alias("shortcuts")
    overlay = materialize(legs.groupBy(*REGION_KEY, "gate").agg(shortcuts))

    offsets = [
        F.abs(F.col("position") - i / (_LANDMARKS - 1)) for i in range(_LANDMARKS)
    ]
    nearest_gates = [F.min_by("gate", F.struct(offset, "gate")) for offset in offsets]
    landmark_gates = gates.groupBy("piece").agg(F.array(*nearest_gates).alias("all"))
    landmarks = materialize(
        landmark_gates.select("piece", F.posexplode("all").alias("aim", "origin"))
    )
    seeds = landmarks.selectExpr(
        "*", "origin AS gate", "0 AS cost", "0 AS hops", "NULL AS region"
    )
    no_pruning = {"limit": F.lit(math.inf), "landmarks": _empty_landmarks()}
    labels = _propagate_labels(
        overlay.withColumns(no_pruning),
        _to_seed_labels(seeds),
        landmarks.withColumns(no_pruning),
    )
    distances = F.array(
        *(F.min(F.when(F.col("aim") == i, F.col("cost"))) for i in range(_LANDMARKS))
    )
    distances = labels.groupBy("piece", "gate").agg(distances.alias("landmarks"))
    return materialize(overlay.join(distances, ["piece", "gate"]))


def route_across_regions(
    edges: DataFrame, members: DataFrame, overlay: DataFrame, trips: DataFrame
) -> RoutingResult:
    """Find the best paths of distinct ``trips``, a stored table, within pieces that are cut into regions."""
    access_legs, direct_legs = _search_end_regions(edges, members, trips)
    bounded_trips = materialize(_with_bounds(trips, access_legs, direct_legs, overlay))
    exit_legs = access_legs.drop("is_gate", "is_hub").withColumnRenamed(
        "end", "destination"
    )

    def search_within_limit(
        batch: DataFrame, limit_col: str, tighten: bool
    ) -> tuple[DataFrame, DataFrame]:
        padded_limit = F.max(limit_col) * _ROUNDING_FACTOR**2
        searches = batch.groupBy(_SEARCH_KEY).agg(
            padded_limit.alias("limit"), F.first("landmarks").alias("landmarks")
        )
        labels = _propagate_labels(
            overlay,
            _build_initial_labels(searches, access_legs, overlay),
            searches,
            exit_legs if tighten else None,
        )
        gate_costs = labels.selectExpr(
            *_SEARCH_KEY, "gate", "cost AS cost_before", "hops AS hops_before"
        )
        arrivals = (
            batch.select(*TRIP_KEY, "aim")
            .join(exit_legs, ["piece", "destination"])
            .join(gate_costs, [*_SEARCH_KEY, "gate"])
        )
        totals = {
            name: F.col(f"{name}_before") + F.col(name) for name in ("cost", "hops")
        }
        arrivals = first_per_group(
            arrivals.withColumns({**totals, "steps_after": F.col("hops")}),
            TRIP_KEY,
            _LABEL_ORDER,
        )
        candidates = union_all(
            [arrivals, semi_join_batch(direct_legs, batch, TRIP_KEY)]
        )
        path_rank = F.rank().over(Window.partitionBy(TRIP_KEY).orderBy("cost", "hops"))
        return (
            materialize(
                candidates.withColumn("place", path_rank).filter(F.col("place") == 1)
            ),
            labels,
        )

    best_paths, labels = search_within_limit(
        bounded_trips, "first_limit", tighten=False
    )
    within_limit = best_paths.join(bounded_trips, TRIP_KEY).filter(
        F.col("cost") <= F.col("first_limit") * _ROUNDING_FACTOR
    )
    retry_trips = materialize(
        bounded_trips.join(within_limit.select(TRIP_KEY), TRIP_KEY, "left_anti")
    )
    if not retry_trips.isEmpty():
        retry_paths, retry_labels = search_within_limit(
            retry_trips, "upper_bound", tighten=True
        )
        best_paths = best_paths.join(retry_trips, TRIP_KEY, "left_anti").unionByName(
            retry_paths
        )
        labels = labels.join(retry_trips, _SEARCH_KEY, "left_anti").unionByName(
            retry_labels
        )
    costs = best_paths.groupBy(*TRIP_KEY, "cost", "hops").agg(
        F.min("last_edge").alias("last_edge")
    )
    return RoutingResult(
        costs, lambda: _reconstruct_legs(best_paths, labels, access_legs)
    )


def _empty_landmarks() -> Column:
    return F.array().cast("array<double>")


def _legs_from_all_gates(vertices: DataFrame, name: str) -> DataFrame:
    return vertices.select(*REGION_KEY, F.lit(None).cast(ID), name).toDF(*LEG_KEY)


def _search_end_regions(
    edges: DataFrame, members: DataFrame, trips: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the access legs to each trip endpoint (``end``) from every ``gate`` of its regions, and single-leg trips."""
    endpoints = trips.select(
        "piece", F.explode(F.array("origin", "destination")).alias("vertex")
    )
    endpoints = materialize(
        semi_join_batch(members, endpoints, ["piece", "vertex"]).select(
            *REGION_KEY, "vertex", "is_gate", "is_hub"
        )
    )
    # A hub belongs to every region, so look up the trip's regions by its other endpoint.
    by_endpoint = {
        end: endpoints.select(*REGION_KEY, "vertex", "is_hub").toDF(
            *REGION_KEY, end, f"{end}_is_hub"
        )
        for end in TRIP_KEY[1:]
    }
    from_non_hubs = trips.join(
        by_endpoint["origin"].filter("NOT origin_is_hub"), ["piece", "origin"]
    )
    from_hubs = semi_join_batch(
        trips, by_endpoint["origin"].filter("origin_is_hub"), ["piece", "origin"]
    )
    same_region_trips = [
        from_non_hubs.join(by_endpoint["destination"], [*REGION_KEY, "destination"]),
        from_hubs.join(by_endpoint["destination"], ["piece", "destination"]).join(
            by_endpoint["origin"], [*REGION_KEY, "origin"]
        ),
    ]
    required_legs = _legs_from_all_gates(endpoints, "vertex").union(
        union_all(same_region_trips).select(LEG_KEY)
    )
    legs = materialize(measure_legs(edges, materialize(required_legs), ranked=True))

    gates = members.filter("is_gate").select(
        *REGION_KEY, F.col("vertex").alias("origin")
    )
    access_legs = legs.join(gates, gates.columns, "left_semi").withColumnsRenamed(
        {"origin": "gate", "destination": "end"}
    )
    access_legs = materialize(
        access_legs.join(
            endpoints.withColumnRenamed("vertex", "end"), [*REGION_KEY, "end"]
        )
    )
    return access_legs, legs.join(trips, TRIP_KEY, "left_semi")


def _landmark_lower_bound(source_col: str, target_col: str) -> Column:
    return F.coalesce(
        F.array_max(F.zip_with(source_col, target_col, lambda a, b: F.abs(a - b))),
        F.lit(0.0),
    )


def _with_bounds(
    trips: DataFrame, access_legs: DataFrame, direct_legs: DataFrame, overlay: DataFrame
) -> DataFrame:
    """Add each trip's ``aim``, ``first_limit``, ``upper_bound`` and its destination's distances from the ``landmarks``.

    Paths never pass through a hub, so landmark bounds do not apply to hubs. Trips from a hub share a one-to-all search.
    """
    distances = F.array(
        *(F.min(F.col("cost") + F.col("landmarks")[i]) for i in range(_LANDMARKS))
    )
    endpoints = access_legs.join(
        overlay.drop("shortcuts"), [*REGION_KEY, "gate"]
    ).groupBy("piece", "end", "is_hub")
    endpoints = materialize(
        endpoints.agg(
            F.when(F.col("is_hub"), _empty_landmarks())
            .otherwise(distances)
            .alias("landmarks")
        )
    )
    trips = (
        trips.select(TRIP_KEY)
        .join(
            endpoints.toDF("piece", "origin", "from_hub", "home"), ["piece", "origin"]
        )
        .join(
            endpoints.toDF("piece", "destination", "to_hub", "landmarks"),
            ["piece", "destination"],
        )
        .join(
            direct_legs.groupBy(TRIP_KEY).agg(F.min("cost").alias("direct")),
            TRIP_KEY,
            "left",
        )
    )
    upper_bound = F.least(
        F.array_min(F.zip_with("home", "landmarks", lambda a, b: a + b)),
        "direct",
        F.lit(math.inf),
    )
    first_limit = F.least(
        upper_bound,
        F.coalesce(
            "direct",
            _INITIAL_DETOUR_FACTOR * _landmark_lower_bound("home", "landmarks"),
        ),
    )
    point_to_point = trips.filter(~F.col("from_hub")).select(
        *TRIP_KEY, "destination", first_limit, upper_bound, "landmarks"
    )
    one_to_all = trips.filter("from_hub").select(
        *TRIP_KEY, "origin", F.lit(math.inf), F.lit(math.inf), _empty_landmarks()
    )
    return union_all(
        df.toDF(*TRIP_KEY, "aim", "first_limit", "upper_bound", "landmarks")
        for df in (point_to_point, one_to_all)
    )


def _to_seed_labels(seeds: DataFrame) -> DataFrame:
    """Convert seeds to labels with no predecessor. They sort last on ties, so a gate points to its best shortcut."""
    null, max_long = F.lit(None), F.lit(2**63 - 1)
    defaults = {
        "previous": null,
        "length": null,
        "last_edge": max_long,
        "rank": max_long,
    }
    return seeds.withColumns(defaults).select(
        *(F.col(field.name).cast(field.dataType) for field in _LABEL_SCHEMA)
    )


def _build_initial_labels(
    searches: DataFrame, access_legs: DataFrame, overlay: DataFrame
) -> DataFrame:
    """Build seed labels at the gates of the origin's regions, or only at the origin if it is itself a gate."""
    is_gate = F.col("is_gate")
    gates = overlay.select(*REGION_KEY, "gate", F.col("landmarks").alias("at_gate"))
    origin_legs = access_legs.filter(
        ~is_gate | (F.col("gate") == F.col("end"))
    ).withColumnRenamed("end", "origin")
    seeds = searches.join(
        origin_legs.join(gates, [*REGION_KEY, "gate"]), ["piece", "origin"]
    )
    seeds = seeds.filter(
        F.col("cost") + _landmark_lower_bound("at_gate", "landmarks") <= F.col("limit")
    )
    return _to_seed_labels(
        seeds.withColumn("region", F.when(~is_gate & ~F.col("is_hub"), F.col("region")))
    )


def _propagate_labels(
    overlay: DataFrame,
    seeds: DataFrame,
    searches: DataFrame,
    exit_legs: DataFrame | None = None,
) -> DataFrame:
    """Return the best label for every gate that each search reaches within its cost ``limit``.

    Each iteration propagates only the labels improved by the previous one to adjacent districts, and writes only its
    own improvements. If ``exit_legs`` to the destinations are given, limits are tightened as soon as paths are found.
    """

    def district_id(region_col: str) -> Column:
        return F.ceil(F.col(region_col) / _REGIONS_PER_DISTRICT)

    label_key = [*_SEARCH_KEY, "gate"]
    searches = materialize(searches)
    districts = overlay.withColumns(
        {"own_region": F.col("region"), "region": district_id("region")}
    )
    # A propagated label has already been expanded across its whole district, but a seed label only within its region.
    is_expanded = F.when(
        F.col("previous").isNull(), F.col("came_through") == F.col("region")
    )
    is_expanded = is_expanded.otherwise(
        district_id("came_through") == district_id("region")
    ).eqNullSafe(True)
    label_updates = [materialize(first_per_group(seeds, label_key, _LABEL_ORDER))]
    while True:
        frontier = label_updates[-1].withColumnRenamed("region", "came_through")
        pending_labels = frontier.join(
            overlay.select(*REGION_KEY, "gate"), ["piece", "gate"]
        ).filter(~is_expanded)
        entries = F.collect_set(F.struct("gate", *_LABEL_ORDER)).alias("entries")
        requests = materialize(
            pending_labels.groupBy(
                *_SEARCH_KEY, district_id("region").alias("region")
            ).agg(entries)
        )
        if requests.isEmpty():
            return first_per_group(union_all(label_updates), label_key, _LABEL_ORDER)
        searches = (
            searches
            if exit_legs is None
            else materialize(_tighten_limits(searches, frontier, exit_legs))
        )
        workload = requests.groupBy(REGION_KEY).agg(
            F.ceil(F.count("*") / _CROSSINGS_PER_TASK).alias("shares")
        )
        requests = requests.join(searches, _SEARCH_KEY)
        shard_key = F.struct("origin", "aim")
        new_labels = work_by_region(
            districts, requests, workload, shard_key, cross_district, _LABEL_SCHEMA
        )
        existing_labels = semi_join_batch(
            union_all(label_updates), requests, _SEARCH_KEY
        ).withColumn("is_new", F.lit(False))
        candidates = existing_labels.unionByName(
            new_labels.withColumn("is_new", F.lit(True))
        )
        best_labels = first_per_group(candidates, label_key, [*_LABEL_ORDER, "is_new"])
        label_updates.append(materialize(best_labels.filter("is_new").drop("is_new")))


def _tighten_limits(
    searches: DataFrame, labels: DataFrame, exit_legs: DataFrame
) -> DataFrame:
    exit_legs = exit_legs.select("piece", "destination", "gate", "cost").toDF(
        "piece", "aim", "gate", "onward"
    )
    path_costs = labels.join(exit_legs, ["piece", "aim", "gate"]).groupBy(_SEARCH_KEY)
    path_costs = path_costs.agg(F.min(F.col("cost") + F.col("onward")).alias("found"))
    return (
        searches.join(path_costs, _SEARCH_KEY, "left")
        .withColumn("limit", F.least("limit", "found"))
        .drop("found")
    )


def _reconstruct_legs(
    best_paths: DataFrame, labels: DataFrame, access_legs: DataFrame
) -> DataFrame:
    """Reconstruct each trip's legs by following predecessor pointers back from its last gate.

    A gate's incoming shortcuts are ranked against each other, but not against the access leg from the origin, so
    that leg is also included whenever it ties with the gate's label.
    """

    def select_legs(
        df: DataFrame, origin_col: str, destination_col: str, steps_after: Column
    ) -> DataFrame:
        legs = df.filter(F.col(origin_col) != F.col(destination_col)).select(
            *TRIP_KEY, "region", origin_col, destination_col, steps_after
        )
        return legs.toDF(
            *TRIP_KEY, "region", "leg_origin", "leg_destination", "steps_after"
        )

    labels = materialize(labels)
    arrivals = best_paths.filter(F.col("gate").isNotNull())
    last_gates = arrivals.select(
        *_SEARCH_KEY, "destination", "steps_after", F.col("gate").alias("node")
    )
    path_gates = expand_ancestors(
        labels.withColumnRenamed("gate", "node").dropna(subset="previous"),
        last_gates,
        _SEARCH_KEY,
    )
    path_gates = materialize(
        path_gates.withColumnRenamed("node", "gate").join(
            labels, [*_SEARCH_KEY, "gate"]
        )
    )
    remaining_steps = F.col("steps_after") + F.col("distance")
    origin_legs = access_legs.select(
        *REGION_KEY, F.col("end").alias("origin"), "gate", "cost", "hops"
    )
    first_legs = path_gates.drop("region").join(
        origin_legs, ["piece", "origin", "gate", "cost", "hops"]
    )
    return union_all(
        [
            select_legs(
                best_paths.filter(F.col("gate").isNull()),
                "origin",
                "destination",
                F.lit(0),
            ),
            select_legs(arrivals, "gate", "destination", F.lit(0)),
            select_legs(path_gates, "previous", "gate", remaining_steps),
            select_legs(first_legs, "origin", "gate", remaining_steps),
        ]
    ).distinct()
