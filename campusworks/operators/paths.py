"""Batch shortest paths over an undirected network.

Paths are ranked by lowest cost, then fewest edges, then lowest edge ids,
compared from the last edge backwards.

A trip either avoids the hubs and stays within one component (``piece``), or passes through them in *stages*: origin to
first hub, hub to hub, and last hub to destination. In a partitioned component, a stage splits into one leg per region
crossed. Only costs and predecessor pointers are shuffled to find the legs. If steps are requested, each distinct leg
is traced once, however many trips share it, and a trip's legs are combined to give each vertex a predecessor.
"""

import heapq
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from campusworks.operators.joins import union_all
from campusworks.operators.ordering import first_per_group
from campusworks.operators.overlay import TRIP_KEY, RoutingResult, route_across_regions
from campusworks.operators.pointers import expand_ancestors
from campusworks.operators.region_search import (
    LEG_KEY,
    REGION_KEY,
    measure_legs,
    trace_legs,
)
from campusworks.operators.regions import MOST_HUBS, RoutingNetwork, prepare_network
from campusworks.sources.scratch import materialize

_ENDPOINT_COLUMNS = ["origin", "destination"]
_STAGE_KEY = ["piece", "stage_origin", "stage_destination"]
_STAGES_TYPE = "array<struct<piece: long, stage_origin: long, stage_destination: long, after_stage: long>>"
_LEG_ENDPOINT_COLUMNS = {"origin": "leg_origin", "destination": "leg_destination"}


def shortest_path_costs(
    network: DataFrame | RoutingNetwork, trips: DataFrame
) -> DataFrame:
    """Return the shortest-path ``total_cost`` for each distinct ``origin`` and ``destination`` in ``trips``.

    ``network`` is either the result of :func:`prepare_network` or an edge DataFrame to pass to it. Trips whose
    endpoints are identical or disconnected are omitted.
    """
    network, trips = _prepare_inputs(network, trips)
    if not network.hubs:
        costs = _compute_stage_costs(
            network, _filter_same_piece_trips(network, trips), ranked=False
        ).costs
        return costs.select(*_ENDPOINT_COLUMNS, F.col("cost").alias("total_cost"))
    stages = materialize(
        _compute_stage_costs(
            network, _build_all_stages(network, trips), ranked=True
        ).costs
    )
    return (
        _build_itineraries(network, trips, stages)
        .groupBy(_ENDPOINT_COLUMNS)
        .agg(F.min("cost").alias("total_cost"))
    )


def shortest_path_steps(
    network: DataFrame | RoutingNetwork, trips: DataFrame
) -> DataFrame:
    """Like :func:`shortest_path_costs`, but return one row per ``edge`` of each path.

    Each row has a 1-based ``step_no``, the source ``vertex``, the ``step_cost`` and the cumulative ``cost_before``.
    """
    network, trips = _prepare_inputs(network, trips)
    if not network.hubs and network.overlay is None:
        steps = trace_legs(
            network.edges, _filter_same_piece_trips(network, trips).select(LEG_KEY)
        )
    else:
        steps = _follow_predecessors(
            _find_predecessors(
                network, materialize(_get_best_itinerary_legs(network, trips))
            )
        )
    preceding_window = (
        Window.partitionBy(_ENDPOINT_COLUMNS)
        .orderBy(F.desc("steps_after"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cost_before = F.coalesce(
        F.sum("step_cost").over(preceding_window), F.lit(0.0)
    ).alias("cost_before")
    step_no = (F.count("*").over(preceding_window) + 1).cast("int").alias("step_no")
    return steps.select(
        *_ENDPOINT_COLUMNS, step_no, "vertex", "edge", "step_cost", cost_before
    )


def shortest_paths(network: DataFrame | RoutingNetwork, trips: DataFrame) -> DataFrame:
    """Aggregate :func:`shortest_path_steps` into one row per trip, with its ``total_cost`` and ordered ``steps``."""
    steps = F.sort_array(
        F.collect_list(
            F.struct("step_no", "vertex", "edge", "step_cost", "cost_before")
        )
    )
    total_cost = F.max(F.col("cost_before") + F.col("step_cost"))
    return (
        shortest_path_steps(network, trips)
        .groupBy(_ENDPOINT_COLUMNS)
        .agg(total_cost.alias("total_cost"), steps.alias("steps"))
    )


def _prepare_inputs(
    network: DataFrame | RoutingNetwork, trips: DataFrame
) -> tuple[RoutingNetwork, DataFrame]:
    network = (
        network if isinstance(network, RoutingNetwork) else prepare_network(network)
    )
    return (
        network,
        trips.select(_ENDPOINT_COLUMNS)
        .filter(F.col("origin") != F.col("destination"))
        .distinct(),
    )


def _get_vertex_pieces(members: DataFrame, vertex_alias: str) -> DataFrame:
    """Map vertices to their components, setting ``region`` to 1 if the component is partitioned and 0 otherwise."""
    return members.select(
        F.col("vertex").alias(vertex_alias),
        "piece",
        F.least("region", F.lit(1)).alias("region"),
    ).distinct()


def _filter_same_piece_trips(
    network: RoutingNetwork, trips: DataFrame, *extra_stages: DataFrame
) -> DataFrame:
    """Return the trips between non-hub vertices of the same component, plus any ``extra_stages``.

    This eliminates unreachable trips without a search.
    """
    non_hubs = network.members.filter(~F.col("is_hub"))
    trips = trips.join(_get_vertex_pieces(non_hubs, "origin"), "origin")
    trips = trips.join(
        _get_vertex_pieces(non_hubs, "destination"), [*REGION_KEY, "destination"]
    )
    return materialize(union_all([trips, *extra_stages]))


def _build_all_stages(network: RoutingNetwork, trips: DataFrame) -> DataFrame:
    """Build the direct, origin-to-hub, hub-to-hub and hub-to-destination stages within each component."""
    non_hubs = network.members.filter(~F.col("is_hub"))
    hubs = network.members.filter("is_hub")
    origins, destinations = (
        _get_vertex_pieces(non_hubs, end).join(trips, end, "left_semi")
        for end in _ENDPOINT_COLUMNS
    )
    inbound = origins.unionByName(_get_vertex_pieces(hubs, "origin")).join(
        _get_vertex_pieces(hubs, "destination"), REGION_KEY
    )
    outbound = destinations.join(_get_vertex_pieces(hubs, "origin"), REGION_KEY)
    return _filter_same_piece_trips(
        network,
        trips,
        inbound.filter(F.col("origin") != F.col("destination")),
        outbound,
    )


def _compute_stage_costs(
    network: RoutingNetwork, stages: DataFrame, ranked: bool
) -> RoutingResult:
    local_stages = stages.filter(F.col("region") == 0)
    overlay_stages = stages.filter(F.col("region") > 0)
    costs = measure_legs(network.edges, local_stages.select(LEG_KEY), ranked).drop(
        "region", "rank"
    )
    legs = local_stages.withColumns(
        {leg_end: F.col(end) for end, leg_end in _LEG_ENDPOINT_COLUMNS.items()}
        | {"steps_after": F.lit(0)}
    )
    if network.overlay is None or overlay_stages.isEmpty():
        return RoutingResult(costs, lambda: legs)
    overlay_result = route_across_regions(
        network.edges, network.members, network.overlay, overlay_stages.select(TRIP_KEY)
    )
    return RoutingResult(
        union_all([costs, overlay_result.costs]),
        lambda: legs.unionByName(overlay_result.legs()),
    )


def _build_itineraries(
    network: RoutingNetwork, trips: DataFrame, stages: DataFrame
) -> DataFrame:
    """Build each trip's candidate itineraries, direct and via hubs, with their ``cost``, ``hops`` and ``stages``."""

    def to_stage_array(steps_after: Column) -> Column:
        return F.array(F.struct(*TRIP_KEY, steps_after)).cast(_STAGES_TYPE)

    def offset_stages(stages_col: str, hops: Column) -> Column:
        return F.transform(
            stages_col,
            lambda stage: stage.withField("after_stage", stage.after_stage + hops),
        )

    from_hub, to_hub = (F.col(end).isin(network.hubs) for end in _ENDPOINT_COLUMNS)
    links = first_per_group(
        stages.filter(from_hub & to_hub),
        _ENDPOINT_COLUMNS,
        ["cost", "hops", "last_edge"],
    ).take(MOST_HUBS**2)
    schema = (
        f"origin long, destination long, cost double, hops long, stages {_STAGES_TYPE}"
    )
    route_rows = [
        route for hub in network.hubs for route in _find_hub_routes(hub, links)
    ]
    hub_routes = trips.sparkSession.createDataFrame(route_rows, schema).coalesce(1)
    single_stage_routes = stages.select(
        *_ENDPOINT_COLUMNS, "cost", "hops", to_stage_array(F.lit(0)).alias("stages")
    )
    self_routes = hub_routes.filter(F.col("origin") == F.col("destination"))
    inbound = (
        single_stage_routes.filter(~from_hub & to_hub)
        .union(self_routes)
        .toDF("origin", "first_hub", "cost1", "hops1", "stages1")
    )
    outbound = (
        single_stage_routes.filter(from_hub & ~to_hub)
        .union(self_routes)
        .toDF("last_hub", "destination", "cost3", "hops3", "stages3")
    )
    hub_to_hub = hub_routes.toDF("first_hub", "last_hub", "cost2", "hops2", "stages2")
    via_hubs = trips.join(inbound, "origin").join(hub_to_hub, "first_hub")
    totals = [F.expr(f"{name}1 + {name}2 + {name}3") for name in ("cost", "hops")]
    combined_stages = F.concat(
        offset_stages("stages1", F.col("hops2") + F.col("hops3")),
        offset_stages("stages2", F.col("hops3")),
        "stages3",
    )
    via_hubs = via_hubs.join(outbound, ["last_hub", "destination"]).select(
        *_ENDPOINT_COLUMNS, *totals, combined_stages
    )
    return single_stage_routes.filter(~from_hub & ~to_hub).union(via_hubs)


def _find_hub_routes(origin: int, links: list[Row]) -> Iterator[tuple]:
    """Run Dijkstra's algorithm on the small hub graph. Each route includes the links of all tied shortest paths."""
    settled = {}
    links_by_hub = {}
    queue = [(0.0, 0, origin)]
    while queue:
        cost, hops, hub = heapq.heappop(queue)
        if hub in settled:
            continue
        links_by_hub[hub] = set()
        for link in links:
            if link.origin == hub:
                heapq.heappush(
                    queue, (cost + link.cost, hops + link.hops, link.destination)
                )
            elif link.destination == hub and link.origin in settled:
                cost_before, hops_before = settled[link.origin]
                if (cost_before + link.cost, hops_before + link.hops) == (cost, hops):
                    links_by_hub[hub] |= {
                        *links_by_hub[link.origin],
                        (link.piece, link.origin, hub, hops),
                    }
        settled[hub] = cost, hops
        yield origin, hub, cost, hops, [
            (*stage, hops - cumulative_hops)
            for *stage, cumulative_hops in sorted(links_by_hub[hub])
        ]


def _get_best_itinerary_legs(network: RoutingNetwork, trips: DataFrame) -> DataFrame:
    """Return the legs of each trip's best itineraries."""
    if not network.hubs:
        return _compute_stage_costs(
            network, _filter_same_piece_trips(network, trips), ranked=True
        ).legs()
    stage_result = _compute_stage_costs(
        network, _build_all_stages(network, trips), ranked=True
    )
    itinerary_rank = F.rank().over(
        Window.partitionBy(_ENDPOINT_COLUMNS).orderBy("cost", "hops")
    )
    best_itineraries = (
        _build_itineraries(network, trips, materialize(stage_result.costs))
        .withColumn("place", itinerary_rank)
        .filter("place = 1")
    )
    legs = stage_result.legs().withColumnsRenamed(
        dict(zip(_ENDPOINT_COLUMNS, _STAGE_KEY[1:]))
    )
    legs = (
        best_itineraries.select(*_ENDPOINT_COLUMNS, F.inline("stages"))
        .distinct()
        .join(legs, _STAGE_KEY)
    )
    return legs.withColumn("steps_after", F.col("steps_after") + F.col("after_stage"))


def _find_predecessors(network: RoutingNetwork, legs: DataFrame) -> DataFrame:
    """Return the incoming step with the lowest edge id for each vertex on a trip's legs."""
    join_keys = [*REGION_KEY, *_LEG_ENDPOINT_COLUMNS.values()]
    leg_steps = trace_legs(
        network.edges, materialize(legs.select(join_keys).distinct().toDF(*LEG_KEY))
    )
    leg_steps = materialize(
        leg_steps.withColumnsRenamed(
            {**_LEG_ENDPOINT_COLUMNS, "steps_after": "left_in_leg"}
        )
    )
    steps = legs.join(leg_steps, join_keys).withColumn(
        "steps_after", F.col("steps_after") + F.col("left_in_leg")
    )
    steps = steps.select(
        *_ENDPOINT_COLUMNS, "steps_after", "vertex", "next_vertex", "edge", "step_cost"
    )
    return materialize(
        first_per_group(
            steps, [*_ENDPOINT_COLUMNS, "steps_after", "next_vertex"], ["edge"]
        )
    )


def _follow_predecessors(steps: DataFrame) -> DataFrame:
    """Keep the steps on the predecessor chain from each destination. Only trips with tied paths have steps to drop."""
    steps_after = F.col("steps_after")
    tied_trips = (
        steps.groupBy(_ENDPOINT_COLUMNS)
        .agg((F.count("*") > F.max(steps_after) + 1).alias("forks"))
        .filter("forks")
        .select(_ENDPOINT_COLUMNS)
    )
    tied_trips = materialize(tied_trips)
    if tied_trips.isEmpty():
        return steps

    def node_key(vertex_col: str, remaining_steps: Column) -> Column:
        return F.array(vertex_col, remaining_steps)

    pointer_cols = {
        "node": node_key("next_vertex", steps_after),
        "previous": node_key("vertex", steps_after + 1),
        "length": F.lit(1),
    }
    pointers = steps.join(tied_trips, _ENDPOINT_COLUMNS).withColumns(pointer_cols)
    path_nodes = expand_ancestors(
        pointers,
        tied_trips.withColumn("node", node_key("destination", F.lit(0))),
        _ENDPOINT_COLUMNS,
    )
    selected_steps = pointers.join(
        path_nodes, [*_ENDPOINT_COLUMNS, "node"], "left_semi"
    ).select(steps.columns)
    return steps.join(tied_trips, _ENDPOINT_COLUMNS, "left_anti").unionByName(
        selected_steps
    )
