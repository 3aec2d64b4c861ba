"""Preprocess an undirected network once for any number of routing queries.

A *hub* is a high-degree vertex, typically caused by bad data. Traversing one would expand every search to the whole
network, so searches stop at hubs. A *piece* is a component that is connected without passing through a hub. A piece
that fits in one task is a single region, numbered 0. Larger pieces are partitioned into compact regions, numbered
from 1, and get an overlay graph.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.operators.components import connected_components
from campusworks.operators.ordering import first_per_group, with_running_values
from campusworks.operators.overlay import OVERLAY_SCHEMA, build_overlay
from campusworks.operators.region_search import REGION_KEY
from campusworks.session import get_max_task_rows
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Snapshot

# The degree a hub must exceed, and the maximum hub count. Beyond the highest-degree few, vertices are searched normally.
_HUB_EDGES, MOST_HUBS = 64, 32
# Shortcuts grow quadratically with a region's gates, so regions of a partitioned piece stay below the task row limit.
_MAX_REGION_EDGES = 20_000


@dataclass(frozen=True)
class RoutingNetwork:
    """The ``edges`` with their piece and region, each region's ``members``, and an ``overlay`` if partitioned."""

    edges: DataFrame
    members: DataFrame
    overlay: DataFrame | None
    hubs: list[int]

    def save(self, pending_version: PendingVersion) -> None:
        """Write this network to a pending store version, replacing any existing network."""
        pending_version.replace("region_edges", self.edges)
        pending_version.replace("region_members", self.members)
        pending_version.create("gate_overlay", OVERLAY_SCHEMA, replace=True)
        if self.overlay is not None:
            pending_version.append("gate_overlay", self.overlay)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "RoutingNetwork":
        """Load the network from a store snapshot."""
        members = snapshot.read("region_members")
        overlay = snapshot.read("gate_overlay")
        hubs = [
            hub
            for (hub,) in members.filter("is_hub")
            .select("vertex")
            .distinct()
            .take(MOST_HUBS)
        ]
        return cls(
            snapshot.read("region_edges"),
            members,
            overlay if snapshot.folders("gate_overlay") else None,
            hubs,
        )


def prepare_network(
    edges: DataFrame, region_edges: int | None = None
) -> RoutingNetwork:
    """Find hubs and pieces, and partition pieces with more than ``region_edges`` edges (default: the task row limit).

    ``edges`` has ``edge``, ``source``, ``target``, a finite, non-negative ``cost``, and a ``locality`` that sorts
    nearby edges together. Self-loops are dropped, and parallel edges are deduplicated by lowest cost, then lowest id.
    """
    endpoints = {
        "source": F.least("source", "target"),
        "target": F.greatest("source", "target"),
    }
    edges = edges.filter(F.col("source") != F.col("target")).withColumns(endpoints)
    edges = materialize(first_per_group(edges, ["source", "target"], ["cost", "edge"]))
    degrees = (
        edges.select(F.explode(F.array("source", "target")).alias("vertex"))
        .groupBy("vertex")
        .count()
    )
    hub_candidates = degrees.filter(F.col("count") > _HUB_EDGES).orderBy(
        F.desc("count"), "vertex"
    )
    hubs = [hub for hub, _ in hub_candidates.take(MOST_HUBS)]
    edges = materialize(_assign_pieces(edges, hubs))

    max_edges = region_edges or get_max_task_rows(edges.sparkSession)
    # Skip the small pieces made of hub-to-hub edges, since they cannot have gates.
    large_pieces = (
        edges.groupBy("piece")
        .count()
        .filter((F.col("count") > max_edges) & ~F.col("piece").isin(hubs))
    )
    if large_pieces.isEmpty():
        return RoutingNetwork(edges, _get_region_members(edges), None, hubs)
    large_pieces = materialize(large_pieces)
    partitioned = _partition_into_regions(
        edges.join(large_pieces, "piece"),
        region_edges or min(max_edges, _MAX_REGION_EDGES),
        hubs,
    )
    edges = materialize(
        edges.join(large_pieces, "piece", "left_anti").unionByName(
            partitioned.select(edges.columns)
        )
    )
    members = materialize(_get_region_members(edges))
    return RoutingNetwork(edges, members, build_overlay(edges, members), hubs)


def _assign_pieces(edges: DataFrame, hubs: list[int]) -> DataFrame:
    """Assign each edge to region 0 of the piece containing its ``anchor``, a non-hub endpoint where possible."""
    endpoints = F.array("source", "target")
    edges = edges.withColumn(
        "hubs", F.array_intersect(endpoints, F.lit(hubs).cast("array<long>"))
    )
    edges = edges.withColumn(
        "anchor", F.coalesce(F.get(F.array_except(endpoints, "hubs"), 0), "source")
    )
    components = connected_components(
        edges.filter(F.size("hubs") == 0).select("source", "target")
    )
    region_defaults = {
        "region": F.lit(0).cast("long"),
        "position": F.lit(0.0),
        "gates": F.array().cast("array<long>"),
    }
    labeled_edges = edges.join(components.toDF("anchor", "piece"), "anchor", "left")
    return labeled_edges.withColumns(
        {"piece": F.coalesce("piece", "anchor"), **region_defaults}
    )


def _partition_into_regions(
    edges: DataFrame, region_edges: int, hubs: list[int]
) -> DataFrame:
    """Add each edge's ``region``, relative ``position`` in its piece, and ``gates`` (endpoints on a region boundary).

    A hub edge takes the locality of its other endpoint. Otherwise all of the hub's neighbors would become gates.
    """
    regular_edges = edges.filter(F.size("hubs") == 0)
    hub_edges = edges.filter(F.size("hubs") > 0)
    endpoints = F.explode(F.array_except(F.array("source", "target"), "hubs"))
    if hubs:
        localities = (
            regular_edges.withColumn("anchor", endpoints)
            .groupBy("anchor")
            .agg(F.min("locality").alias("nearby"))
        )
        hub_edges = hub_edges.join(localities, "anchor", "left").withColumn(
            "locality", F.coalesce("nearby", "locality")
        )
        edges = regular_edges.unionByName(hub_edges.drop("nearby"))
    indexed_edges = with_running_values(
        edges, ["locality", "edge"], sums={"before": F.lit(1)}, group=["piece"]
    )
    position = (F.col("before") + 0.5) / F.col("count")
    num_regions = F.ceil(F.col("count") / region_edges)
    edges = materialize(
        indexed_edges.withColumns(
            {"region": F.floor(position * num_regions) + 1, "position": position}
        )
    )

    gate_flags = (
        edges.withColumn("gate", endpoints)
        .groupBy("gate")
        .agg((F.min("region") < F.max("region")).alias("is_gate"))
    )
    gates = materialize(gate_flags.filter("is_gate").select("gate"))
    for end in ("source", "target"):
        edges = edges.join(
            gates.toDF(f"{end}_gate"), F.col(end) == F.col(f"{end}_gate"), "left"
        )
    return edges.withColumn(
        "gates", F.array_compact(F.array("source_gate", "target_gate"))
    )


def _get_region_members(edges: DataFrame) -> DataFrame:
    endpoints = edges.withColumn("vertex", F.explode(F.array("source", "target")))
    flags = [
        F.array_contains(f"{kind}s", F.col("vertex")).alias(f"is_{kind}")
        for kind in ("gate", "hub")
    ]
    return endpoints.groupBy(*REGION_KEY, "vertex", *flags).agg(
        F.min("position").alias("position")
    )
