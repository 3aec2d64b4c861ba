"""Shortest paths within the regions of a network, each of which fits in a single task.

A *leg* is a path between two vertices that stays in one region and passes through no hub. The search starts at its
destination and minimizes cost, breaking ties by fewest edges and then by lowest edge ids, read from the destination.
Each task vectorizes a batch of searches as one frontier over a flattened (search, vertex) matrix.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campusworks.session import register_pickle_by_value, get_shuffle_partitions
from campusworks.sources.schemas import DOUBLE, ID, build_struct
from campusworks.sources.scratch import materialize

register_pickle_by_value(__name__)

REGION_KEY = ["piece", "region"]
LEG_KEY = [*REGION_KEY, "origin", "destination"]
# Sentinel for the last edge of an empty leg. It sorts before any real edge id.
NO_EDGE = -(1 << 63)

# Target work per task (searches times region edges), and the minimum searches needed to amortize copying the region.
_WORK_PER_TASK = 5_000_000
_LEAST_SEARCHES_PER_TASK = 128
_CELLS_AT_ONCE, _TRACES_PER_SEARCH = 1 << 20, 256
_LEG_FIELDS = dict.fromkeys(LEG_KEY, ID)
_COST_SCHEMA = build_struct(**_LEG_FIELDS, cost=DOUBLE)
_RANKED_COST_SCHEMA = build_struct(
    **_LEG_FIELDS, cost=DOUBLE, hops=ID, last_edge=ID, rank=ID
)
_STEP_SCHEMA = build_struct(
    **_LEG_FIELDS, steps_after=ID, vertex=ID, next_vertex=ID, edge=ID, step_cost=DOUBLE
)


def measure_legs(edges: DataFrame, legs: DataFrame, ranked: bool) -> DataFrame:
    """Compute the ``cost`` of the distinct ``legs`` that have a path. A null origin means every gate of the region.

    ``edges`` has the region key, ``source``, ``target``, ``edge``, ``cost``, and the endpoints that are ``gates`` or
    ``hubs``. If ``ranked``, the result also has ``hops``, ``last_edge``, and a ``rank`` that orders legs with the
    same region and destination by their edge ids, compared from last to first.
    """
    return _search(
        edges,
        legs,
        F.col("destination"),
        *(
            (_extract_ranked_costs, _RANKED_COST_SCHEMA)
            if ranked
            else (_extract_costs, _COST_SCHEMA)
        ),
    )


def trace_legs(edges: DataFrame, legs: DataFrame) -> DataFrame:
    """Expand each of the distinct legs into one row per ``edge``, from ``vertex`` to ``next_vertex``."""
    row_number = F.row_number().over(
        Window.partitionBy(*REGION_KEY, "destination").orderBy("origin")
    )
    batched_legs = legs.withColumn("bundle", F.floor(row_number / _TRACES_PER_SEARCH))
    return _search(
        edges,
        batched_legs,
        F.struct("destination", "bundle"),
        _extract_steps,
        _STEP_SCHEMA,
    )


def work_by_region(
    network: DataFrame,
    requests: DataFrame,
    shard_counts: DataFrame,
    shard_key: Column,
    func: Callable[[pa.Table, pa.Table], Iterator[dict]],
    output_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to a region's network rows and each shard of its requests, and combine the batches it yields.

    The ``shares`` column of ``shard_counts`` gives the number of shards per region. The region is replicated to each
    shard, and requests with the same ``shard_key`` go to the same shard.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
        key = [*(F.col(name).alias(name) for name in REGION_KEY), shard.alias("share")]
        sharded = df.join(shard_counts, REGION_KEY).select(
            *key, *df.drop(*REGION_KEY).columns
        )
        return sharded.repartition(
            get_shuffle_partitions(df.sparkSession), *REGION_KEY, "share"
        ).groupBy(*REGION_KEY, "share")

    def process_shard(
        key: tuple, region_network: pa.Table, shard_requests: pa.Table
    ) -> pa.Table:
        def to_record_batch(columns: dict) -> pa.RecordBatch:
            region = {
                name: pa.repeat(value, len(columns["origin"]))
                for name, value in zip(REGION_KEY, key)
            }
            return pa.record_batch(region | columns, schema=arrow_schema)

        return pa.Table.from_batches(
            map(
                to_record_batch,
                func(region_network, shard_requests) if len(shard_requests) else (),
            ),
            arrow_schema,
        )

    replicas = group_by_shard(
        network, F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    return replicas.cogroup(
        group_by_shard(requests, F.pmod(F.xxhash64(shard_key), F.col("shares")))
    ).applyInArrow(process_shard, output_schema)


def _search(
    edges: DataFrame,
    legs: DataFrame,
    shard_key: Column,
    report: Callable[["_Searches"], dict],
    output_schema: StructType,
) -> DataFrame:
    network = edges.select(
        *REGION_KEY, "source", "target", "edge", "cost", "gates", "hubs"
    )
    searches = legs.groupBy(REGION_KEY).agg(
        F.count_distinct(shard_key).alias("searches")
    )
    num_shards = F.ceil(
        F.col("searches")
        / F.greatest(_WORK_PER_TASK / F.col("count"), F.lit(_LEAST_SEARCHES_PER_TASK))
    )
    shard_counts = materialize(
        searches.join(edges.groupBy(REGION_KEY).count(), REGION_KEY).select(
            *REGION_KEY, num_shards.alias("shares")
        )
    )
    return work_by_region(
        network,
        legs,
        shard_counts,
        shard_key,
        partial(_search_region, report=report),
        output_schema,
    )


class _RegionGraph:
    """A region's adjacency arrays, with an arc in each direction per edge, sorted by tail vertex and edge id."""

    def __init__(self, edges: pa.Table) -> None:
        source, target, edge, cost = (
            edges[name].to_numpy() for name in ("source", "target", "edge", "cost")
        )
        self.vertices, tails = np.unique(
            np.concatenate([source, target]), return_inverse=True
        )
        self.size = len(self.vertices)
        order = np.lexsort([np.tile(edge, 2), tails])
        self.edge = np.tile(edge, 2)[order]
        self.cost = np.tile(cost, 2)[order]
        self.stride = (np.roll(tails, len(edge)) - tails)[order]
        self.degree = np.bincount(tails)
        self.arcs_end = np.cumsum(self.degree)
        self.is_gate, self.is_hub = (
            np.isin(self.vertices, pc.list_flatten(edges[name]))
            for name in ("gates", "hubs")
        )
        self.has_hubs = self.is_hub.any()

    def arcs_from(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tail cell, arc index and head cell of every outgoing arc of the given matrix cells."""
        vertices = cells % self.size
        degrees = self.degree[vertices]
        tails = cells.repeat(degrees)
        arcs = np.arange(len(tails)) + (
            self.arcs_end[vertices] - degrees.cumsum()
        ).repeat(degrees)
        return tails, arcs, tails + self.stride[arcs]

    def passable(self, cells: np.ndarray) -> np.ndarray:
        """Filter out cells whose vertex is a hub."""
        return cells[~self.is_hub[cells % self.size]] if self.has_hubs else cells


class _ShortestPathTree(NamedTuple):
    """Each cell's ``parent``, incoming ``arc`` and depth in ``hops``, plus the ordered cells of each level."""

    parent: np.ndarray
    arc: np.ndarray
    hops: np.ndarray
    levels: list[np.ndarray]


class _Searches:
    """A batch of shortest-path searches from ``roots``, one per matrix row, run until the ``goals`` are settled."""

    def __init__(
        self, region: _RegionGraph, roots: np.ndarray, goals: np.ndarray
    ) -> None:
        self.region, self.roots = region, roots
        self.cost = cost = np.full(len(roots) * region.size, np.inf)
        cost[roots], queue_index = 0, np.empty(len(cost), np.int32)
        goal_offsets = np.searchsorted(goals // region.size, np.arange(len(roots)))
        frontier = roots
        queue = roots[:0]
        while len(frontier):
            tails, arcs, heads = region.arcs_from(frontier)
            candidate_costs = cost[tails] + region.cost[arcs]
            improved = (candidate_costs < cost[heads]).nonzero()[0]
            np.minimum.at(cost, heads := heads[improved], candidate_costs[improved])
            self.horizon = np.maximum.reduceat(cost[goals], goal_offsets)

            queue = np.concatenate([queue, region.passable(heads)])
            queue_index[queue] = positions = np.arange(len(queue))
            queue_costs = cost[queue]
            active = (
                (queue_index[queue] == positions)
                & (queue_costs <= self.horizon[queue // region.size])
            ).nonzero()[0]
            queue = queue[active]
            queue_costs = queue_costs[active]
            # Expand the lower-cost half first to avoid relaxing the same cells repeatedly.
            is_low_cost = queue_costs <= (
                np.sort(queue_costs[::16])[len(active) // 32]
                if len(active) > 256
                else np.inf
            )
            frontier = queue.compress(is_low_cost)
            queue = queue.compress(~is_low_cost)
        self.goals = goals[cost[goals] < np.inf]

    def tree(self) -> _ShortestPathTree:
        """Build the tree by BFS over shortest-path arcs. The first arc to reach a cell gives the lowest edge ids."""
        region, cost = self.region, self.cost
        tree = _ShortestPathTree(*np.full((3, len(cost)), -1), levels=[])
        tree.hops[self.roots], level = 0, self.roots
        first_index = np.full(len(cost), np.iinfo(np.int64).max)
        while len(level):
            tails, arcs, heads = region.arcs_from(level)
            tight = np.flatnonzero(
                (cost[tails] + region.cost[arcs] == cost[heads])
                & (tree.hops[heads] < 0)
            )
            tight = tight[
                cost[heads[tight]] <= self.horizon[heads[tight] // region.size]
            ]
            np.minimum.at(first_index, reached := heads[tight], tight)
            selected = tight[first_index[reached] == tight]
            tree.levels.append(cells := heads[selected])
            tree.parent[cells], tree.arc[cells], tree.hops[cells] = (
                tails[selected],
                arcs[selected],
                len(tree.levels),
            )
            level = region.passable(cells)
        return tree

    def ends(self, goals: np.ndarray) -> dict:
        """Return the origin and destination vertex ids for the given goal cells."""
        vertices = self.region.vertices
        size = self.region.size
        return {
            "origin": vertices[goals % size],
            "destination": vertices[self.roots[goals // size] % size],
        }


def _search_region(
    edges: pa.Table, legs: pa.Table, report: Callable[[_Searches], dict]
) -> Iterator[dict]:
    region = _RegionGraph(edges)
    legs = legs.sort_by("destination")
    roots, searches = np.unique(
        np.searchsorted(region.vertices, legs["destination"]), return_inverse=True
    )
    origins = np.searchsorted(region.vertices, legs["origin"].fill_null(0))
    from_gates = legs["origin"].is_null().to_numpy()
    batch_size = max(_CELLS_AT_ONCE // region.size, 1)
    for start in range(0, len(roots), batch_size):
        batch = slice(*np.searchsorted(searches, [start, start + batch_size]))
        batch_roots = roots[start : start + batch_size]
        row_offsets = (searches[batch] - start) * region.size
        gate_cells = row_offsets[from_gates[batch], None] + np.flatnonzero(
            region.is_gate
        )
        goals = np.union1d(
            (row_offsets + origins[batch])[~from_gates[batch]], gate_cells
        )
        yield report(
            _Searches(
                region, np.arange(len(batch_roots)) * region.size + batch_roots, goals
            )
        )


def _extract_costs(searches: _Searches) -> dict:
    return searches.ends(searches.goals) | {"cost": searches.cost[searches.goals]}


def _extract_ranked_costs(searches: _Searches) -> dict:
    """Return leg costs with hops, last edge and rank: the tree's preorder index, visiting lower edge ids first."""
    tree, goals = searches.tree(), searches.goals
    subtree_size, rank, last_edge = (
        np.full(len(tree.hops), fill_value) for fill_value in (1, 0, NO_EDGE)
    )
    for level in reversed(tree.levels):
        np.add.at(subtree_size, tree.parent[level], subtree_size[level])
    for depth, level in enumerate(tree.levels):
        parents = tree.parent[level]
        offsets = np.cumsum(subtree_size[level]) - subtree_size[level]
        first_sibling_offsets = np.maximum.accumulate(
            np.where(np.diff(parents, prepend=-1), offsets, 0)
        )
        rank[level] = rank[parents] + 1 + offsets - first_sibling_offsets
        last_edge[level] = (
            last_edge[parents] if depth else searches.region.edge[tree.arc[level]]
        )
    return _extract_costs(searches) | {
        "hops": tree.hops[goals],
        "last_edge": last_edge[goals],
        "rank": rank[goals],
    }


def _extract_steps(searches: _Searches) -> dict:
    region = searches.region
    tree = searches.tree()
    steps = [np.stack([searches.goals, searches.goals])]
    while (active_paths := steps[-1][:, tree.hops[steps[-1][1]] > 1]).size:
        steps.append(np.stack([active_paths[0], tree.parent[active_paths[1]]]))
    goals, cells = np.hstack(steps)
    return searches.ends(goals) | {
        "steps_after": tree.hops[cells] - 1,
        "vertex": region.vertices[cells % region.size],
        "next_vertex": region.vertices[tree.parent[cells] % region.size],
        "edge": region.edge[tree.arc[cells]],
        "step_cost": region.cost[tree.arc[cells]],
    }
