"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour, which removes a constant fraction of
the nodes regardless of graph shape. Once the remaining edges fit in a single task, their components
are computed locally in that task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.session import register_pickle_by_value, get_max_task_rows
from campusworks.sources.scratch import materialize

register_pickle_by_value(__name__)

# An edge is only two integers, so a task can hold more edges than typical rows.
_EDGES_PER_TASK_ROW = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected edge list with two ``bigint`` columns.

    Returns ``node`` and ``component`` for every node connected to another node. The component id is
    the id of one of its nodes. ``edges`` is read more than once, so it should be materialized.
    """
    return _compute_components(
        edges.toDF("a", "b").filter(F.col("a") != F.col("b")), depth=0
    )


def _compute_components(edges: DataFrame, depth: int) -> DataFrame:
    if edges.count() <= _EDGES_PER_TASK_ROW * get_max_task_rows(edges.sparkSession):
        return materialize(
            edges.repartition(1).mapInArrow(
                _label_components_locally, "node long, component long"
            )
        )

    rank_a, rank_b = (F.xxhash64(F.lit(depth), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    leaders = materialize(
        candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))
    )
    joined = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    contracted = joined.select(
        F.least("leader_a", "leader_b"), F.greatest("leader_a", "leader_b")
    ).toDF("a", "b")
    components = _compute_components(
        materialize(contracted.filter(F.col("a") != F.col("b")).distinct()), depth + 1
    )
    labelled = leaders.join(components.toDF("leader", "component"), "leader", "left")
    return materialize(
        labelled.select("node", F.coalesce("component", "leader").alias("component"))
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
    root = merge_roots(np.arange(len(nodes)), *indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def merge_roots(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of the union-find array ``root`` and return each node's lowest connected node."""
    root = root.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
