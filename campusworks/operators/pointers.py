"""Parallel traversal of predecessor chains using pointer doubling (Wyllie, 1979)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.sources.scratch import materialize


def expand_ancestors(
    pointers: DataFrame, start_nodes: DataFrame, forest_key: Sequence[str]
) -> DataFrame:
    """Expand each row of ``start_nodes`` into rows for its own ``node`` and every ancestor, with the ``distance`` to each.

    ``pointers`` must be acyclic, with at most one row per ``forest_key`` and ``node``. Each row holds the
    ``previous`` node and the ``length`` of the step to it.

    Each iteration advances all nodes found so far by one jump, then doubles the jumps by composing them. A chain of
    n nodes takes about log2(n) iterations, and nodes unreachable from a start node are never emitted.
    """
    # Result rows have a null ``node`` and represent the jump from a start node to ``previous``.
    results = start_nodes.withColumnRenamed("node", "previous").withColumn(
        "length", F.lit(0).cast("long")
    )
    state = results.unionByName(
        pointers.select(*forest_key, "node", "previous", "length"),
        allowMissingColumns=True,
    )
    state = materialize(state)
    is_result = F.col("node").isNull()
    while True:
        jumps = state.select(*forest_key, "node", "previous", "length").toDF(
            *forest_key, "previous", "beyond", "further"
        )
        updates = {
            "previous": F.col("beyond"),
            "length": F.col("length") + F.col("further"),
            "is_new": F.lit(True),
        }
        doubled = (
            state.join(jumps, [*forest_key, "previous"])
            .withColumns(updates)
            .drop("beyond", "further")
        )
        state = materialize(
            doubled.unionByName(
                state.filter(is_result).withColumn("is_new", F.lit(False))
            )
        )
        if not all(
            state.agg(F.max(~is_result), F.max(is_result & F.col("is_new"))).first()
        ):
            results = state.filter(is_result).drop("node", "is_new")
            return results.withColumnsRenamed(
                {"previous": "node", "length": "distance"}
            )
