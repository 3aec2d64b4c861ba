"""Impact analysis for late-arriving events using temporal reachability.

Each event has a unique ordering key (``turn``), the resources its outcome depends on (``reads``) and those it may
modify (``writes``). Once a resource is affected, so is every later event that reads it and, from that event onwards,
every resource that event writes. Changes never propagate backwards in time or from a write to its writer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.sources.scratch import materialize

_MOST_PASSES = 16


def find_affected_resources(events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Return each ``resource`` that ``late_events`` can affect through the stored ``events``, and ``since`` which turn.

    Each iteration expands only resources whose earliest affected turn was lowered by the previous one. If this does not
    converge within ``_MOST_PASSES`` iterations, all later events are treated as affected, a safe over-approximation.
    """

    def explode_writes(df: DataFrame) -> DataFrame:
        return df.select(F.explode("writes"), "turn", F.lit(True)).toDF(
            "resource", "since", "new"
        )

    def keep_earliest(df: DataFrame) -> DataFrame:
        earliest = df.groupBy("resource").agg(
            F.min(F.struct("since", "new")).alias("first")
        )
        return materialize(earliest.select("resource", "first.*"))

    affected_resources = keep_earliest(explode_writes(late_events))
    for _ in range(_MOST_PASSES):
        affected_events = _join_affected_events(
            events, affected_resources.filter("new"), "reads"
        )
        affected_resources = keep_earliest(
            affected_resources.withColumn("new", F.lit(False)).union(
                explode_writes(affected_events)
            )
        )
        if affected_resources.filter("new").isEmpty():
            return affected_resources.drop("new")
    subsequent_events = events.filter(
        F.col("turn") >= affected_resources.filter("new").agg(F.min("since")).scalar()
    )
    return keep_earliest(
        affected_resources.union(explode_writes(subsequent_events))
    ).drop("new")


def find_affected_turns(
    events: DataFrame, affected_resources: DataFrame, resources_col: str = "reads"
) -> DataFrame:
    """Return the ``turn`` of each event whose ``resources_col`` (reads or writes) has a resource affected as of that turn."""
    return (
        _join_affected_events(events, affected_resources, resources_col)
        .select("turn")
        .distinct()
    )


def _join_affected_events(
    events: DataFrame, affected_resources: DataFrame, resources_col: str
) -> DataFrame:
    joined = events.withColumn("resource", F.explode(resources_col)).join(
        affected_resources, "resource"
    )
    return joined.filter(F.col("turn") >= F.col("since"))
