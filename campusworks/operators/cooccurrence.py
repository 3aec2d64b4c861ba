"""Find pairs of items that co-occur in a group.

Every pair of items within a group belongs in the result, so generated pairs only need deduplication.
Groups with identical item sets are deduplicated before pairing. The rare group that is too large to
collect into an array is distributed across tasks with a salted self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.operators.joins import salted_join
from campusworks.sources.scratch import materialize


def find_cooccurring_pairs(
    occurrences: DataFrame, max_list_size: int = 256
) -> DataFrame:
    """Return the distinct pairs of items that share a group, as ``lower`` and ``higher``.

    ``occurrences`` has two columns, a group and an item. Groups with more than ``max_list_size`` rows use
    a salted self-join. The threshold affects performance only, not the result.
    """
    occurrences = materialize(occurrences.toDF("group", "item"))
    large_groups = materialize(
        occurrences.groupBy("group").count().filter(F.col("count") > max_list_size)
    )
    pairs = _pairs_from_item_lists(occurrences.join(large_groups, "group", "left_anti"))
    if not large_groups.isEmpty():
        large_group_items = materialize(
            occurrences.join(large_groups, "group", "left_semi").distinct()
        )
        lower = large_group_items.toDF("group", "lower")
        higher = large_group_items.toDF("group", "higher")
        large_group_pairs = salted_join(
            lower, higher, "group", "lower", "higher", F.col("lower") < F.col("higher")
        )
        pairs = pairs.unionByName(large_group_pairs.drop("group"))
    return pairs.distinct()


def _pairs_from_item_lists(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy("group")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
        .distinct()
        .select("items", F.posexplode("items").alias("index", "higher"))
        .select(
            F.explode(F.slice("items", F.lit(1), F.col("index"))).alias("lower"),
            "higher",
        )
    )
