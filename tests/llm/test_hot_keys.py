"""Tests for salted joins on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusworks.llm.hot_keys import salted_join
from tests.llm.corpora import sort_rows
from tests.support.compare import rows


def make_skewed_data(spark, size):
    """Return skewed rows (a third with key -1, a few with null keys) and the row counts of repeated keys."""
    row_id = F.col("id")
    join_key = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 100 == 1, -row_id - 1)
        .when(row_id % 100 != 2, row_id % 1000)
    )
    facts = spark.range(size, numPartitions=4).withColumn("key", join_key)
    return facts, facts.groupBy("key").count().filter(F.col("count") > 1)


@pytest.mark.parametrize("size", [0, 3000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how, size):
    facts, counts = make_skewed_data(spark, size)
    salted_df = salted_join(facts, counts, ["key"], F.col("count"), F.col("id"), how)
    assert sort_rows(rows(salted_df.drop("salt"))) == sort_rows(
        rows(facts.join(counts, "key", how))
    )


def test_hot_key_is_spread_across_partitions(spark, many_partitions):
    facts, counts = make_skewed_data(spark, 30_000)
    salted_df = salted_join(
        facts, counts, ["key"], F.col("count"), F.col("id"), always_merge=True
    )
    partitioned_rows = rows(salted_df.select("key", "salt", F.spark_partition_id()))
    assert {key for key, salt, _ in partitioned_rows if salt} == {-1}
    assert (
        max(Counter(partition_id for _, _, partition_id in partitioned_rows).values())
        < len(partitioned_rows) / 4
    )
