"""Tests for row numbering, running aggregates and pagination, with and without groups too large for one task."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusworks.operators.ordering import (
    SkewAwareGrouping,
    number_rows,
    number_rows_per_group,
    top_k_per_group,
)
from campusworks.operators.paging import paginate
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events():
    """Return (user, turn, value) rows skewed toward two hot user keys."""
    rng = random.Random(3)
    users = [None] * 20 + ["kiosk"] * 20 + [f"user {i}" for i in range(30)]
    return [
        (rng.choice(users), seq, rng.choice([None] * 30 + [-2, 5]))
        for seq in range(900)
    ]


def _make_events_df(spark, events):
    return make_df(spark, "user string, turn long, value long", events).repartition(5)


def test_all_rows_are_numbered_in_order_and_counted(spark, events):
    numbered_df = number_rows(
        _make_events_df(spark, events), [F.desc("turn")], total="total"
    )
    assert_rows(numbered_df, [(*event, 900 - event[1], 900) for event in events])


@pytest.mark.parametrize("limit", [50, 100_000])
def test_running_aggregates_match_with_and_without_hot_keys(
    spark, task_rows, events, limit
):
    task_rows(limit)
    df = _make_events_df(spark, events)
    value_col = F.col("value")
    grouping = SkewAwareGrouping(df, ["user"])
    result_df = grouping.apply(
        df,
        lambda subset_df, scan: scan(
            subset_df, ["turn"], sums={"total": value_col}, latest={"last": value_col}
        ),
    )

    expected, prior_values = [], defaultdict(list)
    for user, seq, amount in events:
        expected.append(
            (
                user,
                seq,
                amount,
                sum(prior_values[user]),
                prior_values[user][-1] if prior_values[user] else None,
            )
        )
        prior_values[user] += [] if amount is None else [amount]
    assert grouping.any_hot == (limit == 50)
    assert_rows(result_df, expected)


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, task_rows):
    task_rows(100)
    duplicates_df = spark.range(8000, numPartitions=16).select(
        (F.col("id") * 0).alias("user"), F.lit(1).alias("turn")
    )
    numbered_rows = rows(
        number_rows_per_group(duplicates_df, ["user"], ["turn"]).select(
            "row_no", F.spark_partition_id()
        )
    )
    assert sorted(row_no for row_no, _ in numbered_rows) == list(range(1, 8001))
    assert len({partition_id for _, partition_id in numbered_rows}) > 2


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group(spark, k):
    df = spark.range(4000).select((F.col("id") % 2).alias("side"), "id")
    expected = [
        (value % 2, value, (3999 - value) // 2 + 1)
        for value in range(4000 - 2 * k, 4000)
    ]
    assert_rows(top_k_per_group(df, ["side"], [F.desc("id")], k), expected)


@pytest.mark.parametrize("page", [1, 33, 34, 40, 41])
def test_pagination_is_consistent_at_any_offset_and_full_last_page_has_no_next(
    spark, page
):
    values = range((page - 1) * 30, min(page * 30, 1200))
    expected = [(value, value + 1, 1200, page, 40, page < 40) for value in values]
    assert_rows(paginate(spark.range(1200), ["id"], page), expected)


def test_paginate_rejects_page_zero(spark):
    with pytest.raises(ValueError, match="at least 1"):
        paginate(spark.range(3), ["id"], page=0)
