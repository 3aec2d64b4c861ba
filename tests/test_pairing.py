"""Tests for the pair-generating operators, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusworks.operators import joins
from campusworks.operators.cooccurrence import find_cooccurring_pairs
from campusworks.operators.overlaps import find_top_overlaps
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df


def test_salted_join_spreads_skewed_key_without_losing_rows(spark, task_rows):
    task_rows(10)
    members = [
        (min(member_id, 200 - member_id) // 60, member_id) for member_id in range(200)
    ] + [(9, 500)]
    left_df = make_df(spark, "key long, a long", members)
    right_df = make_df(spark, "key long, b long", members)
    pairs_df = joins.salted_join(
        left_df, right_df, "key", "a", "b", F.col("a") < F.col("b")
    )

    expected = [
        (key, a, b)
        for (key, a), (other_key, b) in itertools.combinations(members, 2)
        if key == other_key
    ]
    assert_rows(pairs_df, expected)
    assert (
        max(Counter(rows(pairs_df.select(F.spark_partition_id()))).values())
        < len(expected) / 3
    )


def test_skewed_key_is_salted_even_when_unmatched(spark, task_rows):
    task_rows(10)
    left_df = spark.range(1000).select(F.lit(1).alias("key"))
    right_df = spark.range(1).select(F.lit(2).alias("key"))
    assert_rows(
        joins._find_skewed_keys(left_df, right_df, "key").select("key", "left_blocks"),
        [(1, 32)],
    )


def _skewed_memberships(chance):
    return [(chance.randrange(80), int(chance.paretovariate(0.6))) for _ in range(600)]


def _cohort_memberships(chance):
    shared = [
        (member, member % 2 * 10 + course)
        for member in range(60)
        for course in range(3)
    ]
    return shared + [
        (chance.randrange(30, 60), 100 + chance.randrange(10)) for _ in range(8)
    ]


def _single_group_memberships(_):
    return [(member, 1) for member in range(200, 0, -1)]


def _sparse_memberships(_):
    return [(1, 1), (2, 1), (2, 2), (3, 2), (4, 3)]


@pytest.mark.parametrize(
    "limits", [{}, {"bucket_size": 1, "list_size": 6}], ids=["usual", "tight"]
)
@pytest.mark.parametrize(
    "make_memberships",
    [
        _skewed_memberships,
        _cohort_memberships,
        _single_group_memberships,
        _sparse_memberships,
    ],
)
def test_top_overlaps_match_brute_force(spark, make_memberships, limits):
    memberships = make_memberships(random.Random(5))
    groups = {
        member: {group for other, group in memberships if other == member}
        for member, _ in memberships
    }
    ranked = sorted(
        (-len(groups[a] & groups[b]), a, b)
        for a, b in itertools.combinations(sorted(groups), 2)
    )
    expected = [
        (a, b, -neg_overlap, rank)
        for rank, (neg_overlap, a, b) in enumerate(ranked[:7], 1)
        if neg_overlap
    ]
    assert_rows(
        find_top_overlaps(
            make_df(spark, "member long, course long", memberships), 7, **limits
        ),
        expected,
    )


def test_top_overlaps_avoid_pair_explosion_for_course_shared_by_all(spark):
    shared_course_df = spark.range(300_000).select("id", F.lit(0))
    electives_df = make_df(spark, "id long, course int", [(70_000, 1), (250_000, 1)])
    assert_rows(
        find_top_overlaps(shared_course_df.union(electives_df), 3),
        [(70_000, 250_000, 2, 1), (0, 1, 1, 2), (0, 2, 1, 3)],
    )


@pytest.mark.parametrize("list_size", [0, 7, 256])
def test_cooccurring_pairs_are_distinct_for_any_group_size_threshold(spark, list_size):
    occurrences = _skewed_memberships(random.Random(5))
    expected = {
        (a, b)
        for group, a in occurrences
        for other_group, b in occurrences
        if group == other_group and a < b
    }
    assert_rows(
        find_cooccurring_pairs(
            make_df(spark, "member long, course long", occurrences), list_size
        ),
        expected,
    )
