"""Exact top-k set overlap self-join: find the member pairs sharing the most groups without enumerating all pairs.

1. Seed pairs establish a threshold: an overlap that at least ``k`` pairs are known to reach.
2. Each member's groups are sorted by ascending size. Any pair that reaches the threshold must share
   a group in a prefix of both lists, so the largest groups never generate candidates
   (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006).
3. Members of a small bucket are compared pairwise. In an oversized bucket, pairs with no other shared
   group all tie, so only those with the lowest ids can qualify; the remaining pairs are found by
   splitting the bucket on the next shared group.

The few heavy members, whose groups are too many to collect into an array, are handled with joins (size-aware
splitting; Deng, Tao and Li, SIGMOD 2018). They run last so that the highest threshold prunes their largest groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.operators.joins import salted_join
from campusworks.operators.ordering import (
    Order,
    number_rows_per_group,
    top_k,
    top_k_per_group,
)
from campusworks.sources.scratch import checkpoint, materialize

_SEED_GROUPS = 3
_SEED_MEMBERS = 5


def find_top_overlaps(
    memberships: DataFrame, k: int, bucket_size: int = 64, list_size: int = 256
) -> DataFrame:
    """Return the ``k`` pairs with the most groups in common, given a two-column (member, group) DataFrame.

    The result has ``member_a`` (the lower id), ``member_b``, ``overlap`` and ``row_no``. Ties are broken by
    lowest id. ``bucket_size`` and ``list_size`` are the thresholds for oversized buckets and heavy members;
    they affect only the execution strategy, not the result.
    """
    memberships = materialize(memberships.toDF("member", "group"))
    heavy_members = materialize(
        memberships.groupBy("member")
        .count()
        .filter(F.col("count") > list_size)
        .select("member")
    )
    member_groups = checkpoint(_collect_member_groups(memberships, heavy_members))

    # A pair appears at most once per seed group, so _SEED_GROUPS * k rows contain the top k distinct seed pairs.
    seed_pairs = (
        _find_seed_pairs(member_groups)
        .orderBy(_ranking_order())
        .limit(_SEED_GROUPS * k)
    )
    top_pairs = _search_buckets(member_groups, seed_pairs, k, max(bucket_size, k))
    if not heavy_members.isEmpty():
        top_pairs, threshold = _top_pairs_with_threshold(top_pairs, k)
        top_pairs, _ = _top_pairs_with_threshold(
            top_pairs.unionByName(
                _compute_member_overlaps(
                    heavy_members, materialize(memberships.distinct()), threshold
                )
            ),
            k,
        )
    return top_k(top_pairs, _ranking_order(), k)


def _collect_member_groups(
    memberships: DataFrame, heavy_members: DataFrame
) -> DataFrame:
    """Collect each non-heavy member's ``groups`` by ascending size, excluding singleton groups."""
    group_sizes = materialize(
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return (
        memberships.join(heavy_members, "member", "left_anti")
        .join(group_sizes, "group")
        .groupBy("member")
        .agg(F.sort_array(F.collect_list(F.struct("size", "group"))).alias("by_size"))
        .select("member", F.array_distinct("by_size.group").alias("groups"))
    )


def _find_seed_pairs(member_groups: DataFrame) -> DataFrame:
    """Bucket members by their smallest groups, then pair the members with the most groups in each bucket."""
    entries = member_groups.withColumn(
        "shared", F.explode(F.slice("groups", 1, _SEED_GROUPS))
    )
    return _compute_bucket_overlaps(
        _build_buckets(entries, [F.size("groups").desc(), "member"], _SEED_MEMBERS)
    )


def _search_buckets(
    member_groups: DataFrame, seed_pairs: DataFrame, k: int, bucket_size: int
) -> DataFrame:
    """Return the top ``k`` among the seed pairs and all pairs of members in ``member_groups``."""
    top_pairs, threshold = _top_pairs_with_threshold(seed_pairs, k)
    entries = member_groups.withColumns(
        {"shared": F.slice("groups", 1, 0), "used": F.lit(0)}
    )
    while True:
        entries = _extend_group_prefix(entries, threshold)
        buckets = materialize(_build_buckets(entries, ["member"], bucket_size + 1))
        top_pairs, threshold = _top_pairs_with_threshold(
            top_pairs.unionByName(
                _compute_bucket_overlaps(buckets).filter(F.col("overlap") >= threshold)
            ),
            k,
        )
        oversized_buckets = buckets.filter(F.size("members") > bucket_size)
        if oversized_buckets.isEmpty():
            return top_pairs
        entries = materialize(entries.join(oversized_buckets, "shared", "left_semi"))


def _ranking_order() -> list[Column]:
    return [F.desc("overlap"), F.asc("member_a"), F.asc("member_b")]


def _top_pairs_with_threshold(pairs: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Return the top ``k`` distinct pairs and the minimum overlap a new candidate must reach."""
    top_pairs = checkpoint(pairs.distinct().orderBy(_ranking_order()).limit(k))
    overlaps = [row["overlap"] for row in top_pairs.collect()]
    return top_pairs, min(overlaps, default=1) if len(overlaps) == k else 1


def _extend_group_prefix(entries: DataFrame, threshold: int) -> DataFrame:
    """Extend the ``shared`` prefix with each later group that leaves enough groups to reach ``threshold``."""
    max_position = F.size("groups") - F.greatest(
        threshold - F.size("shared") - 1, F.lit(0)
    )
    extended = entries.filter(F.col("used") < max_position)
    extended = extended.withColumn(
        "used", F.explode(F.sequence(F.col("used") + 1, max_position))
    )
    return extended.withColumn(
        "shared", F.array_append("shared", F.element_at("groups", F.col("used")))
    )


def _build_buckets(entries: DataFrame, order: Order, max_members: int) -> DataFrame:
    """Collect the first ``max_members`` members of each bucket with their groups, dropping singleton buckets."""
    top_entries = top_k_per_group(entries, ["shared"], order, max_members)
    members = F.collect_list(F.struct("member", "groups")).alias("members")
    return top_entries.groupBy("shared").agg(members).filter(F.size("members") > 1)


def _compute_bucket_overlaps(buckets: DataFrame) -> DataFrame:
    exploded = buckets.select("members", F.posexplode("members").alias("index", "a"))
    pairs = exploded.select(
        "a", F.explode(F.slice("members", F.lit(1), F.col("index"))).alias("b")
    )
    return pairs.select(
        F.least("a.member", "b.member").alias("member_a"),
        F.greatest("a.member", "b.member").alias("member_b"),
        F.size(F.array_intersect("a.groups", "b.groups")).cast("long").alias("overlap"),
    )


def _compute_member_overlaps(
    members: DataFrame, memberships: DataFrame, threshold: int
) -> DataFrame:
    """Compute overlaps of at least ``threshold`` between ``members`` and any other member.

    Each member's ``threshold - 1`` largest groups count towards overlaps but do not generate candidates.
    """
    group_sizes = materialize(
        memberships.groupBy("group").agg(F.count("*").alias("size"))
    )
    member_groups = memberships.join(members, "member", "left_semi").join(
        group_sizes, "group"
    )
    member_groups = materialize(
        number_rows_per_group(member_groups, ["member"], [F.desc("size"), "group"])
    )
    other_memberships = memberships.withColumnRenamed("member", "other")
    is_suffix = F.col("row_no") < threshold
    prefix_matches = salted_join(
        member_groups.filter(~is_suffix),
        other_memberships,
        "group",
        "member",
        "other",
        F.col("member") != F.col("other"),
    )
    prefix_counts = materialize(prefix_matches.groupBy("member", "other").count())
    suffix_matches = (
        prefix_counts.drop("count")
        .join(member_groups.filter(is_suffix), "member")
        .join(other_memberships, ["other", "group"], "left_semi")
    )
    overlaps = prefix_counts.union(
        suffix_matches.select("member", "other", F.lit(1))
    ).groupBy("member", "other")
    overlaps = overlaps.agg(F.sum("count").alias("count")).filter(
        F.col("count") >= threshold
    )
    return overlaps.select(
        F.least("member", "other").alias("member_a"),
        F.greatest("member", "other").alias("member_b"),
        F.col("count").alias("overlap"),
    )
