"""Tests for the conversation prefix trie. All chat turns are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from campusworks.llm.prefix_trie import _build_search_tree, build_prefix_trie
from campusworks.llm.queries import summarize_prefix_trie, shared_openings
from tests.llm.corpora import read_table_rows
from tests.llm.plain_trees import group_ordered_turns, sha256_hex, build_trie_rows
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df


def make_turns_df(spark, turns):
    conflicting_columns = dict.fromkeys(
        ("place", "digest", "tokens", "shard", "node"), F.lit("mine")
    )
    return (
        make_df(spark, "conv_id long, turn long, role string, text string", turns)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def test_trie_matches_hand_computed_example(spark):
    turns = [
        *((conv_id, 0, "user", "hé") for conv_id in (7, 3, 10)),
        (7, 1, "bot", "yes"),
        (5, 0, "bot", "hé"),
    ]
    summary_df = summarize_prefix_trie(
        make_turns_df(spark, turns),
        make_df(spark, "conv_id long", [(2,), (2,), (3,), (None,)]),
    )
    assert_rows(
        summary_df,
        [
            (2, 0, None, 5, 2, 2, 6, sha256_hex("2")),
            (3, 1, 2, 3, 1, 1, 6, sha256_hex("3,10")),
            (7, 2, 3, 1, 0, 1, 0, sha256_hex("7")),
            (5, 1, 2, 1, 0, 1, 0, sha256_hex("5")),
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_cross_shard_prefixes_and_edge_cases_match_reference(spark):
    rng = random.Random(3)
    turns = [
        (conv_id, n, "user", rng.choice("aab"))
        for conv_id in range(-50, 250)
        for n in range(rng.randint(1, 6))
    ]
    turns += [
        (conv_id, n, "user", "a") for conv_id in range(300, 500) for n in range(3)
    ]
    turns += [
        (600, None, None, None),
        (600, 0, "", "b"),
        (601, 4, "", ""),
        (601, 4, None, "b"),
        (None, 0, "user", "a"),
    ]
    turns += [(602, 0, "user", "a")] * 2 + [
        (603, 0, "usera", ""),
        (604, 0, "user", "ñ" * 200_000),
    ]
    turns += [(605, 0, "user", "ñ" * 200_000), (606, 0, "user", "ñ" * 200_000 + "!")]
    assert_rows(
        summarize_prefix_trie(make_turns_df(spark, turns)),
        build_trie_rows(group_ordered_turns(turns)),
    )


def test_duplicate_conversations_span_shards_and_use_custom_token_counts(spark):
    turns_df = make_turns_df(
        spark, [(conv_id, 0, "user", "hello") for conv_id in range(600)]
    )
    trie = build_prefix_trie(turns_df, tokens=F.lit(2), shard_turns=20)
    assert_rows(
        trie.nodes.drop("node", "parent"),
        [(0, 0, None, 600, 1, 1, 1198), (0, 1, 0, 600, 0, 1, 1198)],
    )
    parts = [ids for (ids,) in rows(trie.endings.orderBy("part").select("conv_ids"))]
    assert sum(parts, []) == list(range(600)) and max(map(len, parts)) == 10


def test_handles_conversations_exceeding_shard_size_and_recursion_limit(spark):
    turns = [
        (conv_id, n, "user", "x")
        for conv_id, length in ((1, 5000), (2, 4000))
        for n in range(length)
    ]
    nodes_df = build_prefix_trie(make_turns_df(spark, turns), shard_turns=100).nodes
    expected = [
        (depth, 1 + (depth <= 4000), 1, min(4000, max(4001 - depth, 0)))
        for depth in range(5001)
    ]
    assert_rows(
        nodes_df.select("depth", "n_convs", "n_leaves", "saved_tokens"), expected
    )


def test_median_insertion_balances_sibling_nodes():
    def height(node):
        return 0 if node is None else 1 + max(height(node.lower), height(node.higher))

    assert (
        height(
            _build_search_tree(
                [{"conv_id": n, "turn_ids": [n], "tokens": [1]} for n in range(1023)]
            ).below
        )
        == 10
    )


def test_empty_input_returns_no_nodes(spark):
    assert_rows(summarize_prefix_trie(make_turns_df(spark, [])), [])


def test_sample_conversations_match_reference(spark, sample_dir):
    turns = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_rows(
        shared_openings(spark, sample_dir), build_trie_rows(group_ordered_turns(turns))
    )
