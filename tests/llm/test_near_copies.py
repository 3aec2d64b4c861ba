"""Tests for the Jaccard set similarity join and near-duplicate document detection."""

import random
from fractions import Fraction

import pytest

from campusworks.llm.near_copies import (
    drop_near_copies,
    label_near_duplicates,
    find_near_duplicate_links,
)
from campusworks.llm.queries import near_copy_components
from campusworks.llm.set_join import (
    choose_size_boundary,
    find_similar_sets,
    plan_tile_grids,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    apply_random_edits,
    random_text,
    records,
    read_table_rows,
)
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df

SIMILARITY_THRESHOLD = Fraction(4, 5)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with near-duplicates above and below the threshold, an edit chain, a shared passage and short texts."""
    texts = [
        apply_random_edits(random_text(1, 150), seed, seed % 6) for seed in range(70)
    ]
    chained_text = random_text(2, 120)
    texts += [
        chained_text := apply_random_edits(chained_text, seed, 2) for seed in range(12)
    ]
    texts += [
        f"{random_text(3, 60)} {random_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(25)
    ]
    texts += [random_text(seed, seed % 14, vocabulary=2) for seed in range(80)]
    texts += [
        random_text(4, 30),
        random_text(4, 30).upper().replace(" ", "\n\t"),
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def make_random_sets() -> list[frozenset]:
    rng = random.Random(1)
    base_sets = [rng.sample(range(150), rng.randint(1, 45)) for _ in range(25)]
    variants = (
        rng.choice(base_sets) + rng.sample(range(900), rng.randint(0, 3))
        for _ in range(300)
    )
    sampled_sets = {
        frozenset(token for token in tokens if rng.random() < 0.95)
        for tokens in variants
    }
    return sorted(sampled_sets - {frozenset()}, key=sorted)


def make_token_sets_df(spark, sets):
    return make_df(
        spark,
        "node long, rank long, tokens array<long>",
        [(n, n, list(tokens)) for n, tokens in enumerate(sets)],
    )


@pytest.mark.parametrize("boundary", [0, 18, 1000])
def test_finds_each_similar_pair_once_regardless_of_size_boundary(
    spark, task_rows, boundary
):
    task_rows(100)
    sets = make_random_sets()
    links = rows(
        find_similar_sets(
            make_token_sets_df(spark, sets), SIMILARITY_THRESHOLD, boundary=boundary
        )
    )
    assert sorted(tuple(sorted(link)) for link in links) == brute_force.links(
        sets, SIMILARITY_THRESHOLD
    )


def test_spanning_mode_connects_cluster_without_emitting_all_pairs(spark, task_rows):
    task_rows(500)
    sets = [frozenset(range(60)) - {n % 60} | {1000 + n} for n in range(400)]
    links = rows(
        find_similar_sets(
            make_token_sets_df(spark, sets), SIMILARITY_THRESHOLD, spanning=True
        )
    )
    assert len(links) < 2 * len(sets) and len(
        brute_force.find_connected_groups(len(sets), links)[0]
    ) == len(sets)


def test_skewed_cell_is_split_even_if_it_fits_in_one_task(spark):
    sets = spark.createDataFrame(
        [(1, 100)] * 3000 + [(2, 100)] * 5 + [(3, 150_000)], "cell long, weight long"
    )
    assert_rows(
        plan_tile_grids(sets, sets, max_weight=400_000),
        [(1, 3, 3), (2, 1, 1), (3, 1, 1)],
    )
    assert_rows(
        plan_tile_grids(sets, sets, max_weight=30_000),
        [(1, 10, 10), (2, 1, 1), (3, 1, 1)],
    )
    assert_rows(plan_tile_grids(sets, sets.limit(0), max_weight=30_000), [])


def test_size_boundary_enables_pair_enumeration_only_for_long_posting_lists(spark):
    common_token_sets = [(cell, 10, list(range(10))) for cell in range(50)]
    rare_token_sets = [
        (cell, 100, list(range(1000 * cell, 1000 * cell + 100)))
        for cell in range(50, 60)
    ]
    schema = "cell long, size int, shared array<long>"
    assert (
        choose_size_boundary(
            make_df(spark, schema, common_token_sets + rare_token_sets),
            SIMILARITY_THRESHOLD,
        )
        == 10
    )
    assert (
        choose_size_boundary(
            make_df(spark, schema, rare_token_sets), SIMILARITY_THRESHOLD
        )
        == 0
    )


def test_components_match_brute_force_on_clusters_and_edge_cases(spark, task_rows):
    task_rows(300)
    corpus = [
        *make_near_duplicate_corpus(),
        *EDGE_CASE_ROWS,
        (None, random_text(4, 30)),
    ]
    actual = records(
        label_near_duplicates(make_documents_df(spark, corpus, "component_id"))
    )
    expected = brute_force.find_near_duplicate_components(
        corpus, 5, SIMILARITY_THRESHOLD
    )
    assert sort_rows(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in actual
    ) == sort_rows(expected)


def test_keeps_one_row_per_component(spark):
    corpus = [
        (3, random_text(1, 80)),
        (2, apply_random_edits(random_text(1, 80), 0, 1)),
        (None, random_text(1, 80)),
        *EDGE_CASE_ROWS,
    ]
    deduped_rows = records(drop_near_copies(make_documents_df(spark, corpus)))
    assert sort_rows(tuple(row.values()) for row in deduped_rows) == sort_rows(
        {corpus[1], *EDGE_CASE_ROWS}
    )


def test_groups_identical_sets_and_links_groups_at_exact_threshold(spark):
    corpus = [
        (1, "a b c d e"),
        (2, "E D C B A"),
        (3, "a b c d"),
        (4, "a b c"),
        (5, ""),
        (6, ""),
    ]
    members, links = find_near_duplicate_links(
        make_documents_df(spark, corpus), shingle_words=1
    )
    assert_rows(members, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6)])
    assert_rows(links, [(1, 3)])


def test_empty_input_returns_no_components(spark):
    assert records(label_near_duplicates(make_documents_df(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force.find_near_duplicate_components(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4, Fraction(85, 100)
    )
    assert_rows(near_copy_components(spark, sample_dir), expected)
