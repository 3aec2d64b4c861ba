"""Tests for the Merkle manifest and its versioning. All rows and data corruption are synthetic."""

import pytest
from pyspark.sql import functions as F

from campusworks.llm.manifest import Node, build_manifest, compute_root_from_proof
from campusworks.llm.queries import document_manifest
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows
from tests.llm.plain_trees import compute_leaf_hash, build_manifest_rows, sha256_hex
from tests.support.compare import assert_rows
from tests.support.data import make_df


def make_dataset_df(spark, rows):
    conflicting_cols = dict.fromkeys(
        ("leaf", "tree", "id", "block", "root"), F.lit("mine")
    )
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return make_df(spark, schema, rows).repartition(3).withColumns(conflicting_cols)


def altered(row):
    return (*row[:4], row[4] and row[4].replace("3", ""))


def assert_matches_reference(spark, rows, **tree_options):
    edits = make_df(
        spark,
        "leaf string, new_leaf string",
        [(compute_leaf_hash(row), compute_leaf_hash(altered(row))) for row in rows],
    )
    actual = (
        build_manifest(make_dataset_df(spark, rows), **tree_options)
        .versions(edits)
        .toArrow()
        .to_pylist()
    )
    for row in actual:
        assert len(row["copied_nodes"]) == (
            0 if row["verified"] else len(row["proof"]) + 1
        )
        row["proof"] = [(step["before"], step["after"]) for step in row["proof"]]
    compared_cols = (
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        "verified",
    )
    expected = build_manifest_rows(rows, altered, tree_options.get("fan_out", 3))
    assert sort_rows(
        tuple(row[name] for name in compared_cols) for row in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize("fan_out, block_levels", [(3, 5), (3, 2), (2, 3)])
def test_version_roots_match_full_rebuild(spark, task_rows, fan_out, block_levels):
    task_rows(40)
    source_sizes = {
        "big": 100,
        "full": 81,
        "over": 82,
        None: 10,
        "": 9,
        "é": 8,
        "😀": 2,
        "￿": 1,
        "Z": 1,
        "a": 3,
        "b": 4,
    }
    rows = [
        (n * 7 - 20, source, "en", n, f"text {n}")
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    assert_matches_reference(spark, rows, fan_out=fan_out, block_levels=block_levels)


@pytest.mark.parametrize(
    "table",
    [[], [(1, "only", "es", 1, "3")]],
    ids=["no leaf", "a lone leaf is the root"],
)
def test_empty_and_single_leaf_trees_match_reference(spark, table):
    assert_matches_reference(spark, table)


def test_new_version_shares_nodes_outside_updated_path():
    original = Node.over(
        [Node.over([Node(sha256_hex(a, b)) for b in "abc"]) for a in "abc"]
    )
    updated = original.with_leaf([1, 2], sha256_hex("changed"))
    assert [new is old for new, old in zip(updated.children, original.children)] == [
        True,
        False,
        True,
    ]
    leaf_pairs = zip(updated.children[1].children, original.children[1].children)
    assert [new is old for new, old in leaf_pairs] == [True, True, False]
    assert original.along([1, 2])[-1].digest == sha256_hex("bc")


def test_audit_detects_modified_and_deleted_rows(spark):
    rows = [(n, "s", "en", 1, "x") for n in range(5)]
    corrupted_rows = [
        rows[0],
        rows[0],
        (1, "s", "en", 1, "y"),
        (2, "s", None, 1, "x"),
        rows[4],
    ]
    audit_df = build_manifest(make_dataset_df(spark, rows)).audit(
        make_dataset_df(spark, corrupted_rows)
    )
    assert_rows(
        audit_df.select("doc_id", "verified"),
        enumerate([True, False, False, False, True]),
    )


def test_sample_corpus_proofs_verify_against_single_root(spark, sample_dir):
    manifest = document_manifest(spark, sample_dir)
    verification_counts = manifest.groupBy(
        "root",
        "verified",
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.col("root"),
    ).count()
    assert_rows(verification_counts.drop("root"), [(True, True, 1000)])


def test_fan_out_of_one_raises(spark):
    with pytest.raises(ValueError, match="fan-out"):
        build_manifest(make_dataset_df(spark, []), fan_out=1)
