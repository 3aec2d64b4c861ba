"""Tests for sort-based exact deduplication."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from campusworks.llm.exact_copies import drop_exact_duplicates, group_exact_duplicates
from campusworks.llm.queries import exact_copy_groups
from campusworks.llm.statements import EXACT_COPY_GROUPS_SQL
from tests.llm.brute_force import digest
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    random_text,
    records,
    query_duckdb,
)
from tests.support.compare import assert_rows


def test_groups_spanning_range_partitions_match_reference_sql(spark):
    texts = [
        "The same text" if n % 3 else f"A long common beginning {n % 700}"
        for n in range(3000)
    ]
    corpus = [*enumerate(texts), (2999, "THE same text"), (None, "the same text")]
    corpus += [(5000, "ÉA"), (5001, "Éa"), (5002, "éa")]
    docs = make_documents_df(spark, [*corpus, *EDGE_CASE_ROWS], "kept", "range")
    assert_rows(
        group_exact_duplicates(docs, keep="largest"),
        query_duckdb(EXACT_COPY_GROUPS_SQL, documents=docs.toArrow()),
    )


def test_keeps_smallest_id_with_all_columns_by_default(spark):
    corpus = [
        (2, "Ab"),
        (1, "aB"),
        (1, "aB"),
        (None, "ab"),
        (4, None),
        (5, ""),
        (None, random_text(1, 5)),
    ]
    deduped_rows = records(drop_exact_duplicates(make_documents_df(spark, corpus)))
    assert sort_rows(tuple(row.values()) for row in deduped_rows) == sort_rows(
        [(1, "aB"), (4, None), corpus[-1]]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(group_exact_duplicates(make_documents_df(spark, [])), [])


def test_invalid_keep_option_raises(spark):
    with pytest.raises(ValueError, match="smallest"):
        group_exact_duplicates(make_documents_df(spark, []), keep="first")


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(
        EXACT_COPY_GROUPS_SQL,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_rows(exact_copy_groups(spark, sample_dir), expected)


def test_groups_match_in_memory_reference(spark):
    corpus = [
        (
            n,
            (
                random_text(n, n % 3, vocabulary=3).upper() + "éÉ"[n % 7 % 2]
                if n % 50
                else None
            ),
        )
        for n in range(200)
    ]
    corpus += [(n + 200, text and text.lower()) for n, text in corpus]
    groups = defaultdict(list)
    for doc_id, text in corpus:
        groups[(text or "").encode().lower().decode()].append(doc_id)
    expected = [
        (n, ids[-1], len(ids), n == ids[-1], digest(text))
        for text, ids in groups.items()
        for n in ids
    ]
    assert_rows(
        group_exact_duplicates(make_documents_df(spark, corpus), keep="largest"),
        expected,
    )
