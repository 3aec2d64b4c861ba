"""Tests for repeated passage removal."""

import pytest

from campusworks.llm.queries import repeated_passage_removal
from campusworks.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute_force import digest, remove_repeated_windows, split
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    apply_random_edits,
    random_text,
    records,
    read_table_rows,
)
from tests.support.compare import assert_rows


@pytest.mark.parametrize("min_words", [1, 12, 35])
def test_retained_words_match_brute_force(spark, min_words):
    passage = random_text(1, 70)
    texts = [
        f"{random_text(n, n)} {apply_random_edits(passage, n % 15, n % 3)}\n{random_text(n + 99, 9)}"
        for n in range(40)
    ]
    texts += [random_text(seed, 150, vocabulary=2) for seed in range(12)]
    texts += [
        f"{random_text(50, 40)} again {random_text(50, 40)}",
        "ha " * 35,
        "ho " * 36,
        "a b c " * 30,
        "short one",
        "short one",
    ]
    texts += [
        random_text(60, 50),
        random_text(60, 50).replace(" ", " \r\n"),
        random_text(60, 50).upper(),
    ]
    corpus = [*enumerate(texts), *EDGE_CASE_ROWS]

    results = records(
        remove_repeated_passages(
            make_documents_df(spark, corpus, "removed_spans", "n_words"), min_words
        )
    )
    expected = [
        (
            doc_id,
            len(split(text)),
            len(split(text)) - len(retained_words),
            retained_words,
            text is None,
        )
        for (doc_id, text), retained_words in zip(
            corpus, remove_repeated_windows([text for _, text in corpus], min_words)
        )
    ]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            split(row["text"]),
            row["text"] is None,
        )
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    corpus = [(1, " né\ta b c d\n\nend "), (2, "a b c"), (3, "x b  c d")]
    rows_by_id = {
        row["doc_id"]: row
        for row in records(
            remove_repeated_passages(make_documents_df(spark, corpus), 3)
        )
    }
    assert [rows_by_id[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        " né\tend ",
        "",
        "x ",
    ]
    assert rows_by_id[1]["removed_spans"] == [
        {"first_word": 1, "end_word": 5, "start": 4, "end": 11}
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(split(text)),
            len(split(text)) - len(retained_words),
            digest(" ".join(retained_words)),
        )
        for doc_id, text, retained_words in zip(
            ids, texts, remove_repeated_windows(texts, 35)
        )
    ]
    assert_rows(
        repeated_passage_removal(spark, sample_dir).drop("removed_spans"), expected
    )
