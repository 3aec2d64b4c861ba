"""Tests for detecting benchmark contamination in documents."""

import pytest

from campusworks.llm.decontamination import find_contamination
from campusworks.llm.queries import benchmark_contamination
from tests.llm.brute_force import compute_contamination, digest, tokenize_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    random_text,
    records,
    read_table_rows,
)
from tests.support.compare import assert_rows
from tests.support.data import make_df

QUESTION = random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Ñandú, dijo ÉL"),
    (5, random_text(2, 40, vocabulary=3)),
]
BENCHMARK_ITEMS += [(None, "no id"), (3, None), (4, "?!")]
DOCS = [
    (1, f"é😀 {QUESTION.upper().replace(' ', ',\n ')} fin"),
    (2, " ".join(QUESTION.split()[:12])),
    (3, " ".join(QUESTION.split()[12:24])),
    (4, "Ñandú dijo Él; ñandú dijo él. No ID"),
    (5, f"{random_text(2, 20, 3)} {random_text(2, 40, 3)}"),
    (6, f"no id {random_text(6, 38)}"),
    (7, f"no id {random_text(7, 39)}"),
    *EDGE_CASE_ROWS,
]


def assert_scanned_once(result_df):
    plan = (
        result_df.filter("contaminated")._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def assert_hits_match_brute_force(spark, texts, items, window_words):
    docs = make_df(spark, "doc_id long, text string", enumerate(texts))
    result_df = find_contamination(
        docs, make_df(spark, "item_id long, text string", items), window_words
    )
    expected = enumerate(compute_contamination(texts, items, window_words))
    assert_rows(
        result_df.select("doc_id", "n_hit", "item_ids"),
        [
            (doc_id, len(hit_positions), ids)
            for doc_id, (_, hit_positions, ids) in expected
        ],
    )
    return result_df


def test_hits_match_brute_force_and_spans_index_original_text(spark):
    items = make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    docs = make_documents_df(spark, DOCS, "n_hit", "contaminated")
    actual = records(find_contamination(docs, items))

    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(DOCS)
    for row, (n_words, hit_positions, item_ids) in zip(
        actual,
        compute_contamination([row["text"] for row in actual], BENCHMARK_ITEMS, 13),
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        for span in row["hit_spans"]:
            span_text = row["text"][span["start"] : span["end"]]
            assert (
                tokenize_words(span_text)
                == tokenize_words(row["text"])[span["first_word"] : span["end_word"]]
            )
    assert {row["doc_id"] for row in actual if row["contaminated"]} == {1, 4, 5, 6}


def test_question_and_answer_columns_are_matched_separately(spark):
    items = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "What is it?", "A pear.")],
    )
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "¡Sí! a PEAR"), (2, "what is"), (3, "it a")],
    ).coalesce(1)
    result_df = find_contamination(docs, items, item_text_cols=["question", "answer"])
    span = {"first_word": 1, "end_word": 3, "start": 5, "end": 11}
    assert_rows(
        result_df.select("doc_id", "hit_spans"), [(1, [span]), (2, []), (3, [])]
    )


def test_handles_empty_documents_or_benchmark(spark):
    items = make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    assert records(find_contamination(make_documents_df(spark, []), items)) == []
    assert not any(
        row["n_hit"]
        for row in records(
            find_contamination(make_documents_df(spark, DOCS), items.limit(0))
        )
    )


def test_sample_corpus_is_scanned_once_without_shuffle(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    reference_results = compute_contamination(
        texts, read_table_rows(sample_dir, "benchmark", "item_id", "text"), 13
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest(",".join(item_ids)),
            0 < n_words <= 20 * len(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in zip(
            doc_ids, reference_results
        )
    ]
    result_df = benchmark_contamination(spark, sample_dir)
    assert_rows(result_df.drop("hit_spans"), expected)
    assert any(row[-1] for row in expected)
    assert_scanned_once(result_df)


def test_finds_nested_and_overlapping_ngrams(spark):
    items = [(n, random_text(n, 2 + n % 11, vocabulary=4)) for n in range(40)]
    assert_hits_match_brute_force(
        spark, [random_text(100 + n, n * 3, vocabulary=5) for n in range(120)], items, 6
    )


def test_million_word_benchmark_uses_single_automaton_and_scan(spark):
    items = [(n, random_text(n, 40)) for n in range(25_000)]
    texts = [
        f"{random_text(30_000 + n, 50)} {items[n * 125][1][: 2 * n]} {items[-n][1]}"
        for n in range(200)
    ]
    assert_scanned_once(assert_hits_match_brute_force(spark, texts, items, 13))


def test_exceeding_max_item_words_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="max_item_words"):
        find_contamination(
            make_documents_df(spark, DOCS),
            make_df(spark, "item_id long, text string", BENCHMARK_ITEMS),
            max_item_words=50,
        )
