"""Tests for deduplicating repeated chunks of lines."""

from itertools import pairwise

import xxhash
from pyspark.sql import functions as F

from campusworks.llm.queries import without_repeated_chunks
from campusworks.llm.repeated_lines import (
    split_into_line_chunks,
    remove_repeated_chunks,
)
from tests.llm.brute_force import split
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    random_text,
    records,
    read_table_rows,
)
from tests.support.compare import assert_rows, rows


def lines(seed: int, count: int) -> str:
    return "\n".join(random_text(1000 * seed + i, 4) for i in range(count))


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def spark_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed=42)


def split_into_chunks(text: str) -> list[list[str]]:
    text_lines = text.split("\n")
    rolling_hashes = [
        to_signed_int64(curr ^ (prev << 1 | prev >> 63))
        for prev, curr in pairwise([0, *map(spark_hash, text_lines)])
    ]
    boundaries = [
        end
        for end in range(2, len(text_lines) - 1)
        if rolling_hashes[end - 1] < min(rolling_hashes[end - 2], rolling_hashes[end])
    ]
    return [
        text_lines[start:end]
        for start, end in pairwise([0, *boundaries, len(text_lines)])
    ]


def reference_deduplicate_chunks(corpus: list[tuple]) -> list[tuple]:
    """Scan documents in ID order and drop previously seen chunks that have more than one non-blank line."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(corpus),
        key=lambda row: (
            row[0] is None,
            row[0],
            to_signed_int64(spark_hash(row[1] or "")),
        ),
    ):
        retained_chunks, removed_chunks = [], []
        for chunk in map(tuple, split_into_chunks(text or "")):
            (
                removed_chunks
                if chunk in seen and sum(map(bool, map(split, chunk))) > 1
                else retained_chunks
            ).append(chunk)
            seen.add(chunk)
        deduplicated_text = text and "\n".join(
            line for chunk in retained_chunks for line in chunk
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(removed_chunks),
            sum(map(len, removed_chunks)),
        )
    return [results[row] for row in corpus]


def test_duplicate_chunk_removal_matches_reference(spark):
    texts = [
        f"{lines(seed, seed % 5)}\n{lines(99, 25)}\n{lines(50 + seed, 3)}"
        for seed in range(30)
    ]
    texts += [
        "a\nb",
        "a\nb",
        "A\nb",
        "one line",
        "one line",
        "x\n\n",
        "x\n\n",
        "\n".join([lines(98, 12)] * 5),
    ]
    texts += [lines(200, 9000), lines(200, 9000), "same\n" * 500]
    corpus = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "a\nb"),
        (0, texts[0]),
        (5, texts[5]),
        (31, lines(99, 25)),
    ]

    results = records(
        remove_repeated_chunks(make_documents_df(spark, corpus, "n_lines_removed"))
    )
    actual = [
        (row["doc_id"], row["text"], row["n_chunks_removed"], row["n_lines_removed"])
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(reference_deduplicate_chunks(corpus))
    assert {
        (30, "a\nb", 0, 0),
        (31, "", 1, 2),
        (32, "A\nb", 0, 0),
        (34, "one line", 0, 0),
    } <= set(actual)
    assert all(
        n_lines_removed >= 15
        for doc_id, _, _, n_lines_removed in actual
        if doc_id in range(1, 30)
    )


def test_inserted_line_shifts_only_nearby_chunk_boundaries(spark):
    corpus = [(1, lines(1, 200)), (2, "new\n" + lines(1, 200))]
    (_, before), (_, after) = sorted(
        rows(
            make_documents_df(spark, corpus).select(
                "doc_id", split_into_line_chunks(F.col("text"))
            )
        )
    )
    assert ["\n".join(before), "\n".join(after)] == [text for _, text in corpus]
    assert (
        len(before) > 50
        and set(before[2:]) <= set(after)
        and all("\n" in chunk for chunk in before)
    )


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_chunks(make_documents_df(spark, []))) == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = reference_deduplicate_chunks(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(without_repeated_chunks(spark, sample_dir), expected)
    assert any(row[2] for row in expected)
