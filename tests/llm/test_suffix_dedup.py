"""Tests for the distributed suffix sort and for removing substrings that occur in an earlier document."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from campusworks.llm.difference_cover import build_suffix_ordering
from campusworks.llm.queries import earlier_string_removal
from campusworks.llm.sample_sort import SortSizes, BlockedText, sort_in_ranges
from campusworks.llm.suffix_dedup import remove_duplicate_substrings
from campusworks.operators.joins import union_all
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


def reference_remove_duplicates(corpus, width):
    """Yield each row's ID, size, removed byte count, removed spans and retained bytes, using a dict of all substrings."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in corpus
    ]
    min_rank_by_substring = {}
    for rank, text in sorted(texts, reverse=True):
        min_rank_by_substring.update(
            (text[start : start + width], rank)
            for start in range(len(text) - width + 1)
        )
    for (doc_id, _), (rank, text) in zip(corpus, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_substring[text[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), len(text) - len(kept_bytes), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def assert_matches_reference(spark, corpus, width, **options):
    results = records(
        remove_duplicate_substrings(
            make_documents_df(spark, corpus, "n_removed", "content"), width, **options
        )
    )
    for row in results:
        row["removed_spans"] = [
            (span["start"], span["end"]) for span in row["removed_spans"]
        ]
    columns = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")
    assert sort_rows(
        tuple(row[name] for name in columns) for row in results
    ) == sort_rows(reference_remove_duplicates(corpus, width))


def collect_sorted_suffixes(spark, blocks, depth, wave_bytes=1 << 30):
    """Return the slot, rank, block and offset of each suffix, plus the size of its sort range."""

    def to_record_batch(sorted_range):
        columns = [
            sorted_range.slot,
            sorted_range.rank,
            sorted_range.block,
            sorted_range.offset,
            np.full(len(sorted_range.slot), len(sorted_range.slot)),
        ]
        return pa.record_batch(columns, ["slot", "rank", "block", "offset", "size"])

    text = BlockedText(
        make_df(spark, "block int, content binary", enumerate(blocks)),
        SortSizes(len(blocks), range_records=500, wave_bytes=wave_bytes),
        sum(map(len, blocks)),
        symbols=lambda block: np.frombuffer(block["content"], np.uint8)[None],
        wanted=lambda block: np.arange(len(block["content"]))
        <= len(block["content"]) - depth,
    )
    schema = "slot long, rank long, block long, offset long, size long"
    return sorted(
        rows(
            union_all(
                sort_in_ranges(
                    build_suffix_ordering(text, depth), to_record_batch, schema
                )
            )
        )
    )


@pytest.mark.parametrize(
    "depth, wave_bytes", [(3, 1 << 15), (6, 1 << 30), (50, 1 << 17), (170, 1 << 30)]
)
def test_suffixes_are_sorted_and_tie_iff_prefixes_are_equal(spark, depth, wave_bytes):
    rng = random.Random(depth)
    phrases = [bytes(rng.choices(b"\x00a\xff", k=rng.randint(1, 90))) for _ in range(4)]
    blocks = [b"".join(rng.choices(phrases, k=40)) + b"a" * depth for _ in range(5)] + [
        b"abc" * 99,
        b"a" * depth,
    ]
    suffixes = collect_sorted_suffixes(spark, blocks, depth, wave_bytes)
    ranked_prefixes = [
        ((slot, rank), blocks[block][offset : offset + depth])
        for slot, rank, block, offset, _ in suffixes
    ]
    prefixes = [
        block[start : start + depth]
        for block in blocks
        for start in range(len(block) - depth + 1)
    ]
    assert [prefix for _, prefix in ranked_prefixes] == sorted(prefixes)
    assert len(set(ranked_prefixes)) == len(dict(ranked_prefixes)) == len(set(prefixes))


def test_skewed_prefix_is_split_across_ranges(spark):
    blocks = [b"=" * 400 + random.Random(seed).randbytes(400) for seed in range(16)]
    suffixes = collect_sorted_suffixes(spark, blocks, 8)
    assert max(size for *_, size in suffixes) < len(suffixes) / 8


def test_duplicates_shared_passages_and_edge_cases_match_reference(spark):
    rng = random.Random(1)
    passages = [random_text(seed, 5 + 3 * seed) for seed in range(12)]
    texts = [
        " ".join(
            [
                random_text(100 + n, 9),
                *rng.sample(passages, 2),
                random_text(300 + n, n % 4),
            ]
        )
        for n in range(90)
    ]
    texts += [random_text(7, 300)] * 40 + [
        apply_random_edits(random_text(8, 400), seed, 6) for seed in range(10)
    ]
    texts += ["é" * length for length in (24, 25, 26, 40_000, 90_000)] + [
        "ab" * 30,
        "ba" * 30,
        EDGE_CASE_ROWS[-1][1][5:],
    ]
    ids = rng.sample(range(-100, 100), len(texts))
    assert_matches_reference(
        spark,
        [*zip(ids, texts), *EDGE_CASE_ROWS, (None, texts[0]), (1 << 62, texts[1])],
        50,
    )


@pytest.mark.parametrize("width", [1, 4, 12])
def test_small_alphabet_with_many_small_ranges_matches_reference(spark, width):
    rng = random.Random(width)
    corpus = [
        (rng.randrange(50), "".join(rng.choices("añ", k=rng.randrange(40))))
        for _ in range(70)
    ]
    assert_matches_reference(spark, corpus, width, range_records=100)


def test_removal_requires_full_length_match_in_one_earlier_document(spark):
    corpus = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "-bcd-abcdefgh-"),
        (5, "wxyzwxyz"),
        (5, "wxyz"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, corpus), 4
    ).selectExpr("doc_id", "string(kept_bytes)")
    assert_rows(deduplicated_df, [*corpus[:3], (4, "-bcd--"), *corpus[4:]])


@pytest.mark.parametrize(
    "corpus",
    [
        [],
        [(1, None), (2, "short")],
        [(1, random_text(1, 50)), (2, random_text(2, 50))],
        [(1, random_text(1, 10)), (2, random_text(1, 10))],
    ],
    ids=["no rows", "no strings", "nothing shared", "only a copy"],
)
def test_handles_inputs_with_no_suffixes_to_sort(spark, corpus):
    assert_matches_reference(spark, corpus, 50)


def test_sample_corpus_matches_reference(spark, sample_dir):
    reference_rows = reference_remove_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in reference_rows
    ]
    assert_rows(earlier_string_removal(spark, sample_dir), expected)
