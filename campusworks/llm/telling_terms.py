"""Selection of the words, stems and bigrams that discriminate between text categories, and their occurrences in texts.

Terms are identified by 64-bit hashes. Every term in the examples is tested, and all that pass are selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.llm.arrays import (
    distinct_per_row,
    map_texts,
    mix64,
    counts_to_row_indices,
    slice_by_cost,
    to_bytes,
    to_list_array,
)
from campusworks.llm.words import ALPHANUMERIC, Words, hash_bytes
from campusworks.sources.scratch import materialize

# A text's term occurrences, each packed as an ``_OCCURRENCE_DTYPE`` record.
TERM_OCCURRENCES_TYPE = "binary"
# Approximate packed size of the blocks in which occurrences are collected and processed.
BLOCK_BYTES = 1 << 20
# Texts are split evenly into passages of at most this many words.
PASSAGE_WORDS = 400

# Big-endian, so that bytewise sort order matches numeric order.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("passage", ">i4"),
        ("family", ">i4"),
        ("term", ">i4"),
        ("times", ">i2"),
        ("n_words", ">i2"),
    ]
)
_STEM_BYTES = 5
_WORD, _PAIR, _TERMS_PER_WORD = 0, 2, 3
# Minimum ratio of a term's relative frequency inside a class to that outside it.
_MIN_LIFT = 8
# Minimum G statistic by number of examples. More examples mean more terms to test, so the significance level
# tightens from p = 0.01 at a few hundred examples to p = 0.0001 at a few thousand.
_G_TEST_THRESHOLDS = {300: 6.6, 3000: 15.1}
# Non-ASCII spaces, quotes, dashes and other punctuation, which would otherwise be tokenized as part of a word.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_LOW_BITS_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class Block:
    """Occurrences of vocabulary terms in a contiguous batch of whole texts.

    Per occurrence, ``terms`` holds the vocabulary index, ``times`` the term frequency and ``passages`` the passage
    index within the block. Per passage with occurrences, ``texts`` holds the global text index and ``n_words`` the
    passage length.

    Within a passage, a stem and its words form a family, stored contiguously from an offset in ``family_starts``.
    Bigrams have a frequency of zero, so that their words are not counted twice.
    """

    terms: np.ndarray
    times: np.ndarray
    passages: np.ndarray
    texts: np.ndarray
    n_words: np.ndarray
    family_starts: np.ndarray

    @classmethod
    def of(cls, packed: bytes, text_indices: np.ndarray) -> "Block":
        """Build a block from packed occurrences and the text index of each."""
        occurrences = np.frombuffer(packed, _OCCURRENCE_DTYPE)
        is_passage_start = (
            np.diff(text_indices << 32 | occurrences["passage"], prepend=-1) > 0
        )
        return cls(
            terms=occurrences["term"].astype(np.int32),
            times=occurrences["times"].astype(np.int16),
            passages=np.cumsum(is_passage_start, dtype=np.int32) - 1,
            texts=text_indices[is_passage_start],
            n_words=occurrences["n_words"][is_passage_start].astype(np.int16),
            family_starts=np.flatnonzero(
                is_passage_start | (np.diff(occurrences["family"], prepend=0) != 0)
            ).astype(np.int32),
        )


@dataclass(frozen=True)
class Sightings:
    """Sparse occurrences of ``n_terms`` vocabulary terms in ``n_texts`` texts.

    Sums are computed over ``blocks`` one at a time, so no temporary array spans all occurrences. Passages are
    numbered consecutively across blocks, and ``texts`` maps each passage to its text.
    """

    n_texts: int
    n_terms: int
    blocks: list[Block]
    texts: np.ndarray

    @classmethod
    def of(cls, packed_rows: Sequence[bytes], n_terms: int) -> "Sightings":
        """Build from the values of a ``TERM_OCCURRENCES_TYPE`` column."""
        counts = (
            np.fromiter(map(len, packed_rows), np.int64) // _OCCURRENCE_DTYPE.itemsize
        )
        batches = list(
            slice_by_cost(counts, BLOCK_BYTES // _OCCURRENCE_DTYPE.itemsize)
        ) or [slice(0, 0)]
        blocks = [
            Block.of(
                b"".join(packed_rows[batch]),
                batch.start + counts_to_row_indices(counts[batch]),
            )
            for batch in batches
        ]
        return cls(
            len(packed_rows),
            n_terms,
            blocks,
            np.concatenate([block.texts for block in blocks]),
        )

    def by_passage(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the occurrences in each passage."""
        return np.concatenate(
            [
                np.bincount(block.passages, term_values.take(block.terms))
                for block in self.blocks
            ]
        )

    def by_text(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the occurrences in each text."""
        sums = np.zeros(self.n_texts)
        for block in self.blocks:
            np.add.at(
                sums, block.texts.take(block.passages), term_values.take(block.terms)
            )
        return sums

    def by_term(self, passage_values: np.ndarray) -> np.ndarray:
        """Sum ``passage_values`` over the occurrences of each term."""
        sums = np.zeros(self.n_terms)
        remaining = np.asarray(passage_values, float)
        for block in self.blocks:
            np.add.at(sums, block.terms, remaining.take(block.passages))
            remaining = remaining[len(block.texts) :]
        return sums

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return each text's maximum passage score, or zero if it contains no vocabulary term."""
        max_scores = np.zeros(self.n_texts)
        max_scores[self.texts] = scores
        np.maximum.at(max_scores, self.texts, scores)
        return max_scores


def telling_terms(labelled: DataFrame, n_categories: int) -> np.ndarray:
    """Return sorted hashes of discriminative terms, from a bounded table of ``text`` and an array of 0/1 ``labels``.

    Positive terms are those associated with a category. Negative terms are those that, among texts containing
    a positive term, are associated with not belonging to the last category.
    """
    labels = F.col("labels")
    g_threshold = float(
        np.interp(
            np.log1p(labelled.count()),
            np.log(list(_G_TEST_THRESHOLDS)),
            list(_G_TEST_THRESHOLDS.values()),
        )
    )
    positive_terms = _find_significant_terms(
        labelled, [labels[i] == 1 for i in range(n_categories)], g_threshold
    )
    occurrences = map_texts(
        lambda texts: find_term_occurrences(texts, positive_terms),
        TERM_OCCURRENCES_TYPE,
        F.col("text"),
    )
    matched_examples = materialize(
        labelled.withColumn("found", occurrences)
        .filter(F.length("found") > 0)
        .drop("found")
    )
    return np.union1d(
        positive_terms,
        _find_significant_terms(
            matched_examples, [labels[n_categories - 1] == 0], g_threshold
        ),
    )


def find_term_occurrences(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Return a ``TERM_OCCURRENCES_TYPE`` column for a sorted ``vocabulary``. A low-bit prefilter avoids most searches."""
    terms, offsets = _hash_terms(texts)
    prefilter = np.zeros(_LOW_BITS_MASK + 1, bool)
    prefilter[vocabulary & _LOW_BITS_MASK] = True
    positions = np.flatnonzero(prefilter[terms & _LOW_BITS_MASK])
    term_indices = np.minimum(
        np.searchsorted(vocabulary, terms[positions]), len(vocabulary) - 1
    )
    positions, term_indices = (
        column[vocabulary[term_indices] == terms[positions]]
        for column in (positions, term_indices)
    )

    n_words = np.diff(offsets) // _TERMS_PER_WORD
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    passage_lengths = -(-n_words // np.maximum(-(-n_words // PASSAGE_WORDS), 1))
    passages = (
        (positions - offsets[text_indices])
        // _TERMS_PER_WORD
        // passage_lengths[text_indices]
    )
    has_known_stem = (positions % _TERMS_PER_WORD == _WORD) & (
        np.roll(positions, -1) == positions + 1
    )
    fields = [
        text_indices,
        passages,
        np.where(has_known_stem, np.roll(term_indices, -1), term_indices),
        term_indices,
    ]
    (text_indices, passages, families, term_indices), first_indices, counts = np.unique(
        fields, True, return_counts=True, axis=1
    )
    counts[positions[first_indices] % _TERMS_PER_WORD == _PAIR] = 0
    occurrences = np.rec.fromarrays(
        [passages, families, term_indices, counts, passage_lengths[text_indices]],
        _OCCURRENCE_DTYPE,
    )
    return to_bytes(
        occurrences, np.searchsorted(text_indices, np.arange(len(offsets)))
    ).cast(pa.binary())


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word, its stem and the bigram ending in it, along with per-text offsets."""
    words = Words(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " "),
        ALPHANUMERIC,
        lower=True,
    )
    stem_hashes = ~hash_bytes(
        words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )
    previous_hashes = np.roll(words.hashes, 1)
    previous_hashes[words.offsets[:-1][words.counts > 0]] = 1
    terms = np.column_stack(
        [words.hashes, stem_hashes, mix64(previous_hashes) + words.hashes]
    )
    return terms.ravel().view(np.int64), _TERMS_PER_WORD * words.offsets


def _find_significant_terms(
    examples: DataFrame, conditions: list[Column], g_threshold: float
) -> np.ndarray:
    """Return the terms that a G-test finds significantly more frequent where some condition is true than false."""
    count_exprs = [
        F.count_if(predicate)
        for condition in conditions
        for predicate in (condition, ~condition)
    ]
    count_names = [
        f"{prefix}{i}"
        for i in range(len(conditions))
        for prefix in ("inside", "outside")
    ]
    totals = examples.agg(*count_exprs).toDF(*count_names).first()

    def log_likelihood(positive: Column, negative: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (positive + negative))).otherwise(0)
            for n in (positive, negative)
        )

    def is_significant(index: int) -> Column:
        (inside, positives), (outside, negatives) = (
            (F.col(name), totals[name]) for name in count_names[2 * index :][:2]
        )
        split_log_likelihood = log_likelihood(inside, outside) + log_likelihood(
            positives - inside, negatives - outside
        )
        g_statistic = 2 * (
            split_log_likelihood - log_likelihood(F.lit(positives), F.lit(negatives))
        )
        return (
            (inside > 1)
            & (inside * negatives > _MIN_LIFT * outside * positives)
            & (g_statistic >= g_threshold)
        )

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        return to_list_array(*distinct_per_row(*_hash_terms(texts)))

    terms = examples.withColumn(
        "terms", map_texts(extract_distinct_terms, "array<long>", F.col("text"))
    )
    counts = (
        terms.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(*count_exprs)
        .toDF("term", *count_names)
    )
    significant = counts.filter(
        F.array_contains(F.array(*map(is_significant, range(len(conditions)))), True)
    )
    return np.sort(materialize(significant.select("term")).toArrow()["term"].to_numpy())
