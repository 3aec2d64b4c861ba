"""Detect benchmark contamination: corpus passages that also occur in test set questions and answers.

The word n-grams of all test items are compiled into one Aho-Corasick automaton over word ids. Documents are
scanned in a single map-side pass, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.llm.arrays import (
    map_texts,
    merge_ranges,
    ranges,
    to_list_array,
    to_struct_array,
)
from campusworks.llm.automaton import NO_PATTERN, UNKNOWN, Automaton, build_automaton
from campusworks.llm.columns import with_derived_columns
from campusworks.llm.words import ALPHANUMERIC, ALPHANUMERIC_PATTERN, SPANS_TYPE, Words

_HITS_TYPE = f"struct<n_words: long, spans: {SPANS_TYPE}, item_ids: array<string>>"
_LOW_32_BITS_MASK = 0xFFFFFFFF


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    percent: int = 5,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    max_item_words: int = 5_000_000,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram from a test item.

    An n-gram is ``window_words`` consecutive words from one of the item's texts (e.g. its question or answer).
    A shorter text counts as a single n-gram. Matching ignores ASCII punctuation, whitespace and case.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word offsets and character offsets into the original text),
    ``item_ids`` (distinct, as sorted strings) and ``contaminated``. A document is contaminated if it has a
    match and at least ``percent`` percent of its words are matched (the threshold is inclusive).

    The automaton is built on the driver and broadcast, at about 240 bytes per item word. Words are counted up
    front, and exceeding ``max_item_words`` raises ``ValueError``. Increase the limit if worker memory allows.

    Null or empty texts have no words and are not contaminated. Nothing is flagged if there are no items, and empty
    input gives empty output. Texts are never truncated, and duplicate rows get the same result. Items that share
    an id count as one. Items with a null id still match but are omitted from ``item_ids``. Existing columns with
    the same names as the output columns are overwritten.
    """
    item_texts = items.select(
        F.col(item_id_col).cast("string"), F.explode(F.array(*item_text_cols))
    ).toDF("id", "text")
    total_words = (
        item_texts.agg(
            F.sum(F.regexp_count("text", F.lit(ALPHANUMERIC_PATTERN + "+")))
        ).first()[0]
        or 0
    )
    if total_words > max_item_words:
        raise ValueError(
            f"The test items have {total_words} words, more than max_item_words={max_item_words}."
        )
    texts_with_words = item_texts.filter(F.col("text").rlike(ALPHANUMERIC_PATTERN))
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _Windows.of(texts_with_words.toArrow(), window_words)
    )

    def build_columns(hits: Column) -> dict[str, Column]:
        n_hit = F.aggregate(
            hits.spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end_word - span.first_word,
        )
        return {
            "n_words": hits.n_words,
            "n_hit": n_hit,
            "hit_spans": hits.spans,
            "item_ids": hits.item_ids,
            "contaminated": (n_hit > 0) & (100 * n_hit >= percent * hits.n_words),
        }

    return with_derived_columns(
        docs,
        map_texts(
            lambda batch: broadcast_index.value.hits(batch), _HITS_TYPE, F.col(text_col)
        ),
        build_columns,
    )


@dataclass(frozen=True)
class _Windows:
    """An n-gram index. ``codes`` maps words to ids, and ``sources`` holds packed (pattern, ``item_ids`` index) pairs."""

    automaton: Automaton
    codes: dict[bytes, int]
    sources: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        (symbols, vocabulary), (starts, widths, counts) = (
            words.encoded(),
            words.shingles(window_words),
        )
        automaton, patterns = build_automaton(symbols, starts, widths)
        item_ids = pc.unique(items["id"]).drop_null().sort()
        item_indices = np.repeat(
            pc.index_in(items["id"], item_ids).fill_null(-1).to_numpy(), counts
        )
        sources = np.unique((patterns << 32 | item_indices)[item_indices >= 0])
        return cls(
            automaton,
            {word: code for code, word in enumerate(vocabulary.to_pylist())},
            sources,
            item_ids,
        )

    def hits(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        vocab_indices, vocabulary = words.encoded()
        codes = np.fromiter(
            map(
                self.codes.get,
                vocabulary.to_numpy(zero_copy_only=False),
                repeat(UNKNOWN),
            ),
            np.int32,
        )
        # Insert an UNKNOWN sentinel after each text so that matches cannot cross text boundaries.
        text_ends = words.offsets[1:]
        longest_matches = np.delete(
            self.automaton.scan(np.insert(codes[vocab_indices], text_ends, UNKNOWN)),
            text_ends + np.arange(len(text_ends)),
        )
        match_ends = np.flatnonzero(longest_matches != NO_PATTERN)
        return to_struct_array(
            n_words=words.counts,
            spans=words.spans(
                *merge_ranges(
                    match_ends + 1 - self.automaton.width[longest_matches[match_ends]],
                    match_ends + 1,
                )
            ),
            item_ids=self._items(
                words.text_of(match_ends), longest_matches[match_ends], len(texts)
            ),
        )

    def _items(
        self, text_indices: np.ndarray, patterns: np.ndarray, text_count: int
    ) -> pa.Array:
        """Return, per text, the ids of items that contain a matched pattern or a pattern that is a suffix of one."""
        matches = [np.zeros(0, np.int64)]
        while len(
            pairs := np.unique((text_indices << 32 | patterns)[patterns != NO_PATTERN])
        ):
            text_indices, patterns = pairs >> 32, pairs & _LOW_32_BITS_MASK
            start, end = (
                np.searchsorted(self.sources, bound << 32)
                for bound in (patterns, patterns + 1)
            )
            matches.append(
                np.repeat(text_indices, end - start) << 32
                | self.sources[ranges(start, end - start)] & _LOW_32_BITS_MASK
            )
            patterns = self.automaton.shorter[patterns]
        pairs = np.unique(np.concatenate(matches))
        return to_list_array(
            self.item_ids.take(pairs & _LOW_32_BITS_MASK),
            np.searchsorted(pairs >> 32, np.arange(text_count + 1)),
        )
