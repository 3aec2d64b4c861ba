"""Remove long passages that occur more than once in a corpus, using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the lowest hash in each window
   of ``min_words`` words as its anchor. Identical windows have the same anchor at the same offset, and
   adjacent windows tend to share an anchor, so there is about one anchor per dozen words.
2. Each occurrence of a repeated anchor is joined to one representative occurrence, the pivot, and the match
   is extended in both directions. This avoids an all-pairs join even for a passage shared by a third of
   the corpus, and its occurrences are salted across tasks.
3. Two occurrences may still match each other after they diverge from the pivot. The few windows that
   extend past a mismatch are counted by fingerprint, so that no repeat is missed.
4. Overlapping matches are merged into maximal repeats and removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.llm.arrays import (
    SLICE_BYTES,
    from_list_array,
    map_texts,
    merge_ranges,
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    row_sums,
    slice_by_cost,
    slice_by_bytes,
    to_string_array,
    to_struct_array,
)
from campusworks.llm.columns import with_lookup_columns, with_derived_columns
from campusworks.llm.hot_keys import salted_join
from campusworks.llm.words import SPANS_TYPE, Words
from campusworks.sources.scratch import materialize, materialize_with_cleanup

# Texts are keyed by a 128-bit content hash, so exact duplicates share a key at every stage.
_TEXT_KEY_COLUMNS = ["text_a", "text_b"]
_TEXT_KEY_SCHEMA = "text_a long, text_b long"
_REMOVAL_RESULT_TYPE = (
    f"struct<text: string, n_words: long, n_removed: long, removed_spans: {SPANS_TYPE}>"
)
_END_OF_TEXT = (1 << 31) - 1


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, text_col: str = "text"
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also occurs elsewhere in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first
    and those within one document. Repeats are detected on the original input only, not again after removal.

    Replaces the text column, removing each passage along with its trailing whitespace. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``: the maximal repeats, as word and character offsets into the original.

    A null text stays null and has no words. Texts shorter than ``min_words`` words are unchanged, and long texts
    are searched in full. Ids are ignored, so duplicate rows count as repeats and their texts are emptied. No rows
    are dropped, and empty input produces empty output. Existing columns with the output names are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    text = F.col(text_col)
    key_cols = [
        F.xxhash64(F.lit(col_name), text).alias(col_name)
        for col_name in _TEXT_KEY_COLUMNS
    ]
    texts = docs.filter(text.isNotNull()).select(*key_cols, text.alias("text"))
    repeats = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_repeated_ranges(texts, min_words)
    )

    docs_with_spans = with_lookup_columns(
        docs,
        F.struct(*key_cols),
        repeats,
        lambda match: {"removed_spans": match.ranges},
    )
    return with_derived_columns(
        docs_with_spans,
        map_texts(
            partial(_remove_word_ranges, min_words=min_words),
            _REMOVAL_RESULT_TYPE,
            text,
            F.col("removed_spans"),
        ),
        lambda result: {
            text_col: result.text,
            **{
                name: result[name] for name in ("n_words", "n_removed", "removed_spans")
            },
        },
    )


def _find_repeated_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the ``key`` and the possibly overlapping repeated word ``ranges`` of each text with repeats."""
    matches = materialize_with_cleanup(
        texts.sparkSession, lambda: _find_matches(texts, min_words)
    )
    candidates = matches.filter(F.col("fingerprint").isNotNull())
    confirmed = materialize(
        candidates.groupBy("anchor", "fingerprint").count().filter(F.col("count") > 1)
    )
    window_key = F.struct(*_TEXT_KEY_COLUMNS, "first")
    confirmed = salted_join(
        candidates,
        confirmed,
        ["anchor", "fingerprint"],
        F.col("count"),
        window_key,
        "left_semi",
    )
    exact_duplicates = (
        texts.groupBy(*_TEXT_KEY_COLUMNS).count().filter(F.col("count") > 1)
    )

    columns = [*_TEXT_KEY_COLUMNS, "first", "end"]
    repeated_ranges = (
        matches.filter(F.col("fingerprint").isNull())
        .select(columns)
        .union(confirmed.select(columns))
        .union(
            exact_duplicates.select(*_TEXT_KEY_COLUMNS, F.lit(0), F.lit(_END_OF_TEXT))
        )
    )
    return repeated_ranges.groupBy(F.struct(*_TEXT_KEY_COLUMNS).alias("key")).agg(
        F.collect_set(F.struct("first", "end")).alias("ranges")
    )


def _find_matches(texts: DataFrame, min_words: int) -> DataFrame:
    """Return word ranges that match a pivot, plus windows (with a ``fingerprint``) that may match other occurrences."""
    seeds = materialize_with_cleanup(
        texts.sparkSession, lambda: _seeds(texts, min_words)
    )
    contexts = materialize(
        texts.dropDuplicates(_TEXT_KEY_COLUMNS)
        .join(seeds, _TEXT_KEY_COLUMNS)
        .mapInArrow(
            partial(_extract_seed_contexts, min_words=min_words),
            f"{_TEXT_KEY_SCHEMA}, anchor long, position long, lead long, n_words long, context string",
        )
    )
    occurrence = F.struct("n_words", *_TEXT_KEY_COLUMNS, "position", "lead", "context")
    pivots = materialize(
        contexts.groupBy("anchor").agg(
            F.max(occurrence).alias("pivot"), F.count("*").alias("n")
        )
    )
    location_cols = [*_TEXT_KEY_COLUMNS, "position"]
    is_pivot = F.struct(*location_cols) == F.struct(
        *(F.col("pivot")[name].alias(name) for name in location_cols)
    )
    pairs = salted_join(
        contexts, pivots, ["anchor"], F.col("n"), F.struct(*location_cols)
    ).filter(~is_pivot)
    return pairs.select(
        "anchor", occurrence.alias("own"), "pivot", (F.col("n") > 2).alias("has_rivals")
    ).mapInArrow(
        partial(_extend_seeds, min_words=min_words),
        f"{_TEXT_KEY_SCHEMA}, first long, end long, anchor long, fingerprint long",
    )


def _seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, for each text, the ``positions`` of its anchors that also occur at another location."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, min_words=min_words),
        f"{_TEXT_KEY_SCHEMA}, anchor long, position long",
    )
    anchors = materialize(anchors)
    location_hash = F.xxhash64(*_TEXT_KEY_COLUMNS, "position")
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min(location_hash) != F.max(location_hash)).alias("several")
    )
    repeated_anchors = materialize(anchor_flags.filter("several").select("anchor"))
    seeds = anchors.join(repeated_anchors, "anchor", "left_semi")
    return seeds.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.collect_set("position").alias("positions")
    )


class _WinnowedAnchors:
    """Anchors for a batch of texts. ``firsts`` and ``ends`` give the word range of the windows that selected each."""

    def __init__(self, words: Words, min_words: int) -> None:
        anchor_words = (min_words + 2) // 3
        ngrams_per_window = min_words - anchor_words + 1
        starts = np.arange(max(len(words.starts) - anchor_words + 1, 0))
        hashes = words.run_hashes(starts, anchor_words)

        # Pack the position into the low 32 bits so that the minimum breaks hash ties by leftmost position.
        position_mask = np.uint64(0xFFFFFFFF)
        rolling_min = (hashes & ~position_mask) | starts.astype(np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts, _ = words.windows(min_words)
        anchor_starts = (rolling_min[window_starts] & position_mask).astype(np.int64)

        is_new_anchor = np.diff(anchor_starts, prepend=-1) != 0
        self.words = anchor_starts[is_new_anchor]
        self.hashes = hashes[anchor_starts[is_new_anchor]].view(np.int64)
        self.firsts = window_starts[is_new_anchor]
        self.ends = window_starts[np.roll(is_new_anchor, -1)] + min_words
        self.texts = words.text_of(self.words)
        self.positions = self.words - words.offsets[self.texts]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"]))


def _take_text_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {
        col_name: batch[col_name].take(row_indices) for col_name in _TEXT_KEY_COLUMNS
    }


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        anchors = _WinnowedAnchors(Words(batch["text"]), min_words)
        yield pa.record_batch(
            {
                **_take_text_keys(batch, anchors.texts),
                "anchor": anchors.hashes,
                "position": anchors.positions,
            }
        )


def _extract_seed_contexts(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text spanned by the windows that selected each seed. ``lead`` counts the words before the anchor."""
    for batch in _split_batches(batches):
        words = Words(batch["text"])
        anchors = _WinnowedAnchors(words, min_words)
        positions, offsets = from_list_array(batch["positions"])
        seeds = np.searchsorted(
            anchors.words,
            positions.to_numpy() + np.repeat(words.offsets[:-1], np.diff(offsets)),
        )
        starts = words.starts[anchors.firsts[seeds]]
        lengths = words.ends[anchors.ends[seeds] - 1] - starts
        for rows in slice_by_cost(lengths, SLICE_BYTES):
            batch_seeds = seeds[rows]
            yield pa.record_batch(
                {
                    **_take_text_keys(batch, anchors.texts[batch_seeds]),
                    "anchor": anchors.hashes[batch_seeds],
                    "position": anchors.positions[batch_seeds],
                    "lead": anchors.words[batch_seeds] - anchors.firsts[batch_seeds],
                    "n_words": anchors.ends[batch_seeds] - anchors.firsts[batch_seeds],
                    "context": to_string_array(
                        words.data[ranges(starts[rows], lengths[rows])],
                        counts_to_offsets(lengths[rows]),
                    ),
                }
            )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["own"].field("context")):
            yield from _extend_seed_pairs(batch[rows], min_words)


def _extend_seed_pairs(
    pairs: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend the match between each occurrence and its pivot. Word offsets are relative to the anchor's start."""
    occurrence, pivot = (
        pa.RecordBatch.from_struct_array(pairs[side]) for side in ("own", "pivot")
    )
    words = Words(pa.concat_arrays([occurrence["context"], pivot["context"]]))
    n_leading = np.stack([occurrence["lead"].to_numpy(), pivot["lead"].to_numpy()])
    anchor_starts = words.offsets[:-1].reshape(2, -1) + n_leading
    n_trailing = words.counts.reshape(2, -1) - n_leading

    left = -n_leading.min(axis=0)
    right = n_trailing.min(axis=0)
    pair_idx = counts_to_row_indices(right - left)
    offset = ranges(left, right - left)
    word_ids, _ = words.encoded()
    is_mismatch = (
        word_ids[anchor_starts[0][pair_idx] + offset]
        != word_ids[anchor_starts[1][pair_idx] + offset]
    )
    pair_idx = pair_idx[is_mismatch]
    offset = offset[is_mismatch]
    np.maximum.at(left, pair_idx[offset < 0], offset[offset < 0] + 1)
    np.minimum.at(right, pair_idx[offset >= 0], offset[offset >= 0])

    def build_match_batch(
        side: pa.RecordBatch,
        rows: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        **overrides: np.ndarray,
    ):
        position = side["position"].to_numpy()[rows]
        nulls = pa.nulls(len(rows), pa.int64())
        bounds = {"first": position + start, "end": position + end}
        return pa.record_batch(
            {
                **_take_text_keys(side, rows),
                **bounds,
                "anchor": nulls,
                "fingerprint": nulls,
                **overrides,
            }
        )

    match_idx = np.flatnonzero(right - left >= min_words)
    yield build_match_batch(occurrence, match_idx, left[match_idx], right[match_idx])
    yield build_match_batch(pivot, match_idx, left[match_idx], right[match_idx])

    window_counts = (occurrence["n_words"].to_numpy() - min_words + 1) * pairs[
        "has_rivals"
    ].to_numpy(zero_copy_only=False)
    pair_idx = counts_to_row_indices(window_counts)
    offset = ranges(-n_leading[0], window_counts)
    exceeds_match = (offset < left[pair_idx]) | (offset + min_words > right[pair_idx])
    pair_idx = pair_idx[exceeds_match]
    offset = offset[exceeds_match]
    fingerprints = words.run_hashes(
        anchor_starts[0][pair_idx] + offset, min_words
    ).view(np.int64)
    yield build_match_batch(
        occurrence,
        pair_idx,
        offset,
        offset + min_words,
        anchor=pairs["anchor"].to_numpy()[pair_idx],
        fingerprint=fingerprints,
    )


def _remove_word_ranges(texts: pa.Array, repeats: pa.Array, min_words: int) -> pa.Array:
    words = Words(texts)
    word_ranges, offsets = from_list_array(repeats)
    text_indices = counts_to_row_indices(np.diff(offsets))
    starts = words.offsets[text_indices] + word_ranges.field("first").to_numpy()
    ends = words.offsets[text_indices] + np.minimum(
        word_ranges.field("end").to_numpy(), words.counts[text_indices]
    )
    meets_min_length = ends - starts >= min_words
    starts, ends = merge_ranges(starts[meets_min_length], ends[meets_min_length])

    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[words.text_of(starts)]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[ranges(byte_starts, byte_ends - byte_starts)] = (
        False
    )
    span_offsets = np.searchsorted(starts, words.offsets)
    lengths = (
        np.diff(words.text_offsets)
        - 1
        - row_sums(byte_ends - byte_starts, span_offsets)
    )
    return to_struct_array(
        text=pc.if_else(
            texts.is_null(),
            None,
            to_string_array(words.data[keep_mask], counts_to_offsets(lengths)),
        ),
        n_words=words.counts,
        n_removed=row_sums(ends - starts, span_offsets),
        removed_spans=words.spans(starts, ends),
    )
