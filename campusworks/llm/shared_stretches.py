"""Filter out text that is provably unique to one document, so that only the remainder needs suffix sorting.

Every window of ``min_bytes`` has an *anchor* (minimizer): the minimum hash of its shorter, fixed-length n-grams.
Equal windows have equal anchors, so a window whose anchor occurs in no other text is unique to its text. Only
false positives are possible: an anchor collision leaves more text to sort, but never hides a duplicate.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.llm.arrays import (
    mix64,
    counts_to_offsets,
    slice_by_bytes,
    to_list_array,
    to_struct_array,
)
from campusworks.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_by_group,
    shuffle_and_apply,
    dense_ranks,
    from_byte_planes,
    choose_group_count,
    to_planes,
)
from campusworks.sources.scratch import materialize

_BYTES_PER_PARCEL_RUN = 4 << 20
_BYTES_PER_PASS = 1 << 15
# Content-defined chunking: one in this many anchors is a boundary, so near-duplicates share most of their segments.
_ANCHORS_PER_SEGMENT = 32
_MOST_REPEATS_SENT, _RAGGED_RUNS = 16, 2
_SPANS_SCHEMA = "row long, spans array<struct<first: int, count: int>>"
_RADIX = np.uint64(0x9E3779B97F4A7C15)


def shared_stretches(
    texts: DataFrame, total_bytes: int, min_bytes: int, group_records: int, coarse: bool
) -> DataFrame:
    """Return bounded-length segments that together cover every window of ``min_bytes`` shared by two texts.

    ``texts`` has a ``key`` and non-null binary ``content``. The result has the ``key``, the segment's ``start``
    offset in that text, and its ``content``.

    A ``coarse`` pass is intended for a full corpus. It uses shorter n-grams, which produce fewer anchors, and splits
    segments at content-defined boundaries so that many of them are identical.
    """
    texts_with_ids = texts.withColumn("row", F.xxhash64("key"))
    piece_bytes = math.ceil(min_bytes * (0.6 if coarse else 0.85))
    expected_runs = 2 * total_bytes // (min_bytes - piece_bytes + 2)
    groups = choose_group_count(texts.sparkSession, expected_runs, group_records)
    route_runs = partial(
        _route_runs_by_anchor,
        min_bytes=min_bytes,
        piece_bytes=piece_bytes,
        groups=groups,
    )
    # A run's target group depends on neighbouring texts, so input order must be deterministic across task retries.
    by_anchor = (
        texts_with_ids.select("row", "content")
        .sortWithinPartitions("row")
        .mapInArrow(route_runs, PACKED_RECORDS_SCHEMA)
    )
    by_text = shuffle_and_apply(
        by_anchor,
        groups,
        partial(_filter_shared_runs, groups=groups),
        PACKED_RECORDS_SCHEMA,
    )
    spans = materialize(
        shuffle_and_apply(
            by_text, groups, partial(_merge_runs_into_spans, cut=coarse), _SPANS_SCHEMA
        )
    )

    def extract_segment(span: Column) -> Column:
        content = F.col("content").substr(
            span["first"] + 1, span["count"] + min_bytes - 1
        )
        return F.struct(
            span["first"].cast("long").alias("start"), content.alias("content")
        )

    return texts_with_ids.join(spans.hint("merge"), "row").select(
        "key", F.inline(F.transform("spans", extract_segment))
    )


def _compute_anchors(data: np.ndarray, min_bytes: int, width: int) -> np.ndarray:
    """Compute the anchor of each window in ``data``, which must contain at least one full window."""
    words = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    words = mix64(words << np.uint64(8 * max(8 - width, 0)))
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for shift in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes += words[shift : shift + len(hashes)]
        hashes *= _RADIX
    n_covered = 1
    while step := min(n_covered, min_bytes - width + 1 - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_anchor_runs(
    contents: pa.Array, min_bytes: int, piece_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start offset and window count of each run of consecutive same-anchor windows."""
    data = np.frombuffer(b"".join(contents.to_pylist()), np.uint8)
    offsets = counts_to_offsets(pc.binary_length(contents))
    is_text_start, run_starts, anchors = np.zeros(len(data) + 1, bool), [], []
    is_text_start[offsets] = True
    for start in range(0, len(data) - min_bytes + 1, _BYTES_PER_PASS):
        chunk_anchors = _compute_anchors(
            data[start : start + _BYTES_PER_PASS + min_bytes - 1],
            min_bytes,
            piece_bytes,
        )
        local_starts = np.flatnonzero(
            np.append(True, chunk_anchors[1:] != chunk_anchors[:-1])
            | is_text_start[start : start + len(chunk_anchors)]
        )
        run_starts.append(start + local_starts)
        anchors.append(chunk_anchors[local_starts])
    run_starts, anchors = np.concatenate(run_starts), np.concatenate(anchors)
    text_idx = np.searchsorted(offsets, run_starts, "right") - 1
    run_lengths = (
        np.minimum(
            np.append(run_starts[1:], len(data)), offsets[text_idx + 1] - min_bytes + 1
        )
        - run_starts
    )
    return tuple(
        column[run_lengths > 0]
        for column in (anchors, text_idx, run_starts - offsets[text_idx], run_lengths)
    )


def _find_shared_anchors(
    anchors: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each run's anchor occurs in another row, that anchor's run count, and one run index per anchor."""
    _, anchor_idx, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    representatives = np.empty(len(counts), np.int64)
    is_shared = np.zeros(len(counts), bool)
    representatives[anchor_idx] = np.arange(len(anchor_idx))
    is_shared[anchor_idx[row_ids != row_ids[representatives][anchor_idx]]] = True
    return is_shared[anchor_idx], counts[anchor_idx], representatives


def _route_runs_by_anchor(
    batches: Iterator[pa.RecordBatch], min_bytes: int, piece_bytes: int, groups: int
) -> Iterator[pa.RecordBatch]:
    """Partition runs by anchor. Known-shared or frequent anchors need only one representative; the rest are spread out."""
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["content"], _BYTES_PER_PARCEL_RUN)
    ):
        anchors, text_idx, run_starts, run_lengths = _find_anchor_runs(
            texts["content"], min_bytes, piece_bytes
        )
        anchors = mix64(anchors)
        row_ids = texts["row"].to_numpy().view(np.uint64)[text_idx]
        is_shared, anchor_counts, representatives = _find_shared_anchors(
            anchors, row_ids
        )
        always_keep = is_shared | (anchor_counts > _MOST_REPEATS_SENT)
        partition_keys = np.where(
            always_keep, mix64(np.arange(len(row_ids)) >> 8) + anchors.sum(), anchors
        )
        partition_keys[representatives] = anchors[representatives]
        fields = [
            (anchors >> np.uint64(24), 5),
            (always_keep, 1),
            (row_ids, 8),
            (run_starts, 4),
            (run_lengths, 2),
        ]
        yield pack_by_group(
            np.vstack([to_planes(*field) for field in fields]),
            partition_keys % np.uint64(groups),
        )
    pa.default_memory_pool().release_unused()


def _sorted_distinct_records(records: np.ndarray) -> np.ndarray:
    ranks = dense_ranks(records)
    representatives = np.empty(ranks.max(initial=-1) + 1, np.int64)
    representatives[ranks] = np.arange(len(ranks))
    return records.take(representatives, axis=1)


def _filter_shared_runs(_: int, planes: np.ndarray, groups: int) -> pa.RecordBatch:
    anchors = from_byte_planes(planes[:5])
    shared_idx = np.flatnonzero(
        _find_shared_anchors(anchors, from_byte_planes(planes[6:14]))[0]
        | (planes[5] > 0)
    )
    is_segment_start = to_planes(anchors[shared_idx] % _ANCHORS_PER_SEGMENT == 0, 1)
    runs = _sorted_distinct_records(
        np.vstack([planes[6:].take(shared_idx, axis=1), is_segment_start])
    )
    return pack_by_group(runs, from_byte_planes(runs[:8]) % np.uint64(groups))


def _merge_runs_into_spans(_: int, planes: np.ndarray, cut: bool) -> pa.RecordBatch:
    fields = np.split(_sorted_distinct_records(planes), np.cumsum([8, 4, 2]))
    row_ids, run_starts, run_lengths, is_segment_start = (
        from_byte_planes(field).view(np.int64) for field in fields
    )
    run_ends = run_starts + run_lengths
    chunk_ids = run_starts // _BYTES_PER_PASS
    is_boundary = (
        (row_ids[1:] != row_ids[:-1])
        | (run_starts[1:] > run_ends[:-1])
        | (chunk_ids[1:] != chunk_ids[:-1])
    )
    # The outermost runs of a shared region extend into non-matching text, so split them into separate segments.
    boundaries = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    is_long = np.diff(boundaries) >= 6 * _RAGGED_RUNS
    inner_boundaries = [
        boundaries[:-1][is_long] + _RAGGED_RUNS,
        boundaries[1:][is_long] - _RAGGED_RUNS,
    ]
    is_segment_start[np.concatenate([boundaries[:-1], *inner_boundaries])] = 1
    first_run_idx = np.flatnonzero(is_segment_start) if cut else boundaries[:-1]
    span_starts = run_starts[first_run_idx].astype(np.int32)
    span_ends = np.maximum.reduceat(run_ends, first_run_idx).astype(np.int32)
    text_offsets = np.flatnonzero(
        np.concatenate([[True], np.diff(row_ids[first_run_idx]) != 0, [True]])
    )
    spans = to_list_array(
        to_struct_array(first=span_starts, count=span_ends - span_starts), text_offsets
    )
    return pa.record_batch(
        {"row": row_ids[first_run_idx[text_offsets[:-1]]], "spans": spans}
    )
