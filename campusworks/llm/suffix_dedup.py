"""Exact substring deduplication across documents using a suffix array (Lee et al., 2022).

All occurrences of a substring are adjacent in the suffix array, so comparing neighbours finds the earliest document
containing it. Two exact reductions precede the sort: text that cannot be duplicated is filtered out, and identical
segments are deduplicated. Each distinct segment is attributed to its earliest document and removed from the others.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusworks.llm.arrays import map_texts, counts_to_offsets, to_list_array
from campusworks.llm.columns import with_lookup_columns, bind_once, row_key
from campusworks.llm.difference_cover import build_suffix_ordering
from campusworks.llm.hot_keys import salted_join
from campusworks.llm.parcels import (
    from_byte_planes,
    choose_group_count,
    pack_records,
    repartition_by_group,
    to_planes,
    unpack_and_concat,
)
from campusworks.llm.sample_sort import (
    MAX_RANGES,
    Block,
    SortedRange,
    SortSizes,
    BlockedText,
    map_blocks,
    planes_of,
    sort_in_ranges,
)
from campusworks.llm.shared_stretches import shared_stretches
from campusworks.operators.joins import union_all
from campusworks.session import setting
from campusworks.sources.formats import create_empty_df
from campusworks.sources.scratch import (
    materialize,
    materialize_all_with_cleanup,
    materialize_with_cleanup,
)

_MAX_ID = (1 << 63) - 1
_RESOLVED_SLOT = -1
# Each sort wave shuffles roughly the corpus size, but a wave smaller than this is not worth the overhead.
_MIN_WAVE_BYTES = 1 << 28
# Blocks are processed one at a time, so larger Arrow batches would only waste memory in both the JVM and Python.
_BATCH_BYTES = "6m"
_REPEATS_SCHEMA = "slot long, holder long, block int, offsets binary"
_RUNS_SCHEMA = "stretch binary, run array<long>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    range_records: int = 1 << 19,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    The original texts are compared as UTF-8 bytes, and matches never cross document boundaries. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (maximal, zero-based, half-open byte ranges) and ``kept_bytes``, which is binary
    because a removal may split a character. Each task sorts about ``range_records`` suffixes at a time, at roughly 300
    bytes each. Ranges grow larger once their count reaches ``MAX_RANGES``. Ids must be integers.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id, including duplicate
    rows, are not deduplicated against each other, nor is a text against itself. A null id is treated as the largest
    possible id. Empty input produces empty output. Existing columns with the output names are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    key = row_key(id_col, text_col)
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(key.alias("key"), content.alias("content")).filter(
        F.length("content") >= min_bytes
    )
    with setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        spans_to_remove = materialize_with_cleanup(
            docs.sparkSession,
            lambda: _merge_spans(_find_repeated_spans(texts, min_bytes, range_records)),
        )

    def build_output_columns(entry: Column) -> dict[str, Column]:
        starts, ends = (
            F.coalesce(bounds, F.array().cast("array<long>"))
            for bounds in (entry.starts, entry.ends)
        )
        spans = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        return {
            "n_bytes": F.length(content).cast("long"),
            "n_removed": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda total, span: total + span.end - span.start,
            ),
            "removed_spans": spans,
            "kept_bytes": bind_once(
                content, lambda text_bytes: _remove_spans(text_bytes, starts, ends)
            ),
        }

    return with_lookup_columns(docs, key, spans_to_remove, build_output_columns)


def _remove_spans(content: Column, starts: Column, ends: Column) -> Column:
    def extract_gap(start: Column, end: Column) -> Column:
        return content.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    gaps = F.zip_with(
        F.array_prepend(ends, 0), F.array_append(starts, F.length(content)), extract_gap
    )
    return F.concat_ws("", gaps).cast("binary")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and return their ``starts`` and ``ends``."""
    sorted_bounds = [
        F.sort_array(F.collect_list(bound)).alias(f"all_{bound}s")
        for bound in ("start", "end")
    ]
    starts = F.col("all_starts")
    ends = F.col("all_ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
    )
    return (
        spans.distinct()
        .groupBy("key")
        .agg(*sorted_bounds)
        .select("key", merged_starts.alias("starts"), merged_ends.alias("ends"))
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, range_records: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each span to remove. Spans may overlap."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    occurrences, distinct_segments, blocks = materialize_all_with_cleanup(
        spark,
        partial(_build_segment_tables, texts, total_bytes, min_bytes, range_records),
    )
    runs = _find_duplicate_runs(
        blocks, min_bytes, range_records, max(total_bytes, _MIN_WAVE_BYTES)
    )
    runs = runs.groupBy("stretch").agg(F.collect_list("run").alias("runs"))
    segments_with_runs = materialize(distinct_segments.join(runs, "stretch", "left"))
    occurrences_with_runs = salted_join(
        occurrences,
        segments_with_runs,
        ["stretch"],
        F.col("copies"),
        F.struct("key", "start"),
        always_merge=True,
    )
    full_segment = F.array(F.array(F.lit(0), "length"))
    run = F.explode(
        F.when(_owner_id() > F.col("first_holder"), full_segment).otherwise(
            F.col("runs")
        )
    )
    start, end = (F.col("start") + F.col("run")[bound] for bound in (0, 1))
    return occurrences_with_runs.withColumn("run", run).select(
        "key", start.alias("start"), end.alias("end")
    )


def _owner_id() -> Column:
    return F.coalesce(F.col("key.id").cast("long"), F.lit(_MAX_ID))


def _build_segment_tables(
    texts: DataFrame, total_bytes: int, min_bytes: int, range_records: int
) -> Iterator[DataFrame]:
    """Yield segment occurrences, distinct segments with their minimum document id, and blocks of their shared content."""

    def pack_blocks(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                pack_records(np.frombuffer(block, np.uint8)[None])
                for block in contents.to_pylist()
            ],
            pa.binary(),
        )

    def materialize_shared_segments(
        df: DataFrame, n_bytes: int, coarse: bool
    ) -> DataFrame:
        find_segments = partial(
            shared_stretches, df, n_bytes, min_bytes, range_records, coarse
        )
        return materialize_with_cleanup(df.sparkSession, find_segments)

    occurrences = materialize_shared_segments(texts, total_bytes, coarse=True)
    digest = F.unhex(F.sha2("content", 256)).alias("stretch")
    yield occurrences.select("key", "start", digest)
    distinct_segments = occurrences.groupBy("content").agg(
        F.min(_owner_id()).alias("first_holder"), F.count("*").alias("copies")
    )
    distinct_segments = materialize(
        distinct_segments.select("*", digest, F.length("content").alias("length"))
    )
    yield distinct_segments.drop("content")

    segment_bytes = distinct_segments.agg(F.sum("length")).first()[0] or 0
    subsegments = materialize_shared_segments(
        distinct_segments.select(
            F.struct("stretch", "first_holder").alias("key"), "content"
        ),
        segment_bytes,
        coarse=False,
    )
    segment_bytes = subsegments.agg(F.sum(F.length("content"))).first()[0] or 0
    n_blocks = min(
        choose_group_count(texts.sparkSession, segment_bytes, 2 * range_records),
        MAX_RANGES,
    )
    assigned_segments = subsegments.withColumn(
        "block", F.pmod(F.xxhash64("key", "start"), n_blocks).cast("int")
    )
    block_segments = F.collect_list(
        F.struct("key.*", "start", F.length("content").alias("length"), "content")
    ).alias("own")
    content = map_texts(
        pack_blocks,
        "binary",
        F.concat_ws("", F.col("own.content").cast("array<string>")).cast("binary"),
    )
    blocks = (
        repartition_by_group(assigned_segments, "block", n_blocks)
        .groupBy("block")
        .agg(block_segments)
    )
    blocks = blocks.select(
        "block", content, "own.stretch", "own.start", "own.length", "own.first_holder"
    )
    yield blocks.toDF("block", "content", "stretches", "starts", "lengths", "holders")


def _find_duplicate_runs(
    blocks: DataFrame, min_bytes: int, range_records: int, wave_bytes: int
) -> DataFrame:
    """Find each byte range (``run``) of a segment (``stretch``) whose windows occur in a segment with a smaller owner id."""
    n_suffixes = (
        blocks.select(F.explode("lengths"))
        .agg(F.sum(F.col("col") - min_bytes + 1))
        .first()[0]
    )
    if n_suffixes is None:
        return create_empty_df(blocks.sparkSession, StructType.fromDDL(_RUNS_SCHEMA))
    sizes = SortSizes(
        blocks.agg(F.max("block")).first()[0] + 1, range_records, wave_bytes
    )
    text = BlockedText(
        blocks,
        sizes,
        n_suffixes,
        partial(planes_of, column="content"),
        partial(_valid_start_mask, min_bytes=min_bytes),
    )

    def sort_suffixes() -> Iterator[DataFrame]:
        ordering = build_suffix_ordering(
            replace(text, table=text.table.drop("stretches", "starts")), min_bytes
        )
        return sort_in_ranges(
            ordering, _find_repeated_suffixes, _REPEATS_SCHEMA, cargo=_owner_ids_at
        )

    repeats = union_all(
        materialize_all_with_cleanup(text.table.sparkSession, sort_suffixes)
    )
    unresolved = repeats.filter(F.col("slot") != _RESOLVED_SLOT)
    # Safe to broadcast: there is at most one unresolved slot per splitter.
    min_owner_ids = F.broadcast(
        unresolved.groupBy("slot").agg(F.min("holder").alias("first"))
    )
    cross_range_duplicates = (
        unresolved.join(min_owner_ids, "slot")
        .filter(F.col("holder") > F.col("first"))
        .select(repeats.columns)
    )
    per_block = repartition_by_group(
        repeats.filter(F.col("slot") == _RESOLVED_SLOT).union(cross_range_duplicates),
        "block",
        text.sizes.blocks,
    )
    per_block = per_block.groupBy("block").agg(
        F.collect_list("offsets").alias("offsets")
    )
    per_block = per_block.join(
        text.table.select("block", "stretches", "starts", "lengths").hint("merge"),
        "block",
    )
    return map_blocks(
        per_block, partial(_offsets_to_runs, min_bytes=min_bytes), _RUNS_SCHEMA
    )


def _valid_start_mask(block: Block, min_bytes: int) -> np.ndarray:
    """Return a mask of the offsets where a window of ``min_bytes`` fits within its segment."""
    counts = np.column_stack(
        [
            block["lengths"] - min_bytes + 1,
            np.full(len(block["lengths"]), min_bytes - 1),
        ]
    )
    return np.repeat(np.tile([True, False], len(counts)), counts.ravel())


def _owner_ids_at(block: Block, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(block["holders"], block["lengths"])[offsets]


def _find_repeated_suffixes(own: SortedRange) -> pa.RecordBatch:
    """Find the suffixes whose equal-prefix group contains a smaller owner id.

    A splitter's group can span tasks, so its locally earliest suffixes are emitted with its slot to be resolved later.
    """
    suffix_array = np.argsort(own.slot << 32 | own.rank)
    columns = (own.slot, own.rank, own.block, own.offset, own.cargo)
    slot, rank, block, offset, owner_id = (column[suffix_array] for column in columns)
    is_group_start = (np.diff(slot, prepend=-1) != 0) | (np.diff(rank, prepend=-1) != 0)
    is_duplicate = (
        owner_id
        > np.minimum.reduceat(owner_id, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )

    output_idx = np.flatnonzero(is_duplicate | (slot % 2 == 1))
    slot = np.where(is_duplicate, _RESOLVED_SLOT, slot)
    output_keys = slot[output_idx] << 16 | block[output_idx]
    order = np.argsort(output_keys << 29 | offset[output_idx])
    output_idx = output_idx[order]
    starts = np.flatnonzero(
        np.diff(output_keys[order], prepend=output_keys[order[:1]] - 1)
    )
    first_idx = output_idx[starts]
    planes = to_planes(offset[output_idx], 4)
    offsets = pa.array(
        [
            pack_records(row_planes)
            for row_planes in np.split(planes, starts, axis=1)[1:]
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "slot": slot[first_idx],
            "holder": owner_id[first_idx],
            "block": block[first_idx].astype(np.int32),
            "offsets": offsets,
        }
    )


def _offsets_to_runs(block: Block, min_bytes: int) -> pa.RecordBatch:
    offsets = np.sort(
        from_byte_planes(unpack_and_concat(block["offsets"])).view(np.int64)
    )
    segment_offsets = counts_to_offsets(block["lengths"])
    is_run_start = np.diff(offsets, prepend=-min_bytes) >= min_bytes
    starts = offsets[is_run_start]
    ends = offsets[np.roll(is_run_start, -1)] + min_bytes
    segment_idx = np.searchsorted(segment_offsets, starts, "right") - 1
    bounds = (
        np.column_stack([starts, ends])
        + (block["starts"] - segment_offsets[:-1])[segment_idx, None]
    )
    runs = to_list_array(bounds.ravel(), 2 * np.arange(len(bounds) + 1))
    return pa.record_batch(
        {
            "stretch": pa.array(block["stretches"], pa.binary()).take(segment_idx),
            "run": runs,
        }
    )
