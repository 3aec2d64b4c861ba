"""Distributed suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. The triples at positions 1 and 2 modulo 3, the *sample*, are sorted globally. Their ranks are their
   *lexicographic names*.
2. The names form a reduced text of two thirds the length, whose suffixes are sorted recursively.
3. Any two suffixes both reach sample positions after a shift of at most two, so they can be compared using a few
   symbols and one rank. This merges the remaining suffixes with the sample.

Suffixes are ordered by their first ``depth`` symbols only, and the depth is divided by three at each level. The
recursion therefore ends after a few levels regardless of repeat length, and equal prefixes get equal ranks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_by_group,
    shuffle_and_apply,
    dense_ranks,
    from_byte_planes,
    pack_records,
    repartition_by_group,
    to_planes,
    unpack,
)
from campusworks.llm.sample_sort import (
    Block,
    SuffixOrdering,
    PrefixEncoder,
    SortedRange,
    BlockedText,
    planes_of,
    sort_in_ranges,
)
from campusworks.operators.joins import union_all
from campusworks.sources.scratch import (
    materialize_all_with_cleanup,
    materialize_with_cleanup,
)

# A lexicographic name packs the splitter slot into the high bits and the rank within that slot into the low bits.
_NAME_BYTES, _RANK_BITS = 6, 31
# Prefixes up to this length are sorted directly, without recursion.
_MAX_DIRECT_SORT_DEPTH = 4


def build_suffix_ordering(text: BlockedText, depth: int) -> SuffixOrdering:
    """Rank the sample and return the ordering that the final sort uses to compare suffixes on ``depth`` symbols.

    Every block must have at least one ``wanted`` position, and ``depth`` symbols starting at each such position.
    """
    if depth <= _MAX_DIRECT_SORT_DEPTH:
        return SuffixOrdering(text, PrefixEncoder(depth, text.width))
    encoder = _DifferenceCoverPrefixes(depth, text.width)
    ranked = _with_lexicographic_names(
        text,
        "sample_ranks",
        lambda: build_suffix_ordering(
            _build_reduced_text(text, encoder.triples), encoder.triples
        ),
    )
    return SuffixOrdering(replace(text, table=ranked), encoder)


def _select_sample_positions(values: np.ndarray) -> np.ndarray:
    return np.hstack([values[..., 1::3], values[..., 2::3]])


def _dilate_flags(flags: np.ndarray, length: int) -> np.ndarray:
    """Extend each set flag forward to cover ``length`` positions, including its own."""
    flags, covered = flags.copy(), 1
    while step := min(covered, length - covered):
        flags[step:], covered = flags[step:] | flags[:-step], covered + step
    return flags


def _build_reduced_text(text: BlockedText, depth: int) -> BlockedText:
    """Build the reduced text: per block, the names of the triples at 1, 4, 7, ... followed by those at 2, 5, 8, ...

    Triples that fit in ``_NAME_BYTES`` are used directly as their lexicographic names.
    """
    get_symbols = text.symbols
    get_parent_mask = text.wanted
    column = f"triple_names_{depth}"

    def get_triples(block: Block) -> np.ndarray:
        symbols = get_symbols(block)
        return _select_sample_positions(
            np.vstack([symbols[:, :-2], symbols[:, 1:-1], symbols[:, 2:]])
        )

    def get_sample_mask(block: Block) -> np.ndarray:
        return _select_sample_positions(_dilate_flags(get_parent_mask(block), 3)[:-2])

    sample = replace(
        text,
        count=2 * text.count // 3,
        symbols=get_triples,
        wanted=get_sample_mask,
        width=3 * text.width,
    )
    if sample.width <= _NAME_BYTES:
        return sample
    required_triples = replace(
        sample, wanted=lambda block: _dilate_flags(get_sample_mask(block), depth)
    )
    with_names = _with_lexicographic_names(
        text,
        column,
        lambda: SuffixOrdering(required_triples, PrefixEncoder(1, sample.width)),
    )
    return replace(
        sample,
        table=with_names,
        symbols=lambda block: planes_of(block, column),
        width=_NAME_BYTES,
    )


def _with_lexicographic_names(
    text: BlockedText, column: str, build_ordering: Callable[[], SuffixOrdering]
) -> DataFrame:
    """Materialize the text's table with a ``column`` holding an order-preserving name for each sorted position.

    The ordering's intermediate data is cleaned up as soon as the names are joined back to their blocks.
    """
    spark = text.table.sparkSession
    schema = text.table.withColumn(column, F.lit(b"")).schema

    def iter_wave_names() -> Iterator[DataFrame]:
        for packed_records in sort_in_ranges(
            build_ordering(), _route_names_to_blocks, PACKED_RECORDS_SCHEMA
        ):
            yield shuffle_and_apply(
                packed_records,
                text.sizes.blocks,
                _encode_names_in_text_order,
                PACKED_RECORDS_SCHEMA,
            ).toDF("block", "names")

    def append_names(block_rows: pa.Table) -> pa.Table:
        names = pack_records(
            _merge_wave_names(block_rows["names"].drop_null().to_pylist())
        )
        return (
            block_rows.filter(block_rows["names"].is_null())
            .drop_columns("names")
            .append_column(column, [[names]])
        )

    def join_names_to_blocks() -> DataFrame:
        partitioned = repartition_by_group(
            union_all(
                [text.table, *materialize_all_with_cleanup(spark, iter_wave_names)]
            ),
            "block",
            text.sizes.blocks,
        )
        return partitioned.groupBy("block").applyInArrow(append_names, schema)

    return materialize_with_cleanup(spark, join_names_to_blocks)


def _route_names_to_blocks(own: SortedRange) -> pa.RecordBatch:
    names = to_planes(own.slot << _RANK_BITS | own.rank, _NAME_BYTES)
    return pack_by_group(np.vstack([to_planes(own.offset, 4), names]), own.block)


def _encode_names_in_text_order(block: int, planes: np.ndarray) -> pa.RecordBatch:
    """Pack one wave's names for a block in text order, each prefixed with its delta-encoded offset."""
    sorted_keys = np.sort(
        from_byte_planes(planes[:4]).view(np.int64) << 32 | np.arange(planes.shape[1])
    )
    deltas = np.diff(sorted_keys >> 32, prepend=0)
    names = planes[4:].take(sorted_keys & 0xFFFFFFFF, axis=1)
    return pack_by_group(
        np.vstack([to_planes(deltas, 4), names]), np.full(len(deltas), block)
    )


def _merge_wave_names(waves: list[bytes]) -> np.ndarray:
    decoded = [
        (np.cumsum(from_byte_planes(planes[:4]).view(np.int64)), planes[4:])
        for planes in map(unpack, waves)
    ]
    names = np.zeros(max(offsets[-1] for offsets, _ in decoded) + 1, np.uint64)
    for offsets, name_planes in decoded:
        names[offsets] = from_byte_planes(name_planes)
    return to_planes(names, _NAME_BYTES)


@dataclass(frozen=True)
class _DifferenceCoverPrefixes(PrefixEncoder):
    """Encodes suffixes as small fixed-width records, so that any two can be compared on exactly ``depth`` symbols.

    A record holds the position modulo 3, the first two symbols, the ranks of the next sample suffixes at 1 and 2
    modulo 3, and the last few symbols. Each rank represents all the ``triples`` between the head and the tail.
    """

    @property
    def triples(self) -> int:
        return (self.depth - 2) // 3

    def records(
        self, block: Block, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        ranks = planes_of(block, "sample_ranks")
        mod1_count = (symbols.shape[1] - 1) // 3
        triple_indices = offsets // 3
        fields = [
            (offsets - 3 * triple_indices).astype(np.uint8),
            *(symbols.take(offsets + shift, axis=1) for shift in range(2)),
            ranks.take((offsets + 1) // 3, axis=1),
            ranks.take(mod1_count + triple_indices, axis=1),
            *(
                symbols.take(offsets + shift, axis=1)
                for shift in range(3 * self.triples, self.depth)
            ),
        ]
        return np.vstack(fields)

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Merge the three residue classes, ranking each suffix by the number of smaller suffixes.

        After a shift by 0, 1 or 2, two of the classes fall on sample positions and are sorted together. Suffixes
        shifted to 1 modulo 3 count smaller suffixes in both classes, while those shifted to 2 modulo 3 count only
        the other class, so every pair is counted once.
        """
        residues, head, mod1_ranks, mod2_ranks, tail = np.split(
            records, np.cumsum([1, 2 * self.width, _NAME_BYTES, _NAME_BYTES])
        )
        suffix_ranks = np.zeros(records.shape[1], np.int64)
        for shift in range(3):
            mod1_indices, mod2_indices = (
                np.flatnonzero(residues[0] == (residue - shift) % 3)
                for residue in (1, 2)
            )
            leading, trailing = head[: shift * self.width], tail[shift * self.width :]
            keys = [
                np.vstack([leading, rank, trailing]).take(indices, axis=1)
                for rank, indices in (
                    (mod1_ranks, mod1_indices),
                    (mod2_ranks, mod2_indices),
                )
            ]
            merged_ranks = dense_ranks(np.hstack(keys))
            merged_mod1, merged_mod2 = np.split(merged_ranks, [len(mod1_indices)])
            suffix_ranks[mod1_indices] += _cumulative_counts(
                merged_ranks, len(merged_ranks)
            )[merged_mod1]
            suffix_ranks[mod2_indices] += _cumulative_counts(
                merged_mod1, len(merged_ranks)
            )[merged_mod2]
        return suffix_ranks


def _cumulative_counts(values: np.ndarray, n_bins: int) -> np.ndarray:
    counts = np.bincount(values, minlength=n_bins)
    return np.cumsum(counts) - counts
