"""Sample sort over a distributed text, with one record per position.

Splitters range-partition the records, and each range is sorted by one task. Records equal to a splitter need no
sorting and can go to any task, so hot keys are spread evenly. The records are many times larger than the text,
so the ranges are processed in a few waves, each of which frees its shuffle files.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from campusworks.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_by_group,
    shuffle_and_apply,
    dense_ranks,
    from_byte_planes,
    choose_group_count,
    argsort_by_group,
    choose_task_count,
    to_planes,
    unpack,
    unpack_and_concat,
)

# One row of a ``BlockedText`` table, with list columns converted to NumPy arrays.
Block = dict[str, Any]

# These bound the size of the sample sorted on the driver and the number of splitters it broadcasts.
MAX_RANGES, _SAMPLES_PER_RANGE = 1 << 16, 32
# Byte widths of a record's header fields: slot, block and offset.
_LABEL_BYTES = (3, 2, 4)


@dataclass(frozen=True)
class SortSizes:
    """Sort sizing: the block count (at most ``MAX_RANGES``), target records per range and target bytes per wave."""

    blocks: int
    range_records: int
    wave_bytes: int


@dataclass(frozen=True)
class BlockedText:
    """A ``table`` of independent strings, each identified by a ``block`` number, with about ``count`` positions to sort.

    Given a row, ``symbols`` returns its string as ``width`` byte planes, and ``wanted`` a mask of the positions to sort.
    """

    table: DataFrame
    sizes: SortSizes
    count: int
    symbols: Callable[[Block], np.ndarray]
    wanted: Callable[[Block], np.ndarray]
    width: int = 1


@dataclass(frozen=True)
class PrefixEncoder:
    """Encodes prefixes of ``depth`` symbols, each ``width`` bytes, as sortable records. By default, the raw symbols."""

    depth: int
    width: int

    def records(
        self, block: Block, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the records for the given offsets in a block."""
        return np.vstack(
            [symbols.take(offsets + shift, axis=1) for shift in range(self.depth)]
        )

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Return order-preserving integer ranks, each less than the number of records."""
        return dense_ranks(records)

    def leads(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each prefix's lead key: its first eight bytes as an integer. Unequal lead keys determine the order."""
        data = np.zeros((symbols.shape[1] + 8, self.width), np.uint8)
        for byte_idx, plane in enumerate(symbols[:8]):
            data[:-8, byte_idx] = plane
        keys = np.ndarray(symbols.shape[1], ">u8", data, strides=(self.width,))
        return keys[offsets] >> np.uint64(8 * max(8 - self.depth * self.width, 0))


@dataclass(frozen=True)
class SuffixOrdering:
    """The selected positions of a text, to be sorted by prefix. Each prefix must lie entirely within its block."""

    text: BlockedText
    prefixes: PrefixEncoder


@dataclass(frozen=True)
class SortedRange:
    """The records of one task, each with its source ``block`` and ``offset`` and its payload (``cargo``).

    (``slot``, ``rank``) gives the global sort order, and is equal if and only if the prefixes are equal. Odd slots
    correspond to splitters: all records in such a slot are equal, and may be spread across several tasks.
    """

    slot: np.ndarray
    rank: np.ndarray
    block: np.ndarray
    offset: np.ndarray
    cargo: np.ndarray


def sort_in_ranges(
    ordering: SuffixOrdering,
    process_range: Callable[[SortedRange], pa.RecordBatch],
    result_schema: str,
    cargo: Callable[[Block, np.ndarray], np.ndarray] | None = None,
) -> Iterator[DataFrame]:
    """Apply ``process_range`` to each sorted range, yielding one DataFrame per wave.

    ``cargo`` optionally supplies an integer payload for each position.
    """
    text = ordering.text
    encoder = ordering.prefixes
    spark = ordering.text.table.sparkSession
    get_symbols = text.symbols
    get_position_mask = text.wanted
    n_ranges = min(
        choose_group_count(spark, text.count, text.sizes.range_records), MAX_RANGES
    )
    sampled_splitters = _sample_splitters(ordering, n_ranges)
    broadcast_splitters = spark.sparkContext.broadcast(sampled_splitters)

    def partition_block(block: Block, start: int, end: int) -> pa.RecordBatch:
        symbols = get_symbols(block)
        offsets = np.flatnonzero(get_position_mask(block))
        splitters = broadcast_splitters.value
        lead_keys = encoder.leads(symbols, offsets)
        splitter_keys = from_byte_planes(splitters[:8])
        lower_bound = splitter_keys[:start].max(initial=0)
        upper_bound = splitter_keys[end - 1 :].min(initial=2**64 - 1)
        candidate_idx = np.flatnonzero(
            (lead_keys >= lower_bound) & (lead_keys <= upper_bound)
        )
        offsets = offsets[candidate_idx]
        lead_keys = lead_keys[candidate_idx]
        range_idx = np.searchsorted(splitter_keys, lead_keys)
        slots = 2 * range_idx
        tied_idx = np.flatnonzero(
            np.append(splitter_keys, np.uint64(0))[range_idx] == lead_keys
        )
        slots[tied_idx] = _assign_slots(
            encoder, splitters[8:], encoder.records(block, symbols, offsets[tied_idx])
        )

        in_wave_idx = np.flatnonzero((slots >= 2 * start) & (slots < 2 * end))
        groups = (slots[in_wave_idx] >> 1) - start
        on_splitter_idx = np.flatnonzero(slots[in_wave_idx] & 1)
        groups[on_splitter_idx] = (groups[on_splitter_idx] + block["block"]) % (
            end - start
        )
        order = argsort_by_group(groups)
        slots = slots[in_wave_idx[order]]
        offsets = offsets[in_wave_idx[order]]
        header_planes = map(
            to_planes,
            (slots, np.full(len(slots), block["block"]), offsets),
            _LABEL_BYTES,
        )
        payload_planes = [to_planes(cargo(block, offsets), 8)] if cargo else []
        return pack_by_group(
            np.vstack(
                [
                    *header_planes,
                    *payload_planes,
                    encoder.records(block, symbols, offsets),
                ]
            ),
            groups[order],
        )

    def rank_and_process(_: int, planes: np.ndarray) -> pa.RecordBatch:
        *fields, records = np.split(
            planes, np.cumsum([*_LABEL_BYTES, 8 if cargo else 0])
        )
        slot, *metadata = (from_byte_planes(field).view(np.int64) for field in fields)
        return process_range(
            SortedRange(slot, np.where(slot & 1, 0, encoder.ranks(records)), *metadata)
        )

    n_waves = min(
        max(math.ceil(text.count * len(sampled_splitters) / text.sizes.wave_bytes), 1),
        n_ranges,
    )
    for start, end in pairwise(
        n_ranges * wave // n_waves for wave in range(n_waves + 1)
    ):
        packed_records = map_blocks(
            _coalesce_blocks(text),
            partial(partition_block, start=start, end=end),
            PACKED_RECORDS_SCHEMA,
        )
        yield shuffle_and_apply(
            packed_records, end - start, rank_and_process, result_schema
        )


def map_blocks(
    df: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows as a DataFrame."""

    def convert_scalar(scalar: pa.Scalar) -> Any:
        return (
            scalar.values.to_numpy(zero_copy_only=False)
            if pa.types.is_list(scalar.type)
            else scalar.as_py()
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield func(
                    {
                        name: convert_scalar(batch[name][row])
                        for name in batch.column_names
                    }
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def planes_of(block: Block, column: str) -> np.ndarray:
    """Return a packed column as byte planes, unpacking it on first access and caching the result in the block."""
    if isinstance(block[column], bytes):
        block[column] = unpack(block[column])
    return block[column]


def _coalesce_blocks(text: BlockedText) -> DataFrame:
    return text.table.coalesce(
        choose_task_count(text.table.sparkSession, text.sizes.blocks)
    )


def _sample_splitters(ordering: SuffixOrdering, n_ranges: int) -> np.ndarray:
    """Sample splitters, each prefixed with its lead key, that divide the records into ``n_ranges`` similar-sized ranges."""
    text = ordering.text
    encoder = ordering.prefixes
    get_symbols = ordering.text.symbols
    get_position_mask = ordering.text.wanted
    sample_rate = _SAMPLES_PER_RANGE * n_ranges / max(text.count, 1)

    def sample_block(block: Block) -> pa.RecordBatch:
        symbols = get_symbols(block)
        offsets = np.flatnonzero(get_position_mask(block))
        sampled_offsets = np.random.default_rng(block["block"]).choice(
            offsets, math.ceil(sample_rate * len(offsets))
        )
        records = np.vstack(
            [
                to_planes(encoder.leads(symbols, sampled_offsets), 8),
                encoder.records(block, symbols, sampled_offsets),
            ]
        )
        return pack_by_group(records, np.zeros(len(sampled_offsets), int))

    sample = unpack_and_concat(
        map_blocks(_coalesce_blocks(text), sample_block, PACKED_RECORDS_SCHEMA)
        .toArrow()["parcel"]
        .to_pylist()
    )
    return sample[
        :,
        np.argsort(encoder.ranks(sample[8:]))[
            np.arange(1, n_ranges) * sample.shape[1] // n_ranges
        ],
    ]


def _assign_slots(
    encoder: PrefixEncoder, splitters: np.ndarray, records: np.ndarray
) -> np.ndarray:
    """Return each record's slot: twice the number of smaller splitters, plus one if it equals a splitter."""
    splitter_ranks, record_ranks = np.split(
        encoder.ranks(np.hstack([splitters, records])), [splitters.shape[1]]
    )
    return 2 * np.searchsorted(splitter_ranks, record_ranks) + np.isin(
        record_ranks, splitter_ranks
    )
