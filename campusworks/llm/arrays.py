"""NumPy and Arrow helpers for use inside Spark tasks.

A ragged array is a flat array of values with ``offsets``: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process text in slices of about this size, so memory usage does not depend on Spark's batch size.
SLICE_BYTES = 1 << 20


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` in an Arrow UDF to slices of ``text`` and the corresponding rows of ``extra_columns``.

    The UDF is marked nondeterministic only to stop the optimiser from re-evaluating it for each filter.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))
        # Spark reuses the worker for later tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    inputs = F.struct(
        *(
            column.alias(f"input{index}")
            for index, column in enumerate((text, *extra_columns))
        )
    )
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(inputs)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``slice_bytes`` each. Individual texts are never split."""
    return slice_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each exceeding ``budget`` by at most the cost of its last row."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to the row index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open ranges and return them sorted. Adjacent ranges are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_ends = np.maximum.accumulate(ends[order])
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] >= running_max_ends[:-1]
    return starts[is_new_range], running_max_ends[np.roll(is_new_range, -1)]


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort each row's values in ascending order, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    is_first_occurrence[offsets[offsets < len(values)]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's integer or boolean values. Empty rows sum to zero."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Convert an Arrow list array to a ragged array, treating null lists as empty."""
    return pc.list_flatten(list_array), counts_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow string array. As in Spark, UTF-8 is not validated."""
    return to_bytes(data, offsets).cast(pa.binary()).view(pa.string())
