"""Shuffle billions of small records by packing them into far fewer compressed blocks.

One Spark row per corpus byte would cost far more than the computation itself. Records are therefore stored as
*byte planes*: a byte matrix with one column per record, most significant byte first. Stacking planes concatenates
fields, slicing extracts them, and the columns sort in record order. All records sent from one task to
one group are shuffled as a single row, packed into its ``parcel`` column.
"""

import math
import struct
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED_RECORDS_SCHEMA = "group int, parcel binary"
_PACKED_RECORDS_ARROW_SCHEMA = pa.schema({"group": pa.int32(), "parcel": pa.binary()})
_SHAPE_FORMAT = "<II"
_GROUPS_PER_TASK = 16


def to_planes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the low ``width`` bytes of non-negative integers as byte planes."""
    return np.ascontiguousarray(
        values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T
    )


def from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Decode up to eight byte planes into unsigned integers."""
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes[::-1]):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


def _varying_planes_mask(records: np.ndarray) -> np.ndarray:
    return records.min(axis=1, initial=255) < records.max(axis=1, initial=0)


def dense_ranks(records: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each record.

    The first pass sorts 64-bit keys that pack the leading bytes with the record index, which is much faster than
    an argsort. Each later pass adds more bytes, and its keys are already nearly sorted.
    """
    n_records = records.shape[1]
    remaining = records[_varying_planes_mask(records)]
    index_bits = n_records.bit_length()
    key_planes, remaining = np.split(remaining, [(63 - index_bits) // 8])
    keys = np.sort(
        from_byte_planes(key_planes).view(np.int64) << index_bits | np.arange(n_records)
    )
    order = keys & (1 << index_bits) - 1
    keys = keys >> index_bits
    ranks = np.zeros(n_records, np.int64)
    while True:
        np.cumsum(keys[1:] != keys[:-1], out=ranks[1:])
        if not len(remaining):
            break
        key_planes, remaining = np.split(remaining, [(63 - index_bits) // 8])
        keys = ranks << 8 * len(key_planes) | from_byte_planes(key_planes).view(
            np.int64
        ).take(order)
        permutation = np.argsort(keys, stable=True)
        order = order.take(permutation)
        keys = keys.take(permutation)
    keys[order] = ranks
    return keys


def pack_records(records: np.ndarray) -> bytes:
    """Serialize byte planes into one compressed block. Near-constant planes take very little space."""
    return struct.pack(_SHAPE_FORMAT, *records.shape) + pa.compress(
        np.ascontiguousarray(records), "zstd", asbytes=True
    )


def unpack(parcel: bytes) -> np.ndarray:
    """Decompress a block written by ``pack_records`` into byte planes."""
    shape = struct.unpack_from(_SHAPE_FORMAT, parcel)
    compressed = memoryview(parcel)[struct.calcsize(_SHAPE_FORMAT) :]
    return np.frombuffer(
        pa.decompress(compressed, math.prod(shape), "zstd", asbytes=True), np.uint8
    ).reshape(shape)


def argsort_by_group(groups: np.ndarray) -> np.ndarray:
    """Return the indices that sort records by group. Downcasting to the narrowest dtype allows a radix sort."""
    return np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), stable=True
    )


def pack_by_group(records: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_RECORDS_SCHEMA`` row per group."""
    if (groups[1:] < groups[:-1]).any():
        order = argsort_by_group(groups)
        records, groups = records.take(order, axis=1), groups[order]
    groups = groups.astype(np.int32)
    starts = np.flatnonzero(np.diff(groups, prepend=np.int32(-1)))
    blocks = [
        pack_records(records[:, start:end])
        for start, end in pairwise([*starts.tolist(), len(groups)])
    ]
    return pa.record_batch([groups[starts], blocks], _PACKED_RECORDS_ARROW_SCHEMA)


def choose_group_count(
    spark: SparkSession, n_records: int, records_per_group: int
) -> int:
    """Return a multiple of the core count that limits each group to about ``records_per_group`` records."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_records / records_per_group / n_cores), 1)


def choose_task_count(spark: SparkSession, groups: int) -> int:
    """Return the task count. Groups finish quickly, so each task takes many to amortize its startup cost."""
    return min(choose_group_count(spark, groups, _GROUPS_PER_TASK), groups)


def repartition_by_group(df: DataFrame, group_col: str, groups: int) -> DataFrame:
    """Distribute groups with consecutive ids evenly across partitions."""
    return df.repartitionById(choose_task_count(df.sparkSession, groups), group_col)


def shuffle_and_apply(
    packed_df: DataFrame,
    groups: int,
    func: Callable[[int, np.ndarray], pa.RecordBatch],
    result_schema: str,
) -> DataFrame:
    """Shuffle packed records and call ``func`` with each group's id and all its records, in no guaranteed order."""

    def unpack_and_apply(table: pa.Table) -> pa.Table:
        return pa.table(
            func(
                table["group"][0].as_py(),
                unpack_and_concat(table["parcel"].to_pylist()),
            )
        )

    return (
        repartition_by_group(packed_df, "group", groups)
        .groupBy("group")
        .applyInArrow(unpack_and_apply, result_schema)
    )


def unpack_and_concat(blocks: Iterable[bytes]) -> np.ndarray:
    """Unpack several blocks and concatenate their records column-wise."""
    return np.hstack([unpack(block) for block in blocks])
