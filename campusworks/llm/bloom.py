"""A Bloom filter built from Spark SQL functions, used to filter out non-matching rows before a shuffle join.

The filter is a materialized table of bitmaps. A key's hash selects one bitmap and three bits in it, so a membership
test takes one broadcast join. The table grows with the number of keys up to 64 MiB. Beyond that the false positive
rate rises, which affects performance but not correctness, since the downstream join is exact.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.llm.columns import unused_column_name
from campusworks.sources.scratch import materialize

# Spark's bitmaps hold 2 ** 15 bits.
_POSITION_BITS = 15
_BITMAP_BITS = 1 << _POSITION_BITS
_NUM_HASHES = 3
# With three hashes, this gives a false positive rate of about 0.5%.
_BITS_PER_KEY = 16
MAX_BITMAPS = 16_384


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    bitmaps: DataFrame
    n_bitmaps: int

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, max_bitmaps: int = MAX_BITMAPS
    ) -> "BloomFilter":
        """Build a filter on ``key_hash`` from a materialized DataFrame, using at most ``max_bitmaps`` 4 KiB bitmaps."""
        n_bitmaps = min(df.count() * _BITS_PER_KEY // _BITMAP_BITS + 1, max_bitmaps)
        bits = df.select(
            F.pmod(key_hash, n_bitmaps), F.explode(F.array(*_positions(key_hash)))
        ).toDF("number", "bit")
        return cls(
            materialize(
                bits.groupBy("number").agg(
                    F.bitmap_construct_agg("bit").alias("bitmap")
                )
            ),
            n_bitmaps,
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key_hash`` may be in the set and rows where it is definitely absent or null."""
        bitmap_col = unused_column_name(df)
        index_col = unused_column_name(df.withColumn(bitmap_col, F.lit(None)))
        join_condition = F.pmod(key_hash, self.n_bitmaps) == F.col(index_col)
        joined = df.join(
            F.broadcast(self.bitmaps.toDF(index_col, bitmap_col)),
            join_condition,
            "left",
        )
        might_contain = reduce(
            and_,
            (
                _is_bit_set(F.col(bitmap_col), position)
                for position in _positions(key_hash)
            ),
        ).eqNullSafe(True)
        return joined.filter(might_contain).drop(index_col, bitmap_col), joined.filter(
            ~might_contain
        ).drop(index_col, bitmap_col)


def _positions(key_hash: Column) -> list[Column]:
    shifts = (64 - _POSITION_BITS * probe for probe in range(1, _NUM_HASHES + 1))
    return [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(_BITMAP_BITS - 1)
        for shift in shifts
    ]


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    return (
        F.getbit(
            F.conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(7).cast("int")
        )
        == 1
    )
