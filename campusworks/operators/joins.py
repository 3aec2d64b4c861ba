"""Join helpers for lookups, skewed keys and incremental batches."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.session import get_shuffle_partitions, get_max_task_rows

# Sorting one row costs about as much as comparing this many pairs in a join.
_PAIRS_PER_ROW = 10
_BLOCKS_PER_PARTITION = 4
_MAX_PUSHDOWN_KEYS = 256
# Target partition size for a lookup join, as a multiple of the row count at which a key is salted.
_SKEWED_KEYS_PER_PARTITION = 3
_SAMPLED_ROWS_PER_FULL_KEY = 100
_MOST_DEALT_KEYS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, table: DataFrame, key: str | Sequence[str], indicator: str
) -> DataFrame:
    """Left join to a table with one row per key, flagging matches in the column named by ``indicator``."""
    joined = df.join(
        table.withColumn(indicator, F.lit(True)),
        key if isinstance(key, str) else list(key),
        "left",
    )
    return joined.withColumn(indicator, F.col(indicator).isNotNull())


def salted_lookup_join(
    df: DataFrame, table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join with bounded task size, regardless of the row count or key skew of ``df``.

    A sample determines the partition count and the skewed keys. Rows with a skewed key are salted by
    ``row_id``, and the lookup row is replicated for each salt. Adaptive execution would split such a key only
    once it reaches hundreds of megabytes compressed, and several times that in the task that sorts it.
    """
    max_key_rows = get_max_task_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_FULL_KEY / max_key_rows)
    key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    # The largest count is the rollup's grand total.
    top_counts = (
        key_counts.filter(F.col("_rows") > max_key_rows)
        .orderBy(F.desc("_rows"))
        .take(_MOST_DEALT_KEYS + 1)
    )
    if (
        not top_counts
        or top_counts[0]["_rows"] <= _SKEWED_KEYS_PER_PARTITION * max_key_rows
    ):
        return df.join(table, key, "left")

    num_partitions = math.ceil(
        (top_counts[0]["_rows"] + table.count())
        / (_SKEWED_KEYS_PER_PARTITION * max_key_rows)
    )
    is_skewed = F.col(key).isin([value for value, _ in top_counts if value is not None])
    num_salts = (
        F.when(is_skewed, _BLOCKS_PER_PARTITION * num_partitions)
        .otherwise(1)
        .cast("long")
    )
    salt = F.pmod(F.xxhash64(row_id), num_salts)
    salted = df.repartition(num_partitions, key, salt).withColumn("_share", salt)
    replicated = table.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_share"], "left").drop("_share")


def semi_join_batch(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``batch``, which may contain duplicate keys."""
    return table.join(batch.select(*key).distinct(), list(key), "left_semi")


def build_pushdown_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate that matches at least the rows with one of the batch's non-null values in ``column``.

    It is pushed down to the Parquet reader, which uses statistics to skip nearly all pages of a table sorted by
    that column. A batch with many keys would read most pages anyway, so it gets an always-true predicate.
    """

    def build_or_predicate(values: list) -> Column:
        # Parquet checks an IN list only by its min and max, but checks OR-ed equalities individually.
        mid = len(values) // 2
        return (
            build_or_predicate(values[:mid]) | build_or_predicate(values[mid:])
            if mid
            else F.col(column) == values[0]
        )

    keys = [
        key
        for (key,) in batch.select(column)
        .dropna()
        .distinct()
        .take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        build_or_predicate(keys)
        if 0 < len(keys) <= _MAX_PUSHDOWN_KEYS
        else F.lit(bool(keys))
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``, which may be far larger.

    History files outside the batch's id range are skipped. The rest is semi-joined to the batch's
    keys, so a small batch scans the history without shuffling it.
    """
    min_id, max_id = batch.agg(F.min(key[0]), F.max(key[0])).first()
    in_range = history.select(*key).filter(F.col(key[0]).between(min_id, max_id))
    return batch.join(semi_join_batch(in_range, batch, key), list(key), "left_anti")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    condition: Column,
) -> DataFrame:
    """Many-to-many inner join on ``key`` and ``condition``, salting skewed keys across tasks.

    Adaptive execution measures skew by input bytes, so it misses keys whose few rows produce many
    pairs. Both sides of such a key are hashed into blocks by their id columns, and each combination
    of blocks becomes a separate join key. ``key`` must be the only column common to both sides.
    """
    skewed_keys = F.broadcast(_find_skewed_keys(left, right, key))
    salted_key = [key, "left_block", "right_block"]

    def add_salt(
        df: DataFrame, row_id: str, this_side: str, other_side: str
    ) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.greatest(f"{side}_blocks", F.lit(1)) for side in (this_side, other_side)
        )
        salted = df.join(skewed_keys, key, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(row_id), num_blocks).alias(f"{this_side}_block"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *salted_key)

    left_salted = add_salt(left, left_id, "left", "right")
    right_salted = add_salt(right, right_id, "right", "left").hint("merge")
    return (
        left_salted.join(right_salted, salted_key)
        .filter(condition)
        .drop("left_block", "right_block")
    )


def _find_skewed_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the keys too expensive to join in one task, with their ``left_blocks`` and ``right_blocks`` counts.

    The result is capped at a few keys per shuffle partition; any further key costs a fraction of an average task.
    """
    max_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    max_task_pairs = _PAIRS_PER_ROW * get_max_task_rows(left.sparkSession)
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    join_cost = (
        left_count.cast("double") * right_count
        + (left_count + right_count) * _PAIRS_PER_ROW
    )
    block_counts = [
        F.least(F.ceil(n / math.isqrt(max_task_pairs)), F.lit(max_blocks))
        for n in (left_count, right_count)
    ]
    return (
        left.select(key, F.lit(True).alias("is_left"))
        .union(right.select(key, F.lit(False)))
        .groupBy(key)
        .agg(join_cost, *block_counts)
        .toDF(key, "_work", "left_blocks", "right_blocks")
        .filter(F.col("_work") > max_task_pairs)
        .orderBy(F.desc("_work"), key)
        .limit(max_blocks)
    )
