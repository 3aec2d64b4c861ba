"""Salted joins to per-key aggregates for skewed data, where one key may account for a third of the rows.

Adaptive query execution splits a skewed partition only once it is very large, and only for certain plan shapes.
The per-key counts identify the hot keys and their sizes up front.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.session import get_shuffle_partitions

# Salt buckets are hash-partitioned across tasks, so the load is balanced only with several buckets per task.
_SALT_BUCKETS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    counts_df: DataFrame,
    join_keys: list[str],
    row_count: Column,
    salt_by: Column,
    how: str = "inner",
    salt_col: str = "salt",
    always_merge: bool = False,
) -> DataFrame:
    """Join ``df`` to a materialized ``counts_df`` that has one row per join key, with that key's ``row_count``.

    A key that exceeds the target bucket size is split across as many salt buckets as it needs, and its row in
    ``counts_df`` is replicated to each. Fewer than four keys per shuffle partition can exceed that size, which
    bounds both the broadcast list of hot keys and the replication.

    The salt is a hash of ``salt_by``, so it is deterministic across task retries. It is included in the
    result as ``salt_col``. ``how`` must be an inner join or a left join variant. ``always_merge`` forces a
    sort-merge join even if ``counts_df`` is small enough to broadcast.
    """
    total_rows = counts_df.agg(F.sum(row_count)).first()[0] or 0
    bucket_size = (
        total_rows
        // (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    n_salts = F.ceil(row_count / bucket_size).cast("int")

    hot_keys = F.broadcast(
        counts_df.filter(row_count > bucket_size).select(
            *join_keys, n_salts.alias(salt_col)
        )
    )
    salt = F.coalesce(F.pmod(F.xxhash64(salt_by), salt_col).cast("int"), F.lit(0))
    salted = df.join(hot_keys, join_keys, "left").withColumn(salt_col, salt)
    replicated = counts_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(
        replicated.hint("merge") if always_merge else replicated,
        [*join_keys, salt_col],
        how,
    )
