"""Skew-aware row numbering, top-k and running aggregates.

A standard window sorts each group in a single task. These operators instead range-partition a large
group into consecutive slices. Each slice is processed independently and seeded with the totals of
the preceding slices, which adds about one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from types import MappingProxyType
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusworks.session import get_shuffle_partitions, get_max_task_rows
from campusworks.sources.scratch import checkpoint

Order = Sequence[Column | str]
NamedColumns = Mapping[str, Column]

_NO_COLUMNS: NamedColumns = MappingProxyType({})
_SLICE = "_slice"
_POSITION = "_position"
_ORIGIN = "_origin"
# Expected number of sampled rows for a group that exactly fills one task.
_SAMPLED_ROWS_PER_TASK = 100


class PrefixScan(Protocol):
    """An exclusive prefix scan that adds aggregates over the preceding rows of each row's group.

    ``sums`` maps output columns to integer expressions to sum. ``latest`` maps output columns to expressions
    whose last non-null value is carried forward; the result is null if no preceding row has one.
    """

    def __call__(
        self,
        df: DataFrame,
        order: Order,
        sums: NamedColumns = ...,
        latest: NamedColumns = ...,
    ) -> DataFrame: ...


class SkewAwareGrouping:
    """A grouping that uses sampling to detect hot groups, those too large for one task.

    Hot groups are capped at the number of shuffle partitions, since any further group is smaller than an
    average partition. Which groups are treated as hot affects performance only, never the result.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], row_limit: int | None = None
    ) -> None:
        self.columns = list(columns)
        row_limit = row_limit or get_max_task_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / row_limit)
        group_counts = (
            df.select(*columns)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*columns))
            .count()
        )
        hot_groups = group_counts.filter(F.col("count") > fraction * row_limit).orderBy(
            F.desc("count")
        )
        self._hot = [
            row[0] for row in hot_groups.take(get_shuffle_partitions(df.sparkSession))
        ]

    @property
    def any_hot(self) -> bool:
        """Whether any hot group was detected."""
        return bool(self._hot)

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, PrefixScan], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` with a window scan for regular groups and a sliced scan for hot groups."""
        if not self._hot:
            return transform(df, partial(_scan_whole_groups, self.columns))
        is_hot = F.xxhash64(*self.columns).isin(self._hot)
        regular = transform(
            df.filter(~is_hot), partial(_scan_whole_groups, self.columns)
        )
        return regular.unionByName(
            transform(df.filter(is_hot), partial(_scan_in_slices, self.columns))
        )


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition into sorted slices, adding each row's slice id and zero-based position in the slice."""
    # Break ties by input partition id, so that many rows with equal sort keys still spread across slices.
    partitioned = df.withColumn(_ORIGIN, F.spark_partition_id()).repartitionByRange(
        *order, _ORIGIN
    )
    position = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    sorted_df = partitioned.sortWithinPartitions(*order).drop(_ORIGIN)
    return checkpoint(
        sorted_df.withColumns({_SLICE: F.spark_partition_id(), _POSITION: position})
    )


def number_rows(
    df: DataFrame, order: Order, name: str = "row_no", total: str | None = None
) -> DataFrame:
    """Number all rows from 1 in ``order``, optionally adding the row count in the column named by ``total``."""
    sliced = _range_partition(df, order)
    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    slice_count = max(slice_sizes, default=0) + 1
    offsets = list(
        accumulate(
            (slice_sizes.get(index, 0) for index in range(slice_count)), initial=0
        )
    )
    columns = {name: F.lit(offsets)[F.col(_SLICE)] + F.col(_POSITION) + 1}
    if total:
        columns[total] = F.lit(offsets[-1]).cast("long")
    return sliced.withColumns(columns).drop(_SLICE, _POSITION)


def _scan_whole_groups(
    group: Sequence[str],
    df: DataFrame,
    order: Order,
    sums: NamedColumns = _NO_COLUMNS,
    latest: NamedColumns = _NO_COLUMNS,
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: F.coalesce(F.sum(value).over(window), F.lit(0))
        for name, value in sums.items()
    }
    last_values = {
        name: F.last(value, ignorenulls=True).over(window)
        for name, value in latest.items()
    }
    return df.withColumns(totals | last_values)


def _scan_in_slices(
    group: Sequence[str],
    df: DataFrame,
    order: Order,
    sums: NamedColumns = _NO_COLUMNS,
    latest: NamedColumns = _NO_COLUMNS,
) -> DataFrame:
    sliced = _range_partition(df.withColumns({**sums, **latest}), [*group, *order])
    sums, latest = ({name: F.col(name) for name in values} for values in (sums, latest))
    slice_totals = sliced.groupBy(*group, _SLICE).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[
            F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION))).alias(name)
            for name, value in latest.items()
        ],
    )
    # Prepend a seed row to each slice that holds the aggregates of the preceding slices.
    seed_rows = _scan_whole_groups(
        group, slice_totals, [_SLICE], sums, latest
    ).withColumn(_POSITION, F.lit(-1))
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    seeded = seeded.repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
    scanned = _scan_whole_groups([*group, _SLICE], seeded, [_POSITION], sums, latest)
    return scanned.filter(F.col(_POSITION) >= 0).drop(_SLICE, _POSITION)


def with_running_values(
    df: DataFrame,
    order: Order,
    sums: NamedColumns = _NO_COLUMNS,
    latest: NamedColumns = _NO_COLUMNS,
    group: Sequence[str] = (),
) -> DataFrame:
    """Run a :class:`PrefixScan` over a whole table, or over groups that are all expected to be large."""
    return _scan_in_slices(group, df, order, sums, latest)


def number_rows_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str = "row_no",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 in ``order``.

    Hot groups are detected by sampling ``df``. Pass ``sized_like`` to sample a cheaper DataFrame instead.
    """
    groups = SkewAwareGrouping(df if sized_like is None else sized_like, group)
    numbered = groups.apply(
        df, lambda rows, scan: scan(rows, order, sums={name: F.lit(1)})
    )
    return numbered.withColumn(name, F.col(name) + 1)


def top_k(df: DataFrame, order: Order, k: int, name: str = "row_no") -> DataFrame:
    """Return the first ``k`` rows in ``order``, numbered from 1. Only ``k`` rows per partition are shuffled."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Order, k: int, name: str = "row_no"
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, numbered from 1."""
    # Up to this threshold, Spark limits each group to k rows per partition before the shuffle.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows_per_group(df, group, order, name).filter(F.col(name) <= k)
    numbered = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return numbered.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("long"))


def distinct_top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Like :func:`top_k_per_group`, but duplicate rows count once. Rows that tie must be exact duplicates.

    Each input partition is pruned first, so only its top-ranked rows need to be deduplicated.
    """
    rank = F.dense_rank().over(Window.partitionBy(*group, _ORIGIN).orderBy(*order))
    ranked = df.withColumn(_ORIGIN, F.spark_partition_id()).withColumn(_POSITION, rank)
    candidates = ranked.filter(F.col(_POSITION) <= k).select(df.columns)
    return top_k_per_group(candidates.distinct(), group, order, k)


def first_per_group(df: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group in ``order``."""
    return top_k_per_group(df, group, order, 1, _POSITION).drop(_POSITION)
