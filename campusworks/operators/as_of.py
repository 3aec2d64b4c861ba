"""As-of (point-in-time) joins against a versioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.operators.ordering import SkewAwareGrouping, PrefixScan

_IS_PROBE_COLUMN = "_is_probe"


def as_of(
    probes: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    backward_col: str,
    forward_col: str | None = None,
) -> DataFrame:
    """Add to each probe ``backward_col`` from its key's latest version so far, and ``forward_col`` from the next one.

    Both sides must have ``key`` and ``order_cols``. A version applies from its own sort position, inclusive. Nulls
    sort first, and a version whose value is null is skipped. The inputs are unioned and sorted rather than joined, so
    a key may have many rows on both sides. ``probes`` is read more than once, so it should be materialized.
    """
    sort_cols = [*order_cols, _IS_PROBE_COLUMN]
    value_cols = [name for name in (backward_col, forward_col) if name]

    def fill_version_values(rows: DataFrame, scan: PrefixScan) -> DataFrame:
        rows = scan(rows, sort_cols, latest={backward_col: F.col(backward_col)})
        return (
            scan(
                rows,
                [F.desc(name) for name in sort_cols],
                latest={forward_col: F.col(forward_col)},
            )
            if forward_col
            else rows
        )

    versions = versions.select(
        *key, *order_cols, *value_cols, F.lit(False).alias(_IS_PROBE_COLUMN)
    )
    timeline = probes.withColumn(_IS_PROBE_COLUMN, F.lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    return (
        SkewAwareGrouping(timeline, key)
        .apply(timeline, fill_version_values)
        .filter(_IS_PROBE_COLUMN)
        .drop(_IS_PROBE_COLUMN)
    )
