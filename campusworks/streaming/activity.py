"""Daily per-user request summary, used to report on any period without scanning the request log.

Each row of ``daily_activity`` holds a user's request count for one day and a HyperLogLog sketch of their paths. Both
are mergeable across batches and days. A low-cardinality sketch is stored as a short list and is nearly exact; a large
one takes 8 KB and has an error of about 1%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import DateLike, as_date
from campusworks.operators.ordering import top_k_per_group
from campusworks.plans.logs.request_log import ANONYMOUS_USER, normalize_requests
from campusworks.plans.term import REPORTING_PERIODS
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Store
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)

Periods = Sequence[Sequence[DateLike]]

SUMMARY_TABLE = "daily_activity"
_KEY_COLUMNS = ["log_date", "user_id"]
_HLL_LG_CONFIG_K = 13


def stream_activity_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    periods: Periods = REPORTING_PERIODS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the daily summary, including late requests, and return the report for ``periods``."""
    requests = normalize_requests(
        read_table_stream(spark, data_dir, "web_requests", pace)
    )
    visits = requests.select(*_KEY_COLUMNS, F.xxhash64("url_path").alias("path"))
    store = Store(spark, output_dir)
    with store.release() as release:
        release.create(SUMMARY_TABLE, _aggregate_visits(visits).schema)
    stream_to_store(visits, store, SUMMARY_TABLE, _update_activity_summary, pace)
    return activity_in_periods(spark, store.root, periods=periods)


def activity_in_periods(
    spark: SparkSession, data_dir: str, *, periods: Periods, k: int | None = None
) -> DataFrame:
    """Return request counts and approximate distinct path counts per user and period from the stored summary.

    Each period is an inclusive (first day, last day) pair. Anonymous requests are excluded. If ``k`` is set, return
    only the top ``k`` users by request count in each period, ranked by ``row_no``.
    """
    date_ranges = sorted({(as_date(start), as_date(end)) for start, end in periods})
    if not date_ranges:
        raise ValueError("Name at least one period.")
    log_date = F.col("log_date")
    period_structs = [
        F.struct(F.lit(start).alias("first_day"), F.lit(end).alias("last_day"))
        for start, end in date_ranges
    ]
    summary = (
        Store(spark, data_dir)
        .read(SUMMARY_TABLE)
        .filter(F.col("user_id") != ANONYMOUS_USER)
    )
    summary = summary.filter(
        log_date.between(date_ranges[0][0], max(end for _, end in date_ranges))
    )
    matching_periods = F.inline(
        F.filter(
            F.array(*period_structs),
            lambda period: log_date.between(period.first_day, period.last_day),
        )
    )
    period_totals = (
        summary.select("*", matching_periods)
        .groupBy("first_day", "last_day", "user_id")
        .agg(*_merge_aggregates())
    )
    report = period_totals.withColumn(
        "distinct_paths", F.least(F.hll_sketch_estimate("paths"), "requests")
    ).drop("paths")
    order_by = [F.desc("requests"), "user_id"]
    return (
        report
        if k is None
        else top_k_per_group(report, ["first_day", "last_day"], order_by, k)
    )


def _aggregate_visits(visits: DataFrame) -> DataFrame:
    path_sketch = F.hll_sketch_agg("path", _HLL_LG_CONFIG_K)
    return visits.groupBy(_KEY_COLUMNS).agg(
        F.count("*").alias("requests"), path_sketch.alias("paths")
    )


def _merge_aggregates() -> list[Column]:
    return [
        F.sum("requests").alias("requests"),
        F.hll_union_agg("paths").alias("paths"),
    ]


def _update_activity_summary(release: PendingVersion, visits: DataFrame) -> None:
    """Merge a batch of visits into the summary, reading only the date range that the batch covers."""
    batch_totals = materialize(_aggregate_visits(visits))
    date_filter = F.col("log_date").between(
        *batch_totals.agg(F.min("log_date"), F.max("log_date")).first()
    )
    existing_totals = (
        release.read(SUMMARY_TABLE)
        .filter(date_filter)
        .join(batch_totals, _KEY_COLUMNS, "left_semi")
    )
    release.merge(
        SUMMARY_TABLE,
        batch_totals.union(existing_totals)
        .groupBy(_KEY_COLUMNS)
        .agg(*_merge_aggregates())
        .sortWithinPartitions(_KEY_COLUMNS),
        _KEY_COLUMNS,
    )
