"""Traffic and latency reports over the request log. Rankings break ties by label.

If ``log_dir`` is set, the jobs read the ingested log from that directory instead of the raw requests.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusworks.functions.dates import DateLike, as_date, utc_day
from campusworks.operators.joins import union_all
from campusworks.operators.ordering import number_rows_per_group, top_k
from campusworks.plans.logs.request_log import (
    ANONYMOUS_USER,
    STORED_LOG_SCHEMA,
    read_request_log,
)
from campusworks.plans.term import TERM_LAST_DAY
from campusworks.sources.formats import read_files
from campusworks.sources.scratch import checkpoint
from campusworks.sources.store import publish_tables

REPORT_PERIOD = timedelta(days=30)


def _traffic_metrics() -> list[Column]:
    return [
        F.count("*").alias("requests"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    ]


def _top_by_requests(groups: DataFrame, k: int) -> DataFrame:
    return top_k(groups, [F.desc("requests"), "label"], k)


def _publish_panels(
    spark: SparkSession, output_dir: str | None, panels: dict[str, DataFrame]
) -> DataFrame:
    """Publish each panel as a table and return their union, with a ``panel`` column identifying the source."""
    store = publish_tables(
        spark, output_dir, {f"panel_{name}": df for name, df in panels.items()}
    )
    return union_all(
        store.read(f"panel_{name}").withColumn("panel", F.lit(name)) for name in panels
    )


def get_top_paths(log: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most requested paths with their mean latency."""
    return _top_by_requests(
        log.groupBy(F.col("url_path").alias("label")).agg(*_traffic_metrics()), k
    )


def get_top_users(log: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` non-anonymous users by request count. Distinct paths are counted only for those users."""
    visits = log.filter(F.col("user_id") != ANONYMOUS_USER).select(
        F.col("user_id").alias("label"), "url_path"
    )
    top_users = _top_by_requests(
        visits.groupBy("label").agg(F.count("*").alias("requests")), k
    )
    top_user_visits = visits.join(F.broadcast(top_users), "label")
    return top_user_visits.groupBy(top_users.columns).agg(
        F.count_distinct("url_path").alias("distinct_paths")
    )


def build_daily_histogram(log: DataFrame) -> DataFrame:
    """Count requests per day from the first to the last day with traffic, filling missing days with zero."""
    daily_counts = log.groupBy("log_date").agg(F.count("*").alias("requests"))
    # Referencing the counts here gives both uses of ``daily_counts`` the same subplan, so the log is scanned once.
    date_range = daily_counts.filter(F.col("requests") > 0).agg(
        F.sequence(F.min("log_date"), F.max("log_date")).alias("span")
    )
    calendar = date_range.select(F.posexplode("span").alias("offset", "log_date"))
    return calendar.join(daily_counts, "log_date", "left").select(
        F.col("log_date").cast("string").alias("label"),
        F.coalesce("requests", F.lit(0)).alias("requests"),
        (F.col("offset") + 1).cast("long").alias("row_no"),
    )


def activity_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: DateLike | None = None,
    last_day: DateLike = TERM_LAST_DAY,
    k: int = 10,
    log_dir: str | None = None,
) -> DataFrame:
    """Publish an activity report for a date range: top paths, the most active users and requests per day.

    ``first_day`` defaults to 30 days before ``last_day``.
    """
    log = read_request_log(
        spark,
        data_dir,
        log_dir,
        first_day or as_date(last_day) - REPORT_PERIOD,
        last_day,
    )
    panels = {
        "paths": get_top_paths(log, k),
        "users": get_top_users(log, k),
        "days": build_daily_histogram(log),
    }
    report = _publish_panels(spark, output_dir, panels)
    return report.select(
        "panel", "label", "row_no", "requests", "mean_latency_ms", "distinct_paths"
    )


def build_trend_panels(documents: DataFrame, k: int) -> dict[str, DataFrame]:
    """Build the top endpoints, endpoint latency and daily requests panels in a single scan of the log."""
    with_day = documents.withColumn("day", utc_day("ts").cast("string"))
    panel = (
        F.when(F.grouping("day") == 0, "daily_requests")
        .otherwise("endpoint_latency")
        .alias("panel")
    )
    groups = with_day.groupingSets([["endpoint"], ["day"]], "endpoint", "day").agg(
        panel, *_traffic_metrics()
    )
    groups = groups.withColumn("label", F.coalesce("endpoint", "day")).drop(
        "endpoint", "day"
    )
    groups = checkpoint(groups.filter(F.col("label").isNotNull()))

    is_endpoint = F.col("panel") == "endpoint_latency"
    latency_asc = F.when(is_endpoint, F.col("mean_latency_ms")).asc_nulls_last()
    ranked = number_rows_per_group(groups, ["panel"], [latency_asc, "label"])
    return {
        "top_endpoints": _top_by_requests(groups.filter(is_endpoint).drop("panel"), k),
        "endpoint_latency": ranked.filter(is_endpoint).drop("panel"),
        "daily_requests": ranked.filter(~is_endpoint).drop("panel"),
    }


def log_trend_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    documents_dir: str | None = None,
    k: int = 10,
    log_dir: str | None = None,
) -> DataFrame:
    """Publish a trend report over the full log: top endpoints, endpoint latency and requests per day.

    Reads the log's JSON archive from ``documents_dir``. If that is not set, the log is first archived as JSON.
    """
    if documents_dir is None:
        log = read_request_log(spark, data_dir, log_dir).drop("log_date")
        [documents_dir] = publish_tables(
            spark, output_dir, {"request_documents": log}, "json"
        ).folders("request_documents")
    read_schema = StructType(
        [STORED_LOG_SCHEMA[name] for name in ("ts", "endpoint", "latency_ms")]
    )
    panels = build_trend_panels(
        read_files(spark, [documents_dir], read_schema, "json"), k
    )
    return _publish_panels(spark, output_dir, panels).select(
        "panel", "label", "row_no", "requests", "mean_latency_ms"
    )


def slow_users(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_ms: int = 1000,
    log_dir: str | None = None,
) -> DataFrame:
    """Count requests slower than ``threshold_ms`` per user, omitting users with none."""
    slow_requests = read_request_log(
        spark, data_dir, log_dir, slower_than_ms=threshold_ms
    )
    return slow_requests.groupBy("user_id").agg(F.count("*").alias("slow_requests"))


def user_activity_estimates(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Count requests and estimate the number of distinct paths for each non-anonymous user.

    The estimate counts distinct 64-bit path hashes, so it is exact unless hashes collide. Most users
    visit only a few paths, so this shuffles far less data than a fixed-size sketch per user would.
    """
    user_requests = read_request_log(spark, data_dir, log_dir).filter(
        F.col("user_id") != ANONYMOUS_USER
    )
    distinct_paths = F.count_distinct(F.xxhash64("url_path")).alias("distinct_paths")
    return user_requests.groupBy("user_id").agg(
        F.count("*").alias("requests"), distinct_paths
    )
