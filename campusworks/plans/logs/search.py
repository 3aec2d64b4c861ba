"""Search the request log for user activity. Redelivered requests are not deduplicated.

If ``log_dir`` is given, the jobs read the log ingested there instead of the raw requests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import all_of
from campusworks.functions.dates import DateLike
from campusworks.functions.text import matches_wildcard
from campusworks.operators.ordering import number_rows_per_group, top_k_per_group
from campusworks.operators.paging import paginate
from campusworks.plans.logs.request_log import read_request_log

_ENTRY_COLUMNS = ("request_id", "ts", "url_path", "endpoint")


def _latest_first_order() -> list[Column]:
    return [F.desc("ts"), F.desc("request_id")]


def search_logs_page(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    path: str | None = None,
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
    page: int = 1,
    size: int = 10,
    log_dir: str | None = None,
) -> DataFrame:
    """Return one page of requests, newest first, filtered by user, path substring and date range.

    All filters are optional. Path matching is case-sensitive and supports ``*`` and ``?`` wildcards.
    """
    log = read_request_log(spark, data_dir, log_dir, first_day, last_day, user)
    matches = log.filter(
        all_of(matches_wildcard(F.col("url_path"), path and f"*{path}*"))
    ).select(*_ENTRY_COLUMNS, "latency_ms")
    return paginate(matches, _latest_first_order(), page, size).select(
        "row_no", *matches.columns, "total_rows", "page_count"
    )


def recent_user_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    k: int = 10,
    log_dir: str | None = None,
) -> DataFrame:
    """Return the ``k`` latest requests per user, optionally filtered to one user."""
    entries = read_request_log(spark, data_dir, log_dir, user=user).select(
        "user_id", *_ENTRY_COLUMNS, "latency_ms"
    )
    latest_entries = top_k_per_group(entries, ["user_id"], _latest_first_order(), k)
    return latest_entries.select("user_id", "row_no", *_ENTRY_COLUMNS, "latency_ms")


def user_timelines(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Number each user's requests in chronological order, optionally filtered to one user.

    Shared or anonymous accounts can heavily skew the log, so a user's rows are sorted across multiple tasks.
    """
    entries = read_request_log(spark, data_dir, log_dir, user=user).select(
        "user_id", *_ENTRY_COLUMNS
    )
    return number_rows_per_group(entries, ["user_id"], ["ts", "request_id"]).select(
        "user_id", "row_no", *_ENTRY_COLUMNS
    )
