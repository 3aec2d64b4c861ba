"""Transform raw web requests into the request log used by searches and reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from campusworks.functions.criteria import (
    all_of,
    in_date_range,
    in_utc_day_range,
    equals,
)
from campusworks.functions.dates import DateLike, utc_day
from campusworks.functions.json_members import members
from campusworks.functions.text import full_name
from campusworks.functions.urls import parse_query_string
from campusworks.operators.joins import salted_lookup_join
from campusworks.operators.ordering import first_per_group
from campusworks.sources.formats import read_files
from campusworks.sources.schemas import (
    DATE,
    ID,
    TIMESTAMP,
    INTEGER,
    MONEY,
    TEXT,
    build_struct,
)
from campusworks.sources.tables import read_table

# Path prefix excluded from the log, user id for unauthenticated requests, and error message for unknown users.
STATIC_PREFIX = "/static/"
ANONYMOUS_USER = "anonimo"
UNKNOWN_USER_ERROR = "Usuario no encontrado"

LOG_FOLDER = "request_log"
STORED_LOG_SCHEMA = build_struct(
    request_id=ID,
    ts=TIMESTAMP,
    user_id=TEXT,
    session_id=TEXT,
    url_path=TEXT,
    http_method=TEXT,
    endpoint=TEXT,
    params=TEXT,
    latency_ms=LongType(),
    status_code=INTEGER,
    client_ip=TEXT,
    user_agent=TEXT,
    user_name=TEXT,
    user_address=TEXT,
    user_balance=MONEY,
    user_error=TEXT,
    log_date=DATE,
)


def request_time() -> Column:
    """Return a raw request's event time, falling back to its arrival time."""
    return F.coalesce("event_time", "arrived_at")


def _exclude_static_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(~F.col("url_path").startswith(STATIC_PREFIX))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Map each raw request to a log row, excluding static files. Supports batch and streaming input.

    A missing session id is derived from the request id, so replays are deterministic.
    """
    fallback_session_id = F.concat(
        F.lit("request-"), F.col("request_id").cast("string")
    )
    return _exclude_static_requests(requests).select(
        "request_id",
        request_time().alias("ts"),
        F.coalesce(
            F.col("student_id").cast("string"), "header_user", F.lit(ANONYMOUS_USER)
        ).alias("user_id"),
        F.coalesce("session_id", "header_session", fallback_session_id).alias(
            "session_id"
        ),
        "url_path",
        "http_method",
        "endpoint",
        F.coalesce(F.nullif("query_string", F.lit("")), "json_body").alias("params"),
        F.expr("elapsed_us div 1000").alias("latency_ms"),
        "status_code",
        "client_ip",
        "user_agent",
        utc_day(request_time()).alias("log_date"),
    )


def user_profile() -> Column:
    """Build a struct of the student fields included in the log: name, address and balance."""
    return F.struct(
        full_name().alias("name"), F.col("street_address").alias("address"), "balance"
    )


def with_user_columns(log: DataFrame, profile: Column) -> DataFrame:
    """Add the user columns and project to the stored log schema. ``profile`` is null if no student matched."""
    error = F.when(
        profile.isNull() & (F.col("user_id") != ANONYMOUS_USER), UNKNOWN_USER_ERROR
    )
    user_columns = {
        f"user_{name}": profile[name] for name in ("name", "address", "balance")
    }
    return log.withColumns({**user_columns, "user_error": error}).select(
        STORED_LOG_SCHEMA.names
    )


def enrich_with_users(log: DataFrame, students: DataFrame) -> DataFrame:
    """Add the name, address and balance of the student whose id exactly matches ``user_id``.

    ``log`` must be a batch DataFrame. The join is salted to handle skew, such as from shared or anonymous accounts.
    """
    profiles = students.select(
        F.col("student_id").cast("string").alias("user_id"),
        user_profile().alias("profile"),
    )
    return with_user_columns(
        salted_lookup_join(log, profiles, "user_id", "request_id"), F.col("profile")
    )


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored log that is partitioned by ingestion batch and date."""
    return read_files(spark, [path], STORED_LOG_SCHEMA).select(STORED_LOG_SCHEMA.names)


def read_request_log(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None,
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
    user: str | None = None,
    slower_than_ms: int | None = None,
) -> DataFrame:
    """Read the request log, pushing any filters down to the scan.

    If ``log_dir`` is given, read the rows ingested into that directory so far.
    Otherwise, derive the log from all raw requests in ``data_dir``.
    """
    is_slow = None if slower_than_ms is None else F.col("latency_ms") > slower_than_ms
    predicate = all_of(equals(F.col("user_id"), user), is_slow)
    if log_dir is not None:
        stored_log = read_stored_log(spark, f"{log_dir}/{LOG_FOLDER}")
        return stored_log.filter(
            in_date_range(F.col("log_date"), first_day, last_day) & predicate
        )

    # Filter on raw rather than derived columns to enable predicate pushdown.
    event_in_range, arrival_in_range = (
        in_utc_day_range(F.col(name), first_day, last_day)
        for name in ("event_time", "arrived_at")
    )
    raw_df = read_table(spark, data_dir, "web_requests").filter(
        event_in_range | (F.col("event_time").isNull() & arrival_in_range)
    )
    if user:
        student_id = F.col("student_id")
        header_user = F.col("header_user")
        matches_name = student_id.isNull() & (
            (header_user == user)
            | (header_user.isNull() & F.lit(user == ANONYMOUS_USER))
        )
        raw_df = raw_df.filter(
            (student_id == F.lit(user).try_cast("long")) | matches_name
        )
    if slower_than_ms is not None:
        raw_df = raw_df.filter(F.col("elapsed_us") > slower_than_ms * 1000)
    return normalize_requests(raw_df).filter(predicate)


def parse_request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's query string, or its JSON body if it has none, into one row per parameter.

    For duplicate names, keep the first value in a query string and the last in a JSON body.
    """
    requests = _exclude_static_requests(read_table(spark, data_dir, "web_requests"))
    has_query = F.col("query_string").rlike("[^&]")
    pairs = F.when(has_query, parse_query_string(F.col("query_string"))).otherwise(
        members(F.col("json_body"))
    )
    origin = F.when(has_query, "query").otherwise("body").alias("origin")
    requests_with_params = requests.filter(has_query | F.col("json_body").isNotNull())
    parameters = requests_with_params.select(
        "request_id", origin, F.posexplode(pairs)
    ).select(
        "request_id",
        F.col("col.key").alias("param_name"),
        F.col("col.value").alias("param_value"),
        "origin",
        F.when(F.col("origin") == "query", F.col("pos"))
        .otherwise(-F.col("pos"))
        .alias("precedence"),
    )
    return first_per_group(
        parameters, ["request_id", "param_name"], ["precedence"]
    ).drop("precedence")
