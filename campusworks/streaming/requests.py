"""Streaming jobs over raw web requests. None uses a watermark, so late rows are never dropped."""

import logging
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.plans.logs.request_log import (
    LOG_FOLDER,
    STORED_LOG_SCHEMA,
    enrich_with_users,
    normalize_requests,
    read_stored_log,
    request_time,
)
from campusworks.sources.filesystem import Folder
from campusworks.sources.formats import create_empty_df
from campusworks.sources.scratch import new_scratch_path, scratch_scope
from campusworks.sources.store import PendingVersion, Store
from campusworks.sources.tables import read_table
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
    stream_to_files,
    stream_to_store,
)

AUTH_EVENTS = ("register", "login", "logout")

logger = logging.getLogger(__name__)


def ingest_request_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream raw requests into the stored request log, normalized and enriched with user profiles.

    The students table is reread for each batch, so a student added while the stream runs is matched from the next
    batch onward. The log is partitioned by day. Returns the full log.
    """

    def enrich(batch: DataFrame) -> DataFrame:
        return enrich_with_users(batch, read_table(spark, data_dir, "students"))

    requests = normalize_requests(
        read_table_stream(spark, data_dir, "web_requests", pace)
    )
    output_dir = output_dir or new_scratch_path(spark, "stream")
    return stream_to_log(requests, output_dir, LOG_FOLDER, enrich, pace).drop(
        "log_date"
    )


def stream_to_log(
    requests: DataFrame,
    output_dir: str,
    log_name: str,
    enrich: Callable[[DataFrame], DataFrame],
    pace: TriggerConfig,
) -> DataFrame:
    """Append each enriched batch to the log ``<output_dir>/<log_name>``, and return that log.

    Each batch is written to a hidden staging directory and committed by renaming it. Writes are idempotent: if Spark
    replays a committed batch, it is left as is, even if its users have changed since.
    """
    spark = requests.sparkSession
    log_folder = Folder(spark, f"{output_dir}/{log_name}")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch_dir = f"batch={batch_id}"
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if batch_dir not in log_folder:
            with scratch_scope(spark):
                enrich(batch).write.partitionBy("log_date").parquet(
                    f"{log_folder.location}/{staging_dir}"
                )
            log_folder.rename(staging_dir, batch_dir)

    run_stream(
        requests.writeStream.foreachBatch(append_batch), output_dir, log_name, pace
    )
    return (
        read_stored_log(spark, log_folder.location)
        if "batch=0" in log_folder
        else create_empty_df(spark, STORED_LOG_SCHEMA)
    )


def route_auth_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream registrations, logins and logouts into a table partitioned by event type, and return that table."""
    events = (
        read_table_stream(spark, data_dir, "web_requests", pace)
        .filter(F.col("auth_event").isin(*AUTH_EVENTS))
        .select(
            "auth_event",
            "request_id",
            request_time().alias("ts"),
            "student_id",
            "session_id",
        )
    )
    return stream_to_files(events, output_dir, "auth_events", "auth_event", pace)


def stream_daily_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the stored daily request counts from the request stream, and return them.

    The streaming state is only one count per day, so it can be retained indefinitely.
    """

    def publish_counts(release: PendingVersion, counts: DataFrame) -> None:
        release.replace("daily_requests", counts)

    requests = normalize_requests(
        read_table_stream(spark, data_dir, "web_requests", pace)
    )
    daily_counts = requests.groupBy("log_date").agg(F.count("*").alias("requests"))
    store = Store(spark, output_dir)
    with store.release() as release:
        release.create("daily_requests", daily_counts.schema)
    stream_to_store(
        daily_counts,
        store,
        "daily_requests",
        publish_counts,
        pace,
        output_mode="complete",
    )
    return store.read("daily_requests")


def ingest_logs_through_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    fallback_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream raw requests into a log store, failing over to a fallback directory whenever a write fails.

    Returns every stored request with its total number of copies and the number in the fallback store.
    """
    requests = read_table_stream(spark, data_dir, "web_requests", pace)
    return ingest_with_fallback(
        requests, Store(spark, output_dir), Store(spark, fallback_dir), pace
    )


def ingest_with_fallback(
    requests: DataFrame,
    primary: Store,
    fallback: Store,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each batch of raw requests to the primary store's ``log`` table, failing over if the write fails.

    A failed batch is written in full, as JSON Lines, to the fallback store, which also holds the checkpoint.
    Returns the requests from both stores with their ``copies`` and ``fallback_copies`` counts.
    """

    def append_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
        with store.release() as release:
            release.append("log", batch)
            release.record_batch("log", batch_id)

    def save_batch(batch: DataFrame, batch_id: int) -> None:
        if primary.has_batch("log", batch_id) or fallback.has_batch("log", batch_id):
            return
        try:
            append_batch(primary, batch, batch_id)
        except (OSError, Py4JJavaError, PySparkException) as error:
            logger.warning(
                "Batch %d goes to %s because the log store failed: %s",
                batch_id,
                fallback.root,
                error,
            )
            append_batch(fallback, batch, batch_id)

    request_log = normalize_requests(requests).drop("log_date")
    for store, file_format in ((primary, "parquet"), (fallback, "json")):
        with store.release() as release:
            release.create("log", request_log.schema, file_format)
    run_stream(
        request_log.writeStream.foreachBatch(save_batch), fallback.root, "log", pace
    )

    fallback_log = fallback.read("log").withColumn("in_fallback", F.lit(True))
    return (
        primary.read("log")
        .unionByName(fallback_log, allowMissingColumns=True)
        .groupBy("request_id", "ts", "url_path", "latency_ms")
        .agg(
            F.count("*").alias("copies"),
            F.count("in_fallback").alias("fallback_copies"),
        )
    )
