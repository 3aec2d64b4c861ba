"""Read streaming sources and run queries with exactly-once semantics, including across restarts.

A source is a table in the data directory that keeps receiving new Parquet files. Each stream stores its
checkpoint in its output directory, so rerunning a job with the same directory resumes where it stopped.
"""

import re
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from campusworks.sources.formats import create_empty_df, read_files
from campusworks.sources.schemas import SCHEMAS
from campusworks.sources.scratch import new_scratch_path, scratch_scope
from campusworks.sources.store import PendingVersion, Store
from campusworks.sources.tables import get_table_path

_MICROSECONDS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default, it processes all available files in one batch and stops.

    With ``until``, it triggers a batch every ``interval_seconds`` until that event is set, then processes
    the remaining files and stops. ``files_per_batch`` limits the size of a batch.
    """

    files_per_batch: int | None = None
    until: threading.Event | None = None
    interval_seconds: float = 5


AVAILABLE_NOW = TriggerConfig()

ApplyBatch = Callable[[PendingVersion, DataFrame], None]


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a table in the data directory as a stream with its declared schema, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if pace.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The file source accepts a single file only as a glob pattern, so wrap the last path segment in braces.
    return reader.parquet(
        re.sub(r"[^/]+$", r"{\g<0>}", get_table_path(data_dir, table_name))
    )


def run_stream(
    writer: DataStreamWriter, output_dir: str, stream_name: str, pace: TriggerConfig
) -> None:
    """Run a streaming query to completion, and raise if it fails."""
    trigger = (
        {"availableNow": True}
        if pace.until is None
        else {"processingTime": f"{pace.interval_seconds} seconds"}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/_streams/{stream_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        while not query.awaitTermination(timeout=1):
            if pace.until is not None and pace.until.is_set():
                query.processAllAvailable()
                break
    finally:
        query.stop()


def stream_to_files(
    stream: DataFrame,
    output_dir: str | None,
    table_name: str,
    partition_by: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Append a stream to the partitioned Parquet table ``<output_dir>/<table_name>``, and return that table."""
    output_dir = output_dir or new_scratch_path(stream.sparkSession, "stream")
    table_path = f"{output_dir}/{table_name}"
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", table_path)
    )
    run_stream(writer, output_dir, table_name, pace)
    return read_files(stream.sparkSession, [table_path], stream.schema).select(
        stream.columns
    )


def stream_to_store(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: ApplyBatch,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Commit one store version per batch, containing the writes made by ``apply_batch``.

    The batch id is committed atomically with those writes, so a batch that Spark replays is not applied twice.
    It is still written to a no-op sink, because Spark rebuilds aggregation state from it.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(stream_name, batch_id):
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.release() as release:
            apply_batch(release, batch)
            release.record_batch(stream_name, batch_id)

    run_stream(
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        store.root,
        stream_name,
        pace,
    )


def stream_in_event_time_order(
    stream: DataFrame,
    time_column: str,
    wait_hours: float,
    store: Store,
    stream_name: str,
    apply_batch: ApplyBatch,
    pace: TriggerConfig,
) -> None:
    """Like :func:`stream_to_store`, for order-dependent events that are expensive to roll back.

    Each event is buffered in the table ``waiting_<stream_name>`` until event time has advanced ``wait_hours`` past it,
    so events delayed by less than that are still applied in order. Unlike with a watermark, later events are not
    dropped but passed on when they arrive. A run with ``wait_hours=0`` also flushes the buffer.
    """
    buffer_table = f"waiting_{stream_name}"
    event_micros = F.unix_micros(time_column)

    def apply_ready_events(release: PendingVersion, events: DataFrame) -> None:
        if buffer_table in release:
            events = events.unionByName(release.read(buffer_table))
            release.create(buffer_table, events.schema, replace=True)
        if wait_hours:
            max_micros = events.agg(F.max(event_micros)).first()[0] or 0
            is_ready = event_micros <= max_micros - int(
                wait_hours * _MICROSECONDS_PER_HOUR
            )
            release.replace(buffer_table, events.filter(~is_ready))
            events = events.filter(is_ready)
        apply_batch(release, events)

    stream_to_store(stream, store, stream_name, apply_ready_events, pace)
    if not wait_hours and buffer_table in store and store.folders(buffer_table):
        with scratch_scope(store.spark), store.release() as release:
            apply_ready_events(release, create_empty_df(store.spark, stream.schema))
