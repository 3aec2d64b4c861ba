"""Incrementally maintain the daily sales summary from a stream of fact changes."""

from pyspark.sql import DataFrame, SparkSession

from campusworks.operators.joins import anti_join_history
from campusworks.plans.reports.sales_summary import (
    SUMMARY_SCHEMA,
    add_fact_changes,
    to_fact_changes,
)
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Store
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    ApplyBatch,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)


def stream_shop_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update the stored daily sales summary from the shops' ``sales_changes`` stream, and return it.

    Changes may arrive in any order, and redelivered changes are deduplicated within and across batches.
    """

    def apply_new_changes(release: PendingVersion, batch: DataFrame) -> None:
        key_columns = ["sale_change_id"]
        release.create("seen_sale_changes", batch.select(key_columns).schema)
        new_changes = materialize(
            anti_join_history(
                batch.distinct(), release.read("seen_sale_changes"), key_columns
            )
        )
        release.append("seen_sale_changes", new_changes.select(key_columns))
        add_fact_changes(release, new_changes)

    changes = to_fact_changes(read_table_stream(spark, data_dir, "sales_changes", pace))
    return _stream_to_summary(
        changes, Store(spark, output_dir), apply_new_changes, pace
    )


def stream_fact_changes_to_summary(
    changes: DataFrame, store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Apply streaming fact changes, which may arrive in any order, to the stored summary, and return it."""
    return _stream_to_summary(changes, store, add_fact_changes, pace)


def _stream_to_summary(
    changes: DataFrame, store: Store, apply_batch: ApplyBatch, pace: TriggerConfig
) -> DataFrame:
    with store.release() as release:
        release.create("sales_summary", SUMMARY_SCHEMA)
    stream_to_store(changes, store, "streamed_fact_changes", apply_batch, pace)
    return store.read("sales_summary")
