"""Incrementally maintain the employee document collection from its stream of writes."""

from pyspark.sql import DataFrame, SparkSession

from campusworks.operators.joins import semi_join_batch
from campusworks.plans.staff.documents import (
    build_documents,
    to_field_versions,
    get_latest_versions,
)
from campusworks.sources.store import PendingVersion, Store
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)


def build_employee_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert streaming puts and patches into the stored collection, and return its documents.

    Each field is versioned by the write that set it, so a late write cannot overwrite a newer one, and a
    patch that arrives before its put is not lost.
    """

    def upsert_batch(release: PendingVersion, batch: DataFrame) -> None:
        existing_versions = semi_join_batch(
            release.read("employees"), batch, ["employee_id"]
        )
        release.merge(
            "employees",
            get_latest_versions(batch.unionByName(existing_versions)),
            ["employee_id"],
        )

    versions = to_field_versions(
        read_table_stream(spark, data_dir, "employee_writes", pace)
    )
    store = Store(spark, output_dir)
    with store.release() as release:
        release.create("employees", versions.schema)
    stream_to_store(versions, store, "employees", upsert_batch, pace)
    return build_documents(store.read("employees"))
