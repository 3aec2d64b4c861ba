"""Read and write the audit trails of the library's own jobs, using the change log schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusworks.functions.dates import TimestampLike, timestamp_literal
from campusworks.operators.joins import semi_join_batch, union_all
from campusworks.operators.mutations import conform_to_schema, with_sequential_ids
from campusworks.sources.formats import create_empty_df
from campusworks.sources.schemas import (
    ID,
    TIMESTAMP,
    INTEGER,
    MONEY,
    POINT,
    SCHEMAS,
    TEXT,
    build_struct,
)
from campusworks.sources.store import PendingVersion, Store
from campusworks.sources.tables import read_table

REGISTRAR, BURSAR = "registrar", "bursar"
MAINTENANCE_TRAIL = "maintenance_audit"
EVENT_TRAIL = "record_audit"

_MAINTENANCE_EXTRA_FIELDS = build_struct(
    job=TEXT,
    record_id=ID,
    call_id=ID,
    called_at=TIMESTAMP,
    price=MONEY,
    seats=INTEGER,
    geom=POINT,
)
_MAINTENANCE_SCHEMA = StructType(
    [*SCHEMAS["record_changes"], *_MAINTENANCE_EXTRA_FIELDS]
)
# Audit trails that each cover a single entity type.
_ENTITY_BY_TRAIL = {
    "student_audit": "student",
    "teacher_audit": "teacher",
    "course_audit": "course",
    "enrollment_audit": "enrollment",
    "statement_audit": "enrollment",
    "lifecycle_student_audit": "student",
    "lifecycle_enrollment_audit": "enrollment",
}


def build_audit_entries(
    entity: str, df: DataFrame, defaults: Mapping[str, Column], *extra_columns: str
) -> DataFrame:
    """Convert changed records to audit entries. Notes and secrets are excluded unless listed in ``extra_columns``."""
    key_columns = {"entity": F.lit(entity), "record_id": F.col(f"{entity}_id")}
    entries = df.withColumnRenamed(f"{entity}_name", "record_name").withColumns(
        key_columns
    )
    return conform_to_schema(
        entries,
        StructType(
            [*_MAINTENANCE_SCHEMA, *(df.schema[name] for name in extra_columns)]
        ),
        defaults,
    )


def append_maintenance_audit(
    pending_version: PendingVersion,
    job: str,
    changes_by_entity: Mapping[str, DataFrame],
    run_time: TimestampLike | None,
    actor: str,
) -> None:
    """Append a job's changed rows to the maintenance audit trail. Each row must have an ``op``.

    Rows changed by a call also have ``call_id`` and ``called_at``. The audit timestamp is ``run_time`` if given,
    otherwise ``called_at``.
    """
    defaults = {
        "job": F.lit(job),
        "detail": F.lit(job.replace("_", " ")),
        "actor": F.lit(actor),
    }
    defaults["stamp"] = (
        F.col("called_at") if run_time is None else timestamp_literal(run_time)
    )
    pending_version.create(MAINTENANCE_TRAIL, _MAINTENANCE_SCHEMA)
    entries = union_all(
        build_audit_entries(entity, df, defaults)
        for entity, df in changes_by_entity.items()
    )
    order_by = ["called_at", "call_id", "entity", "record_id"]
    pending_version.append(
        MAINTENANCE_TRAIL,
        with_sequential_ids(
            entries, "change_id", order_by, pending_version.read(MAINTENANCE_TRAIL)
        ),
    )


def delete_call_audit_entries(
    pending_version: PendingVersion, calls: DataFrame
) -> None:
    """Delete the maintenance audit entries of calls that are being reprocessed."""
    stale_entries = semi_join_batch(
        pending_version.read(MAINTENANCE_TRAIL), calls, ["call_id"]
    )
    pending_version.merge(
        MAINTENANCE_TRAIL,
        stale_entries.withColumn("deleted", F.lit(True)),
        ["change_id"],
    )


def read_audit_trails(
    spark: SparkSession, data_dir: str, trail_dir: str | None
) -> DataFrame:
    """Union all audit trails published to ``trail_dir``. If it is None, read the change log from ``data_dir``."""
    if trail_dir is None:
        return read_table(spark, data_dir, "record_changes")
    store = Store(spark, trail_dir)
    log_schema = SCHEMAS["record_changes"]
    trails = [
        conform_to_schema(
            store.read(name),
            log_schema,
            {"entity": F.lit(_ENTITY_BY_TRAIL.get(name)), "change_id": F.xxhash64("*")},
        )
        for name in (MAINTENANCE_TRAIL, EVENT_TRAIL, *_ENTITY_BY_TRAIL)
        if name in store
    ]
    return union_all([create_empty_df(spark, log_schema), *trails])
