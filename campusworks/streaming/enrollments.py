"""Incrementally maintain enrollments and their audit trail from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.labels import first_matching_label
from campusworks.operators.changelog import INSERT
from campusworks.operators.joins import (
    build_pushdown_filter,
    lookup_join,
    semi_join_batch,
)
from campusworks.operators.mutations import with_sequential_ids
from campusworks.plans.bookkeeping import (
    filter_unprocessed_events,
    record_id_watermarks,
    read_id_watermarks,
)
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Store
from campusworks.sources.tables import read_current_tables, read_tables_for_update
from campusworks.streaming.change_feed import (
    select_entity_changes,
    replay_batch,
    revise,
)
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)

_KEY_COLUMNS = ["student_id", "course_id"]


def stream_enrollment_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Apply streaming changes to the stored enrollments, and return the audit trail of those that took effect.

    Changes are applied in timestamp order, however late they arrive; the audit trail is corrected if a late change
    alters the outcome of later ones. Duplicate inserts, and inserts for an unknown student or course, go to
    ``refused_enrollments``. On the first run, the table is written sorted by key so that a small batch reads
    only a few pages of it.
    """
    change_stream = select_entity_changes(
        read_table_stream(spark, data_dir, "record_changes", pace),
        "enrollment",
        _KEY_COLUMNS,
        ["grade"],
    )

    def apply_batch(release: PendingVersion, changes: DataFrame) -> None:
        changes = materialize(filter_unprocessed_events(release, changes, "change_id"))
        student_filter, course_filter = (
            build_pushdown_filter(changes, column) for column in _KEY_COLUMNS
        )
        students, courses = read_current_tables(
            release, data_dir, "students", "courses"
        )
        changes = _with_rejection_reason(
            changes, students.filter(student_filter), courses.filter(course_filter)
        )
        _apply_enrollment_changes(
            release, release.read("enrollments").filter(student_filter), changes
        )

    store = Store(spark, output_dir)
    with store.release() as release:
        [enrollments] = read_tables_for_update(release, data_dir, "enrollments")
        release.seed(
            "enrollments",
            enrollments.orderBy(_KEY_COLUMNS),
            replace="enrollment_audit" not in release,
        )
        record_id_watermarks(release, enrollments=enrollments)
        release.create("enrollment_audit", change_stream.schema)
    stream_to_store(change_stream, store, "enrollment_changes", apply_batch, pace)
    return store.read("enrollment_audit")


def _with_rejection_reason(
    changes: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to inserts whose student or course does not exist, and set their ``op`` to null."""
    validated = lookup_join(
        changes, students.select("student_id"), "student_id", "known_student"
    )
    validated = lookup_join(
        validated, courses.select("course_id"), "course_id", "known_course"
    )
    reason = first_matching_label(
        {
            "unknown_student": ~F.col("known_student"),
            "unknown_course": ~F.col("known_course"),
        }
    )
    validated = validated.select(
        *changes.columns, F.when(F.col("op") == INSERT, reason).alias("reason")
    )
    return validated.withColumn("op", F.when(F.col("reason").isNull(), F.col("op")))


def _apply_enrollment_changes(
    release: PendingVersion, enrollments: DataFrame, changes: DataFrame
) -> None:
    audit_columns = changes.drop("reason").columns
    changes = materialize(changes.withColumn("modified_at", F.col("stamp")))
    existing_rows = materialize(
        semi_join_batch(enrollments, changes, _KEY_COLUMNS).select(enrollments.columns)
    )
    replay = replay_batch(
        release,
        "enrollments",
        existing_rows,
        changes,
        _KEY_COLUMNS,
        updatable=["grade", "modified_at"],
    )

    is_noop = ~F.col("effective")
    revise(
        release,
        "enrollment_audit",
        replay.changes.select(*audit_columns, "again", is_noop.alias("deleted")),
    )
    reason = F.coalesce(
        "reason", F.when(is_noop & (F.col("op") == INSERT), "already_enrolled")
    )
    rejections = replay.changes.select(
        *audit_columns,
        reason.alias("reason"),
        "again",
        reason.isNull().alias("deleted")
    )
    revise(release, "refused_enrollments", rejections.withColumn("op", F.lit(INSERT)))

    # An enrollment whose insert is only being replayed after a late change keeps its original id.
    existing_ids = semi_join_batch(
        existing_rows, replay.changes.filter("again"), _KEY_COLUMNS
    ).selectExpr(*_KEY_COLUMNS, "enrollment_id AS given")
    final_rows = replay.touched_rows().join(existing_ids, _KEY_COLUMNS, "left")
    final_rows = final_rows.withColumn(
        "enrollment_id", F.coalesce("enrollment_id", "given")
    ).drop("given")
    needs_id = F.col("enrollment_id").isNull() & ~F.col("deleted")
    new_rows = with_sequential_ids(
        final_rows.filter(needs_id),
        "enrollment_id",
        _KEY_COLUMNS,
        read_id_watermarks(release, "enrollments"),
    )
    record_id_watermarks(release, enrollments=new_rows)
    release.merge(
        "enrollments", final_rows.filter(~needs_id).unionByName(new_rows), _KEY_COLUMNS
    )
