"""Delete and renumber parent records while preserving referential integrity.

The bulk deletes process each change log request once and skip those that an ordered merge has already processed in
the same directory. An old request therefore never deletes a record that was later stored under the same id.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike
from campusworks.functions.labels import first_matching_label
from campusworks.operators.changelog import DELETE, CHANGE_ORDER_COLUMNS, UPDATE
from campusworks.operators.joins import (
    lookup_join,
    semi_join_batch,
    union_all,
    anti_join_history,
)
from campusworks.operators.mutations import delete_keys, remap_ids
from campusworks.operators.ordering import first_per_group
from campusworks.plans.audit.stored import REGISTRAR, append_maintenance_audit
from campusworks.plans.bookkeeping import (
    BULK_DELETE_JOURNAL,
    CHANGE_JOURNALS,
    filter_unprocessed_events,
    record_id_watermarks,
)
from campusworks.plans.term import TERM_CLOSE
from campusworks.sources.schemas import get_id_column
from campusworks.sources.scratch import checkpoint, materialize
from campusworks.sources.store import PendingVersion, Snapshot, Store
from campusworks.sources.tables import (
    read_current_tables,
    read_service_calls,
    read_table,
    read_tables_for_update,
)

_TAKEN_DELETES = "taken_bulk_deletes"
_TEACHER_VERDICTS = "teacher_delete_verdicts"
_RECORD_KEY = ["entity", "record_id"]


def _read_pending_deletes(store: Snapshot, data_dir: str, *entities: str) -> DataFrame:
    """Read the deduplicated delete requests for these entities that no job has processed yet."""
    entity = F.col("entity")
    log = read_table(store.spark, data_dir, "record_changes").filter(
        entity.isin(*entities) & (F.col("op") == DELETE)
    )
    record_id = F.coalesce(
        *(F.when(entity == name, F.col(f"{name}_id")) for name in entities)
    )
    deletes = (
        log.filter(record_id.isNotNull())
        .select(*CHANGE_ORDER_COLUMNS, entity, record_id.alias("record_id"))
        .distinct()
    )
    return materialize(
        filter_unprocessed_events(
            store, deletes, "change_id", _TAKEN_DELETES, *CHANGE_JOURNALS
        )
    )


def _get_ids_to_delete(deletes: DataFrame, entity: str) -> DataFrame:
    return (
        deletes.filter(F.col("entity") == entity)
        .select(F.col("record_id").alias(f"{entity}_id"))
        .distinct()
    )


def _record_processed_deletes(
    pending: PendingVersion,
    deletes: DataFrame,
    deleted_by_entity: Mapping[str, DataFrame],
) -> None:
    """Mark all requests as processed, and journal the earliest one for each deleted record as applied.

    An ordered merge may still apply the remaining requests to records that it inserts itself.
    """
    deleted_keys = union_all(
        df.select(F.lit(entity), f"{entity}_id").toDF(*_RECORD_KEY)
        for entity, df in deleted_by_entity.items()
    )
    effective = first_per_group(
        semi_join_batch(deletes, deleted_keys, _RECORD_KEY),
        _RECORD_KEY,
        CHANGE_ORDER_COLUMNS,
    )
    pending.append(_TAKEN_DELETES, deletes.select("change_id"))
    pending.append(BULK_DELETE_JOURNAL, effective.select("change_id"))


def cascade_deletes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike = TERM_CLOSE,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Apply the student and course deletes in the change log, and cascade them to enrollments.

    Atomically publishes the three updated tables and an audit row for each deleted record. Returns the rows
    deleted by this run with their cause. The stored tables are initialized from those in ``data_dir``.
    """
    with Store(spark, output_dir).release() as pending:
        deletes = _read_pending_deletes(pending, data_dir, "student", "course")
        students, courses, enrollments = read_tables_for_update(
            pending, data_dir, "students", "courses", "enrollments"
        )
        affected_rows = {}
        for name, table, entity in (
            ("students", students, "student"),
            ("courses", courses, "course"),
        ):
            deletion = delete_keys(table, _get_ids_to_delete(deletes, entity))
            affected_rows[entity] = deletion.touched.withColumn("op", F.lit(DELETE))
            pending.replace(name, deletion.table)
            pending.replace(
                f"deleted_{name}", deletion.touched.select(get_id_column(name))
            )
        deleted_ids = {
            name: pending.read(f"deleted_{name}") for name in ("students", "courses")
        }
        _record_processed_deletes(
            pending,
            deletes,
            {"student": deleted_ids["students"], "course": deleted_ids["courses"]},
        )
        flagged = lookup_join(
            enrollments, deleted_ids["students"], "student_id", "student_gone"
        )
        flagged = lookup_join(
            flagged, deleted_ids["courses"], "course_id", "course_gone"
        )
        student_deleted = F.col("student_gone")
        course_deleted = F.col("course_gone")
        pending.replace(
            "enrollments",
            flagged.filter(~student_deleted & ~course_deleted).select(
                enrollments.columns
            ),
        )
        affected_rows["enrollment"] = flagged.filter(
            student_deleted | course_deleted
        ).withColumn("op", F.lit(DELETE))
        record_id_watermarks(
            pending, students=students, courses=courses, enrollments=enrollments
        )
        append_maintenance_audit(
            pending, "cascade_deletes", affected_rows, run_time, actor
        )

    cause = first_matching_label(
        {
            "both": student_deleted & course_deleted,
            "student": student_deleted,
            "course": course_deleted,
        }
    )
    deleted_rows = {
        name: ids.withColumn("cause", F.lit("requested"))
        for name, ids in deleted_ids.items()
    }
    deleted_rows["enrollments"] = flagged.filter(
        student_deleted | course_deleted
    ).withColumn("cause", cause)
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(get_id_column(name)).alias("record_id"),
            "cause",
        )
        for name, df in deleted_rows.items()
    )


def restrict_teacher_deletes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike = TERM_CLOSE,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Apply the teacher deletes in the change log, rejecting those for teachers who still have courses.

    Publishes the remaining teachers and an audit row for each deleted one. Returns the latest verdict for every
    teacher that this job was asked to delete. A rejected delete is not retried until a new request arrives.
    """
    store = Store(spark, output_dir)
    deletes = _read_pending_deletes(store, data_dir, "teacher")
    teachers, courses = read_current_tables(store, data_dir, "teachers", "courses")
    course_counts = courses.groupBy("teacher_id").agg(
        F.count("*").alias("course_count")
    )
    requests = lookup_join(
        _get_ids_to_delete(deletes, "teacher"),
        teachers.select("teacher_id"),
        "teacher_id",
        "known",
    )
    verdict = first_matching_label(
        {"not_found": ~F.col("known"), "refused": F.col("course_count") > 0},
        otherwise="deleted",
    )
    requests_with_counts = requests.join(course_counts, "teacher_id", "left").fillna(
        {"course_count": 0}
    )
    verdicts = checkpoint(
        requests_with_counts.select(
            "teacher_id", "course_count", verdict.alias("verdict")
        )
    )
    deletion = delete_keys(
        teachers, verdicts.filter(F.col("verdict") == "deleted").select("teacher_id")
    )
    with store.release() as pending:
        pending.replace("teachers", deletion.table)
        pending.create(_TEACHER_VERDICTS, verdicts.schema)
        pending.merge(_TEACHER_VERDICTS, verdicts, ["teacher_id"])
        _record_processed_deletes(pending, deletes, {"teacher": deletion.touched})
        record_id_watermarks(pending, teachers=deletion.touched)
        affected_rows = {"teacher": deletion.touched.withColumn("op", F.lit(DELETE))}
        append_maintenance_audit(
            pending, "restrict_teacher_deletes", affected_rows, run_time, actor
        )
    return store.read(_TEACHER_VERDICTS)


def cascade_student_renumbering(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike = TERM_CLOSE,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Assign students their requested new ids, and cascade the updates to their enrollments.

    A new id must be unused when the job starts, so renumberings never chain. Eligible calls are deduplicated
    to the earliest per student, then to the earliest per new id. Atomically publishes both tables, an audit
    row for each changed record, and the accepted and rejected calls, which reruns skip.
    Returns every enrollment with its student's old and new id.
    """
    call_columns = ["call_id", "called_at", "student_id", "other_student_id"]
    calls = read_service_calls(spark, data_dir, "renumber").select(call_columns)
    with Store(spark, output_dir).release() as pending:
        students, enrollments = read_tables_for_update(
            pending, data_dir, "students", "enrollments"
        )
        if "granted_renumberings" in pending:
            processed_calls = union_all(
                map(pending.read, ("granted_renumberings", "refused_renumberings"))
            )
            calls = anti_join_history(calls, processed_calls, ["call_id"])
        accepted, rejected = _validate_renumberings(
            calls, students.select("student_id")
        )
        pending.append("granted_renumberings", accepted)
        pending.append("refused_renumberings", rejected)

        id_mapping = accepted.select("student_id", "other_student_id")
        affected_rows = {}
        for entity, table in (("student", students), ("enrollment", enrollments)):
            pending.replace(f"{entity}s", remap_ids(table, "student_id", id_mapping))
            audit_columns = {
                "student_id": F.col("other_student_id"),
                "op": F.lit(UPDATE),
            }
            affected_rows[entity] = table.join(id_mapping, "student_id").withColumns(
                audit_columns
            )
        record_id_watermarks(pending, students=id_mapping)
        append_maintenance_audit(
            pending, "cascade_student_renumbering", affected_rows, run_time, actor
        )
    remapped = remap_ids(
        enrollments.withColumn("old_student_id", F.col("student_id")),
        "student_id",
        id_mapping,
    )
    return remapped.select(
        "enrollment_id", "old_student_id", "student_id", "course_id", "grade"
    )


def _validate_renumberings(
    calls: DataFrame, existing_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted calls, and the rejected calls with their ``reason``."""
    call_columns = calls.columns
    calls = lookup_join(calls, existing_ids, "student_id", "known")
    calls = lookup_join(
        calls, existing_ids.toDF("other_student_id"), "other_student_id", "taken"
    )
    rejection_rules = {
        "unknown_student": ~F.col("known"),
        "missing_input": F.col("other_student_id").isNull(),
        "id_taken": F.col("taken"),
    }
    calls = checkpoint(
        calls.select(
            *call_columns, first_matching_label(rejection_rules).alias("reason")
        )
    )

    accepted = calls.filter(F.col("reason").isNull())
    for dedup_key in ("student_id", "other_student_id"):
        accepted = first_per_group(accepted, [dedup_key], ["called_at", "call_id"])
    accepted = materialize(accepted)
    return accepted.select(call_columns), calls.join(
        accepted, "call_id", "left_anti"
    ).fillna({"reason": "not_first"})
