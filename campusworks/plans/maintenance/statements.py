"""Audited bulk DML statements on the enrollments table."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike, timestamp_literal
from campusworks.functions.grades import (
    aggregate_grade_totals,
    mean_grade,
    sum_grade_totals,
)
from campusworks.operators.joins import lookup_join
from campusworks.operators.mutations import (
    build_audit_trail,
    delete_keys,
    delete_where,
    insert_rows,
    update_where,
    with_sequential_ids,
)
from campusworks.plans.audit.stored import REGISTRAR
from campusworks.plans.bookkeeping import (
    CALL_JOURNALS,
    filter_unprocessed_events,
    record_id_watermarks,
    read_id_watermarks,
)
from campusworks.plans.term import TERM_CLOSE
from campusworks.sources.scratch import materialize
from campusworks.sources.store import Store
from campusworks.sources.tables import (
    read_current_tables,
    read_service_calls,
    read_tables_for_update,
)

# The stages of the enrollment lifecycle.
_ENROLLED = 1
_GRADED = 2
_LEAVERS_DELETED = 3
_NEWEST_DELETED = 4
_LIFECYCLE_JOURNAL = "lifecycle_calls"


def bulk_statement_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    near_pass: Decimal = Decimal("4.50"),
    pass_grade: Decimal = Decimal("5.00"),
    purge_below: Decimal = Decimal("1.00"),
    purge_before: TimestampLike = "2023-04-01",
    run_time: TimestampLike = TERM_CLOSE,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Raise near-passing grades to a pass, then purge abandoned and stale enrollments, auditing every affected row.

    Atomically publishes the enrollments, the audit trail and each statement's row count. Returns the audit trail.
    """
    grade, op = F.col("grade"), F.col("op")
    with Store(spark, output_dir).release() as pending:
        [enrollments] = read_tables_for_update(pending, data_dir, "enrollments")
        grade_update = update_where(
            enrollments,
            grade.between(near_pass, pass_grade),
            {"grade": F.lit(pass_grade)},
        )
        purge = delete_where(
            grade_update.table,
            (grade < purge_below)
            | (F.col("modified_at") < timestamp_literal(purge_before)),
        )
        pending.replace("enrollments", purge.table)
        audit_trail = materialize(
            build_audit_trail([grade_update, purge], run_time, actor).drop(
                "modified_at"
            )
        )
        row_counts = audit_trail.agg(
            F.count_if(op == grade_update.op).alias("updated"),
            F.count_if(op == purge.op).alias("deleted"),
        )
        pending.replace("statement_row_counts", row_counts)
        pending.append("statement_audit", audit_trail)
        record_id_watermarks(pending, enrollments=audit_trail)
    return audit_trail


def enrollment_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    grade: Decimal = Decimal("8.50"),
    run_time: TimestampLike = TERM_CLOSE,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Run the unprocessed enrollment calls through a full lifecycle, and return course statistics after each stage.

    Starting from the current tables (stage 0), insert the requested enrollments without checking balances or
    seats (1), grade them (2), delete their students with all their enrollments (3), and do the same for the
    remaining student with the highest id (4). Publishes the final tables and an audit row for every
    inserted, updated or deleted record.

    Calls already processed by this job or by a settlement in the same directory are skipped. A rerun with no new
    calls changes nothing.
    """
    store = Store(spark, output_dir)
    courses, students, enrollments = read_current_tables(
        store, data_dir, "courses", "students", "enrollments"
    )
    calls = filter_unprocessed_events(
        store,
        read_service_calls(spark, data_dir, "enroll"),
        "call_id",
        _LIFECYCLE_JOURNAL,
        *CALL_JOURNALS,
    )
    is_rerun = _LIFECYCLE_JOURNAL in store and calls.isEmpty()
    new_keys = (
        calls.select("student_id", "course_id")
        .distinct()
        .join(enrollments, ["student_id", "course_id"], "left_anti")
        .join(students, "student_id", "left_semi")
        .join(courses, "course_id", "left_semi")
    )
    used_ids = enrollments.select("enrollment_id").union(
        read_id_watermarks(store, "enrollments")
    )
    new_enrollments = materialize(
        with_sequential_ids(
            new_keys, "enrollment_id", ["student_id", "course_id"], used_ids
        )
    )
    is_new = (
        F.col("enrollment_id") >= new_enrollments.agg(F.min("enrollment_id")).first()[0]
    )
    enrollment_insert = insert_rows(
        enrollments, new_enrollments, {"modified_at": timestamp_literal(run_time)}
    )
    grade_update = update_where(
        enrollment_insert.table, is_new, {"grade": F.lit(grade)}
    )

    leaver_ids = materialize(new_enrollments.select("student_id").distinct())
    student_delete = delete_keys(students, leaver_ids)
    enrollment_delete = delete_keys(grade_update.table, leaver_ids)
    has_max_id = (
        F.lit(False)
        if is_rerun
        else F.col("student_id")
        == student_delete.table.agg(F.max("student_id")).first()[0]
    )
    max_id_student_delete = delete_where(student_delete.table, has_max_id)
    max_id_cascade = delete_where(enrollment_delete.table, has_max_id)

    student_audit = build_audit_trail(
        [student_delete, max_id_student_delete], run_time, actor
    ).drop("note_cipher", "secret_md5")
    enrollment_audit = build_audit_trail(
        [enrollment_insert, grade_update, enrollment_delete, max_id_cascade],
        run_time,
        actor,
    )
    with store.release() as pending:
        pending.replace("students", max_id_student_delete.table)
        pending.replace("enrollments", max_id_cascade.table)
        pending.append(_LIFECYCLE_JOURNAL, calls.select("call_id"))
        pending.append("lifecycle_student_audit", student_audit)
        pending.append("lifecycle_enrollment_audit", enrollment_audit)
        record_id_watermarks(
            pending, students=students, enrollments=enrollment_insert.table
        )

    deletion_stage = F.when(F.col("leaves"), _LEAVERS_DELETED).when(
        has_max_id, _NEWEST_DELETED
    )
    lifecycles = lookup_join(
        grade_update.table, leaver_ids, "student_id", "leaves"
    ).withColumns({"is_new": is_new, "gone_at": deletion_stage})
    return _compute_course_stats(courses, lifecycles)


def _compute_course_stats(courses: DataFrame, lifecycles: DataFrame) -> DataFrame:
    """Compute the enrollment count and mean grade per course and stage from when enrollments are inserted and deleted."""
    stage = F.col("stage")
    is_new = F.coalesce("is_new", F.lit(False))
    all_stages = F.explode(F.sequence(F.lit(0), F.lit(_NEWEST_DELETED)))
    is_active = (~is_new | (stage >= _ENROLLED)) & (
        F.col("gone_at").isNull() | (stage < F.col("gone_at"))
    )
    has_grade = ~is_new | (stage >= _GRADED)
    totals = (
        lifecycles.groupBy("course_id", "is_new", "gone_at")
        .agg(*aggregate_grade_totals())
        .withColumn("stage", all_stages)
        .filter(is_active)
        .withColumns(
            {
                name: F.when(has_grade, F.col(name))
                for name in ("grade_count", "grade_hundredths")
            }
        )
        .groupBy("course_id", "stage")
        .agg(*sum_grade_totals())
    )
    return (
        courses.withColumn("stage", all_stages)
        .join(totals, ["course_id", "stage"], "left")
        .select(
            "course_id",
            "stage",
            F.coalesce("row_count", F.lit(0)).alias("enrolled"),
            mean_grade(),
        )
    )
