"""Tests for the tables and audit trails published by the maintenance jobs."""

import random
from decimal import Decimal

import pytest

from campusworks.plans.audit.trails import (
    recent_changes,
    search_audit_trails,
    student_histories,
)
from campusworks.plans.maintenance.cascades import (
    cascade_deletes,
    cascade_student_renumbering,
    restrict_teacher_deletes,
)
from campusworks.plans.maintenance.staffing import apply_teacher_and_course_changes
from campusworks.plans.maintenance.statements import (
    bulk_statement_audit,
    enrollment_lifecycle,
)
from campusworks.plans.maintenance.student_changes import apply_student_changes
from campusworks.sources.store import Store
from campusworks.streaming.enrollments import stream_enrollment_audit
from tests.support import serial
from tests.support.compare import assert_rows
from tests.support.data import at_minute, append_table_files, make_point


def make_student_change(op, student_id, last_name=None, minute=0):
    values = {
        "first_name": "Eva",
        "last_name": last_name,
        "street_address": "Calle 2",
        "balance": 1,
    }
    return {
        "entity": "student",
        "op": op,
        "student_id": student_id,
        "stamp": at_minute(minute),
        **values,
    }


def enrolled(*pairs, **values):
    return [
        {"student_id": student_id, "course_id": course_id, **values}
        for student_id, course_id in pairs
    ]


def test_student_changes_are_audited_or_rejected_with_reason(
    spark, data_dir, output_dir
):
    changes = [
        make_student_change("U", 1, "late", minute=2),
        make_student_change("U", 1, "early", minute=1),
        make_student_change("I", 1, "clash"),
        make_student_change("D", 2),
        make_student_change("U", 2, "absent"),
        make_student_change("I", 2, "reborn"),
        make_student_change("U", 2, None),
    ]
    append_table_files(
        data_dir,
        students=[{"geom": make_point(1, 1)}, {"geom": make_point(2, 2)}],
        record_changes=changes,
    )
    apply_student_changes(spark, data_dir, output_dir=output_dir)

    store = Store(spark, output_dir)
    assert_rows(
        store.read("students").select("last_name", "geom"),
        [("late", make_point(1, 1)), ("reborn", None)],
    )
    expected_audit = [
        (1, "U", "late"),
        (2, "U", "early"),
        (4, "D", "Paz"),
        (6, "I", "reborn"),
    ]
    assert_rows(
        store.read("student_audit").select("change_id", "op", "last_name"),
        expected_audit,
    )
    rejected_df = store.read("rejected_student_changes").select("change_id", "reason")
    assert_rows(rejected_df, [(3, "student_id: exists"), (7, "last_name: missing")])


@pytest.mark.usefixtures("many_partitions")
def test_hot_enrollment_key_is_replayed_in_chunks(
    spark, task_rows, data_dir, output_dir
):
    task_rows(20)
    rng = random.Random(1)

    def make_random_change():
        op = rng.choice("ID" + "U" * 40)
        student_id = rng.choice([1, 1, 2, rng.randint(1, 30)])
        return {
            "entity": "enrollment",
            "op": op,
            "student_id": student_id,
            "course_id": 1,
            "grade": rng.randrange(11),
        }

    changes = [
        make_random_change() | {"stamp": at_minute(rng.randrange(50))}
        for _ in range(900)
    ]
    append_table_files(
        data_dir,
        students=[{}] * 25,
        courses=[{}],
        enrollments=enrolled((1, 1), (3, 1), grade=4),
    )
    append_table_files(data_dir, record_changes=changes)
    expected_grades, expected_audit = serial.expected_enrollments(data_dir)
    assert_rows(
        stream_enrollment_audit(spark, data_dir, output_dir=output_dir), expected_audit
    )

    enrollments_df = Store(spark, output_dir).read("enrollments")
    assert_rows(
        enrollments_df.select("student_id", "course_id", "grade"),
        [(*key, grade) for key, grade in expected_grades.items()],
    )
    assert enrollments_df.select("enrollment_id").dropna().distinct().count() == len(
        expected_grades
    )


def test_bulk_statements_publish_table_and_row_counts(spark, data_dir, output_dir):
    grades = ["4.49", "4.50", "5.00", "0.99", None]
    append_table_files(
        data_dir,
        enrollments=[
            {"student_id": 1, "course_id": n, "grade": grade}
            for n, grade in enumerate(grades)
        ],
    )
    bulk_statement_audit(spark, data_dir, output_dir=output_dir)
    store = Store(spark, output_dir)
    assert_rows(
        store.read("enrollments").select("grade"),
        [(Decimal("4.49"),), (5,), (5,), (None,)],
    )
    assert_rows(store.read("statement_row_counts"), [(2, 1)])


def test_each_run_appends_to_audit_trail_in_any_output_dir(spark, data_dir, output_dir):
    append_table_files(data_dir, enrollments=enrolled((1, 1), grade=5))
    for target_dir in (output_dir, output_dir, data_dir, data_dir):
        bulk_statement_audit(spark, data_dir, output_dir=target_dir)
    assert [
        Store(spark, target_dir).read("statement_audit").count()
        for target_dir in (output_dir, data_dir)
    ] == [2, 2]


def test_enrollment_lifecycle_updates_mean_and_audits_every_row(
    spark, data_dir, output_dir
):
    append_table_files(
        data_dir,
        students=[{}] * 3,
        courses=[{}],
        enrollments=enrolled((1, 1), grade=6) + enrolled((2, 1), grade=8),
        service_calls=[{"service": "enroll", "student_id": 3, "course_id": 1}],
    )
    stats_df = enrollment_lifecycle(spark, data_dir, output_dir=output_dir).drop(
        "course_id"
    )
    assert_rows(
        stats_df, [(0, 2, 7.0), (1, 3, 7.0), (2, 3, 7.5), (3, 2, 7.0), (4, 1, 6.0)]
    )
    store = Store(spark, output_dir)
    grade = Decimal("8.5")
    audit_df = store.read("lifecycle_enrollment_audit").select(
        "op", "student_id", "grade"
    )
    assert_rows(
        audit_df, [("I", 3, None), ("U", 3, grade), ("D", 3, grade), ("D", 2, 8)]
    )
    assert_rows(
        store.read("lifecycle_student_audit").select("op", "student_id"),
        [("D", 3), ("D", 2)],
    )
    assert [store.read(name).count() for name in ("students", "enrollments")] == [1, 1]


def test_delete_jobs_chain_when_published_to_data_dir(spark, data_dir):
    deletes = [("student", 1), ("course", 1), ("teacher", 1), ("teacher", 2)]
    append_table_files(
        data_dir,
        students=[{}, {}],
        teachers=[{}, {}],
        courses=[{"teacher_id": 1}, {"teacher_id": 2}],
        enrollments=enrolled((1, 1), (1, 2), (2, 1), (2, 2)),
        record_changes=[
            {"entity": entity, "op": "D", f"{entity}_id": key}
            for entity, key in deletes
        ],
    )
    cascade_deletes(spark, data_dir, output_dir=data_dir)
    assert_rows(
        restrict_teacher_deletes(spark, data_dir, output_dir=data_dir),
        [(1, 0, "deleted"), (2, 1, "refused")],
    )
    for name, remaining_id in {
        "students": 2,
        "teachers": 2,
        "courses": 2,
        "enrollments": 4,
    }.items():
        table_df = Store(spark, data_dir).read(name)
        assert_rows(table_df.select(table_df.columns[0]), [(remaining_id,)])


def test_renumberings_never_chain_or_collide(spark, data_dir, output_dir):
    id_changes = [(1, 10), (2, 1), (2, 10), (2, 11), (1, 12), (9, 13), (3, None)]
    calls = [
        {"service": "renumber", "student_id": old_id, "other_student_id": new_id}
        for old_id, new_id in id_changes
    ]
    append_table_files(
        data_dir,
        students=[{}] * 3,
        enrollments=enrolled((1, 1), (2, 1)),
        service_calls=calls,
    )
    cascade_student_renumbering(spark, data_dir, output_dir=output_dir)
    store = Store(spark, output_dir)
    assert_rows(store.read("students").select("student_id"), [(10,), (2,), (3,)])
    assert_rows(store.read("enrollments").select("student_id"), [(10,), (2,)])
    reasons = [
        "id_taken",
        "not_first",
        "not_first",
        "not_first",
        "unknown_student",
        "missing_input",
    ]
    assert_rows(
        store.read("refused_renumberings").select("call_id", "reason"),
        enumerate(reasons, 2),
    )


def test_deleted_student_is_found_in_stored_audit_trails(spark, data_dir, output_dir):
    tables = {
        "students": [{}],
        "courses": [{}],
        "enrollments": enrolled((1, 1), grade=5),
    }
    append_table_files(data_dir, **tables, record_changes=[make_student_change("D", 1)])
    bulk_statement_audit(spark, data_dir, output_dir=output_dir, run_time=at_minute(1))
    cascade_deletes(
        spark, data_dir, output_dir=output_dir, run_time=at_minute(2), actor="head"
    )

    matches_df = search_audit_trails(
        spark,
        data_dir,
        fragments={"student": {"last_name": "paz"}},
        trail_dir=output_dir,
    )
    assert_rows(matches_df.select("record_id", "op", "actor"), [(1, "D", "head")])
    assert_rows(
        student_histories(spark, data_dir, trail_dir=output_dir).select(
            "op", "last_name"
        ),
        [("D", "Paz")],
    )
    recent_df = recent_changes(spark, data_dir, trail_dir=output_dir).select(
        "entity", "row_no", "op"
    )
    assert_rows(
        recent_df, [("student", 1, "D"), ("enrollment", 1, "D"), ("enrollment", 2, "U")]
    )


def test_teacher_and_course_changes_keep_referential_integrity_and_are_idempotent(
    spark, data_dir, output_dir
):
    steps = [
        ("teacher", "D", 1, None, "has_courses"),
        ("course", "U", 2, 1, "applied"),
        ("teacher", "D", 1, None, "applied"),
        ("course", "U", 1, 1, "unknown_teacher"),
        ("teacher", "D", 2, None, "has_courses"),
        ("course", "D", None, 2, "applied"),
        ("course", "I", None, 2, "applied"),
        ("course", "I", 1, 2, "key_exists"),
    ]
    columns = ("entity", "op", "teacher_id", "course_id")
    append_table_files(
        data_dir,
        teachers=[{}, {"note": "kept"}],
        courses=[{"teacher_id": 1, "seats": 3}, {"seats": 4}],
        enrollments=enrolled((1, 1), (1, 2)),
        record_changes=[dict(zip(columns, step), record_name="New") for step in steps],
    )
    for _ in range(2):
        result_df = apply_teacher_and_course_changes(
            spark, data_dir, output_dir=output_dir
        )
        assert_rows(
            result_df.select("change_id", "verdict"),
            enumerate([step[-1] for step in steps], 1),
        )
    store = Store(spark, output_dir)
    assert_rows(store.read("teachers").select("teacher_id", "note"), [(2, "kept")])
    courses_df = store.read("courses").select(
        "course_id", "teacher_id", "seats", "modified_at"
    )
    assert_rows(courses_df, [(1, 2, 3, at_minute(0)), (2, None, 50, at_minute(0))])
    assert_rows(store.read("enrollments").select("course_id"), [(1,)])
    assert_rows(
        search_audit_trails(spark, data_dir, trail_dir=output_dir).select("change_id"),
        zip([2, 3, 6, 7]),
    )
