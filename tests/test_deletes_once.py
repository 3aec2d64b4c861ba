"""Tests that a delete request is processed exactly once across jobs and reruns."""

from functools import partial

import pytest

from campusworks.sources.schemas import SCHEMAS
from campusworks.sources.store import Store, publish_tables
from tests.support.compare import assert_rows
from tests.support.data import make_arrow_table, append_table_files
from tests.support.options import run_job
from tests.test_maintenance import make_student_change
from tests.test_payments import make_enroll_call


@pytest.fixture
def run(spark, data_dir, output_dir):
    """Create empty input tables and return a function that runs a named job against a shared output directory."""
    append_table_files(data_dir, **{name: [] for name in SCHEMAS})
    return lambda name: run_job(name, spark, data_dir, output_dir=output_dir)


def read_stored_ids(spark, output_dir: str, entity: str) -> list[int]:
    return sorted(
        row[f"{entity}_id"]
        for row in Store(spark, output_dir).read(f"{entity}s").collect()
    )


def test_processed_delete_is_not_reapplied_to_reinserted_student(
    spark, run, data_dir, output_dir
):
    append_table_files(
        data_dir, students=[{}], record_changes=[make_student_change("D", 1)]
    )
    assert_rows(run("cascade_deletes"), [("students", 1, "requested")])
    publish_tables(
        spark,
        output_dir,
        {"students": spark.createDataFrame(make_arrow_table("students", [{}]))},
    )
    assert_rows(run("cascade_deletes"), [])
    assert_rows(run("apply_student_changes").select("student_id"), [(1,)])


def test_bulk_deletes_skip_requests_processed_by_ordered_merge(run, data_dir):
    append_table_files(
        data_dir,
        students=[{}],
        record_changes=[
            make_student_change("D", 1),
            make_student_change("I", 1, "back", minute=1),
        ],
    )
    assert_rows(run("apply_student_changes").select("last_name"), [("back",)])
    assert_rows(run("cascade_deletes"), [])


def test_ordered_merge_applies_requests_that_were_noops_in_bulk_delete(run, data_dir):
    operations = [("D", 1), ("I", 1), ("D", 1), ("I", 2), ("D", 2), ("I", 3)]
    changes = [
        make_student_change(op, student_id, "new", minute=minute)
        for minute, (op, student_id) in enumerate(operations)
    ]
    append_table_files(data_dir, students=[{}], record_changes=changes)
    run("cascade_deletes")
    assert_rows(run("apply_student_changes").select("student_id"), [(3,)])


def test_rejected_teacher_delete_is_not_retried_without_new_request(
    spark, run, data_dir, output_dir
):
    make_delete = partial(dict, entity="teacher", op="D")
    append_table_files(data_dir, teachers=[{}, {}], courses=[{"teacher_id": 2}])
    append_table_files(
        data_dir, record_changes=[make_delete(teacher_id=1), make_delete(teacher_id=2)]
    )
    run("restrict_teacher_deletes")
    publish_tables(
        spark, output_dir, {"courses": spark.createDataFrame([], SCHEMAS["courses"])}
    )
    assert_rows(run("restrict_teacher_deletes"), [(1, 0, "deleted"), (2, 1, "refused")])
    assert read_stored_ids(spark, output_dir, "teacher") == [2]
    append_table_files(
        data_dir, record_changes=[make_delete(teacher_id=2, change_id=3)]
    )
    assert_rows(run("restrict_teacher_deletes"), [(1, 0, "deleted"), (2, 0, "deleted")])


def test_enrollment_lifecycle_skips_settled_calls_and_deletes_nothing_on_rerun(
    spark, run, data_dir, output_dir
):
    append_table_files(
        data_dir,
        students=[{}] * 4,
        courses=[{"price": 5, "seats": 9}],
        service_calls=[make_enroll_call(1, 1)],
    )
    assert_rows(run("settle_enrollments").select("verdict"), [("low_balance",)])
    append_table_files(
        data_dir, service_calls=[make_enroll_call(2, 1) | {"call_id": 2}]
    )
    for _ in range(2):
        run("enrollment_lifecycle")
        assert read_stored_ids(spark, output_dir, "student") == [1, 3]
