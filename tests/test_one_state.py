"""Tests that jobs sharing an output directory share state, without losing or reapplying each other's changes."""

import pytest

from campusworks.plans.audit.trails import (
    activity_trends,
    search_activity,
    students_last_updated,
)
from campusworks.sources.schemas import SCHEMAS
from campusworks.sources.store import Store, publish_tables
from tests.support.compare import assert_rows, rows
from tests.support.data import (
    make_arrow_table,
    at_minute,
    append_table_files,
    make_point,
)
from tests.support.options import run_job
from tests.test_exchange import COURSE_ROW, STUDENT_ROW
from tests.test_maintenance import make_student_change
from tests.test_payments import make_enroll_call, make_transfer_call


@pytest.fixture
def run(spark, data_dir, output_dir):
    """Create empty input tables and return a function that runs a job against the shared output directory."""
    append_table_files(data_dir, **{name: [] for name in SCHEMAS})
    return lambda name, **options: run_job(
        name, spark, data_dir, output_dir=output_dir, **options
    )


@pytest.fixture
def stored(spark, output_dir):
    """Return a function that reads the given columns of a table in the output directory."""
    return lambda name, *columns: Store(spark, output_dir).read(name).select(*columns)


def test_transfers_do_not_double_spend_and_import_overwrites_balance(
    run, stored, data_dir
):
    append_table_files(
        data_dir,
        students=[{"balance": 100}, {}],
        service_calls=[make_transfer_call(1, 2, 100)],
    )
    run("settle_transfers")
    append_table_files(
        data_dir, upload_rows=[STUDENT_ROW | {"student_id": 2, "balance": "30"}]
    )
    run("import_students")
    append_table_files(
        data_dir,
        service_calls=[
            make_transfer_call(1, 2, 100) | {"call_id": 2},
            make_transfer_call(2, 1, 31) | {"call_id": 3},
        ],
    )
    assert_rows(
        run("settle_transfers").select("verdict"),
        zip(["accepted", "low_balance", "low_balance"]),
    )
    assert_rows(
        stored("accounts", "student_id", "balance", "sent"), [(1, 0, 100), (2, 30, 0)]
    )


def test_account_preserves_balance_that_overflows_student_column(run, stored, data_dir):
    append_table_files(
        data_dir,
        students=[{"balance": 90_000_000}] * 2,
        service_calls=[make_transfer_call(1, 2, 90_000_000)],
    )
    run("settle_transfers")
    append_table_files(
        data_dir, service_calls=[make_transfer_call(2, 1, 95_000_000) | {"call_id": 2}]
    )
    run("settle_transfers")
    assert_rows(stored("students", "balance"), [(95_000_000,), (85_000_000,)])


def test_mutating_jobs_start_from_stored_tables(spark, run, stored, output_dir):
    tables = {
        "students": [{"balance": 7}, {}],
        "teachers": [{}],
        "courses": [{"seats": 7}],
    }
    tables["enrollments"] = [{"student_id": 1, "course_id": 1, "grade": 7}]
    publish_tables(
        spark,
        output_dir,
        {
            name: spark.createDataFrame(make_arrow_table(name, records))
            for name, records in tables.items()
        },
    )
    for name in (
        "apply_student_changes",
        "bulk_statement_audit",
        "enrollment_lifecycle",
        "restrict_teacher_deletes",
        "update_locations",
        "assign_courses_round_robin",
    ):
        run(name)
    for table, column in (
        ("students", "balance"),
        ("courses", "seats"),
        ("enrollments", "grade"),
    ):
        assert_rows(stored(table, column), [(7,)])
    assert_rows(stored("teachers", "teacher_id"), rows(stored("courses", "teacher_id")))


def test_student_changes_are_idempotent_for_table_and_audit_trail(
    run, stored, data_dir
):
    changes = [
        make_student_change("U", 1, "too early"),
        make_student_change("I", 1, "new", minute=1),
    ]
    append_table_files(data_dir, record_changes=changes)
    for _ in range(2):
        assert_rows(run("apply_student_changes").select("last_name"), [("new",)])
    assert_rows(stored("student_audit", "change_id"), [(2,)])


def test_audit_trail_records_payments_and_location_updates_idempotently(
    spark, run, stored, data_dir, output_dir
):
    locate_call = {"service": "locate", "student_id": 3, **make_point(1, 2)}
    append_table_files(
        data_dir,
        students=[{"balance": 9}] * 4,
        courses=[{"price": 2, "seats": 1}] * 2,
        upload_rows=[COURSE_ROW],
    )
    append_table_files(
        data_dir,
        service_calls=[
            make_transfer_call(1, 2, 4),
            make_enroll_call(1, 1),
            make_enroll_call(2, 2),
            locate_call,
        ],
    )
    for _ in range(2):
        activity_df = run("track_record_activity", run_time=at_minute(0))
    courses_df = activity_df.filter("table_name = 'courses'").select(
        "record_id", "seats", "audit_rows", "last_updated"
    )
    assert_rows(courses_df, [(1, 0, 1, at_minute(120)), (3, None, 1, at_minute(60))])

    last_updated_df = students_last_updated(spark, data_dir, trail_dir=output_dir).drop(
        "last_name"
    )
    assert_rows(
        last_updated_df,
        [
            (1, 3, at_minute(120)),
            (2, 13, at_minute(120)),
            (3, 9, at_minute(180)),
            (4, 9, None),
        ],
    )
    assert (
        search_activity(spark, data_dir, words="payments", trail_dir=output_dir).count()
        == 5
    )
    trends_df = (
        activity_trends(spark, data_dir, trail_dir=output_dir)
        .filter("panel = 'operation'")
        .drop("panel")
    )
    assert_rows(trends_df, [("D", 1), ("I", 2), ("U", 5)])
    assert_rows(
        stored("maintenance_audit", "record_id", "geom").dropna(),
        [(3, make_point(1, 2))],
    )


def test_school_records_stream_and_batch_jobs_preserve_each_others_updates(
    run, stored, data_dir
):
    append_table_files(
        data_dir,
        students=[{"balance": 10}, {}],
        service_calls=[make_transfer_call(1, 2, 1)],
    )
    run("settle_transfers")
    append_table_files(
        data_dir, service_calls=[make_transfer_call(1, 2, 2) | {"call_id": 2}]
    )
    run("stream_school_records")
    run("settle_transfers")
    assert_rows(stored("students", "balance"), [(7,), (3,)])
