"""Tests for the outputs and options of the load, import and export jobs."""

import csv
import json
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from campusworks.plans.exchange.adhoc import adhoc_sql_to_json
from campusworks.plans.exchange.bulk_load import load_school_tables
from campusworks.plans.exchange.exports import (
    export_students_csv,
    export_teacher_and_course_reports,
)
from campusworks.plans.exchange.imports import (
    import_courses,
    import_students,
    validate_student_uploads,
)
from campusworks.sources.formats import write_files
from campusworks.sources.store import Store
from tests.support.compare import assert_rows
from tests.support.data import make_arrow_table, append_table_files, make_point

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
STUDENT_ROW = {
    "sheet_kind": "students",
    "header_line": "first_name,last_name,street_address,birthday,balance",
    "first_name": " Eva ",
    "last_name": "Sol",
    "street_address": 'Calle "A", 1',
    "balance": "1.005",
}
COURSE_ROW = {
    "sheet_kind": "courses",
    "header_line": "seats,price,course_name",
    "course_name": "Canto",
}


def test_load_cascades_rejections_and_fills_missing_columns(
    spark, data_dir, output_dir
):
    append_table_files(
        data_dir,
        teachers=[{"teacher_name": "x" * 256}, {}],
        students=[{}],
        enrollments=[
            {"student_id": 1, "course_id": 1},
            {"student_id": 1, "course_id": 2},
        ],
        evaluations=[{"enrollment_id": 1}, {"enrollment_id": 2}, {}],
    )
    projected_courses = make_arrow_table("courses", [{"teacher_id": 1}, {}]).select(
        ["course_id", "teacher_id", "course_name"]
    )
    pq.write_table(projected_courses, Path(data_dir, "courses.parquet"))
    for _ in range(2):
        load_school_tables(spark, data_dir, output_dir=output_dir)

    store = Store(spark, output_dir)
    assert_rows(
        store.read("courses").select("course_id", "seats", "price", "modified_at"),
        [(2, 50, None, NEW_YEAR)],
    )
    assert_rows(
        store.read("rejected_teachers").select("reason"), [("teacher_name: too_long",)]
    )
    assert_rows(
        store.read("rejected_evaluations").select("evaluation_id", "reason"),
        [(1, "enrollment_id: unknown")],
    )
    assert_rows(store.read("evaluations").select("evaluation_id"), [(2,), (3,)])


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_student_import_preserves_other_columns_and_reports_counts(
    spark, data_dir, output_dir, tmp_path, file_format
):
    append_table_files(
        data_dir,
        students=[
            {"student_id": 5, "birthday": date(2000, 1, 1), "geom": make_point(1, 2)}
        ],
    )
    uploads = [
        STUDENT_ROW | {"student_id": 5},
        STUDENT_ROW,
        STUDENT_ROW | {"balance": "1,5"},
    ]
    source_options = {
        "uploads_dir": str(tmp_path / "uploads"),
        "uploads_format": file_format,
    }
    write_files(
        spark.createDataFrame(make_arrow_table("upload_rows", uploads)),
        *source_options.values(),
    )
    import_students(spark, data_dir, output_dir=output_dir, **source_options)

    store = Store(spark, output_dir)
    students_df = store.read("students").select(
        "student_id", "first_name", "birthday", "balance", "geom", "modified_at"
    )
    amount = Decimal("1.01")
    assert_rows(
        students_df,
        [
            (5, "Eva", None, amount, make_point(1, 2), None),
            (6, "Eva", None, amount, None, NEW_YEAR),
        ],
    )
    assert_rows(store.read("student_import_counts"), [(2, 1, 0)])
    assert_rows(
        store.read("rejected_student_rows").select("row_id", "reason"),
        [(3, "bad_balance")],
    )


def test_dry_run_preserves_raw_values_of_rejected_rows(spark, data_dir, output_dir):
    append_table_files(
        data_dir, upload_rows=[STUDENT_ROW, STUDENT_ROW | {"birthday": "2003-02-29"}]
    )
    validate_student_uploads(spark, data_dir, output_dir=output_dir)
    rejected_df = Store(spark, output_dir).read("rejected_student_rows")
    assert_rows(
        rejected_df.select("first_name", "birthday", "reason"),
        [(" Eva ", "2003-02-29", "bad_birthday")],
    )


def test_one_invalid_course_row_fails_entire_upload(spark, data_dir, output_dir):
    uploads = [
        COURSE_ROW,
        COURSE_ROW | {"seats": "many"},
        COURSE_ROW | {"upload_id": 2, "seats": "8"},
    ]
    append_table_files(data_dir, courses=[{"course_id": 7}], upload_rows=uploads)
    import_courses(spark, data_dir, output_dir=output_dir)
    store = Store(spark, output_dir)
    courses_df = store.read("courses").select("course_id", "course_name", "seats")
    assert_rows(courses_df, [(7, "Dibujo", None), (8, "Canto", 8)])
    assert_rows(store.read("failed_uploads"), [(1, 1)])
    assert_rows(
        store.read("rejected_course_rows").select("row_id", "reason"),
        [(2, "bad_seats")],
    )


@pytest.mark.usefixtures("many_partitions")
def test_export_writes_standard_csv_sorted_by_id_and_overwrites_on_rerun(
    spark, data_dir, output_dir
):
    address = ' "A",\\\n1 '
    append_table_files(
        data_dir,
        students=[{"student_id": -i, "street_address": address} for i in range(40)],
    )
    assert export_students_csv(spark, data_dir, output_dir=output_dir).count() == 40
    export_students_csv(spark, data_dir, output_dir=output_dir)

    exported_rows = []
    for path in sorted(Path(output_dir, "students_report").rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            exported_rows += [
                (row["student_id"], row["street_address"], row["balance"])
                for row in csv.DictReader(file)
            ]
    assert exported_rows == [
        (str(student_id), address, "0.00") for student_id in range(-39, 1)
    ]


def test_unknown_report_kind_raises(spark, data_dir):
    with pytest.raises(ValueError, match="Unknown report kinds"):
        export_teacher_and_course_reports(spark, data_dir, kinds=["janitors"])


def test_adhoc_sql_prevents_parameter_injection_and_writes_null_fields(
    spark, data_dir, output_dir
):
    # A sample SQL injection payload, which must only match a name equal to this literal string.
    payload = "' OR 1 = 1 --"
    append_table_files(data_dir, teachers=[{}, {"teacher_name": payload}])
    statement = "SELECT teacher_id, note FROM teachers WHERE teacher_name = :name"
    adhoc_sql_to_json(
        spark,
        data_dir,
        output_dir=output_dir,
        statement=statement,
        parameters={"name": payload},
    )
    lines = [
        line
        for path in Path(output_dir, "query_result").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"teacher_id": 2, "note": None}]


def test_import_accepts_crlf_line_endings(spark, data_dir, tmp_path):
    append_table_files(data_dir, courses=[])
    uploads = make_arrow_table("upload_rows", [COURSE_ROW | {"seats": "8"}])
    (uploads_dir := tmp_path / "uploads").mkdir()
    with (uploads_dir / "rows.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [uploads.column_names, uploads.to_pylist()[0].values()]
        )
    outcomes_df = import_courses(
        spark, data_dir, uploads_dir=str(uploads_dir), uploads_format="csv"
    )
    assert_rows(outcomes_df, [(1, 1, "loaded", 1, "Canto", None, 8)])


def test_imports_are_idempotent(spark, data_dir, output_dir):
    append_table_files(
        data_dir, students=[], courses=[], upload_rows=[STUDENT_ROW, COURSE_ROW]
    )
    for job in (import_students, import_courses) * 2:
        job(spark, data_dir, output_dir=output_dir)
    store = Store(spark, output_dir)
    assert [
        store.read(name).count()
        for name in ("students", "courses", "maintenance_audit")
    ] == [1, 1, 2]
    assert_rows(
        store.read("student_import_counts").union(store.read("course_import_counts")),
        [(0, 0, 1)] * 2,
    )


def test_rejected_uploads_can_be_resubmitted_as_new_rows_with_same_upload_id(
    spark, data_dir, output_dir
):
    append_table_files(data_dir, students=[], courses=[])
    invalid_uploads = [
        STUDENT_ROW | {"balance": "much"},
        COURSE_ROW,
        COURSE_ROW | {"seats": "many"},
    ]
    for first_id, uploads in (
        (1, invalid_uploads),
        (4, [STUDENT_ROW, COURSE_ROW, COURSE_ROW]),
    ):
        append_table_files(
            data_dir,
            upload_rows=[
                row | {"row_id": row_id} for row_id, row in enumerate(uploads, first_id)
            ],
        )
        students_df, courses_df = (
            job(spark, data_dir, output_dir=output_dir)
            for job in (import_students, import_courses)
        )
    assert_rows(students_df.select("outcome"), [("inserted",)])
    assert_rows(
        courses_df.select("row_id", "outcome"),
        [(2, "rolled_back"), (3, "bad"), (5, "loaded"), (6, "loaded")],
    )


def test_course_upload_corrected_in_place_loads_only_when_all_rows_are_valid(
    spark, tmp_path, output_dir
):
    for attempt, (seats, expected_count) in enumerate(
        [(("x", "y"), 0), (("1", "y"), 0), (("1", "2"), 2)]
    ):
        input_dir = append_table_files(
            tmp_path / str(attempt),
            courses=[],
            upload_rows=[COURSE_ROW | {"seats": n} for n in seats],
        )
        assert (
            import_courses(spark, input_dir, output_dir=output_dir)
            .filter("outcome = 'loaded'")
            .count()
            == expected_count
        )
