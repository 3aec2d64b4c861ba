"""Tests for loading plain CSV sheets. The malformed files are synthetic test data."""

import csv
import io
import random
from decimal import Decimal

import pytest

from campusworks.plans.exchange.imports import import_courses, import_students
from campusworks.plans.exchange.sheets import load_sheets
from campusworks.session import setting
from campusworks.sources.store import Store
from tests.support.compare import assert_rows
from tests.support.data import append_table_files
from tests.support.spies import rows_scanned


@pytest.fixture
def put(tmp_path):
    """Provide a function that writes a sheet and returns the accumulated mapping of sheet type to folder."""
    folders = {}

    def write_sheet(sheet_type, relative_path, content):
        folder = tmp_path / sheet_type
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content.encode())
        folders[sheet_type] = str(folder)
        return folders

    return write_sheet


def test_maps_columns_by_file_header_and_reports_errors(
    spark, data_dir, output_dir, put
):
    put(
        "students",
        "1.csv",
        '\ufefflast_name,x,first_name,last_name\r\n" a,""b""\r\n\\",?,é ,no\r\n\r\nshort',
    )
    put("students", "2.csv", 'student_id\n7\nseven\n5" disk\n')
    folders = put("courses", "3.csv", "seats,price,course_name\n")
    loaded_df = load_sheets(spark, data_dir, folders=folders, output_dir=output_dir)

    header = "last_name,x,first_name,last_name"
    assert_rows(
        loaded_df.select(
            "upload_id",
            "row_no",
            "header_line",
            "student_id",
            "first_name",
            "last_name",
        ),
        [
            (1, 1, header, None, "é ", ' a,"b"\r\n\\'),
            (1, 2, header, None, None, None),
            (1, 3, header, None, None, "short"),
            *[
                (2, row_no, "student_id", cell, None, None)
                for row_no, cell in enumerate(["7", "seven", None], 1)
            ],
        ],
    )
    store = Store(spark, output_dir)
    errors_df = store.read("faulty_sheets").selectExpr(
        "upload_id", "size(missing_columns)", "broken_rows"
    )
    assert_rows(errors_df, [(1, 3, 0), (2, 5, 1)])
    assert_rows(
        store.read("rejected_sheet_rows").select("upload_id", "row_no"),
        [(2, 2), (2, 3)],
    )


def test_loaded_rows_are_imported_and_reruns_load_only_new_files(spark, data_dir, put):
    append_table_files(data_dir, students=[{}], courses=[])
    put("courses", "autumn term.csv", "seats,course_name,price\r\n8,Canto,\r\n")
    for name in ("Eva", "Ian"):
        sheet = f"balance,birthday,street_address,last_name,first_name\n1.5,,Calle 3,Sol,{name}\n"
        load_sheets(
            spark,
            data_dir,
            folders=put("students", f"{name}.csv", sheet),
            output_dir=data_dir,
        )
        students_df = import_students(spark, data_dir, output_dir=data_dir)
        import_courses(spark, data_dir, output_dir=data_dir)
    new_students = [(2, "Eva", Decimal("1.5")), (3, "Ian", Decimal("1.5"))]
    assert_rows(
        students_df.select("student_id", "first_name", "balance"),
        [(1, "Ada", 0), *new_students],
    )
    assert_rows(
        Store(spark, data_dir).read("courses").select("course_name", "seats"),
        [("Canto", 8)],
    )


def test_large_sheet_is_split_across_tasks(spark, task_rows, data_dir, put):
    task_rows(100)
    rng, buffer = random.Random(3), io.StringIO()
    cells = [
        "".join(rng.choices('ab ,"\n\r', k=rng.randint(1, 20))) for _ in range(600)
    ]
    csv.writer(buffer).writerows([cell] for cell in ["course_name", *cells])
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        loaded_df = load_sheets(
            spark, data_dir, folders=put("courses", "1.csv", buffer.getvalue())
        )
    assert_rows(loaded_df.select("row_no", "course_name"), enumerate(cells, 1))


def test_loads_same_named_and_modified_files_but_skips_unchanged_content(
    spark, data_dir, put
):
    append_table_files(data_dir, courses=[])
    for sheets in (
        {"north": "Arpa", "east": "Baile"},
        {"south": "Canto", "north": "Drama", "east": "Baile"},
    ):
        for subdir, course in sheets.items():
            folders = put(
                "courses", f"{subdir}/1.csv", f"seats,course_name,price\n8,{course},\n"
            )
        loaded_df = load_sheets(spark, data_dir, folders=folders, output_dir=data_dir)
        courses_df = import_courses(spark, data_dir, output_dir=data_dir)
    assert loaded_df.select("upload_id", "row_no").distinct().count() == 4
    assert_rows(
        courses_df.select("course_name"), zip(["Arpa", "Baile", "Canto", "Drama"])
    )


def test_small_sheets_in_separate_folders_are_packed_into_fewer_tasks(
    spark, tmp_path, data_dir, put
):
    upload_ids = range(1000)
    for upload_id in upload_ids:
        folders = put(
            "courses",
            f"upload_id={upload_id}/sheet.csv",
            f"course_name\nCanto {upload_id}\n",
        )
    with rows_scanned(spark, tmp_path / "events") as tasks:
        loaded_df = load_sheets(spark, data_dir, folders=folders)
    assert_rows(
        loaded_df.select("upload_id", "course_name"),
        [(upload_id, f"Canto {upload_id}") for upload_id in upload_ids],
    )
    assert len(tasks) < len(upload_ids)
