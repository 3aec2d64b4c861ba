"""Tests for reports on a small dataset, using hand-computed results that cover ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from campusworks.jobs import JOBS
from campusworks.sources.store import Store
from tests.support.compare import assert_rows
from tests.support.data import append_table_files

EXPECTED = {
    "busiest_students": [
        (1, "Ada", "Paz", 2, 1),
        (2, "Ada", "Paz", 2, 2),
        (3, "Ada", "Paz", 1, 3),
    ],
    "classmate_pairs": [(1, 2, 1, 1), (1, 3, 1, 2)],
    "course_size_extremes": [("largest", 1, "A", 2), ("smallest", 4, "D", 0)],
    "enrollment_indicators": [(75.0, 2.0, 1, 1.25)],
    "idle_teachers": [(3, "Val")],
    "leading_teachers": [("most_students", 1, "Teo", 2), ("most_courses", 1, "Teo", 2)],
    "mean_age_by_course": [(1, "A", 20.0), (2, "B", 20.0), (3, "C", 20.0)],
    "refresh_grade_summary": [
        (1, "Ada Paz", 9, 2, True),
        (2, "Ada Paz", 5, 2, False),
        (3, "Ada Paz", None, 1, False),
    ],
    "student_grade_bands": [
        (1, "Ada Paz", 9, "Notable"),
        (2, "Ada Paz", 5, "Aprobado"),
        (3, "Ada Paz", None, "Suspendido"),
    ],
    "students_per_teacher_by_course": [
        (1, "A", 2, 1),
        (2, "B", 2, 2),
        (3, "C", None, 3),
    ],
    "teachers_sharing_students": [(1, "Teo", 2, "Uma"), (2, "Uma", 1, "Teo")],
    "unenrolled_students": [(4, "Ada", "Paz")],
    "widest_age_range_course": [(1, "A", 0)],
}


@pytest.fixture(scope="module")
def school(tmp_path_factory):
    """Write a small school dataset and return its directory.

    Courses 1 and 2 tie for the most students, course 3 has no teacher and course 4 has no students.
    Student 4 has no enrollments.
    """
    students = [
        (date(2005, 2, 28), 0),
        (date(2004, 2, 29), 1000),
        (None, "1000.01"),
        (date(2000, 1, 1), "-0.01"),
    ]
    courses = [(1, "A"), (2, "B"), (None, "C"), (1, "D")]
    enrollments = [(1, 1, 5), (2, 1, "5.01"), (1, 2, None), (3, 2, None), (2, 3, 9)]
    evaluations = [(1, 9), (3, "8.99"), (2, 5), (5, None), (4, None)]
    return append_table_files(
        tmp_path_factory.mktemp("school"),
        teachers=[{"teacher_name": name} for name in ("Teo", "Uma", "Val")],
        students=[
            {"birthday": birthday, "balance": balance} for birthday, balance in students
        ],
        courses=[
            {"teacher_id": teacher_id, "course_name": name}
            for teacher_id, name in courses
        ],
        enrollments=[
            dict(zip(("student_id", "course_id", "grade"), row)) for row in enrollments
        ],
        evaluations=[
            {"enrollment_id": enrollment_id, "grade": grade}
            for enrollment_id, grade in evaluations
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, school, name):
    assert_rows(JOBS[name](spark, school), EXPECTED[name])


def test_dashboard_returns_panels_and_publishes_grade_cube(spark, school, output_dir):
    panels = {
        "enrollments": [("A", 2), ("B", 2), ("C", 1), ("D", 0), (None, 5)],
        "balances": [("0-1000", 2), ("1001-5000", 1), ("Negativo", 1)],
        "top_teachers": [("Teo", 2), ("Uma", 1), ("Val", 0)],
    }
    expected_rows = [
        (panel, row_no, *row)
        for panel, rows in panels.items()
        for row_no, row in enumerate(rows, 1)
    ]
    assert_rows(
        JOBS["statistics_dashboard"](spark, school, output_dir=output_dir),
        expected_rows,
    )

    mean_grade = Decimal("5.01")
    expected_cube = [("all", "TOTAL", "TOTAL", mean_grade, 4)]
    for course, teacher, grade in (("A", "Teo", mean_grade), ("B", "Uma", None)):
        levels = [
            ("both", course, teacher),
            ("course", course, "TOTAL"),
            ("teacher", "TOTAL", teacher),
        ]
        expected_cube += [(*level, grade, 2) for level in levels]
    assert_rows(Store(spark, output_dir).read("panel_grade_cube"), expected_cube)


def test_sales_drift_detects_missing_insert_and_changed_sale_day(spark, data_dir):
    def make_row_image(day, units):
        return day, Decimal(10 * units), units, Decimal(units)

    changes = [
        (1, "I", None, make_row_image(1, 2)),
        (1, "U", make_row_image(1, 2), make_row_image(2, 2)),
        (2, "U", make_row_image(3, 4), make_row_image(3, 5)),
    ]
    columns = ("sale_id", "op", "before_image", "after_image")
    append_table_files(
        data_dir, sales_changes=[dict(zip(columns, change)) for change in changes]
    )
    expected = [
        (1, 0, 0, 0, 20, 2, 2),
        (2, 20, 2, 2, -20, -2, -2),
        (3, 50, 5, 5, -40, -4, -4),
    ]
    assert_rows(JOBS["shop_sales_drift"](spark, data_dir), expected)
