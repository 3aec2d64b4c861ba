"""Reports on the evaluation grades recorded for student enrollments."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import NumberLike
from campusworks.functions.grades import (
    FAILING_BAND,
    GRADE_BANDS,
    grade_band,
    aggregate_grade_totals,
    rounded_mean_grade,
    sum_grade_totals,
)
from campusworks.functions.text import full_name
from campusworks.operators.ordering import number_rows
from campusworks.sources.store import publish_tables
from campusworks.sources.tables import read_tables

# Filter value that selects all bands.
ALL_BANDS = "Todos"
HONOURS_MINIMUM = Decimal("7.5")
# Default grade pivot columns, mapped to their course names.
CORE_SUBJECTS = {
    "algebra": "Álgebra",
    "botanica": "Botánica",
    "cartografia": "Cartografía",
    "dibujo": "Dibujo",
}


def _select_student_names(students: DataFrame) -> DataFrame:
    return students.select("student_id", full_name().alias("student_name"))


def compute_enrollment_totals(evaluations: DataFrame) -> DataFrame:
    """Compute grade totals for each ``enrollment_id`` that has evaluations."""
    return evaluations.groupBy("enrollment_id").agg(*aggregate_grade_totals())


def compute_student_totals(
    enrollment_totals: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Aggregate per-enrollment grade totals by student."""
    return (
        enrollment_totals.join(enrollments, "enrollment_id")
        .groupBy("student_id")
        .agg(*sum_grade_totals())
    )


def _read_evaluated_students(spark: SparkSession, data_dir: str) -> DataFrame:
    students, enrollments, evaluations = read_tables(
        spark, data_dir, "students", "enrollments", "evaluations"
    )
    totals = compute_student_totals(compute_enrollment_totals(evaluations), enrollments)
    return _select_student_names(students).join(totals, "student_id")


def _build_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    evaluation_count = F.col("row_count").alias("evaluation_count")
    students = _read_evaluated_students(spark, data_dir)
    return students.select(
        "student_id", "student_name", rounded_mean_grade(), evaluation_count
    )


def _meets_minimum_grade(minimum: NumberLike) -> Column:
    return F.coalesce(F.col("mean_grade") >= F.lit(Decimal(str(minimum))), F.lit(False))


def refresh_grade_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    minimum: NumberLike = HONOURS_MINIMUM,
) -> DataFrame:
    """Recompute and publish each evaluated student's mean grade and evaluation count.

    Safe to run at any time: readers see the previous summary until the new one is complete. Returns the
    published rows with a flag for whether each mean is at least ``minimum``.
    """
    store = publish_tables(
        spark, output_dir, {"grade_summary": _build_grade_summary(spark, data_dir)}
    )
    return store.read("grade_summary").withColumn(
        "reaches_minimum", _meets_minimum_grade(minimum)
    )


def honour_roll(
    spark: SparkSession, data_dir: str, *, minimum: NumberLike = HONOURS_MINIMUM
) -> DataFrame:
    """Rank students whose rounded mean grade is at least ``minimum``, highest first."""
    return number_rows(
        _build_grade_summary(spark, data_dir).filter(_meets_minimum_grade(minimum)),
        [F.desc("mean_grade"), "student_id"],
    )


def student_grade_bands(
    spark: SparkSession, data_dir: str, *, band: str = ALL_BANDS
) -> DataFrame:
    """Return each evaluated student's mean grade and grade band, optionally filtered by ``band``."""
    if band not in (*GRADE_BANDS, FAILING_BAND, ALL_BANDS):
        raise ValueError(f"Unknown grade band {band!r}.")
    students = _read_evaluated_students(spark, data_dir)
    banded = students.select(
        "student_id", "student_name", rounded_mean_grade(), grade_band()
    )
    return banded if band == ALL_BANDS else banded.filter(F.col("band") == band)


def grade_pivot(
    spark: SparkSession, data_dir: str, *, subjects: Mapping[str, str] = CORE_SUBJECTS
) -> DataFrame:
    """Pivot grades to one row per evaluated student, with their highest grade in each subject.

    ``subjects`` maps output column names to exact course names.
    """
    students, enrollments, courses, evaluations = read_tables(
        spark, data_dir, "students", "enrollments", "courses", "evaluations"
    )
    max_grades = evaluations.groupBy("enrollment_id").agg(F.max("grade").alias("best"))
    course_grades = max_grades.join(enrollments, "enrollment_id").join(
        courses, "course_id"
    )
    pivot_columns = [
        F.max(F.when(F.col("course_name") == subject, F.col("best"))).alias(column)
        for column, subject in subjects.items()
    ]
    return _select_student_names(students).join(
        course_grades.groupBy("student_id").agg(*pivot_columns), "student_id"
    )


def grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean grade per student and course, with the teacher. Courses without a teacher are excluded."""
    students, enrollments, courses, teachers, evaluations = read_tables(
        spark, data_dir, "students", "enrollments", "courses", "teachers", "evaluations"
    )
    courses_with_teachers = courses.join(teachers, "teacher_id").select(
        "course_id", "course_name", "teacher_name"
    )
    return (
        compute_enrollment_totals(evaluations)
        .join(enrollments, "enrollment_id")
        .join(_select_student_names(students), "student_id")
        .join(courses_with_teachers, "course_id")
        .select(
            "student_id",
            "course_id",
            "student_name",
            "course_name",
            "teacher_name",
            rounded_mean_grade(),
        )
    )
