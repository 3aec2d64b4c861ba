"""Export student, teacher and course reports as CSV files that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import instant_text
from campusworks.operators.joins import union_all
from campusworks.plans.records.search import (
    StudentSearch,
    TeacherSearch,
    build_student_listing,
)
from campusworks.sources.exports import export_files
from campusworks.sources.tables import read_table, read_tables


def export_csv(
    spark: SparkSession, reports: dict[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Export each report as a directory of CSV files, globally sorted by its first column."""
    sorted_reports = {name: df.orderBy(df.columns[0]) for name, df in reports.items()}
    return export_files(spark, output_dir, sorted_reports, "csv")


def export_students_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    search: StudentSearch = StudentSearch(),
) -> DataFrame:
    """Export the matching students, excluding notes and digests, and read the export back."""
    listing = build_student_listing(read_table(spark, data_dir, "students"), search)
    report = listing.withColumn("balance", F.col("balance").cast("string"))
    return export_csv(spark, {"students_report": report}, output_dir)["students_report"]


def export_teacher_and_course_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    kinds: Sequence[str] = ("teachers", "courses"),
    search: TeacherSearch = TeacherSearch(),
) -> DataFrame:
    """Export the matching teachers, all courses, or both, and read the exports back as one DataFrame."""
    if not kinds or not set(kinds) <= {"teachers", "courses"}:
        raise ValueError(
            f"Unknown report kinds {list(kinds)}; there are 'teachers' and 'courses'."
        )
    teachers, courses = read_tables(spark, data_dir, "teachers", "courses")
    modified_at = instant_text("modified_at").alias("modified_at")
    reports = {
        "teachers": teachers.filter(search.matches()).select(
            "teacher_id", "teacher_name", modified_at, "note"
        ),
        "courses": courses.select("course_id", "course_name", "price", "seats"),
    }
    exported = export_csv(
        spark, {f"{kind}_report": reports[kind] for kind in kinds}, output_dir
    )

    def normalize_report(kind: str) -> DataFrame:
        df = exported[f"{kind}_report"]
        return df.toDF("record_id", "record_name", *df.columns[2:]).select(
            F.lit(kind).alias("report"), "*"
        )

    return union_all(normalize_report(kind) for kind in kinds)
