"""Statistics dashboard and charts. Grouping is by name, so courses or teachers that share a name are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.grades import (
    aggregate_grade_totals,
    rounded_mean_grade,
    sum_grade_totals,
)
from campusworks.functions.labels import first_matching_label
from campusworks.operators.joins import union_all
from campusworks.operators.ordering import number_rows, top_k
from campusworks.sources.store import Store
from campusworks.sources.tables import read_tables

# Label for a rolled-up dimension in subtotal rows.
SUBTOTAL_LABEL = "TOTAL"


def _totals_by_course_id(enrollments: DataFrame) -> DataFrame:
    return enrollments.groupBy("course_id").agg(*aggregate_grade_totals())


def _totals_by_course_name(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    totals = (
        courses.join(_totals_by_course_id(enrollments), "course_id", "left")
        .groupBy("course_name")
        .agg(*sum_grade_totals())
    )
    return totals.select(
        "course_name", F.col("row_count").alias("enrolled"), rounded_mean_grade()
    )


def grade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrollment counts and mean grades by course name and teacher name, with all subtotals.

    ``group_level`` identifies the grouping set, so a course named TOTAL is not mistaken for a subtotal.
    """
    enrollments, courses, teachers = read_tables(
        spark, data_dir, "enrollments", "courses", "teachers"
    )
    courses_with_teachers = courses.join(teachers, "teacher_id").select(
        "course_id", "course_name", "teacher_name"
    )
    # Cubing empty input yields no rows. A dummy row forces the grand total and is filtered out of the other levels.
    cube_input = union_all(
        [
            _totals_by_course_id(enrollments).join(courses_with_teachers, "course_id"),
            spark.range(1, numPartitions=1),
        ]
    )
    group_level = F.lit(["both", "course", "teacher", "all"])[
        F.grouping_id().cast("int")
    ].alias("group_level")
    cube = cube_input.cube("course_name", "teacher_name").agg(
        group_level, *sum_grade_totals()
    )
    return (
        cube.filter((F.col("row_count") > 0) | (F.col("group_level") == "all"))
        .fillna(SUBTOTAL_LABEL, ["course_name", "teacher_name"])
        .withColumnRenamed("row_count", "enrolled")
        .select(
            "group_level",
            "course_name",
            "teacher_name",
            rounded_mean_grade(),
            "enrolled",
        )
    )


def course_ranking_charts(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` course names for two charts: by enrollment count and, if they have students, by mean grade."""
    course_totals = _totals_by_course_name(
        *read_tables(spark, data_dir, "courses", "enrollments")
    )
    charts = {
        "enrollment": top_k(course_totals, [F.desc("enrolled"), "course_name"], k),
        "grade": top_k(
            course_totals.filter(F.col("enrolled") > 0),
            [F.desc_nulls_last("mean_grade"), "course_name"],
            k,
        ),
    }
    return union_all(
        ranking.select(F.lit(chart).alias("chart"), "row_no", *course_totals.columns)
        for chart, ranking in charts.items()
    )


def build_enrollment_rollup(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Count enrollments per course name, numbered in name order, followed by a grand total with a null label."""
    course_counts = (
        _totals_by_course_name(courses, enrollments)
        .select("course_name", "enrolled")
        .toDF("label", "amount")
    )
    grand_total = course_counts.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")
    )
    return number_rows(
        union_all([course_counts, grand_total]), [F.asc_nulls_last("label")]
    )


def count_students_by_balance_band(students: DataFrame) -> DataFrame:
    """Count students per balance band, omitting empty bands."""
    balance = F.col("balance")
    # Dashboard balance bands, in ascending order.
    bands = {
        "Negativo": balance < 0,
        "0-1000": balance <= 1000,
        "1001-5000": balance <= 5000,
    }
    label = first_matching_label(bands, otherwise="Más de 5000").alias("label")
    return top_k(
        students.groupBy(label).agg(F.count("*").alias("amount")),
        ["label"],
        len(bands) + 1,
    )


def top_teachers_by_courses(
    teachers: DataFrame, courses: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` teacher names by course count."""
    course_counts = teachers.join(
        courses.groupBy("teacher_id").count(), "teacher_id", "left"
    )
    amount = F.coalesce(F.sum("count"), F.lit(0)).alias("amount")
    return top_k(
        course_counts.groupBy(F.col("teacher_name").alias("label")).agg(amount),
        [F.desc("amount"), "label"],
        k,
    )


def statistics_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_teachers: int = 5,
) -> DataFrame:
    """Publish the four dashboard panels atomically and return all except the grade cube.

    The panels are enrollments per course name, students per balance band, top teachers by course count,
    and the grade cube.
    """
    courses, enrollments, students, teachers = read_tables(
        spark, data_dir, "courses", "enrollments", "students", "teachers"
    )
    store = Store(spark, output_dir)
    with store.release() as release:
        release.replace("panel_grade_cube", grade_cube(spark, data_dir))
        release.replace("panel_balances", count_students_by_balance_band(students))
        release.replace(
            "panel_top_teachers",
            top_teachers_by_courses(teachers, courses, top_teachers),
        )
        release.replace(
            "panel_enrollments", build_enrollment_rollup(courses, enrollments)
        )
    return union_all(
        store.read(f"panel_{panel}").select(
            F.lit(panel).alias("panel"), "row_no", "label", "amount"
        )
        for panel in ("enrollments", "balances", "top_teachers")
    )
