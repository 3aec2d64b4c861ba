"""Queries on course size and composition. Rankings break ties by the lower id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import all_of, equals_number
from campusworks.functions.dates import DateLike, age_in_years
from campusworks.functions.grades import aggregate_grade_totals, mean_grade
from campusworks.functions.numbers import integer_divide
from campusworks.operators.changelog import INSERT, UPDATE
from campusworks.operators.ordering import top_k
from campusworks.plans.enrollment.teachers import count_students_per_teacher
from campusworks.plans.term import CENSUS_DAY
from campusworks.sources.tables import read_tables


def compute_course_sizes(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add each course's enrollment count as ``enrolled``, using 0 for empty courses."""
    sizes = enrollments.groupBy("course_id").agg(F.count("*").alias("enrolled"))
    return courses.join(sizes, "course_id", "left").fillna({"enrolled": 0})


def _compute_course_age_stats(
    spark: SparkSession, data_dir: str, as_of: DateLike
) -> DataFrame:
    courses, enrollments, students = read_tables(
        spark, data_dir, "courses", "enrollments", "students"
    )
    ages = students.select(
        "student_id", age_in_years(F.col("birthday"), as_of).alias("age")
    )
    by_course = enrollments.join(ages, "student_id").groupBy("course_id")
    age_stats = by_course.agg(
        F.avg("age").alias("mean_age"), (F.max("age") - F.min("age")).alias("age_range")
    )
    return courses.select("course_id", "course_name").join(age_stats, "course_id")


def mean_age_by_course(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = CENSUS_DAY
) -> DataFrame:
    """Compute the mean student age for each non-empty course, from ages in whole years."""
    return _compute_course_age_stats(spark, data_dir, as_of).drop("age_range")


def widest_age_range_course(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = CENSUS_DAY
) -> DataFrame:
    """Find the course with the largest age gap between its oldest and youngest students."""
    age_ranges = _compute_course_age_stats(spark, data_dir, as_of).drop("mean_age")
    return age_ranges.orderBy(F.desc_nulls_last("age_range"), "course_id").limit(1)


def course_mean_grades(
    spark: SparkSession, data_dir: str, *, course_id: int | None = None
) -> DataFrame:
    """Compute the count and mean of final grades for one course, or for every course."""
    courses, enrollments = read_tables(spark, data_dir, "courses", "enrollments")
    selected_courses = courses.filter(
        all_of(equals_number(F.col("course_id"), course_id))
    )
    totals = selected_courses.join(
        enrollments.groupBy("course_id").agg(*aggregate_grade_totals()),
        "course_id",
        "left",
    )
    return totals.select(
        "course_id", "course_name", "grade_count", mean_grade()
    ).fillna({"grade_count": 0})


def course_size_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest course, which must have students, and the smallest, which may be empty."""
    sizes = compute_course_sizes(
        *read_tables(spark, data_dir, "courses", "enrollments")
    )
    sizes = sizes.select("course_id", "course_name", "enrolled")
    largest = (
        sizes.orderBy(F.desc("enrolled"), "course_id")
        .limit(1)
        .filter(F.col("enrolled") > 0)
    )
    smallest = sizes.orderBy("enrolled", "course_id").limit(1)
    return largest.select(F.lit("largest").alias("question"), "*").union(
        smallest.select(F.lit("smallest"), "*")
    )


def students_per_teacher_by_course(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` courses by student-teacher ratio. Courses with no teacher get a null ratio and sort last."""
    sizes = compute_course_sizes(
        *read_tables(spark, data_dir, "courses", "enrollments")
    ).filter(F.col("enrolled") > 0)
    ratio = integer_divide(
        F.col("enrolled"), F.col("teacher_id").isNotNull().cast("long")
    )
    ratios = sizes.select(
        "course_id", "course_name", ratio.alias("students_per_teacher")
    )
    return top_k(ratios, [F.desc_nulls_last("students_per_teacher"), "course_id"], k)


def multi_teacher_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courses that have been assigned to more than one teacher, and count them.

    A course has one teacher at a time, so historical assignments come from the change log.
    """
    courses, changes = read_tables(spark, data_dir, "courses", "record_changes")
    course_changes = changes.filter(
        (F.col("entity") == "course") & F.col("op").isin(INSERT, UPDATE)
    )
    assignments = courses.select("course_id", "teacher_id").union(
        course_changes.select("course_id", "teacher_id")
    )
    counts = (
        assignments.dropna()
        .groupBy("course_id")
        .agg(F.count_distinct("teacher_id").alias("teacher_count"))
    )
    reassigned_courses = counts.filter(F.col("teacher_count") > 1)
    return reassigned_courses.withColumn(
        "total_rows", reassigned_courses.agg(F.count("*")).scalar()
    )


def enrollment_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrollment KPIs: percentage of students enrolled, mean students per teacher, and course size metrics."""
    students, teachers, courses, enrollments = read_tables(
        spark, data_dir, "students", "teachers", "courses", "enrollments"
    )
    enrolled_students = enrollments.agg(F.count_distinct("student_id")).scalar()
    total_students = students.agg(F.count("*")).scalar()
    teacher_loads = count_students_per_teacher(courses, enrollments).join(
        teachers, "teacher_id", "left_semi"
    )
    size_stats = compute_course_sizes(courses, enrollments).agg(
        F.count_if(F.col("enrolled") == 0).alias("empty_courses"),
        F.avg("enrolled").alias("mean_students_per_course"),
    )
    return size_stats.select(
        F.try_divide(enrolled_students * 100, total_students).alias(
            "enrolled_percentage"
        ),
        teacher_loads.agg(F.avg("student_count"))
        .scalar()
        .alias("mean_students_per_teacher"),
        "*",
    )
