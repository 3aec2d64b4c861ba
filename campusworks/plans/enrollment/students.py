"""Queries on students and their enrollments. Rankings break ties by the lower id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import DateLike, age_in_years
from campusworks.operators.ordering import number_rows, top_k
from campusworks.operators.overlaps import find_top_overlaps
from campusworks.plans.term import CENSUS_DAY
from campusworks.sources.tables import read_tables

_STUDENT_NAME_COLUMNS = ("student_id", "first_name", "last_name")


def _read_enrolled_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students enrolled in at least one course, with their ``course_count``."""
    students, enrollments = read_tables(spark, data_dir, "students", "enrollments")
    return students.join(
        enrollments.groupBy("student_id").agg(F.count("*").alias("course_count")),
        "student_id",
    )


def busiest_students(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` students by course count."""
    course_counts = _read_enrolled_students(spark, data_dir).select(
        *_STUDENT_NAME_COLUMNS, "course_count"
    )
    return top_k(course_counts, [F.desc("course_count"), "student_id"], k)


def unenrolled_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students with no enrollments."""
    students, enrollments = read_tables(spark, data_dir, "students", "enrollments")
    return students.select(*_STUDENT_NAME_COLUMNS).join(
        enrollments.select("student_id").distinct(), "student_id", "left_anti"
    )


def enrollments_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all street addresses by the total enrollments of the students who live there."""
    by_address = _read_enrolled_students(spark, data_dir).groupBy("street_address")
    totals = by_address.agg(F.sum("course_count").alias("enrolled"))
    return number_rows(totals, [F.desc("enrolled"), "street_address"])


def age_load_correlation(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = CENSUS_DAY
) -> DataFrame:
    """Compute the Pearson correlation of age and course count for enrolled students with a non-null birthday.

    The coefficient is null if either variable has zero variance.
    """
    students = _read_enrolled_students(spark, data_dir).filter(
        F.col("birthday").isNotNull()
    )
    age = age_in_years(F.col("birthday"), as_of)
    course_count = F.col("course_count")
    # Compare min and max, since merging partitions leaves floating-point error in a stddev that should be zero.
    has_variance = (F.min(age) < F.max(age)) & (
        F.min(course_count) < F.max(course_count)
    )
    correlation = F.when(
        has_variance,
        F.try_divide(
            F.covar_pop(age, course_count),
            F.stddev_pop(age) * F.stddev_pop(course_count),
        ),
    )
    return students.agg(
        F.count("*").alias("student_count"), correlation.alias("correlation")
    )


def students_repeating_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students who take two or more courses from the same teacher."""
    students, enrollments, courses = read_tables(
        spark, data_dir, "students", "enrollments", "courses"
    )
    staffed_enrollments = enrollments.join(
        courses.filter(F.col("teacher_id").isNotNull()), "course_id"
    )
    pairs = staffed_enrollments.groupBy("student_id", "teacher_id").agg(
        (F.min("course_id") < F.max("course_id")).alias("several")
    )
    return students.select(*_STUDENT_NAME_COLUMNS).join(
        pairs.filter("several"), "student_id", "left_semi"
    )


def classmate_pairs(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` student pairs by shared course count. All courses are included, regardless of size."""
    students, enrollments = read_tables(spark, data_dir, "students", "enrollments")
    memberships = enrollments.select("student_id", "course_id").join(
        students, "student_id", "left_semi"
    )
    return find_top_overlaps(memberships, k).toDF(
        "student_a", "student_b", "common_courses", "row_no"
    )
