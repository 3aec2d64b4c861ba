"""Queries on teachers and their students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.operators.cooccurrence import find_cooccurring_pairs
from campusworks.sources.tables import read_tables


def _get_student_teacher_pairs(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    staffed_courses = courses.filter(F.col("teacher_id").isNotNull())
    return enrollments.join(staffed_courses, "course_id").select(
        "student_id", "teacher_id"
    )


def count_students_per_teacher(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Count distinct students per teacher as ``student_count``. Teachers with no students are omitted."""
    pairs = _get_student_teacher_pairs(courses, enrollments).distinct()
    return pairs.groupBy("teacher_id").agg(F.count("*").alias("student_count"))


def idle_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teachers with no assigned courses."""
    teachers, courses = read_tables(spark, data_dir, "teachers", "courses")
    assigned_teacher_ids = courses.select("teacher_id").distinct()
    return teachers.select("teacher_id", "teacher_name").join(
        assigned_teacher_ids, "teacher_id", "left_anti"
    )


def leading_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teacher with the most students and the one with the most courses; ties go to the lower id."""
    teachers, courses, enrollments = read_tables(
        spark, data_dir, "teachers", "courses", "enrollments"
    )

    def get_top_teacher(metric: str, counts: DataFrame) -> DataFrame:
        teacher_counts = teachers.select("teacher_id", "teacher_name").join(
            counts.toDF("teacher_id", "amount"), "teacher_id"
        )
        return (
            teacher_counts.orderBy(F.desc("amount"), "teacher_id")
            .limit(1)
            .select(F.lit(metric).alias("question"), "*")
        )

    top_by_students = get_top_teacher(
        "most_students", count_students_per_teacher(courses, enrollments)
    )
    return top_by_students.union(
        get_top_teacher("most_courses", courses.groupBy("teacher_id").count())
    )


def teachers_sharing_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pair of teachers who have a student in common, in both directions.

    Pairs are computed on ids in one direction only, then mirrored and joined to the teacher names.
    """
    teachers, courses, enrollments = read_tables(
        spark, data_dir, "teachers", "courses", "enrollments"
    )
    symmetric_pairs = F.stack(F.lit(2), "lower", "higher", "higher", "lower").alias(
        "teacher1_id", "teacher2_id"
    )
    names = teachers.select("teacher_id", "teacher_name")
    return (
        find_cooccurring_pairs(_get_student_teacher_pairs(courses, enrollments))
        .select(symmetric_pairs)
        .join(names.toDF("teacher1_id", "teacher1_name"), "teacher1_id")
        .join(names.toDF("teacher2_id", "teacher2_name"), "teacher2_id")
        .select("teacher1_id", "teacher1_name", "teacher2_id", "teacher2_name")
    )
