"""Course catalog and course search."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import NumberLike, all_of, contains, equals_number
from campusworks.functions.grades import aggregate_grade_totals, mean_grade
from campusworks.functions.json_members import get_member_json, get_member_text
from campusworks.operators.paging import paginate
from campusworks.sources.tables import read_tables


def _filter_courses_with_teachers(
    courses: DataFrame, teachers: DataFrame, *criteria: Column | None
) -> DataFrame:
    return courses.join(
        teachers.select("teacher_id", "teacher_name"), "teacher_id"
    ).filter(all_of(*criteria))


def course_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    course_name: str | None = None,
    teacher_name: str | None = None,
    price: NumberLike | None = None,
    seats: int | None = None,
    language: str = "esp",
    page: int | None = None,
) -> DataFrame:
    """List courses with their teacher, price, seats, translated name and mean grade.

    All filters are optional, and names match by substring. Courses without a teacher are not offered and are
    excluded. Courses without students are kept with a null mean. Returns all pages unless ``page`` is set.
    """
    courses, teachers, enrollments = read_tables(
        spark, data_dir, "courses", "teachers", "enrollments"
    )
    matches = _filter_courses_with_teachers(
        courses,
        teachers,
        contains(F.col("course_name"), course_name),
        contains(F.col("teacher_name"), teacher_name),
        equals_number(F.col("price"), price),
        equals_number(F.col("seats"), seats),
    )
    output_columns = ["course_id", "course_name", "teacher_name", "price", "seats"]
    paginated = paginate(
        matches.select(*output_columns, "translations"), ["course_id"], page
    )
    if page is not None:
        enrollments = enrollments.join(paginated, "course_id", "left_semi")
    grade_totals = enrollments.groupBy("course_id").agg(*aggregate_grade_totals())
    translated_name = get_member_text(F.col("translations"), language).alias(
        "translated_name"
    )
    return paginated.join(grade_totals, "course_id", "left").select(
        *output_columns, translated_name, mean_grade(), "page_no", "total_rows"
    )


def course_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    course_name: str | None = None,
    teacher_name: str | None = None,
    language: str = "eng",
    page: int | None = None,
) -> DataFrame:
    """Search courses by substrings of the course name and teacher name.

    The translation is returned as a JSON value so that clients can embed it in their own JSON.
    """
    courses, teachers = read_tables(spark, data_dir, "courses", "teachers")
    matches = _filter_courses_with_teachers(
        courses,
        teachers,
        contains(F.col("course_name"), course_name),
        contains(F.col("teacher_name"), teacher_name),
    )
    output_columns = ["course_id", "course_name", "teacher_name"]
    translation = get_member_json(F.col("translations"), language).alias(
        "translation_json"
    )
    paginated = paginate(
        matches.select(*output_columns, "translations"), ["course_id"], page
    )
    return paginated.select(*output_columns, translation, "page_no")
