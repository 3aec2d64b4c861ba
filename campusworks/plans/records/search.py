"""Search criteria and jobs for students, teachers and enrollments.

Each search is a dataclass of optional filters; with none set, it matches every row. The jobs
apply no filters by default and return all pages unless a specific page is requested.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import (
    NumberLike,
    all_of,
    bounds_if_complete,
    contains,
    in_date_range,
    equals_number,
    in_timestamp_range,
)
from campusworks.functions.dates import DateLike, TimestampLike, instant_text
from campusworks.operators.joins import union_all
from campusworks.operators.paging import paginate
from campusworks.sources.tables import read_table

# Placeholder for the private note in student listings.
HIDDEN_NOTE = "********"


@dataclass(frozen=True)
class StudentSearch:
    """Student search criteria. A range with a missing bound is ignored unless ``open_ranges`` is set."""

    first_name: str | None = None
    last_name: str | None = None
    street_address: str | None = None
    balance: NumberLike | None = None
    birthday_fragment: str | None = None
    born_from: DateLike | None = None
    born_to: DateLike | None = None
    modified_from: TimestampLike | None = None
    modified_to: TimestampLike | None = None
    open_ranges: bool = False

    def matches(self) -> Column:
        """Return a predicate for students that meet all criteria."""
        birthday_bounds = (self.born_from, self.born_to)
        modified_bounds = (self.modified_from, self.modified_to)
        if not self.open_ranges:
            birthday_bounds = bounds_if_complete(*birthday_bounds)
            modified_bounds = bounds_if_complete(*modified_bounds)
        return all_of(
            in_date_range(F.col("birthday"), *birthday_bounds),
            in_timestamp_range(F.col("modified_at"), *modified_bounds),
            equals_number(F.col("balance"), self.balance),
            contains(F.col("first_name"), self.first_name),
            contains(F.col("last_name"), self.last_name),
            contains(F.col("street_address"), self.street_address),
            contains(F.col("birthday"), self.birthday_fragment),
        )


@dataclass(frozen=True)
class TeacherSearch:
    """Teacher search criteria. The timestamp range is ignored unless both bounds are set."""

    teacher_id: NumberLike | None = None
    teacher_name: str | None = None
    modified_from: TimestampLike | None = None
    modified_to: TimestampLike | None = None

    def matches(self) -> Column:
        """Return a predicate for teachers that meet all criteria."""
        return all_of(
            equals_number(F.col("teacher_id"), self.teacher_id),
            in_timestamp_range(
                F.col("modified_at"),
                *bounds_if_complete(self.modified_from, self.modified_to)
            ),
            contains(F.col("teacher_name"), self.teacher_name),
        )


@dataclass(frozen=True)
class EnrollmentSearch:
    """A named request for one page of enrollments. Whitespace around the criteria is ignored."""

    name: str
    student_id: NumberLike | None = None
    course_id: NumberLike | None = None
    grade: NumberLike | None = None
    modified_fragment: str | None = None
    page: int = 1

    def matches(self) -> Column:
        """Return a predicate for enrollments that meet all criteria."""
        return all_of(
            equals_number(F.col("student_id"), self.student_id),
            equals_number(F.col("course_id"), self.course_id),
            equals_number(F.col("grade"), self.grade),
            contains(
                instant_text("modified_at"), (self.modified_fragment or "").strip()
            ),
        )


def build_student_listing(students: DataFrame, search: StudentSearch) -> DataFrame:
    """Return matching students for listings and reports, with dates as strings and private columns excluded."""
    return students.filter(search.matches()).select(
        "student_id",
        "first_name",
        "last_name",
        "street_address",
        F.col("birthday").cast("string"),
        instant_text("modified_at").alias("modified_at"),
        "balance",
    )


def search_students(
    spark: SparkSession,
    data_dir: str,
    *,
    search: StudentSearch = StudentSearch(),
    page: int | None = None
) -> DataFrame:
    """Search students by text, balance and date criteria, paginated in id order with notes masked."""
    listing = build_student_listing(read_table(spark, data_dir, "students"), search)
    paginated = paginate(listing, ["student_id"], page)
    return paginated.select(
        *listing.columns, F.lit(HIDDEN_NOTE).alias("note"), "page_no", "total_rows"
    )


def search_students_open_ranges(
    spark: SparkSession, data_dir: str, *, search: StudentSearch = StudentSearch()
) -> DataFrame:
    """Filter students for downstream processing, allowing open-ended ranges, with typed dates and no pagination."""
    matches = read_table(spark, data_dir, "students").filter(
        replace(search, open_ranges=True).matches()
    )
    return matches.select(
        "student_id", "first_name", "last_name", "birthday", "modified_at", "balance"
    )


def search_teachers(
    spark: SparkSession,
    data_dir: str,
    *,
    search: TeacherSearch = TeacherSearch(),
    page: int | None = None
) -> DataFrame:
    """Search teachers by id, name substring and last-modified time, paginated in id order."""
    output_columns = ["teacher_id", "teacher_name", "modified_at", "note"]
    matches = (
        read_table(spark, data_dir, "teachers")
        .filter(search.matches())
        .select(output_columns)
    )
    return paginate(matches, ["teacher_id"], page).select(
        *output_columns, "page_no", "total_rows"
    )


def search_enrollments_page(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[EnrollmentSearch] = (EnrollmentSearch("all"),)
) -> DataFrame:
    """Fetch one page per enrollment search, ordered by student and course, with pagination metadata."""
    output_columns = ["student_id", "course_id", "modified_at", "grade"]
    enrollments = read_table(spark, data_dir, "enrollments").select(output_columns)

    def fetch_page(search: EnrollmentSearch) -> DataFrame:
        page = paginate(
            enrollments.filter(search.matches()),
            ["student_id", "course_id"],
            search.page,
        )
        search_name = F.lit(search.name).alias("search_name")
        return page.select(
            search_name,
            "row_no",
            *output_columns,
            "total_rows",
            "page_count",
            "has_next"
        )

    return union_all(fetch_page(search) for search in searches)
