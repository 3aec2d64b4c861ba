"""Job options and search criteria used in tests. The reference SQL statements hardcode the same values."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from campusworks.jobs import JOBS
from campusworks.plans.records.search import (
    EnrollmentSearch,
    StudentSearch,
    TeacherSearch,
)
from campusworks.plans.staff.documents import EmployeeSearch

_AUTUMN_DATE_RANGE = {"first_day": "2024-10-05", "last_day": "2024-12-30"}
_COURSE_STATS_SQL = """
    SELECT course_id, course_name, price, count(enrollment_id) AS enrolled, avg(double(grade)) AS mean_grade
    FROM courses LEFT JOIN enrollments USING (course_id)
    WHERE price IS NULL OR price >= :min_price
    GROUP BY ALL
"""

JOB_OPTIONS = {
    "adhoc_sql_to_json": {
        "statement": _COURSE_STATS_SQL,
        "parameters": {"min_price": Decimal(100)},
    },
    "course_listing": {"course_name": "ICA", "teacher_name": "ar"},
    "daily_sales_summary": {"unit_cost": Decimal(700)},
    "export_students_csv": {
        "search": StudentSearch(
            last_name="ez", born_from="1980-01-01", born_to="2007-12-31"
        )
    },
    "export_teacher_and_course_reports": {
        "search": TeacherSearch(modified_from="2024-01-01", modified_to="2024-12-31"),
    },
    # Dummy secret shared by many teachers in the sample tables.
    "mask_teacher_notes": {"secret": "aula-abierta"},
    "places_near_point": {"lat": 39.6, "lon": 0.0},
    "search_activity": {
        "actor": "portal_web",
        "op": "U",
        "words": "Beca, URGENTE",
        **_AUTUMN_DATE_RANGE,
    },
    "search_audit_trails": {
        "fragments": {
            "student": {"op": "u", "last_name": "ez"},
            "course": {"stamp": "-12-", "record_name": "A"},
            "teacher": {"actor": "TOR"},
            "enrollment": {"stamp": "2024-11", "student_id": "1"},
        }
    },
    "search_employees": {
        "searches": [
            EmployeeSearch("words", department_words="BECAS alumno"),
            EmployeeSearch("exact", age=32),
            EmployeeSearch("range", min_age=28, max_age=35),
            EmployeeSearch("wildcard", name_wildcard="L*"),
            EmployeeSearch("combined", min_age=31, excluded_department="Secretaría"),
        ]
    },
    "search_enrollments_page": {
        "searches": [
            EnrollmentSearch("by_grade", grade=" 7.5 "),
            EnrollmentSearch("by_time", modified_fragment=" 2024-0 ", page=3),
        ]
    },
    "search_logs_page": {"user": "anonimo", "path": "os", **_AUTUMN_DATE_RANGE},
    "search_students": {
        "search": StudentSearch(
            first_name="AR",
            last_name="",
            street_address="c_lle%villa",
            balance="",
            born_from="1990-01-01",
            born_to="2006-12-31",
            modified_from="2024-06-01",
        )
    },
    "search_students_open_ranges": {
        "search": StudentSearch(
            born_from="1995-01-01",
            modified_to="2024-09-01",
            birthday_fragment="-0",
            balance="0",
        )
    },
    "search_teachers": {
        "search": TeacherSearch(
            teacher_id="",
            teacher_name="Ar",
            modified_from="2023-09-01",
            modified_to="2024-09-30",
        )
    },
    "stream_session_states": {"as_of": "2025-01-01"},
}


def run_job(
    name: str, spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Run a job with its defaults from ``JOB_OPTIONS``, overridden by ``options``."""
    return JOBS[name](spark, data_dir, **JOB_OPTIONS.get(name, {}) | options)
