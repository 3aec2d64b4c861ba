"""Employee documents, built from full-document puts and field-level patches.

Each field is resolved by last-write-wins: a put sets every field, even to null, and a patch sets only its
non-null fields. This is a per-field max, so the merge is commutative, associative and idempotent, and
an employee with very many writes is partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import all_of, equals, equals_number, none_of
from campusworks.functions.labels import all_matching_labels
from campusworks.functions.text import any_token_matches_wildcard, contains_any_token
from campusworks.operators.ordering import top_k
from campusworks.sources.tables import read_table

DOCUMENT_FIELDS = ("full_name", "age", "department", "salary")


def to_field_versions(writes: DataFrame) -> DataFrame:
    """Convert each write to versioned values of the fields it sets, with a ``creates`` flag for puts."""
    is_put = F.col("write_kind") == "put"

    def build_field_version(field: str) -> Column:
        versioned_value = F.struct(
            "written_at", "write_id", F.col(field).alias("value")
        )
        return F.when(is_put | F.col(field).isNotNull(), versioned_value).alias(field)

    valid_writes = writes.filter(F.col("write_kind").isin("put", "patch"))
    return valid_writes.select(
        "employee_id",
        is_put.alias("creates"),
        *map(build_field_version, DOCUMENT_FIELDS)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return one row per employee with the latest version of each field, keeping the same columns."""
    return versions.groupBy("employee_id").agg(
        *[F.max(name).alias(name) for name in ("creates", *DOCUMENT_FIELDS)]
    )


def build_documents(latest_versions: DataFrame) -> DataFrame:
    """Build documents from the latest field versions, excluding employees that only have patches."""
    return latest_versions.filter("creates").select(
        "employee_id",
        *[F.col(field)["value"].alias(field) for field in DOCUMENT_FIELDS]
    )


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current employee documents from a data directory."""
    return build_documents(
        get_latest_versions(
            to_field_versions(read_table(spark, data_dir, "employee_writes"))
        )
    )


@dataclass(frozen=True)
class EmployeeSearch:
    """A named search for documents that match all its criteria. A null field passes only exclusion filters."""

    name: str
    department_words: str | None = None
    name_wildcard: str | None = None
    age: int | None = None
    min_age: int | None = None
    max_age: int | None = None
    excluded_department: str | None = None

    def matches(self) -> Column:
        """Return a predicate that is true for documents matching all the criteria."""
        age = F.col("age")
        return all_of(
            equals_number(age, self.age),
            None if self.min_age is None else age >= self.min_age,
            None if self.max_age is None else age <= self.max_age,
            none_of(equals(F.col("department"), self.excluded_department)),
            contains_any_token(F.col("department"), self.department_words),
            any_token_matches_wildcard(F.col("full_name"), self.name_wildcard),
        )


def search_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[EmployeeSearch] = (EmployeeSearch("all"),)
) -> DataFrame:
    """Run several employee searches in one pass, returning one row per search and matching document."""
    search_name = F.explode(
        all_matching_labels({search.name: search.matches() for search in searches})
    ).alias("search_name")
    return read_employees(spark, data_dir).select(
        search_name, "employee_id", "full_name", "age", "department"
    )


def employee_department_counts(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` departments by employee count."""
    employees = read_employees(spark, data_dir).filter(F.col("department").isNotNull())
    department_counts = employees.groupBy("department").agg(
        F.count("*").alias("employee_count")
    )
    return top_k(department_counts, [F.desc("employee_count"), "department"], k)
