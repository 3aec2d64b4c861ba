"""Search and summarize the change log. Redelivered changes are deduplicated.

If ``trail_dir`` is given, the queries read the audit trails published there by the library's own jobs instead.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import (
    all_of,
    contains,
    in_utc_day_range,
    equals,
    equals_number,
)
from campusworks.functions.dates import DateLike, instant_text, utc_day
from campusworks.functions.labels import first_matching_label
from campusworks.functions.text import contains_any_token
from campusworks.operators.ordering import (
    distinct_top_k_per_group,
    number_rows_per_group,
)
from campusworks.operators.paging import paginate_per_group
from campusworks.plans.audit.stored import read_audit_trails
from campusworks.sources.scratch import checkpoint
from campusworks.sources.store import Store
from campusworks.sources.tables import read_table

AUDITED_ENTITIES = ("student", "course", "teacher", "enrollment")


def deduplicate_changes(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``change_id`` and the given columns, and drop duplicates. Redelivered changes are exact copies."""
    return changes.select("change_id", *columns).distinct()


def _latest_first_order() -> list[Column]:
    return [F.desc("stamp"), F.desc("change_id")]


def search_audit_trails(
    spark: SparkSession,
    data_dir: str,
    *,
    fragments: Mapping[str, Mapping[str, str]] | None = None,
    page: int | None = None,
    trail_dir: str | None = None,
) -> DataFrame:
    """Search audit trails by substrings of their text, timestamps and ids, and paginate each in record id order.

    ``fragments`` maps each entity to search to the substrings that its columns must contain.
    By default, the trails of all ``AUDITED_ENTITIES`` are listed unfiltered.
    """

    def as_text(column: str) -> Column:
        return instant_text(column) if column == "stamp" else F.col(column)

    entity, fragments = F.col("entity"), fragments or dict.fromkeys(
        AUDITED_ENTITIES, {}
    )
    predicates = [
        (entity == entity_name)
        & all_of(*[contains(as_text(column), text) for column, text in filters.items()])
        for entity_name, filters in fragments.items()
    ]
    record_id = F.when(entity == "course", F.col("course_id")).when(
        entity == "teacher", F.col("teacher_id")
    )
    record_id = record_id.otherwise(F.col("student_id")).alias("record_id")
    changes = read_audit_trails(spark, data_dir, trail_dir).filter(
        entity.isin(*fragments) & reduce(or_, predicates)
    )
    matches = checkpoint(
        deduplicate_changes(changes, "entity", record_id, "op", "stamp", "actor")
    )
    pages = paginate_per_group(
        matches, "entity", [F.asc_nulls_last("record_id"), "change_id"], page
    )
    return pages.select(*matches.columns, "page_no", "total_rows")


def search_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    actor: str | None = None,
    op: str | None = None,
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
    words: str | None = None,
    trail_dir: str | None = None,
) -> DataFrame:
    """Filter the log by user, operation, date range and any of ``words`` in the detail. All filters are optional."""
    predicate = all_of(
        equals(F.col("actor"), actor),
        equals(F.col("op"), op),
        in_utc_day_range(F.col("stamp"), first_day, last_day),
        contains_any_token(F.col("detail"), words),
    )
    matches = read_audit_trails(spark, data_dir, trail_dir).filter(predicate)
    return deduplicate_changes(matches, "stamp", "actor", "op", "detail", "client_ip")


def activity_trends(
    spark: SparkSession, data_dir: str, *, trail_dir: str | None = None
) -> DataFrame:
    """Count the logged operations by type, by user and by day, in one pass."""
    dimensions = {
        "operation": F.col("op"),
        "user": F.col("actor"),
        "day": utc_day("stamp").cast("string"),
    }
    audit_log = read_audit_trails(spark, data_dir, trail_dir)
    changes = deduplicate_changes(
        audit_log, *[label.alias(f"by_{panel}") for panel, label in dimensions.items()]
    )
    group_columns = changes.columns[1:]
    panel = first_matching_label(
        {panel: F.grouping(f"by_{panel}") == 0 for panel in dimensions}
    ).alias("panel")
    counts = changes.groupingSets(
        [[name] for name in group_columns], *group_columns
    ).agg(panel, F.count("*").alias("operations"))
    return counts.select(
        "panel", F.coalesce(*group_columns).alias("label"), "operations"
    ).dropna()


def student_histories(
    spark: SparkSession,
    data_dir: str,
    *,
    student_id: int | None = None,
    trail_dir: str | None = None,
) -> DataFrame:
    """Return the full change history of one or all students, numbered per student from newest to oldest."""
    student_filter = all_of(
        F.col("student_id").isNotNull(), equals_number(F.col("student_id"), student_id)
    )
    audit_log = read_audit_trails(spark, data_dir, trail_dir).filter(
        (F.col("entity") == "student") & student_filter
    )
    output_columns = ["op", "stamp", "actor", "last_name", "balance"]
    changes = deduplicate_changes(audit_log, "student_id", *output_columns)
    histories = number_rows_per_group(
        changes, ["student_id"], _latest_first_order(), sized_like=audit_log
    )
    return histories.select("student_id", "row_no", "change_id", *output_columns)


def recent_changes(
    spark: SparkSession, data_dir: str, *, k: int = 10, trail_dir: str | None = None
) -> DataFrame:
    """List the ``k`` latest changes for each entity type."""
    output_columns = [
        "change_id",
        "op",
        "stamp",
        "actor",
        "student_id",
        "teacher_id",
        "course_id",
        "evaluation_id",
    ]
    audit_log = read_audit_trails(spark, data_dir, trail_dir).select(
        "entity", *output_columns
    )
    return distinct_top_k_per_group(
        audit_log, ["entity"], _latest_first_order(), k
    ).select("entity", "row_no", *output_columns)


def students_last_updated(
    spark: SparkSession, data_dir: str, *, trail_dir: str | None = None
) -> DataFrame:
    """List every student with the timestamp of their latest audit entry, if any.

    Students are read from ``trail_dir`` if it has a students table, otherwise from ``data_dir``.
    """
    has_stored_students = trail_dir is not None and "students" in Store(
        spark, trail_dir
    )
    students = read_table(
        spark, trail_dir if has_stored_students else data_dir, "students"
    )
    audit_log = read_audit_trails(spark, data_dir, trail_dir).filter(
        F.col("entity") == "student"
    )
    last_updates = audit_log.groupBy("student_id").agg(
        F.max("stamp").alias("last_updated")
    )
    return students.select("student_id", "last_name", "balance").join(
        last_updates, "student_id", "left"
    )
