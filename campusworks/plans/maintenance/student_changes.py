"""Merge logged changes into the students table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.operators.changelog import INSERT, UPDATE, replay_changes
from campusworks.operators.constraints import get_first_violation
from campusworks.plans.audit.trails import deduplicate_changes
from campusworks.plans.bookkeeping import (
    BULK_DELETE_JOURNAL,
    STUDENT_JOURNAL,
    filter_unprocessed_events,
    record_id_watermarks,
)
from campusworks.plans.maintenance.checks import ENTITIES
from campusworks.sources.schemas import ID, MONEY
from campusworks.sources.store import Store
from campusworks.sources.tables import read_table, read_tables_for_update

PUBLIC_COLUMNS = (
    "student_id",
    "first_name",
    "last_name",
    "street_address",
    "birthday",
    "balance",
    "modified_at",
)
STUDENT_VALUE_COLUMNS = ENTITIES["student"].required_values
STUDENT_EXISTS_REASON = "student_id: exists"


def validate_student_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid changes cast to the table's column types, and the invalid changes with their ``reason``."""
    value_violation = F.when(
        F.col("op").isin(INSERT, UPDATE), get_first_violation(STUDENT_VALUE_COLUMNS)
    )
    reason = F.coalesce(get_first_violation({"student_id": ID}), value_violation)
    target_columns = {
        "balance": F.col("balance").try_cast(MONEY),
        "modified_at": F.col("stamp"),
    }
    valid = changes.filter(reason.isNull())
    invalid = changes.filter(reason.isNotNull())
    return valid.withColumns(target_columns), invalid.withColumn("reason", reason)


def apply_student_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged inserts, updates and deletes to the students table in timestamp order.

    Atomically publishes the merged ``students``, a ``student_audit`` row for every applied change,
    and ``rejected_student_changes``: changes with invalid values, and inserts of an existing student.
    Updating or deleting a missing student is a no-op. Each change is processed once, regardless of its outcome.
    Returns the merged table's public columns.
    """
    log = read_table(spark, data_dir, "record_changes").filter(
        F.col("entity") == "student"
    )
    store = Store(spark, output_dir)
    changes = deduplicate_changes(
        log, "op", "stamp", "actor", "student_id", *STUDENT_VALUE_COLUMNS
    )
    changes = filter_unprocessed_events(
        store, changes, "change_id", STUDENT_JOURNAL, BULK_DELETE_JOURNAL
    )
    valid, invalid = validate_student_changes(changes)
    with store.release() as pending:
        [students] = read_tables_for_update(pending, data_dir, "students")
        pending.append(STUDENT_JOURNAL, changes.select("change_id"))
        replay = replay_changes(
            students,
            valid,
            ["student_id"],
            updatable=[*STUDENT_VALUE_COLUMNS, "modified_at"],
        )
        key_conflicts = replay.clashing_inserts.select(
            *changes.columns, F.lit(STUDENT_EXISTS_REASON).alias("reason")
        )
        pending.append("student_audit", replay.effective.select(changes.columns))
        pending.append("rejected_student_changes", invalid.unionByName(key_conflicts))
        record_id_watermarks(pending, students=replay.effective)
        pending.merge("students", replay.final_rows(), ["student_id"])
    return store.read("students").select(*PUBLIC_COLUMNS)
