"""Merge logged changes into the teachers and courses tables, enforcing the foreign key between them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.labels import first_matching_label
from campusworks.operators.changelog import (
    DELETE,
    INSERT,
    UPDATE,
    ReplayResult,
    replay_changes,
)
from campusworks.operators.constraints import get_column_violation
from campusworks.operators.joins import lookup_join, union_all
from campusworks.operators.mutations import delete_keys
from campusworks.plans.audit.trails import deduplicate_changes
from campusworks.plans.bookkeeping import (
    BULK_DELETE_JOURNAL,
    STAFFING_JOURNALS,
    filter_unprocessed_events,
    record_id_watermarks,
)
from campusworks.plans.maintenance.references import find_foreign_key_violations
from campusworks.sources.schemas import TEXT
from campusworks.sources.scratch import materialize
from campusworks.sources.store import Store
from campusworks.sources.tables import read_table, read_tables_for_update

NEW_COURSE_SEATS = 50
APPLIED = "applied"

_LOG_COLUMNS = [
    "change_id",
    "entity",
    "op",
    "stamp",
    "actor",
    "teacher_id",
    "course_id",
    "record_name",
]


def apply_teacher_and_course_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged teacher and course changes in timestamp order, and assign each a verdict.

    Atomically publishes both tables, the enrollments without those of deleted courses, ``teacher_audit``,
    ``course_audit`` and ``refused_staffing_changes``. Changes that already have a verdict are skipped.
    Returns all verdicts to date. Applied changes show the record's after image, or its before image for a delete.
    """
    log = read_table(spark, data_dir, "record_changes").filter(
        F.col("entity").isin("teacher", "course")
    )
    store = Store(spark, output_dir)
    is_applied = F.col("verdict") == APPLIED
    changes = deduplicate_changes(log, *_LOG_COLUMNS[1:])
    changes = materialize(
        filter_unprocessed_events(
            store, changes, "change_id", *STAFFING_JOURNALS, BULK_DELETE_JOURNAL
        )
    )
    with store.release() as pending:
        teachers, courses, enrollments = read_tables_for_update(
            pending, data_dir, "teachers", "courses", "enrollments"
        )
        replays, verdicts = replay_staffing(teachers, courses, changes)
        for entity, replay in replays.items():
            pending.append(
                f"{entity}_audit",
                verdicts.filter(is_applied & (F.col("entity") == entity)),
            )
            pending.merge(f"{entity}s", replay.final_rows(), [f"{entity}_id"])
        pending.append("refused_staffing_changes", verdicts.filter(~is_applied))
        deleted_rows = {
            f"{entity}s": replay.effective.filter(F.col("op") == DELETE)
            for entity, replay in replays.items()
        }
        cascade = delete_keys(
            enrollments, deleted_rows["courses"].select("course_id").distinct()
        )
        pending.replace("enrollments", cascade.table)
        record_id_watermarks(pending, **deleted_rows, enrollments=cascade.touched)

    applied_values = [
        F.when(is_applied, F.col(name)).alias(name)
        for name in ("record_name", "teacher_id")
    ]
    journal = union_all(map(store.read, STAFFING_JOURNALS))
    return journal.select(
        "change_id",
        "entity",
        "op",
        _record_id().alias("record_id"),
        "verdict",
        *applied_values,
    )


def replay_staffing(
    teachers: DataFrame, courses: DataFrame, changes: DataFrame
) -> tuple[dict[str, ReplayResult], DataFrame]:
    """Replay materialized, deduplicated changes, returning the result per entity and each change with its ``verdict``."""
    op = F.col("op")
    changes = changes.select(_LOG_COLUMNS)
    has_valid_name = get_column_violation(F.col("record_name"), TEXT).isNull()
    is_well_formed = _record_id().isNotNull() & (
        (op == DELETE) | (op.isin(INSERT, UPDATE) & has_valid_name)
    )
    violations = find_foreign_key_violations(
        teachers, courses, changes.filter(is_well_formed)
    )
    # A change that violates the foreign key is replayed as a no-op, so it still captures its before image.
    columns = {
        "asked": op,
        "op": F.when(~F.col("vetoed"), op),
        "modified_at": F.col("stamp"),
    }
    flagged = lookup_join(
        changes.filter(is_well_formed), violations, "change_id", "vetoed"
    ).withColumns(columns)

    def replay_entity(
        entity: str, table: DataFrame, entity_changes: DataFrame, *value_columns: str
    ) -> ReplayResult:
        entity_changes = entity_changes.filter(
            F.col("entity") == entity
        ).withColumnRenamed("record_name", f"{entity}_name")
        return replay_changes(
            table,
            entity_changes,
            [f"{entity}_id"],
            [f"{entity}_name", "modified_at", *value_columns],
            with_found=True,
        )

    replays = {
        "teacher": replay_entity("teacher", teachers, flagged),
        "course": replay_entity(
            "course",
            courses,
            flagged.withColumn("seats", F.lit(NEW_COURSE_SEATS)),
            "teacher_id",
        ),
    }
    violation_labels = {"teacher": "has_courses", "course": "unknown_teacher"}
    verdicts = [
        _with_verdict(replays[entity], entity, label)
        for entity, label in violation_labels.items()
    ]
    return replays, union_all(
        [
            *verdicts,
            changes.filter(~is_well_formed).withColumn("verdict", F.lit("bad_change")),
        ]
    )


def _record_id() -> Column:
    return F.when(F.col("entity") == "teacher", F.col("teacher_id")).otherwise(
        F.col("course_id")
    )


def _with_verdict(replay: ReplayResult, entity: str, violation_label: str) -> DataFrame:
    is_insert = F.col("asked") == INSERT
    record_exists = F.col("found").isNotNull()
    verdict_rules = {
        "key_exists": is_insert & record_exists,
        "not_found": ~is_insert & ~record_exists,
        violation_label: ~F.col("effective"),
    }
    changes = replay.changes.withColumns(
        {"op": F.col("asked"), "record_name": F.col(f"{entity}_name")}
    )
    return changes.select(
        *_LOG_COLUMNS,
        first_matching_label(verdict_rules, otherwise=APPLIED).alias("verdict"),
    )
