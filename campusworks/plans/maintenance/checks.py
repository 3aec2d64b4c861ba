"""Validate logged changes against table constraints before they are applied."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from campusworks.operators.changelog import INSERT, UPDATE
from campusworks.operators.constraints import get_column_violation
from campusworks.operators.joins import union_all
from campusworks.plans.audit.trails import deduplicate_changes
from campusworks.sources.schemas import ID, MONEY, TEXT
from campusworks.sources.scratch import materialize
from campusworks.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class EntityConstraints:
    """Unique key, required column and foreign key constraints on the table of a change log entity."""

    table: str
    key: tuple[str, ...]
    required_values: dict[str, DataType]
    parents: tuple[str, ...] = ()


ENTITIES = {
    "student": EntityConstraints(
        "students",
        ("student_id",),
        {
            "first_name": TEXT,
            "last_name": TEXT,
            "street_address": TEXT,
            "balance": MONEY,
        },
    ),
    "teacher": EntityConstraints("teachers", ("teacher_id",), {"record_name": TEXT}),
    "course": EntityConstraints(
        "courses", ("course_id",), {"record_name": TEXT}, parents=("teacher",)
    ),
    "enrollment": EntityConstraints(
        "enrollments", ("student_id", "course_id"), {}, parents=("student", "course")
    ),
    "evaluation": EntityConstraints(
        "evaluations", ("evaluation_id",), {}, parents=("enrollment",)
    ),
}


def _value_by_entity(build_expr: Callable[[EntityConstraints], Column]) -> Column:
    """Return the ``build_expr`` value for each change's entity, or null if the entity is unknown."""
    return F.coalesce(
        *[
            F.when(F.col("entity") == name, build_expr(entity))
            for name, entity in ENTITIES.items()
        ]
    )


def check_change_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each missing, too long or out-of-range value in the logged inserts and updates."""

    def check_column(column: str, data_type: DataType) -> Column:
        violation = get_column_violation(F.col(column), data_type)
        return F.struct(
            F.lit(column).alias("column_name"), violation.alias("violation")
        )

    def check_required_columns(entity: EntityConstraints) -> Column:
        required = dict.fromkeys(entity.key, ID) | entity.required_values
        return F.array(
            *[check_column(column, data_type) for column, data_type in required.items()]
        )

    writes = read_table(spark, data_dir, "record_changes").filter(
        F.col("op").isin(INSERT, UPDATE)
    )
    violations = writes.select(
        "change_id", "entity", F.inline(_value_by_entity(check_required_columns))
    ).dropna(subset="violation")
    return deduplicate_changes(violations, "column_name", "entity", "violation")


def check_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged inserts whose key already exists or is duplicated in the log, or that reference a missing parent.

    Each insert is validated against the tables before any change is applied. Keys containing a null never
    conflict, and null foreign keys are not violations.
    """
    log, *entity_tables = read_tables(
        spark,
        data_dir,
        "record_changes",
        *[entity.table for entity in ENTITIES.values()],
    )
    tables = dict(zip(ENTITIES, entity_tables))
    raw_inserts = log.filter(F.col("op") == INSERT)
    inserts = materialize(
        deduplicate_changes(raw_inserts, "entity", *[f"{name}_id" for name in ENTITIES])
    )

    entity_key = _value_by_entity(lambda entity: F.array(*entity.key))
    keyed_inserts = inserts.withColumn("key", entity_key).filter(
        F.forall("key", lambda part: part.isNotNull())
    )
    duplicate_keys = materialize(
        keyed_inserts.groupBy("entity", "key").count().filter(F.col("count") > 1)
    )
    violations = [
        (
            "key_repeated",
            keyed_inserts.join(duplicate_keys, ["entity", "key"], "left_semi"),
        )
    ]
    for name, entity in ENTITIES.items():
        entity_inserts = inserts.filter(F.col("entity") == name)
        violations.append(
            (
                "key_exists",
                entity_inserts.join(tables[name], list(entity.key), "left_semi"),
            )
        )
        for parent in entity.parents:
            with_foreign_key = entity_inserts.filter(F.col(f"{parent}_id").isNotNull())
            violations.append(
                (
                    f"unknown_{parent}",
                    with_foreign_key.join(tables[parent], f"{parent}_id", "left_anti"),
                )
            )
    return union_all(
        df.select("change_id", F.lit(label).alias("violation"), "entity")
        for label, df in violations
    )
