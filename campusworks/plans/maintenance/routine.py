"""The registrar's maintenance pipeline: import, renumber and delete records in sequence, with a shared audit trail."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike, as_timestamp
from campusworks.operators.ordering import number_rows_per_group
from campusworks.plans.audit.stored import MAINTENANCE_TRAIL, REGISTRAR
from campusworks.plans.exchange.imports import import_students
from campusworks.plans.maintenance.cascades import (
    cascade_deletes,
    cascade_student_renumbering,
)
from campusworks.plans.term import TERM_CLOSE
from campusworks.sources.schemas import MONEY
from campusworks.sources.scratch import new_scratch_path
from campusworks.sources.store import Store

_STAGES = (import_students, cascade_student_renumbering, cascade_deletes)


def audit_record_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike = TERM_CLOSE,
    hours_apart: float = 1,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Run the student import, renumbering and cascading deletes, and return the audit trail of all affected rows.

    Each stage reads the tables published by the previous one and is timestamped ``hours_apart`` hours
    later. The audit trail holds each record's after image, or its before image for a delete, and
    ``row_no`` numbers each record's entries from newest to oldest.
    """
    output_dir = output_dir or new_scratch_path(spark, "store")
    for stage_index, stage in enumerate(_STAGES):
        stage_time = as_timestamp(run_time) + timedelta(hours=stage_index * hours_apart)
        stage(spark, data_dir, output_dir=output_dir, run_time=stage_time, actor=actor)

    stage_number = F.array_position(
        F.lit([stage.__name__ for stage in _STAGES]), F.col("job")
    ).cast("int")
    audit_trail = (
        Store(spark, output_dir)
        .read(MAINTENANCE_TRAIL)
        .withColumn("stage", stage_number)
        .filter(F.col("stage") > 0)
    )
    numbered = number_rows_per_group(
        audit_trail, ["entity", "record_id"], [F.desc("stamp"), F.desc("change_id")]
    )
    output_columns = [
        "stage",
        "entity",
        "record_id",
        "op",
        "stamp",
        "actor",
        "student_id",
        "course_id",
        "last_name",
    ]
    return numbered.select(
        *output_columns, F.col("balance").cast(MONEY), "grade", "row_no"
    )
