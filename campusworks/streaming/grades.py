"""Incrementally maintain evaluations and each student's grade summary from the change log.

The summary stores running sums and counts. Each batch subtracts the old values of the changed evaluations and adds
the new ones, so only the affected students are recomputed. Both tables are written sorted by key, so a small batch
reads only a few pages of either.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.grades import (
    GRADE_TOTAL_COLUMNS,
    rounded_mean_grade,
    sum_grade_totals,
)
from campusworks.operators.joins import build_pushdown_filter, semi_join_batch
from campusworks.plans.reports.grades import (
    compute_enrollment_totals,
    compute_student_totals,
)
from campusworks.sources.schemas import GRADE
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Store
from campusworks.sources.tables import read_current_tables, read_tables_for_update
from campusworks.streaming.change_feed import select_entity_changes, replay_batch
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)

SUMMARY_TABLE = "live_grade_summary"
_KEY_COLUMNS = ["evaluation_id"]


def stream_grade_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each student's mean grade as evaluations are inserted, updated and deleted, and return the summary.

    Changes are applied to the stored ``evaluations`` in timestamp order, however late they arrive.
    """
    store = Store(spark, output_dir)
    enrollments, students = read_current_tables(
        store, data_dir, "enrollments", "students"
    )
    students = students.select("student_id")
    with store.release() as release:
        [evaluations] = read_tables_for_update(release, data_dir, "evaluations")
        # The change log's grade type can be wider than the source table's, so widen the stored column to match.
        widened = evaluations.withColumn("grade", F.col("grade").cast(GRADE))
        needs_rewrite = (
            SUMMARY_TABLE not in release or widened.dtypes != evaluations.dtypes
        )
        release.seed(
            "evaluations", widened.orderBy(_KEY_COLUMNS), replace=needs_rewrite
        )
        # Enrollments and students may have changed since the last run, so each run starts with a full recompute.
        totals = compute_student_totals(
            compute_enrollment_totals(evaluations), enrollments
        ).join(students, "student_id")
        release.replace(
            SUMMARY_TABLE,
            totals.select("*", rounded_mean_grade()).orderBy("student_id"),
        )

    change_log = read_table_stream(spark, data_dir, "record_changes", pace)
    change_stream = select_entity_changes(
        change_log, "evaluation", _KEY_COLUMNS, ["enrollment_id", "grade"]
    )
    stream_to_store(
        change_stream,
        store,
        "evaluation_changes",
        partial(_apply_grade_changes, enrollments, students),
        pace,
    )
    return store.read(SUMMARY_TABLE).select(
        "student_id", "mean_grade", F.col("row_count").alias("evaluation_count")
    )


def _apply_grade_changes(
    enrollments: DataFrame,
    students: DataFrame,
    release: PendingVersion,
    changes: DataFrame,
) -> None:
    changes = materialize(changes)
    evaluations = release.read("evaluations")
    evaluations = materialize(
        semi_join_batch(
            evaluations.filter(build_pushdown_filter(changes, "evaluation_id")),
            changes,
            _KEY_COLUMNS,
        )
    )
    final_rows = replay_batch(
        release, "evaluations", evaluations, changes, _KEY_COLUMNS, updatable=["grade"]
    ).touched_rows()
    release.merge("evaluations", final_rows, _KEY_COLUMNS)

    new_totals = compute_enrollment_totals(final_rows.filter(~F.col("deleted")))
    old_totals = compute_enrollment_totals(
        evaluations.join(final_rows, _KEY_COLUMNS, "left_semi")
    )
    enrollment_deltas = materialize(
        new_totals.unionByName(
            old_totals.withColumns(
                {column: -F.col(column) for column in GRADE_TOTAL_COLUMNS}
            )
        )
    )
    student_deltas = materialize(
        compute_student_totals(
            enrollment_deltas,
            enrollments.filter(
                build_pushdown_filter(enrollment_deltas, "enrollment_id")
            ),
        )
    )

    student_filter = build_pushdown_filter(student_deltas, "student_id")
    summary = release.read(SUMMARY_TABLE).filter(student_filter)
    students = students.filter(student_filter)
    existing_summary = summary.join(student_deltas, "student_id", "left_semi").select(
        student_deltas.columns
    )
    updated_summary = (
        existing_summary.unionByName(student_deltas.join(students, "student_id"))
        .groupBy("student_id")
        .agg(*sum_grade_totals())
    )
    summary_changes = updated_summary.select(
        "*", rounded_mean_grade(), (F.col("row_count") == 0).alias("deleted")
    )
    release.merge(SUMMARY_TABLE, summary_changes, ["student_id"])
