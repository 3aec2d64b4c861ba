"""Run a day's back-office jobs with a shared audit trail and report when each record was last updated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike, as_timestamp
from campusworks.operators.joins import union_all
from campusworks.operators.mutations import delete_where
from campusworks.plans.audit.stored import (
    REGISTRAR,
    append_maintenance_audit,
    read_audit_trails,
)
from campusworks.plans.bookkeeping import record_id_watermarks
from campusworks.plans.exchange.imports import import_courses
from campusworks.plans.maps.locations import (
    MOVABLE_KINDS,
    record_id_for_kind,
    update_locations,
)
from campusworks.plans.payments.settlement import post_payments
from campusworks.plans.term import TERM_CLOSE
from campusworks.sources.scratch import new_scratch_path
from campusworks.sources.store import Store
from campusworks.sources.tables import read_tables_for_update


def track_record_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike = TERM_CLOSE,
    hours_apart: float = 1,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Delete the latest course, import courses, post payments and update locations, then report activity per record.

    Each of the four stages reads the tables published by the previous one and is timestamped ``hours_apart`` later.
    Ids are never reused. Returns every student, teacher and course with its audit row count and latest audit
    timestamp. Rerunning with the same ``run_time`` is idempotent.
    """
    output_dir = output_dir or new_scratch_path(spark, "store")
    stage_times = (
        as_timestamp(run_time) + timedelta(hours=stage * hours_apart)
        for stage in range(4)
    )
    _delete_latest_course(Store(spark, output_dir), data_dir, next(stage_times), actor)
    import_courses(
        spark,
        data_dir,
        output_dir=output_dir,
        run_time=next(stage_times),
        actor=actor,
        reuse_ids=False,
    )
    post_payments(
        spark, data_dir, output_dir=output_dir, run_time=next(stage_times), actor=actor
    )
    update_locations(
        spark, data_dir, output_dir=output_dir, run_time=next(stage_times), actor=actor
    )

    store = Store(spark, output_dir)
    join_keys = ["entity", "record_id"]
    record_id = record_id_for_kind(F.col("entity"), MOVABLE_KINDS)
    records = union_all(
        store.read(f"{kind}s").withColumn("entity", F.lit(kind))
        for kind in MOVABLE_KINDS
    )
    audit_trail = read_audit_trails(spark, data_dir, output_dir).filter(
        F.col("entity").isin(*MOVABLE_KINDS)
    )
    by_record = audit_trail.withColumn("record_id", record_id).groupBy(join_keys)
    activity = by_record.agg(F.count("*").alias("rows"), F.max("stamp").alias("last"))
    return (
        records.withColumn("record_id", record_id)
        .join(activity, join_keys, "left")
        .select(
            F.concat("entity", F.lit("s")).alias("table_name"),
            "record_id",
            "balance",
            "seats",
            "geom.lon",
            "geom.lat",
            F.coalesce("rows", F.lit(0)).alias("audit_rows"),
            F.col("last").alias("last_updated"),
        )
    )


def _delete_latest_course(
    store: Store, data_dir: str, run_time: TimestampLike, actor: str
) -> None:
    """Delete the course with the highest id and its enrollments, unless this already ran at or after ``run_time``."""
    job_name = "withdraw_newest_course"
    batch_id = round(as_timestamp(run_time).timestamp())
    if store.has_batch(job_name, batch_id):
        return
    with store.release() as pending:
        tables = read_tables_for_update(pending, data_dir, "courses", "enrollments")
        is_latest_course = (
            F.col("course_id") == tables[0].agg(F.max("course_id")).first()[0]
        )
        changes = {}
        for entity, table in zip(("course", "enrollment"), tables):
            deletion = delete_where(table, is_latest_course)
            pending.replace(f"{entity}s", deletion.table)
            changes[entity] = deletion.touched.withColumn("op", F.lit(deletion.op))
        record_id_watermarks(
            pending, courses=changes["course"], enrollments=changes["enrollment"]
        )
        append_maintenance_audit(pending, job_name, changes, run_time, actor)
        pending.record_batch(job_name, batch_id)
