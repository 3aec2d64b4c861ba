"""Batch settlement of pending transfer and enrollment calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike, timestamp_literal
from campusworks.functions.labels import first_matching_label
from campusworks.operators.joins import union_all
from campusworks.plans.audit.stored import BURSAR
from campusworks.plans.exchange.imports import import_students
from campusworks.plans.payments.books import (
    SettlementOptions,
    read_call_journal,
    sync_ledger,
    serve_calls,
)
from campusworks.plans.payments.rules import (
    ENROLL,
    TRANSFER,
    enrollment_rejection_rules,
    enrich_enrollment_calls,
)
from campusworks.plans.term import LATE_INTAKE
from campusworks.sources.scratch import new_scratch_path
from campusworks.sources.store import Store
from campusworks.sources.tables import read_service_calls, read_table, read_tables


def _settle_service_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None, service: str
) -> DataFrame:
    store = Store(spark, output_dir)
    options = SettlementOptions([service])
    with store.release() as release:
        sync_ledger(release, data_dir, options)
        serve_calls(release, read_service_calls(spark, data_dir, service), options)
    return read_call_journal(store).filter(F.col("service") == service)


def settle_transfers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Settle transfers between students in order, rejecting those with insufficient funds at the time.

    Received funds are available immediately, and a rejection does not block a later, smaller transfer.
    Returns each call's verdict and both resulting balances. Reruns are idempotent.
    """
    settled = _settle_service_calls(spark, data_dir, output_dir, TRANSFER).select(
        "call_id", "verdict", "balance_after", "target_after"
    )
    return settled.toDF("call_id", "verdict", "source_balance", "target_balance")


def settle_enrollments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Settle enrollment calls in order: check balance and seats, then enroll, charge and reserve a seat.

    Returns each call's verdict with the resulting balance and seat count. Courses are never overbooked,
    and reruns are idempotent.
    """
    seats_after = F.col("target_after").cast("int").alias("seats_after")
    return _settle_service_calls(spark, data_dir, output_dir, ENROLL).select(
        "call_id", "verdict", "balance_after", seats_after
    )


def post_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    before: TimestampLike | None = None,
    run_time: TimestampLike | None = None,
    actor: str = BURSAR,
) -> DataFrame:
    """Settle pending transfers and enrollments against the stored tables and return all verdicts to date.

    Updates balances in ``students`` and seats in ``courses``, and inserts into ``enrollments``. These tables are
    initialized from ``data_dir``. A call that would overflow the balance column is rejected as balance_limit.
    If ``before`` is set, only calls before that timestamp are processed. Existing verdicts are unchanged.
    Each affected record gets an audit row timestamped with ``run_time``, defaulting to the time of the call.
    """
    options = SettlementOptions(limited=True, run_time=run_time, actor=actor)
    store = Store(spark, output_dir)
    calls = read_table(spark, data_dir, "service_calls").filter(
        F.col("service").isin(*options.services)
    )
    calls = (
        calls
        if before is None
        else calls.filter(F.col("called_at") < timestamp_literal(before))
    )
    with store.release() as release:
        sync_ledger(release, data_dir, options)
        serve_calls(release, calls, options)
    return read_call_journal(store).select("call_id", "service", "verdict")


def post_payments_to_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: TimestampLike = LATE_INTAKE,
) -> DataFrame:
    """Post a term's payments made before ``intake``, import the student sheets, then post the remaining payments.

    Returns the final stored balance per student and seat count per course, each with its enrollment count.
    """
    output_dir = output_dir or new_scratch_path(spark, "store")
    post_payments(spark, data_dir, output_dir=output_dir, before=intake)
    import_students(spark, data_dir, output_dir=output_dir, run_time=intake)
    post_payments(spark, data_dir, output_dir=output_dir)
    store = Store(spark, output_dir)

    def summarize_table(table: str, join_key: str, value_column: str) -> DataFrame:
        with_counts = store.read(table).join(
            store.read("enrollments").groupBy(join_key).count(), join_key, "left"
        )
        enrolled = F.coalesce("count", F.lit(0)).alias("enrolled")
        return with_counts.select(
            F.lit(table).alias("table_name"),
            F.col(join_key).alias("record_id"),
            value_column,
            enrolled,
        )

    summary = union_all(
        [
            summarize_table("students", "student_id", "balance"),
            summarize_table("courses", "course_id", "seats"),
        ]
    )
    return summary.select("table_name", "record_id", "balance", "seats", "enrolled")


def screen_enrollment_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each enrollment call independently against current records, as a dry run that ignores seat limits."""
    tables = read_tables(spark, data_dir, "students", "courses", "enrollments")
    calls = enrich_enrollment_calls(
        read_service_calls(spark, data_dir, ENROLL), *tables
    )
    shortfall_rules = {
        "low_balance": F.col("balance") < F.col("price"),
        "already_enrolled": F.col("enrolled"),
    }
    verdict = first_matching_label(
        enrollment_rejection_rules() | shortfall_rules, otherwise="ok"
    )
    return calls.select("call_id", "student_id", "course_id", verdict.alias("verdict"))
