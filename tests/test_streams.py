"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import itertools
import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from campusworks.plans.logs.traffic import slow_users
from campusworks.session import TASK_ROWS_SETTING
from campusworks.sources.formats import write_files
from campusworks.sources.schemas import SCHOOL_TABLES
from campusworks.sources.store import Store
from campusworks.streaming.requests import (
    ingest_logs_through_outages,
    ingest_request_logs,
    stream_daily_requests,
)
from campusworks.streaming.runner import TriggerConfig
from campusworks.streaming.sales import stream_shop_sales
from tests.support.awkward import build_edge_case_dataset
from tests.support.compare import assert_rows
from tests.support.data import at_minute, append_table_files, load
from tests.support.expectations import assert_expected
from tests.support.options import run_job

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
SOURCE_TABLE_BY_JOB = {
    "ingest_request_logs": "web_requests",
    "route_auth_events": "web_requests",
    "stream_daily_requests": "web_requests",
    "stream_session_states": "web_requests",
    "build_employee_index": "employee_writes",
    "ingest_checkin_points": "service_calls",
    "stream_enrollment_audit": "record_changes",
    "stream_grade_summary": "record_changes",
    "stream_account_settlement": "service_calls",
    "stream_shop_sales": "sales_changes",
    "load_sales_warehouse": "sales_changes",
    "stream_activity_summary": "web_requests",
    "enrich_requests_as_of": "web_requests",
}


@pytest.fixture(scope="module")
def school(tmp_path_factory):
    return build_edge_case_dataset(str(tmp_path_factory.mktemp("school")), seed=2)


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Fail the second micro-batch once, after it is published but before Spark commits it to the checkpoint."""
    original_release, crashes = Store.release, []

    @contextmanager
    def crashing_release(store):
        with original_release(store) as release:
            yield release
        if 1 in store.manifest.batches.values() and not crashes:
            crashes.append(store.root)
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(Store, "release", crashing_release)


def test_buffered_calls_are_settled_in_event_time_order(
    spark, sample_dir, data_dir, output_dir
):
    job_name = "stream_account_settlement"
    source_table = "service_calls"
    time_column = "called_at"
    rng = random.Random(1)
    events = sorted(
        load(sample_dir, source_table),
        key=lambda event: event[time_column] + timedelta(rng.uniform(0, 20)),
    )
    append_table_files(
        data_dir, **{table: load(sample_dir, table) for table in SCHOOL_TABLES}
    )
    for batch in (events[: len(events) // 2], events[len(events) // 2 :]):
        append_table_files(data_dir, **{source_table: batch})
    run_job(
        job_name,
        spark,
        data_dir,
        output_dir=output_dir,
        wait_hours=21 * 24,
        pace=ONE_FILE_PER_BATCH,
    )
    assert_expected(
        job_name, run_job(job_name, spark, data_dir, output_dir=output_dir), data_dir
    )


def test_late_call_rolls_back_calls_settled_out_of_order(spark, data_dir):
    append_table_files(
        data_dir,
        students=[{"balance": 10}, {}],
        courses=[{"price": 10, "seats": 1}],
        enrollments=[],
    )
    append_table_files(
        data_dir,
        service_calls=[
            {
                "service": "enroll",
                "student_id": 1,
                "course_id": 1,
                "called_at": at_minute(5),
            }
        ],
    )
    late_call = {
        "call_id": 2,
        "service": "transfer",
        "student_id": 1,
        "other_student_id": 2,
        "amount": 4,
    }
    append_table_files(data_dir, service_calls=[late_call])
    accounts_df = run_job(
        "stream_account_settlement",
        spark,
        data_dir,
        output_dir=data_dir,
        pace=ONE_FILE_PER_BATCH,
    )

    store = Store(spark, data_dir)
    assert_rows(accounts_df, [(1, 6, 4, 0, 0), (2, 4, 0, 4, 0)])
    assert_rows(
        store.read("students").select("student_id", "balance"), [(1, 6), (2, 4)]
    )
    assert_rows(store.read("courses").select("seats"), [(1,)])
    assert_rows(
        store.read("refused_calls").select("call_id", "verdict"), [(1, "low_balance")]
    )
    assert store.read("enrollments").isEmpty()


def test_late_change_corrects_audit_trail_and_rejections(spark, data_dir, output_dir):
    def make_change(change_id, op, minute, grade=None, student_id=1):
        key = {"student_id": student_id, "course_id": 1}
        return {
            "change_id": change_id,
            "entity": "enrollment",
            "op": op,
            "stamp": at_minute(minute),
            "grade": grade,
            **key,
        }

    append_table_files(
        data_dir,
        students=[{}],
        courses=[{}],
        enrollments=[{"student_id": 1, "course_id": 1, "grade": 2}],
    )
    append_table_files(
        data_dir,
        record_changes=[
            make_change(1, "I", 5, 7),
            make_change(2, "I", 6, 8),
            make_change(3, "I", 6, student_id=9),
        ],
    )
    append_table_files(data_dir, record_changes=[make_change(4, "D", 1)])
    audit_df = run_job(
        "stream_enrollment_audit",
        spark,
        data_dir,
        output_dir=output_dir,
        pace=ONE_FILE_PER_BATCH,
    )

    store = Store(spark, output_dir)
    assert_rows(audit_df.select("change_id", "op", "grade"), [(4, "D", 2), (1, "I", 7)])
    assert_rows(store.read("enrollments").select("grade"), [(7,)])
    rejected_df = store.read("refused_enrollments").select("change_id", "op", "reason")
    assert_rows(
        rejected_df, [(2, "I", "already_enrolled"), (3, "I", "unknown_student")]
    )


def test_earlier_as_of_time_does_not_drop_later_events(spark, data_dir, output_dir):
    events = [("a", "login", 0), ("a", "logout", 20), ("b", "login", 30)]
    requests = [
        {
            "student_id": 1,
            "session_id": session_id,
            "auth_event": op,
            "event_time": at_minute(minute),
        }
        for session_id, op, minute in events
    ]
    append_table_files(data_dir, web_requests=requests)
    for minute, expected_states in (
        (10, [("a", "open")]),
        (40, [("a", "closed"), ("b", "open")]),
    ):
        sessions_df = run_job(
            "stream_session_states",
            spark,
            data_dir,
            output_dir=output_dir,
            as_of=at_minute(minute),
        )
        assert_rows(sessions_df.select("session_id", "session_state"), expected_states)


def test_running_stream_drains_source_on_stop(spark, data_dir, output_dir):
    append_table_files(data_dir, web_requests=[{}])
    stop_event = threading.Event()
    trigger = TriggerConfig(until=stop_event, interval_seconds=0.2)
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            stream_daily_requests, spark, data_dir, output_dir=output_dir, pace=trigger
        )
        while not future.done() and not Store(spark, output_dir).manifest.batches:
            time.sleep(0.1)
        append_table_files(
            data_dir, web_requests=[{"request_id": 2}, {"request_id": 3}]
        )
        stop_event.set()
        assert_rows(future.result(), [(at_minute(0).date(), 3)])


def test_reports_read_ingested_log_only_when_log_dir_is_set(spark, data_dir):
    append_table_files(data_dir, students=[], web_requests=[{"elapsed_us": 2_000_000}])
    ingest_request_logs(spark, data_dir, output_dir=data_dir)
    append_table_files(
        data_dir, web_requests=[{"request_id": 2, "elapsed_us": 2_000_000}]
    )
    assert_rows(slow_users(spark, data_dir, log_dir=data_dir), [("anonimo", 1)])
    assert_rows(slow_users(spark, data_dir), [("anonimo", 2)])


@pytest.mark.usefixtures("crash_after_publishing")
def test_failed_batch_is_written_to_fallback_exactly_once(
    spark, data_dir, tmp_path, monkeypatch
):
    sink_dirs = {
        "output_dir": str(tmp_path / "main"),
        "fallback_dir": str(tmp_path / "fallback"),
    }
    write_counter = itertools.count()

    def fail_after_second_write(df, folder, file_format):
        write_files(df, folder, file_format)
        if next(write_counter) == 1:
            raise OSError("made-up outage")

    monkeypatch.setattr(
        "campusworks.sources.store.write_files", fail_after_second_write
    )
    event_time = at_minute(0).replace(microsecond=123456)
    for request_id in range(3):
        append_table_files(
            data_dir,
            web_requests=[
                {"request_id": request_id, "event_time": event_time},
                {"url_path": "/static/a"},
            ],
        )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_logs_through_outages(
            spark, data_dir, **sink_dirs, pace=ONE_FILE_PER_BATCH
        )
    stored_df = ingest_logs_through_outages(spark, data_dir, **sink_dirs)
    assert_rows(
        stored_df,
        [
            (request_id, event_time, "/", None, 1, int(request_id == 1))
            for request_id in range(3)
        ],
    )


def test_shop_sales_stream_handles_out_of_order_fact_changes(
    spark, data_dir, output_dir
):
    fact = (1, Decimal(10), 3, Decimal(15))
    moved_fact = (2, Decimal(10), 3, Decimal(15))
    for changes in (
        [(1, "D", fact, None), (2, "U", fact, moved_fact)],
        [(3, "I", None, fact), (4, "I", None, moved_fact)],
    ):
        columns = ("sale_change_id", "op", "before_image", "after_image")
        append_table_files(
            data_dir, sales_changes=[dict(zip(columns, change)) for change in changes]
        )
        summary_df = stream_shop_sales(spark, data_dir, output_dir=output_dir)
    assert_rows(summary_df, [(1, 0, 0, 0), moved_fact])
    assert Store(spark, output_dir).read("rejected_fact_changes").count() == 1


def test_skewed_and_anonymous_users_are_ingested_by_multiple_tasks(
    spark, data_dir, output_dir
):
    append_table_files(data_dir, students=[{}])
    for file_index in range(4):
        request_ids = range(3000 * file_index, 3000 * (file_index + 1))
        append_table_files(
            data_dir,
            web_requests=[
                {"request_id": n, "student_id": 1 if n % 4 else None}
                for n in request_ids
            ],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    log_df = ingest_request_logs(session, data_dir, output_dir=output_dir)
    rows_per_file_df = (
        log_df.selectExpr("user_id", "input_file_name() AS file")
        .groupBy("user_id", "file")
        .count()
    )
    max_rows_by_user = dict(rows_per_file_df.groupBy("user_id").max("count").collect())
    assert (
        log_df.count() == 12_000
        and max_rows_by_user["1"] <= 9000 / 4
        and max_rows_by_user["anonimo"] <= 3000 / 4
    )


@pytest.mark.parametrize("requests", [3000, 12_000])
def test_rows_per_log_write_task_stay_bounded_as_batch_grows(
    spark, data_dir, output_dir, requests
):
    user_ids = [(1, 1, None, i % 500)[i % 4] for i in range(requests)]
    append_table_files(
        data_dir, students=[{"balance": student_id} for student_id in range(1, 400)]
    )
    append_table_files(
        data_dir, web_requests=[{"student_id": user_id} for user_id in user_ids]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS_SETTING, "200")
    log_df = ingest_request_logs(session, data_dir, output_dir=output_dir)
    expected_balances = [
        Decimal(user_id) if user_id in range(1, 400) else None for user_id in user_ids
    ]
    assert_rows(
        log_df.select("request_id", "user_balance"), enumerate(expected_balances, 1)
    )
    rows_per_file_df = (
        log_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) <= 1500
