"""Tests for long-running streams: lookup refresh, state eviction, and limited scans for small micro-batches."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from campusworks.operators.mutations import conform_to_schema
from campusworks.sources.filesystem import Folder
from campusworks.sources.schemas import SCHEMAS
from campusworks.sources.store import Store
from campusworks.streaming import enrollments, grades
from campusworks.streaming.activity import activity_in_periods, stream_activity_summary
from campusworks.streaming.runner import TriggerConfig, stream_to_store
from tests.support.compare import assert_rows, rows
from tests.support.data import at_minute, append_table_files
from tests.support.options import run_job
from tests.support.spies import rows_scanned
from tests.test_maintenance import make_student_change

MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize(
    "name, newcomer",
    [
        ("ingest_request_logs", {"students": [{"balance": 1}]}),
        (
            "enrich_requests_as_of",
            {"record_changes": [make_student_change("I", 1, "Sol", 1)]},
        ),
    ],
)
def test_student_added_mid_stream_is_found_in_next_batch(
    spark, data_dir, output_dir, name, newcomer
):
    append_table_files(
        data_dir, students=[], record_changes=[], web_requests=[{"student_id": 1}]
    )
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            run_job,
            name,
            spark,
            data_dir,
            output_dir=output_dir,
            pace=TriggerConfig(None, stop_event, 0.2),
        )
        while not future.done() and not list(Path(output_dir).glob("*/batch=0")):
            time.sleep(0.1)
        append_table_files(
            data_dir,
            **newcomer,
            web_requests=[
                {"request_id": 2, "student_id": 1, "event_time": at_minute(1)}
            ],
        )
        stop_event.set()
        result_df = future.result().select("request_id", "user_balance", "user_error")
    assert_rows(result_df, [(1, None, "Usuario no encontrado"), (2, 1, None)])


def test_replayed_batch_keeps_original_rows_after_lookup_changes(
    spark, data_dir, output_dir, monkeypatch
):
    original_rename = Folder.rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise RuntimeError("made-up crash")

    append_table_files(data_dir, students=[], web_requests=[{"student_id": 1}])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Folder, "rename", rename_then_fail)
        run_job("ingest_request_logs", spark, data_dir, output_dir=output_dir)
    append_table_files(data_dir, students=[{}])
    assert_rows(
        run_job("ingest_request_logs", spark, data_dir, output_dir=output_dir).select(
            "user_name"
        ),
        [(None,)],
    )


def test_finished_sessions_are_evicted_from_state_and_late_logout_is_applied(
    spark, data_dir, output_dir
):
    def process_events(*events):
        columns = ("session_id", "auth_event", "event_time")
        requests = [
            dict(
                zip(columns, event),
                student_id=1,
                arrived_at=at_minute(9 * MINUTES_PER_DAY),
            )
            for event in events
        ]
        append_table_files(data_dir, web_requests=requests)
        run_job("stream_session_states", spark, data_dir, output_dir=output_dir)
        state_df = spark.read.format("statestore").load(
            f"{output_dir}/_streams/sessions"
        )
        state_df = state_df.select(F.explode("value.groupState.session_id"))
        sessions_df = (
            Store(spark, output_dir)
            .read("sessions")
            .select("session_id", "session_state")
        )
        return dict(rows(sessions_df)), sorted(key for (key,) in rows(state_df))

    logins = [
        ("a", "login", at_minute(0)),
        ("b", "login", at_minute(0)),
        ("c", "login", at_minute(600)),
    ]
    assert process_events(*logins) == (dict.fromkeys("abc", "open"), ["a", "b", "c"])
    next_day_events = [
        ("b", "logout", at_minute(700)),
        (None, None, at_minute(MINUTES_PER_DAY + 1)),
    ]
    assert process_events(*next_day_events) == (
        {"a": "expired", "b": "closed", "c": "open"},
        ["c"],
    )
    late_events = [("a", "logout", at_minute(5)), ("d", "login", at_minute(-5))]
    assert process_events(*late_events) == (
        {"a": "closed", "b": "closed", "c": "open", "d": "expired"},
        ["c"],
    )


@pytest.mark.parametrize(
    "module, name, entity",
    [
        (enrollments, "stream_enrollment_audit", "enrollment"),
        (grades, "stream_grade_summary", "evaluation"),
    ],
)
def test_small_batch_scans_small_fraction_of_tables(
    spark, data_dir, tmp_path, monkeypatch, module, name, entity
):
    num_rows = 400_000
    session = spark.newSession()
    scan_totals = []
    # Shrink Parquet pages to match the page-to-table ratio of default pages on tables 100 times larger.
    session.conf.set("parquet.page.row.count.limit", "200")
    entity_types = ("student", "course", "enrollment", "evaluation")
    ids_df = session.range(num_rows).withColumns(
        {f"{entity_type}_id": F.col("id") for entity_type in entity_types}
    )
    for table in ("students", "courses", "enrollments", "evaluations"):
        table_df = (
            ids_df.sortWithinPartitions(F.xxhash64("id"))
            if table == f"{entity}s"
            else ids_df
        )
        conform_to_schema(table_df, SCHEMAS[table]).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    keys = [
        dict.fromkeys(("student_id", "course_id", "evaluation_id"), key)
        for key in range(7, num_rows, num_rows // 10)
    ]
    append_table_files(
        data_dir,
        record_changes=[
            {"entity": entity, "op": "U", "grade": 9, **key} for key in keys
        ],
    )

    def stream_to_store_spy(*args):
        with rows_scanned(session, tmp_path / "event-log") as counts:
            stream_to_store(*args)
        scan_totals.append(sum(counts))

    monkeypatch.setattr(module, "stream_to_store", stream_to_store_spy)
    assert run_job(name, session, data_dir).drop("actor").dropna().count() == 10
    assert 0 < scan_totals[0] < num_rows / 20


def test_period_report_reads_only_the_summary(spark, data_dir, output_dir):
    def make_requests(student_id, day, paths):
        return [
            {
                "student_id": student_id,
                "event_time": at_minute(day * MINUTES_PER_DAY),
                "url_path": f"/{path}",
            }
            for path in paths
        ]

    append_table_files(
        data_dir,
        web_requests=make_requests(1, 0, range(20_000))
        + make_requests(2, 0, "ab")
        + make_requests(1, 5, "a"),
    )
    append_table_files(
        data_dir,
        web_requests=make_requests(1, 1, range(10_000, 30_000))
        + make_requests(2, 0, "bc")
        + make_requests(None, 0, "a"),
    )
    stream_activity_summary(
        spark, data_dir, output_dir=output_dir, pace=TriggerConfig(files_per_batch=1)
    )
    report_df = activity_in_periods(
        spark, output_dir, periods=[("2024-11-01", "2024-11-02")] * 2, k=2
    )
    assert all(output_dir in file for file in report_df.inputFiles())
    expected = [("1", 40_000, pytest.approx(30_000, rel=0.03), 1), ("2", 4, 3, 2)]
    assert sorted(rows(report_df)) == [
        (date(2024, 11, 1), date(2024, 11, 2), *row) for row in expected
    ]


def test_late_change_does_not_overwrite_or_restore_sale(spark, data_dir, output_dir):
    def make_sale_change(change_id, op, sale_id, minute, time_key=20240229):
        amount = Decimal(1)
        images = {
            "before_image": (20240229, amount, 1, amount),
            "after_image": (time_key, amount, change_id, amount),
        }
        keys = {
            "sale_change_id": change_id,
            "sale_id": sale_id,
            "product_key": 1,
            "store_key": 1,
        }
        return {"op": op, "changed_at": at_minute(minute), **images, **keys}

    invalid_changes = [
        make_sale_change(3, "U", 1, 9, 20240301),
        make_sale_change(4, "I", 3, 9, 20230229),
    ]
    append_table_files(
        data_dir,
        sales_changes=[
            make_sale_change(1, "U", 1, 5),
            make_sale_change(2, "D", 2, 5),
            *invalid_changes,
        ],
    )
    append_table_files(
        data_dir,
        sales_changes=[
            make_sale_change(5, "I", 1, 0),
            make_sale_change(6, "I", 2, 0),
            *invalid_changes,
        ],
    )
    facts_df = run_job(
        "load_sales_warehouse",
        spark,
        data_dir,
        output_dir=output_dir,
        pace=TriggerConfig(files_per_batch=1),
    )
    assert_rows(facts_df, [(1, 20240229, 1, 1, 1, 1, 1, 4, 29, 2, 1, 2024)])
    rejected_df = (
        Store(spark, output_dir)
        .read("refused_sale_changes")
        .select("sale_change_id", "reason")
    )
    assert_rows(rejected_df, [(3, "time_key: changed"), (4, "time_key: no_date")])
