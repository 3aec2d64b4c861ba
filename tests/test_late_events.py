"""Tests that late and interdependent events replay only what they can affect and match sequential processing."""

import random

import pytest

from campusworks.operators import reach
from campusworks.operators.as_of import as_of
from campusworks.plans.maintenance import references
from campusworks.plans.maintenance.staffing import apply_teacher_and_course_changes
from campusworks.plans.payments.books import read_call_journal
from campusworks.sources.store import Store
from campusworks.streaming import records
from campusworks.streaming.accounts import stream_account_settlement
from campusworks.streaming.runner import TriggerConfig
from tests.support import serial
from tests.support.compare import assert_rows, rows
from tests.support.data import at_minute, append_table_files, make_df
from tests.support.school import ReferenceSchool
from tests.support.spies import spy_on
from tests.test_maintenance import enrolled, make_student_change
from tests.test_payments import make_enroll_call, make_transfer_call

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize(
    "passes, too_much",
    [(16, []), (1, [("f", 5), ("y", 7)])],
    ids=["exactly", "cut short"],
)
def test_dependencies_propagate_forward_in_time_from_reads_to_writes(
    spark, monkeypatch, passes, too_much
):
    monkeypatch.setattr(reach, "_MOST_PASSES", passes)
    event_specs = [
        (1, "a", "e"),
        (3, "b", "x"),
        (4, "a", "b"),
        (5, "f", "fa"),
        (6, "b", "c"),
        (7, "x", "y"),
        (8, "c", "da"),
    ]
    schema = "turn int, reads array<string>, writes array<string>"
    events_df = make_df(
        spark,
        schema,
        [(seq, list(reads), list(writes)) for seq, reads, writes in event_specs],
    )
    affected_df = reach.find_affected_resources(
        events_df, make_df(spark, schema, [(2, ["z"], ["a"])])
    )
    assert_rows(affected_df, [("a", 2), ("b", 4), ("c", 6), ("d", 8), *too_much])


@pytest.mark.usefixtures("many_partitions")
def test_as_of_join_splits_key_skewed_on_both_sides(spark, task_rows):
    task_rows(20)
    versions = [
        (1, None, "first", None),
        *((1, seq, f"v{seq}", seq) for seq in range(10, 200, 10)),
    ]
    probes_df = make_df(
        spark,
        "key long, turn long",
        [(2, 5), (None, 5), *((1, seq) for seq in range(200))],
    )
    versions = make_df(spark, "key long, turn long, now string, next long", versions)
    joined_df = as_of(probes_df, versions, ["key"], ["turn"], "now", "next")
    probe_versions = [(seq, seq // 10 * 10) for seq in range(200)]
    expected = [
        (
            1,
            seq,
            f"v{version}" if version else "first",
            version + 10 if version < 190 else None,
        )
        for seq, version in probe_versions
    ]
    assert_rows(joined_df, [(2, 5, None, None), (None, 5, None, None), *expected])


def test_late_call_replays_only_affected_calls(spark, data_dir, output_dir):
    earlier_calls = [make_transfer_call(1, 10, 1), make_transfer_call(2, 11, 1)]
    dependent_calls = [
        make_enroll_call(1, 1),
        make_enroll_call(3, 1),
        make_transfer_call(3, 4, 10),
        make_transfer_call(4, 5, 15),
        make_transfer_call(2, 6, 18),
    ]
    credits = [make_transfer_call(payer, 2, 1) for payer in (12, 13, 14)]
    unrelated_calls = [
        make_transfer_call(10 + n % 20, 10 + n * 7 % 20, n % 5) for n in range(200)
    ] + [make_transfer_call(1, 99, 1), make_enroll_call(7, 2)]
    ordered_calls = [
        *earlier_calls,
        make_transfer_call(4, 7, 1),
        *credits,
        *dependent_calls,
        *unrelated_calls,
    ]
    calls = [
        call | {"called_at": at_minute(minute)}
        for minute, call in enumerate(ordered_calls)
    ]
    append_table_files(
        data_dir,
        students=[{"balance": 11}] * 30,
        courses=[{"price": 10, "seats": 1}] * 2,
        enrollments=[],
    )
    append_table_files(data_dir, service_calls=calls)
    append_table_files(
        data_dir,
        service_calls=[
            make_transfer_call(1, 2, 5) | {"call_id": 999, "called_at": at_minute(1.5)}
        ],
    )

    accounts_df = stream_account_settlement(
        spark, data_dir, output_dir=output_dir, pace=ONE_FILE_PER_BATCH
    )
    reference = serial.ReferenceBank(data_dir, ["transfer", "enroll"])
    store = Store(spark, output_dir)
    assert_rows(accounts_df, reference.accounts())
    assert_rows(
        read_call_journal(store).select(
            "call_id", "verdict", "balance_after", "target_after"
        ),
        reference.verdicts,
    )
    assert_rows(store.read("late_call_replays"), [(len(dependent_calls), len(credits))])
    assert_rows(
        store.read("enrollments").select("enrollment_id", "student_id"),
        [(2, 7), (3, 3)],
    )
    audited_calls_df = store.read("maintenance_audit").select("call_id").distinct()
    assert_rows(
        audited_calls_df,
        [
            (call_id,)
            for call_id, verdict, *_ in reference.verdicts
            if verdict == "accepted"
        ],
    )


def test_chained_teacher_deletes_are_replayed_incrementally(
    spark, data_dir, monkeypatch
):
    # Try to reassign course n from teacher n + 1 to teacher n, so each delete's outcome determines the next one's.
    operations = [
        step
        for n in range(1, 51)
        for step in (("teacher", "D", n, None), ("course", "U", n, n))
    ]
    operations += [("course", "U", 60, n) for n in range(51, 200)]
    changes = [
        dict(zip(("entity", "op", "teacher_id", "course_id"), step), record_name="New")
        for step in operations
    ]
    courses = [{"teacher_id": min(n + 1, 60)} for n in range(1, 200)]
    append_table_files(
        data_dir,
        teachers=[{}] * 60,
        courses=courses,
        enrollments=[],
        record_changes=changes,
    )
    replays = spy_on(monkeypatch, references, "_moves")
    assert_rows(
        apply_teacher_and_course_changes(spark, data_dir),
        serial.expected_staffing_verdicts(data_dir),
    )
    first_ids, second_ids, last_ids = (
        {course_id for (course_id,) in rows(replays[n][0].select("course_id"))}
        for n in (0, 1, -1)
    )
    assert (first_ids, second_ids, last_ids) == (
        set(range(1, 200)),
        set(range(1, 51)),
        {50},
    )


def _build_conflicting_events(data_dir):
    """Write a few seed records and return random changes and service calls that conflict on their keys."""
    rng = random.Random(5)

    def make_random_change(change_id):
        entity = rng.choice(
            [
                "student",
                "student",
                "teacher",
                "course",
                "enrollment",
                "enrollment",
                "enrollment",
            ]
        )
        op = rng.choice("IUUUUUUD" if entity == "course" else "IIIUD")
        values = {"balance": rng.randrange(40), "grade": change_id}
        values |= {"record_name": "New", "teacher_id": rng.randint(1, 3)}
        keys = {
            "change_id": change_id,
            "entity": entity,
            "course_id": rng.randint(1, 6),
        }
        return (
            make_student_change(op, rng.randint(1, 9), "Sol", rng.randrange(100))
            | values
            | keys
        )

    def make_random_call(call_id):
        student_id = rng.randint(1, 9)
        transfer = make_transfer_call(student_id, rng.randint(1, 9), rng.randrange(20))
        request = rng.choice(
            [transfer, make_enroll_call(student_id, rng.randint(1, 6))]
        )
        return request | {
            "call_id": call_id,
            "called_at": at_minute(rng.randrange(100)),
        }

    append_table_files(
        data_dir,
        students=[{"balance": 20}] * 8,
        teachers=[{}] * 2,
        enrollments=enrolled((1, 1), (2, 1), (9, 2)),
    )
    append_table_files(
        data_dir,
        courses=[
            {"teacher_id": 1, "price": price, "seats": 9} for price in (-1, 0, 3, 5, 8)
        ],
    )
    return list(map(make_random_change, range(160))), list(
        map(make_random_call, range(200))
    )


def test_out_of_order_events_match_sequential_records_and_audit_trail(
    spark, data_dir, output_dir
):
    changes, calls = _build_conflicting_events(data_dir)
    append_table_files(data_dir, record_changes=changes[3:], service_calls=calls[2:])
    append_table_files(data_dir, record_changes=changes[:20], service_calls=calls[:2])
    reference = ReferenceSchool(data_dir)
    result_df = records.stream_school_records(
        spark, data_dir, output_dir=output_dir, pace=ONE_FILE_PER_BATCH
    )
    assert_rows(result_df, reference.roll_call())
    store = Store(spark, output_dir)
    assert_rows(
        store.read("record_audit").select(
            "stamp", "entity", "op", "balance", "seats", "grade"
        ),
        reference.trail,
    )
    assert store.read("record_events").dropna(subset="verdict").count() == len(
        changes
    ) + len(calls)
    enrollment_ids_df = (
        store.read("enrollments").select("enrollment_id").dropna().distinct()
    )
    assert enrollment_ids_df.count() == len(reference.records["enrollment"])


def test_late_student_delete_replays_only_dependent_events(
    spark, data_dir, monkeypatch
):
    event_counts = []
    apply_events = records.apply_events

    def apply_events_spy(tables, events):
        event_counts.append(events.count())
        return apply_events(tables, events)

    monkeypatch.setattr(records, "apply_events", apply_events_spy)
    calls = [
        make_enroll_call(1, 1),
        make_enroll_call(2, 1),
        *(make_transfer_call(3 + n % 2, 4 - n % 2, 1) for n in range(41)),
    ]
    append_table_files(
        data_dir,
        students=[{"balance": 5}] * 4,
        teachers=[],
        courses=[{"price": 5, "seats": 1}],
        enrollments=[],
    )
    append_table_files(
        data_dir,
        record_changes=[],
        service_calls=[call | {"called_at": at_minute(1)} for call in calls],
    )
    append_table_files(data_dir, record_changes=[make_student_change("D", 1)])
    assert_rows(
        records.stream_school_records(spark, data_dir, pace=ONE_FILE_PER_BATCH),
        ReferenceSchool(data_dir).roll_call(),
    )
    assert event_counts == [43, 3]
