"""Tests that settlement matches sequential call processing and keeps the ledger consistent."""

import random

import pytest
from pyspark.sql import functions as F

from campusworks.plans.payments.settlement import (
    post_payments,
    screen_enrollment_calls,
    settle_enrollments,
    settle_transfers,
)
from campusworks.plans.records.catalog import course_catalog
from campusworks.plans.records.search import search_students
from campusworks.sources.store import Store
from campusworks.streaming.accounts import stream_account_settlement
from tests.support.compare import assert_rows
from tests.support.data import at_minute, append_table_files
from tests.support.serial import ReferenceBank


def make_transfer_call(payer_id, payee_id, amount):
    return {
        "service": "transfer",
        "student_id": payer_id,
        "other_student_id": payee_id,
        "amount": amount,
    }


def make_enroll_call(student_id, course_id):
    return {"service": "enroll", "student_id": student_id, "course_id": course_id}


def test_rejected_transfer_does_not_block_later_calls_and_rerun_is_idempotent(
    spark, data_dir, output_dir
):
    calls = [
        make_transfer_call(1, 2, 80),
        make_transfer_call(1, 2, 50),
        make_transfer_call(1, 2, 20),
        make_transfer_call(2, 2, 100),
        make_transfer_call(2, 1, 30),
    ]
    append_table_files(
        data_dir, students=[{"balance": 100}, {}, {"balance": -5}], service_calls=calls
    )
    expected = [
        (1, "accepted", 20, 80),
        (2, "low_balance", None, None),
        (3, "accepted", 0, 100),
        (4, "accepted", 100, 100),
        (5, "accepted", 70, 30),
    ]
    for _ in range(2):
        assert_rows(settle_transfers(spark, data_dir, output_dir=output_dir), expected)
    store = Store(spark, output_dir)
    assert_rows(
        store.read("accounts").select("student_id", "balance"),
        [(1, 30), (2, 70), (3, -5)],
    )
    assert_rows(
        store.read("refused_calls").select("call_id", "verdict"), [(2, "low_balance")]
    )


def test_enrollment_charges_fee_and_reserves_seat_atomically(
    spark, data_dir, output_dir
):
    append_table_files(
        data_dir,
        students=[
            {"balance": 700},
            {"balance": 299},
            {"balance": 300},
            {"balance": 300},
        ],
        courses=[{"price": 300, "seats": 2}],
        enrollments=[
            {"enrollment_id": 40, "student_id": 9, "course_id": 1, "grade": 5}
        ],
        service_calls=[
            make_enroll_call(1, 1),
            make_enroll_call(1, 1),
            make_enroll_call(2, 1),
            make_enroll_call(3, 1),
            make_enroll_call(4, 1),
        ],
    )
    verdicts_df = settle_enrollments(spark, data_dir, output_dir=output_dir).select(
        "call_id", "verdict"
    )
    assert_rows(
        verdicts_df,
        enumerate(
            ["accepted", "already_enrolled", "low_balance", "accepted", "no_seat"], 1
        ),
    )
    store = Store(spark, output_dir)
    assert_rows(
        store.read("accounts").select("student_id", "balance"),
        enumerate([400, 299, 0, 300], 1),
    )
    assert_rows(store.read("course_seats"), [(1, 300, 0, 2)])
    assert_rows(
        store.read("enrollments").drop("modified_at"),
        [(40, 9, 1, 5), (41, 1, 1, None), (42, 3, 1, None)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_connected_component_with_hot_accounts_is_settled_in_chunks(
    spark, task_rows, data_dir, output_dir
):
    task_rows(25)
    rng = random.Random(9)

    def random_student_id():
        return rng.choice([1, rng.randint(2, 40), rng.randint(2, 40)])

    def make_random_call():
        if rng.random() < 2 / 3:
            call = make_transfer_call(
                random_student_id(), random_student_id(), rng.randint(1, 60)
            )
        else:
            call = make_enroll_call(random_student_id(), rng.randint(1, 4))
        return {**call, "called_at": at_minute(rng.randrange(100))}

    append_table_files(
        data_dir,
        students=[{"balance": rng.randint(-10, 60)} for _ in range(40)],
        courses=[{"price": price, "seats": 12} for price in (-5, 0, 20, 45)],
        enrollments=[{"student_id": 1, "course_id": 1}],
        service_calls=[make_random_call() for _ in range(300)],
    )
    reference_bank = ReferenceBank(data_dir, ["transfer", "enroll"])
    assert_rows(
        stream_account_settlement(spark, data_dir, output_dir=output_dir),
        reference_bank.accounts(),
    )
    store = Store(spark, output_dir)
    journal_df = store.read("accepted_calls").union(store.read("refused_calls"))
    assert_rows(
        journal_df.select("call_id", "verdict", "balance_after", "target_after"),
        reference_bank.verdicts,
    )
    assert store.read("course_seats").filter(F.col("seats") < 0).isEmpty()


def test_posting_payments_to_data_dir_updates_source_tables(spark, data_dir):
    calls = [
        make_enroll_call(1, 1),
        make_transfer_call(1, 2, 40),
        make_enroll_call(1, 2),
        make_transfer_call(2, 3, 1),
        make_transfer_call(3, 3, 5),
    ]
    students = [{"balance": 100}, {}, {"balance": 99_999_999}]
    courses = [{"teacher_id": 1, "price": 60, "seats": 3}] * 2
    append_table_files(
        data_dir,
        students=students,
        teachers=[{}],
        courses=courses,
        enrollments=[],
        service_calls=calls,
    )
    verdicts_df = post_payments(spark, data_dir, output_dir=data_dir).drop("service")
    assert_rows(
        verdicts_df,
        enumerate(
            ["accepted", "accepted", "low_balance", "balance_limit", "accepted"], 1
        ),
    )
    assert_rows(
        search_students(spark, data_dir).select("student_id", "balance"),
        enumerate([0, 40, 99_999_999], 1),
    )
    assert_rows(
        course_catalog(spark, data_dir).select("course_id", "seats"), [(1, 2), (2, 3)]
    )
    assert_rows(
        screen_enrollment_calls(spark, data_dir).select("verdict"),
        [("low_balance",)] * 2,
    )


def test_student_added_between_runs_can_transfer(spark, data_dir, output_dir):
    append_table_files(
        data_dir,
        students=[{"balance": 10}, {}],
        service_calls=[make_transfer_call(1, 2, 3)],
    )
    settle_transfers(spark, data_dir, output_dir=output_dir)
    append_table_files(
        data_dir,
        students=[{"student_id": 3, "balance": 5}],
        service_calls=[make_transfer_call(3, 2, 5) | {"call_id": 2}],
    )
    verdicts_df = settle_transfers(spark, data_dir, output_dir=output_dir)
    assert_rows(verdicts_df, [(1, "accepted", 7, 3), (2, "accepted", 0, 8)])
