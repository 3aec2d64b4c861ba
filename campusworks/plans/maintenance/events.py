"""Apply record changes, transfers and enrollment calls to shared records, as if sequentially in timestamp order.

Events are processed in bulk, because their outcomes can be resolved in stages:

1. Which students, teachers and courses exist at any point in time depends only on their own changes.
2. A student change overwrites the balance, and an enrollment insert or delete determines whether the student-course
   pair is enrolled, regardless of earlier calls. Each starts a new epoch (``era``) of its account with a known opening
   state, so the ledger can settle all calls in one batch by treating each epoch as a separate account.
3. The accepted calls and the cascading deletes are added to the tables' change logs, which are then replayed.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.functions.labels import first_matching_label
from campusworks.operators.as_of import as_of
from campusworks.operators.changelog import (
    DELETE,
    INSERT,
    PATCH,
    CHANGE_ORDER_COLUMNS,
    UPDATE,
    ReplayResult,
    replay_changes,
)
from campusworks.operators.joins import semi_join_batch, union_all
from campusworks.plans.audit.stored import BURSAR
from campusworks.plans.maintenance.staffing import APPLIED, replay_staffing
from campusworks.plans.maintenance.student_changes import (
    STUDENT_EXISTS_REASON,
    STUDENT_VALUE_COLUMNS,
    validate_student_changes,
)
from campusworks.plans.payments.books import build_postings
from campusworks.plans.payments.rules import (
    BALANCE_TYPE,
    ENROLL,
    TRANSFER,
    settle_proposals,
    propose_enrollments,
    propose_transfers,
)
from campusworks.session import run_concurrently
from campusworks.sources.schemas import MONEY
from campusworks.sources.scratch import materialize


class EntitySpec(NamedTuple):
    """An entity's ``key``, the columns set by updates, and the column patched by service calls (``moved``), if any."""

    key: list[str]
    updatable: list[str]
    moved: list[str]


ENTITY_SPECS = {
    "student": EntitySpec(
        ["student_id"], [*STUDENT_VALUE_COLUMNS, "modified_at"], ["balance"]
    ),
    "teacher": EntitySpec(["teacher_id"], ["teacher_name", "modified_at"], []),
    "course": EntitySpec(
        ["course_id"], ["course_name", "teacher_id", "modified_at"], ["seats"]
    ),
    "enrollment": EntitySpec(["student_id", "course_id"], ["grade", "modified_at"], []),
}

_ENROLLMENT_KEY = ENTITY_SPECS["enrollment"].key
_EVENT_HEADER_COLUMNS = [*CHANGE_ORDER_COLUMNS, "op", "actor"]


class EventResult(NamedTuple):
    """The replay result per entity, including before images (``found``), and the ``verdict`` for each ``change_id``."""

    replays: dict[str, ReplayResult]
    verdicts: DataFrame


def event_sequence_key(change_id: Column, call_id: Column) -> Column:
    """Build a unique event key that breaks timestamp ties: changes before calls, then by id."""
    return F.struct(
        call_id.isNotNull().alias("is_call"), F.coalesce(call_id, change_id).alias("id")
    )


def apply_events(records: Mapping[str, DataFrame], events: DataFrame) -> EventResult:
    """Compute the result of applying materialized, deduplicated events to each entity's ``records``.

    Events have both the change log and the service call columns, with a call's service as ``entity``. An event's
    ``change_id`` is its :func:`event_sequence_key`. Events that may create an enrollment supply its ``enrollment_id``.
    """

    def filter_events(*entities: str) -> DataFrame:
        return events.filter(F.col("entity").isin(*entities))

    valid, invalid = validate_student_changes(
        filter_events("student").select(
            *_EVENT_HEADER_COLUMNS, "student_id", *STUDENT_VALUE_COLUMNS
        )
    )
    student_replay, (staffing_replays, staffing_verdicts) = run_concurrently(
        events.sparkSession,
        lambda: replay_changes(records["student"], valid, *ENTITY_SPECS["student"][:2]),
        lambda: replay_staffing(
            records["teacher"], records["course"], filter_events("teacher", "course")
        ),
    )
    effective_changes = {
        "student": student_replay.effective,
        "course": staffing_replays["course"].effective.drop("found"),
    }
    history = {
        entity: (records[entity], changes)
        for entity, changes in effective_changes.items()
    }

    requests = filter_events("enrollment", ENROLL, TRANSFER)
    requests = requests.select(
        *_EVENT_HEADER_COLUMNS,
        *_ENROLLMENT_KEY,
        "entity",
        "other_student_id",
        "enrollment_id",
        "grade",
        "amount",
    )
    requests = _with_record_state(
        requests, "student_id", "student", *history["student"], "balance"
    )
    transfers, enrollment_events = (
        requests.filter((F.col("entity") == TRANSFER) == is_transfer)
        for is_transfer in (True, False)
    )
    transfers, enrollment_events = run_concurrently(
        events.sparkSession,
        lambda: _with_record_state(
            transfers, "other_student_id", "payee", *history["student"], "balance"
        ),
        lambda: _with_record_state(
            enrollment_events,
            "course_id",
            "course",
            *history["course"],
            "price",
            "seats",
        ),
    )
    enrollment_changes, rejected = _validate_enrollment_changes(
        enrollment_events.filter(F.col("entity") == "enrollment")
    )
    enrollment_changes = materialize(
        union_all(
            [
                enrollment_changes,
                _build_cascade_deletes(
                    records["enrollment"], enrollment_events, effective_changes
                ),
            ]
        )
    )
    calls = _settle_payment_calls(
        transfers,
        enrollment_events.filter(F.col("entity") == ENROLL),
        records["enrollment"],
        enrollment_changes,
    )

    postings = {
        entity: _calls_to_changes(df)
        for entity, df in build_postings(calls.filter("verdict = 'accepted'")).items()
    }
    postings["student"] = postings["student"].withColumn(
        "balance", F.col("balance").cast(MONEY)
    )
    new_ids = filter_events(ENROLL).select(
        "change_id", "enrollment_id", F.lit(INSERT).alias("op")
    )
    postings["enrollment"] = (
        postings["enrollment"].drop("op").join(new_ids, "change_id")
    )
    logs = {**effective_changes, "enrollment": enrollment_changes}

    def replay_entity(entity: str) -> ReplayResult:
        (key, updatable, patchable), log = ENTITY_SPECS[entity], union_all(
            [logs[entity], postings[entity]]
        )
        return replay_changes(
            records[entity], log, key, updatable, with_found=True, patchable=patchable
        )

    final_replays = run_concurrently(
        events.sparkSession, *(partial(replay_entity, entity) for entity in logs)
    )
    replays = {**dict(zip(logs, final_replays)), "teacher": staffing_replays["teacher"]}

    verdicts = [
        *(df.withColumnRenamed("reason", "verdict") for df in (invalid, rejected)),
        _with_verdict(student_replay.changes, STUDENT_EXISTS_REASON),
        _with_verdict(
            replays["enrollment"].changes.filter(F.col("entity").isNotNull()),
            "already_enrolled",
        ),
        staffing_verdicts,
        _calls_to_changes(calls),
    ]
    return EventResult(
        replays, union_all(df.select("change_id", "verdict") for df in verdicts)
    )


def _with_verdict(changes: DataFrame, conflict_verdict: str) -> DataFrame:
    op = F.col("op")
    verdict_rules = {
        APPLIED: F.col("effective"),
        conflict_verdict: op == INSERT,
        "not_found": op.isin(UPDATE, DELETE),
    }
    return changes.withColumn(
        "verdict", first_matching_label(verdict_rules, otherwise="bad_change")
    )


def _calls_to_changes(calls: DataFrame) -> DataFrame:
    order_columns = {
        "stamp": F.col("called_at"),
        "change_id": event_sequence_key(F.lit(None), F.col("call_id")),
    }
    return calls.withColumns(
        {**order_columns, "op": F.lit(PATCH), "actor": F.lit(BURSAR)}
    )


def _versions(
    table: DataFrame, changes: DataFrame, state_column: str, *value_columns: str
) -> DataFrame:
    """Union stored rows and changes, adding the resulting state as ``state_column`` and deletes as ``<state_column>_ends``."""
    is_delete = F.col("op").eqNullSafe(DELETE)
    state = F.struct(
        (~is_delete).alias("exists"), F.col("change_id.id").alias("era"), *value_columns
    )
    delete_event = F.when(is_delete, F.struct(*_EVENT_HEADER_COLUMNS))
    return union_all([table, changes]).withColumns(
        {state_column: state, f"{state_column}_ends": delete_event}
    )


def _with_record_state(
    events: DataFrame,
    column: str,
    state_column: str,
    table: DataFrame,
    effective_changes: DataFrame,
    *value_columns: str,
) -> DataFrame:
    """Join each event to the point-in-time state and the next delete of the record referenced by ``column``."""
    table, effective_changes = (
        df.withColumnRenamed(table.columns[0], column)
        for df in (table, effective_changes)
    )
    versions = _versions(
        semi_join_batch(table, events, [column]),
        effective_changes,
        state_column,
        *value_columns,
    )
    return materialize(
        as_of(
            events,
            versions,
            [column],
            CHANGE_ORDER_COLUMNS,
            state_column,
            f"{state_column}_ends",
        )
    )


def _record_exists(state_column: str) -> Column:
    return F.col(state_column)["exists"].eqNullSafe(True)


def _validate_enrollment_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the enrollment changes eligible for replay, and the rejected changes with their ``reason``."""
    op = F.col("op")
    has_null_key = F.col("student_id").isNull() | F.col("course_id").isNull()
    rejection_rules = {"bad_change": has_null_key | ~op.isin(INSERT, UPDATE, DELETE)}
    rejection_rules |= {
        f"unknown_{name}": (op == INSERT) & ~_record_exists(name)
        for name in ("student", "course")
    }
    changes = changes.withColumn("reason", first_matching_label(rejection_rules))
    reason = F.col("reason")
    columns = [
        *_EVENT_HEADER_COLUMNS,
        *_ENROLLMENT_KEY,
        "entity",
        "enrollment_id",
        "grade",
        F.col("stamp").alias("modified_at"),
    ]
    return changes.filter(reason.isNull()).select(columns), changes.filter(
        reason.isNotNull()
    )


def _build_cascade_deletes(
    enrollments: DataFrame,
    enrollment_events: DataFrame,
    effective_changes: Mapping[str, DataFrame],
) -> DataFrame:
    """Build deletes for each existing or potential enrollment at the next delete of its student and of its course."""
    deletes = []
    for entity, changes in effective_changes.items():
        first_deletes = (
            changes.filter(F.col("op") == DELETE)
            .groupBy(f"{entity}_id")
            .agg(F.min(F.struct(*_EVENT_HEADER_COLUMNS)).alias("end"))
        )
        deletes.append(
            enrollments.join(first_deletes, f"{entity}_id").select(
                *_ENROLLMENT_KEY, "end.*"
            )
        )
        deletes.append(
            enrollment_events.dropna(
                subset=[*_ENROLLMENT_KEY, f"{entity}_ends"]
            ).select(*_ENROLLMENT_KEY, f"{entity}_ends.*")
        )
    return union_all(deletes).distinct()


def _settle_payment_calls(
    transfers: DataFrame,
    enroll_calls: DataFrame,
    enrollments: DataFrame,
    enrollment_changes: DataFrame,
) -> DataFrame:
    """Settle the transfer and enrollment calls in the ledger, and return each with its verdict."""
    versions = _versions(
        semi_join_batch(enrollments, enroll_calls, _ENROLLMENT_KEY),
        enrollment_changes.filter(F.col("op") != UPDATE),
        "place",
    )
    call_columns = {
        "call_id": F.col("change_id.id"),
        "called_at": F.col("stamp"),
        "service": F.col("entity"),
        "balance": F.col("student.balance"),
        "era": F.col("student.era"),
        "standing_balance": F.lit(None).cast(BALANCE_TYPE),
    }
    transfer_columns = {
        "known_source": _record_exists("student"),
        "known_target": _record_exists("payee"),
    }
    transfer_columns |= {
        f"other_{name}": F.col("payee")[name] for name in ("balance", "era")
    }
    enroll_columns = {
        "known_student": _record_exists("student"),
        "known_course": _record_exists("course"),
        "enrolled": _record_exists("place"),
    }
    enroll_columns |= {
        "price": F.col("course.price"),
        "seats": F.col("course.seats"),
        "place_era": F.col("place.era"),
    }
    proposals = [
        propose_transfers(
            transfers.withColumns(call_columns | transfer_columns), limited=True
        ),
        propose_enrollments(
            as_of(
                enroll_calls, versions, _ENROLLMENT_KEY, CHANGE_ORDER_COLUMNS, "place"
            ).withColumns(call_columns | enroll_columns),
            limited=True,
        ),
    ]
    return materialize(settle_proposals(union_all(proposals)))
