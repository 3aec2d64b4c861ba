"""The persistent ledger used to settle transfers and enrollments.

Payments always write to the tables in their output directory: balances to ``students``, seats to ``courses``
and new rows to ``enrollments``. Each run starts from their current state, including other jobs' changes. The same
directory holds ``accounts`` (each student's balance and totals sent, received and paid in fees), ``course_seats``,
the ``accepted_calls`` and ``refused_calls`` journals, and the audit trail. All are committed atomically in one
release, so a debit is never visible without its credit, seat update and journal entry.

An account balance can exceed ``MAX_BALANCE``, in which case the balance in ``students`` is capped at that value.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike
from campusworks.operators.changelog import INSERT, UPDATE
from campusworks.operators.joins import lookup_join, union_all
from campusworks.operators.mutations import conform_to_schema, with_sequential_ids
from campusworks.operators.reach import find_affected_resources, find_affected_turns
from campusworks.plans.audit.stored import (
    BURSAR,
    append_maintenance_audit,
    delete_call_audit_entries,
)
from campusworks.plans.bookkeeping import (
    CALL_JOURNALS,
    filter_unprocessed_events,
    record_id_watermarks,
    get_used_ids,
)
from campusworks.plans.payments.rules import (
    BALANCE_TYPE,
    ENROLL,
    MAX_BALANCE,
    TRANSFER,
    settle_proposals,
    propose_enrollments,
    propose_transfers,
    enrich_enrollment_calls,
    enrich_transfer_calls,
)
from campusworks.sources.schemas import get_id_column
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Snapshot
from campusworks.sources.tables import read_table, read_tables_for_update

_FLOW_COLUMNS = ("sent", "received", "fees")
_CALL_ORDER = ("called_at", "call_id")


@dataclass(frozen=True)
class SettlementOptions:
    """Options for settling payment calls.

    If ``limited`` is set, calls that would overflow the balance in ``students`` are rejected. Earlier verdicts
    are final unless ``rewind`` is set. Audit rows are timestamped with ``run_time`` (default: the call time).
    """

    services: Collection[str] = (TRANSFER, ENROLL)
    limited: bool = False
    rewind: bool = False
    run_time: TimestampLike | None = None
    actor: str = BURSAR


def sync_ledger(books: PendingVersion, data_dir: str, terms: SettlementOptions) -> None:
    """Sync the ledger with the current students, courses and prices. Only changed rows are written."""

    def build_accounts(students: DataFrame, existing: Column) -> DataFrame:
        balance = F.when(
            F.col("balance") == _cap_balance(existing.balance), existing.balance
        ).otherwise(F.col("balance"))
        amounts = {"balance": balance} | {
            name: F.coalesce(existing[name], F.lit(0)) for name in _FLOW_COLUMNS
        }
        columns = [
            value.cast(BALANCE_TYPE).alias(name) for name, value in amounts.items()
        ]
        return students.select("student_id", *columns, existing)

    def build_course_seats(courses: DataFrame, existing: Column) -> DataFrame:
        return courses.select(
            "course_id",
            "price",
            "seats",
            F.coalesce(existing.taken, F.lit(0)).alias("taken"),
            existing,
        )

    def reconcile(
        ledger_table: str,
        entity_table: str,
        build_rows: Callable[[DataFrame, Column], DataFrame],
    ) -> None:
        records = _sync_stored_table(books, data_dir, entity_table)
        key = get_id_column(entity_table)
        existing = F.col("held")
        if ledger_table not in books:
            null_struct = F.struct(
                *(
                    F.lit(None).alias(column)
                    for column in ("balance", "taken", *_FLOW_COLUMNS)
                )
            )
            books.seed(
                ledger_table,
                build_rows(records.withColumn("held", null_struct), existing).drop(
                    "held"
                ),
            )
            return
        stored = books.read(ledger_table)
        expected = build_rows(
            records.join(stored.select(key, F.struct("*").alias("held")), key, "left"),
            existing,
        )
        upserts = (
            expected.filter(~F.struct(stored.columns).eqNullSafe(existing))
            .drop("held")
            .withColumn("deleted", F.lit(False))
        )
        deletes = stored.join(records, key, "left_anti").withColumn(
            "deleted", F.lit(True)
        )
        changes = materialize(upserts.union(deletes))
        if not changes.isEmpty():
            books.merge(ledger_table, changes, [key])

    reconcile("accounts", "students", build_accounts)
    if ENROLL in terms.services:
        reconcile("course_seats", "courses", build_course_seats)
        read_tables_for_update(books, data_dir, "enrollments")


def _sync_stored_table(books: PendingVersion, data_dir: str, name: str) -> DataFrame:
    """Return a stored table after ingesting records added to a separate ``data_dir`` since the last payments run."""
    [records], key, seen_ids_table = (
        read_tables_for_update(books, data_dir, name),
        get_id_column(name),
        f"delivered_{name}",
    )
    if books.lies_in(data_dir):
        return records
    source = read_table(books.spark, data_dir, name)
    if seen_ids_table not in books:
        books.append(seen_ids_table, source.select(key))
    elif not (
        new_records := materialize(
            source.join(books.read(seen_ids_table), key, "left_anti")
        )
    ).isEmpty():
        books.append(seen_ids_table, new_records.select(key))
        books.append(
            name,
            conform_to_schema(
                new_records.join(records, key, "left_anti"), records.schema
            ),
        )
    return books.read(name)


def _cap_balance(balance: Column) -> Column:
    return F.when(balance > MAX_BALANCE, MAX_BALANCE).otherwise(balance)


def read_call_journal(books: Snapshot) -> DataFrame:
    """Return all processed calls with their verdicts."""
    return union_all(map(books.read, CALL_JOURNALS))


def serve_calls(
    books: PendingVersion, calls: DataFrame, terms: SettlementOptions
) -> None:
    """Process calls in event-time order, skipping those that any job has already processed in this directory.

    With ``rewind``, late-arriving calls are also applied in order: the calls they may affect are rolled back
    and replayed after them, and the replay counts are recorded in ``late_call_replays``.
    """
    is_accepted = F.col("verdict") == "accepted"
    affected = None
    calls = filter_unprocessed_events(books, calls, "call_id", *CALL_JOURNALS)
    if terms.rewind and CALL_JOURNALS[0] in books:
        affected = _find_affected_calls(books, calls := materialize(calls))
    calls = calls.withColumn("standing_balance", F.lit(None).cast(BALANCE_TYPE))
    if affected is not None:
        credit_only = F.col("standing_balance").isNotNull()
        counts = affected.agg(
            F.count_if(~credit_only).alias("judged_again"),
            F.count_if(credit_only).alias("credited_again"),
        )
        books.append("late_call_replays", counts)
        _post_accepted_calls(books, terms, affected.filter(is_accepted), sign=-1)
        delete_call_audit_entries(books, affected)
        calls = calls.union(affected.select(calls.columns))

    verdicts = materialize(settle_proposals(_build_proposals(books, terms, calls)))
    for journal_table, condition in zip(CALL_JOURNALS, (is_accepted, ~is_accepted)):
        if affected is None:
            books.append(journal_table, verdicts.filter(condition))
        else:
            books.merge(
                journal_table, verdicts.withColumn("deleted", ~condition), ["call_id"]
            )
    changes = _build_changed_records(books, terms, verdicts.filter(is_accepted))
    _post_accepted_calls(books, terms, verdicts.filter(is_accepted), sign=1)
    if ENROLL in terms.services:
        books.append(
            "enrollments",
            conform_to_schema(changes["enrollment"], books.read("enrollments").schema),
        )
    append_maintenance_audit(books, "payments", changes, terms.run_time, terms.actor)


def _find_affected_calls(books: Snapshot, late_calls: DataFrame) -> DataFrame | None:
    """Return the processed calls that late-arriving calls may affect, or None if there are none.

    A verdict can change only if the call's payer or course is affected. A transfer that only credits an affected
    account stays accepted and carries its payer's ``standing_balance``, so invalidation does not propagate to the payer.
    """
    start_micros, call_id = late_calls.select(
        F.unix_micros("called_at"), "call_id"
    ).orderBy(*_CALL_ORDER).first() or (None, None)
    called_at = F.col("called_at")
    start = F.timestamp_micros(F.lit(start_micros).cast("long"))
    candidates = read_call_journal(books).filter(
        (called_at >= start) & ((called_at > start) | (F.col("call_id") > call_id))
    )
    if candidates.isEmpty():
        return None

    verdict = F.col("verdict")
    is_transfer = F.col("service") == TRANSFER
    payer = F.format_string("student %d", "student_id")
    payee = F.format_string("student %d", "other_student_id")
    course = F.format_string("course %d", "course_id")
    effects = {
        "turn": F.struct(*_CALL_ORDER),
        "writes": F.array(payer, F.when(is_transfer, payee).otherwise(course)),
    }
    read_set = F.when(
        ~is_transfer & verdict.isin("accepted", "no_seat", "already_enrolled"),
        F.array(payer, course),
    )
    read_set = read_set.when(verdict.isin("accepted", "low_balance"), F.array(payer))
    candidates = materialize(candidates.withColumns({**effects, "reads": read_set}))

    affected_resources = find_affected_resources(
        candidates, late_calls.withColumns(effects)
    )
    flagged_calls = lookup_join(
        candidates,
        find_affected_turns(candidates, affected_resources),
        "turn",
        "in_doubt",
    )
    affected_writes = find_affected_turns(
        candidates.filter(verdict == "accepted"), affected_resources, "writes"
    )
    affected = lookup_join(flagged_calls, affected_writes, "turn", "credits").filter(
        F.col("in_doubt") | F.col("credits")
    )
    affected = materialize(
        affected.withColumn(
            "standing_balance", F.when(~F.col("in_doubt"), F.col("balance_after"))
        )
    )
    return None if affected.isEmpty() else affected


def _build_proposals(
    books: Snapshot, terms: SettlementOptions, calls: DataFrame
) -> DataFrame:
    accounts = books.read("accounts")
    service = F.col("service")
    proposals = []
    if TRANSFER in terms.services:
        transfers = enrich_transfer_calls(calls.filter(service == TRANSFER), accounts)
        proposals.append(propose_transfers(transfers, terms.limited))
    if ENROLL in terms.services:
        tables = accounts, books.read("course_seats"), books.read("enrollments")
        enrollment_calls = enrich_enrollment_calls(
            calls.filter(service == ENROLL), *tables
        )
        proposals.append(propose_enrollments(enrollment_calls, terms.limited))
    return union_all(proposals)


def build_postings(accepted: DataFrame) -> dict[str, DataFrame]:
    """Return the values that each accepted call writes to the records it changes, keyed by entity."""
    enrollments = accepted.filter(F.col("service") == ENROLL)
    student_id = F.col("student_id")
    non_self_transfers = accepted.filter(
        (F.col("service") == TRANSFER) & (student_id != F.col("other_student_id"))
    )
    balances = accepted.select(
        *_CALL_ORDER, student_id, _cap_balance(F.col("balance_after")).alias("balance")
    )
    return {
        "student": balances.union(
            non_self_transfers.select(
                *_CALL_ORDER, "other_student_id", _cap_balance(F.col("target_after"))
            )
        ),
        "course": enrollments.select(
            *_CALL_ORDER, "course_id", F.col("target_after").cast("int").alias("seats")
        ),
        "enrollment": enrollments.select(
            *_CALL_ORDER,
            student_id,
            "course_id",
            F.col("called_at").alias("modified_at"),
        ),
    }


def _build_changed_records(
    books: Snapshot, terms: SettlementOptions, accepted: DataFrame
) -> dict[str, DataFrame]:
    """Expand the postings into full records with an ``op`` column. New enrollments get previously unused ids."""
    postings = build_postings(accepted)

    def build_updates(entity: str, column: str) -> DataFrame:
        base_records = books.read(f"{entity}s").drop(column)
        return (
            postings[entity]
            .join(base_records, f"{entity}_id")
            .withColumn("op", F.lit(UPDATE))
        )

    changes = {"student": build_updates("student", "balance")}
    if ENROLL in terms.services:
        inserts = with_sequential_ids(
            postings["enrollment"],
            "enrollment_id",
            _CALL_ORDER,
            get_used_ids(books, "enrollments"),
        )
        changes |= {
            "course": build_updates("course", "seats"),
            "enrollment": inserts.withColumn("op", F.lit(INSERT)),
        }
    return changes


def _post_accepted_calls(
    books: PendingVersion, terms: SettlementOptions, accepted: DataFrame, sign: int
) -> None:
    """Apply accepted calls to balances and seat counts. A ``sign`` of -1 rolls them back and deletes their enrollments."""

    def merge_updates(
        ledger_table: str,
        updates: DataFrame,
        entity_table: str,
        column: str,
        value: Column,
    ) -> None:
        key = updates.columns[0]
        records = books.read(entity_table)
        books.merge(ledger_table, updates, [key])
        updated_records = records.drop(column).join(
            updates.select(key, value.alias(column)), key
        )
        books.merge(
            entity_table, conform_to_schema(updated_records, records.schema), [key]
        )

    accounts = materialize(
        _compute_updated_accounts(books.read("accounts"), accepted, sign)
    )
    merge_updates(
        "accounts", accounts, "students", "balance", _cap_balance(F.col("balance"))
    )
    if ENROLL not in terms.services:
        return
    seats = books.read("course_seats")
    enrollment_keys = accepted.filter(F.col("service") == ENROLL).select(
        "student_id", "course_id"
    )
    counts = seats.join(enrollment_keys.groupBy("course_id").count(), "course_id")
    exprs = {
        "seats": F.col("seats") - sign * F.col("count"),
        "taken": F.col("taken") + sign * F.col("count"),
    }
    merge_updates(
        "course_seats",
        conform_to_schema(counts.withColumns(exprs), seats.schema),
        "courses",
        "seats",
        F.col("seats"),
    )
    if sign < 0:
        deletes = materialize(
            books.read("enrollments").join(
                enrollment_keys, enrollment_keys.columns, "left_semi"
            )
        )
        record_id_watermarks(books, enrollments=deletes)
        books.merge(
            "enrollments",
            deletes.withColumn("deleted", F.lit(True)),
            enrollment_keys.columns,
        )


def _compute_updated_accounts(
    accounts: DataFrame, accepted: DataFrame, sign: int
) -> DataFrame:
    def get_flow(service: str, id_column: str, flow_column: str) -> DataFrame:
        return (
            accepted.filter(F.col("service") == service)
            .select(id_column, "amount")
            .toDF("student_id", flow_column)
        )

    def signed_sum(flow_column: str) -> Column:
        total = F.coalesce(F.sum(flow_column), F.lit(0))
        return (total if sign > 0 else -total).alias(f"new_{flow_column}")

    flows = [
        get_flow(TRANSFER, "student_id", "sent"),
        get_flow(TRANSFER, "other_student_id", "received"),
    ]
    deltas = (
        union_all([*flows, get_flow(ENROLL, "student_id", "fees")])
        .groupBy("student_id")
        .agg(*map(signed_sum, _FLOW_COLUMNS))
    )
    balance = (
        F.col("balance") + F.col("new_received") - F.col("new_sent") - F.col("new_fees")
    )
    totals = [
        (F.col(name) + F.col(f"new_{name}")).cast(BALANCE_TYPE).alias(name)
        for name in _FLOW_COLUMNS
    ]
    return accounts.join(deltas, "student_id").select(
        "student_id", balance.cast(BALANCE_TYPE).alias("balance"), *totals
    )
