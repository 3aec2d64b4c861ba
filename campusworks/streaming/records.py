"""Maintain a single current state of the school's records by applying changes and payments in event-time order.

Every event is journaled, and the before image of each record it modifies is stored in ``record_undo``. When an event
arrives late, only the events that depend on it through shared records are rolled back and reapplied after it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.operators.changelog import DELETE, INSERT, PATCH, UPDATE, ReplayResult
from campusworks.operators.joins import semi_join_batch, union_all
from campusworks.operators.mutations import with_sequential_ids
from campusworks.operators.reach import find_affected_resources, find_affected_turns
from campusworks.plans.audit.stored import EVENT_TRAIL, build_audit_entries
from campusworks.plans.bookkeeping import (
    CALL_JOURNALS,
    CHANGE_JOURNALS,
    EVENT_JOURNAL,
    filter_unprocessed_events,
    record_id_watermarks,
    read_id_watermarks,
)
from campusworks.plans.maintenance.events import (
    ENTITY_SPECS,
    apply_events,
    event_sequence_key,
)
from campusworks.plans.payments.rules import ENROLL, TRANSFER
from campusworks.session import run_concurrently
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Snapshot, Store, merge_rows
from campusworks.sources.tables import read_tables_for_update
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_in_event_time_order,
)

_UNDO_TABLE = "record_undo"


def stream_school_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    wait_hours: float = 0,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the change log, transfers and enrollment calls to the stored records, and return their final state.

    Each event is applied to the state left by all earlier events, under the rules of the job for its type; on equal
    timestamps, changes precede calls. A call that would overflow a balance is rejected. Deleting a student or a
    course cascades to its enrollments, without refunds.

    Each batch atomically commits the four tables, ``record_audit`` with a row for every affected record, and
    ``record_events`` with each event's verdict. Events already processed by another job in this store are skipped.
    A late event triggers corrections to all of these; ``wait_hours`` buffers events to make that less frequent.
    """
    store = Store(spark, output_dir)
    with store.release() as release:
        *_, enrollments = read_tables_for_update(
            release, data_dir, *(f"{entity}s" for entity in ENTITY_SPECS)
        )
        record_id_watermarks(release, enrollments=enrollments)
    changes = read_table_stream(spark, data_dir, "record_changes", pace).filter(
        F.col("entity").isin(*ENTITY_SPECS)
    )
    calls = read_table_stream(spark, data_dir, "service_calls", pace).filter(
        F.col("service").isin(TRANSFER, ENROLL)
    )
    calls = calls.select(
        "call_id",
        "called_at",
        "service",
        "student_id",
        "other_student_id",
        "course_id",
        "amount",
    )
    streams = [
        changes.drop("evaluation_id", "enrollment_id", "detail", "client_ip"),
        calls.withColumnsRenamed({"called_at": "stamp", "service": "entity"}),
    ]
    stream_in_event_time_order(
        union_all(streams),
        "stamp",
        wait_hours,
        store,
        "record_events",
        _apply_event_batch,
        pace,
    )
    return _list_current_records(store)


def _list_current_records(snapshot: Snapshot) -> DataFrame:
    enrollment_keys = (
        snapshot.read("enrollments").select("student_id", "course_id").distinct()
    )

    def select_records(entity: str, name_column: str, *value_columns: str) -> DataFrame:
        key_column = f"{entity}_id"
        records = snapshot.read(f"{entity}s")
        if key_column in enrollment_keys.columns:
            records = records.join(
                enrollment_keys.groupBy(key_column).agg(F.count("*").alias("enrolled")),
                key_column,
                "left",
            )
            records = records.fillna({"enrolled": 0})
            value_columns = (*value_columns, "enrolled")
        projected = records.select(
            F.lit(f"{entity}s"), key_column, name_column, *value_columns
        )
        return projected.toDF("table_name", "record_id", "record_name", *value_columns)

    projections = [
        ("student", "last_name", "balance"),
        ("teacher", "teacher_name"),
        ("course", "course_name", "seats"),
    ]
    output_columns = [
        "table_name",
        "record_id",
        "record_name",
        "balance",
        "seats",
        "enrolled",
    ]
    return union_all(select_records(*projection) for projection in projections).select(
        output_columns
    )


def _event_order_key(sequence_key: Column) -> Column:
    return F.struct("stamp", sequence_key.alias("place")).alias("turn")


def _apply_event_batch(release: PendingVersion, batch: DataFrame) -> None:
    events, tables = _get_new_events(release, batch), {
        entity: release.read(f"{entity}s") for entity in ENTITY_SPECS
    }
    if events.isEmpty():
        return
    affected_events, rollback_rows = _find_affected_events(release, events), {}
    if affected_events is not None:
        undo_rows = materialize(
            semi_join_batch(
                _filter_since_earliest_event(
                    release.read(_UNDO_TABLE), affected_events
                ),
                affected_events,
                ["turn"],
            )
        )
        rollback_rows = {
            entity: _build_rollback_rows(entity, table, undo_rows)
            for entity, table in tables.items()
        }
        tables = {
            name: merge_rows(tables[name], rows, ENTITY_SPECS[name].key)
            for name, rows in rollback_rows.items()
        }
        events = events.unionByName(affected_events.drop("verdict"))
    result = apply_events(tables, events.withColumn("change_id", F.col("turn.place")))

    def write_history(table_name: str, rows: DataFrame) -> None:
        if affected_events is None:
            release.append(table_name, rows)
        else:
            tombstones = affected_events.select("turn", F.lit(True).alias("deleted"))
            release.merge(
                table_name,
                union_all([rows.withColumn("deleted", F.lit(False)), tombstones]),
                ["turn"],
            )

    verdicts = result.verdicts.toDF("place", "verdict")
    write_history(
        EVENT_JOURNAL,
        events.join(verdicts, F.col("turn.place") == F.col("place")).drop("place"),
    )
    write_history(
        EVENT_TRAIL,
        union_all(
            _build_audit_rows(*entity_replay)
            for entity_replay in result.replays.items()
        ),
    )
    write_history(
        _UNDO_TABLE,
        union_all(
            _build_undo_rows(*entity_replay) for entity_replay in result.replays.items()
        ),
    )
    final_rows = run_concurrently(
        release.spark, *(replay.final_rows for replay in result.replays.values())
    )
    for entity, rows in zip(result.replays, final_rows):
        key_columns = ENTITY_SPECS[entity].key
        rows = (
            rows.unionByName(rollback_rows[entity].join(rows, key_columns, "left_anti"))
            if rollback_rows
            else rows
        )
        release.merge(f"{entity}s", rows, key_columns)


def _get_new_events(release: PendingVersion, batch: DataFrame) -> DataFrame:
    """Return the unprocessed events with their ordering key, ``turn``.

    An event that may create an enrollment is assigned its enrollment id here, and keeps it across replays.
    """
    is_call = F.col("call_id").isNotNull()
    batch = materialize(
        batch.distinct().select(
            "*",
            _event_order_key(event_sequence_key(F.col("change_id"), F.col("call_id"))),
        )
    )
    calls = filter_unprocessed_events(
        release, batch.filter(is_call), "call_id", *CALL_JOURNALS
    )
    events = calls.union(
        filter_unprocessed_events(
            release, batch.filter(~is_call), "change_id", *CHANGE_JOURNALS
        )
    )
    needs_id = (F.col("entity") == ENROLL) | (
        (F.col("entity") == "enrollment") & (F.col("op") == INSERT)
    )
    enrollment_events = with_sequential_ids(
        events.filter(needs_id),
        "enrollment_id",
        ["turn"],
        read_id_watermarks(release, "enrollments"),
    )
    events = materialize(union_all([events.filter(~needs_id), enrollment_events]))
    record_id_watermarks(release, enrollments=events)
    return events


def _filter_since_earliest_event(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return the history rows at or after the earliest event's timestamp. Older files are skipped."""
    min_micros = events.agg(F.min(F.unix_micros("stamp"))).first()[0]
    return history.filter(
        F.col("stamp") >= F.timestamp_micros(F.lit(min_micros).cast("long"))
    )


def _find_affected_events(
    snapshot: Snapshot, late_events: DataFrame
) -> DataFrame | None:
    """Return the journaled events that may transitively depend on ``late_events``, or None if there are none.

    An event is assumed to read and write every record it references, including enrollments removed by a cascading
    delete. Teacher and course changes are rare, so they are all treated as depending on each other.
    """
    if (
        EVENT_JOURNAL not in snapshot
        or (
            journal := _filter_since_earliest_event(
                snapshot.read(EVENT_JOURNAL), late_events
            )
        ).isEmpty()
    ):
        return None
    entity_by_column = {
        "student_id": "student",
        "other_student_id": "student",
        "course_id": "course",
    }
    resource_keys = [
        F.concat(F.lit(f"{entity} "), F.col(column).cast("string"))
        for column, entity in entity_by_column.items()
    ]
    resources = F.array_compact(
        F.array(
            *resource_keys,
            F.when(F.col("entity").isin("teacher", "course"), "staffing"),
        )
    )
    cascade_deletes = _filter_since_earliest_event(
        snapshot.read(_UNDO_TABLE), late_events
    ).filter((F.col("entity") == "enrollment") & (F.col("op") == DELETE))
    access_columns = ["turn", resources.alias("reads"), resources.alias("writes")]
    access_history = materialize(
        union_all([journal, cascade_deletes]).select(access_columns)
    )
    affected_keys = find_affected_turns(
        access_history,
        find_affected_resources(access_history, late_events.select(access_columns)),
    )
    affected_events = materialize(journal.join(affected_keys, "turn", "left_semi"))
    return None if affected_events.isEmpty() else affected_events


def _build_audit_rows(entity: str, replay: ReplayResult) -> DataFrame:
    op = F.when(F.col("op") == PATCH, UPDATE).otherwise(F.col("op"))
    sequence_key = F.col("change_id")
    id_columns = {
        "call_id": F.when(sequence_key.is_call, sequence_key.id),
        "change_id": F.xxhash64(sequence_key, F.lit(entity), *replay.key),
    }
    return build_audit_entries(
        entity,
        replay.effective.withColumns(
            {**id_columns, "op": op, "turn": _event_order_key(sequence_key)}
        ),
        {},
        "turn",
    )


def _build_undo_rows(entity: str, replay: ReplayResult) -> DataFrame:
    before_image = F.col("found").alias(entity)
    after_amounts = [
        F.col(column).alias(f"{column}_left") for column in ENTITY_SPECS[entity].moved
    ]
    rows = replay.effective.select(
        "stamp",
        _event_order_key(F.col("change_id")),
        "op",
        *replay.key,
        before_image,
        *after_amounts,
    )
    return rows.withColumn("entity", F.lit(entity))


def _build_rollback_rows(
    entity: str, table: DataFrame, undo_rows: DataFrame
) -> DataFrame:
    """Return each record in ``undo_rows`` restored to its earliest before image, or flagged ``deleted`` if it had none.

    Later writes by other jobs are preserved: columns that no event sets, and deltas applied to amount columns.
    """
    key_columns, updatable_columns, amount_columns = ENTITY_SPECS[entity]
    latest_amounts = [
        F.max_by(f"{column}_left", "turn").alias(f"{column}_left")
        for column in amount_columns
    ]
    aggregates = [
        F.min_by(entity, "turn").alias("found"),
        F.max(F.col("op") == DELETE).alias("was_deleted"),
        *latest_amounts,
    ]
    entity_undo_rows = undo_rows.filter(F.col("entity") == entity)
    current_rows = (
        semi_join_batch(table, entity_undo_rows, key_columns)
        .groupBy(key_columns)
        .agg(F.first(F.struct(table.columns)).alias("now"))
    )
    before_image = F.col("found")
    current_image = F.when(~F.col("was_deleted"), F.col("now"))

    def restore_column(column: str) -> Column:
        if column in amount_columns:
            external_delta = F.coalesce(
                current_image[column] - F.col(f"{column}_left"), F.lit(0)
            )
            return F.coalesce(
                (before_image[column] + external_delta).try_cast(
                    table.schema[column].dataType
                ),
                before_image[column],
            )
        return (
            F.col(column)
            if column in key_columns
            else (
                before_image
                if column in updatable_columns
                else F.coalesce(current_image, before_image)
            )[column]
        )

    rows = (
        entity_undo_rows.groupBy(key_columns)
        .agg(*aggregates)
        .join(current_rows, key_columns, "left")
    )
    restored_columns = [
        restore_column(column).alias(column) for column in table.columns
    ]
    return materialize(
        rows.select(*restored_columns, before_image.isNull().alias("deleted"))
    )
