"""State shared by jobs that modify the same store: processed events and id high-water marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.operators.joins import union_all, anti_join_history
from campusworks.sources.formats import create_empty_df
from campusworks.sources.schemas import ID, get_id_column, build_struct
from campusworks.sources.store import PendingVersion, Snapshot

# Journal tables in which each job type records the events it has processed.
CALL_JOURNALS = ("accepted_calls", "refused_calls")
STUDENT_JOURNAL = "judged_student_changes"
STAFFING_JOURNALS = ("teacher_audit", "course_audit", "refused_staffing_changes")
ENROLLMENT_JOURNAL = "enrollments_journal"
BULK_DELETE_JOURNAL = "effective_bulk_deletes"
CHANGE_JOURNALS = (
    STUDENT_JOURNAL,
    *STAFFING_JOURNALS,
    ENROLLMENT_JOURNAL,
    BULK_DELETE_JOURNAL,
)
# Journal of the streaming job that covers all records and processes every event type.
EVENT_JOURNAL = "record_events"

_MAX_IDS_TABLE = "highest_ids"


def filter_unprocessed_events(
    snapshot: Snapshot, events: DataFrame, id_column: str, *journals: str
) -> DataFrame:
    """Return the events not yet recorded in the given journals or in ``EVENT_JOURNAL``."""
    processed_ids = [
        snapshot.read(name).select(id_column)
        for name in (*journals, EVENT_JOURNAL)
        if name in snapshot
    ]
    return (
        anti_join_history(events, union_all(processed_ids), [id_column]).select(
            events.columns
        )
        if processed_ids
        else events
    )


def record_id_watermarks(pending_version: PendingVersion, **tables: DataFrame) -> None:
    """Record the maximum id in the given rows of each table. Jobs must call this for any rows they delete."""
    max_ids = (
        df.agg(F.lit(name), F.max(get_id_column(name))).toDF("table_name", "id")
        for name, df in tables.items()
    )
    pending_version.append(_MAX_IDS_TABLE, union_all(max_ids))


def read_id_watermarks(snapshot: Snapshot, table_name: str) -> DataFrame:
    """Return a table's recorded watermarks under its id column name. There may be several, including the maximum."""
    if _MAX_IDS_TABLE not in snapshot:
        return create_empty_df(
            snapshot.spark, build_struct(**{get_id_column(table_name): ID})
        )
    return (
        snapshot.read(_MAX_IDS_TABLE)
        .filter(F.col("table_name") == table_name)
        .select(F.col("id").alias(get_id_column(table_name)))
    )


def get_used_ids(
    snapshot: Snapshot, table_name: str, reuse_ids: bool = False
) -> DataFrame:
    """Return the ids that new ids must exceed: existing ids and, unless ``reuse_ids``, watermarks of deleted rows."""
    existing_ids = snapshot.read(table_name).select(get_id_column(table_name))
    return (
        existing_ids
        if reuse_ids
        else existing_ids.union(read_id_watermarks(snapshot, table_name))
    )
