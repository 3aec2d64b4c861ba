"""Point-in-time enrichment of the request log with user profiles.

Students are a versioned dimension: ``opening_profiles`` is the snapshot taken when the stream first started, and
``profile_versions`` holds a timestamped version for each effective change. An enriched request therefore does not
depend on processing time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.operators.as_of import as_of
from campusworks.operators.changelog import DELETE
from campusworks.operators.joins import (
    build_pushdown_filter,
    semi_join_batch,
    union_all,
)
from campusworks.plans.logs.request_log import (
    normalize_requests,
    user_profile,
    with_user_columns,
)
from campusworks.plans.maintenance.student_changes import (
    STUDENT_VALUE_COLUMNS,
    validate_student_changes,
)
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Snapshot, Store
from campusworks.sources.tables import read_table
from campusworks.streaming.change_feed import (
    select_entity_changes,
    replay_batch,
    revise,
)
from campusworks.streaming.requests import stream_to_log
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)

_KEY_COLUMNS = ["student_id"]


def enrich_requests_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream raw requests into the stored log with each user's profile as of the request time, and return the log.

    A request reflects exactly the student changes at or before its timestamp, however late it arrives. New change
    log files are ingested before each batch, so a change must be delivered no later than the requests that should
    reflect it.
    """
    changes = select_entity_changes(
        read_table_stream(spark, data_dir, "record_changes"),
        "student",
        _KEY_COLUMNS,
        list(STUDENT_VALUE_COLUMNS),
    )
    changes = validate_student_changes(changes)[0].drop("actor", "modified_at")
    store = Store(spark, output_dir)
    if "opening_profiles" not in store:
        with store.release() as release:
            students = read_table(spark, data_dir, "students").select(
                *_KEY_COLUMNS, *STUDENT_VALUE_COLUMNS
            )
            release.replace("opening_profiles", students.orderBy(_KEY_COLUMNS))
            release.seed("current_profiles", release.read("opening_profiles"))
            release.create("profile_versions", changes.schema)

    def enrich(batch: DataFrame) -> DataFrame:
        stream_to_store(
            changes, store, "profile_changes", _add_profile_versions, AVAILABLE_NOW
        )
        return _join_profiles(materialize(batch), store)

    requests = normalize_requests(
        read_table_stream(spark, data_dir, "web_requests", pace)
    )
    request_log = stream_to_log(requests, store.root, "request_log_as_of", enrich, pace)
    return request_log.select(
        "request_id",
        "ts",
        "user_id",
        "user_name",
        "user_address",
        "user_balance",
        "user_error",
    )


def _add_profile_versions(release: PendingVersion, changes: DataFrame) -> None:
    changes = materialize(changes)
    current_profiles = release.read("current_profiles").filter(
        build_pushdown_filter(changes, "student_id")
    )
    replay = replay_batch(
        release,
        "current_profiles",
        current_profiles,
        changes,
        _KEY_COLUMNS,
        updatable=list(STUDENT_VALUE_COLUMNS),
    )
    versions = replay.changes.selectExpr(
        *changes.columns, "again", "NOT effective AS deleted"
    )
    revise(release, "profile_versions", versions)
    release.merge("current_profiles", replay.touched_rows(), _KEY_COLUMNS)


def _join_profiles(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Join each request to its user's profile as of the request time.

    Only rows whose ``user_id`` is formatted exactly like a student id are joined, so anonymous requests avoid the shuffle.
    """
    student_id = F.col("user_id").try_cast("long")
    is_student_id = student_id.cast("string").eqNullSafe(F.col("user_id"))
    as_of_columns = {"stamp": F.col("ts"), "change_id": F.lit(2**63 - 1)}
    student_requests = requests.filter(is_student_id).withColumns(
        {"student_id": student_id, **as_of_columns}
    )
    versions = union_all(map(snapshot.read, ("opening_profiles", "profile_versions")))
    versions = semi_join_batch(
        versions.filter(build_pushdown_filter(student_requests, "student_id")),
        student_requests,
        _KEY_COLUMNS,
    )
    state = F.struct(
        F.when(~F.col("op").eqNullSafe(DELETE), user_profile()).alias("profile")
    )
    joined = as_of(
        student_requests,
        versions.withColumn("state", state),
        _KEY_COLUMNS,
        ["stamp", "change_id"],
        "state",
    )
    return with_user_columns(
        union_all([joined, requests.filter(~is_student_id)]), F.col("state.profile")
    )
