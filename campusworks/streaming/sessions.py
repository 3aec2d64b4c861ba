"""Track open sessions: a session opens on login, closes on logout, and expires after 24 hours.

The streaming state holds only open sessions and uses event-time timeouts. A session is evicted from the state when it
closes or expires. Its history is persisted in the stored table, which late events can still update.

Python call overhead far exceeds the per-session work, so sessions are hashed into groups that share a call and a timeout.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from campusworks.functions.criteria import all_of
from campusworks.functions.dates import TimestampLike, as_timestamp, timestamp_literal
from campusworks.functions.labels import first_matching_label
from campusworks.operators.joins import build_pushdown_filter, semi_join_batch
from campusworks.plans.logs.request_log import request_time
from campusworks.session import register_pickle_by_value, get_shuffle_partitions
from campusworks.sources.schemas import ID, TEXT, build_struct
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Store
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)

register_pickle_by_value(__name__)

SESSION_LIFETIME = timedelta(hours=24)

_KEY_COLUMNS = ["student_id", "session_id"]
# An expiry event carries the timestamp and request ID of the expired login.
_EVENT_TYPES = _LOGIN, _LOGOUT, _EXPIRY = "login", "logout", "expiry"
_EVENT_SCHEMA = build_struct(
    student_id=ID, session_id=TEXT, micros=ID, request_id=ID, event=TEXT
)
_OPEN_LOGINS_SCHEMA = build_struct(
    **{field.name: ArrayType(field.dataType) for field in _EVENT_SCHEMA[:-1]}
)
_GROUPS_PER_PARTITION = 8


def get_session_states(sessions: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return each stored session's state at ``as_of``, with the student's open session count."""
    end_conditions = {
        "closed": F.col("logout") > F.col("login"),
        "expired": F.col("login.ts")
        <= timestamp_literal(as_timestamp(as_of) - SESSION_LIFETIME),
    }
    state = first_matching_label(end_conditions, otherwise="open").alias(
        "session_state"
    )
    states = sessions.where(F.col("login").isNotNull()).select(
        *_KEY_COLUMNS, F.col("login.ts").alias("last_login"), state
    )
    open_by_student = states.where(F.col("session_state") == "open").groupBy(
        "student_id"
    )
    open_counts = materialize(open_by_student.agg(F.count("*").alias("open_sessions")))
    return states.join(open_counts, "student_id", "left").fillna({"open_sessions": 0})


def stream_session_states(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: TimestampLike | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert sessions from the stream of logins and logouts, and return their states.

    The ``sessions`` table holds each session's latest login and logout, so events may arrive out of order. Its
    ``session_state`` follows the event time of the requests seen so far: an expiry is published as soon as any request
    advances the watermark to 24 hours after the login.

    States are returned as of ``as_of``, which defaults to the end of the run and does not affect the stored data.
    Every event is retained in ``session_events``, which is used to recompute sessions with activity after ``as_of``.
    """
    events = _with_expiry_events(
        read_table_stream(spark, data_dir, "web_requests", pace)
    )
    event_order = F.struct(F.timestamp_micros("micros").alias("ts"), "request_id")
    events = events.select(
        *_KEY_COLUMNS,
        *[
            F.when(F.col("event") == name, event_order).alias(name)
            for name in _EVENT_TYPES
        ],
    )

    def upsert_batch(release: PendingVersion, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        release.append("session_events", batch_df)
        existing_df = semi_join_batch(
            release.read("sessions").where(
                build_pushdown_filter(batch_df, "student_id")
            ),
            batch_df,
            _KEY_COLUMNS,
        )
        release.merge(
            "sessions",
            _get_latest_sessions(batch_df.union(existing_df.select(batch_df.columns))),
            _KEY_COLUMNS,
        )

    store = Store(spark, output_dir)
    with store.release() as release:
        release.create("sessions", _get_latest_sessions(events).schema)
        release.create("session_events", events.schema)
    stream_to_store(events, store, "sessions", upsert_batch, pace)
    as_of = as_of or datetime.now(timezone.utc)
    return get_session_states(_get_sessions_as_of(store, as_of), as_of)


def _with_expiry_events(requests: DataFrame) -> DataFrame:
    """Extract logins and logouts from the request stream, adding an expiry event for each login left open for 24 hours.

    Spark drops rows older than the watermark. To avoid losing late events, each request advances the watermark through
    a separate row, while the event rows have a null watermark column and are never considered late.
    """
    is_auth_event = F.col("auth_event").isin(_LOGIN, _LOGOUT) & all_of(
        *(F.col(name).isNotNull() for name in _KEY_COLUMNS)
    )
    columns = [
        *_KEY_COLUMNS,
        F.unix_micros(request_time()).alias("micros"),
        "request_id",
        F.col("auth_event").alias("event"),
    ]
    event_time = F.least(request_time(), "arrived_at")
    watermark_col = F.explode(
        F.when(is_auth_event, F.array(event_time, F.lit(None))).otherwise(
            F.array(event_time)
        )
    ).alias("clock")
    watermarked_df = (
        requests.select(*columns, watermark_col)
        .withWatermark("clock", "0 seconds")
        .where(F.col("clock").isNull())
    )
    group_id = F.pmod(
        F.xxhash64(*_KEY_COLUMNS),
        _GROUPS_PER_PARTITION * get_shuffle_partitions(requests.sparkSession),
    )
    groups = watermarked_df.withColumn("group", group_id).groupBy("group")
    expiries = groups.applyInPandasWithState(
        _expire_open_logins,
        _EVENT_SCHEMA,
        _OPEN_LOGINS_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return requests.where(is_auth_event).select(columns).union(expiries)


def _expire_open_logins(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a group's expired logins, keep open logins in state, and set the timeout to the earliest expiry."""
    latest_events = (
        pd.DataFrame(dict(zip(_OPEN_LOGINS_SCHEMA.names, state.get), event=_LOGIN))
        if state.exists
        else None
    )
    for frame in () if state.hasTimedOut else frames:
        events = pd.concat([latest_events, frame[_EVENT_SCHEMA.names]]).sort_values(
            ["micros", "request_id"]
        )
        latest_events = events.drop_duplicates(_KEY_COLUMNS, keep="last")
    logins = latest_events[latest_events["event"] == _LOGIN]
    expiry_ms = -(-logins["micros"].to_numpy() // 1000) + SESSION_LIFETIME // timedelta(
        milliseconds=1
    )
    is_open = expiry_ms > state.getCurrentWatermarkMs()
    if is_open.any():
        state.update(
            tuple(logins[name][is_open].tolist() for name in _OPEN_LOGINS_SCHEMA.names)
        )
        state.setTimeoutTimestamp(int(expiry_ms[is_open].min()))
    else:
        state.remove()
    yield logins[~is_open].assign(event=_EXPIRY)


def _get_latest_sessions(events: DataFrame) -> DataFrame:
    login = F.col("login")
    end_conditions = {
        "closed": login.isNull() | (F.col("logout") > login),
        "expired": F.col("expiry") >= login,
    }
    sessions = events.groupBy(_KEY_COLUMNS).agg(
        *[F.max(name).alias(name) for name in _EVENT_TYPES]
    )
    return sessions.withColumn(
        "session_state", first_matching_label(end_conditions, otherwise="open")
    )


def _get_sessions_as_of(store: Store, as_of: TimestampLike) -> DataFrame:
    sessions = store.read("sessions")
    within_cutoff = F.greatest("login.ts", "logout.ts") <= timestamp_literal(as_of)
    events_to_replay = (
        store.read("session_events")
        .where(within_cutoff)
        .join(sessions.where(~within_cutoff), _KEY_COLUMNS, "left_semi")
    )
    return sessions.where(within_cutoff).unionByName(
        _get_latest_sessions(events_to_replay)
    )
