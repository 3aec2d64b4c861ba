"""Streaming settlement of transfers and paid enrollments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.plans.payments.books import SettlementOptions, sync_ledger, serve_calls
from campusworks.plans.payments.rules import CALL_COLUMNS
from campusworks.sources.store import Store
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_in_event_time_order,
)


def stream_account_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    wait_hours: float = 0,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Settle transfers and enrollment calls against the same balances, and return every student's account.

    Each micro-batch is processed in event-time order, and commits balances, seats, enrollments and verdicts
    atomically. When a call arrives late, the calls it can affect through shared accounts and seats are rolled
    back and replayed after it, so the ledger never depends on batch boundaries. ``wait_hours`` buffers calls
    to allow for out-of-order arrivals, which makes these replays less frequent.
    """
    store = Store(spark, output_dir)
    options = SettlementOptions(rewind=True)
    with store.release() as pending:
        sync_ledger(pending, data_dir, options)
    calls = (
        read_table_stream(spark, data_dir, "service_calls", pace)
        .filter(F.col("service").isin(*options.services))
        .select(*CALL_COLUMNS, "amount")
    )
    stream_in_event_time_order(
        calls,
        "called_at",
        wait_hours,
        store,
        "calls",
        partial(serve_calls, terms=options),
        pace,
    )
    return store.read("accounts")
