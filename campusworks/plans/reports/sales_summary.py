"""Daily sales summary, computed in full from the facts or maintained incrementally from their change feed.

A fact has a ``time_key`` (its date as a yyyyMMdd integer) and three measures. A change holds the fact's
``before`` and ``after`` images: ``before`` is null for inserts and ``after`` is null for deletes.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from campusworks.functions.numbers import from_hundredths, to_hundredths
from campusworks.operators.changelog import DELETE, INSERT, UPDATE
from campusworks.operators.joins import union_all
from campusworks.operators.ordering import first_per_group
from campusworks.plans.reports.revenue import compute_line_revenue
from campusworks.sources.schemas import SALES_FACT, build_struct
from campusworks.sources.store import PendingVersion, Store
from campusworks.sources.tables import read_table

SUMMARY_SCHEMA = build_struct(
    time_key=IntegerType(),
    amount_sold=DecimalType(15, 2),
    units_sold=LongType(),
    amount_cost=DecimalType(15, 2),
)
_MEASURE_COLUMNS = SUMMARY_SCHEMA.names[1:]
_AMOUNT_COLUMNS = ("amount_sold", "amount_cost")


def time_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def _measure_as_integer(fact: Column, measure: str) -> Column:
    """Return a fact's measure as an integer, or zero if null. Integers sum much faster than decimals."""
    return F.coalesce(
        to_hundredths(fact[measure]) if measure in _AMOUNT_COLUMNS else fact[measure],
        F.lit(0),
    )


def _to_summary_entries(df: DataFrame, fact: Column) -> DataFrame:
    return df.select(
        fact["time_key"],
        *[_measure_as_integer(fact, name) for name in _MEASURE_COLUMNS],
    ).toDF(*SUMMARY_SCHEMA.names)


def _compute_deltas(changes: DataFrame) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    deltas = [
        _measure_as_integer(after, name) - _measure_as_integer(before, name)
        for name in _MEASURE_COLUMNS
    ]
    return changes.select(
        F.coalesce(after["time_key"], before["time_key"]), *deltas
    ).toDF(*SUMMARY_SCHEMA.names)


def _summarize(entries: DataFrame) -> DataFrame:
    totals = (
        entries.groupBy("time_key").sum(*_MEASURE_COLUMNS).toDF(*SUMMARY_SCHEMA.names)
    )
    amounts = {
        name: from_hundredths(F.col(name), SUMMARY_SCHEMA[name].dataType.precision)
        for name in _AMOUNT_COLUMNS
    }
    return totals.withColumns(amounts)


def daily_sales_summary(
    spark: SparkSession, data_dir: str, *, unit_cost: Decimal
) -> DataFrame:
    """Compute the daily sales amount, whole units sold and cost from all order lines.

    Order lines have no cost column, so units are valued at ``unit_cost``. Lines without a date are grouped under
    a null key. Prices and quantities that do not fit the target type, such as NaN, count as zero.
    """
    units = F.coalesce(F.col("l_quantity").try_cast("long"), F.lit(0))
    measures = [
        F.coalesce("cents", F.lit(0)),
        units,
        units * to_hundredths(F.lit(unit_cost)),
    ]
    order_lines = compute_line_revenue(read_table(spark, data_dir, "lineitem"))
    return _summarize(
        order_lines.select(time_key(F.col("sale_date")), *measures).toDF(
            *SUMMARY_SCHEMA.names
        )
    )


def shop_sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the shops' incremental daily totals against a snapshot of their current sales.

    The incremental totals are those that ``stream_shop_sales`` maintains. The snapshot uses each sale's latest
    image, so it is correct even if changes were lost or a sale moved to another day. Returns the snapshot
    totals and ``*_drift`` columns (incremental minus snapshot).
    """
    change_feed = read_table(spark, data_dir, "sales_changes")
    latest_changes = first_per_group(
        change_feed, ["sale_id"], [F.desc("changed_at"), F.desc("sale_change_id")]
    )
    snapshot = _to_summary_entries(
        to_fact_changes(latest_changes).filter(F.col("after").isNotNull()),
        F.col("after"),
    )
    deltas = _compute_deltas(
        to_fact_changes(change_feed).distinct().filter(_affects_summary())
    )
    drift_columns = {name: f"{name}_drift" for name in _MEASURE_COLUMNS}
    snapshot_with_offsets = snapshot.withColumns(
        {drift_column: -F.col(name) for name, drift_column in drift_columns.items()}
    )
    entries = union_all(
        [snapshot_with_offsets, deltas.withColumnsRenamed(drift_columns)]
    ).fillna(0, _MEASURE_COLUMNS)
    totals = (
        entries.groupBy("time_key")
        .sum(*snapshot_with_offsets.columns[1:])
        .toDF(*snapshot_with_offsets.columns)
    )
    precisions = {
        column: SUMMARY_SCHEMA[name].dataType.precision
        for name in _AMOUNT_COLUMNS
        for column in (name, drift_columns[name])
    }
    return totals.withColumns(
        {
            column: from_hundredths(F.col(column), precision)
            for column, precision in precisions.items()
        }
    )


def to_fact_changes(change_feed: DataFrame) -> DataFrame:
    """Select each ``sales_changes`` row's id, timestamp and the before/after images that apply to its operation."""
    before = F.when(
        F.col("op").isin(UPDATE, DELETE), F.col("before_image").cast(SALES_FACT)
    )
    after = F.when(
        F.col("op").isin(INSERT, UPDATE), F.col("after_image").cast(SALES_FACT)
    )
    return change_feed.select(
        "sale_change_id", "changed_at", before.alias("before"), after.alias("after")
    )


def _affects_summary() -> Column:
    return F.coalesce("before", "after").isNotNull() & ~_is_time_key_changed()


def _is_time_key_changed() -> Column:
    is_update = F.col("before").isNotNull() & F.col("after").isNotNull()
    return is_update & ~F.equal_null("before.time_key", "after.time_key")


def add_fact_changes(release: PendingVersion, changes: DataFrame) -> None:
    """Incrementally update ``sales_summary`` from a batch of changes, without reading the fact table.

    Each change adds its new measures and subtracts its old ones, so order does not matter. A day whose
    facts are all deleted keeps a row of zeros. Updates that change ``time_key`` are rejected and
    appended to ``rejected_fact_changes``.
    """
    release.append("rejected_fact_changes", changes.filter(_is_time_key_changed()))
    release.create("sales_summary", SUMMARY_SCHEMA)
    current_totals = _to_summary_entries(
        release.read("sales_summary"), F.struct(SUMMARY_SCHEMA.names)
    )
    release.replace(
        "sales_summary",
        _summarize(
            current_totals.union(_compute_deltas(changes.filter(_affects_summary())))
        ),
    )


def apply_fact_changes(store: Store, changes: DataFrame, batch_id: int) -> DataFrame:
    """Apply one batch of changes to the stored summary and return the result.

    Batch ids must increase monotonically. Previously applied batches are skipped, so retries are idempotent.
    """
    if not store.has_batch("fact_changes", batch_id):
        with store.release() as release:
            add_fact_changes(release, changes)
            release.record_batch("fact_changes", batch_id)
    return store.read("sales_summary")
