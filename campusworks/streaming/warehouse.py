"""Incrementally load the sales star schema (fact table and time dimension) from the stores' CDC feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.labels import first_matching_label
from campusworks.operators.changelog import DELETE, INSERT, UPDATE
from campusworks.operators.joins import (
    build_pushdown_filter,
    semi_join_batch,
    anti_join_history,
)
from campusworks.operators.ordering import first_per_group
from campusworks.sources.schemas import SALE_CHANGE_IMAGE
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Store
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_store,
)

_KEY_COLUMNS = ["sale_id"]
_ORDER_COLUMNS = ["changed_at", "sale_change_id"]
_FACT_COLUMNS = [
    *_KEY_COLUMNS,
    "time_key",
    "product_key",
    "store_key",
    *SALE_CHANGE_IMAGE.names[1:],
]


def load_sales_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update ``sales_facts`` and ``time_dimension``, and return the facts joined to their calendar attributes.

    Each fact reflects the sale's latest valid change, even if its insert is missing. ``sale_versions`` tracks that
    change, including for deleted sales, so stale changes that arrive late are ignored. Incomplete changes and updates
    that alter a sale's date are written to ``refused_sale_changes`` with a rejection reason. A fact and its time
    dimension row are published together.
    """
    changes = read_table_stream(spark, data_dir, "sales_changes", pace).withColumn(
        "reason", _rejection_reason()
    )
    store = Store(spark, output_dir)
    with store.release() as release:
        release.create("sales_facts", _extract_facts(changes).schema)
        release.create(
            "time_dimension", _build_time_dimension(_extract_facts(changes)).schema
        )
        release.create(
            "sale_versions", changes.select(*_KEY_COLUMNS, *_ORDER_COLUMNS).schema
        )
        release.create("refused_sale_changes", changes.schema)
    stream_to_store(changes, store, "sales_warehouse", _load_sales_changes, pace)
    time_dim = store.read("time_dimension")
    return (
        store.read("sales_facts")
        .join(time_dim, "time_key")
        .select(*_FACT_COLUMNS, *time_dim.columns[1:])
    )


def _parse_time_key(time_key: Column) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null if it is invalid."""
    iso_date = F.regexp_replace(time_key.cast("string"), r"(....)(..)(..)", "$1-$2-$3")
    return F.when(time_key.between(10**7, 10**8 - 1), iso_date.try_cast("date"))


def _rejection_reason() -> Column:
    op = F.col("op")
    after_image = F.col("after_image")
    required_cols = {name: F.col(name) for name in ("product_key", "store_key")}
    required_cols |= {name: after_image[name] for name in SALE_CHANGE_IMAGE.names}
    rejection_rules = {
        "unknown_op": ~op.isin(INSERT, UPDATE),
        **{f"{name}: missing": value.isNull() for name, value in required_cols.items()},
        "time_key: no_date": _parse_time_key(after_image.time_key).isNull(),
        "time_key: changed": (op == UPDATE)
        & ~after_image.time_key.eqNullSafe(F.col("before_image.time_key")),
    }
    return F.when(op != DELETE, first_matching_label(rejection_rules))


def _extract_facts(changes: DataFrame, *extra_cols: Column) -> DataFrame:
    return changes.select("*", "after_image.*").select(*_FACT_COLUMNS, *extra_cols)


def _build_time_dimension(facts: DataFrame) -> DataFrame:
    date = _parse_time_key(F.col("time_key"))
    attributes = {
        "day_of_week": F.weekday(date) + 1,
        "day_of_month": F.dayofmonth(date),
        "month": F.month(date),
    }
    attributes |= {"quarter": F.quarter(date), "year": F.year(date)}
    return facts.select("time_key").distinct().withColumns(attributes)


def _load_sales_changes(release: PendingVersion, changes: DataFrame) -> None:
    rejected_df = changes.filter(F.col("reason").isNotNull())
    valid_df = changes.filter(F.col("reason").isNull())
    rejected_df = anti_join_history(
        materialize(rejected_df.distinct()),
        release.read("refused_sale_changes"),
        ["sale_change_id"],
    )
    release.append("refused_sale_changes", rejected_df)

    latest_df = materialize(
        first_per_group(
            valid_df.drop("before_image"),
            _KEY_COLUMNS,
            [F.desc(name) for name in _ORDER_COLUMNS],
        )
    )
    stored_versions = semi_join_batch(
        release.read("sale_versions").filter(
            build_pushdown_filter(latest_df, "sale_id")
        ),
        latest_df,
        _KEY_COLUMNS,
    )
    newer_changes = latest_df.join(
        stored_versions.select(*_KEY_COLUMNS, F.struct(_ORDER_COLUMNS).alias("held")),
        _KEY_COLUMNS,
        "left",
    )
    newer_changes = materialize(
        newer_changes.filter(
            F.col("held").isNull() | (F.struct(_ORDER_COLUMNS) > F.col("held"))
        )
    )
    facts = _extract_facts(newer_changes, (F.col("op") == DELETE).alias("deleted"))
    release.merge(
        "sale_versions",
        newer_changes.select(*_KEY_COLUMNS, *_ORDER_COLUMNS),
        _KEY_COLUMNS,
    )
    release.merge("sales_facts", facts, _KEY_COLUMNS)
    new_dates = _build_time_dimension(facts.filter(~F.col("deleted"))).join(
        release.read("time_dimension"), "time_key", "left_anti"
    )
    release.append("time_dimension", new_dates)
