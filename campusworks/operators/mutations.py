"""Bulk inserts, updates and deletes that take a table and return its next version."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusworks.functions.dates import TimestampLike, timestamp_literal
from campusworks.operators.changelog import DELETE, INSERT, UPDATE
from campusworks.operators.joins import lookup_join, union_all
from campusworks.operators.ordering import Order, number_rows


class MutationResult(NamedTuple):
    """The table after a mutation, and the affected rows (new values, or old values for a delete)."""

    table: DataFrame
    touched: DataFrame
    op: str


def build_audit_trail(
    mutations: Iterable[MutationResult], timestamp: TimestampLike, actor: str
) -> DataFrame:
    """Return one audit row per row affected by each mutation, even if no value changed."""
    affected = union_all(
        mutation.touched.select(F.lit(mutation.op).alias("op"), "*")
        for mutation in mutations
    )
    return affected.withColumns(
        {"stamp": timestamp_literal(timestamp), "actor": F.lit(actor)}
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with their default or null."""
    values = {**(defaults or {}), **{name: F.col(name) for name in df.columns}}
    return df.select(
        [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )


def max_id_subquery(table: DataFrame, id_column: str) -> Column:
    """Return a scalar subquery for the table's maximum id, or 0 if it has none."""
    return table.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()


def with_sequential_ids(
    df: DataFrame, id_column: str, order: Order, existing: DataFrame
) -> DataFrame:
    """Assign consecutive ids in ``order``, starting after the maximum id in ``existing``."""
    numbered = number_rows(df.drop(id_column), order, id_column)
    return numbered.withColumn(
        id_column, F.col(id_column) + max_id_subquery(existing, id_column)
    )


def insert_rows(
    table: DataFrame, source: DataFrame, defaults: Mapping[str, Column] | None = None
) -> MutationResult:
    """Append the rows of ``source``, filling missing columns from ``defaults``."""
    inserted = conform_to_schema(source, table.schema, defaults)
    return MutationResult(table.unionByName(inserted), inserted, INSERT)


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Column]
) -> MutationResult:
    """Update columns where the condition is true. All expressions are evaluated against the original row."""
    cast_values = {
        name: value.cast(table.schema[name].dataType) for name, value in values.items()
    }
    updated = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in cast_values.items()
    }
    return MutationResult(
        table.withColumns(updated),
        table.filter(condition).withColumns(cast_values),
        UPDATE,
    )


def delete_where(table: DataFrame, condition: Column) -> MutationResult:
    """Delete the rows where the condition is true; a null condition keeps the row."""
    return MutationResult(
        table.filter(~F.coalesce(condition, F.lit(False))),
        table.filter(condition),
        DELETE,
    )


def delete_keys(table: DataFrame, keys: DataFrame) -> MutationResult:
    """Delete the rows that match ``keys`` on all its columns. Apply to a child table to cascade a delete."""
    remaining, deleted = (
        table.join(keys, keys.columns, how).select(table.columns)
        for how in ("left_anti", "left_semi")
    )
    return MutationResult(remaining, deleted, DELETE)


def build_upsert_rows(
    table: DataFrame,
    source: DataFrame,
    key: str,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the full rows to upsert, each with an ``outcome`` of inserted or updated.

    ``source`` has one row per key and overwrites the columns it contains, even with nulls. The table's
    other columns keep their existing values, or come from ``defaults`` if the key is new.
    """
    other_columns = [name for name in table.columns if name not in source.columns]
    existing = table.select(key, *other_columns).join(source, key, "left_semi")
    is_matched = F.col("_found")
    filled = {
        name: F.when(is_matched, F.col(name)).otherwise(value)
        for name, value in (defaults or {}).items()
    }
    outcome = F.when(is_matched, "updated").otherwise("inserted")
    return (
        lookup_join(source, existing, key, "_found")
        .withColumns(filled)
        .select(*table.columns, outcome.alias("outcome"))
    )


def remap_ids(table: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ids in ``column`` using a two-column (old, new) mapping. Apply to a child table to cascade."""
    joined = table.join(mapping.toDF(column, "_new_id"), column, "left")
    return joined.withColumn(column, F.coalesce("_new_id", column)).select(
        table.columns
    )
