"""Helpers for adding output columns to a DataFrame while preserving the caller's columns.

Every operator follows the same rule: an input column with the same name as an output column is overwritten, and
all others are preserved. Temporary columns get names that do not collide with the input.
"""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key whose text hash distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    row_id = F.col(id_col)
    return F.struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        F.xxhash64(text_col).alias("hash"),
    )


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``build_columns`` derives from it."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, build_columns: ColumnsBuilder
) -> DataFrame:
    """Left join to ``lookup_df`` on its unique ``key`` column and add columns derived from the matching row.

    ``build_columns`` receives a struct of the lookup columns, or null if there is no match. Materialize ``lookup_df``
    first, so that Spark broadcasts it if its files are small enough and otherwise splits skewed partitions.
    """
    key_col = unused_column_name(df)
    keyed = df.withColumn(key_col, key)
    match_col = unused_column_name(keyed)
    joined = keyed.join(
        lookup_df.select(F.col("key").alias(key_col), F.struct("*").alias(match_col)),
        key_col,
        "left",
    )
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def deduplicate_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep one row per value in the ``key`` column of ``keys_df``. Rows are partially deduplicated before the shuffle."""
    key_col = unused_column_name(df)
    deduplicated = df.withColumn(key_col, key).dropDuplicates([key_col])
    return deduplicated.join(
        keys_df.select(F.col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )
