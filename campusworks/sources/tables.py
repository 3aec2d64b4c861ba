"""Locating and reading the input tables in a data directory.

A table is the Parquet file or folder ``<data_dir>/<name>.parquet``, unless a job has published a newer
version to the same directory. Jobs can therefore be chained by passing their data directory as ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.sources.filesystem import Folder
from campusworks.sources.formats import read_files
from campusworks.sources.schemas import SCHEMAS
from campusworks.sources.store import PendingVersion, Snapshot, Store


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's source files."""
    return f"{data_dir}/{name}.parquet"


def list_available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the declared tables that exist in a data directory."""
    source_files = Folder(spark, data_dir).names()
    store = Store(spark, data_dir)
    return [
        name for name in SCHEMAS if name in store or f"{name}.parquet" in source_files
    ]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot, with their declared schemas."""
    store = Store(spark, data_dir)

    def read(name: str) -> DataFrame:
        if name in store:
            return store.read(name)
        return read_files(spark, [get_table_path(data_dir, name)], SCHEMAS[name])

    return [read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_tables_for_update(
    pending: PendingVersion, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read tables for update from a pending version, seeding any missing ones from the data directory."""
    missing_names = [name for name in names if name not in pending]
    for name, df in zip(
        missing_names, read_tables(pending.spark, data_dir, *missing_names)
    ):
        pending.seed(name, df)
    return [pending.read(name) for name in names]


def read_current_tables(store: Snapshot, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a store, falling back to the data directory for any that are missing."""
    return [
        store.read(name) if name in store else read_table(store.spark, data_dir, name)
        for name in names
    ]


def read_service_calls(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Read the calls for the given service."""
    return read_table(spark, data_dir, "service_calls").filter(
        F.col("service") == service
    )
