"""Helpers for building small test datasets and reading their tables as plain Python rows."""

import os
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campusworks.sources.schemas import SCHEMAS

START_TIME = datetime(2024, 11, 1, tzinfo=timezone.utc)

# Defaults for non-nullable columns, so each test only specifies the columns it exercises.
_DEFAULT_VALUES = {
    "students": {
        "first_name": "Ada",
        "last_name": "Paz",
        "street_address": "Calle 1",
        "balance": 0,
    },
    "teachers": {"teacher_name": "Teo"},
    "courses": {"course_name": "Dibujo"},
    "web_requests": {"arrived_at": START_TIME, "url_path": "/"},
    "record_changes": {"stamp": START_TIME},
    "service_calls": {"called_at": START_TIME},
    "upload_rows": {"upload_id": 1},
    "employee_writes": {"written_at": START_TIME, "actor": "clerk"},
    "places": {"place_name": "Plaza", "place_kind": "farmacia"},
}


def at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes)


def make_point(lon: float | None, lat: float | None) -> dict:
    """Build a point struct from a longitude and latitude."""
    return {"lon": lon, "lat": lat}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted ids count from 1; other columns get a default or null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    filled_rows = [
        {schema.names[0]: row_id, **_DEFAULT_VALUES.get(table_name, {}), **row}
        for row_id, row in enumerate(rows, 1)
    ]
    for row in filled_rows:
        assert set(row) <= set(
            schema.names
        ), f"{table_name} has no column {set(row) - set(schema.names)}"
        for field in schema:
            if pa.types.is_decimal(field.type) and row.get(field.name) is not None:
                row[field.name] = Decimal(str(row[field.name]))
    return pa.Table.from_pylist(filled_rows, schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def append_table_files(data_dir: str | Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table and return the data directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        # Rename from a hidden file so a running stream never sees a partial write; the mtime sets its read order.
        temp_path = table_dir / "_incoming"
        pq.write_table(make_arrow_table(table_name, rows), temp_path)
        os.utime(temp_path, (START_TIME.timestamp() + file_index,) * 2)
        temp_path.rename(table_dir / f"delivery-{file_index}.parquet")
    return str(data_dir)


def load(data_dir: str, table_name: str, **filters: str) -> list[dict]:
    """Read a table's rows, optionally applying equality filters."""
    rows = pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
    return [
        row
        for row in rows
        if all(row[column] == value for column, value in filters.items())
    ]


def load_rows_by_id(data_dir: str, table_name: str) -> dict[int, dict]:
    """Read a table's rows into a dict keyed by id."""
    return {
        row[SCHEMAS[table_name].names[0]]: row for row in load(data_dir, table_name)
    }
