"""Parquet, CSV and JSON readers and writers, configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX"}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would drop NULs from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    # A fixed separator stops the parser from rewriting carriage returns inside quoted text.
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}."
        )
    return _FORMAT_OPTIONS[file_format]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    foreign: bool = False,
) -> DataFrame:
    """Read files or folders with an explicit schema. Fields missing from a Parquet or JSON file are null.

    Set ``foreign`` for files written by external programs, which may also use CRLF line endings.
    """
    options = {
        name: value
        for name, value in _get_format_options(file_format).items()
        if not (foreign and name == "lineSep")
    }
    reader = spark.read.format(file_format).options(**options).schema(schema)
    return reader.load(list(paths)) if paths else create_empty_df(spark, schema)


def write_files(df: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write ``df`` to a folder that must not exist yet."""
    df.write.format(file_format).options(**_get_format_options(file_format)).save(
        folder
    )
