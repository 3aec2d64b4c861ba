"""Validation of column constraints that Parquet does not enforce."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from campusworks.functions.labels import first_matching_label
from campusworks.sources.schemas import MAX_TEXT_LENGTH


def get_column_violation(value: Column, data_type: DataType) -> Column:
    """Return the violation for a required value (missing, too_long or too_large), or null if it is valid."""
    rules = {"missing": value.isNull()}
    if isinstance(data_type, StringType):
        rules["too_long"] = F.length(value) > MAX_TEXT_LENGTH
    if isinstance(data_type, DecimalType):
        rules["too_large"] = value.try_cast(data_type).isNull()
    return first_matching_label(rules)


def get_first_violation(required: dict[str, DataType]) -> Column:
    """Return the first violation among the required columns as ``<column>: <violation>``, or null if none."""
    reasons = [
        F.concat(F.lit(f"{name}: "), get_column_violation(F.col(name), dtype))
        for name, dtype in required.items()
    ]
    return F.coalesce(*reasons)
