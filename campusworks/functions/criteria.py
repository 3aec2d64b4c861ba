"""Filter predicates for optional search criteria, such as form inputs.

A criterion that is ``None`` or an empty string counts as not provided. Its builder then returns ``None``, which
:func:`all_of` ignores. Values are always literals, so equality and range filters are pushed down to the file scan.
"""

import operator
from datetime import timedelta
from decimal import Decimal, InvalidOperation
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusworks.functions.dates import (
    DateLike,
    TimestampLike,
    as_date,
    timestamp_literal,
)

NumberLike = Decimal | int | str


def is_provided(value: object) -> bool:
    """Check that a value is neither ``None`` nor an empty string. Zero counts as provided."""
    return value is not None and value != ""


def all_of(*predicates: Column | None) -> Column:
    """Combine predicates with AND, ignoring ``None``. Evaluates to true if none are provided."""
    return reduce(
        operator.and_,
        [predicate for predicate in predicates if predicate is not None],
        F.lit(True),
    )


def none_of(*predicates: Column | None) -> Column:
    """Match rows that satisfy none of the provided predicates. Null counts as false, so null fields pass."""
    return all_of(
        *[
            ~F.coalesce(predicate, F.lit(False))
            for predicate in predicates
            if predicate is not None
        ]
    )


def equals(column: Column, value: str | None) -> Column | None:
    """Match a string exactly."""
    return column == value if is_provided(value) else None


def equals_number(column: Column, value: NumberLike | None) -> Column | None:
    """Match by numeric value, so ``' 7.5 '`` matches 7.50."""
    text = "" if value is None else str(value).strip()
    try:
        return column == F.lit(Decimal(text)) if text else None
    except InvalidOperation:
        raise ValueError(f"{value!r} is not a number.") from None


def contains(column: Column, substring: str | None) -> Column | None:
    """Match a substring, ignoring case but not accents. ``_`` and ``%`` act as SQL LIKE wildcards."""
    if not is_provided(substring):
        return None
    return column.cast("string").ilike("%" + substring.replace("\\", "\\\\") + "%")


def in_date_range(
    column: Column, first: DateLike | None, last: DateLike | None
) -> Column:
    """Match dates in an inclusive range. Both bounds are optional."""
    return all_of(
        column >= F.lit(as_date(first)) if is_provided(first) else None,
        column <= F.lit(as_date(last)) if is_provided(last) else None,
    )


def in_timestamp_range(
    column: Column, first: TimestampLike | None, last: TimestampLike | None
) -> Column:
    """Match timestamps in an inclusive range. Both bounds are optional, and a date-only bound means midnight."""
    return all_of(
        column >= timestamp_literal(first) if is_provided(first) else None,
        column <= timestamp_literal(last) if is_provided(last) else None,
    )


def in_utc_day_range(
    column: Column, first: DateLike | None, last: DateLike | None
) -> Column:
    """Match timestamps whose UTC date is in an inclusive range. Both bounds are optional."""
    return all_of(
        column >= timestamp_literal(as_date(first)) if is_provided(first) else None,
        (
            column < timestamp_literal(as_date(last) + timedelta(days=1))
            if is_provided(last)
            else None
        ),
    )


def bounds_if_complete(
    first: TimestampLike | None, last: TimestampLike | None
) -> tuple:
    """Return the range bounds if both are provided, otherwise ``(None, None)``."""
    return (first, last) if is_provided(first) and is_provided(last) else (None, None)
