"""Exact arithmetic and strict parsing of user-entered numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullif(F.lit(divisor), F.lit(0)))


def is_finite(value: Column) -> Column:
    """Check whether a double is finite; false for null, NaN and infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def to_hundredths(amount: Column) -> Column:
    """Convert a decimal with scale 2 to integer hundredths, which are cheap to sum exactly."""
    return (amount * 100).cast("long")


def from_hundredths(count: Column, precision: int) -> Column:
    """Convert integer hundredths to ``decimal(precision, 2)``."""
    return (count.cast(DecimalType(precision, 0)) * F.lit(Decimal("0.01"))).cast(
        DecimalType(precision, 2)
    )


def round_to_hundredths(amount: Column, precision: int) -> Column:
    """Convert a double to integer hundredths, rounding its decimal representation half away from zero.

    Return null if the value is not finite or the result would exceed ``precision`` digits.
    """
    hundredths = F.rint(amount * 100)
    # Fast path: casting to decimal is slow, and nearly all amounts already have at most two decimal places.
    is_exact = (hundredths / 100 == amount) & (F.abs(hundredths) < 10**precision)
    return F.when(is_exact, hundredths.cast("long")).otherwise(
        to_hundredths(amount.try_cast(DecimalType(precision, 2)))
    )


def rounded_mean(total_hundredths: Column, count: Column) -> Column:
    """Compute the mean, rounded half away from zero to two decimal places; null if ``count`` is zero.

    Rounding ``avg`` would cause double rounding, since ``avg`` of a decimal is already rounded to six places.
    """
    magnitude = integer_divide(2 * F.abs(total_hundredths) + count, 2 * count)
    return from_hundredths(
        F.when(total_hundredths < 0, -magnitude).otherwise(magnitude), precision=10
    )


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a plain decimal string, rounding half away from zero. Return null on invalid input or overflow."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def parse_integer(text: Column) -> Column:
    """Parse a plain integer string as a 32-bit integer. Return null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
