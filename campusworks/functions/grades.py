"""Additive grade aggregates, and the means and bands derived from them.

Reports pre-aggregate grades at the finest grain before joining. This keeps joins small and free of
hot keys, while the mean at any rollup level still equals the mean of the individual grades.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusworks.functions.labels import first_matching_label
from campusworks.functions.numbers import to_hundredths, rounded_mean

# Minimum mean for each grade band, and the fallback band for means below every threshold.
GRADE_BANDS = {"Sobresaliente": 9, "Notable": 7, "Aprobado": 5}
FAILING_BAND = "Suspendido"

GRADE_TOTAL_COLUMNS = ("row_count", "grade_count", "grade_hundredths")


def aggregate_grade_totals() -> list[Column]:
    """Return aggregates for the row count, non-null ``grade`` count and sum of grades in hundredths."""
    aggregates = (F.count("*"), F.count("grade"), F.sum(to_hundredths(F.col("grade"))))
    return [
        aggregate.alias(name)
        for name, aggregate in zip(GRADE_TOTAL_COLUMNS, aggregates)
    ]


def sum_grade_totals() -> list[Column]:
    """Return aggregates that roll up grade totals, treating nulls as zero."""
    return [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in GRADE_TOTAL_COLUMNS
    ]


def mean_grade() -> Column:
    """Compute the unrounded mean from grade totals; null if there are no grades."""
    return F.try_divide("grade_hundredths", F.col("grade_count") * 100).alias(
        "mean_grade"
    )


def rounded_mean_grade() -> Column:
    """Compute the mean from grade totals, rounded once to two decimal places; null if there are no grades."""
    return rounded_mean(F.col("grade_hundredths"), F.col("grade_count")).alias(
        "mean_grade"
    )


def grade_band() -> Column:
    """Assign a band from grade totals using the unrounded mean. Rows with no grades get the failing band."""
    total = F.col("grade_hundredths")
    count = F.col("grade_count")
    band_rules = {
        band: (count > 0) & (total >= count * (100 * threshold))
        for band, threshold in GRADE_BANDS.items()
    }
    return first_matching_label(band_rules, otherwise=FAILING_BAND).alias("band")
