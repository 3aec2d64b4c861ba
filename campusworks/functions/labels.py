"""Assign labels such as statuses, rejection reasons and bands from ordered rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise``. A null condition counts as false."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as an array."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in rules.items()])
    )
