"""Null-safe condition and label expressions that treat null as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, when


def is_true(condition: Column) -> Column:
    """Return true if the condition is true, and false if it is false or null."""
    return condition.eqNullSafe(True)


def first_matching_label(
    conditions: Mapping[str, Column] | Mapping[int, Column],
) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    labels = (
        when(condition, label).otherwise("") for label, condition in conditions.items()
    )
    return array_remove(array(*labels), "")
