"""Comparing two states of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, struct, when

from gradetrail.functions.logic import all_labels


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key whose row differs between two tables that are unique on the keys.

    The structs `old` and `new` hold the other columns, and are null where the key is absent.
    `change` is 'added', 'removed' or 'changed'. Nulls equal nulls, in keys and in values.
    """
    values = [name for name in new.columns if name not in keys]

    def packed(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(struct(*keys).alias("_key"), struct(*values).alias(side))

    before, after = col("old"), col("new")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        packed(old, "old")
        .join(packed(new, "new"), "_key", "full")
        .filter(~before.eqNullSafe(after))
        .select("_key.*", change.alias("change"), "old", "new")
    )


def changed_columns(names: Sequence[str]) -> Column:
    """For a row of `differences`, the sorted names of those columns whose values differ."""
    return all_labels(
        {name: expr(f"NOT old.{name} <=> new.{name}") for name in sorted(names)}
    )


def differs_in(names: Sequence[str]) -> Column:
    """For a row of `differences`, whether its key came or went or one of these columns differs."""
    return (col("change") != "changed") | (array_size(changed_columns(names)) > 0)


def new_rows(changes: DataFrame) -> DataFrame:
    """The added and changed rows of `differences`, with the columns of the new table."""
    return changes.filter("new IS NOT NULL").selectExpr(
        "* EXCEPT (change, old, new)", "new.*"
    )
