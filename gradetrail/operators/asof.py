"""As-of join on calendar days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from gradetrail.operators.joins import salted_lookup


def as_of_join(
    df: DataFrame, states_df: DataFrame, key: str, day: str, since: str
) -> DataFrame:
    """Join each row to the latest state for its key whose `since` is on or before `day`.

    `states_df` must have at most one row per key and day. Rows with a null key, a null day or no
    matching state get nulls.

    The state is resolved once per distinct (key, day), by unioning those days with the states and
    forward-filling in date order. The window holds at most two rows per calendar day, however many
    rows the key has, and each row is joined only to its matching state.
    """
    value_columns = [name for name in states_df.columns if name != key]
    changes = states_df.select(
        key, col(since).alias(day), struct(*value_columns).alias("_state")
    )
    lookup_keys = df.select(key, day).distinct()
    timeline = changes.unionByName(lookup_keys, allowMissingColumns=True).dropna(
        subset=[key, day]
    )

    is_lookup_row = col("_state").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(day, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved_states = (
        timeline.withColumn(
            "_answer", last("_state", ignorenulls=True).over(running_window)
        )
        .filter(is_lookup_row)
        .select(key, day, "_answer.*")
    )
    return salted_lookup(df, resolved_states, [key, day])
