"""Runs of consecutive rows in a sequence (gaps and islands)."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import count_if


def group_runs(df: DataFrame, key: str, order: str, condition: Column) -> GroupedData:
    """Group each key's rows into maximal runs of consecutive rows that match `condition`.

    Each run is identified by `run_no`, the number of non-matching rows before it. This uses one
    window partition per key, so it suits sequences whose length is bounded by the calendar.
    """
    running_window = (
        Window.partitionBy(key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_id = count_if(~condition.eqNullSafe(True)).over(running_window)
    return df.withColumn("run_no", run_id).filter(condition).groupBy(key, "run_no")
